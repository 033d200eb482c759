"""Incremental headline ingest: feed entries to the stored history and daily counts.

Each micro-batch keeps its relevant entries, reduces them to the first entry
per link, anti-joins the stored history (a link seen once is never
replaced) and appends the rest as the batch's own partition of the history
table.  Daily counts are then rebuilt for the days the batch touched, from
the whole history, with dynamic partition overwrite.  Late entries are
always accepted and restate their day, so there is no watermark.

Every write is keyed by the micro-batch id: a replayed batch overwrites its
own partition with the same rows, and the stream's checkpoint lets a
restart resume after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalfold.operators import collect
from signalfold.sources.tables import FEED_ITEMS

BATCH_COLUMN = "ingest_batch"


@dataclass
class HeadlineStreamPaths:
    history: str
    daily_counts: str
    checkpoint: str


def read_history(spark: SparkSession, path: str, before_batch: int | None = None) -> DataFrame | None:
    try:
        history = spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    if before_batch is not None:
        history = history.where(F.col(BATCH_COLUMN) < before_batch)
    return history


def merge_batch(
    batch: DataFrame,
    batch_id: int,
    paths: HeadlineStreamPaths,
    relevance_terms: Sequence[str],
    feeds: Sequence[str],
) -> None:
    """Apply one micro-batch; safe to run again for the same ``batch_id``."""
    spark = batch.sparkSession
    fresh = collect.headline_history(batch, relevance_terms)
    stored = read_history(spark, paths.history, before_batch=batch_id)
    if stored is not None:
        fresh = fresh.join(stored.select("link"), "link", "left_anti")
    new_rows = fresh.select(*collect.HISTORY_COLUMNS).withColumn(BATCH_COLUMN, F.lit(batch_id))
    (
        new_rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(paths.history)
    )
    history = read_history(spark, paths.history)
    touched = history.where(F.col(BATCH_COLUMN) == batch_id).select("date").distinct()
    affected = history.join(touched, "date", "left_semi")
    counts = collect.daily_headline_counts(affected, feeds)
    if not touched.isEmpty():
        (
            counts.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("date")
            .parquet(paths.daily_counts)
        )


def start_headline_stream(
    spark: SparkSession,
    source: str,
    paths: HeadlineStreamPaths,
    relevance_terms: Sequence[str],
    feeds: Sequence[str],
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream over landed feed files at ``source``."""
    reader = spark.readStream.schema(FEED_ITEMS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    entries = reader.parquet(source)
    terms, feed_list = list(relevance_terms), list(feeds)

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, batch_id, paths, terms, feed_list)

    writer = entries.writeStream.foreachBatch(apply).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stored_history(spark: SparkSession, paths: HeadlineStreamPaths) -> DataFrame:
    history = read_history(spark, paths.history)
    if history is None:
        return spark.createDataFrame([], collect_history_schema())
    return history.select(*collect.HISTORY_COLUMNS)


def stored_counts(spark: SparkSession, paths: HeadlineStreamPaths) -> DataFrame | None:
    try:
        return spark.read.parquet(paths.daily_counts)
    except AnalysisException:
        return None


def collect_history_schema() -> str:
    return (
        "link string, item_id bigint, source string, date date, title string, "
        "description string, published string"
    )
