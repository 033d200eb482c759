"""Headline counts kept as what each fetch run added.

The stream holds, for every link, the first entry that mentioned it, in Spark's state
store, so a micro-batch touches only the links it brings. A link is new when its first
entry arrived after everything processed before; its headline then counts once, on its
own day and for its own feed. Counts of any day are sums of the stored additions.

Additions are stored by micro-batch: one that runs again overwrites its own part, and the
stream's checkpoint resumes after the last complete one. Entries must arrive in order of
``item_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalfold import session
from signalfold.functions import dates
from signalfold.operators import collect
from signalfold.sources.tables import FEED_ITEMS

ADDITIONS = "batch_id long, date date, source string, headlines long, micro_batch long"
PROGRESS = "last_item long, micro_batch long"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], schema)


def add_micro_batch(links: DataFrame, micro_batch: int, path: str) -> None:
    """Store what one micro-batch adds; ``links`` has every link it brought, with its ``first`` entry."""
    spark = links.sparkSession
    before = _stored(spark, f"{path}/progress", PROGRESS).where(F.col("micro_batch") < micro_batch)
    last = before.agg(F.max("last_item")).first()[0]
    links = session.cut_lineage(links)
    added = (
        links.where(F.col("first.item_id") > F.lit(-1 if last is None else last))
        .select("first.*")
        .withColumn("date", dates.feed_entry_date(F.col("published"), F.col("fetched_at")))
        .groupBy("batch_id", "date", "source")
        .agg(F.count("*").alias("headlines"))
    )
    reached = links.agg(F.max("latest").alias("last_item")).where("last_item is not null")
    for name, table in (("additions", added), ("progress", reached)):
        (
            table.withColumn("micro_batch", F.lit(micro_batch).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("micro_batch")
            .parquet(f"{path}/{name}")
        )


def start_additions_stream(
    spark: SparkSession,
    source: str,
    path: str,
    relevance_terms: Sequence[str],
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Process all landed feed files at ``source`` that are new since the last run."""
    reader = spark.readStream.schema(FEED_ITEMS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    entry = F.struct("item_id", "batch_id", "source", "published", "fetched_at")
    links = (
        collect.relevant_entries(reader.parquet(source), relevance_terms)
        .groupBy("link")
        .agg(F.min(entry).alias("first"), F.max("item_id").alias("latest"))
    )
    return (
        links.writeStream.outputMode("update")
        .foreachBatch(lambda batch, number: add_micro_batch(batch, number, path))
        .option("checkpointLocation", f"{path}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def stored_additions(spark: SparkSession, path: str) -> DataFrame:
    """Headlines that each fetch run added, by day and feed."""
    return (
        _stored(spark, f"{path}/additions", ADDITIONS)
        .groupBy("batch_id", "date", "source")
        .agg(F.sum("headlines").alias("headlines"))
    )


def daily_totals(additions: DataFrame) -> DataFrame:
    """Headlines of every day and feed, summed from the additions alone."""
    return additions.groupBy("date", "source").agg(F.sum("headlines").alias("headlines"))
