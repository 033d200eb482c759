"""Streaming job: ingest landed feed entries into the headline history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalfold import session
from signalfold.plans.common import Inputs
from signalfold.sources.tables import table_path
from signalfold.streaming import additions
from signalfold.streaming import headlines as stream


def stream_paths(spark: SparkSession, base_dir: str) -> stream.HeadlineStreamPaths:
    root = session.output_path(spark, "stream/headlines", base_dir)
    return stream.HeadlineStreamPaths(
        history=f"{root}/history", daily_counts=f"{root}/daily_counts", checkpoint=f"{root}/_checkpoint"
    )


def _feed_files(base_dir: str) -> str:
    """The landing folder's feed file as a glob, so that the file source can watch its folder."""
    source = table_path(base_dir, "feed_items")
    return source[:-1] + "[" + source[-1] + "]"


def headline_count_additions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the landed feed entries and return what each fetch run added by day and feed."""
    path = session.output_path(spark, "stream/additions", base_dir)
    terms = Inputs(spark, base_dir).relevance_terms
    additions.start_additions_stream(spark, _feed_files(base_dir), path, terms).awaitTermination()
    return additions.stored_additions(spark, path)


def ingest_headlines_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the landed feed entries into the stored history, then return it.

    Restarting resumes from the checkpoint: entries already ingested are not
    read again.
    """
    inp = Inputs(spark, base_dir)
    paths = stream_paths(spark, base_dir)
    query = stream.start_headline_stream(spark, _feed_files(base_dir), paths, inp.relevance_terms, inp.feeds)
    query.awaitTermination()
    return stream.stored_history(spark, paths)
