"""Ranks over whole tables without bringing all rows to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalfold import session


def ranked(df: DataFrame, *order: Column) -> DataFrame:
    """Add ``rank``, from 1 without gaps, in a given order of all rows.

    Rows are sorted into ranges; a row's rank is its place in its range after the sizes
    of the ranges before it.
    """
    placed = session.cut_lineage(
        df.orderBy(*order).select(
            "*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_at")
        )
    )
    sizes = placed.groupBy("_range").agg(F.count("*").alias("_rows"), F.min("_at").alias("_first"))
    before = F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows")
    starts = sizes.select("_range", (before - F.col("_first") + 1).alias("_shift"))
    return (
        placed.join(F.broadcast(starts), "_range")
        .withColumn("rank", F.col("_at") + F.col("_shift"))
        .drop("_range", "_at", "_shift")
    )
