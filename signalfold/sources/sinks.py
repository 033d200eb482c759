"""Table sinks: overwrite a named table and hand back a fresh read of it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass
class Landed:
    """A written table: where it lives, its re-read frame and its row count."""

    path: str
    table: DataFrame
    rows: int


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    sort_within: list[str] | None = None,
    fmt: str = "parquet",
) -> Landed:
    """Overwrite ``path`` with ``df`` and return the re-read table and row count.

    Re-reading cuts the lineage: consumers of the landed table scan the files,
    not the plan that produced them.  The row count comes from the files.
    """
    spark = df.sparkSession
    out = df
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
        table = spark.read.schema(df.schema).option("header", True).csv(path)
    else:
        writer.parquet(path)
        table = spark.read.schema(df.schema).parquet(path)
    return Landed(path=path, table=table, rows=table.count())
