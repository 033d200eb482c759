"""Daily tables that arrive as headed CSV files.

Files are read by their headers: columns may come in any order, and columns beyond the
required ones are taken as further signals. A file that never arrived gives no rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Columns that each daily file must have.
REQUIRED_COLUMNS = {
    "news": ("date", "volume", "avg_tone"),
    "views": ("date",),
    "edits": ("date",),
    "headlines": ("date",),
}

#: Text survives a write and a read unchanged: quotes, blanks, line breaks and empty values.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "emptyValue": '""',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

#: Stands for empty text while a file is read, since Spark takes an empty field for null.
EMPTY_TEXT = "\0"


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as headed CSV, with null as an empty field and ``""`` for empty text."""
    df.write.options(**CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = None, required: bool = False
) -> DataFrame | None:
    """Read a headed CSV file; None when it is missing, or an error that names it if ``required``.

    Without a schema every column is text. With one, columns are found by name, and one
    that the file lacks is an error.
    """
    try:
        found = spark.read.options(**CSV_OPTIONS | {"emptyValue": EMPTY_TEXT}).csv(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        if required:
            raise FileNotFoundError(f"{path} is missing") from error
        return None
    named = {c: F.col(f"`{c}`") for c in found.columns}
    found = found.select(*(F.when(c == EMPTY_TEXT, "").otherwise(c).alias(name) for name, c in named.items()))
    if schema is None:
        return found
    require(found, path, schema.names)
    return found.select(*(F.col(field.name).cast(field.dataType).alias(field.name) for field in schema))


def require(df: DataFrame, name: str, columns: tuple[str, ...] | list[str]) -> None:
    lacking = [c for c in columns if c not in df.columns]
    if lacking:
        raise ValueError(f"{name}: no {' or '.join(lacking)} column")


def conform_daily(df: DataFrame, source: str, name: str | None = None) -> DataFrame:
    """One row per date, with ``date`` as a date and every other column as a number.

    News of several queries are folded into one row per date: summed volume, 0 when
    nothing is known, and mean tone. Headline counts get a total, ``rss_total``, unless
    they have one. ``name`` is how errors call the file.
    """
    require(df, name or source, REQUIRED_COLUMNS[source])
    numbers = [c for c in df.columns if c != "date"]
    typed = df.select(F.col("date").cast("date"), *(F.col(f"`{c}`").cast("double").alias(c) for c in numbers))
    if source == "news":
        return typed.groupBy("date").agg(
            F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"), F.avg("avg_tone").alias("avg_tone")
        )
    if source == "headlines" and "rss_total" not in numbers:
        parts = [F.coalesce(F.col(f"`{c}`"), F.lit(0.0)) for c in numbers]
        return typed.withColumn("rss_total", sum(parts, F.lit(0.0)))
    return typed


def signal_rows(conformed: DataFrame, source: str) -> DataFrame:
    """A conformed table as one row per date and signal."""
    signals = [c for c in conformed.columns if c != "date"]
    if not signals:
        return conformed.sparkSession.createDataFrame([], "source string, date date, signal string, value double")
    pairs = [F.struct(F.lit(c).alias("signal"), F.col(f"`{c}`").alias("value")) for c in signals]
    return conformed.select(F.lit(source).alias("source"), "date", F.inline(F.array(*pairs)))


def landed_signals(spark: SparkSession, folder: str) -> DataFrame:
    """All signals of the files ``news.csv``, ``views.csv``, ``edits.csv`` and ``headlines.csv``."""
    rows = spark.createDataFrame([], "source string, date date, signal string, value double")
    for source in REQUIRED_COLUMNS:
        path = f"{folder.rstrip('/')}/{source}.csv"
        found = read_csv(spark, path)
        if found is not None:
            rows = rows.unionAll(signal_rows(conform_daily(found, source, path), source))
    return rows
