"""Declared schemas of the raw and dimension tables, and their readers.

Every raw table is read with its schema declared up front, so no job ever
infers types and a missing optional file becomes a typed empty table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ARTICLE_VIEWS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("article", T.StringType()),
        T.StructField("views", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

REVISIONS = T.StructType(
    [
        T.StructField("rev_id", T.LongType()),
        T.StructField("article", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("user", T.StringType()),
        T.StructField("date", T.DateType()),
    ]
)

FEED_ITEMS = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("published", T.StringType()),
        T.StructField("link", T.StringType()),
    ]
)

NEWS_TIMELINE = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("query", T.StringType()),
        T.StructField("chunk", T.LongType()),
        T.StructField("measure", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

HOTSPOTS = T.StructType(
    [
        T.StructField("acq_date", T.StringType()),
        T.StructField("acq_time", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("bright_ti4", T.DoubleType()),
        T.StructField("brightness", T.DoubleType()),
        T.StructField("frp", T.DoubleType()),
        T.StructField("confidence", T.StringType()),
        T.StructField("satellite", T.StringType()),
        T.StructField("instrument", T.StringType()),
        T.StructField("daynight", T.StringType()),
        T.StructField("chunk", T.LongType()),
    ]
)

CONFLICT_EVENTS = T.StructType(
    [
        T.StructField("event_id_cnty", T.StringType()),
        T.StructField("event_date", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("admin1", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("fatalities", T.LongType()),
        T.StructField("notes", T.StringType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

THEMES = T.StructType(
    [
        T.StructField("theme", T.StringType()),
        T.StructField("keywords", T.ArrayType(T.StringType())),
    ]
)

GEO_REGIONS = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("keywords", T.ArrayType(T.StringType())),
    ]
)

TOPICS = T.StructType(
    [
        T.StructField("article", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("region", T.StringType()),
    ]
)

RELEVANCE_TERMS = T.StructType([T.StructField("term", T.StringType())])

ALERT_LEVELS = T.StructType(
    [
        T.StructField("level", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("color", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "article_views": ARTICLE_VIEWS,
    "revisions": REVISIONS,
    "feed_items": FEED_ITEMS,
    "news_timeline": NEWS_TIMELINE,
    "hotspots": HOTSPOTS,
    "conflict_events": CONFLICT_EVENTS,
    "themes": THEMES,
    "geo_regions": GEO_REGIONS,
    "topics": TOPICS,
    "relevance_terms": RELEVANCE_TERMS,
    "alert_levels": ALERT_LEVELS,
}

RAW_TABLES = (
    "article_views",
    "revisions",
    "feed_items",
    "news_timeline",
    "hotspots",
    "conflict_events",
)


#: Tables that a landing folder may lack; jobs then read them as empty.
OPTIONAL_TABLES = ("news_timeline", "hotspots", "conflict_events")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """A typed table without rows.

    It is not a literal relation: the optimizer would fold that into constants,
    which ``lag`` cannot take.
    """
    return spark.createDataFrame(spark.sparkContext.emptyRDD(), SCHEMAS[name])


def read_table(
    spark: SparkSession, base_dir: str, name: str, required: bool = True
) -> DataFrame:
    """Read one landed table with its declared schema.

    A missing file raises when ``required``; otherwise it gives a typed empty
    table so that downstream plans keep their schema.
    """
    schema = SCHEMAS[name]
    try:
        return spark.read.schema(schema).parquet(table_path(base_dir, name))
    except AnalysisException as exc:
        if required or "PATH_NOT_FOUND" not in str(exc):
            raise
        return empty_table(spark, name)


def is_missing(spark: SparkSession, base_dir: str, name: str) -> bool:
    """Whether the landing folder lacks an optional table."""
    if name not in OPTIONAL_TABLES:
        return False
    try:
        read_table(spark, base_dir, name)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return True
        raise
    return False


class Tables:
    """Lazily read tables of one landing folder, each at most once per job."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(
                self.spark, self.base_dir, name, required=name not in OPTIONAL_TABLES
            )
        return self._cache[name]
