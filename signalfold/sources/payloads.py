"""Decoders for landed API payloads held as text columns.

Fetching is outside this library; payloads land as JSON or XML text, one
document per row, and are decoded with Spark's ``from_json`` / ``from_xml``
against declared schemas.  A malformed document decodes to null and yields
no rows without stopping the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalfold.functions import dates

PAGEVIEW_PAYLOAD = T.StructType(
    [
        T.StructField(
            "items",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("article", T.StringType()),
                        T.StructField("timestamp", T.StringType()),
                        T.StructField("views", T.LongType()),
                    ]
                )
            ),
        )
    ]
)

REVISION_PAYLOAD = T.StructType(
    [
        T.StructField(
            "query",
            T.StructType(
                [
                    T.StructField(
                        "pages",
                        T.MapType(
                            T.StringType(),
                            T.StructType(
                                [
                                    T.StructField(
                                        "revisions",
                                        T.ArrayType(
                                            T.StructType(
                                                [
                                                    T.StructField("timestamp", T.StringType()),
                                                    T.StructField("user", T.StringType()),
                                                ]
                                            )
                                        ),
                                    )
                                ]
                            ),
                        ),
                    )
                ]
            ),
        )
    ]
)

TIMELINE_PAYLOAD = T.StructType(
    [
        T.StructField(
            "timeline",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField(
                            "data",
                            T.ArrayType(
                                T.StructType(
                                    [
                                        T.StructField("date", T.StringType()),
                                        T.StructField("value", T.DoubleType()),
                                    ]
                                )
                            ),
                        )
                    ]
                )
            ),
        )
    ]
)

EVENT_FIELDS = T.StructType(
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
EVENT_PAYLOAD = T.StructType([T.StructField("data", T.ArrayType(EVENT_FIELDS))])

RSS_DOCUMENT = T.StructType(
    [
        T.StructField(
            "channel",
            T.StructType(
                [
                    T.StructField(
                        "item",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField("title", T.StringType()),
                                    T.StructField("description", T.StringType()),
                                    T.StructField("link", T.StringType()),
                                    T.StructField("pubDate", T.StringType()),
                                ]
                            )
                        ),
                    )
                ]
            ),
        )
    ]
)

JSON_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true"}


def decode_pageviews(payloads: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Page-view payloads to ``(date, article, views)``; the day is ``timestamp[:8]``."""
    doc = F.from_json(F.col(payload_col), PAGEVIEW_PAYLOAD, JSON_OPTIONS)
    items = payloads.select(F.inline_outer(doc["items"])).where(F.col("article").isNotNull())
    return items.select(
        dates.compact_day(F.col("timestamp")).alias("date"), "article", "views"
    )


def decode_revisions(
    payloads: DataFrame, payload_col: str = "payload", article_col: str = "article"
) -> DataFrame:
    """Revision payloads keyed by page id to one row per revision.

    ``article`` is the requested title carried beside the payload; a missing
    user becomes empty text; ``date`` is the UTC day of the timestamp.
    """
    doc = F.from_json(F.col(payload_col), REVISION_PAYLOAD, JSON_OPTIONS)
    pages = payloads.select(
        F.col(article_col).alias("article"), F.explode(F.map_values(doc["query"]["pages"])).alias("p")
    )
    revs = pages.select("article", F.explode("p.revisions").alias("r"))
    return revs.select(
        "article",
        F.col("r.timestamp").alias("timestamp"),
        F.coalesce(F.col("r.user"), F.lit("")).alias("user"),
        F.to_date(F.try_to_timestamp(F.col("r.timestamp"))).alias("date"),
    )


def decode_timelines(
    payloads: DataFrame, keys: list[str], payload_col: str = "payload"
) -> DataFrame:
    """News timeline payloads: the first series only, NaN values as null."""
    doc = F.from_json(F.col(payload_col), TIMELINE_PAYLOAD, JSON_OPTIONS)
    first = payloads.select(*keys, F.try_element_at(doc["timeline"], F.lit(1))["data"].alias("d"))
    points = first.select(*keys, F.explode("d").alias("pt"))
    return points.select(
        *keys,
        F.col("pt.date").alias("date"),
        F.nanvl(F.col("pt.value"), F.lit(None).cast("double")).alias("value"),
    )


def decode_events(payloads: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Conflict-event pages to one row per event with all ten fields."""
    doc = F.from_json(F.col(payload_col), EVENT_PAYLOAD, JSON_OPTIONS)
    return payloads.select(F.explode(doc["data"]).alias("e")).select("e.*")


def decode_rss(documents: DataFrame, doc_col: str = "document", source_col: str = "source"):
    """RSS 2.0 documents to feed entries, one row per item.

    A missing title stays null; a missing description or date becomes empty
    text.  Malformed documents decode to null and contribute no rows.
    """
    doc = F.from_xml(F.col(doc_col), RSS_DOCUMENT, {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false"})
    items = documents.select(F.col(source_col).alias("source"), F.explode(doc["channel"]["item"]).alias("i"))
    return items.select(
        "source",
        F.col("i.title").alias("title"),
        F.coalesce(F.col("i.description"), F.lit("")).alias("description"),
        F.coalesce(F.col("i.pubDate"), F.lit("")).alias("published"),
        F.col("i.link").alias("link"),
    )


def conform_hotspots(df: DataFrame, name: str) -> DataFrame:
    """Accept hotspot files whose columns vary.

    The day comes from ``date``, else ``acq_date``. Without either, or without
    coordinates, the error names the file. Brightness from ``bright_ti4`` when present, else
    ``brightness``.  Returns ``(date, brightness, latitude, longitude)``
    plus the detection key columns that exist.
    """
    cols = set(df.columns)
    if "date" in cols:
        day = F.col("date").cast("string")
    elif "acq_date" in cols:
        day = F.col("acq_date")
    else:
        raise ValueError(f"{name}: no date or acq_date column")
    lacking = sorted({"latitude", "longitude"} - cols)
    if lacking:
        raise ValueError(f"{name}: no {' or '.join(lacking)} column")
    if "bright_ti4" in cols:
        bright = F.col("bright_ti4")
    elif "brightness" in cols:
        bright = F.col("brightness")
    else:
        bright = F.lit(None).cast("double")
    key = [c for c in ("acq_time", "satellite") if c in cols]
    return df.select(
        dates.iso_day(day).alias("date"),
        F.col("latitude"),
        F.col("longitude"),
        bright.cast("double").alias("brightness"),
        *key,
    )


def daily_conformed_hotspots(conformed: DataFrame) -> DataFrame:
    """Daily roll-up of conformed hotspots: valid days, no repeats, in the area."""
    from signalfold.operators.collect import daily_hotspots, in_bbox

    key = ["date", "latitude", "longitude", *[c for c in ("acq_time", "satellite") if c in conformed.columns]]
    clean = conformed.where(F.col("date").isNotNull() & in_bbox()).dropDuplicates(key)
    return daily_hotspots(clean, brightness_col="brightness")
