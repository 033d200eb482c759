"""Landing operators: raw fetches to clean per-item and daily tables.

Each raw table carries re-fetches, exact repeats and bad values.  These
operators settle them with keyed aggregations that combine map-side (``max``
or ``min`` of a struct keyed by the version column), so a hot key is reduced
before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalfold.functions import dates, text

# Area of interest of the hotspot feed: longitude and latitude bounds, inclusive.
HOTSPOT_BBOX = {"lon_min": 34.0, "lon_max": 60.0, "lat_min": 25.0, "lat_max": 40.0}

# Coded conflict events kept by default: six countries and the study range.
CONFLICT_COUNTRIES = ("Karskia", "Velmora", "Ostrenia", "Dunmere", "Serath", "Corvane")
CONFLICT_START = "2025-01-01"
CONFLICT_END = "2026-05-31"


# --- page views -----------------------------------------------------------


def latest_article_views(article_views: DataFrame) -> DataFrame:
    """One row per (article, date): the views of the latest fetch.

    Exact repeats share their ``fetched_at`` and value, so the choice is
    deterministic.  ``max_by`` over fixed-width columns is a hash aggregate
    that combines partially before the shuffle.
    """
    return (
        article_views.where(F.col("date").isNotNull() & F.col("article").isNotNull())
        .groupBy("date", "article")
        .agg(F.max_by("views", "fetched_at").alias("views"))
    )


def daily_page_views(latest_views: DataFrame) -> DataFrame:
    """Per day: summed views (nulls add nothing) and distinct articles."""
    return latest_views.groupBy("date").agg(
        F.coalesce(F.sum("views"), F.lit(0)).cast("bigint").alias("wiki_pageviews_total"),
        F.count("*").cast("bigint").alias("wiki_articles_tracked"),
    )


# --- revisions ------------------------------------------------------------


def raw_revisions(revisions: DataFrame) -> DataFrame:
    """Raw edits with a null user written as empty text (the hidden editor)."""
    return revisions.withColumn("user", F.coalesce(F.col("user"), F.lit("")))


def daily_revisions(revisions: DataFrame) -> DataFrame:
    """Per day: distinct edits, distinct editors (null = ''), distinct articles."""
    return (
        revisions.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            F.count_distinct("rev_id").cast("bigint").alias("wiki_revision_count"),
            F.count_distinct(F.coalesce(F.col("user"), F.lit(""))).cast("bigint").alias(
                "wiki_revision_users"
            ),
            F.count_distinct("article").cast("bigint").alias("wiki_revision_articles"),
        )
    )


def revisions_per_article_day(revisions: DataFrame) -> DataFrame:
    """Distinct edits per (date, article); null-dated edits are dropped."""
    return (
        revisions.where(F.col("date").isNotNull() & F.col("rev_id").isNotNull())
        .groupBy("date", "article")
        .agg(F.count_distinct("rev_id").cast("bigint").alias("revision_count"))
    )


# --- headlines --------------------------------------------------------------

HISTORY_COLUMNS = ["link", "item_id", "source", "date", "title", "description", "published"]


def relevant_entries(feed_items: DataFrame, relevance_terms: Sequence[str]) -> DataFrame:
    """Entries whose raw title and description mention a relevance term.

    Tested on the lower-cased raw text, before any HTML cleaning.
    """
    return feed_items.where(
        text.contains_any(text.raw_text("title", "description"), relevance_terms)
    )


def first_entry_per_link(entries: DataFrame) -> DataFrame:
    """Keep, per link, the entry with the smallest ``item_id``, dated and filled.

    ``min`` of a struct led by ``item_id`` is a partial aggregate, so a link
    fetched again and again is reduced map-side.
    """
    cols = ["item_id", "source", "title", "description", "published", "fetched_at"]
    first = (
        entries.groupBy("link")
        .agg(F.min(F.struct(*cols)).alias("e"))
        .select("link", "e.*")
    )
    return first.select(
        "link",
        "item_id",
        "source",
        dates.feed_entry_date(F.col("published"), F.col("fetched_at")).alias("date"),
        "title",
        F.coalesce(F.col("description"), F.lit("")).alias("description"),
        "published",
    )


def headline_history(feed_items: DataFrame, relevance_terms: Sequence[str]) -> DataFrame:
    """The relevant headline history: one row per link, first arrival wins."""
    return first_entry_per_link(relevant_entries(feed_items, relevance_terms))


def feed_count_column(feed: str) -> str:
    return f"rss_{feed.lower()}_count"


def headline_counts(history: DataFrame) -> DataFrame:
    """One row per day and feed with its number of headlines."""
    dated = history.where(F.col("date").isNotNull() & F.col("source").isNotNull())
    return dated.groupBy("date", "source").agg(F.count("*").alias("headlines"))


def daily_headline_counts(history: DataFrame, feeds: Sequence[str]) -> DataFrame:
    """One count column per feed plus the daily total, zero-filled.

    Counts are kept as rows and turned into columns only at the end, so any number
    of feeds will do. The feed list is passed so that the columns are known before
    any job runs; feeds that differ in case alone share a column.
    """
    columns = [*dict.fromkeys(map(feed_count_column, feeds)), "rss_total"]
    own = F.concat(F.lit("rss_"), F.lower("source"), F.lit("_count"))
    rows = headline_counts(history).select(
        "date", F.explode(F.array(own, F.lit("rss_total"))).alias("column"), "headlines"
    )
    return rows.groupBy("date").pivot("column", columns).agg(F.sum("headlines")).na.fill(0)


# --- news timelines -----------------------------------------------------------


def daily_news(news_timeline: DataFrame) -> DataFrame:
    """One row per (query_id, date) of volume and tone.

    A chunk's last day reappears as the next chunk's first day; the earlier
    chunk wins.  Points are first summed per (query, day, measure, chunk),
    then the smallest chunk per measure is picked with ``min`` of a struct.
    """
    points = news_timeline.select(
        "query_id",
        "measure",
        "chunk",
        dates.compact_day(F.col("date")).alias("day"),
        F.nanvl(F.col("value"), F.lit(None).cast("double")).alias("value"),
    ).where(F.col("day").isNotNull() & F.col("measure").isin("volume", "tone"))
    per_chunk = points.groupBy("query_id", "day", "measure", "chunk").agg(
        F.sum("value").alias("s"), F.count("value").alias("n")
    )

    def first_chunk(measure: str):
        return F.min(
            F.when(F.col("measure") == measure, F.struct("chunk", "s", "n"))
        ).alias(measure)

    picked = per_chunk.groupBy("query_id", "day").agg(first_chunk("volume"), first_chunk("tone"))
    return picked.select(
        "query_id",
        F.col("day").alias("date"),
        F.when(F.col("volume").isNotNull(), F.coalesce(F.col("volume.s"), F.lit(0.0)))
        .cast("double")
        .alias("volume"),
        F.when(F.col("tone.n") > 0, F.col("tone.s") / F.col("tone.n")).cast("double").alias(
            "avg_tone"
        ),
    ).where(F.col("volume").isNotNull() | F.col("tone").isNotNull())


def news_by_date(news_daily: DataFrame) -> DataFrame:
    """All queries folded into one day: summed volume and mean tone, null where unknown."""
    return news_daily.groupBy("date").agg(
        F.sum("volume").alias("volume"), F.avg("avg_tone").alias("avg_tone")
    )


# --- hotspots -------------------------------------------------------------------

HOTSPOT_KEY = ["acq_date", "acq_time", "latitude", "longitude", "satellite"]


def clean_hotspots(hotspots: DataFrame) -> DataFrame:
    """Drop rows without a valid yyyy-MM-dd day and exact repeats.

    Rows equal in the detection key are copies, so de-duplicating on the
    key equals de-duplicating whole rows while hashing five columns.
    """
    valid = hotspots.withColumn("date", dates.iso_day(F.col("acq_date"))).where(
        F.col("date").isNotNull()
    )
    return valid.dropDuplicates(HOTSPOT_KEY)


def in_bbox(lat: str = "latitude", lon: str = "longitude", bbox: dict | None = None):
    b = bbox or HOTSPOT_BBOX
    return F.col(lon).between(b["lon_min"], b["lon_max"]) & F.col(lat).between(
        b["lat_min"], b["lat_max"]
    )


def daily_hotspots(
    cleaned: DataFrame, brightness_col: str = "bright_ti4", bbox: dict | None = None
) -> DataFrame:
    """Detections inside the area of interest per day: count and mean brightness."""
    return (
        cleaned.where(in_bbox(bbox=bbox))
        .groupBy("date")
        .agg(
            F.count("*").cast("bigint").alias("firms_hotspots_count"),
            F.avg(brightness_col).cast("double").alias("firms_avg_brightness"),
        )
    )


# --- conflict events --------------------------------------------------------------

EVENT_COLUMNS = [
    "event_id_cnty",
    "event_date",
    "event_type",
    "country",
    "admin1",
    "latitude",
    "longitude",
    "fatalities",
    "notes",
    "timestamp",
]


def latest_event_versions(events: DataFrame) -> DataFrame:
    """The version with the largest update ``timestamp`` per event id."""
    rest = [c for c in EVENT_COLUMNS if c not in ("event_id_cnty", "timestamp")]
    return (
        events.groupBy("event_id_cnty")
        .agg(F.max(F.struct("timestamp", *rest)).alias("e"))
        .select("event_id_cnty", "e.*")
    )


def select_conflict_events(
    events: DataFrame,
    countries: Sequence[str] = CONFLICT_COUNTRIES,
    start: str = CONFLICT_START,
    end: str = CONFLICT_END,
) -> DataFrame:
    """Latest versions whose day is in range and country is listed (exact case).

    The version is settled first: a later upper-case or out-of-range version
    removes the event.
    """
    latest = latest_event_versions(events)
    day = dates.iso_day(F.col("event_date"))
    return latest.where(
        day.between(F.lit(start).cast("date"), F.lit(end).cast("date"))
        & F.col("country").isin(list(countries))
    ).select(*[day.alias("event_date") if c == "event_date" else F.col(c) for c in EVENT_COLUMNS])
