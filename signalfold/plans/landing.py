"""Landing jobs: read raw fetches with declared schemas, clean, roll up, write.

Each job overwrites its tables under the shared output folder (see
``signalfold.session.output_root``) and returns the re-read daily table; the
row count of what was written is logged and kept on the job's ``Landed``
result for the refresh report.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from signalfold import session
from signalfold.operators import collect
from signalfold.plans.common import Inputs
from signalfold.sources.sinks import Landed, write_table

log = logging.getLogger(__name__)


def _report(name: str, landed: Landed) -> Landed:
    log.info("%s: wrote %d rows to %s", name, landed.rows, landed.path)
    return landed


def land_page_views(spark: SparkSession, base_dir: str) -> Landed:
    inp = Inputs(spark, base_dir)
    latest = write_table(
        inp.latest_views.select("date", "article", "views"),
        session.output_path(spark, "wikimedia_article_views", base_dir),
    )
    daily = write_table(
        collect.daily_page_views(latest.table), session.output_path(spark, "wikimedia_daily", base_dir), sort_within=["date"]
    )
    return _report("collect_page_views", daily)


def land_revisions(spark: SparkSession, base_dir: str) -> Landed:
    inp = Inputs(spark, base_dir)
    write_table(
        collect.raw_revisions(inp.t.revisions), session.output_path(spark, "wikipedia_revisions_raw", base_dir)
    )
    daily = write_table(
        inp.revisions_daily,
        session.output_path(spark, "wikipedia_revisions_daily", base_dir),
        sort_within=["date"],
    )
    return _report("collect_revisions", daily)


def land_headlines(spark: SparkSession, base_dir: str) -> Landed:
    inp = Inputs(spark, base_dir)
    history = inp.headline_history.orderBy("date", "source", "published", "title")
    landed = write_table(history, session.output_path(spark, "rss_headlines", base_dir))
    counts = collect.daily_headline_counts(landed.table, inp.feeds)
    write_table(counts, session.output_path(spark, "rss_daily_features", base_dir), sort_within=["date"])
    return _report("collect_headlines", landed)


def land_news_timeline(spark: SparkSession, base_dir: str) -> Landed:
    inp = Inputs(spark, base_dir)
    daily = write_table(
        inp.news_daily, session.output_path(spark, "news_daily", base_dir), sort_within=["query_id", "date"]
    )
    return _report("collect_news_timeline", daily)


def land_hotspots(spark: SparkSession, base_dir: str) -> Landed:
    inp = Inputs(spark, base_dir)
    cleaned = write_table(inp.hotspots_clean, session.output_path(spark, "firms_hotspots", base_dir))
    daily = write_table(
        collect.daily_hotspots(cleaned.table),
        session.output_path(spark, "firms_daily", base_dir),
        sort_within=["date"],
    )
    return _report("collect_hotspots", daily)


def land_conflict_events(spark: SparkSession, base_dir: str) -> Landed:
    inp = Inputs(spark, base_dir)
    events = write_table(
        collect.select_conflict_events(inp.t.conflict_events),
        session.output_path(spark, "conflict_events", base_dir),
    )
    return _report("collect_conflict_events", events)


# --- reference SQL (DuckDB) ---------------------------------------------------------

DAILY_PAGE_VIEWS_SQL = """
WITH latest AS (
  SELECT date, article, views,
         ROW_NUMBER() OVER (PARTITION BY article, date ORDER BY fetched_at DESC) AS rn
  FROM article_views)
SELECT date, CAST(COALESCE(SUM(views), 0) AS BIGINT) AS wiki_pageviews_total,
       CAST(COUNT(*) AS BIGINT) AS wiki_articles_tracked
FROM latest WHERE rn = 1 GROUP BY date
"""

DAILY_REVISIONS_SQL = """
SELECT date, CAST(COUNT(DISTINCT rev_id) AS BIGINT) AS wiki_revision_count,
       CAST(COUNT(DISTINCT COALESCE("user", '')) AS BIGINT) AS wiki_revision_users,
       CAST(COUNT(DISTINCT article) AS BIGINT) AS wiki_revision_articles
FROM revisions WHERE date IS NOT NULL GROUP BY date
"""

DAILY_NEWS_SQL = """
WITH pts AS (
  SELECT query_id, measure, chunk,
         CAST(strptime(substr(date, 1, 8), '%Y%m%d') AS DATE) AS day,
         CASE WHEN lower(CAST(value AS VARCHAR)) LIKE '%nan' THEN NULL ELSE value END AS value
  FROM news_timeline WHERE measure IN ('volume', 'tone')),
first_chunk AS (
  SELECT *, MIN(chunk) OVER (PARTITION BY query_id, measure, day) AS c0 FROM pts)
SELECT query_id, day AS date,
       CASE WHEN COUNT(*) FILTER (WHERE measure = 'volume') > 0
            THEN CAST(COALESCE(SUM(value) FILTER (WHERE measure = 'volume'), 0) AS DOUBLE) END
         AS volume,
       CAST(AVG(value) FILTER (WHERE measure = 'tone') AS DOUBLE) AS avg_tone
FROM first_chunk WHERE chunk = c0 GROUP BY query_id, day
"""

DAILY_HOTSPOTS_SQL = """
WITH clean AS (
  SELECT DISTINCT * FROM hotspots
  WHERE regexp_full_match(acq_date, '\\d{4}-\\d{2}-\\d{2}')
    AND try_strptime(acq_date, '%Y-%m-%d') IS NOT NULL)
SELECT CAST(acq_date AS DATE) AS date, CAST(COUNT(*) AS BIGINT) AS firms_hotspots_count,
       AVG(bright_ti4) AS firms_avg_brightness
FROM clean
WHERE longitude BETWEEN 34 AND 60 AND latitude BETWEEN 25 AND 40
GROUP BY acq_date
"""

CONFLICT_EVENTS_SQL = """
WITH latest AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id_cnty ORDER BY "timestamp" DESC) AS rn
  FROM conflict_events)
SELECT event_id_cnty, CAST(event_date AS DATE) AS event_date, event_type, country, admin1,
       latitude, longitude, fatalities, notes, "timestamp"
FROM latest
WHERE rn = 1
  AND regexp_full_match(event_date, '\\d{4}-\\d{2}-\\d{2}')
  AND try_strptime(event_date, '%Y-%m-%d') BETWEEN DATE '2025-01-01' AND DATE '2026-05-31'
  AND country IN ('Karskia', 'Velmora', 'Ostrenia', 'Dunmere', 'Serath', 'Corvane')
"""

REVISIONS_PER_ARTICLE_DAY_SQL = """
SELECT date, article, CAST(COUNT(DISTINCT rev_id) AS BIGINT) AS revision_count
FROM revisions WHERE date IS NOT NULL GROUP BY date, article
"""


# --- query entry points ----------------------------------------------------------


def collect_page_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily page views: latest fetch per article-day, summed per day."""
    return land_page_views(spark, base_dir).table


def collect_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily edit count, distinct editors and distinct articles."""
    return land_revisions(spark, base_dir).table


def collect_headlines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The relevant headline history, one row per link."""
    return land_headlines(spark, base_dir).table


def daily_headline_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relevant headlines per day and feed, plus the daily total."""
    inp = Inputs(spark, base_dir)
    return write_table(
        inp.headline_counts, session.output_path(spark, "rss_daily_features", base_dir), sort_within=["date"]
    ).table


def collect_news_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """One daily volume and tone row per news query; earlier chunks win."""
    return land_news_timeline(spark, base_dir).table


def collect_hotspots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily detections and mean brightness inside the area of interest."""
    return land_hotspots(spark, base_dir).table


def collect_conflict_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest versions of coded events for six countries in the study range."""
    return land_conflict_events(spark, base_dir).table


def revisions_per_article_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct edits per article and day."""
    return Inputs(spark, base_dir).revisions_per_article_day
