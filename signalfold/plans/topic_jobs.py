"""Topic and region jobs: wiki attention by topic, regional momentum and risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalfold import session
from signalfold.operators import headlines, regions, topics
from signalfold.plans.common import Inputs
from signalfold.sources.sinks import write_table

# Default region selection of the filtered snapshot (exact names).
DEFAULT_REGION_SELECTION = ("Karsk Basin", "Velmora Coast", "Ostrenia")


def _activity_sql(select: str) -> str:
    """DuckDB form of the topic activity table, for reference queries."""
    return f"""
WITH v AS (
  SELECT date, article, COALESCE(views, 0) AS views FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY article, date ORDER BY fetched_at DESC) AS rn
    FROM article_views) WHERE rn = 1),
r AS (
  SELECT date, article, COUNT(DISTINCT rev_id) AS revision_count
  FROM revisions WHERE date IS NOT NULL GROUP BY date, article),
j AS (
  SELECT COALESCE(v.date, r.date) AS date, COALESCE(v.article, r.article) AS article,
         COALESCE(v.views, 0) AS views, COALESCE(r.revision_count, 0) AS revision_count
  FROM v FULL OUTER JOIN r ON v.date = r.date AND v.article = r.article),
activity AS (
  SELECT j.date, j.article, CAST(j.views AS BIGINT) AS views,
         CAST(j.revision_count AS BIGINT) AS revision_count,
         COALESCE(t.label, j.article) AS topic_label, COALESCE(t.region, 'Regional') AS region
  FROM j LEFT JOIN topics t ON t.article = j.article)
{select}
"""


TOPIC_ACTIVITY_SQL = _activity_sql("SELECT * FROM activity")

TOPIC_TIMELINE_SQL = _activity_sql(
    """SELECT date, topic_label, CAST(SUM(views) AS BIGINT) AS views,
       CAST(SUM(revision_count) AS BIGINT) AS revision_count
FROM activity GROUP BY date, topic_label"""
)

TOPIC_MIX_SQL = _activity_sql(
    """SELECT topic_label, CAST(SUM(views) AS BIGINT) AS views,
       CAST(SUM(revision_count) AS BIGINT) AS revision_count
FROM activity GROUP BY topic_label"""
)

TOPIC_KPIS_SQL = _activity_sql(
    """SELECT CAST(COALESCE(SUM(views), 0) AS BIGINT) AS total_views,
       CAST(COALESCE(SUM(revision_count), 0) AS BIGINT) AS total_revisions,
       CAST(COUNT(DISTINCT topic_label) AS BIGINT) AS topics,
       MAX(date) AS latest_date,
       (SELECT topic_label FROM activity GROUP BY topic_label
        ORDER BY SUM(views) DESC, topic_label ASC LIMIT 1) AS top_topic
FROM activity"""
)

TOPIC_MATRIX_SQL = _activity_sql(
    """SELECT topic_label, region, CAST(SUM(views) AS BIGINT) AS views,
       CAST(SUM(revision_count) AS BIGINT) AS revision_count,
       CAST(COUNT(DISTINCT date) AS BIGINT) AS active_days, MAX(date) AS latest_date,
       100.0 * SUM(views) / GREATEST((SELECT SUM(views) FROM activity), 1) AS share_views,
       CASE WHEN SUM(revision_count) = 0 THEN CAST(SUM(views) AS DOUBLE)
            ELSE SUM(views) / SUM(revision_count) END AS views_per_revision
FROM activity GROUP BY topic_label, region"""
)

REGIONAL_ATTENTION_SQL = _activity_sql(
    """SELECT g.region,
       CAST(COALESCE(SUM(a.views), 0) AS BIGINT) AS wiki_views_7d,
       CAST(COALESCE(SUM(a.revision_count), 0) AS BIGINT) AS wiki_revisions_7d
FROM geo_regions g LEFT JOIN activity a
  ON a.region = g.region
 AND a.date BETWEEN (SELECT MAX(date) FROM activity) - INTERVAL 6 DAY
                AND (SELECT MAX(date) FROM activity)
GROUP BY g.region"""
)


def topic_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-article daily views and edits with topic label and region."""
    return Inputs(spark, base_dir).topic_activity


def topic_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily views and edits per topic label."""
    return topics.topic_timeline(Inputs(spark, base_dir).topic_activity)


def topic_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total views and edits per topic label."""
    return topics.topic_mix(Inputs(spark, base_dir).topic_activity)


def topic_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline figures of topic activity."""
    return topics.topic_kpis(Inputs(spark, base_dir).topic_activity)


def topic_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic and region: totals, active days, latest day, share, views per edit."""
    return topics.topic_matrix(Inputs(spark, base_dir).topic_activity)


def regional_momentum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline mentions per region in the latest week and the weekly change."""
    inp = Inputs(spark, base_dir)
    return regions.regional_momentum(inp.region_daily, inp.t.geo_regions)


def regional_attention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wiki views and edits per region over the latest seven days."""
    inp = Inputs(spark, base_dir)
    return regions.regional_attention(inp.topic_activity, inp.t.geo_regions)


def build_region_snapshot(inp: Inputs) -> DataFrame:
    geo = inp.t.geo_regions
    return regions.region_snapshot(
        geo,
        regions.regional_momentum(inp.region_daily, geo),
        regions.regional_attention(inp.topic_activity, geo),
        headlines.latest_headline_per_region(inp.tagged_headlines, inp.regions, geo),
    )


def region_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """One risk row per configured region."""
    return build_region_snapshot(Inputs(spark, base_dir))


def region_day_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk of every region on every day with a next-day label; written, replacing the last one."""
    inp = Inputs(spark, base_dir)
    activity = session.cut_lineage(inp.topic_activity)
    table = regions.region_day_risk(inp.region_daily, activity, [r.name for r in inp.regions])
    return write_table(table, session.output_path(spark, "region_day_risk", base_dir)).table


def hotspot_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links from the riskiest region to the next three."""
    return regions.hotspot_links(build_region_snapshot(Inputs(spark, base_dir)))


def top_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight riskiest regions."""
    return regions.top_regions(build_region_snapshot(Inputs(spark, base_dir)))


def selected_region_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The region snapshot restricted to the default region selection."""
    snap = build_region_snapshot(Inputs(spark, base_dir))
    return regions.select_regions(snap, DEFAULT_REGION_SELECTION)
