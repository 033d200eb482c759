"""Headline jobs: cleaning, tagging, daily theme and region counts, search, lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalfold import session
from signalfold.functions import text
from signalfold.operators import collect, headlines, profile
from signalfold.plans.common import Inputs
from signalfold.sources.sinks import write_table

# Default boolean term query: a strike word and a place word.
DEFAULT_TERM_GROUPS = (("strike", "missile", "drone"), ("karsk", "velmora"))

# Default headline list window (inclusive; reversed bounds are swapped).
DEFAULT_WINDOW = ("2025-01-01", "2026-05-31")

# Default theme selection for the filtered theme table.
DEFAULT_THEME_SELECTION = ("military", "energy")

def _history_sql(select: str) -> str:
    """DuckDB form of the headline history, for reference queries."""
    return f"""
WITH first AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY link ORDER BY item_id) AS rn
  FROM feed_items
  WHERE EXISTS (SELECT 1 FROM relevance_terms r
                WHERE position(r.term IN lower(COALESCE(title, '') || ' ' ||
                                              COALESCE(description, ''))) > 0)),
history AS (
  SELECT link, item_id, source,
         COALESCE(
           try_strptime(regexp_extract(published,
             '^\\s*(?:[A-Za-z]{{3}},\\s*)?(\\d{{1,2}}\\s+[A-Za-z]{{3}}\\s+\\d{{4}})\\s', 1),
             '%d %b %Y')::DATE,
           CASE WHEN regexp_matches(published, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}Z$')
                THEN CAST(substr(published, 1, 10) AS DATE) END,
           CAST(fetched_at AS DATE)) AS date,
         title, COALESCE(description, '') AS description, published
  FROM first WHERE rn = 1)
{select}
"""


HEADLINE_HISTORY_SQL = _history_sql(
    "SELECT link, item_id, source, date, title, description, published FROM history"
)

HEADLINE_TERM_SEARCH_SQL = _history_sql(
    """SELECT link, date, source FROM history
WHERE (position('strike' IN lower(COALESCE(title, '') || ' ' || description)) > 0
    OR position('missile' IN lower(COALESCE(title, '') || ' ' || description)) > 0
    OR position('drone' IN lower(COALESCE(title, '') || ' ' || description)) > 0)
  AND (position('karsk' IN lower(COALESCE(title, '') || ' ' || description)) > 0
    OR position('velmora' IN lower(COALESCE(title, '') || ' ' || description)) > 0)"""
)

HEADLINE_FILTER_DOMAINS_SQL = _history_sql(
    """SELECT (SELECT MIN(date) FROM history) AS first_date,
       (SELECT MAX(date) FROM history) AS last_date,
       (SELECT list_sort(list(DISTINCT source)) FROM history WHERE source IS NOT NULL) AS sources,
       (SELECT list_sort(list(region)) FROM geo_regions) AS regions"""
)


def clean_headline_html(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plain-text title and description of every raw feed entry."""
    items = Inputs(spark, base_dir).t.feed_items
    return items.select(
        "item_id",
        text.clean_html(F.col("title")).alias("title_clean"),
        text.clean_html(F.col("description")).alias("description_clean"),
    )


def tag_headlines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Theme and region keyword hit counts of each relevant headline."""
    return Inputs(spark, base_dir).tagged_headlines


def daily_theme_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summed theme hits of headlines per day."""
    return Inputs(spark, base_dir).theme_daily


def daily_region_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summed region hits of headlines per day and region."""
    return Inputs(spark, base_dir).region_daily


def region_theme_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headlines and hits of the latest week for every region and theme."""
    inp = Inputs(spark, base_dir)
    return headlines.region_theme_matrix(session.cut_lineage(inp.tagged_headlines), inp.regions, inp.themes)


def emerging_headline_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words newly frequent in headlines that no configured term covers."""
    inp = Inputs(spark, base_dir)
    known = [*inp.relevance_terms, *(k for lexicon in [*inp.themes, *inp.regions] for k in lexicon.keywords)]
    bodies = session.cut_lineage(inp.tagged_headlines.select("date", "body_text"))
    return headlines.emerging_terms(bodies, known)


def headline_term_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headlines matching the default boolean term query."""
    inp = Inputs(spark, base_dir)
    return headlines.headline_term_search(inp.headline_history, DEFAULT_TERM_GROUPS)


def query_headline_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per news query and day, the headlines satisfying that query's terms."""
    inp = Inputs(spark, base_dir)
    return headlines.query_headline_matches(inp.t.news_timeline, inp.headline_history)


def recent_headlines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 newest cleaned headlines of every feed in the default window."""
    inp = Inputs(spark, base_dir)
    lo, hi = DEFAULT_WINDOW
    return headlines.recent_headlines(inp.headline_history, hi, lo, inp.feeds)


def headline_filter_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date bounds, feed names and region names a user can filter by."""
    inp = Inputs(spark, base_dir)
    return headlines.headline_filter_domains(inp.headline_history, inp.t.geo_regions)


def latest_headline_per_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest headline mentioning each configured region."""
    inp = Inputs(spark, base_dir)
    return headlines.latest_headline_per_region(inp.tagged_headlines, inp.regions, inp.t.geo_regions)


def merge_headline_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the latest fetch batch into the history built from earlier batches.

    The merged history is written, and the daily counts are rebuilt from it.
    """
    inp = Inputs(spark, base_dir)
    items = inp.t.feed_items
    last_batch = items.agg(F.max("batch_id")).scalar()
    stored = collect.headline_history(items.where(F.col("batch_id") < last_batch), inp.relevance_terms)
    batch = items.where(F.col("batch_id") == last_batch)
    merged = headlines.merge_headline_history(stored, batch, inp.relevance_terms)
    landed = write_table(merged, session.output_path(spark, "rss_headlines_merged", base_dir))
    write_table(
        collect.daily_headline_counts(landed.table, inp.feeds),
        session.output_path(spark, "rss_daily_features_merged", base_dir),
        sort_within=["date"],
    )
    return landed.table


def selected_theme_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily counts of the default theme selection in the default window."""
    inp = Inputs(spark, base_dir)
    lo, hi = DEFAULT_WINDOW
    return profile_selected_themes(inp, lo, hi, DEFAULT_THEME_SELECTION)


def profile_selected_themes(inp: Inputs, lo: str, hi: str, selection) -> DataFrame:
    known = [t.name for t in inp.themes]
    return headlines.selected_theme_counts(inp.theme_daily, known, lo, hi, selection)


def latest_theme_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest daily count of each theme and its place in the theme's range."""
    inp = Inputs(spark, base_dir)
    return profile.latest_theme_signals(inp.theme_daily, [t.name for t in inp.themes])
