"""Jobs that check the collection itself: dropped rows, keywords, hindsight and what to track next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalfold import session
from signalfold.operators import audit, editors, hindsight
from signalfold.plans.common import Inputs
from signalfold.sources.sinks import write_table


def source_row_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many landed rows each source used or dropped and why; dropped rows are written with their reason."""
    inp = Inputs(spark, base_dir)
    t = inp.t

    def keep(name: str, dropped: DataFrame) -> DataFrame:
        return write_table(dropped, session.output_path(spark, f"dropped_rows/{name}", base_dir)).table

    return audit.row_account(
        {
            "article_views": (t.article_views, audit.view_fates(t.article_views)),
            "revisions": (t.revisions, audit.revision_fates(t.revisions)),
            "feed_items": (t.feed_items, audit.entry_fates(t.feed_items, inp.relevance_terms)),
            "news_timeline": (t.news_timeline, audit.timeline_fates(t.news_timeline)),
            "hotspots": (t.hotspots, audit.hotspot_fates(t.hotspots)),
            "conflict_events": (t.conflict_events, audit.event_fates(t.conflict_events)),
        },
        keep,
    )


def keyword_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each configured keyword finds in the headlines, and what only it finds."""
    inp = Inputs(spark, base_dir)
    return audit.keyword_audit(inp.headline_history, inp.relevance_terms, inp.themes, inp.regions)


def index_as_first_known(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every day's pressure index as it stood a day later, next to today's value."""
    inp = Inputs(spark, base_dir)
    return hindsight.index_as_first_known(inp.t.article_views, inp.t.revisions)


def articles_to_track(spark: SparkSession, base_dir: str) -> DataFrame:
    """Articles edited by the same people as the tracked topics."""
    inp = Inputs(spark, base_dir)
    return editors.articles_to_track(inp.t.revisions, inp.t.topics)
