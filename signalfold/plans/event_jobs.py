"""Jobs that set conflict events against heat detections and public attention."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalfold import session
from signalfold.operators import collect, events, outlook
from signalfold.plans.common import Inputs
from signalfold.sources.sinks import write_table


def events_with_heat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heat detections within 50 km and one day of every conflict event."""
    inp = Inputs(spark, base_dir)
    return events.events_with_heat(inp.t.conflict_events, inp.t.hotspots)


def event_attention_lags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether attention leads or follows conflict events, by up to 14 days."""
    inp = Inputs(spark, base_dir)

    def signal(table: DataFrame, column: str) -> DataFrame:
        return session.cut_lineage(table.select("date", F.col(column).alias("value")))

    signals = {
        "wiki_pageviews_total": signal(inp.page_views_daily, "wiki_pageviews_total"),
        "wiki_revision_count": signal(inp.revisions_daily, "wiki_revision_count"),
        "rss_total": signal(inp.headline_counts, "rss_total"),
    }
    first, last = (datetime.date.fromisoformat(day) for day in (collect.CONFLICT_START, collect.CONFLICT_END))
    return events.attention_lags(collect.select_conflict_events(inp.t.conflict_events), signals, first, last)


def region_event_outlook(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each region's chance of more conflict events in the coming week, with and without public attention.

    Writes the outlook and both models' ROC AUC, replacing the previous ones.
    """
    inp = Inputs(spark, base_dir)
    found = outlook.region_event_outlook(
        inp.t.conflict_events, inp.region_daily, session.cut_lineage(inp.topic_activity), inp.regions
    )
    table = write_table(found, session.output_path(spark, "region_event_outlook", base_dir)).table
    write_table(outlook.outlook_quality(table), session.output_path(spark, "region_event_outlook_quality", base_dir))
    return table
