"""Stored daily tables that a refresh brings up to date, one day's files at a time.

Each table is partitioned by day. A refresh finds the days that new rows touch,
counts those days again from the raw rows, and replaces the files of the days whose
values differ. Values are absolute, so a refresh that was cut off is simply run again.
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalfold import session
from signalfold.functions import dates
from signalfold.operators import collect
from signalfold.plans.common import Inputs

SIGNALS = {
    "page_views": ("wiki_pageviews_total", "wiki_articles_tracked"),
    "revisions": ("wiki_revision_count", "wiki_revision_users", "wiki_revision_articles"),
    "headlines": ("rss_total",),
}


def _path(spark: SparkSession, base_dir: str, name: str) -> str:
    return session.output_path(spark, f"daily_store/{name}", base_dir)


def stored_days(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A stored daily table; days that lost their last headline are left out."""
    columns = ", ".join(f"{c} bigint" for c in SIGNALS[name])
    days = spark.read.schema(f"{columns}, date date").parquet(_path(spark, base_dir, name))
    return days.where(F.col(SIGNALS[name][0]).isNotNull()).select("date", *SIGNALS[name])


def _write(days: DataFrame, path: str, mode: str) -> None:
    """Write one file per day; with ``dynamic`` only the given days are replaced."""
    (
        days.repartition("date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy("date")
        .parquet(path)
    )


def _known(fetched: Column, by: datetime.datetime) -> Column:
    return fetched < F.lit(by).cast("timestamp_ntz")


def _headline_days(entries: DataFrame) -> DataFrame:
    history = collect.first_entry_per_link(entries)
    return history.where("date is not null").groupBy("date").agg(F.count("*").alias("rss_total"))


def build(spark: SparkSession, base_dir: str, known_by: datetime.datetime) -> None:
    """Store the daily tables as the rows known by a time make them, replacing any earlier ones.

    Views and feed entries are known from their fetch, edits from their own day.
    """
    inp = Inputs(spark, base_dir)
    views = inp.t.article_views.where(_known(F.col("fetched_at"), known_by))
    edits = inp.t.revisions.where(F.col("date") < F.lit(known_by).cast("date"))
    entries = collect.relevant_entries(inp.t.feed_items.where(_known(F.col("fetched_at"), known_by)), inp.relevance_terms)
    tables = {
        "page_views": collect.daily_page_views(collect.latest_article_views(views)),
        "revisions": collect.daily_revisions(edits),
        "headlines": _headline_days(entries),
    }
    for name, days in tables.items():
        _write(days, _path(spark, base_dir, name), "static")


def _recounted(inp: Inputs, known_by: datetime.datetime) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Per table, the days that rows since ``known_by`` touch, and those days counted from all rows."""
    views, edits = inp.t.article_views, inp.t.revisions
    view_days = session.cut_lineage(views.where(~_known(F.col("fetched_at"), known_by)).select("date").distinct())
    edit_days = session.cut_lineage(edits.where(F.col("date") >= F.lit(known_by).cast("date")).select("date").distinct())

    # A new entry can move a link to another day, so all days of its entries are touched.
    entries = collect.relevant_entries(inp.t.feed_items, inp.relevance_terms)
    day = dates.feed_entry_date(F.col("published"), F.col("fetched_at"))
    fetched_again = entries.where(~_known(F.col("fetched_at"), known_by)).select("link").distinct()
    headline_days = session.cut_lineage(entries.join(fetched_again, "link", "left_semi").select(day.alias("date")).distinct())
    links = entries.select("link", day.alias("date")).join(headline_days, "date", "left_semi").select("link").distinct()
    headlines = _headline_days(entries.join(links, "link", "left_semi")).join(headline_days, "date", "left_semi")

    latest = collect.latest_article_views(views.join(view_days, "date", "left_semi"))
    return {
        "page_views": (view_days, collect.daily_page_views(latest)),
        "revisions": (edit_days, collect.daily_revisions(edits.join(edit_days, "date", "left_semi"))),
        "headlines": (headline_days, headlines),
    }


def refresh(spark: SparkSession, base_dir: str, known_by: datetime.datetime) -> DataFrame:
    """Take the rows since ``known_by`` into the stored tables and list what changed.

    One row per signal and day whose value differs: ``before`` and ``after``, null
    where the day has no row. Refreshing again with the same rows changes nothing.
    """
    inp = Inputs(spark, base_dir)
    changes = []
    for name, (touched, counted) in _recounted(inp, known_by).items():
        signals = SIGNALS[name]
        before = stored_days(spark, base_dir, name).select("date", *(F.col(c).alias(f"old_{c}") for c in signals))
        differs = reduce(Column.__or__, (~F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in signals))
        changed = session.cut_lineage(
            touched.join(counted, "date", "left").join(before, "date", "left").where(differs)
        )
        _write(changed.select("date", *signals), _path(spark, base_dir, name), "dynamic")
        values = (F.struct(F.lit(c).alias("signal"), F.col(f"old_{c}").alias("before"), F.col(c).alias("after")) for c in signals)
        changes.append(
            changed.select("date", F.inline(F.array(*values)))
            .where("not before <=> after")
            .select("signal", "date", "before", "after")
        )
    return reduce(DataFrame.unionAll, changes)
