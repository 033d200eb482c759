"""Topic operators: per-article attention joined to the tracked-topic table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalfold import session

DEFAULT_REGION = "Regional"


def topic_activity(
    latest_views: DataFrame, revisions_per_day: DataFrame, topics: DataFrame
) -> DataFrame:
    """Views and edits per (date, article), labelled with topic and region.

    A full outer join on the exact (date, article) text: page views spell
    articles with underscores and edits with spaces, so one topic's two
    spellings stay separate rows that share a label.  Untracked articles are
    their own label in the ``Regional`` region.
    """
    views = latest_views.select(
        "date", "article", F.coalesce(F.col("views"), F.lit(0)).alias("views")
    )
    joined = views.join(revisions_per_day, ["date", "article"], "full")
    labelled = joined.join(
        topics.select("article", "label", F.col("region").alias("topic_region")),
        "article",
        "left",
    )
    return labelled.select(
        "date",
        "article",
        F.coalesce(F.col("views"), F.lit(0)).cast("bigint").alias("views"),
        F.coalesce(F.col("revision_count"), F.lit(0)).cast("bigint").alias("revision_count"),
        F.coalesce(F.col("label"), F.col("article")).alias("topic_label"),
        F.coalesce(F.col("topic_region"), F.lit(DEFAULT_REGION)).alias("region"),
    )


def topic_timeline(activity: DataFrame) -> DataFrame:
    """Views and edits per (date, topic label)."""
    return activity.groupBy("date", "topic_label").agg(
        F.sum("views").cast("bigint").alias("views"),
        F.sum("revision_count").cast("bigint").alias("revision_count"),
    )


def topic_mix(activity: DataFrame) -> DataFrame:
    """Total views and edits per topic label over the whole period."""
    return activity.groupBy("topic_label").agg(
        F.sum("views").cast("bigint").alias("views"),
        F.sum("revision_count").cast("bigint").alias("revision_count"),
    )


def topic_kpis(activity: DataFrame) -> DataFrame:
    """One row: totals, distinct topics, latest day and the most viewed topic.

    The most viewed topic is the smallest of (-views, label), so ties go to
    the smallest label.  No rows: 0, 0, 0, null, null.
    """
    per_topic = activity.groupBy("topic_label").agg(
        F.sum("views").alias("v"), F.sum("revision_count").alias("r"), F.max("date").alias("d")
    )
    return per_topic.agg(
        F.coalesce(F.sum("v"), F.lit(0)).cast("bigint").alias("total_views"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("total_revisions"),
        F.count("*").cast("bigint").alias("topics"),
        F.max("d").alias("latest_date"),
        F.min(F.struct((-F.col("v")).alias("nv"), F.col("topic_label").alias("t")))["t"].alias(
            "top_topic"
        ),
    )


def topic_matrix(activity: DataFrame) -> DataFrame:
    """Per (topic, region): sums, active days, latest day, view share, views per edit.

    The sums are materialised, so that the grand total is taken from them and not
    from the activity once more.
    """
    grouped = session.cut_lineage(
        activity.groupBy("topic_label", "region").agg(
            F.sum("views").cast("bigint").alias("views"),
            F.sum("revision_count").cast("bigint").alias("revision_count"),
            F.count_distinct("date").cast("bigint").alias("active_days"),
            F.max("date").alias("latest_date"),
        )
    )
    total = grouped.agg(F.coalesce(F.sum("views"), F.lit(0))).scalar()
    return grouped.select(
        "topic_label",
        "region",
        "views",
        "revision_count",
        "active_days",
        "latest_date",
        (F.lit(100.0) * F.col("views") / F.greatest(total, F.lit(1))).alias("share_views"),
        F.when(F.col("revision_count") == 0, F.col("views").cast("double"))
        .otherwise(F.col("views") / F.col("revision_count"))
        .alias("views_per_revision"),
    )
