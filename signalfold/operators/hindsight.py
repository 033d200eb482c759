"""The pressure index as it was first known, next to what later fetches made of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalfold import session
from signalfold.operators import collect
from signalfold.operators.features import VIEWS_WEIGHTS, weighted_index


def views_by_knowledge(article_views: DataFrame) -> DataFrame:
    """Each day's total views as they stood from ``since`` to before ``until``.

    A day's total changes only on days with a fetch for it. Of the fetches that one
    article and day got on one calendar day, the last counts. ``until`` is null for
    the total that still holds.
    """
    fetched = article_views.groupBy("article", "date", F.to_date("fetched_at").alias("since")).agg(
        F.coalesce(F.max_by("views", "fetched_at"), F.lit(0)).alias("views")
    )
    before = F.lag("views", 1, 0).over(Window.partitionBy("article", "date").orderBy("since"))
    changes = fetched.withColumn("change", F.col("views") - before).groupBy("date", "since").agg(F.sum("change").alias("change"))
    history = Window.partitionBy("date").orderBy("since")
    return changes.select(
        "date", "since", F.lead("since").over(history).alias("until"), F.sum("change").over(history).alias("views")
    )


def _scored(days: DataFrame, keys: list[str]) -> DataFrame:
    logged = days.withColumns(
        {
            "log_wiki_pageviews": F.log1p(F.col("views").cast("double")),
            "log_wiki_revisions": F.log1p(F.coalesce("wiki_revision_count", F.lit(0)).cast("double")),
        }
    )
    return logged.withColumn("score", weighted_index(VIEWS_WEIGHTS, keys))


def index_as_first_known(article_views: DataFrame, revisions: DataFrame, delay: int = 1) -> DataFrame:
    """Views and pressure index of every day but the last, as known ``delay`` days later and as known now.

    The known index is scaled over the days up to its own only, each with the views
    fetched by then. Both known values are null where nothing had been fetched.
    Edits carry no fetch time and count from their own date. The work after the
    daily roll-up grows with the square of the number of days, not with the data.
    """
    versions = session.cut_lineage(views_by_knowledge(article_views))
    edits = session.cut_lineage(collect.daily_revisions(revisions).select("date", "wiki_revision_count"))
    now = _scored(versions.where("until is null").join(edits, "date", "left"), [])
    last = versions.agg(F.max("date")).scalar()

    # A total belongs to the index of every day that was judged while it held.
    first_judged = F.greatest("date", F.date_sub("since", delay))
    last_judged = F.least(last, F.coalesce(F.date_sub("until", delay + 1), last))
    held = (
        versions.withColumns({"first_judged": first_judged, "last_judged": last_judged})
        .where("first_judged <= last_judged")
        .select("date", "views", F.explode(F.sequence("first_judged", "last_judged")).alias("judged"))
    )
    known = _scored(held.join(edits, "date", "left"), ["judged"]).where("date = judged")
    return (
        now.where(F.col("date") < last)
        .select("date", F.col("views").alias("final_views"), F.col("score").alias("final_score"))
        .join(known.select("date", F.col("views").alias("known_views"), F.col("score").alias("known_score")), "date", "left")
        .select("date", "known_views", "final_views", "known_score", "final_score")
    )
