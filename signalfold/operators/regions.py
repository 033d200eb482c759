"""Regional operators: momentum, wiki attention, risk snapshot and rankings.

The region table is configuration (a dozen rows); per-region aggregates are
computed over the large inputs with partial aggregation and then joined to
it, so every configured region gets a row, active or not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalfold.functions.scaling import minmax_over

# Regional risk weights: headline mentions, wiki views, wiki edits.
RISK_WEIGHTS = (("recent_mentions", 0.55), ("wiki_views_7d", 0.30), ("wiki_revisions_7d", 0.15))


def regional_momentum(region_daily: DataFrame, geo_regions: DataFrame) -> DataFrame:
    """Mentions over calendar days L-6..L and the change against L-13..L-7.

    L is the latest day of the daily region table, a scalar subquery.
    Missing days count 0; with no headlines both figures are 0.
    """
    last = region_daily.agg(F.max("date")).scalar()
    age = F.datediff(last, F.col("date"))
    sums = (
        region_daily.where(age.between(0, 13))
        .groupBy("region")
        .agg(
            F.sum(F.when(age <= 6, F.col("mentions")).otherwise(0)).alias("recent"),
            F.sum(F.when(age >= 7, F.col("mentions")).otherwise(0)).alias("previous"),
        )
    )
    return geo_regions.select("region").join(sums, "region", "left").select(
        "region",
        F.coalesce(F.col("recent"), F.lit(0)).cast("bigint").alias("recent_mentions"),
        (F.coalesce(F.col("recent"), F.lit(0)) - F.coalesce(F.col("previous"), F.lit(0)))
        .cast("bigint")
        .alias("weekly_momentum"),
    )


def regional_attention(activity: DataFrame, geo_regions: DataFrame) -> DataFrame:
    """Wiki views and edits over the seven days ending at the latest activity day.

    Region names are matched exactly, so a differently spelt name earns 0.
    """
    last = activity.agg(F.max("date")).scalar()
    recent = activity.where(F.datediff(last, F.col("date")).between(0, 6))
    sums = recent.groupBy("region").agg(
        F.sum("views").alias("v"), F.sum("revision_count").alias("r")
    )
    return geo_regions.select("region").join(sums, "region", "left").select(
        "region",
        F.coalesce(F.col("v"), F.lit(0)).cast("bigint").alias("wiki_views_7d"),
        F.coalesce(F.col("r"), F.lit(0)).cast("bigint").alias("wiki_revisions_7d"),
    )


def region_snapshot(
    geo_regions: DataFrame,
    momentum: DataFrame,
    attention: DataFrame,
    latest_headlines: DataFrame,
) -> DataFrame:
    """One risk row per configured region.

    ``risk_intensity`` weighs min-max scaled mentions, views and edits
    across regions, rounded half-to-even to 4 places; ``marker_size`` is
    ``18 + 42 * risk``.  The min-max window spans the region table only.
    """
    joined = (
        geo_regions.select("region", "lat", "lon")
        .join(momentum, "region", "left")
        .join(attention, "region", "left")
        .join(latest_headlines, "region", "left")
    )
    everyone = Window.partitionBy()
    risk = F.lit(0.0)
    for col, weight in RISK_WEIGHTS:
        risk = risk + F.lit(weight) * minmax_over(F.col(col).cast("double"), everyone)
    return joined.withColumn("risk_intensity", F.bround(risk, 4)).select(
        "region",
        "lat",
        "lon",
        "recent_mentions",
        "weekly_momentum",
        "wiki_views_7d",
        "wiki_revisions_7d",
        F.coalesce(F.col("latest_headline"), F.lit("")).alias("latest_headline"),
        "risk_intensity",
        (F.lit(18.0) + F.lit(42.0) * F.col("risk_intensity")).alias("marker_size"),
    )


def weekly_attention(
    region_daily: DataFrame, activity: DataFrame, region_names: Sequence[str]
) -> DataFrame:
    """Mentions, views and edits of every region in the seven calendar days up to each day.

    Each configured region has a row on each day with topic activity, active or not;
    days without any count 0.
    """
    none = F.lit(0).cast("bigint")
    names = [name for name, _ in RISK_WEIGHTS]
    # Every row holds what one region gained on one day; the grid adds rows of zeros.
    grid = activity.select("date").distinct().select(
        F.explode(F.array(*map(F.lit, region_names))).alias("region"),
        "date",
        *(none.alias(n) for n in names),
        F.lit(True).alias("listed"),
    )
    mentions = region_daily.select(
        "region", "date", F.col("mentions").alias(names[0]), none.alias(names[1]), none.alias(names[2]), F.lit(False)
    )
    attention = activity.groupBy("region", "date").agg(
        F.lit(0).cast("bigint"), F.sum("views"), F.sum("revision_count"), F.lit(False)
    )
    daily = grid.unionAll(mentions).unionAll(attention).groupBy("region", "date").agg(
        *(F.sum(n).alias(n) for n in names), F.max("listed").alias("listed")
    )
    week = Window.partitionBy("region").orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    return daily.withColumns({n: F.sum(n).over(week) for n in names}).where("listed").drop("listed")


def region_day_risk(
    region_daily: DataFrame, activity: DataFrame, region_names: Sequence[str]
) -> DataFrame:
    """Regional risk of every day with topic activity, with a next-day label.

    The last day has no label and no row. Risk is scaled across the regions of one
    day. The label is 1 when the next day's risk reaches the region's upper quartile.
    """
    names = [name for name, _ in RISK_WEIGHTS]
    weekly = weekly_attention(region_daily, activity, region_names)
    across = Window.partitionBy("date")
    risk = sum(F.lit(weight) * minmax_over(F.col(n).cast("double"), across) for n, weight in RISK_WEIGHTS)
    series = Window.partitionBy("region")
    next_risk = F.lead("risk_intensity").over(series.orderBy("date"))
    return (
        weekly.withColumn("risk_intensity", risk)
        .withColumn("next_risk", next_risk)
        .where(F.col("next_risk").isNotNull())
        .withColumn("threshold", F.percentile("next_risk", 0.75).over(series))
        .withColumn("label", (F.col("next_risk") >= F.col("threshold")).cast("int"))
        .select("region", "date", *names, "risk_intensity", "next_risk", "threshold", "label")
    )


def _risk_rank(snapshot: DataFrame) -> DataFrame:
    order = Window.orderBy(F.col("risk_intensity").desc(), F.col("region").asc())
    return snapshot.withColumn("rank", F.row_number().over(order).cast("int"))


def top_regions(snapshot: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` riskiest regions, ties by name."""
    return _risk_rank(snapshot).where(F.col("rank") <= k).select(
        "rank", "region", "risk_intensity", "recent_mentions"
    )


def hotspot_links(snapshot: DataFrame, partners: int = 3) -> DataFrame:
    """Links from the riskiest region to the next ``partners`` regions.

    Weight is ``1.2 + 2.5 * partner risk``.
    """
    ranked = _risk_rank(snapshot).where(F.col("rank") <= partners + 1)
    leader = F.max(F.when(F.col("rank") == 1, F.col("region"))).over(Window.partitionBy())
    return (
        ranked.withColumn("from_region", leader)
        .where(F.col("rank") > 1)
        .select(
            "from_region",
            F.col("region").alias("to_region"),
            F.col("rank").alias("partner_rank"),
            (F.lit(1.2) + F.lit(2.5) * F.col("risk_intensity")).alias("weight"),
        )
    )


def select_regions(snapshot: DataFrame, regions: Sequence[str]) -> DataFrame:
    """Rows of the selected regions (exact names); an empty selection keeps all."""
    if not regions:
        return snapshot
    return snapshot.where(F.col("region").isin(list(regions)))
