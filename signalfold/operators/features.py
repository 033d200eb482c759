"""Daily feature tables: the pressure index, lags, calendar parts and labels.

All time-series operators take ``keys``, the columns that identify a series,
and partition their windows by them; ``keys=[]`` is one series.  Windows run
after the daily roll-up, so a series never holds more rows than it has days
and even the unkeyed case stays small.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalfold.functions.scaling import minmax_over

NEWS_TARGET = "GDELT_DOC_media_pressure_next_day_q75"
VIEWS_TARGET = "Wikimedia_public_attention_next_day_q75"

# Pressure index weights: news base (log volume, negative tone) and
# page-view base (log views, log edits).
NEWS_WEIGHTS = (("log_volume", 0.7), ("negative_tone", 0.3))
VIEWS_WEIGHTS = (("log_wiki_pageviews", 0.75), ("log_wiki_revisions", 0.25))

# Signals that get a one-day lag and a trailing 7-row mean.
LAG_SOURCES = (
    "volume",
    "avg_tone",
    "negative_tone",
    "media_pressure_score",
    "wiki_pageviews_total",
    "wiki_revision_count",
    "rss_total",
    "firms_hotspots_count",
)

HISTORY_FEATURES = tuple(
    name for col in LAG_SOURCES for name in (f"{col}_lag1", f"{col}_7d_avg")
)
CALENDAR_FEATURES = ("day_of_week", "month", "days_since_start")
CLASSIFIER_FEATURES = HISTORY_FEATURES + CALENDAR_FEATURES
LABEL = "target_high_escalation_next_day"

# Autoregressive features of the score used by the forecaster.
AR_FEATURES = (
    "score_lag1",
    "score_lag3",
    "score_lag7",
    "score_lag14",
    "score_rolling_7",
    "score_rolling_14",
    "score_delta_1",
    "score_delta_7",
    "day_of_week",
    "month",
    "days_since_start",
)


def _series(keys: Sequence[str]):
    g = Window.partitionBy(*keys)
    return g, g.orderBy("date")


def weighted_index(components: Sequence[tuple[str, float]], keys: Sequence[str]) -> Column:
    """``100 * sum(weight * minmax(column))`` with min-max over each series."""
    g = Window.partitionBy(*keys)
    total = F.lit(0.0)
    for col, weight in components:
        total = total + F.lit(weight) * minmax_over(F.col(col).cast("double"), g)
    return F.lit(100.0) * total


def calendar_parts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Monday-0 weekday, month and days since the series' first date."""
    g = Window.partitionBy(*keys)
    return df.withColumns(
        {
            "day_of_week": F.weekday("date"),
            "month": F.month("date"),
            "days_since_start": F.datediff(F.col("date"), F.min("date").over(g)),
        }
    )


@dataclass
class DailySources:
    """The daily tables that feed the feature table; any may be empty, or None if never landed."""

    news: DataFrame | None  # date, volume, avg_tone
    page_views: DataFrame | None  # date, wiki_pageviews_total, wiki_articles_tracked
    revisions: DataFrame | None  # date, wiki_revision_count, wiki_revision_users, wiki_revision_articles
    headlines: DataFrame | None  # date, rss_<feed>_count..., rss_total
    hotspots: DataFrame | None  # date, firms_hotspots_count, firms_avg_brightness


def align_sources(sources: DailySources, keys: Sequence[str] = ()) -> tuple[DataFrame, str]:
    """Choose the base table and left-join the other daily sources onto it.

    The news timeline is the base when it has rows, else page views; with
    neither the build fails.  Days outside the base are not kept.
    """
    on = [*keys, "date"]
    if sources.news is not None and not sources.news.isEmpty():
        base, target = sources.news, NEWS_TARGET
        others = [sources.page_views, sources.revisions, sources.headlines, sources.hotspots]
    elif sources.page_views is not None and not sources.page_views.isEmpty():
        base, target = sources.page_views, VIEWS_TARGET
        others = [sources.news, sources.revisions, sources.headlines, sources.hotspots]
    else:
        raise ValueError("no base data: both the news timeline and the page views are empty")
    df = base
    for other in filter(None, others):
        extra = [c for c in other.columns if c not in df.columns or c in on]
        df = df.join(other.select(*extra), on=on, how="left")
    return df, target


def build_feature_table(sources: DailySources, keys: Sequence[str] = ()) -> DataFrame:
    """The daily feature table: signals, index, calendar, history and label.

    Steps: align the sources; zero-fill gaps and absent signals; log and tone
    transforms; the pressure index (news or page-view formula, by base);
    calendar parts; one-day lags and trailing 7-row means of eight signals;
    the next row's score, its linear 0.75 quantile per series and the label.
    The last row of each series has no next day and is dropped; remaining
    gaps become 0.
    """
    keys = list(keys)
    df, target = align_sources(sources, keys)
    numeric = [
        f.name
        for f in df.schema.fields
        if f.name not in keys and f.name != "date" and f.dataType.typeName() != "string"
    ]
    df = df.na.fill(0, subset=numeric)
    absent = {c for c in LAG_SOURCES if c not in df.columns} - {"negative_tone", "media_pressure_score"}
    if "avg_tone" in absent:
        absent.add("negative_tone")
    for col in ("volume", "avg_tone", "wiki_pageviews_total", "wiki_revision_count"):
        if col not in df.columns:
            df = df.withColumn(col, F.lit(0.0))
    df = df.withColumns(
        {
            "log_volume": F.log1p(F.col("volume").cast("double")),
            "negative_tone": F.greatest(-F.col("avg_tone").cast("double"), F.lit(0.0)),
            "log_wiki_pageviews": F.log1p(F.col("wiki_pageviews_total").cast("double")),
            "log_wiki_revisions": F.log1p(F.col("wiki_revision_count").cast("double")),
        }
    )
    weights = NEWS_WEIGHTS if target == NEWS_TARGET else VIEWS_WEIGHTS
    df = df.withColumn("pressure_score", weighted_index(weights, keys))
    df = df.withColumns(
        {
            "media_pressure_score": F.col("pressure_score"),
            "escalation_score": F.col("pressure_score"),
        }
    )
    df = calendar_parts(df, keys)
    g, w = _series(keys)
    for col in LAG_SOURCES:
        if col not in df.columns:
            df = df.withColumn(col, F.lit(0).cast("bigint"))
    lagged = {}
    for col in LAG_SOURCES:
        # Spark cannot evaluate a lag over a constant.
        lagged[f"{col}_lag1"] = F.lit(0.0) if col in absent else F.lag(col, 1).over(w)
        lagged[f"{col}_7d_avg"] = F.lit(0.0) if col in absent else F.avg(col).over(w.rowsBetween(-7, -1))
    df = df.withColumns(lagged)
    df = df.withColumn("target_next_day_score", F.lead("media_pressure_score", 1).over(w))
    df = df.withColumn(
        "target_threshold_q75", F.percentile("target_next_day_score", 0.75).over(g)
    )
    df = df.withColumns(
        {
            LABEL: (F.col("target_next_day_score") >= F.col("target_threshold_q75")).cast("int"),
            "target_source": F.lit(target),
        }
    )
    df = df.where(F.col("target_next_day_score").isNotNull())
    df = df.na.fill(0, subset=list(lagged))
    ordered = [c for c in df.columns if c not in (LABEL, "target_threshold_q75", "target_source")]
    return df.select(*ordered, LABEL, "target_threshold_q75", "target_source")


def pressure_series(
    df: DataFrame, keys: Sequence[str], components: Sequence[tuple[str, float]], keep_last: bool = False
) -> DataFrame:
    """Score each series and add its lag, trailing mean and next-day label.

    ``score`` is the weighted min-max index within the series; ``score_lag1``
    the previous row's; ``score_7d_avg`` the mean of up to 7 previous rows;
    ``next_score`` the next row's; ``threshold`` the linear 0.75 quantile of
    ``next_score`` in the series; ``label`` 1 when ``next_score`` reaches it.
    The last row of each series, which has no label yet, is dropped unless
    ``keep_last``.  Series never affect each other.
    """
    g, w = _series(keys)
    df = df.withColumn("score", weighted_index(components, keys))
    df = df.withColumns(
        {
            "score_lag1": F.lag("score", 1).over(w),
            "score_7d_avg": F.avg("score").over(w.rowsBetween(-7, -1)),
            "next_score": F.lead("score", 1).over(w),
        }
    )
    df = df.withColumn("threshold", F.percentile("next_score", 0.75).over(g))
    df = df.withColumn("label", (F.col("next_score") >= F.col("threshold")).cast("int"))
    return df if keep_last else df.where(F.col("next_score").isNotNull())


def autoregressive_frame(
    df: DataFrame, keys: Sequence[str] = (), y: str = "media_pressure_score"
) -> DataFrame:
    """Four lags, two trailing means, two lagged differences and calendar parts.

    For row t: lags of rows t-1, t-3, t-7, t-14; means of up to 7 and 14 rows
    before t; ``y[t-1] - y[t-2]`` and ``y[t-1] - y[t-8]``; weekday (Monday 0),
    month and days since the series' first date.  Rows with a missing
    feature (the first 14 of each series) are dropped.
    """
    keys = list(keys)
    g, w = _series(keys)

    def lag(n: int) -> Column:
        return F.lag(y, n).over(w)

    out = df.select(
        *keys,
        "date",
        F.col(y).cast("double").alias(y),
        lag(1).cast("double").alias("score_lag1"),
        lag(3).cast("double").alias("score_lag3"),
        lag(7).cast("double").alias("score_lag7"),
        lag(14).cast("double").alias("score_lag14"),
        F.avg(y).over(w.rowsBetween(-7, -1)).alias("score_rolling_7"),
        F.avg(y).over(w.rowsBetween(-14, -1)).alias("score_rolling_14"),
        (lag(1) - lag(2)).cast("double").alias("score_delta_1"),
        (lag(1) - lag(8)).cast("double").alias("score_delta_7"),
        F.weekday("date").alias("day_of_week"),
        F.month("date").alias("month"),
        F.datediff(F.col("date"), F.min("date").over(g)).alias("days_since_start"),
    )
    return out.na.drop(subset=list(AR_FEATURES))


def chronological_split(
    features: DataFrame, ar_frame: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Mark rows as train or test for the classifiers and the forecaster.

    Classifiers: the first ``floor(0.8 n)`` rows train.  Forecaster: the
    first ``max(30, floor(0.8 m))`` rows of the autoregressive frame train;
    dates absent from that frame get null.
    """
    keys = list(keys)
    g, w = _series(keys)
    cls = features.select(
        *keys,
        "date",
        F.row_number().over(w).cast("bigint").alias("row_number"),
        F.count("*").over(g).alias("n"),
    ).withColumn(
        "classifier_split",
        F.when(F.col("row_number") <= F.floor(F.col("n") * 0.8), "train").otherwise("test"),
    )
    fc = ar_frame.select(
        *keys,
        "date",
        F.row_number().over(w).alias("ar_row"),
        F.count("*").over(g).alias("m"),
    ).withColumn(
        "forecast_split",
        F.when(
            F.col("ar_row") <= F.greatest(F.lit(30), F.floor(F.col("m") * 0.8)), "train"
        ).otherwise("test"),
    )
    return cls.join(fc.select(*keys, "date", "forecast_split"), [*keys, "date"], "left").select(
        *keys, "date", "row_number", "classifier_split", "forecast_split"
    )


def with_split(features: DataFrame, keys: Sequence[str] = (), train_share: float = 0.8):
    """Add ``is_train``: the first ``floor(train_share * n)`` rows per series."""
    g, w = _series(list(keys))
    return features.withColumn(
        "is_train",
        F.row_number().over(w) <= F.floor(F.count("*").over(g) * F.lit(train_share)),
    )


def period_trends(features: DataFrame, keys: Sequence[str] = (), y="media_pressure_score"):
    """Weekly and monthly change of the score, its two-week mean and last value.

    Rows count, not calendar days: weekly compares the last 7 rows with the 7
    before (0 under 14 rows); monthly 30 with 30 (0 under 60 rows).
    """
    keys = list(keys)
    g = Window.partitionBy(*keys)
    ranked = features.select(
        *keys,
        F.col(y).cast("double").alias("y"),
        F.row_number().over(g.orderBy(F.col("date").desc())).alias("rn"),
    )

    def mean_between(lo, hi):
        return F.avg(F.when(F.col("rn").between(lo, hi), F.col("y")))

    agg = ranked.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.max(F.when(F.col("rn") == 1, F.col("y"))).alias("conflict_intensity"),
        (mean_between(1, 7) - mean_between(8, 14)).alias("wk"),
        (mean_between(1, 30) - mean_between(31, 60)).alias("mo"),
        mean_between(1, 14).alias("global_risk_proxy"),
    )
    return agg.select(
        *keys,
        "conflict_intensity",
        F.when(F.col("n") >= 14, F.col("wk")).otherwise(0.0).alias("weekly_trend"),
        F.when(F.col("n") >= 60, F.col("mo")).otherwise(0.0).alias("monthly_trend"),
        "global_risk_proxy",
    )


def article_series(latest_views: DataFrame, revisions: DataFrame) -> DataFrame:
    """Per (article_key, date): latest-fetch views and distinct edits.

    ``article_key`` writes the article with spaces for underscores, so the
    page-view and edit spellings of one article form one series.  A day on
    either side gives a row; the missing side is 0.
    """
    key = F.regexp_replace(F.col("article"), "_", " ")
    views = latest_views.groupBy(key.alias("article_key"), "date").agg(
        F.coalesce(F.sum("views"), F.lit(0)).alias("views")
    )
    edits = (
        revisions.where(F.col("date").isNotNull() & F.col("rev_id").isNotNull())
        .groupBy(key.alias("article_key"), "date")
        .agg(F.count_distinct("rev_id").alias("revisions"))
    )
    return views.join(edits, ["article_key", "date"], "full").select(
        "article_key",
        "date",
        F.coalesce(F.col("views"), F.lit(0)).cast("bigint").alias("views"),
        F.coalesce(F.col("revisions"), F.lit(0)).cast("bigint").alias("revisions"),
    )


def article_pressure_features(series: DataFrame, keep_last: bool = False) -> DataFrame:
    """Per-article pressure score (views 0.75, edits 0.25) with lags and label."""
    logged = series.withColumns(
        {
            "_lv": F.log1p(F.col("views").cast("double")),
            "_lr": F.log1p(F.col("revisions").cast("double")),
        }
    )
    out = pressure_series(logged, ["article_key"], (("_lv", 0.75), ("_lr", 0.25)), keep_last)
    return out.select(
        "article_key",
        "date",
        "views",
        "revisions",
        "score",
        "score_lag1",
        "score_7d_avg",
        "next_score",
        "threshold",
        "label",
    )


def query_pressure_features(news_daily: DataFrame) -> DataFrame:
    """Per news query, the news pressure score (log volume 0.7, negative tone 0.3)."""
    filled = news_daily.select(
        "query_id",
        "date",
        F.coalesce(F.col("volume"), F.lit(0.0)).alias("volume"),
        F.coalesce(F.col("avg_tone"), F.lit(0.0)).alias("avg_tone"),
    ).withColumns(
        {
            "_lv": F.log1p(F.col("volume")),
            "_nt": F.greatest(-F.col("avg_tone"), F.lit(0.0)),
        }
    )
    out = pressure_series(filled, ["query_id"], (("_lv", 0.7), ("_nt", 0.3)))
    return out.select(
        "query_id",
        "date",
        "volume",
        "avg_tone",
        "score",
        "score_lag1",
        "score_7d_avg",
        "next_score",
        "threshold",
        "label",
    )
