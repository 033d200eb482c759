"""Intelligence jobs: regimes, anomalies, forecasts, explanations, alerts, summary."""

from __future__ import annotations

import datetime
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalfold import session
from signalfold.operators import alert_history as history
from signalfold.operators import alerts, anomaly, backtest, classify, explain, features, forecast, profile, regimes
from signalfold.operators.features import CLASSIFIER_FEATURES
from signalfold.operators.forest import Forest
from signalfold.operators.ranking import ranked
from signalfold.plans import model_jobs, topic_jobs
from signalfold.plans.common import Inputs
from signalfold.sources.models import SavedClassifier

ANOMALY_SIGNALS = ("media_pressure_score", "wiki_pageviews_total", "wiki_revision_count", "rss_total")
ARTICLE_FOREST_FEATURES = ("score", "score_lag1", "score_7d_avg", "day_of_week", "month")

# Default chart window of the pressure timeline (inclusive).
DEFAULT_TIMELINE_WINDOW = ("2025-01-01", "2026-05-31")


def anomaly_table(inp: Inputs) -> DataFrame:
    """Isolation-forest scores of every feature-table day, materialised once."""
    return inp.shared("anomalies", lambda: session.cut_lineage(_score_anomalies(inp)))


def _score_anomalies(inp: Inputs) -> DataFrame:
    """Isolation-forest scores of every feature-table day over eight signals."""
    themes = [f"theme_{t.name}" for t in inp.themes]
    base = inp.feature_table.select("date", *ANOMALY_SIGNALS).join(
        inp.theme_daily.select("date", *themes), "date", "left"
    )
    cols = [*ANOMALY_SIGNALS, *themes]
    base = base.select(
        "date", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols]
    )
    base = session.cut_lineage(base)
    scored = anomaly.isolation_scores(base, cols, ["date"])
    return anomaly.flag_anomalies(scored)


def forecast_table(inp: Inputs) -> DataFrame:
    """The ten-day forecast of the pressure score, materialised once."""
    return inp.shared(
        "forecast", lambda: session.cut_lineage(forecast.Forecaster.fit(inp.feature_table).forecast())
    )


def conflict_regimes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four k-means regimes of the daily signals, named, with change flags."""
    return regimes.conflict_regimes(Inputs(spark, base_dir).feature_table)


def signal_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Isolation-forest oddness of each day, flagged at the top 5%."""
    return anomaly_table(Inputs(spark, base_dir))


def autoregressive_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-day forecast of the pressure score with an error band."""
    return forecast_table(Inputs(spark, base_dir))


def _article_forecaster(inp: Inputs) -> forecast.Forecaster:
    series = features.article_pressure_features(
        features.article_series(inp.latest_views, inp.t.revisions)
    ).select("article_key", "date", "score")
    return forecast.Forecaster.fit(session.cut_lineage(series), ["article_key"], "score")


def article_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-day forecasts of every article series from one shared forest."""
    return _article_forecaster(Inputs(spark, base_dir)).forecast()


def forecast_holdout_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout error and residual deviation of every article series under the shared forest."""
    return _article_forecaster(Inputs(spark, base_dir)).errors()


def forecast_horizon_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the forecast's error grows over ten days, with lags as used and with aligned lags."""
    return forecast.horizon_errors(forecast.Forecaster.fit(Inputs(spark, base_dir).feature_table))


def _article_rows(inp: Inputs) -> DataFrame:
    """The forest's features of every article and day; the newest days have no label yet."""
    feats = features.article_pressure_features(
        features.article_series(inp.latest_views, inp.t.revisions), keep_last=True
    )
    return session.cut_lineage(
        feats.select(
            "article_key",
            "date",
            "label",
            "threshold",
            "score",
            F.coalesce("score_lag1", F.lit(0.0)).alias("score_lag1"),
            F.coalesce("score_7d_avg", F.lit(0.0)).alias("score_7d_avg"),
            F.weekday("date").alias("day_of_week"),
            F.month("date").alias("month"),
        )
    )


def _article_forest(rows: DataFrame) -> tuple[Forest, DataFrame]:
    """One balanced forest over all articles, and the holdout rows."""
    split = features.with_split(rows.where("label is not null").drop("threshold"), ["article_key"])
    model = classify.fit_forest(split.where("is_train"), ARTICLE_FOREST_FEATURES, "label")
    return model, split.where(~F.col("is_train"))


def article_next_day_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One balanced forest over all article series for the next-day label."""
    model, holdout = _article_forest(_article_rows(Inputs(spark, base_dir)))
    return model.probability(holdout).select(
        "article_key",
        "date",
        F.col("label").cast("int").alias("label"),
        "probability",
        (F.col("probability") >= 0.5).cast("int").alias("prediction"),
    )


def article_watchlist(spark: SparkSession, base_dir: str) -> DataFrame:
    """All articles by the probability of top-quartile attention on the day after their newest one."""
    rows = _article_rows(Inputs(spark, base_dir))
    model, _ = _article_forest(rows)
    newest = model.probability(rows.where("label is null"))
    return ranked(newest, F.col("probability").desc(), F.col("article_key").asc()).select(
        "article_key", "date", F.date_add("date", 1).alias("target_date"), "score", "threshold", "probability", "rank"
    )


def attributions_on(feature_table: DataFrame, model: SavedClassifier | None) -> DataFrame:
    """Tree SHAP attributions of a forest's probability for the latest day; no rows for other models."""
    if model is None or model.kind != "forest":
        return feature_table.sparkSession.createDataFrame(
            [], "feature string, value double, shap_value double, abs_shap double"
        )
    last = alerts.last_row_by_date(feature_table)
    out = explain.attributions(last, explain.trees_of(model.model), model.features)
    return out.select("feature", "value", "shap_value", "abs_shap")


def latest_attributions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attributions of the saved forest for the latest day; no rows without a forest."""
    return attributions_on(Inputs(spark, base_dir).feature_table, model_jobs.saved_model(spark, base_dir))


def drivers_of(feature_table: DataFrame, attributions: DataFrame, importances: DataFrame) -> DataFrame:
    """The six features with the largest attributions as text, else the most important ones."""
    shown = F.format_string("%.3f", F.col("value")).alias("value")
    if attributions.isEmpty():
        values = alerts.last_row_by_date(feature_table).select(
            F.inline(
                F.array(
                    *[
                        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
                        for f in CLASSIFIER_FEATURES
                    ]
                )
            )
        )
        ranked = importances.join(values, "feature", "left").where(F.col("rank") <= 6)
        return ranked.select("rank", "feature", shown, F.lit("higher").alias("effect"))
    order = Window.orderBy(F.col("abs_shap").desc(), F.col("feature").asc())
    top = attributions.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= 6)
    effect = F.when(F.col("shap_value") > 0, "higher").otherwise("lower").alias("effect")
    return top.select("rank", "feature", shown, effect)


def top_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six features that push the latest prediction most, as text."""
    table = Inputs(spark, base_dir).feature_table
    model = model_jobs.saved_model(spark, base_dir)
    explained = session.cut_lineage(attributions_on(table, model))
    return drivers_of(table, explained, model_jobs.importance_table(spark, model))


@dataclass
class Findings:
    """The tables that alerts and the summary quote, each materialised."""

    feature_table: DataFrame
    probability: DataFrame
    anomalies: DataFrame
    forecast: DataFrame
    regions: DataFrame
    themes: DataFrame
    alert_levels: DataFrame

    @staticmethod
    def of(spark: SparkSession, base_dir: str) -> Findings:
        inp = Inputs(spark, base_dir)
        return Findings(
            feature_table=inp.feature_table,
            probability=model_jobs.latest_probability(inp.feature_table, model_jobs.saved_model(spark, base_dir)),
            anomalies=anomaly_table(inp),
            forecast=forecast_table(inp),
            regions=session.cut_lineage(topic_jobs.build_region_snapshot(inp)),
            themes=theme_signals(inp),
            alert_levels=inp.t.alert_levels,
        )


def theme_signals(inp: Inputs) -> DataFrame:
    """The latest count of every theme and its place in the theme's history, materialised."""
    return session.cut_lineage(profile.latest_theme_signals(inp.theme_daily, [t.name for t in inp.themes]))


def alerts_on(found: Findings) -> DataFrame:
    """Up to five rule-based alerts stamped with the dataset's last date."""
    return alerts.build_alerts(
        F.col("last_date"),
        found.probability.select("probability").scalar(),
        alerts.latest_anomaly(found.anomalies),
        alerts.top_region(found.regions),
        found.themes,
        alerts.forecast_peak(found.forecast),
        found.alert_levels,
        found.feature_table.agg(F.max("date").alias("last_date")),
    )


def build_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to five rule-based alerts stamped with the dataset's last date."""
    return alerts_on(Findings.of(spark, base_dir))


def alert_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The outlook alert of every day since the first backtest month, as known then, and whether it came true."""
    inp = Inputs(spark, base_dir)
    table = inp.feature_table
    themes = session.cut_lineage(inp.theme_daily)
    names = [*ANOMALY_SIGNALS, *(c for c in themes.columns if c != "date")]
    intensity = session.cut_lineage(history.intensity_so_far(table, themes, "theme_military"))

    def emitted(month: datetime.date) -> DataFrame:
        known = session.cut_lineage(backtest.as_known_before(table, month))
        outlook = model_jobs.Classifiers(known.where("is_train or is_test")).forest
        signals = known.join(themes, "date", "left").select(
            "date", *(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in names)
        )
        odd = history.odd_days(session.cut_lineage(signals), names, month)
        return session.cut_lineage(history.outlook_alerts(outlook, odd, intensity))

    with ThreadPoolExecutor(4) as pool:
        months = list(pool.map(emitted, backtest.test_months(table)))
    return reduce(DataFrame.unionByName, months, spark.createDataFrame([], history.SCHEMA))


def executive_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row summary of threat level, probability, trends, regions, themes and peaks."""
    return summary_on(Findings.of(spark, base_dir))


def summary_on(found: Findings) -> DataFrame:
    """One row that sums up the findings."""
    ft, prob, themes = found.feature_table, found.probability, found.themes
    anom = alerts.latest_anomaly(found.anomalies)
    region = alerts.top_region(found.regions)
    peak = alerts.forecast_peak(found.forecast)
    trends = features.period_trends(ft)
    last = alerts.last_row_by_date(ft).select(
        F.col("date").alias("last_date"),
        F.col("media_pressure_score").alias("last_score"),
        F.col("target_threshold_q75").alias("score_threshold"),
    )
    p = F.coalesce(prob.select("probability").scalar(), F.lit(0.0))
    flag = F.coalesce(anom.select("flag").scalar(), F.lit(False))
    military = F.coalesce(alerts.theme_value(themes, "military", "scaled"), F.lit(0.0))
    row = last.select(
        "*",
        alerts.alert_level(p, flag, military).alias("level"),
        p.alias("escalation_probability"),
        F.coalesce(prob.select("confidence").scalar(), F.lit(0.0)).alias("model_confidence"),
        trends.select("conflict_intensity").scalar().alias("conflict_intensity"),
        trends.select("weekly_trend").scalar().alias("weekly_trend"),
        trends.select("monthly_trend").scalar().alias("monthly_trend"),
        trends.select("global_risk_proxy").scalar().alias("global_risk_proxy"),
        F.coalesce(region.select("region").scalar(), F.lit("N/D")).alias("regional_hotspot"),
        F.coalesce(region.select("risk").scalar(), F.lit(0.0)).alias("regional_risk_proxy"),
        *[
            F.coalesce(alerts.theme_value(themes, t, "latest_count"), F.lit(0))
            .cast("bigint")
            .alias(f"{t}_signal")
            for t in ("military", "energy", "diplomacy", "risk")
        ],
        flag.alias("anomaly_flag"),
        F.coalesce(anom.select("score").scalar(), F.lit(0.0)).alias("anomaly_score"),
        peak.select("peak").scalar().alias("f_peak"),
        peak.select("date").scalar().alias("f_date"),
    )
    styled = alerts.with_level_style(row, found.alert_levels)
    return styled.select(
        F.col("label").alias("threat_level"),
        F.col("color").alias("threat_color"),
        "escalation_probability",
        "model_confidence",
        "conflict_intensity",
        "weekly_trend",
        "monthly_trend",
        "global_risk_proxy",
        "regional_hotspot",
        "regional_risk_proxy",
        "military_signal",
        "energy_signal",
        "diplomacy_signal",
        "risk_signal",
        "anomaly_flag",
        "anomaly_score",
        F.coalesce(F.col("f_peak"), F.col("last_score")).alias("forecast_peak"),
        F.date_format(F.coalesce(F.col("f_date"), F.col("last_date")), "yyyy-MM-dd").alias(
            "forecast_peak_date"
        ),
        "score_threshold",
    )


def pressure_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score and threshold in the default window, flagged anomalies and the forecast."""
    inp = Inputs(spark, base_dir)
    lo, hi = DEFAULT_TIMELINE_WINDOW
    ft = inp.feature_table.where(
        F.col("date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))
    )
    score = ft.select("date", F.lit("score").alias("series"), F.col("media_pressure_score").alias("value"))
    threshold = ft.select(
        "date", F.lit("threshold").alias("series"), F.col("target_threshold_q75").alias("value")
    )
    anomalies = anomaly_table(inp).where("anomaly_flag").select(
        "date", F.lit("anomaly").alias("series"), F.col("media_pressure_score").alias("value")
    )
    fc = forecast_table(inp).select(
        "date", F.lit("forecast").alias("series"), F.col("forecast_score").alias("value")
    )
    return score.unionByName(threshold).unionByName(anomalies).unionByName(fc)
