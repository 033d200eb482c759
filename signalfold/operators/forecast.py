"""Short-horizon forecasts of the pressure score from its own lags.

One forest regressor is fitted over the training rows of every series. A forecast
starts from a state, the last 15 values of a series, and feeds its own predictions
back day by day. States do not depend on each other, so any number of series, or of
starting days within them, are forecast in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalfold import session
from signalfold.functions.scaling import clamp01
from signalfold.operators import forest
from signalfold.operators.features import AR_FEATURES, autoregressive_frame

FOREST_TREES = 400
FOREST_MIN_LEAF = 3
HORIZON = 10
HISTORY = 15
Z = 1.96


def forecast_band(f: Column, sigma: Column) -> dict[str, Column]:
    """Clip ``f +- 1.96 sigma`` to [0, 100] and place ``f`` inside the band.

    The position is 0.5 unless a bound is clipped, and 0.5 at zero width.
    """
    lower = F.greatest(F.lit(0.0), f - F.lit(Z) * sigma)
    upper = F.least(F.lit(100.0), f + F.lit(Z) * sigma)
    pos = F.coalesce(F.try_divide(f - lower, upper - lower), F.lit(0.5))
    return {
        "lower_bound": lower,
        "upper_bound": upper,
        "exceeds_threshold_prob": F.when(upper == lower, F.lit(0.5)).otherwise(clamp01(pos)),
    }


def split_rows(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mark the first ``max(30, floor(0.8 m))`` rows of each series as training."""
    g = Window.partitionBy(*keys)
    return frame.withColumn(
        "is_train",
        F.row_number().over(g.orderBy("date"))
        <= F.greatest(F.lit(30), F.floor(F.count("*").over(g) * 0.8)),
    )


def fit_regressor(train: DataFrame, label: str, seed: int = 42) -> forest.Forest:
    """Forest regressor on the autoregressive features (all features per split)."""
    return forest.fit_forest(train, AR_FEATURES, label, FOREST_TREES, FOREST_MIN_LEAF, seed=seed)


def _lag_features(history: np.ndarray, ahead: int) -> list[np.ndarray]:
    """The lag features of ``AR_FEATURES`` from each series' last 15 values, oldest first.

    With ``ahead`` 0 they are those of the last row itself, so its value is not used
    and ``score_lag1`` is the value before it; with 1, those of the row that follows.
    """
    def lag(n: int) -> np.ndarray:
        return history[:, HISTORY - 1 - n + ahead]

    def mean(n: int) -> np.ndarray:
        return history[:, HISTORY - 1 - n + ahead : HISTORY - 1 + ahead].mean(axis=1)

    return [lag(1), lag(3), lag(7), lag(14), mean(7), mean(14), lag(1) - lag(2), lag(1) - lag(8)]


def forecast_states(
    model: forest.Forest, states: DataFrame, horizon: int = HORIZON, aligned: bool = False
) -> DataFrame:
    """Forecast ``horizon`` days from every state; adds ``step``, ``date`` and ``forecast_score``.

    A state has ``last_date``, the series' ``first_date`` and its last 15 values as
    ``history``. Each step appends its prediction to the history of the next, so a
    state needs nothing but itself and the model, and all steps run in one task.
    ``aligned`` takes the forecast day's own lags instead of the latest row's.
    """
    shared = states.sparkSession.sparkContext.broadcast(model.nodes)
    steps = F.sequence(F.lit(1), F.lit(horizon))

    def calendar(of) -> Column:
        return F.transform(steps, lambda h: of(F.date_add("last_date", h)).cast("double"))

    @F.pandas_udf("array<double>")
    def recursed(history: pd.Series, weekday: pd.Series, month: pd.Series, days: pd.Series) -> pd.Series:
        known = np.stack(history.to_list()).astype(float)
        dates = [np.stack(part.to_list()) for part in (weekday, month, days)]
        for step in range(horizon):
            row = [*_lag_features(known[:, -HISTORY:], int(aligned)), *(part[:, step] for part in dates)]
            known = np.column_stack([known, shared.value.predict(np.column_stack(row))])
        return pd.Series(list(known[:, HISTORY:]))

    forecasts = recursed(
        "history",
        calendar(F.weekday),
        calendar(F.month),
        calendar(lambda day: F.datediff(day, F.col("first_date"))),
    )
    kept = [c for c in states.columns if c != "history"]
    return (
        states.select(*kept, F.posexplode(forecasts).alias("step", "forecast_score"))
        .withColumn("step", F.col("step") + 1)
        .withColumn("date", F.expr("date_add(last_date, step)"))
    )


def series_states(series: DataFrame, keys: Sequence[str], y: str) -> DataFrame:
    """A state of :func:`forecast_states` for every row that ends 15 values of its series."""
    g = Window.partitionBy(*keys)
    recent = F.collect_list(F.col(y).cast("double")).over(g.orderBy("date").rowsBetween(1 - HISTORY, 0))
    return series.select(
        *keys,
        F.col("date").alias("last_date"),
        F.min("date").over(g).alias("first_date"),
        F.max("date").over(g).alias("series_end"),
        recent.alias("history"),
    ).where(F.size("history") == HISTORY)


def holdout_errors(model: forest.Forest, frame: DataFrame, keys: Sequence[str], y: str) -> DataFrame:
    """Per series: training and holdout rows, and the error and deviation of holdout residuals.

    Only holdout rows pass through the model; training rows are just counted.
    """
    held = model.predict(frame.where(~F.col("is_train")))
    scored = held.select(*keys, "is_train", (F.col(y) - F.col("prediction")).alias("residual")).unionByName(
        frame.where("is_train").select(*keys, "is_train", F.lit(None).cast("double").alias("residual"))
    )
    zero = F.lit(0.0)
    return scored.groupBy(*keys).agg(
        F.count_if("is_train").alias("train_rows"),
        F.count("residual").alias("holdout_rows"),
        F.coalesce(F.avg(F.abs("residual")), zero).alias("model_mae"),
        F.coalesce(F.stddev_pop("residual"), zero).alias("sigma"),
    )


@dataclass
class Forecaster:
    """The autoregressive rows of all series and the forest fitted on their training part."""

    series: DataFrame
    keys: list[str]
    y: str
    frame: DataFrame
    model: forest.Forest

    @staticmethod
    def fit(series: DataFrame, keys: Sequence[str] = (), y: str = "media_pressure_score", seed: int = 42):
        frame = session.cut_lineage(split_rows(autoregressive_frame(series, keys, y), keys))
        return Forecaster(series, list(keys), y, frame, fit_regressor(frame.where("is_train"), y, seed))

    def errors(self) -> DataFrame:
        return holdout_errors(self.model, self.frame, self.keys, self.y)

    def forecast(self, horizon: int = HORIZON) -> DataFrame:
        """The days after each series' last one, with a band from its holdout residuals."""
        last = series_states(self.series, self.keys, self.y).where("last_date = series_end")
        out, errors = forecast_states(self.model, last, horizon), self.errors()
        joined = out.join(errors, self.keys) if self.keys else _attach_scalar(out, errors)
        band = forecast_band(F.col("forecast_score"), F.col("sigma"))
        return joined.select(
            *self.keys,
            "date",
            "forecast_score",
            band["lower_bound"].alias("lower_bound"),
            band["upper_bound"].alias("upper_bound"),
            "model_mae",
            band["exceeds_threshold_prob"].alias("exceeds_threshold_prob"),
        )


def horizon_errors(forecaster: Forecaster, horizon: int = HORIZON) -> DataFrame:
    """Forecast error by number of days ahead, from every holdout day of every series.

    ``lags`` is ``stale`` for lags of the latest known row, as :meth:`Forecaster.forecast`
    takes them, and ``aligned`` for the forecast day's own. ``naive_mae`` is the error of
    repeating the last known value.
    """
    keys, y = forecaster.keys, forecaster.y
    origins = forecaster.frame.where(~F.col("is_train")).select(*keys, F.col("date").alias("last_date"))
    states = session.cut_lineage(
        series_states(forecaster.series, keys, y).join(origins, [*keys, "last_date"], "left_semi")
    )
    known = forecaster.series.select(*keys, "date", F.col(y).cast("double").alias("actual"))
    measured = None
    for lags in ("stale", "aligned"):
        made = forecast_states(
            forecaster.model, states.withColumn("start", F.element_at("history", -1)), horizon, lags == "aligned"
        )
        compared = made.join(known, [*keys, "date"]).select(
            F.lit(lags).alias("lags"),
            "step",
            F.abs(F.col("forecast_score") - F.col("actual")).alias("error"),
            F.abs(F.col("start") - F.col("actual")).alias("naive"),
        )
        measured = compared if measured is None else measured.unionAll(compared)
    every = states.sparkSession.range(1, horizon + 1).select(
        F.explode(F.array(F.lit("stale"), F.lit("aligned"))).alias("lags"), F.col("id").cast("int").alias("horizon")
    )
    summed = measured.groupBy("lags", F.col("step").alias("horizon")).agg(
        F.count("*").alias("forecasts"), F.avg("error").alias("mae"), F.avg("naive").alias("naive_mae")
    )
    return every.join(summed, ["lags", "horizon"], "left").select(
        "lags", "horizon", F.coalesce("forecasts", F.lit(0)).cast("bigint").alias("forecasts"), "mae", "naive_mae"
    )


def _attach_scalar(out: DataFrame, errors: DataFrame) -> DataFrame:
    """Attach the one-row error summary of a single series as scalar subqueries."""
    return out.withColumns(
        {name: errors.select(name).scalar() for name in ("model_mae", "sigma")}
    )
