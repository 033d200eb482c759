import datetime as dt

import pytest
from pyspark.sql import functions as F

from signalfold.functions.scaling import minmax_all
from signalfold.operators import features


def _days(n):
    start = dt.date(2025, 1, 1)
    return [start + dt.timedelta(days=i) for i in range(n)]


def test_minmax_worked_example(spark):
    df = spark.createDataFrame([(1, 2.0), (1, 4.0), (1, 10.0), (2, 5.0), (2, 5.0)], "k int, x double")
    got = df.select("k", minmax_all(F.col("x"), ["k"]).alias("m")).orderBy("k", "m").collect()
    assert [r.m for r in got] == [0.0, 0.25, 1.0, 0.0, 0.0]


def test_pressure_series_lag_and_trailing_mean(spark):
    scores = [10.0, 20.0, 40.0, 30.0, 50.0]
    df = spark.createDataFrame(list(zip(["a"] * 5, _days(5), scores)), "k string, date date, s double")
    out = features.pressure_series(df, ["k"], [("s", 1.0)]).orderBy("date").collect()
    # scores are min-max scaled to 0, 25, 75, 50, 100; the last row has no next day
    assert [r.score for r in out] == [0.0, 25.0, 75.0, 50.0]
    assert [r.score_lag1 for r in out] == [None, 0.0, 25.0, 75.0]
    means = [None if r.score_7d_avg is None else round(r.score_7d_avg, 3) for r in out]
    assert means == [None, 0.0, 12.5, 33.333]


def test_next_day_label_threshold(spark):
    scores = [10.0, 20.0, 40.0, 30.0, 50.0]
    df = spark.createDataFrame(list(zip(["a"] * 5, _days(5), scores)), "k string, date date, s double")
    out = features.pressure_series(df, ["k"], [("s", 1.0)]).orderBy("date").collect()
    # min-max of 10..50 scaled by 100: 0, 25, 75, 50, 100; next scores 25, 75, 50, 100
    assert [r.next_score for r in out] == [25.0, 75.0, 50.0, 100.0]
    assert out[0].threshold == pytest.approx(81.25)
    assert [r.label for r in out] == [0, 0, 0, 1]


def test_autoregressive_frame_worked_example(spark):
    df = spark.createDataFrame(
        [(d, float(i + 1)) for i, d in enumerate(_days(15))], "date date, media_pressure_score double"
    )
    rows = features.autoregressive_frame(df).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.score_lag1, r.score_lag3, r.score_lag7, r.score_lag14) == (14.0, 12.0, 8.0, 1.0)
    assert (r.score_rolling_7, r.score_rolling_14) == (11.0, 7.5)
    assert (r.score_delta_1, r.score_delta_7) == (1.0, 7.0)
    assert r.days_since_start == 14


def test_keyed_series_do_not_interact(spark):
    rows = [("a", d, float(i)) for i, d in enumerate(_days(20))]
    rows += [("b", d, float((i * 7) % 5)) for i, d in enumerate(_days(12))]
    df = spark.createDataFrame(rows, "k string, date date, s double")
    both = features.pressure_series(df, ["k"], [("s", 1.0)]).where("k = 'b'").orderBy("date").collect()
    alone = features.pressure_series(df.where("k = 'b'"), ["k"], [("s", 1.0)]).orderBy("date").collect()
    assert both == alone


def test_period_trends_short_series_are_zero(spark):
    df = spark.createDataFrame(
        [(d, float(i)) for i, d in enumerate(_days(13))], "date date, media_pressure_score double"
    )
    r = features.period_trends(df).first()
    assert (r.weekly_trend, r.monthly_trend) == (0.0, 0.0)
    assert r.conflict_intensity == 12.0
    assert r.global_risk_proxy == pytest.approx(6.0)
