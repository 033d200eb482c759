"""Forests and forecasts against plain recursions."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from signalfold.operators import forecast, forest


def _plain_tree(codes, y, weight, min_leaf, rows):
    """The tree as nested tuples, found by trying every split of every node."""
    total = weight[rows].sum()
    mean = (weight * y)[rows].sum() / total
    best = None
    for f in range(codes.shape[1]):
        for code in np.unique(codes[rows, f])[:-1]:
            low = codes[rows, f] <= code
            if min(low.sum(), (~low).sum()) < min_leaf:
                continue
            parts = [(weight * y)[part].sum() ** 2 / weight[part].sum() for part in (rows[low], rows[~low])]
            gain = sum(parts) - total * mean**2
            if gain > 1e-9 and (best is None or gain > best[0] + 1e-9):
                best = gain, f, code, low
    if best is None:
        return round(float(mean), 9)
    _, f, code, low = best
    return f, int(code), *(_plain_tree(codes, y, weight, min_leaf, part) for part in (rows[low], rows[~low]))


def _nested(tree, at=0):
    if tree["feature"][at] < 0:
        return round(float(tree["value"][at]), 9)
    left = tree["left"][at]
    return int(tree["feature"][at]), int(tree["threshold"][at]), _nested(tree, left), _nested(tree, left + 1)


@pytest.mark.parametrize("binary", [False, True])
def test_a_tree_makes_the_best_split_at_every_node(binary):
    rng = np.random.default_rng(4)
    codes = rng.integers(0, 30, (140, 3)).astype(np.uint16)
    y = rng.normal(size=140) + codes[:, 1] / 8
    y = (y > 2).astype(float) if binary else y
    weight = rng.integers(1, 4, 140).astype(float)
    grown = forest.grow_tree(codes, y, weight, 4, 3, 4096, np.random.default_rng(0))
    assert _nested(grown) == _plain_tree(codes, y, weight, 4, np.arange(140))
    small = forest.grow_tree(codes, y, weight, 4, 3, 5, np.random.default_rng(0))
    assert (small["feature"] < 0).sum() == 5


def _noisy(spark, n=500):
    rng = np.random.default_rng(8)
    rows = [(i, *map(float, rng.normal(size=2)), None if i % 50 == 0 else 1.0) for i in range(n)]
    df = spark.createDataFrame(rows, "id long, a double, b double, known double")
    return df.withColumn("y", F.col("known") * (F.col("a") * 3 + F.when(F.col("b") > 0, 2).otherwise(0)))


def test_a_fit_does_not_depend_on_the_partitioning(spark):
    df = _noisy(spark)
    one = forest.fit_forest(df.repartition(1), ["a", "b"], "y", trees=12, min_leaf=3, tried=1)
    many = forest.fit_forest(df.orderBy("b").repartition(9), ["a", "b"], "y", trees=12, min_leaf=3, tried=1)
    for name in ("feature", "left", "threshold", "value"):
        assert np.array_equal(getattr(one.nodes, name), getattr(many.nodes, name))
    scored = one.predict(df.filter("y is not null")).select("y", "prediction").toPandas()
    assert ((scored.y - scored.prediction) ** 2).mean() < 0.3 * scored.y.var()
    assert one.feature_importances().sum() == pytest.approx(1) and one.feature_importances()[0] > 0.7


def test_samples_are_bounded_and_spread_over_the_rows(spark):
    df = _noisy(spark, 2000)
    model = forest.fit_forest(df, ["a"], "y", trees=30, min_leaf=1, max_rows=200)
    sampled = model.nodes.cover[model.nodes.roots]
    assert 150 < sampled.mean() < 250 and sampled.std() > 0
    with pytest.raises(ValueError):
        forest.fit_forest(df.limit(0), ["a"], "y", trees=2, min_leaf=1)


def _series(spark):
    rng = np.random.default_rng(2)
    values = {"a": 50 + 20 * np.sin(np.arange(70) / 5) + rng.normal(size=70), "b": rng.uniform(0, 90, 40), "c": np.ones(14)}
    rows = [(key, dt.date(2025, 1, 1) + dt.timedelta(days=i), float(v)) for key, ys in values.items() for i, v in enumerate(ys)]
    return spark.createDataFrame(rows, "k string, date date, y double"), values


def _plain_forecast(nodes, known, first, aligned, horizon=10):
    """Feed predictions back one day at a time; ``known`` ends at the starting day."""
    known, out = list(map(float, known)), []
    start = first + dt.timedelta(days=len(known) - 1)
    for h in range(1, horizon + 1):
        past = known if aligned else known[:-1]
        day = start + dt.timedelta(days=h)
        row = [past[-1], past[-3], past[-7], past[-14], np.mean(past[-7:]), np.mean(past[-14:])]
        row += [past[-1] - past[-2], past[-1] - past[-8], day.weekday(), day.month, (day - first).days]
        known.append(float(nodes.predict(np.array([row]))[0]))
        out.append(known[-1])
    return out


def test_forecasts_and_their_errors_equal_a_plain_recursion(spark):
    series, values = _series(spark)
    model = forecast.Forecaster.fit(series, ["k"], "y")
    nodes, first = model.model.nodes, dt.date(2025, 1, 1)
    got = {}
    for row in model.forecast().orderBy("date").collect():
        got.setdefault(row["k"], []).append(row)
    assert set(got) == {"a", "b"}
    for key, rows in got.items():
        assert [r["date"] for r in rows] == [first + dt.timedelta(days=len(values[key]) + h) for h in range(10)]
        assert [r["forecast_score"] for r in rows] == pytest.approx(_plain_forecast(nodes, values[key], first, False))
    errors = {r["k"]: r for r in model.errors().collect()}
    assert [(errors[k]["train_rows"], errors[k]["holdout_rows"]) for k in "ab"] == [(44, 12), (26, 0)]
    assert errors["b"]["sigma"] == 0 and got["b"][0]["lower_bound"] == got["b"][0]["forecast_score"]
    assert got["a"][0]["model_mae"] == errors["a"]["model_mae"] > 0

    found = {(r["lags"], r["horizon"]): r for r in forecast.horizon_errors(model).collect()}
    assert len(found) == 20
    ys = values["a"]
    for lags in ("stale", "aligned"):
        misses = {h: [] for h in range(1, 11)}
        for origin in range(58, 70):
            for h, value in enumerate(_plain_forecast(nodes, ys[: origin + 1], first, lags == "aligned"), 1):
                if origin + h < 70:
                    misses[h].append((abs(value - ys[origin + h]), abs(ys[origin] - ys[origin + h])))
        for h, pairs in misses.items():
            row = found[lags, h]
            assert row["forecasts"] == len(pairs)
            assert (row["mae"], row["naive_mae"]) == pytest.approx(tuple(np.mean(pairs, axis=0)))


def test_a_reloaded_classifier_scores_as_before(spark, tmp_path):
    from signalfold.operators import classify
    from signalfold.sources.models import SavedClassifier, load_classifier

    df = _noisy(spark).withColumn("label", (F.col("a") > 0).cast("int")).select("id", "a", "b", "label")
    scaler = classify.fit_scaler(df, ["a", "b"])
    logistic = classify.fit_logistic(df, scaler, "label")
    models = [
        SavedClassifier("f", "forest", ["a", "b"], "label", scaler, model=classify.fit_forest(df, ["a", "b"], "label", trees=10)),
        SavedClassifier("l", "logistic", ["a", "b"], "label", scaler, model=logistic.model, used=logistic.used),
    ]
    for saved in models:
        path = str(tmp_path / saved.kind)
        saved.save(spark, path)
        before = saved.score(df).select("id", "probability", "prediction").collect()
        after = load_classifier(spark, path).score(df).select("id", "probability", "prediction").collect()
        assert sorted(before) == sorted(after) and len({r["prediction"] for r in after}) == 2
    assert load_classifier(spark, str(tmp_path / "none")) is None


def test_only_holdout_rows_are_scored_for_a_forecast_band(spark):
    from signalfold.operators import forecast

    class Half:
        def predict(self, df):
            assert df.where("is_train").isEmpty()
            return df.withColumn("prediction", F.col("score") / 2)

    rows = [("a", True, 8.0), ("a", False, 2.0), ("a", False, 6.0), ("b", True, 1.0)]
    frame = spark.createDataFrame(rows, "article_key string, is_train boolean, score double")
    found = forecast.holdout_errors(Half(), frame, ["article_key"], "score").collect()
    assert sorted(map(tuple, found)) == [("a", 1, 2, 2.0, 1.0), ("b", 1, 0, 0.0, 0.0)]
