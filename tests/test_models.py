import numpy as np
import pytest
from pyspark.sql import functions as F

from signalfold.operators import classify


def _planted(spark, n=240, d=4, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, d))
    logit = 1.5 * x[:, 0] - 1.0 * x[:, 1] - 0.8
    y = (rng.uniform(size=n) < 1 / (1 + np.exp(-logit))).astype(int)
    import datetime as dt

    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(n)]
    rows = [(days[i], int(y[i]), *map(float, x[i])) for i in range(n)]
    cols = [f"f{j}" for j in range(d)]
    df = spark.createDataFrame(rows, "date date, label int, " + ", ".join(f"{c} double" for c in cols))
    return df, x, y, cols


def _balanced_weights(y):
    n = len(y)
    return np.where(y == 1, n / (2 * y.sum()), n / (2 * (n - y.sum())))


def _standardise(x):
    mu, sd = x.mean(0), x.std(0)
    sd[sd == 0] = 1.0
    return (x - mu) / sd


def test_logistic_matches_newton_solution(spark):
    df, x, y, cols = _planted(spark)
    scaler = classify.fit_scaler(df, cols)
    model = classify.fit_logistic(df, scaler, "label")
    got = np.array([r.probability for r in model.score(df).orderBy("date").collect()])
    z = np.hstack([np.ones((len(x), 1)), _standardise(x)])
    w = _balanced_weights(y)
    beta = np.zeros(z.shape[1])
    reg = np.eye(z.shape[1])
    reg[0, 0] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-z @ beta))
        grad = z.T @ (w * (p - y)) + reg @ beta
        hess = z.T @ (z * (w * p * (1 - p))[:, None]) + reg
        beta -= np.linalg.solve(hess, grad)
    want = 1 / (1 + np.exp(-z @ beta))
    assert np.max(np.abs(got - want)) < 1e-4


def test_ridge_matches_closed_form(spark):
    df, x, y, cols = _planted(spark)
    scaler = classify.fit_scaler(df, cols)
    model = classify.fit_ridge(df, scaler, "label")
    z = np.hstack([np.ones((len(x), 1)), _standardise(x)])
    w = _balanced_weights(y)
    t = np.where(y == 1, 1.0, -1.0)
    reg = np.eye(z.shape[1])
    reg[0, 0] = 0.0
    theta = np.linalg.solve(z.T @ (z * w[:, None]) + reg, z.T @ (w * t))
    assert model.intercept == pytest.approx(theta[0], abs=1e-8)
    assert np.allclose(model.coefficients, theta[1:], atol=1e-8)


def test_knn_matches_brute_force(spark):
    df, x, y, cols = _planted(spark, n=120)
    train, test = df.where("date < '2024-04-01'"), df.where("date >= '2024-04-01'")
    scaler = classify.fit_scaler(train, cols)
    got = {r.date: r.probability for r in classify.knn_predictions(train, test, scaler, "label").collect()}
    n_train = train.count()
    xt = (x - np.array(scaler.mean)) / np.array(scaler.scale)
    for i in range(n_train, len(x)):
        d = np.sqrt(((xt[:n_train] - xt[i]) ** 2).sum(1))
        order = np.lexsort((np.arange(n_train), d))[:7]
        import datetime as dt

        day = dt.date(2024, 1, 1) + dt.timedelta(days=i)
        assert got[day] == pytest.approx(y[order].mean())


def test_confusion_metrics_worked_example(spark):
    rows = [(1, 1)] * 23 + [(1, 0)] * 7 + [(0, 1)] * 7 + [(0, 0)] * 66
    df = spark.createDataFrame(rows, "prediction int, label int")
    r = classify.confusion_metrics(df).first()
    assert (r.tp, r.fp, r.fn, r.tn) == (23, 7, 7, 66)
    assert round(r.accuracy, 3) == 0.864 and round(r.f1, 3) == 0.767
    zero = classify.confusion_metrics(spark.createDataFrame([(0, 0)], "prediction int, label int")).first()
    assert (zero.precision, zero.recall, zero.f1) == (0.0, 0.0, 0.0)


def test_roc_auc_matches_pair_count(spark):
    rng = np.random.default_rng(5)
    s = np.round(rng.uniform(size=80), 1)
    y = (rng.uniform(size=80) < 0.4).astype(int)
    df = spark.createDataFrame([(float(a), int(b)) for a, b in zip(s, y)], "score double, label int")
    got = classify.roc_auc(df).first().roc_auc
    pos, neg = s[y == 1], s[y == 0]
    want = np.mean([(p > q) + 0.5 * (p == q) for p in pos for q in neg])
    assert got == pytest.approx(want)
    one = spark.createDataFrame([(0.3, 1), (0.5, 1)], "score double, label int")
    assert classify.roc_auc(one).first().roc_auc is None


def test_class_weights_balance(spark):
    df = spark.createDataFrame([(1,), (0,), (0,), (0,)], "label int")
    got = {r.label: r.weight for r in classify.class_weights(df).collect()}
    assert got == {0: pytest.approx(4 / 6), 1: pytest.approx(2.0)}


def test_forest_beats_baseline_on_planted_signal(spark):
    df, x, y, cols = _planted(spark, n=300)
    train, test = df.where("date < '2024-08-01'"), df.where("date >= '2024-08-01'")
    model = classify.fit_forest(train, cols, "label", trees=40)
    preds = classify.probability_predictions(model.probability(test), "label")
    f1 = classify.confusion_metrics(preds).first().f1
    base = classify.confusion_metrics(classify.majority_baseline(train, test, "label")).first().f1
    assert f1 > base
    assert preds.where(F.col("probability").isNull()).count() == 0
