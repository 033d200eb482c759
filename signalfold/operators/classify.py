"""Next-day classifiers on the daily feature table, and their evaluation.

Five models are compared on a chronological holdout: the majority class, an
L2 logistic regression and a ridge classifier (both class-balanced, on
standardised features), seven nearest neighbours, and a class-balanced
random forest.  Fits are distributed Spark jobs; only model parameters (a
few dozen numbers, or an MLlib model) ever reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalfold.operators import forest

BASELINE = "Dummy majority baseline"
LOGISTIC = "Logistic Regression"
RIDGE = "Ridge Classifier"
KNN = "KNN Classifier"
FOREST = "Random Forest"
MODEL_ORDER = (BASELINE, LOGISTIC, RIDGE, KNN, FOREST)

# Random forest settings of the next-day classifier.
FOREST_TREES = 300
FOREST_MIN_LEAF = 5
SEED = 42
KNN_K = 7
# Rows per side of one nearest-neighbour block (a pandas task's working set).
KNN_BLOCK_ROWS = 20000


# --- scaling and weights -------------------------------------------------------


@dataclass
class Scaler:
    """Training means and population deviations (0 replaced by 1)."""

    features: list[str]
    mean: list[float]
    scale: list[float]

    def columns(self, prefix: str = "") -> list:
        return [
            ((F.col(f).cast("double") - F.lit(m)) / F.lit(s)).alias(prefix + f)
            for f, m, s in zip(self.features, self.mean, self.scale)
        ]

    def table(self, spark) -> DataFrame:
        return spark.createDataFrame(
            list(zip(self.features, self.mean, self.scale)), "feature string, mean double, scale double"
        )


def fit_scaler(train: DataFrame, features: Sequence[str]) -> Scaler:
    """Mean and population deviation of each feature over the training rows."""
    aggs = []
    for i, f in enumerate(features):
        aggs += [F.avg(F.col(f).cast("double")).alias(f"m{i}"), F.stddev_pop(F.col(f).cast("double")).alias(f"s{i}")]
    row = train.agg(*aggs).first()
    means = [float(row[f"m{i}"] or 0.0) for i in range(len(features))]
    scales = []
    for i in range(len(features)):
        s = row[f"s{i}"]
        scales.append(1.0 if s is None or s == 0.0 or math.isnan(s) else float(s))
    return Scaler(list(features), means, scales)


def class_weights(train: DataFrame, label: str = "label") -> DataFrame:
    """``n / (2 * n_class)`` per label value present in training rows."""
    total = Window.partitionBy()
    return (
        train.groupBy(F.col(label).cast("int").alias("label"))
        .agg(F.count("*").cast("bigint").alias("rows"))
        .withColumn("weight", F.sum("rows").over(total) / (F.lit(2.0) * F.col("rows")))
    )


def with_weights(train: DataFrame, label: str = "label") -> DataFrame:
    """Attach the balanced weight of each training row's class."""
    w = class_weights(train, label).select(F.col("label").alias("_l"), "weight")
    return train.join(F.broadcast(w), F.col(label).cast("int") == F.col("_l")).drop("_l")


# --- models ---------------------------------------------------------------------------


def majority_baseline(train: DataFrame, test: DataFrame, label: str = "label") -> DataFrame:
    """The most frequent training label (0 on a tie) for every holdout row.

    ``probability`` is the training share of label 1.
    """
    stats = train.agg(
        F.avg(F.col(label).cast("double")).alias("share"),
        F.sum(F.col(label).cast("int")).alias("pos"),
        F.count("*").alias("n"),
    ).first()
    share = float(stats["share"] or 0.0)
    pred = 1 if (stats["pos"] or 0) * 2 > (stats["n"] or 0) else 0
    return test.select(
        "date",
        F.col(label).cast("int").alias("label"),
        F.lit(share).alias("probability"),
        F.lit(pred).alias("prediction"),
    )


def _assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="keep").transform(df)


def varying(scaler: Scaler, train: DataFrame) -> list[str]:
    """Features that are not constant over the training rows."""
    aggs = [(F.min(f) != F.max(f)).alias(f"v{i}") for i, f in enumerate(scaler.features)]
    row = train.agg(*aggs).first()
    return [f for i, f in enumerate(scaler.features) if row[f"v{i}"]]


@dataclass
class LogisticModel:
    """Balanced L2 logistic regression on standardised features."""

    scaler: Scaler
    used: list[str]
    model: object  # pyspark LogisticRegressionModel

    def score(self, df: DataFrame) -> DataFrame:
        z = df.select("*", *self.scaler.columns("z_"))
        if not self.used:
            return df.withColumn("probability", F.lit(0.5))
        scored = self.model.transform(_assemble(z, ["z_" + f for f in self.used]))
        return scored.withColumn(
            "probability", vector_to_array("probability")[1]
        ).select(*df.columns, "probability")


def fit_logistic(train: DataFrame, scaler: Scaler, label: str = "label") -> LogisticModel:
    """Minimise ``sum(w * logloss) + ||b||^2 / 2`` (intercept free).

    MLlib's objective is the weighted mean loss plus ``regParam * ||b||^2 /
    2``, so ``regParam = 1 / sum(w)``.  Balanced weights sum to the training
    row count.  Features constant in training carry no signal and are left
    out; the optimum is unchanged.
    """
    used = varying(scaler, train)
    z = with_weights(train, label).select("*", *scaler.columns("z_"))
    n = z.agg(F.sum("weight")).first()[0] or 1.0
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="_y",
        weightCol="weight",
        maxIter=1000,
        tol=1e-12,
        regParam=1.0 / n,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
    )
    data = _assemble(z.withColumn("_y", F.col(label).cast("double")), ["z_" + f for f in used])
    model = lr.fit(data) if used else None
    return LogisticModel(scaler, used, model)


@dataclass
class RidgeModel:
    """Balanced ridge classifier: targets -1/+1, margin > 0 is class 1."""

    scaler: Scaler
    intercept: float
    coefficients: list[float]

    def margin(self) -> object:
        total = F.lit(self.intercept)
        for c, f, m, s in zip(self.coefficients, self.scaler.features, self.scaler.mean, self.scaler.scale):
            total = total + F.lit(c) * ((F.col(f).cast("double") - F.lit(m)) / F.lit(s))
        return total

    def score(self, df: DataFrame) -> DataFrame:
        return df.withColumn("margin", self.margin())


def fit_ridge(train: DataFrame, scaler: Scaler, label: str = "label", alpha: float = 1.0):
    """Weighted least squares with an L2 penalty, solved from the normal equations.

    One aggregate computes ``X'WX`` and ``X'Wy`` over the training rows (the
    Gram matrix is features-by-features, whatever the row count); the small
    system is solved on the driver.
    """
    z = with_weights(train, label).select(
        *scaler.columns("z_"),
        "weight",
        F.when(F.col(label).cast("int") == 1, 1.0).otherwise(-1.0).alias("_y"),
    )
    cols = [F.lit(1.0)] + [F.col("z_" + f) for f in scaler.features]
    d = len(cols)
    aggs = []
    for i in range(d):
        for j in range(i, d):
            aggs.append(F.sum(F.col("weight") * cols[i] * cols[j]).alias(f"a{i}_{j}"))
        aggs.append(F.sum(F.col("weight") * cols[i] * F.col("_y")).alias(f"b{i}"))
    row = z.agg(*aggs).first()
    a = np.zeros((d, d))
    b = np.zeros(d)
    for i in range(d):
        b[i] = row[f"b{i}"] or 0.0
        for j in range(i, d):
            a[i, j] = a[j, i] = row[f"a{i}_{j}"] or 0.0
    penalty = np.eye(d) * alpha
    penalty[0, 0] = 0.0
    theta = np.linalg.lstsq(a + penalty, b, rcond=None)[0]
    return RidgeModel(scaler, float(theta[0]), [float(t) for t in theta[1:]])


def minmax_frame(df: DataFrame, col: str, out: str, keys: Sequence[str] = ()) -> DataFrame:
    """Min-max scale ``col`` over the frame (per ``keys``); 0 when constant."""
    g = Window.partitionBy(*keys)
    lo, hi = F.min(col).over(g), F.max(col).over(g)
    return df.withColumn(out, F.when(hi == lo, 0.0).otherwise((F.col(col) - lo) / (hi - lo)))


def ridge_predictions(model: RidgeModel, test: DataFrame, label: str = "label") -> DataFrame:
    scored = model.score(test).select(
        "date", F.col(label).cast("int").alias("label"), "margin"
    )
    scored = minmax_frame(scored, "margin", "probability")
    return scored.select(
        "date", "label", "probability", (F.col("margin") > 0).cast("int").alias("prediction"), "margin"
    )


# --- nearest neighbours ------------------------------------------------------------------

_KNN_OUT = T.StructType(
    [
        T.StructField("qid", T.LongType()),
        T.StructField("dist", T.DoubleType()),
        T.StructField("ref_date", T.DateType()),
        T.StructField("ref_label", T.IntegerType()),
    ]
)


def _block_neighbours(k: int):
    def run(queries: pd.DataFrame, refs: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or refs.empty:
            return pd.DataFrame({f.name: [] for f in _KNN_OUT.fields})
        q = np.vstack(queries["x"].to_numpy()).astype(float)
        r = np.vstack(refs["x"].to_numpy()).astype(float)
        ref_dates = refs["date"].to_numpy()
        day = pd.to_datetime(pd.Series(ref_dates)).to_numpy().astype("datetime64[D]").astype(np.int64)
        ref_labels = refs["label"].to_numpy().astype("int32")
        kk = min(k, len(r))
        qids, dists, dates, labels = [], [], [], []
        for i in range(len(q)):
            dist = np.sqrt(((r - q[i]) ** 2).sum(axis=1))
            kth = np.partition(dist, kk - 1)[kk - 1]
            cand = np.nonzero(dist <= kth)[0]
            pick = cand[np.lexsort((day[cand], dist[cand]))][:kk]
            qids.append(np.full(len(pick), queries["qid"].iloc[i], dtype=np.int64))
            dists.append(dist[pick])
            dates.append(ref_dates[pick])
            labels.append(ref_labels[pick])
        return pd.DataFrame(
            {
                "qid": np.concatenate(qids),
                "dist": np.concatenate(dists),
                "ref_date": np.concatenate(dates),
                "ref_label": np.concatenate(labels),
            }
        )

    return run


def knn_predictions(
    train: DataFrame, test: DataFrame, scaler: Scaler, label: str = "label", k: int = KNN_K
) -> DataFrame:
    """Exact ``k`` nearest training rows (Euclidean, standardised) per holdout row.

    Both sides are cut into blocks of bounded size; every (query block,
    reference block) pair meets once in a cogrouped pandas task that keeps
    each query's ``k`` best, and a final window keeps the ``k`` best over
    all blocks.  Equal distances go to the earlier training date.  No row
    pair is ever materialised as a DataFrame row.
    """
    feats = scaler.columns()
    refs = train.select(
        "date", F.col(label).cast("int").alias("label"), F.array(*feats).alias("x")
    )
    truth = F.col(label).cast("int") if label in test.columns else F.lit(None).cast("int")
    queries = test.select("date", truth.alias("label"), F.array(*feats).alias("x")).withColumn(
        "qid", F.monotonically_increasing_id()
    )
    n_ref = refs.count()
    n_q = queries.count()
    rb = max(1, math.ceil(n_ref / KNN_BLOCK_ROWS))
    qb = max(1, math.ceil(n_q / KNN_BLOCK_ROWS))
    refs_b = refs.withColumn("rblk", F.pmod(F.xxhash64("date", "x"), F.lit(rb))).withColumn(
        "qblk", F.explode(F.sequence(F.lit(0), F.lit(qb - 1)))
    )
    queries_b = queries.withColumn("qblk", F.pmod(F.col("qid"), F.lit(qb))).withColumn(
        "rblk", F.explode(F.sequence(F.lit(0), F.lit(rb - 1)))
    )
    near = (
        queries_b.select("qblk", "rblk", "qid", "x")
        .groupBy("qblk", "rblk")
        .cogroup(refs_b.select("qblk", "rblk", "date", "label", "x").groupBy("qblk", "rblk"))
        .applyInPandas(_block_neighbours(k), _KNN_OUT)
    )
    best = near.withColumn(
        "rn", F.row_number().over(Window.partitionBy("qid").orderBy("dist", "ref_date"))
    ).where(F.col("rn") <= k)
    votes = best.groupBy("qid").agg(F.avg(F.col("ref_label").cast("double")).alias("probability"))
    return queries.join(votes, "qid", "left").select(
        "date",
        "label",
        "probability",
        (F.col("probability") > 0.5).cast("int").alias("prediction"),
    )


# --- random forest -----------------------------------------------------------------------------


def fit_forest(
    train: DataFrame,
    features: Sequence[str],
    label: str = "label",
    trees: int = FOREST_TREES,
    min_leaf: int = FOREST_MIN_LEAF,
    seed: int = SEED,
    balanced: bool = True,
) -> forest.Forest:
    """Class-balanced random forest on unscaled features."""
    data = with_weights(train, label) if balanced else train.withColumn("weight", F.lit(1.0))
    return forest.fit_forest(
        data, features, label, trees, min_leaf, tried=math.isqrt(len(features)), seed=seed, weight_col="weight"
    )


def probability_predictions(scored: DataFrame, label: str = "label") -> DataFrame:
    return scored.select(
        "date",
        F.col(label).cast("int").alias("label"),
        "probability",
        (F.col("probability") >= 0.5).cast("int").alias("prediction"),
    )


# --- evaluation -------------------------------------------------------------------------------


def confusion_metrics(preds: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Confusion counts, accuracy and class-1 precision, recall and F1.

    A zero denominator gives 0.
    """
    p, y = F.col("prediction"), F.col("label")
    agg = preds.groupBy(*keys).agg(
        F.count_if((p == 1) & (y == 1)).cast("bigint").alias("tp"),
        F.count_if((p == 1) & (y == 0)).cast("bigint").alias("fp"),
        F.count_if((p == 0) & (y == 1)).cast("bigint").alias("fn"),
        F.count_if((p == 0) & (y == 0)).cast("bigint").alias("tn"),
    )

    def ratio(num, den):
        return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))

    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return agg.select(
        *keys,
        "tp",
        "fp",
        "fn",
        "tn",
        ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
        ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def roc_auc(scores: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Exact ROC AUC: share of (positive, negative) pairs ranked right, ties half.

    Rows are first grouped by distinct score, then a running count of
    negatives below each score gives every positive's wins; no pair is
    formed.  Null for a one-class holdout.
    """
    by_score = scores.groupBy(*keys, "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )
    w = Window.partitionBy(*keys).orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    ranked = by_score.withColumn("neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    agg = ranked.groupBy(*keys).agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * 0.5)).alias("wins"),
        F.sum("pos").cast("bigint").alias("positives"),
        F.sum("neg").cast("bigint").alias("negatives"),
    )
    return agg.select(
        *keys,
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("wins") / (F.col("positives") * F.col("negatives")),
        ).alias("roc_auc"),
        "positives",
        "negatives",
    )
