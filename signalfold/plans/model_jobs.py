"""Classifier jobs: fit and compare the next-day models, save the winner, score.

The split feature table is a few hundred rows per series and is materialised
before fitting, so every fit and evaluation pass re-reads it, never the raw
tables. The models do not depend on each other and are fitted at the same time.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalfold import session
from signalfold.operators import backtest, classify, features
from signalfold.operators.features import CLASSIFIER_FEATURES, LABEL
from signalfold.plans.common import Inputs
from signalfold.sources.models import SavedClassifier, load_classifier

MODEL_NAME = "best_escalation_model"
METRICS_SCHEMA = (
    "model string, accuracy double, precision double, recall double, f1 double, roc_auc double, "
    "selected boolean, train_rows long, test_rows long"
)


class Classifiers:
    """The five next-day models, fitted on the rows of ``table`` marked ``is_train``."""

    def __init__(self, table: DataFrame):
        self.table = session.cut_lineage(table)

    @staticmethod
    def of(feature_table: DataFrame) -> Classifiers:
        """Train on the first 80% of the days and keep the rest as holdout."""
        missing = [c for c in [*CLASSIFIER_FEATURES, LABEL] if c not in feature_table.columns]
        if missing:
            raise ValueError(f"feature table lacks required columns: {missing}")
        return Classifiers(features.with_split(feature_table))

    def check_two_classes(self) -> None:
        if self.table.select(LABEL).distinct().count() < 2:
            raise ValueError("the label has a single class; no classifier can be trained")

    @cached_property
    def train(self) -> DataFrame:
        return self.table.where("is_train")

    @cached_property
    def test(self) -> DataFrame:
        return self.table.where(~F.col("is_train"))

    @cached_property
    def scaler(self) -> classify.Scaler:
        return classify.fit_scaler(self.train, CLASSIFIER_FEATURES)

    @cached_property
    def baseline(self) -> DataFrame:
        return classify.majority_baseline(self.train, self.test, LABEL)

    @cached_property
    def logistic_model(self) -> classify.LogisticModel:
        return classify.fit_logistic(self.train, self.scaler, LABEL)

    @cached_property
    def logistic(self) -> DataFrame:
        return classify.probability_predictions(self.logistic_model.score(self.test), LABEL)

    @cached_property
    def ridge_model(self) -> classify.RidgeModel:
        return classify.fit_ridge(self.train, self.scaler, LABEL)

    @cached_property
    def ridge(self) -> DataFrame:
        return classify.ridge_predictions(self.ridge_model, self.test, LABEL)

    @cached_property
    def knn(self) -> DataFrame:
        return classify.knn_predictions(self.train, self.test, self.scaler, LABEL)

    @cached_property
    def forest_model(self):
        return classify.fit_forest(self.train, CLASSIFIER_FEATURES, LABEL)

    @cached_property
    def forest(self) -> DataFrame:
        return classify.probability_predictions(self.forest_model.probability(self.test), LABEL)

    @cached_property
    def ranking(self) -> DataFrame:
        """All holdout predictions on one ranking score, materialised once."""
        predictions: dict[str, Callable[[], DataFrame]] = {
            classify.BASELINE: lambda: self.baseline,
            classify.LOGISTIC: lambda: self.logistic,
            classify.RIDGE: lambda: self.ridge,
            classify.KNN: lambda: self.knn,
            classify.FOREST: lambda: self.forest,
        }
        self.scaler  # fitted before the models that share it

        def scored(name: str) -> DataFrame:
            return session.cut_lineage(
                predictions[name]().select(
                    F.lit(name).alias("model"),
                    "date",
                    F.col("probability").cast("double").alias("score"),
                    F.col("prediction").cast("int").alias("prediction"),
                    F.col("label").cast("int").alias("label"),
                )
            )

        with ThreadPoolExecutor(len(predictions)) as pool:
            return reduce(DataFrame.unionByName, pool.map(scored, predictions))

    def saved(self, name: str) -> SavedClassifier:
        n_train, n_test = self.train.count(), self.test.count()
        common = dict(
            name=name,
            features=list(CLASSIFIER_FEATURES),
            label=LABEL,
            scaler=self.scaler,
            train_rows=n_train,
            test_rows=n_test,
        )
        if name == classify.LOGISTIC:
            m = self.logistic_model
            return SavedClassifier(kind="logistic", model=m.model, used=m.used, **common)
        if name == classify.RIDGE:
            m = self.ridge_model
            return SavedClassifier(
                kind="ridge", intercept=m.intercept, coefficients=m.coefficients, **common
            )
        if name == classify.KNN:
            ref = self.train.select("date", LABEL, *CLASSIFIER_FEATURES)
            return SavedClassifier(kind="knn", reference=ref, **common)
        if name == classify.FOREST:
            return SavedClassifier(kind="forest", model=self.forest_model, **common)
        raise ValueError(f"{name} is not a selectable model")


def metrics_table(cls: Classifiers) -> DataFrame:
    """One row per model: holdout accuracy, precision, recall, F1 and ROC AUC."""
    conf = classify.confusion_metrics(cls.ranking, ["model"])
    auc = classify.roc_auc(cls.ranking, ["model"]).select("model", "roc_auc")
    return conf.join(auc, "model").select(
        "model", "accuracy", "precision", "recall", "f1", "roc_auc"
    )


def model_path(spark: SparkSession, base_dir: str) -> str:
    return session.output_path(spark, f"models/{MODEL_NAME}", base_dir)


def train_and_save(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the five models, pick the best holdout F1 and save it with metadata.

    The earlier listed model wins a tie; the baseline is reported but never
    selected.  All metrics are written next to the model.
    """
    inp = Inputs(spark, base_dir)
    cls = Classifiers.of(inp.feature_table)
    cls.check_two_classes()
    metrics = metrics_table(cls)
    rows = {r["model"]: r for r in metrics.collect()}
    best, best_f1 = None, -1.0
    for name in classify.MODEL_ORDER[1:]:
        f1 = rows[name]["f1"] if name in rows else None
        if f1 is not None and f1 > best_f1:
            best, best_f1 = name, f1
    saved = cls.saved(best)
    path = model_path(spark, base_dir)
    saved.save(spark, path)
    order = F.create_map(*[x for i, n in enumerate(classify.MODEL_ORDER) for x in (F.lit(n), F.lit(i))])
    out = metrics.select(
        "*",
        (F.col("model") == F.lit(best)).alias("selected"),
        F.lit(saved.train_rows).cast("bigint").alias("train_rows"),
        F.lit(saved.test_rows).cast("bigint").alias("test_rows"),
    ).orderBy(order[F.col("model")])
    out.coalesce(1).write.mode("overwrite").parquet(f"{path}/metrics")
    return spark.read.parquet(f"{path}/metrics")


def saved_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The metrics written with the saved classifier; no rows before any training."""
    try:
        return spark.read.parquet(f"{model_path(spark, base_dir)}/metrics")
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], METRICS_SCHEMA)


def saved_model(spark: SparkSession, base_dir: str) -> SavedClassifier | None:
    """The saved classifier of this landing folder, or None before any training."""
    return load_classifier(spark, model_path(spark, base_dir))


def walk_forward_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout metrics of every model month by month, each month judged on what was known before it."""
    table = Inputs(spark, base_dir).feature_table
    months = backtest.test_months(table)

    def judged(month: datetime.date) -> DataFrame:
        known = session.cut_lineage(backtest.as_known_before(table, month))
        used = known.where("is_train or is_test")
        metrics = metrics_table(Classifiers(used))
        return session.cut_lineage(backtest.month_metrics(used, metrics, month, classify.MODEL_ORDER))

    with ThreadPoolExecutor(4) as pool:
        judged_months = list(pool.map(judged, months))
    if not judged_months:
        return spark.createDataFrame([], backtest.METRICS_SCHEMA)
    return reduce(DataFrame.unionByName, judged_months)


# --- query entry points -------------------------------------------------------------


def train_next_day_classifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout metrics of the five classifiers and which one was saved."""
    return train_and_save(spark, base_dir)


def standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training mean and population deviation of each classifier feature."""
    cls = Classifiers.of(Inputs(spark, base_dir).feature_table)
    return cls.scaler.table(spark)


def balanced_class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balanced weight of each label class over the training rows."""
    cls = Classifiers.of(Inputs(spark, base_dir).feature_table)
    return classify.class_weights(cls.train, LABEL)


def majority_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most frequent training label for every holdout day."""
    return Classifiers.of(Inputs(spark, base_dir).feature_table).baseline


def logistic_next_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balanced L2 logistic regression scores of the holdout days."""
    return Classifiers.of(Inputs(spark, base_dir).feature_table).logistic


def ridge_next_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balanced ridge classifier margins and predictions of the holdout days."""
    return Classifiers.of(Inputs(spark, base_dir).feature_table).ridge


def knn_next_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven-nearest-neighbour vote for each holdout day."""
    return Classifiers.of(Inputs(spark, base_dir).feature_table).knn


def forest_next_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balanced random forest probabilities of the holdout days."""
    return Classifiers.of(Inputs(spark, base_dir).feature_table).forest


def ranking_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every classifier's holdout output on one ranking score."""
    return Classifiers.of(Inputs(spark, base_dir).feature_table).ranking


def model_metrics_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model metrics in long form, without missing values."""
    metrics = train_and_save(spark, base_dir)
    names = ["accuracy", "precision", "recall", "f1", "roc_auc"]
    stacked = F.inline(
        F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in names])
    )
    return metrics.select("model", stacked).where(F.col("value").isNotNull())


def latest_probability(feature_table: DataFrame, model: SavedClassifier | None) -> DataFrame:
    """The model's probability for the latest day; 0 without a model that gives one."""
    last = feature_table.orderBy(F.col("date").desc()).limit(1)
    if model is None or not model.has_probability:
        return last.select(
            "date",
            F.lit(model.name if model else None).cast("string").alias("model"),
            F.lit(0.0).alias("probability"),
            F.lit(0.0).alias("confidence"),
        )
    return model.score(last).select(
        "date",
        F.lit(model.name).alias("model"),
        F.col("probability").cast("double").alias("probability"),
        F.greatest(F.col("probability"), 1 - F.col("probability")).cast("double").alias("confidence"),
    )


def current_probability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that the day after the latest one is a top-quartile day.

    It is 0 when no model is saved or the saved one gives no probability.
    """
    return latest_probability(Inputs(spark, base_dir).feature_table, saved_model(spark, base_dir))


def score_with_saved_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of every feature-table day with the saved classifier; no rows without one."""
    inp = Inputs(spark, base_dir)
    model = saved_model(spark, base_dir)
    if model is None:
        return spark.createDataFrame([], "date date, probability double, prediction int")
    return model.score(inp.feature_table).select(
        "date",
        F.col("probability").cast("double").alias("probability"),
        F.col("prediction").cast("int").alias("prediction"),
    )


def importance_table(spark: SparkSession, model: SavedClassifier | None) -> DataFrame:
    """Every feature's importance in a model, largest first; 0 for models without trees."""
    feats = list(CLASSIFIER_FEATURES) if model is None else model.features
    if model is not None and model.kind == "forest":
        values = [float(v) for v in model.model.feature_importances()]
    else:
        values = [0.0] * len(feats)
    df = spark.createDataFrame(list(zip(feats, values)), "feature string, importance double")
    order = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.withColumn("rank", F.row_number().over(order).cast("int"))


def feature_importances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impurity importance of each feature in the saved model (0 for non-trees)."""
    return importance_table(spark, saved_model(spark, base_dir))
