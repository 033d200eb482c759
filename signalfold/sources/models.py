"""Model sink and scan: the selected classifier with its feature list and metadata.

A saved classifier is a folder: ``metadata`` (one JSON row: name, kind,
features, scaler, linear coefficients, split sizes) plus, by kind, the MLlib
model or the forest's trees (``model``), or the standardised reference rows of the neighbour vote
(``reference``).  Everything is written with Spark, so the folder can live on
any shared file system.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalfold.operators import classify
from signalfold.operators.forest import Forest

METADATA_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("label", T.StringType()),
        T.StructField("scaler_mean", T.ArrayType(T.DoubleType())),
        T.StructField("scaler_scale", T.ArrayType(T.DoubleType())),
        T.StructField("used", T.ArrayType(T.StringType())),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("coefficients", T.ArrayType(T.DoubleType())),
        T.StructField("baseline_share", T.DoubleType()),
        T.StructField("baseline_prediction", T.IntegerType()),
        T.StructField("train_rows", T.LongType()),
        T.StructField("test_rows", T.LongType()),
        T.StructField("selection_metric", T.StringType()),
    ]
)


@dataclass
class SavedClassifier:
    name: str
    kind: str  # baseline | logistic | ridge | knn | forest
    features: list[str]
    label: str
    scaler: classify.Scaler | None = None
    model: object = None
    reference: DataFrame | None = None
    intercept: float = 0.0
    coefficients: list[float] = field(default_factory=list)
    used: list[str] = field(default_factory=list)
    baseline_share: float = 0.0
    baseline_prediction: int = 0
    train_rows: int = 0
    test_rows: int = 0

    @property
    def has_probability(self) -> bool:
        return self.kind != "ridge"

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` and ``prediction`` as the model defines them.

        The ridge classifier has no probability: its margin is min-max
        scaled over the scored rows, and it predicts 1 when the margin is
        positive.  Feature nulls are scored as 0.
        """
        filled = df.na.fill(0.0, subset=self.features)
        if self.kind == "baseline":
            return filled.withColumns(
                {
                    "probability": F.lit(self.baseline_share),
                    "prediction": F.lit(self.baseline_prediction),
                }
            )
        if self.kind == "logistic":
            lm = classify.LogisticModel(self.scaler, self.used, self.model)
            out = lm.score(filled)
        elif self.kind == "forest":
            out = self.model.probability(filled)
        elif self.kind == "ridge":
            rm = classify.RidgeModel(self.scaler, self.intercept, self.coefficients)
            scored = classify.minmax_frame(rm.score(filled), "margin", "probability")
            return scored.withColumn("prediction", (F.col("margin") > 0).cast("int")).drop("margin")
        elif self.kind == "knn":
            preds = classify.knn_predictions(self.reference, filled, self.scaler, self.label)
            return filled.join(preds.select("date", "probability", "prediction"), "date", "left")
        else:
            raise ValueError(f"unknown model kind {self.kind}")
        return out.withColumn("prediction", (F.col("probability") >= 0.5).cast("int"))

    def save(self, spark: SparkSession, path: str) -> None:
        meta = {
            "model": self.name,
            "kind": self.kind,
            "features": self.features,
            "label": self.label,
            "scaler_mean": self.scaler.mean if self.scaler else [],
            "scaler_scale": self.scaler.scale if self.scaler else [],
            "used": self.used,
            "intercept": float(self.intercept),
            "coefficients": [float(c) for c in self.coefficients],
            "baseline_share": float(self.baseline_share),
            "baseline_prediction": int(self.baseline_prediction),
            "train_rows": int(self.train_rows),
            "test_rows": int(self.test_rows),
            "selection_metric": "f1",
        }
        spark.createDataFrame([meta], METADATA_SCHEMA).coalesce(1).write.mode("overwrite").json(
            f"{path}/metadata"
        )
        if self.kind == "logistic" and self.model is not None:
            self.model.write().overwrite().save(f"{path}/model")
        if self.kind == "forest" and self.model is not None:
            self.model.save(f"{path}/model")
        if self.kind == "knn" and self.reference is not None:
            self.reference.write.mode("overwrite").parquet(f"{path}/reference")


def load_classifier(spark: SparkSession, path: str) -> SavedClassifier | None:
    """Read a saved classifier; ``None`` when nothing is saved at ``path``."""
    try:
        meta = spark.read.schema(METADATA_SCHEMA).json(f"{path}/metadata").first()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return None
    if meta is None:
        return None
    features = list(meta["features"])
    scaler = (
        classify.Scaler(features, list(meta["scaler_mean"]), list(meta["scaler_scale"]))
        if meta["scaler_mean"]
        else None
    )
    kind = meta["kind"]
    model = None
    reference = None
    if kind == "logistic" and meta["used"]:
        model = LogisticRegressionModel.load(f"{path}/model")
    elif kind == "forest":
        model = Forest.load(spark, f"{path}/model", features)
    elif kind == "knn":
        reference = spark.read.parquet(f"{path}/reference")
    return SavedClassifier(
        name=meta["model"],
        kind=kind,
        features=features,
        label=meta["label"],
        scaler=scaler,
        model=model,
        reference=reference,
        intercept=float(meta["intercept"]),
        coefficients=[float(c) for c in meta["coefficients"]],
        used=list(meta["used"] or []),
        baseline_share=float(meta["baseline_share"]),
        baseline_prediction=int(meta["baseline_prediction"]),
        train_rows=int(meta["train_rows"]),
        test_rows=int(meta["test_rows"]),
    )
