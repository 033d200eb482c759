"""Regime detection: k-means over standardised daily signals.

The input is the daily feature table (one row per day), so each k-means fit
is a short MLlib job; the starts run concurrently and the best
within-cluster sum of squares wins.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalfold import session
from signalfold.operators.classify import fit_scaler

REGIME_SIGNALS = (
    "wiki_pageviews_total",
    "wiki_revision_count",
    "rss_total",
    "media_pressure_score",
    "media_pressure_score_7d_avg",
)
# Readable names of the regime signals, in signal order.
REGIME_NAMES = (
    "Public attention",
    "Editorial churn",
    "Headline pressure",
    "Score shock",
    "Sustained escalation",
)


def best_kmeans(data: DataFrame, k: int, starts: int, seed: int, parallel: int = 4):
    """Fit ``starts`` k-means runs with consecutive seeds; keep the lowest cost."""

    def fit(i: int):
        model = KMeans(k=k, seed=seed + i, maxIter=300, tol=1e-4, featuresCol="features").fit(data)
        return model.summary.trainingCost, i, model

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        fits = list(pool.map(fit, range(starts)))
    return min(fits, key=lambda t: (t[0], t[1]))[2]


def conflict_regimes(
    features: DataFrame,
    signals: Sequence[str] = REGIME_SIGNALS,
    names: Sequence[str] = REGIME_NAMES,
    k: int = 4,
    starts: int = 20,
    seed: int = 42,
    score_col: str = "media_pressure_score",
) -> DataFrame:
    """Cluster days into ``k`` regimes, name them and flag changes.

    Signals are z-scored over all rows (population deviation, 0 as 1).
    Regime ids follow the centroids' ascending score; a label joins the
    names of a centroid's two largest coordinates; ``regime_change`` is true
    on the first day and whenever the id changes.
    """
    raw = features.select(
        "date", *[F.coalesce(F.col(s).cast("double"), F.lit(0.0)).alias(s) for s in signals]
    )
    scaler = fit_scaler(raw, signals)
    z = raw.select("*", *scaler.columns("z_"))
    data = VectorAssembler(inputCols=["z_" + s for s in signals], outputCol="features").transform(z)
    data = session.cut_lineage(data).persist()
    model = best_kmeans(data, k, starts, seed, parallel=8)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    score_idx = list(signals).index(score_col)
    order = sorted(range(len(centres)), key=lambda c: (centres[c][score_idx], c))
    regime_of = {cluster: rank for rank, cluster in enumerate(order)}
    label_of = {}
    for cluster, centre in enumerate(centres):
        top = sorted(range(len(signals)), key=lambda j: (-centre[j], j))[:2]
        label_of[cluster] = " / ".join(names[j] for j in top)
    id_map = F.create_map(*[x for c, r in regime_of.items() for x in (F.lit(c), F.lit(r))])
    label_map = F.create_map(*[x for c, lab in label_of.items() for x in (F.lit(c), F.lit(lab))])
    assigned = model.transform(data).select(
        "date",
        *signals,
        id_map[F.col("prediction")].cast("int").alias("regime_id"),
        label_map[F.col("prediction")].alias("regime_label"),
    )
    data.unpersist()
    w = Window.orderBy("date")
    return assigned.withColumn(
        "regime_change", ~F.col("regime_id").eqNullSafe(F.lag("regime_id").over(w))
    )
