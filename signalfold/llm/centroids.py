"""Clusters around centroids, found with sorted lists of centroid components.

For each dimension the centroids are sorted by their component. From a vector's own
value, every list is walked outward, and a centroid met on any list is compared in
full. A centroid not met yet is at least as far away as the frontiers of all lists
together, so the walk ends once that distance exceeds the best one found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalfold.llm.common import table
from signalfold.session import stored

#: Vectors walked together; bounds a task's working memory.
WALK_ROWS = 1024


class CentroidLists:
    """Centroids with one sorted list per dimension."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable")
        self.values = np.take_along_axis(centroids, self.order, axis=0)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest centroid; ties: the smaller number."""
        parts = [self._walk(vectors[i : i + WALK_ROWS]) for i in range(0, len(vectors), WALK_ROWS)]
        if not parts:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return tuple(np.concatenate(part) for part in zip(*parts))

    def _walk(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        count, width = self.centroids.shape
        far = np.iinfo(np.int64).max
        dims = np.arange(width)
        distances = np.full((len(vectors), count), far)
        above = np.empty(vectors.shape, np.int64)
        for d in dims:
            above[:, d] = np.searchsorted(self.values[:, d], vectors[:, d])
        below = above - 1
        rows = np.arange(len(vectors))
        while len(rows):
            x, up, down = vectors[rows], above[rows], below[rows]
            gap_up = np.where(up < count, self.values[np.minimum(up, count - 1), dims] - x, far)
            gap_down = np.where(down >= 0, x - self.values[np.maximum(down, 0), dims], far)
            frontier = np.minimum(gap_up, gap_down)
            ended = (frontier == far).any(axis=1)
            beyond = np.where(frontier == far, 0, frontier)
            stop = ended | ((beyond * beyond).sum(axis=1) > distances[rows].min(axis=1))
            rows, x, up, down = rows[~stop], x[~stop], up[~stop], down[~stop]
            upward = (gap_up <= gap_down)[~stop]
            met = self.order[np.where(upward, up, down), dims]
            above[rows], below[rows] = up + upward, down - ~upward
            fresh = np.zeros((len(rows), count), bool)
            np.put_along_axis(fresh, met, True, axis=1)
            at, centroid = np.nonzero(fresh & (distances[rows] == far))
            offsets = x[at] - self.centroids[centroid]
            distances[rows[at], centroid] = (offsets * offsets).sum(axis=1)
        number = distances.argmin(axis=1)
        return number, distances[np.arange(len(vectors)), number]


def _vectors(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def _sums(points: DataFrame, lists: CentroidLists) -> dict[int, np.ndarray]:
    """For each cluster with vectors, the sums of their components, then their number."""
    count, width = lists.centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((count, width + 1), np.int64)
        for batch in batches:
            vectors = _vectors(batch.column(0), width)
            number, _ = lists.nearest(vectors)
            for cluster in np.unique(number):
                inside = vectors[number == cluster]
                totals[cluster, :width] += inside.sum(axis=0)
                totals[cluster, width] += len(inside)
        used = np.flatnonzero(totals[:, width])
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array(totals[used].tolist(), pa.list_(pa.int64()))],
            names=["cluster", "totals"],
        )

    parts = points.select("point").mapInArrow(add_up, "cluster int, totals array<bigint>")
    rows = (
        parts.select("cluster", F.posexplode("totals").alias("place", "part"))
        .groupBy("cluster", "place")
        .agg(F.sum("part").alias("total"))
        .collect()
    )
    sums: dict[int, np.ndarray] = {}
    for row in rows:
        sums.setdefault(row["cluster"], np.zeros(width + 1, np.int64))[row["place"]] = row["total"]
    return sums


def grid_points(vectors: DataFrame, width: int, scale: int, vector_col: str = "embedding") -> DataFrame:
    """Vectors with exactly ``width`` finite components, with ``point`` as whole multiples of ``1 / scale``.

    Other vectors, null ones among them, are left out.
    """
    finite: Column = F.forall(
        vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    )
    return vectors.filter((F.size(vector_col) == width) & finite).withColumn(
        "point", F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    )


def cluster(
    points: DataFrame, width: int, clusters: int, rounds: int, seed: int = 0, id_col: str = "vec_id"
) -> tuple[DataFrame, np.ndarray]:
    """Cluster whole-number vectors; returns the assigned rows and the centroids.

    The first centroids are the points whose ids have the smallest SHA-256 of
    ``seed:id``. Each round assigns all points to the nearest centroid and moves every
    centroid that has points to their mean, rounded down; empty ones stay. The rows
    hold ``id_col``, ``cluster`` and the squared ``distance`` to the final centroids.

    Repeated rows count as often as they occur, and tied ones are ordered by their
    components. With fewer points than ``clusters``, each is a centroid; an empty
    table stays empty. Distances are 64-bit, which holds for components up to 100
    million and 64 dimensions. Only centroids and their sums reach the driver.
    """
    points = stored(points.select(id_col, "point"), "cluster-points")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    starts = points.select(digest.alias("digest"), "point").orderBy("digest", "point").limit(clusters)
    centroids = np.array([row["point"] for row in starts.collect()], np.int64).reshape(-1, width)
    schema = T.StructType(
        [
            points.schema[id_col],
            T.StructField("cluster", T.IntegerType()),
            T.StructField("distance", T.LongType()),
        ]
    )
    if not len(centroids):
        return points.sparkSession.createDataFrame([], schema), centroids
    for _ in range(rounds):
        for at, totals in _sums(points, CentroidLists(centroids)).items():
            centroids[at] = totals[:-1] // totals[-1]
    lists = CentroidLists(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, distance = lists.nearest(_vectors(batch.column(1), width))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(number, pa.int32()), pa.array(distance, pa.int64())],
                names=[id_col, "cluster", "distance"],
            )

    return stored(points.mapInArrow(assign, schema), "clusters"), centroids


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster, distance and inertia of every embedding, in 40 clusters after five rounds."""
    points = grid_points(table(spark, base_dir, "embeddings"), width=64, scale=256)
    assigned, centroids = cluster(points, width=64, clusters=40, rounds=5, seed=2)
    inertia = {
        row["cluster"]: row["inertia"]
        for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()
    }
    described = [
        (at, own, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[at].tolist())).encode()).hexdigest())
        for at, own in inertia.items()
    ]
    facts = spark.createDataFrame(
        described, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    )
    return assigned.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
