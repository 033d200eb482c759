"""Exact per-feature attributions of tree-ensemble predictions (Tree SHAP).

Lundberg, Erion and Lee, "Consistent Individualized Feature Attribution for
Tree Ensembles" (2018), path-dependent algorithm.  The forest has a bounded
number of leaves; it is broadcast and any number of rows are explained in
Arrow batches, so the result for a row is the same however rows are
partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalfold.operators.forest import Forest


@dataclass
class Tree:
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    def predict(self, x: np.ndarray) -> float:
        j = 0
        while self.left[j] >= 0:
            j = self.left[j] if x[self.feature[j]] <= self.threshold[j] else self.right[j]
        return float(self.value[j])

    def expected_value(self) -> float:
        leaves = self.left < 0
        return float((self.value[leaves] * self.cover[leaves]).sum() / self.cover[leaves].sum())


def trees_of(forest: Forest) -> list[Tree]:
    """The single trees of a fitted forest; a node's value is its share of label 1."""
    nodes, trees = forest.nodes, []
    for start, end in zip(nodes.roots, [*nodes.roots[1:], len(nodes.feature)]):
        left = np.where(nodes.left[start:end] >= 0, nodes.left[start:end] - start, -1)
        trees.append(
            Tree(
                left=left,
                right=np.where(left >= 0, left + 1, -1),
                feature=np.maximum(nodes.feature[start:end], 0),
                threshold=nodes.threshold[start:end],
                value=nodes.value[start:end],
                cover=nodes.cover[start:end],
            )
        )
    return trees


def _extend(path: list, pz: float, po: float, pi: int) -> list:
    path = [list(e) for e in path]
    depth = len(path)
    path.append([pi, pz, po, 1.0 if depth == 0 else 0.0])
    for i in range(depth - 1, -1, -1):
        path[i + 1][3] += po * path[i][3] * (i + 1) / (depth + 1)
        path[i][3] = pz * path[i][3] * (depth - i) / (depth + 1)
    return path


def _unwind(path: list, i: int) -> list:
    path = [list(e) for e in path]
    depth = len(path) - 1
    n = path[depth][3]
    o, z = path[i][2], path[i][1]
    for j in range(depth - 1, -1, -1):
        if o != 0:
            t = path[j][3]
            path[j][3] = n * (depth + 1) / ((j + 1) * o)
            n = t - path[j][3] * z * (depth - j) / (depth + 1)
        else:
            path[j][3] = path[j][3] * (depth + 1) / (z * (depth - j))
    for j in range(i, depth):
        path[j][0], path[j][1], path[j][2] = path[j + 1][0], path[j + 1][1], path[j + 1][2]
    return path[:depth]


def tree_shap(tree: Tree, x: np.ndarray, n_features: int) -> np.ndarray:
    """Path-dependent Shapley values of one tree's prediction for one row."""
    phi = np.zeros(n_features)

    def recurse(j: int, path: list, pz: float, po: float, pi: int) -> None:
        path = _extend(path, pz, po, pi)
        if tree.left[j] < 0:
            for i in range(1, len(path)):
                w = sum(e[3] for e in _unwind(path, i))
                phi[path[i][0]] += w * (path[i][2] - path[i][1]) * tree.value[j]
            return
        d = int(tree.feature[j])
        if x[d] <= tree.threshold[j]:
            hot, cold = tree.left[j], tree.right[j]
        else:
            hot, cold = tree.right[j], tree.left[j]
        iz, io = 1.0, 1.0
        k = next((k for k in range(1, len(path)) if path[k][0] == d), None)
        if k is not None:
            iz, io = path[k][1], path[k][2]
            path = _unwind(path, k)
        rj = tree.cover[j]
        recurse(int(hot), path, iz * tree.cover[hot] / rj, io, d)
        recurse(int(cold), path, iz * tree.cover[cold] / rj, 0.0, d)

    recurse(0, [], 1.0, 1.0, -1)
    return phi


def forest_shap(trees: Sequence[Tree], x: np.ndarray, n_features: int) -> np.ndarray:
    """Mean over trees of their Shapley values (the forest averages its trees)."""
    total = np.zeros(n_features)
    for tree in trees:
        total += tree_shap(tree, x, n_features)
    return total / max(len(trees), 1)


def forest_expected_value(trees: Sequence[Tree]) -> float:
    return float(np.mean([t.expected_value() for t in trees])) if trees else 0.0


def attributions(
    rows: DataFrame, trees: Sequence[Tree], features: Sequence[str], key: str = "date"
) -> DataFrame:
    """Long table ``(key, feature, value, shap_value, abs_shap)`` for every row.

    The forest is broadcast; rows are explained in Arrow batches on the
    executors.
    """
    spark = rows.sparkSession
    bc = spark.sparkContext.broadcast(list(trees))
    feats = list(features)
    key_type = rows.schema[key].dataType
    schema = T.StructType(
        [
            T.StructField(key, key_type),
            T.StructField("feature", T.StringType()),
            T.StructField("value", T.DoubleType()),
            T.StructField("shap_value", T.DoubleType()),
            T.StructField("abs_shap", T.DoubleType()),
        ]
    )

    def run(batches):
        forest = bc.value
        for pdf in batches:
            out = []
            x_all = pdf[feats].to_numpy(dtype=float)
            for i in range(len(pdf)):
                phi = forest_shap(forest, x_all[i], len(feats))
                out.append(
                    pd.DataFrame(
                        {
                            key: [pdf[key].iloc[i]] * len(feats),
                            "feature": feats,
                            "value": x_all[i],
                            "shap_value": phi,
                            "abs_shap": np.abs(phi),
                        }
                    )
                )
            if out:
                yield pd.concat(out, ignore_index=True)

    filled = rows.select(key, *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in feats])
    return filled.mapInPandas(run, schema)
