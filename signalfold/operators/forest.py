"""Random forests for many small series: one task grows whole trees.

Rows are cut to small integer codes once. Each row then goes to the trees whose
bootstrap sample has it, packed by batch, and every tree is grown level by level from
its own rows. Samples depend on the rows' content alone, so the fit is the same however
the rows are partitioned. ``max_rows`` bounds a tree's sample and ``max_leaves`` its
size, and so also the forest that is sent to the executors for scoring.

One criterion serves both kinds of forest: for 0/1 labels, the largest fall of the
squared error is also the largest fall of the Gini impurity.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalfold import session

#: Distinct values per feature beyond which split points are quantiles.
MAX_CUTS = 1024
#: Rows from which the split points are taken.
CUT_ROWS = 50_000
#: Rows scored together; bounds the memory of a scoring task.
SCORE_ROWS = 4096

TREE_SCHEMA = (
    "tree int, feature array<int>, threshold array<double>, left array<int>, "
    "value array<double>, cover array<double>, gain array<double>"
)
TREE_COLUMNS = [field.split()[0] for field in TREE_SCHEMA.split(", ")]


@dataclass
class Nodes:
    """All trees in one set of arrays; a right child follows its left sibling.

    ``feature`` is -1 at leaves. ``roots`` holds the first node of every tree.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    gain: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The mean leaf value over all trees for every row."""
        parts = [self._predict(x[i : i + SCORE_ROWS]) for i in range(0, len(x), SCORE_ROWS)]
        return np.concatenate(parts) if parts else np.empty(0)

    def _predict(self, x: np.ndarray) -> np.ndarray:
        """Rows pass one tree after the other, so that a tree's nodes stay in the cache."""
        values = np.empty((len(x), len(self.roots)))
        cells, starts = np.ascontiguousarray(x).ravel(), np.arange(len(x)) * x.shape[1]
        for tree, (root, end) in enumerate(zip(self.roots, [*self.roots[1:], len(self.feature)])):
            feature, threshold, left = self.feature[root:end], self.threshold[root:end], self.left[root:end] - root
            node = np.zeros(len(x), np.int64)
            open_ = np.arange(len(x) if feature[0] >= 0 else 0)
            at, start = node[open_], starts[open_]
            while len(open_):
                at = left[at] + ~(cells[start + feature[at]] <= threshold[at])
                node[open_] = at
                going = np.flatnonzero(feature[at] >= 0)
                if len(going) < len(at):
                    open_, at, start = open_[going], at[going], start[going]
            values[:, tree] = self.value[root:end][node]
        return values.mean(axis=1)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _repeats(row: np.ndarray, tree: int, seed: int, rate: float) -> np.ndarray:
    """How often a tree's bootstrap sample has each row: Poisson counts from the row's hash."""
    salt = _mix(np.array([(seed << 32) + tree + 1], np.uint64))
    uniform = (_mix(row ^ salt) >> np.uint64(11)) / float(1 << 53)
    steps = np.cumsum([np.exp(-rate) * rate**k / np.prod(np.arange(1.0, k + 1)) for k in range(16)])
    times = np.zeros(len(row), np.int64)
    drawn = np.flatnonzero(uniform >= steps[0])
    times[drawn] = np.searchsorted(steps, uniform[drawn], side="right")
    return times


class _Growing:
    """One tree's open nodes with their rows in the order of every feature."""

    def __init__(self, codes: np.ndarray, y: np.ndarray, weight: np.ndarray):
        self.codes, self.weight, self.weighted = codes, weight, weight * y
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.node = np.zeros(len(codes), np.int64)

    def best_splits(self, count: int, min_leaf: int) -> tuple[np.ndarray, np.ndarray]:
        """For each open node and feature, the gain of the best split and its highest left code."""
        order, dims = self.order, np.arange(self.codes.shape[1])
        node = self.node[order[:, 0]]
        sizes = np.bincount(node, minlength=count)
        ends = np.cumsum(sizes)
        starts = ends - sizes
        code = self.codes[order, dims]
        total_w = np.add.reduceat(self.weight[order[:, 0]], starts)[node, None]
        total_y = np.add.reduceat(self.weighted[order[:, 0]], starts)[node, None]

        def so_far(values: np.ndarray) -> np.ndarray:
            sums = np.cumsum(values[order], axis=0)
            before = np.vstack([np.zeros((1, len(dims))), sums])[starts]
            return sums - before[node]

        left_w, left_y = so_far(self.weight), so_far(self.weighted)
        left_rows = np.arange(1, len(node) + 1) - starts[node]
        enough = (left_rows >= min_leaf) & (sizes[node] - left_rows >= min_leaf)
        changes = np.vstack([code[1:] != code[:-1], np.zeros((1, len(dims)), bool)])
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = left_y**2 / left_w + (total_y - left_y) ** 2 / (total_w - left_w) - total_y**2 / total_w
        gain = np.where(changes & enough[:, None], gain, -np.inf)
        best = np.maximum.reduceat(gain, starts, axis=0)
        place = np.where(gain == best[node], np.arange(len(node))[:, None], len(node))
        first = np.minimum.reduceat(place, starts, axis=0)
        return best, code[np.minimum(first, len(node) - 1), dims]

    def split(self, feature: np.ndarray, code: np.ndarray) -> None:
        """Send rows to the children of split nodes; rows of leaves (feature -1) leave."""
        number = np.where(feature >= 0, np.cumsum(feature >= 0) - 1, -1)
        at = self.node
        right = self.codes[np.arange(len(at)), np.maximum(feature[at], 0)] > code[at]
        self.node = np.where(number[at] >= 0, 2 * number[at] + right, -1)
        dims = np.arange(self.order.shape[1])
        kept = np.flatnonzero(self.node >= 0)
        place = np.full(len(at), -1)
        place[kept] = np.arange(len(kept))
        order = place[self.order.T]
        order = order[order >= 0].reshape(len(dims), -1).T
        self.codes, self.node = self.codes[kept], self.node[kept]
        self.weight, self.weighted = self.weight[kept], self.weighted[kept]
        if len(kept):
            small = self.node.astype(np.min_scalar_type(int(self.node.max())))
            by_node = np.argsort(small[order], axis=0, kind="stable")
            self.order = order[by_node, dims]


def grow_tree(
    codes: np.ndarray,
    y: np.ndarray,
    weight: np.ndarray,
    min_leaf: int,
    tried: int,
    max_leaves: int,
    rng: np.random.Generator,
) -> dict[str, np.ndarray]:
    """Grow one tree level by level; thresholds are codes, rows up to them go left.

    Each node compares ``tried`` random features among those that can split it. When
    ``max_leaves`` does not allow all splits of a level, those with most gain are made.
    """
    growing = _Growing(codes, y, weight)
    levels: list[dict[str, np.ndarray]] = []
    count, made, leaves = 1, 1, 1
    while count:
        w = np.bincount(growing.node, growing.weight, count)
        mean = np.bincount(growing.node, growing.weighted, count) / w
        best, code = growing.best_splits(count, min_leaf)
        draws = np.where(np.isfinite(best), rng.random(best.shape), np.inf)
        last = np.sort(draws, axis=1)[:, tried - 1 : tried]
        best = np.where(draws <= last, best, -np.inf)
        feature = best.argmax(axis=1)
        gain = best[np.arange(count), feature]
        splits = gain > 1e-12 * np.maximum(w * mean**2, 1e-6)
        allowed = max_leaves - leaves
        if splits.sum() > allowed:
            order = np.argsort(np.where(splits, -gain, np.inf), kind="stable")
            splits[order[allowed:]] = False
        feature = np.where(splits, feature, -1)
        code = code[np.arange(count), np.maximum(feature, 0)]
        left = np.where(splits, made + 2 * (np.cumsum(splits) - 1), -1)
        levels.append(
            {"feature": feature, "threshold": code, "left": left, "value": mean, "cover": w,
             "gain": np.where(splits, gain, 0.0)}
        )
        growing.split(feature, code)
        count = 2 * int(splits.sum())
        made += count
        leaves += count // 2
    return {name: np.concatenate([level[name] for level in levels]) for name in levels[0]}


def _split_points(data: DataFrame, features: Sequence[str], rows: int) -> list[np.ndarray]:
    """For each feature, the values that may end a left branch.

    They come from up to about ``CUT_ROWS`` rows, chosen by hash.
    """
    sample = data
    if rows > CUT_ROWS:
        share = F.pmod(F.col("row"), F.lit(1 << 20)) < int(CUT_ROWS / rows * (1 << 20))
        sample = data.filter(share)
    values = sample.select(*features).toPandas().to_numpy(dtype=float)
    points = []
    for column in values.T:
        known = np.unique(column[~np.isnan(column)])
        middle = (known[1:] + known[:-1]) / 2
        if len(middle) > MAX_CUTS:
            column = np.sort(column[~np.isnan(column)])
            known = np.unique(column[np.linspace(0, len(column) - 1, MAX_CUTS + 1).astype(int)])
            middle = known[:-1]
        points.append(middle)
    return points


@dataclass
class Forest:
    """A fitted forest: its ``trees`` as a table with one row each."""

    trees: DataFrame
    features: list[str]

    @cached_property
    def nodes(self) -> Nodes:
        """All nodes on the driver; at most ``2 * max_leaves`` for each tree."""
        table = self.trees.orderBy("tree").toPandas()
        sizes = table["feature"].map(len).to_numpy()
        roots = np.cumsum(sizes) - sizes
        columns = {name: np.concatenate(table[name].to_list()) for name in table.columns if name != "tree"}
        columns["left"] = np.where(columns["feature"] >= 0, columns["left"] + np.repeat(roots, sizes), -1)
        return Nodes(roots, **columns)

    def predict(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        """Add the mean prediction over all trees; nulls in features go to the right."""
        shared = df.sparkSession.sparkContext.broadcast(self.nodes)

        @F.pandas_udf("double")
        def predicted(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            for columns in batches:
                yield pd.Series(shared.value.predict(np.column_stack([c.to_numpy(float) for c in columns])))

        return df.withColumn(out, predicted(*(F.col(f).cast("double") for f in self.features)))

    def probability(self, df: DataFrame) -> DataFrame:
        """Add the mean share of label 1 over all trees as ``probability``."""
        return self.predict(df, "probability")

    def feature_importances(self) -> np.ndarray:
        """Each feature's share of a tree's total gain, averaged over the trees that split."""
        nodes, shares = self.nodes, []
        for start, end in zip(nodes.roots, [*nodes.roots[1:], len(nodes.feature)]):
            inner = nodes.feature[start:end] >= 0
            gained = np.bincount(
                nodes.feature[start:end][inner], nodes.gain[start:end][inner], len(self.features)
            )
            if gained.sum() > 0:
                shares.append(gained / gained.sum())
        return np.mean(shares, axis=0) if shares else np.zeros(len(self.features))

    def save(self, path: str) -> None:
        self.trees.coalesce(1).write.mode("overwrite").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str, features: Sequence[str]) -> Forest:
        return Forest(spark.read.schema(TREE_SCHEMA).parquet(path), list(features))


def fit_forest(
    data: DataFrame,
    features: Sequence[str],
    label: str,
    trees: int,
    min_leaf: int,
    tried: int | None = None,
    seed: int = 42,
    weight_col: str | None = None,
    max_rows: int = 50_000,
    max_leaves: int = 4096,
) -> Forest:
    """Fit a forest that predicts the mean of ``label``, the share of 1 for a 0/1 label.

    Every tree sees a bootstrap sample of the rows, of ``max_rows`` on average where
    there are more. A leaf holds at least ``min_leaf`` different rows. ``tried``
    features are compared at each split, all by default. Rows without a label are left
    out; without any row, the fit fails.
    """
    features = list(features)
    weight = F.col(weight_col).cast("double") if weight_col else F.lit(1.0)
    plain = [c for c, kind in data.dtypes if not kind.startswith(("map", "variant"))]
    rows = session.cut_lineage(
        data.filter(F.col(label).isNotNull()).select(
            F.xxhash64(*sorted(plain)).alias("row"),
            F.col(label).cast("double").alias("y"),
            weight.alias("weight"),
            *(F.col(f).cast("double").alias(f) for f in features),
        )
    )
    count = rows.count()
    if not count:
        raise ValueError("no labelled rows to fit a forest on")
    points = _split_points(rows, features, count)
    rate = min(1.0, max_rows / count)
    tried = min(tried or len(features), len(features))
    packed = [("row", "<u8"), ("y", "<f8"), ("weight", "<f8"), ("codes", "<u2", (len(features),))]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            packs = np.zeros(len(batch), packed)
            packs["row"] = batch["row"].to_numpy(np.int64).view(np.uint64)
            packs["y"], packs["weight"] = batch["y"], batch["weight"]
            for i, name in enumerate(features):
                packs["codes"][:, i] = np.searchsorted(points[i], batch[name].to_numpy(float))
            for first in range(0, trees, 16):
                numbers, dealt = range(first, min(first + 16, trees)), []
                for tree in numbers:
                    times = _repeats(packs["row"], tree, seed, rate)
                    drawn = np.flatnonzero(times)
                    sample = packs[drawn]
                    sample["weight"] *= times[drawn]
                    dealt.append(sample.tobytes())
                yield pd.DataFrame({"tree": np.array(numbers, np.int32), "packs": dealt})

    def grow(parts: pd.DataFrame) -> pd.DataFrame:
        tree = int(parts["tree"].iloc[0])
        packs = np.frombuffer(b"".join(parts["packs"]), packed)
        packs = packs[np.lexsort((packs["y"], packs["row"]))]
        if not len(packs):
            return pd.DataFrame(columns=TREE_COLUMNS)
        grown = grow_tree(
            packs["codes"], packs["y"], packs["weight"], min_leaf, tried, max_leaves,
            np.random.default_rng([seed, tree]),
        )
        inner = grown["feature"] >= 0
        thresholds = np.zeros(len(inner))
        for i, cuts in enumerate(points):
            here = grown["feature"] == i
            thresholds[here] = cuts[grown["threshold"][here]]
        grown["threshold"] = thresholds
        return pd.DataFrame({"tree": [tree], **{name: [values] for name, values in grown.items()}})

    tasks = min(trees, 4 * data.sparkSession.sparkContext.defaultParallelism)
    grown = (
        rows.mapInPandas(deal, "tree int, packs binary")
        .repartition(tasks, "tree")
        .groupBy("tree")
        .applyInPandas(grow, TREE_SCHEMA)
    )
    return Forest(session.cut_lineage(grown), features)
