"""Embedding near-dedup with randomly rotated binary codes.

A unit vector is rotated at random and kept as the signs of its components plus
one correction factor: the inner product with its own code. The factor tells the
angle between vector and code, so by the triangle inequality any vector close to
the first has a least inner product with its code. Only pairs that reach it are
computed again, in double precision; no link is lost.

All vectors of a group are compared, whatever its size. A group is cut into blocks,
and each two blocks meet in a task of their own, so a task's memory has a bound and
more machines shorten the work, which grows with the square of the largest group.
"""

from __future__ import annotations

from math import acos

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalfold.llm.common import table
from signalfold.llm.components import smallest_reachable
from signalfold.session import discard, stored

#: Vectors of each side compared at once, and vectors in one block of a group on average.
CELL, BLOCK = 1024, 8192
#: Allowance for rounding where codes are multiplied in single precision.
ROUNDING = 1e-4


def rotation(size: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix, the same for each seed."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def unit(vectors: list[np.ndarray]) -> np.ndarray:
    full = np.array([np.asarray(v, dtype=np.float64) for v in vectors])
    scaled = full / np.abs(full).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def encode(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rotated vectors, their sign codes as unit vectors, and the correction factors."""
    rotated = units @ rotation(units.shape[1], 0)
    codes = np.where(rotated >= 0, 1.0, -1.0) / np.sqrt(units.shape[1])
    factors = (rotated * codes).sum(axis=1)
    return rotated.astype(np.float32), codes.astype(np.float32), factors


def least_products(factors: np.ndarray, threshold: float) -> np.ndarray:
    """For each code, the least inner product with a vector that reaches the threshold.

    Such a vector is no further from the code than the code's own vector is, plus the
    angle of the threshold.
    """
    angles = np.arccos(np.minimum(1, factors)) + acos(threshold)
    return np.cos(np.minimum(np.pi, angles)) - ROUNDING


def lowest_linked(size: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``size`` rows, the smallest row it hangs together with by links i-j."""
    lowest = np.arange(size)
    while True:
        moved = lowest.copy()
        np.minimum.at(moved, i, lowest[j])
        np.minimum.at(moved, j, moved[i])
        moved = moved[moved]
        if (moved == lowest).all():
            return lowest
        lowest = moved


def _links_in(block: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links of each vector in a pair of blocks, and one vector it hangs together with.

    Passing on a chain's smallest vector instead of all pairs keeps the output
    as long as the input.
    """
    low, high = block["low"].iloc[0], block["high"].iloc[0]
    rows = block.sort_values(["block", "first"])
    units = unit(list(rows["vector"]))
    rotated, codes, factors = encode(units)
    least = least_products(factors, threshold)
    copies, ids = rows["copies"].to_numpy(), rows["first"].to_numpy()
    count, left = len(rows), int((rows["block"] == low).sum())
    found, ends = np.zeros(count, np.int64), [(np.arange(0), np.arange(0))]
    for a in range(0, left, CELL):
        one = np.arange(a, min(a + CELL, left))
        for b in range(a if low == high else left, count, CELL):
            other = np.arange(b, min(b + CELL, count))
            near = rotated[one] @ codes[other].T >= least[other]
            if a == b:
                near = np.triu(near, 1)
            x, y = near.any(axis=1), near.any(axis=0)
            close = near[np.ix_(x, y)] & (units[one[x]] @ units[other[y]].T >= threshold)
            found[one[x]] += close @ copies[other[y]]
            found[other[y]] += copies[one[x]] @ close
            i, j = np.nonzero(close)
            both = np.concatenate([one[x], other[y]])
            lowest = lowest_linked(len(both), i, j + x.sum())
            ends.append((both, both[lowest]))
    lowest = lowest_linked(count, *(np.concatenate(side) for side in zip(*ends)))
    smallest = pd.Series(ids).groupby(lowest).transform("min").to_numpy()
    linked = found > 0
    return pd.DataFrame({"a": ids[linked], "b": smallest[linked], "n": found[linked]})


def near_duplicates(
    vectors: DataFrame,
    threshold: float,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str = "label",
) -> DataFrame:
    """Each vector's number of direct links and its component's smallest id.

    Vectors are linked when their groups are equal and not null, their lengths
    are equal, and their cosine reaches ``threshold``. Vectors that are null,
    empty, zero or hold a null or non-finite component link with nothing and are
    their own component. All pairs are found, however many vectors there are. Equal
    vectors are compared once and counted as often as they occur. Ids must be unique.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = (
        F.col(group_col).isNotNull()
        & (F.size(vector) > 0)
        & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(vector, lambda x: x != 0)
    )
    rows = vectors.select(
        F.col(id_col).alias("id"),
        F.when(F.coalesce(usable, F.lit(False)), F.struct(F.col(group_col).alias("of"), vector.alias("vector"))).alias("key"),
    )
    distinct = stored(
        rows.filter("key is not null")
        .groupBy("key")
        .agg(F.min("id").alias("first"), F.count("*").alias("copies"))
        .select("key.of", "key.vector", "first", "copies"),
        "vectors",
    )
    group = ["of", "size"]
    sized = distinct.withColumn("size", F.size("vector"))
    blocks = sized.groupBy(*group).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("first"), F.col("blocks"))
    met = (
        sized.join(blocks, group)
        .withColumn("block", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
    )
    links = stored(
        met.groupBy(*group, "low", "high").applyInPandas(
            lambda block: _links_in(block, threshold), "a long, b long, n long"
        ),
        "vector-links",
    )
    counts = links.groupBy("a").agg(F.sum("n").alias("others"))
    groups = smallest_reachable(links)
    classes = (
        distinct.join(counts, F.col("first") == F.col("a"), "left")
        .join(groups, F.col("first") == F.col("node"), "left")
        .select(
            F.struct("of", "vector").alias("same"),
            (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first").alias("component_id"),
        )
    )
    return rows.join(classes, F.col("key") == F.col("same"), "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )


def embedding_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings within their labels, at a cosine of 0.93."""
    found = near_duplicates(table(spark, base_dir, "embeddings"), threshold=0.93)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
