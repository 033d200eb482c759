"""Quality classifier: a factorisation machine over words, structure and metadata.

Each feature has a weight and a short factor vector; two features interact by the
product of their vectors. The sum over all pairs is half of (square of the sum
minus sum of the squares), so a document is scored in time linear in its length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalfold.llm.common import table
from signalfold.llm.run_hash import RunHasher, mixed, portions

BUCKETS = 1 << 14
FACTORS = 8
BINS = 12


def _bin(share: float) -> int:
    """A share of 0 to 1 as one of a few bins that are finest near 0."""
    return min(BINS - 1, int(BINS * min(1.0, max(0.0, share)) ** 0.5))


def _structure(text: bytes, hashes: np.ndarray, distinct: int) -> list[int]:
    """Bins of the text's shape: size, case, marks, symbols, digits, repeats, lines."""
    n, size = max(1, len(hashes)), max(1, len(text))

    def found(characters: bytes) -> int:
        return len(text) - len(text.translate(None, characters))

    return [
        min(BINS - 1, int(np.log2(n))),
        _bin(found(_UPPER) / size),
        _bin(found(_MARKS) / n),
        _bin(found(_SYMBOLS) / n),
        _bin(found(b"0123456789") / size),
        _bin(distinct / n),
        _bin(int((hashes[1:] == hashes[:-1]).sum()) / n),
        _bin((text.count(b"\n") + 1) / n),
        min(BINS - 1, size // n),
    ]


_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_MARKS = b"!?;:\"'()[]{}"
_SYMBOLS = b"#*$%&|<>=_~^@\\/+"
SHAPES = 9


class Features:
    """Turns texts into sparse rows of hashed words, shape bins and metadata bins."""

    def __init__(self, n_meta: int):
        self.size = BUCKETS + (SHAPES + n_meta) * BINS

    def rows(
        self, texts: Sequence[str | None], metas: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        hasher = RunHasher()
        for start, held in portions(texts):
            hasher.read(held)
            words = mixed(hasher.words()) % BUCKETS
            bounds = hasher.lines[hasher.texts]
            of = np.repeat(np.arange(len(held)), np.diff(bounds))
            found, counts = np.unique(of * BUCKETS + words, return_counts=True)
            cuts = np.searchsorted(found, np.arange(len(held) + 1) * BUCKETS)
            logs, found = np.log1p(counts), found % BUCKETS
            for at, raw in enumerate(held):
                ids, weight = found[cuts[at] : cuts[at + 1]], logs[cuts[at] : cuts[at + 1]]
                bins = _structure(raw, words[bounds[at] : bounds[at + 1]], len(ids)) + [
                    0 if not np.isfinite(m) else 1 + min(BINS - 2, int(np.log2(1 + abs(m))))
                    for m in metas[start + at]
                ]
                shape = BUCKETS + np.arange(len(bins)) * BINS + np.array(bins)
                length = max(1e-9, float(np.sqrt(weight @ weight)))
                yield np.concatenate([ids, shape]), np.concatenate([weight / length, np.full(len(bins), 0.5)])


@dataclass
class Model:
    """Bias, weights and factor vectors of a fitted machine."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, starts: np.ndarray, ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Log-odds of rows laid end to end; ``starts`` has each row's first entry."""
        scaled = self.factors[ids] * values[:, None]
        sums = np.add.reduceat(scaled, starts)
        squares = np.add.reduceat(scaled**2, starts)
        linear = np.add.reduceat(self.weights[ids] * values, starts)
        return self.bias + linear + 0.5 * (sums**2 - squares).sum(axis=1)


def _joined(rows: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(ids) for ids, _ in rows])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    return starts, np.concatenate([r[0] for r in rows]), np.concatenate([r[1] for r in rows])


def fit_rows(
    rows: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, size: int, steps: int = 600,
    batch: int = 128, rate: float = 0.1, decay: float = 1e-5,
) -> Model:
    """Fit by mini-batch AdaGrad on the logistic loss; equal rows give equal models.

    Without rows, the model scores everything 0.5.
    """
    if not rows:
        return Model(0.0, np.zeros(size), np.zeros((size, FACTORS)))
    rng = np.random.default_rng(0)
    params = np.concatenate([np.zeros((size, 1)), rng.normal(0, 0.05, (size, FACTORS))], axis=1)
    seen = np.full_like(params, 1e-6)
    share = float(np.clip(good.mean(), 0.01, 0.99))
    model = Model(float(np.log(share / (1 - share))), params[:, 0], params[:, 1:])
    order = np.empty(0, int)
    for _ in range(steps):
        if len(order) < batch:
            order = np.concatenate([order, rng.permutation(len(rows))])
        chosen, order = order[:batch], order[batch:]
        starts, ids, values = _joined([rows[i] for i in chosen])
        error = 1 / (1 + np.exp(-model.margins(starts, ids, values))) - good[chosen]
        of = np.repeat(np.arange(len(chosen)), np.diff(np.append(starts, len(ids))))
        scaled = model.factors[ids] * values[:, None]
        sums = np.add.reduceat(scaled, starts)
        pull = (error[of] * values / len(chosen))[:, None]
        slope = np.concatenate([pull, pull * (sums[of] - scaled)], axis=1)
        touched, where = np.unique(ids, return_inverse=True)
        total = np.stack(
            [np.bincount(where, slope[:, k], len(touched)) for k in range(1 + FACTORS)], axis=1
        ) + decay * params[touched]
        seen[touched] += total**2
        params[touched] -= rate * total / np.sqrt(seen[touched])
        model.bias -= rate * 0.1 * float(error.mean())
    return model


def fit(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    good_col: str = "good", meta_cols: tuple[str, ...] = (), max_rows: int = 20_000,
) -> Model:
    """Fit on the texts of at most ``max_rows`` labels, the first in hash order of their id.

    One task fits on that bounded sample and returns the parameters, whose size
    is fixed. Null labels are left out; without any label, every text scores 0.5.
    """
    features = Features(len(meta_cols))
    chosen = (
        labels.filter(F.col(good_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.col(good_col).cast("double").alias("good"))
        .orderBy(F.xxhash64("id"), "id", "good")
        .limit(max_rows)
    )
    sample = (
        docs.select(
            F.col(id_col).alias("id"),
            F.col(text_col).alias("text"),
            *(F.col(c).cast("double").alias(f"meta{i}") for i, c in enumerate(meta_cols)),
        )
        .join(F.broadcast(chosen), "id")
        .limit(max_rows)
        .select("id", "good", "text", *(f"meta{i}" for i in range(len(meta_cols))))
    )

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read = []
        for batch in batches:
            metas = batch.iloc[:, 3:].to_numpy(dtype=float)
            read += zip(batch["id"], batch["good"], features.rows(batch["text"], metas))
        read.sort(key=lambda x: (x[0], x[1], len(x[2][0])))
        model = fit_rows([x[2] for x in read], np.array([x[1] for x in read]), features.size)
        params = np.column_stack([model.weights, model.factors]).astype(np.float32)
        yield pd.DataFrame({"bias": [model.bias], "params": [params.tobytes()]})

    found = sample.repartition(1).mapInPandas(fitted, "bias double, params binary").first()
    if found is None:
        return fit_rows([], np.empty(0), features.size)
    params = np.frombuffer(found["params"], np.float32).reshape(features.size, 1 + FACTORS)
    return Model(found["bias"], params[:, 0], params[:, 1:])


def score(
    docs: DataFrame, model: Model, text_col: str = "text", meta_cols: tuple[str, ...] = (),
    score_col: str = "score",
) -> DataFrame:
    """Add the probability that a text is good. Null texts score as empty ones."""
    features = Features(len(meta_cols))

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        for batch in batches:
            metas = batch.iloc[:, 1:].to_numpy(dtype=float)
            found = [np.empty(0)]
            for at in range(0, len(batch), 256):
                texts = batch["text"].iloc[at : at + 256]
                rows = list(features.rows(texts, metas[at : at + 256]))
                found.append(model.margins(*_joined(rows)))
            yield pd.Series(1 / (1 + np.exp(-np.concatenate(found))))

    inputs = [F.col(c).cast("double").alias(f"meta{i}") for i, c in enumerate(meta_cols)]
    return docs.withColumn(score_col, probability(F.struct(F.col(text_col).alias("text"), *inputs)))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out of the fit."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text", "n_chars")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = table(spark, base_dir, "labels").filter(~held_out)
    model = fit(docs, labels.select("doc_id", (F.col("quality") == 1).alias("good")), meta_cols=("n_chars",))
    return score(docs, model, meta_cols=("n_chars",)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"),
    )
