"""Sampling of documents that resemble a target corpus, by importance of their words.

Runs of words fall into buckets by checksum. A bucket's gain says how much more often
the target has it than the corpus; documents with a high mean gain are likelier drawn.

Texts are scanned with an Aho-Corasick automaton over the distinct words at hand, each
stored between two delimiters with its checksum and length. Checksums of longer runs
are composed from those of neighbouring words, without building the runs as text.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalfold.llm.common import fresh, table
from signalfold.session import stored

#: Bytes of text that share one automaton, which bounds its size.
CHUNK_BYTES = 8_000_000

_WORD_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
#: Lower-cases A-Z and turns every ASCII byte outside words into a blank.
_TO_WORDS = bytes(b if b in _WORD_BYTES else 32 for b in bytes(range(256)).lower())
_ONES = 0xFFFFFFFF


def _followed(checksums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What CRC-32 values contribute to the value of a text ``lengths`` bytes longer."""
    result = np.zeros(len(checksums), np.uint32)
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        part = checksums[at]
        moved = np.zeros(len(at), np.uint32)
        zeros = bytes(int(length))
        for bit in range(32):
            image = zlib.crc32(zeros, (1 << bit) ^ _ONES) ^ _ONES
            moved ^= ((part >> np.uint32(bit)) & np.uint32(1)) * np.uint32(image)
        result[at] = moved
    return result


def _run_checksums(checksums: np.ndarray, lengths: np.ndarray, longest: int) -> np.ndarray:
    """CRC-32 of all runs of 1 to ``longest`` consecutive words, joined by one space."""
    runs, so_far = [checksums], checksums
    spaced = _followed(np.full(len(lengths), zlib.crc32(b" "), np.uint32), lengths) ^ checksums
    for size in range(2, longest + 1):
        if len(checksums) < size:
            break
        so_far = _followed(so_far[:-1], lengths[size - 1 :] + 1) ^ spaced[size - 1 :]
        runs.append(so_far)
    return np.concatenate(runs)


def _scan(texts: list[bytes], longest: int, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each text, its number of words and the buckets of its runs."""
    spaced = [b" %b " % b" ".join(text.translate(_TO_WORDS).split()) for text in texts]
    words = set(b"".join(spaced).split())
    automaton = ahocorasick.Automaton()
    for word in words:
        automaton.add_word(f" {word.decode('latin-1')} ", len(word) << 32 | zlib.crc32(word))
    if words:
        automaton.make_automaton()
    for text in spaced:
        found = automaton.iter(text.decode("latin-1")) if len(text) > 2 else ()
        payloads = np.fromiter((payload for _, payload in found), np.int64)
        checksums = (payloads & _ONES).astype(np.uint32)
        runs = _run_checksums(checksums, payloads >> 32, longest) if longest > 1 else checksums
        yield len(payloads), runs % np.uint32(buckets)


def scan(texts: list[bytes], longest: int, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """:func:`_scan` in chunks of bounded size."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(text)
        size += len(text)
        if size >= CHUNK_BYTES:
            yield from _scan(chunk, longest, buckets)
            chunk, size = [], 0
    yield from _scan(chunk, longest, buckets)


def bucket_counts(docs: DataFrame, longest: int, buckets: int, text_col: str = "text") -> np.ndarray:
    """How many runs of all texts fall into each bucket; each task sends its sums only."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, found in scan(batch.column(0).to_pylist(), longest, buckets):
                totals += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array(totals[used], pa.int64())], names=["bucket", "runs"]
        )

    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    totals = np.zeros(buckets, np.int64)
    for row in texts.mapInArrow(count, "bucket int, runs long").groupBy("bucket").agg(F.sum("runs")).collect():
        totals[row[0]] = row[1]
    return totals


def gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Each bucket's smoothed log ratio of target to corpus, in thousandths, rounded down."""
    all_target = float(target.sum() + len(target))
    all_corpus = float(corpus.sum() + len(corpus))
    return np.array(
        [
            math.floor(1000 * math.log((t + 1.0) * all_corpus / ((c + 1.0) * all_target)))
            for t, c in zip(target.tolist(), corpus.tolist())
        ],
        np.int64,
    )


def weigh(
    docs: DataFrame, gain: np.ndarray, longest: int, text_col: str = "text", out: str = "weighed"
) -> DataFrame:
    """Add a struct of ``n_words``, ``n_features`` and ``weight``, the mean gain rounded down."""

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weighed(texts: pd.Series) -> pd.DataFrame:
        rows = [
            (words, len(found), int(gain[found].sum()) // max(len(found), 1))
            for words, found in scan(texts.tolist(), longest, len(gain))
        ]
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    return docs.withColumn(out, weighed(F.coalesce(F.col(text_col), F.lit("")).cast("binary")))


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, the same for an id in every run.

    The highest sums of weight and noise are a draw without replacement in which a
    document's chance grows with the exponential of its weight.
    """
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(uniform)))


def draw(scored: DataFrame, percent: int, id_col: str = "doc_id", rank_col: str = "rank") -> DataFrame:
    """Number the best ``percent`` of the rows marked ``eligible`` by ``score``, then smaller id.

    Other rows get a null rank. Scores are whole numbers in a limited range, so counts
    per score place every score in the order, and only equal scores are sorted together.
    """
    per_score = stored(scored.filter("eligible").groupBy("score").agg(F.count("*").alias("rows")), "scores")
    places = F.sum(F.col("rows")).over(Window.orderBy(F.col("score").desc())) - F.col("rows")
    wanted = (per_score.agg(F.sum("rows")).first()[0] or 0) * percent // 100
    before, level = fresh(scored, "before"), fresh(scored, "level")
    reached = stored(
        per_score.select(F.col("score").alias(level), places.alias(before)).filter(F.col(before) < wanted), "levels"
    )
    lowest = reached.agg(F.min(level)).first()[0]
    inside = F.col("eligible") & (F.col("score") >= F.lit(lowest).cast("long"))
    order = Window.partitionBy("score").orderBy(F.col(id_col).asc_nulls_last())
    rank = F.col(before) + F.row_number().over(order)
    drawn = scored.filter(inside).join(reached, F.col("score") == F.col(level)).withColumn(rank_col, rank)
    no_rank = F.lit(None).cast("long")
    return (
        drawn.withColumn(rank_col, F.when(F.col(rank_col) <= wanted, F.col(rank_col)))
        .select(*scored.columns, rank_col)
        .unionAll(scored.filter(~F.coalesce(inside, F.lit(False))).withColumn(rank_col, no_rank))
    )


def importance_sample(
    docs: DataFrame,
    target: DataFrame,
    percent: int,
    longest: int = 2,
    buckets: int = 10_000,
    min_words: int = 20,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score every document against the ``target`` texts and draw the best ``percent``.

    Returns ``id_col``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``;
    documents that are not drawn have no rank, and only those of at least ``min_words``
    words can be. Words are runs of ASCII letters, digits and all other characters
    beyond ASCII; ``longest`` is the longest run of words that counts as one feature.

    Null and empty texts have no features and weight 0, and whole texts are scanned.
    Repeated rows get equal scores and successive ranks; null ids share one score per
    weight. An empty table gives no rows; an empty target makes all gains follow the
    corpus alone. Other columns are not read.
    """
    gain = gains(bucket_counts(target, longest, buckets, text_col), bucket_counts(docs, longest, buckets, text_col))
    weighed = weigh(docs.select(F.col(id_col), F.col(text_col).alias("text")), gain, longest)
    scored = stored(
        weighed.select(
            id_col, "weighed.*", (F.col("weighed.weight") + noise(F.col(id_col), seed)).alias("score")
        ),
        "importance-scores",
    )
    eligible = scored.withColumn("eligible", F.col("n_words") >= min_words)
    return draw(eligible, percent, id_col).drop("eligible")


def benchmark_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A tenth of the documents, those whose words resemble the benchmark texts preferred."""
    sample = importance_sample(
        table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"), percent=10, longest=1, seed=2024
    )
    return sample.select("doc_id", "n_features", "weight", "score", "rank")
