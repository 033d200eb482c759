"""Substring dedup: passages that already stand in an earlier document are cut out.

Whole texts, lines and pairs of neighbouring lines are hashed as units. Digests are
grouped over the corpus, the earliest unit stays, and all later ones are repeated.

Shared passages also start and end inside lines. What no repeated unit covers is
compared by windows of ``min_words`` words at every word. Hashing all windows would take
more room than the texts, so each window first names an anchor: the shorter run of words
in it with the smallest hash. Neighbouring windows mostly share their anchor, and equal
windows have equal anchors, so only windows whose anchor occurs more than once are hashed.
The earliest place of a window is never inside a repeated unit, so leaving those out
loses nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalfold.llm.common import fresh, table
from signalfold.llm.run_hash import RunHasher, mixed
from signalfold.session import discard, stored

WIDE_BLANK = re.compile(r"[^\S\x20\x09-\x0D]")
RUNS = "doc long, place int, words int, first int, last int, digest long"
WINDOWS = "doc long, place int, first int, last int, digest long"


def _folded(text: str) -> str:
    """The text in lower case with ASCII blanks only, one character for each of its own."""
    return WIDE_BLANK.sub(" ", text).replace("İ", "i").lower()


def anchor_words(size: int) -> int:
    """Words of an anchor in windows of ``size`` words."""
    return (size + 1) // 3


def _units(hasher: RunHasher, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last word of the text, its lines and its pairs of lines with ``size`` words or more."""
    lines = np.unique(hasher.lines)
    first = np.concatenate([lines[:-1], lines[:-2], lines[:1]])
    last = np.concatenate([lines[1:], lines[2:], lines[-1:]])
    bounds = np.unique(np.stack([first, last])[:, last - first >= size], axis=1)
    return bounds[0], bounds[1]


def _anchors(hasher: RunHasher, text: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of each window of ``size`` words, and the hash of each run of an anchor's length."""
    hasher.read([text.encode("utf-8", "replace")])
    if hasher.n_words < size:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    short = anchor_words(size)
    at = np.arange(hasher.n_words - short + 1)
    digests = mixed(hasher.runs(at, at + short), short)
    inside = np.lib.stride_tricks.sliding_window_view(digests, size - short + 1)
    return inside.argmin(axis=1) + np.arange(len(inside)), digests


def _word_bounds(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a folded text starts and ends, in characters."""
    letters = np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), dtype="<u4")
    blank = (letters == 32) | ((letters >= 9) & (letters <= 13))
    turns = np.flatnonzero(blank[1:] != blank[:-1])
    return turns[::2], turns[1::2]


def _frames(parts: Iterator[list[np.ndarray | int]], names: list[str], rows: int = 200_000) -> Iterator[pd.DataFrame]:
    """Frames of about ``rows`` rows from the columns of one text after another."""
    held, size = [], 0
    for part in parts:
        held.append(np.stack(np.broadcast_arrays(*part)))
        size += held[-1].shape[1]
        if size >= rows:
            yield pd.DataFrame(dict(zip(names, np.concatenate(held, axis=1))))
            held, size = [], 0
    if held:
        yield pd.DataFrame(dict(zip(names, np.concatenate(held, axis=1))))


def text_runs(texts: DataFrame, size: int) -> DataFrame:
    """First word, length, character span and digest of every unit and, with length 0, every anchor."""

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[list[np.ndarray | int]]:
        hasher = RunHasher()
        for batch in batches:
            for doc, text in zip(batch["doc"], batch["text"]):
                text = _folded(text)
                anchors, digests = _anchors(hasher, text, size)
                places = np.unique(anchors)
                yield [doc, places, 0, 0, 0, digests[places]]
                at, end = _units(hasher, size)
                if len(at):
                    starts, ends = _word_bounds(text)
                    yield [doc, at, end - at, starts[at], ends[end - 1], mixed(hasher.runs(at, end), end - at)]

    names = ["doc", "place", "words", "first", "last", "digest"]
    return texts.mapInPandas(lambda batches: _frames(found(batches), names), RUNS)


def repeated_units(units: DataFrame) -> DataFrame:
    """All units or windows but the earliest of each digest, with its document as ``kept_doc``."""
    at = F.struct("doc", "place")
    earliest = (
        units.groupBy("digest").agg(F.min(at).alias("kept"), F.count("*").alias("n")).filter("n > 1").drop("n")
    )
    later = units.join(earliest, "digest").filter(at > F.col("kept"))
    return later.select("doc", "place", "words", "first", "last", F.col("kept.doc").alias("kept_doc"))


def _occurring_twice(anchors: DataFrame) -> DataFrame:
    """The anchors whose digest another one has too."""
    shared = anchors.groupBy("digest").agg(F.count("*").alias("n")).filter("n > 1").select("digest")
    return anchors.join(shared, "digest")


def uncovered_anchors(anchors: DataFrame, units: DataFrame, size: int) -> DataFrame:
    """Anchors shared outside repeated ``units``, as one row of ``places`` per document."""
    reach = size - anchor_words(size)
    spans = units.groupBy(F.col("doc").alias("of")).agg(F.collect_set(F.struct("place", "words")).alias("units"))
    # Every window with the anchor lies within ``reach`` words around it.
    inside = F.exists(
        "units",
        lambda u: (u["place"] <= F.col("place") - reach) & (F.col("place") + size <= u["place"] + u["words"]),
    )
    left = _occurring_twice(anchors).join(spans, F.col("doc") == F.col("of"), "left")
    left = stored(left.filter(~F.coalesce(inside, F.lit(False))).select("doc", "place", "digest"), "passage-anchors")
    return _occurring_twice(left).groupBy(F.col("doc").alias("of")).agg(F.collect_set("place").alias("places"))


def anchored_windows(texts: DataFrame, size: int) -> DataFrame:
    """First word, character span and digest of each window whose anchor is listed in ``places``."""

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[list[np.ndarray | int]]:
        hasher = RunHasher()
        for batch in batches:
            for doc, text, places in zip(batch["doc"], batch["text"], batch["places"]):
                text = _folded(text)
                anchors, _ = _anchors(hasher, text, size)
                at = np.flatnonzero(np.isin(anchors, places))
                starts, ends = _word_bounds(text)
                yield [doc, at, starts[at], ends[at + size - 1], mixed(hasher.runs(at, at + size), size)]

    names = ["doc", "place", "first", "last", "digest"]
    return texts.mapInPandas(lambda batches: _frames(found(batches), names), WINDOWS)


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 20
) -> DataFrame:
    """Passages to remove: ``id_col``, ``start``, ``end``, ``n_words``, ``first_doc_id``.

    The earliest occurrence by document id, then place, stays; all later ones are
    listed with their character offsets in the original text. Case and the kind and
    number of blanks make no difference. Repeated units and windows that overlap or
    adjoin form one passage, and ``first_doc_id`` is the earliest document that one of
    them was first seen in. Whole texts are compared, however long. Ids are whole
    numbers, or text that holds some; other ids fail. Passages under ``min_words``
    words stay. A passage repeated in its own document counts too; words that repeat
    without a break stay once. Null ids and null or empty
    texts give no rows. Rows that share an id are read as texts of one document.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).filter(
        "doc is not null and text is not null"
    )
    runs = stored(text_runs(texts, min_words), "passage-runs")
    units = stored(repeated_units(runs.filter("words > 0")), "repeated-units")
    maybe = uncovered_anchors(runs.filter("words = 0").drop("words"), units, min_words)
    windows = stored(
        anchored_windows(
            texts.join(maybe, F.col("doc") == F.col("of")).select("doc", "text", "places"), min_words
        ),
        "passage-windows",
    )
    discard(runs)
    repeated = units.unionByName(repeated_units(windows.withColumn("words", F.lit(min_words))))

    in_doc = Window.partitionBy("doc").orderBy("place", "words")
    reached = F.max(F.col("place") + F.col("words")).over(in_doc.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("place") > reached, F.lit(True))
    return (
        repeated.withColumn("opens", opens.cast("int"))
        .withColumn("passage", F.sum("opens").over(in_doc.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(F.col("doc").alias(id_col), "passage")
        .agg(
            F.min("first").cast("long").alias("start"),
            F.max("last").cast("long").alias("end"),
            (F.max(F.col("place") + F.col("words")) - F.min("place")).cast("long").alias("n_words"),
            F.min("kept_doc").alias("first_doc_id"),
        )
        .drop("passage")
    )


def without_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 20
) -> DataFrame:
    """The documents without their repeated passages; other columns stay as they are.

    A document that loses all its words stays, with what stood around them. Ids must
    be unique, since passages are found by id.
    """
    of, gone = fresh(docs, "gone_from"), fresh(docs, "gone_spans")
    spans = (
        repeated_passages(docs, id_col, text_col, min_words)
        .groupBy(F.col(id_col).alias(of))
        .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias(gone))
    )
    text, n = F.col(text_col), F.size(gone)

    def between(i: Column) -> Column:
        start = F.coalesce(F.get(F.col(gone), i - 1)["end"], F.lit(0))
        end = F.coalesce(F.get(F.col(gone), i)["start"], F.length(text).cast("long"))
        return F.substring(text, (start + 1).cast("int"), (end - start).cast("int"))

    left = F.array_join(F.transform(F.sequence(F.lit(0), n), between), "")
    kept = F.when(F.col(gone).isNull(), text).otherwise(left)
    return docs.join(spans, F.col(id_col) == F.col(of), "left").withColumn(text_col, kept).select(*docs.columns)


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of all documents that repeat an earlier one, with their offsets."""
    return repeated_passages(table(spark, base_dir, "documents"))
