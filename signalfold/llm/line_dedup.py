"""Line dedup by a deletion-neighbourhood join.

Two lines are near copies when one word was replaced, inserted or deleted. Each
line emits the hashes of itself and of every variant with one word left out:

* lines that become equal by losing the word at the same place are one replaced
  word apart;
* a line that equals another one's variant is one word shorter than it.

So the place of the lost word verifies the distance, and the earliest line of
each group can be found by an aggregate instead of comparing all its pairs.

Only lines that may have a near copy emit variants. One edit leaves the first or
the last half of a line as it was, so a line that shares neither half with any
other distinct line has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalfold.llm.common import fresh, table
from signalfold.llm.components import to_roots
from signalfold.llm.run_hash import RunHasher, mixed, portions
from signalfold.session import discard, stored

HALVES = ["half0", "half1", "half2", "half3"]
LINES = "doc long, line int, digest long, half0 long, half1 long, half2 long, half3 long"


def text_lines(docs: DataFrame, min_words: int, min_edit_words: int) -> DataFrame:
    """Number, digest and hashed halves of each line with at least ``min_words`` words.

    Lines of odd and even length differ in how long a half is, so each line has
    halves for its own length and for one word less.
    """

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = RunHasher()
        for batch in batches:
            found = [np.empty((7, 0), dtype=np.int64)]
            ids = batch["doc"].to_numpy()
            for start, texts in portions(batch["text"]):
                hasher.read(texts)
                size = np.diff(hasher.lines)
                line = np.flatnonzero(size >= min_words)
                text = np.searchsorted(hasher.texts, line, side="right") - 1
                first, last, n = hasher.lines[line], hasher.lines[line + 1], size[line]
                columns = [ids[start + text], line - hasher.texts[text], mixed(hasher.runs(first, last), n)]
                for half in (n // 2, (n - 1) // 2):
                    columns.append(mixed(hasher.runs(first, first + half), 2 * half))
                    columns.append(mixed(hasher.runs(last - half, last), 2 * half + 1))
                columns = np.stack(columns)
                columns[3:, n < min_edit_words] = 0
                found.append(columns)
            yield pd.DataFrame(dict(zip(["doc", "line", "digest", *HALVES], np.concatenate(found, axis=1))))

    return docs.mapInPandas(hashed, LINES)


VARIANTS = "doc long, line int, place int, variant long"


def line_variants(docs: DataFrame) -> DataFrame:
    """For the lines listed in ``lines``: the line itself, and without each word in turn.

    ``place`` is the number of the word left out, or -1 for the line itself.
    """

    def emitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = RunHasher()
        for batch in batches:
            found = [np.empty((4, 0), dtype=np.int64)]
            for doc, text, lines in zip(batch["doc"], batch["text"], batch["lines"]):
                hasher.read([text.encode("utf-8", "replace")])
                for line in lines:
                    first, last = hasher.lines[line], hasher.lines[line + 1]
                    size = last - first
                    rows = np.empty((4, size + 1), dtype=np.int64)
                    rows[0], rows[1], rows[2] = doc, line, np.arange(-1, size)
                    rows[3, :1] = mixed(hasher.runs(first[None], last[None]), size)
                    rows[3, 1:] = mixed(hasher.without_one(first, last), size - 1)
                    found.append(rows)
            yield pd.DataFrame(dict(zip(["doc", "line", "place", "variant"], np.concatenate(found, axis=1))))

    return docs.mapInPandas(emitted, VARIANTS)


def repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = 3,
    min_edit_words: int = 8,
) -> DataFrame:
    """Lines to remove: ``id_col``, ``line``, ``kept_doc_id``, ``kept_line``, ``edits``.

    A line goes when an earlier one, by document id and line number, has the same
    words (``edits`` 0) or is one word apart (``edits`` 1). It is listed with a line
    that stays: where the earlier line goes too, with the one that this goes for.
    Lines under ``min_edit_words`` words must be equal, and lines under
    ``min_words`` words always stay. Ids must be whole numbers. Null ids and texts
    give no rows, nor does an empty table; rows that share an id are read as texts
    of one document.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).filter(
        "doc is not null and text is not null"
    )
    lines = stored(text_lines(texts, min_words, min_edit_words), "lines")
    distinct = stored(
        lines.groupBy("digest").agg(F.min(F.struct("doc", "line", *HALVES)).alias("first")).select("digest", "first.*"),
        "distinct-lines",
    )
    halves = distinct.select(
        "doc", "line", F.explode(F.array_distinct(F.array(*HALVES))).alias("half")
    ).filter("half != 0")
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).filter("n > 1").select("half")
    maybe = (
        halves.join(shared, "half")
        .groupBy(F.col("doc").alias("of"))
        .agg(F.collect_set("line").alias("lines"))
    )
    variants = stored(
        line_variants(texts.join(maybe, F.col("doc") == F.col("of")).select("doc", "text", "lines")), "variants"
    )

    at = F.struct("doc", "line")
    by_place = variants.groupBy("variant", "place").agg(F.min(at).alias("same_place"))
    by_kind = by_place.groupBy("variant").agg(
        F.min(F.when(F.col("place") < 0, F.col("same_place"))).alias("whole"),
        F.min(F.when(F.col("place") >= 0, F.col("same_place"))).alias("shortened"),
    )
    near = stored(
        variants.join(by_place, ["variant", "place"])
        .join(by_kind, "variant")
        .withColumn(
            "match",
            F.when(F.col("place") < 0, F.col("shortened")).otherwise(F.least("same_place", "whole")),
        )
        .filter(F.col("match") < at)
        .groupBy("doc", "line")
        .agg(F.min("match").alias("match")),
        "near-lines",
    )
    discard(variants)
    followed = near.select(at.alias("node"), F.col("match").alias("parent"))
    stay = near.select("match").distinct().join(near.select(at.alias("gone")), F.col("match") == F.col("gone"), "left_anti")
    parents = stored(followed.unionAll(stay.select("match", "match")), "line-parents")
    survivors = to_roots(parents).select("node.*", F.col("parent").alias("match"))
    discard(near, parents)
    kept = distinct.join(survivors.where("match != struct(doc, line)"), ["doc", "line"], "left").select(
        "digest", at.alias("first"), "match"
    )
    return (
        lines.select("doc", "line", "digest")
        .join(kept, "digest")
        .filter(F.col("match").isNotNull() | (at > F.col("first")))
        .select(
            F.col("doc").alias(id_col),
            "line",
            F.coalesce("match.doc", "first.doc").alias("kept_doc_id"),
            F.coalesce("match.line", "first.line").alias("kept_line"),
            F.when(F.col("match").isNull(), 0).otherwise(1).alias("edits"),
        )
    )


def without_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: int
) -> DataFrame:
    """The documents without their repeated lines; columns stay as they are.

    A document that loses all its lines stays, with an empty text.
    """
    gone, of = fresh(docs, "gone_lines"), fresh(docs, "gone_from")
    removed = (
        repeated_lines(docs, id_col, text_col, **options)
        .groupBy(F.col(id_col).alias(of))
        .agg(F.collect_set("line").alias(gone))
    )
    left = F.filter(
        F.split(F.col(text_col), "\n"), lambda _, at: ~F.array_contains(F.col(gone), at)
    )
    text = F.when(F.col(gone).isNull(), F.col(text_col)).otherwise(F.array_join(left, "\n"))
    return docs.join(removed, F.col(id_col) == F.col(of), "left").withColumn(text_col, text).select(*docs.columns)


def document_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of all documents that repeat an earlier line, up to one changed word."""
    return repeated_lines(table(spark, base_dir, "documents"))
