"""Token counts of sections: a document is encoded once, as a whole.

Tokens get their byte spans from the lengths of their vocabulary entries, since a
byte-level encoding loses nothing. The sorted spans are then joined to the sorted
section bounds. A token that crosses a bound goes where ``rule`` says:

* ``middle``: to the section that holds its middle byte;
* ``start``: to the section that holds its first byte;
* ``share``: to each section by its share of the token's bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from signalfold.llm.common import table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("middle", "start", "share")

Span = tuple[str, int, int]


def lines(text: str) -> list[Span]:
    """Each line, with its line end, as a section named by its number from 0."""
    spans, at = [], 0
    for number, line in enumerate(text.split("\n")):
        end = min(len(text), at + len(line) + 1)
        if end > at:
            spans.append((str(number), at, end))
        at = end
    return spans


class ByteEncoder:
    """Byte-level encoder that also tells where each token ends."""

    def __init__(self, rank_file: str):
        import tiktoken

        with open(rank_file, "rb") as listed:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, listed)}
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            self._sizes[rank] = len(token)

    def ends(self, text: str) -> np.ndarray:
        """The byte after each token of a text."""
        ids = self._encoding.encode_ordinary(text)
        return np.cumsum(self._sizes[ids])


def tokens_before(ends: np.ndarray, bounds: np.ndarray, rule: str) -> np.ndarray:
    """How many tokens lie before each byte bound, by the rule for tokens that cross it."""
    edges = np.concatenate([[0], ends])
    if rule == "share":
        return np.interp(bounds, edges, np.arange(len(edges)))
    first = edges[:-1]
    deciding = first if rule == "start" else (first + ends - 1) // 2
    return np.searchsorted(deciding, bounds, side="left")


def section_counts(
    encoder: ByteEncoder, text: str, spans: Sequence[Span], rule: str
) -> list[tuple[str | None, int, int, float]]:
    """Name, start, end and tokens of each section, and of the text outside them as None."""
    ends = encoder.ends(text)
    marks = sorted({0, len(text), *(p for _, a, b in spans for p in (a, b))})
    sizes = [len(text[a:b].encode("utf-8", "replace")) for a, b in zip(marks, marks[1:])]
    before = dict(zip(marks, tokens_before(ends, np.cumsum([0, *sizes]), rule).tolist()))
    found = [(name, a, b, before[b] - before[a]) for name, a, b in spans]
    outside = len(ends) - sum(f[3] for f in found)
    return found + ([(None, 0, len(text), outside)] if outside > 1e-9 else [])


def count_tokens(
    docs: DataFrame,
    rank_file: str,
    sections: Callable[[str], Sequence[Span]] = lines,
    rule: str = "middle",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per section: ``id_col``, ``section``, ``start``, ``end``, ``n_tokens``.

    ``sections`` gives non-overlapping character spans of a text. Tokens outside
    all of them are counted under a null section, so a document's counts add up
    to its tokens. Null and empty texts have no sections and give no rows;
    repeated rows are counted each.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    schema = T.StructType(
        [
            T.StructField(id_col, docs.schema[id_col].dataType),
            T.StructField("section", T.StringType()),
            T.StructField("start", T.LongType()),
            T.StructField("end", T.LongType()),
            T.StructField("n_tokens", T.DoubleType() if rule == "share" else T.LongType()),
        ]
    )
    names = schema.names

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = ByteEncoder(rank_file)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.iloc[:, 0], batch.iloc[:, 1]):
                if text:
                    rows += [(doc, *found) for found in section_counts(encoder, text, sections(text), rule)]
            yield pd.DataFrame(rows, columns=names)

    return docs.select(id_col, text_col).mapInPandas(counted, schema)


def document_line_tokens(
    spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokens of every line of every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(table(spark, base_dir, "documents"), f"{folder}/byte_bpe_50k.tiktoken")
