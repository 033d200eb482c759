"""Best-fit packing of tokenised documents into sequences of a fixed length.

Every piece goes where the sum of squares of the numbers of open sequences per
remaining gap becomes smallest. That keeps many different gaps open, so later
pieces find one that they fill exactly. Tasks pack their share of the pieces
alone, longest first; a task leaves a few sequences partly filled at most.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalfold.llm.common import fresh, table

#: Words a worker keeps the token ids of.
KEPT_WORDS = 1_000_000

#: Marks that the tokenizer parts from the letters before them.
MARKS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


class WordEncoder:
    """Encodes texts with a tokenizer that composes and lower-cases characters.

    The tokenizer must split words at blanks, drop those, and part letters from the
    marks behind them. Each distinct word is then encoded once and its ids are kept
    as bytes; a word with marks at its end takes the ids of its letters and marks.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._for_words = Tokenizer.from_file(tokenizer_file)
        self._for_words.normalizer = normalizers.Sequence([])
        self._for_runs = Tokenizer.from_file(tokenizer_file)
        self._for_runs.normalizer = normalizers.Sequence([])
        self._for_runs.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.WhitespaceSplit(),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        # Lower-casing must not turn ordinary text into a special token.
        self._for_words.encode_special_tokens = self._for_runs.encode_special_tokens = True
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._closes = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        if suffix:
            self._closes[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self._ids: dict[bytes, bytes] = {}

    def _each(self, words: list[bytes]) -> list[bytes]:
        found = self._for_words.encode_batch_fast(
            [w.decode() for w in words], add_special_tokens=False
        )
        return [np.array(f.ids, dtype="<u4").tobytes() for f in found]

    def _runs(self, runs: list[bytes]) -> list[bytes]:
        """Ids of runs of only letters or only marks, encoded as one text.

        Every run closes at least one token with the end-of-word suffix. So when
        there are as many closing tokens as runs, each of them ends its run;
        otherwise the runs are encoded one by one.
        """
        text = b" ".join(runs).decode()
        found = self._for_runs.encode_batch_fast([text], add_special_tokens=False)[0]
        ids = np.array(found.ids, dtype="<u4")
        ends = 4 * (np.flatnonzero(self._closes[ids]) + 1)
        if len(ends) != len(runs):
            return self._each(runs)
        data, ends = ids.tobytes(), ends.tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def _learn(self, words: set[bytes]) -> None:
        known, runs, marked, others = self._ids, set(), [], []
        for word in words:
            letters = word.rstrip(MARKS)
            if not letters.decode().isalpha():
                others.append(word)
                continue
            runs.add(letters)
            if len(letters) < len(word):
                marks = word[len(letters) :]
                runs.add(marks)
                marked.append((word, letters, marks))
        for new, encode in ((list(runs.difference(known)), self._runs), (others, self._each)):
            if new:
                known.update(zip(new, encode(new)))
        known.update((word, known[letters] + known[marks]) for word, letters, marks in marked)

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if any(token in text for token in self._special):
            found = self._tokenizer.encode(text, add_special_tokens=False)
            return np.array(found.ids, dtype="<u4").tobytes()
        # The tokenizer lower-cases each character alone, so a final sigma gets no form of its own.
        text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()
        words = text.encode("utf-8", "replace").split()
        new = set(words).difference(self._ids)
        if new:
            if len(self._ids) + len(new) > KEPT_WORDS:
                self._ids.clear()
                new = set(words)
            self._learn(new)
        return b"".join(map(self._ids.__getitem__, words))


@cache
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of a file, shared by the tasks that one worker process runs."""
    return WordEncoder(tokenizer_file)


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int = 4096,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode whole documents, end each with ``end_id`` and cut only the longer ones.

    Gives ``id_col``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian
    unsigned 32-bit). A null or blank text is one piece that holds the end id.
    The file must hold a tokenizer that splits words at blanks and drops those.
    """
    id_type = docs.schema[id_col].dataType
    schema = T.StructType(
        [
            T.StructField(id_col, id_type),
            T.StructField("piece", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids", T.BinaryType()),
        ]
    )
    end = np.array([end_id], dtype="<u4").tobytes()
    step = 4 * max_tokens

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        for batch in batches:
            row, piece, ids = [], [], []
            for at, text in enumerate(batch.column(1)):
                data = encoder.encode(text.as_py() or "") + end
                for k, begin in enumerate(range(0, len(data), step)):
                    row.append(at)
                    piece.append(k)
                    ids.append(data[begin : begin + step])
            pieces = np.array(piece, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(row, pa.int64())),
                    pa.array(pieces, pa.int32()),
                    pa.array(pieces * max_tokens, pa.int64()),
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array(ids, pa.binary()),
                ],
                names=[id_col, "piece", "start", "length", "ids"],
            )

    return docs.select(id_col, text_col).mapInArrow(cut, schema)


class SumOfSquares:
    """Open sequences by remaining gap, and the rule that picks one for a piece."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.open = np.zeros(capacity + 1, dtype=np.int64)
        self.by_gap: dict[int, list[int]] = {}
        self.opened = 0

    def place(self, length: int, avoid: int = -1) -> tuple[int, int]:
        """The sequence a piece goes to, other than ``avoid``, and its place there."""
        gaps = self.open[length:]
        left = self.open[: len(gaps)].copy()
        left[0] = -1  # a full sequence is closed and counts no more
        never = np.iinfo(np.int64).max
        change = np.where(gaps > 0, 2 * (left - gaps) + 2, never)
        fresh_gap = self.capacity - length
        opening = 2 * int(self.open[fresh_gap]) + 1 if fresh_gap else 0
        best = int(change.argmin())
        if gaps[best] == 1 and self.by_gap[best + length][-1] == avoid:
            change[best] = never
            best = int(change.argmin())
        if change[best] <= opening:
            gap = best + length
            waiting = self.by_gap[gap]
            sequence = waiting.pop(-2 if waiting[-1] == avoid else -1)
            self.open[gap] -= 1
        else:
            gap, sequence = self.capacity, self.opened
            self.opened += 1
        if gap > length:
            self.open[gap - length] += 1
            self.by_gap.setdefault(gap - length, []).append(sequence)
        return sequence, self.capacity - gap


def pack(pieces: DataFrame, capacity: int = 4096, length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece; other columns pass through.

    Pieces lie gapless from offset 0. Lengths must be from 1 to ``capacity``.
    The order of work depends on the rows alone, so a repeated task gives the
    same sequences. A repeated row goes to another sequence than the copy before
    it. An empty table stays empty; own columns of those two names are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    order = fresh(pieces, "deal")
    keys = [c for c, kind in pieces.dtypes if not kind.startswith(("map", "variant", "binary"))]
    dealt = pieces.withColumn(order, F.xxhash64(*keys))
    schema = T.StructType(
        [
            *pieces.schema.fields,
            T.StructField("sequence_id", T.LongType()),
            T.StructField("offset", T.LongType()),
        ]
    )

    kept = pieces.columns

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = SumOfSquares(capacity)
        first = TaskContext.get().partitionId() << 40
        last_row, sequence = None, -1
        for batch in batches:
            lengths = batch.column(batch.schema.get_field_index(length_col)).to_pylist()
            places = []
            for row, length in zip(batch.column(batch.schema.get_field_index(order)).to_pylist(), lengths):
                sequence, offset = bins.place(length, sequence if row == last_row else -1)
                last_row = row
                places.append((sequence, offset))
            found = np.array(places, dtype=np.int64).reshape(-1, 2)
            columns = [batch.column(batch.schema.get_field_index(c)) for c in kept]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(found[:, 0] + first), pa.array(found[:, 1])],
                names=schema.names,
            )

    return (
        dealt.repartition(order)
        .sortWithinPartitions(F.col(length_col).desc(), order)
        .mapInArrow(placed, schema)
    )


def packed_documents(
    spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """All documents in sequences of at most 4096 tokens, with a checksum of each piece's ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = token_pieces(table(spark, base_dir, "documents"), f"{folder}/word_bpe_49k.json")
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
