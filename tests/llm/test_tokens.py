"""Token counts and packing against direct encodings, on made-up texts."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from signalfold.llm import packing, token_counts

TEXTS = [
    None,
    "",
    " \n\t",
    "Plain words, and CAPITALS.\n\nIt's 100% naïve — “quoted” text\x0b\x1c!",
    "é <|endoftext|> ΣΑΣ İstanbul \U0001f600\U0001f600",
    "ΣΑΣ. İstanbul, J\u030ca E\u0301! <|ENDOFTEXT|> don't it's' ab12. 12ab, x</w>. \u4e2d\u6587\u3002 ª. I'll.",
    "tail " * 9000,
    "y" * 30000,
]


@pytest.fixture(scope="module")
def folder():
    path = os.environ.get("TOKENIZER_DIR")
    if not path:
        pytest.skip("TOKENIZER_DIR is not set")
    return path


def test_pieces_hold_the_ids_of_whole_texts(spark, folder):
    from tokenizers import Tokenizer

    path = f"{folder}/word_bpe_49k.json"
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    pieces = defaultdict(list)
    for row in packing.token_pieces(docs, path).orderBy("doc_id", "piece").collect():
        ids = np.frombuffer(bytes(row["ids"]), "<u4").tolist()
        assert row["start"] == len(pieces[row["doc_id"]]) and row["length"] == len(ids) <= 4096
        pieces[row["doc_id"]] += ids
    tokenizer = Tokenizer.from_file(path)
    for doc, text in enumerate(TEXTS):
        assert pieces[doc] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_sequences_are_gapless_and_nearly_full(spark):
    rng = np.random.default_rng(0)
    lengths = [int(n) for n in rng.integers(1, 101, 3000)] + [100] * 5
    pieces = spark.createDataFrame([(i, n, -1) for i, n in enumerate(lengths)], "piece long, length long, offset int")
    packed = packing.pack(pieces.repartition(1), capacity=100)
    bins = defaultdict(list)
    for row in packed.collect():
        bins[row["sequence_id"]].append((row["offset"], row["length"]))
    for placed in bins.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 100
    assert sum(map(len, bins.values())) == len(lengths)
    assert len(bins) <= 1.05 * sum(lengths) / 100 + 8
    assert packing.pack(pieces.limit(0)).count() == 0


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_section_counts_add_up_to_the_whole_text(spark, folder, rule):
    path = f"{folder}/byte_bpe_50k.tiktoken"
    encoder = token_counts.ByteEncoder(path)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    totals = defaultdict(float)
    for row in token_counts.count_tokens(docs, path, rule=rule).collect():
        assert row["section"] is not None
        totals[row["doc_id"]] += row["n_tokens"]
    for doc, text in enumerate(TEXTS):
        ends = encoder.ends(text or "")
        assert totals[doc] == pytest.approx(len(ends))
        assert not text or ends[-1] == len(text.encode())


def test_tokens_across_a_bound_follow_the_rule():
    ends = np.array([3, 4, 9])  # three made-up tokens of 3, 1 and 5 bytes
    bounds = np.array([0, 1, 2, 6, 7, 9])
    assert token_counts.tokens_before(ends, bounds, "start").tolist() == [0, 1, 1, 3, 3, 3]
    assert token_counts.tokens_before(ends, bounds, "middle").tolist() == [0, 0, 1, 2, 3, 3]
    assert token_counts.tokens_before(ends, bounds, "share") == pytest.approx([0, 1 / 3, 2 / 3, 2.4, 2.6, 3])


def test_both_copies_of_a_row_go_to_different_sequences(spark):
    rng = random.Random(9)
    rows = [(i, rng.randrange(1, 900)) for i in range(600)]
    packed = packing.pack(spark.createDataFrame(rows + rows, "doc_id long, length long")).collect()
    places = {(r["doc_id"], r["sequence_id"]) for r in packed}
    assert len(packed) == len(places) == 1200
    used = {}
    for r in sorted(packed, key=lambda r: r["offset"]):
        assert r["offset"] == used.get(r["sequence_id"], 0)
        used[r["sequence_id"]] = r["offset"] + r["length"]
    least = sum(n for _, n in rows) * 2 / 4096
    assert max(used.values()) <= 4096 and len(used) <= least + 9
