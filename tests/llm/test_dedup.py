"""Duplicate search against plain comparisons of all pairs, on made-up rows."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from signalfold.llm import embedding_dedup, line_dedup, simhash, substring_dedup
from signalfold.llm.components import smallest_reachable


def components(nodes, links):
    group = {n: n for n in nodes}

    def root(n):
        while group[n] != n:
            n = group[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        group[b] = a
    return {n: root(n) for n in nodes}


def sentence(rng, words):
    return " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(400)}" for _ in range(words))


def test_components_of_chains_stars_and_cliques(spark):
    links = [(i, i + 1) for i in range(40)] + [(200, 100 + i) for i in range(20)]
    links += [(300 + i, 300 + j) for i in range(12) for j in range(i)] + [(5, 5)]
    expected = components({n for link in links for n in link}, links)
    found = smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == expected
    assert smallest_reachable(spark.createDataFrame([], "a long, b long")).count() == 0


def test_later_copies_of_a_passage_are_found_with_their_offsets(spark):
    rng = random.Random(0)
    passage = ". ".join(sentence(rng, 15) for _ in range(4)) + "."
    texts = {
        3: f"{sentence(rng, 30)}. {passage} {sentence(rng, 9)}",
        5: f"{sentence(rng, 12)} {passage}\n{sentence(rng, 25)}",
        8: passage,
        9: sentence(rng, 60),
        10: "",
        11: None,
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = substring_dedup.repeated_passages(docs).collect()
    assert {(r["doc_id"], r["first_doc_id"]) for r in found} == {(5, 3), (8, 3)}
    for row in found:
        cut = texts[row["doc_id"]][row["start"] : row["end"]]
        assert cut in passage and len(cut.split()) >= 45 and row["n_words"] <= len(cut.split())
    assert substring_dedup.repeated_passages(docs.limit(0)).count() == 0


def test_copies_of_short_clauses_are_found_whole(spark):
    # Made-up shouted text, in which no clause has more than two words.
    rng = random.Random(5)
    shouted = " ".join(f"{sentence(rng, 1 + i % 2).upper()}!!" for i in range(40))
    docs = spark.createDataFrame([(1, shouted), (2, shouted), (3, sentence(rng, 50))], "doc_id long, text string")
    found = [tuple(r) for r in substring_dedup.repeated_passages(docs).collect()]
    assert found == [(2, 0, len(shouted), 60, 1)]


def test_passages_inside_running_text_are_found_to_their_ends(spark):
    rng = random.Random(6)
    passages = [sentence(rng, n) for n in (19, 20, 33, 64)]
    texts, expected = [], set()
    for doc in range(12):
        passage = passages[doc % 4]
        before, after = f"\u0130\u00e9{sentence(rng, 30)}\u00a0", f"\n{sentence(rng, 30)}"
        texts.append((doc, before + passage.replace(" ", "  ").title() + after))
        if doc > 4:
            start = len(before)
            expected.add((doc, start, len(texts[-1][1]) - len(after), len(passage.split()), doc % 4))
    expected = {row for row in expected if row[3] >= 20}
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert {tuple(r) for r in substring_dedup.repeated_passages(docs).collect()} == expected


def test_passages_equal_a_comparison_of_all_windows(spark):
    rng = random.Random(11)
    parts = [sentence(rng, n) for n in (5, 9, 14, 21, 26, 40, 70)]
    texts = []
    for doc in range(80):
        chosen = [p if rng.random() < 0.8 else sentence(rng, 12) for p in rng.choices(parts, k=5)]
        texts.append((doc, rng.choice(" \n").join(chosen)))
    texts += [(80 + i, texts[3 * i][1]) for i in range(15)]
    seen, expected = set(), defaultdict(set)
    for doc, text in texts:
        words = text.split()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                expected[doc].update(range(i, i + 20))
            seen.add(window)
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("start", F.lit(1))
    found = defaultdict(set)
    for row in substring_dedup.repeated_passages(docs).collect():
        first = len(texts[row["doc_id"]][1][: row["start"]].split())
        found[row["doc_id"]].update(range(first, first + row["n_words"]))
    assert found == expected
    for row in substring_dedup.without_repeated_passages(docs).collect():
        words = texts[row["doc_id"]][1].split()
        assert row["text"].split() == [w for i, w in enumerate(words) if i not in expected[row["doc_id"]]]


def one_word_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_repeated_lines_equal_a_comparison_of_all_lines(spark):
    rng = random.Random(1)
    lines = [sentence(rng, n) for n in (2, 4, 8, 9, 12, 15, 20, 40)]
    lines += ["a a a a a a a a a", "a a a a a a a a"]
    texts = []
    for doc in range(60):
        chosen = []
        for line in rng.sample(lines, 4):
            words = line.split()
            for _ in range(rng.choice((0, 0, 1, 2))):
                at = rng.randrange(len(words))
                words[at : at + rng.randrange(2)] = [f"n{rng.randrange(3)}"] * rng.randrange(2)
            chosen.append("  ".join(words))
        texts.append((doc, "\n".join(chosen)))
    earlier, expected = [], {}
    for doc, text in texts:
        for number, line in enumerate(text.split("\n")):
            words = line.split()
            if len(words) >= 3:
                if any(w == words or (min(len(w), len(words)) >= 8 and one_word_apart(w, words)) for _, w in earlier):
                    expected[doc, number] = True
                earlier.append(((doc, number), words))
    docs = spark.createDataFrame([*texts, (70, None), (71, "")], "doc_id long, text string")
    found = line_dedup.repeated_lines(docs).collect()
    assert {(r["doc_id"], r["line"]) for r in found} == set(expected)
    left = {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_lines(docs).collect()}
    assert left[70] is None and left[71] == ""
    for doc, text in texts:
        kept = [x for i, x in enumerate(text.split("\n")) if (doc, i) not in expected]
        assert left[doc] == "\n".join(kept)


@pytest.mark.parametrize("distance", [0, 3, 4])
def test_close_fingerprints_equal_a_comparison_of_all_pairs(spark, distance):
    rng = random.Random(distance)
    prints = {rng.getrandbits(64) for _ in range(150)}
    for value in list(prints):
        prints.add(value ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(7))}))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    expected = {
        (a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= distance
    }
    frame = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    assert {(r["a"], r["b"]) for r in simhash.close_pairs(frame, distance).collect()} == expected


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(4)
    text = sentence(rng, 400)
    rows = [(4, text), (2, text + " end"), (7, sentence(rng, 300)), (7, "again"), (8, None), (9, " "), (None, "x")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, fingerprint int")
    kept = simhash.first_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["2", "7", "8", "None"]


@pytest.mark.parametrize("cell", [4096, 16])
def test_vector_links_equal_a_comparison_of_all_pairs(spark, cell, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CELL", cell)
    monkeypatch.setattr(embedding_dedup, "BLOCK", 32)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 24))
    rows = [(i, (centres[i % 30] + rng.normal(0, 0.12, 24)).tolist(), i % 2) for i in range(240)]
    rows += [(300 + i, rows[0][1], 0) for i in range(5)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] + [1.0] * 23]
    rows += [(400 + i, v, 0) for i, v in enumerate(odd)] + [(500, rows[0][1], None)]
    links, count = [], defaultdict(int)
    usable = [(i, np.array(v) / np.linalg.norm(v), g) for i, v, g in rows if i < 400]
    for i, v, g in usable:
        for j, w, h in usable:
            if i != j and g == h and v @ w >= 0.93:
                links.append((i, j))
                count[i] += 1
    group = components([r[0] for r in rows], links)
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: r for r in embedding_dedup.near_duplicates(vectors, 0.93).collect()}
    assert len(found) == len(rows)
    lost = sum(count.values()) - sum(r["n_links"] for r in found.values())
    assert 0 <= lost <= 0.01 * sum(count.values())
    if not lost:
        assert {i: r["component_id"] for i, r in found.items()} == group


def test_no_link_at_the_threshold_is_lost_in_a_large_group(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CELL", 64)
    monkeypatch.setattr(embedding_dedup, "BLOCK", 512)
    rng = np.random.default_rng(5)
    one = rng.normal(size=(3000, 48))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    away = rng.normal(size=one.shape)
    away -= (away * one).sum(axis=1, keepdims=True) * one
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    other = 0.9301 * one + np.sqrt(1 - 0.9301**2) * away
    rows = [(i, v.tolist(), 0) for i, v in enumerate([*one, *other])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embedding_dedup.near_duplicates(vectors, 0.93).collect()}
    assert found == {i: (1, i % 3000) for i in range(6000)}


def test_no_vectors_give_no_groups(spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    assert embedding_dedup.near_duplicates(vectors, 0.93).count() == 0


def test_removed_lines_name_a_line_that_stays(spark):
    words = sentence(random.Random(8), 12).split()
    lines = [" ".join(f"n{k}" if i < k else w for i, w in enumerate(words)) for k in range(2)]
    lines.append(" ".join(["n1", "m", *words[2:]]))
    lines.append(" ".join(["n1", "m", "m", *words[3:]]))
    docs = spark.createDataFrame([(5 + i, line) for i, line in enumerate([*lines, lines[2]])], "doc_id long, text string")
    found = sorted(map(tuple, line_dedup.repeated_lines(docs).collect()))
    assert [row[:4] for row in found] == [(6, 0, 5, 0), (7, 0, 5, 0), (8, 0, 5, 0), (9, 0, 5, 0)]
    assert line_dedup.repeated_lines(docs.limit(0)).count() == 0
