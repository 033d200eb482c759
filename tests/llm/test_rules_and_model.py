"""Quality rules, url filters, quality model and mixing on made-up rows."""

import re
from collections import Counter

import numpy as np
import pytest

from signalfold.llm import mixing, quality_model, quality_rules, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "the cat sat on a mat and it was the best of all the mats in that old house by the sea"
TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "a b c d e f g h " * 3,
    "x " * 30 + "y\n\nx\nx\ny z\r\nx",
    "# $ ab|cd <tag> 100%\nab|cd\n# $ ab|cd <tag> 100%",
    PROSE,
    PROSE + "\n" + PROSE,
    "ünï cödé \U0001f600 wörter\x0bhere\x0cthere",
    " ".join(f"w{i % 97}" for i in range(5000)),
]


def counted(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
    }


def test_quality_counts_equal_a_plain_count(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "id long, text string")
    rows = docs.select("id", quality_rules.quality(docs["text"]).alias("q")).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        expected = counted(TEXTS[row["id"]])
        assert {k: row["q"][k] for k in expected} == expected


def test_good_documents_keep_prose_and_all_columns(spark):
    junk = [PROSE.upper(), " | ".join(PROSE.split()), "cat " * 30, None]
    docs = spark.createDataFrame(
        [(i, t, "mine") for i, t in enumerate([PROSE, PROSE, *junk])], "id long, text string, quality string"
    )
    kept = quality_rules.good_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(r["id"] for r in kept.collect()) == [0, 1]
    assert quality_rules.good_documents(docs.limit(0)).count() == 0


def test_longest_url_rule_wins_and_hosts_cover_subdomains(spark):
    cases = {
        "http://A.Example.NET/en/1?x=/de/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/de/1": ("example.net", "/de/1", "net/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "https://x.org#/fr/": ("x.org", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    labelled = spark.createDataFrame([], "url string, good boolean")
    found = url_filter.judge_urls(pages, labelled, url_filter.CRAWL_RULES).collect()
    urls = list(cases)
    assert {urls[r["page_id"]]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found} == cases


def test_templates_split_where_labels_differ(spark):
    urls = [(f"http://h.test/{part}/{i}", part == "news") for i in range(200) for part in ("news", "ads")]
    labelled = spark.createDataFrame(urls, "url string, good boolean")
    pages = labelled.select("url").withColumn("page_id", labelled["url"])
    found = url_filter.judge_urls(pages, labelled, ()).collect()
    assert {(r["template"], r["verdict"]) for r in found} == {
        ("h.test/news/*", "allow"),
        ("h.test/ads/*", "block"),
    }


def test_a_bad_branch_of_a_large_host_is_blocked(spark):
    towns = [f"{a}{b}" for a in "abcdefghijklmno" for b in "abcdefghijklmno"]
    urls = [(f"http://h.test/{town}/{i}", True) for town in towns for i in range(30)]
    urls += [(f"http://h.test/ads/{i}", False) for i in range(50)]
    labelled = spark.createDataFrame(urls, "url string, good boolean")
    pages = labelled.select("url").withColumn("page_id", labelled["url"])
    found = url_filter.judge_urls(pages, labelled, ()).filter("verdict = 'block'").collect()
    assert {r["page_id"] for r in found} == {url for url, good in urls if not good}


def test_branches_that_differ_far_down_are_told_apart(spark):
    urls = [(f"http://h.test/a/b/c/d{i % 7}/{part}/{i}", part == "news") for i in range(200) for part in ("news", "ads")]
    labelled = spark.createDataFrame(urls, "url string, good boolean")
    urls.append(("http://h.test/a/b/c" + "/x" * 300, True))
    pages = spark.createDataFrame([(url, url) for url, _ in urls], "page_id string, url string")
    found = url_filter.judge_urls(pages, labelled, ()).collect()
    assert {(r["page_id"], r["verdict"]) for r in found} == {(url, "allow" if good else "block") for url, good in urls}
    assert {r["template"] for r in found} == {"h.test/*/*/*", "h.test/*/*/*/*/news", "h.test/*/*/*/*/ads"}


def test_machine_interactions_equal_the_sum_over_pairs():
    rng = np.random.default_rng(1)
    model = quality_model.Model(0.3, rng.normal(size=9), rng.normal(size=(9, 4)))
    ids, values = np.array([1, 4, 7, 2]), rng.normal(size=4)
    pairs = sum(
        model.factors[ids[i]] @ model.factors[ids[j]] * values[i] * values[j] for i in range(4) for j in range(i)
    )
    expected = 0.3 + model.weights[ids] @ values + pairs
    assert model.margins(np.array([0]), ids, values)[0] == pytest.approx(expected)


def test_quality_model_on_held_out_rows(spark):
    words = PROSE.split()
    rng = np.random.default_rng(2)
    rows = []
    for i in range(400):
        text = " ".join(rng.choice(words, 40))
        rows.append((i, text if i % 4 else text.upper() + "!!", i % 4 != 0))
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "", None)], "doc_id long, text string, good boolean")
    model = quality_model.fit(docs, docs.filter("doc_id < 300").select("doc_id", "good"))
    scores = {r["doc_id"]: r["score"] for r in quality_model.score(docs, model).collect()}
    assert all((scores[i] >= 0.3) == (i % 4 != 0) for i in range(300, 400))
    assert scores[900] == scores[901] and 0 <= scores[900] <= 1


def test_document_scores_use_the_number_of_characters(spark, tmp_path):
    # Made-up counts that do not fit the texts, so that nothing else tells the documents apart.
    rows = [(i, PROSE, 4000 if i % 2 else 20, i % 2) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, quality int")
    docs.select("doc_id", "text", "n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    docs.select("doc_id", "quality").write.parquet(f"{tmp_path}/labels.parquet")
    found = quality_model.document_scores(spark, str(tmp_path)).collect()
    assert len(found) == 300 and all(r["predicted"] == r["doc_id"] % 2 for r in found)


def test_mix_comes_near_its_targets(spark):
    rows = [(i, f"s{i % 3}" if i % 7 else None, "w " * (1 + i * 37 % 50)) for i in range(3000)]
    docs = spark.createDataFrame(rows + [(9000, "s0", None), (9001, "s1", "")], "doc_id long, source string, text string")
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len(text.split())
    total = 1.5 * sum(sizes.values())
    weights = dict(zip(["s0", "s1", "s2", None], [3, 1, 2, 3]))
    target, open_ = {}, set(weights)
    while open_:
        left = total - sum(target.values())
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * sizes[s]}
        target |= {s: 2 * sizes[s] for s in full} if full else share
        open_ -= full or open_
    taken, seen = Counter(), Counter()
    for row in mixing.mix(docs, (3, 1, 2), share=1.5, max_passes=2).collect():
        taken[row["source"]] += len(row["text"].split())
        seen[row["doc_id"]] += 1
    assert max(seen.values()) == 2 and not seen[9000] and not seen[9001]
    for source, words_ in target.items():
        assert abs(taken[source] - words_) <= 100
    assert mixing.mix(docs.limit(0), (3, 1, 2)).count() == 0


def test_without_labels_every_text_scores_a_half(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None), (3, "")], "doc_id long, text string")
    unlabelled = spark.createDataFrame([(1, None)], "doc_id long, good boolean")
    for labels in (unlabelled, unlabelled.limit(0)):
        scored = quality_model.score(docs, quality_model.fit(docs, labels)).collect()
        assert [r["score"] for r in scored] == [0.5] * 3
