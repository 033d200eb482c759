from pyspark.sql import functions as F

from signalfold.functions import dates, text


def test_clean_html_worked_example(spark):
    # made-up HTML fragments for the test
    df = spark.createDataFrame(
        [("<p>Oil&nbsp;&amp; gas</p> &lt;b&gt;up&lt;/b&gt;",), (None,), ("  a \tb  ",), ("<script>x</script>y",)],
        "t string",
    )
    out = [r[0] for r in df.select(text.clean_html(F.col("t"))).collect()]
    assert out == ["Oil & gas up", "", "a b", "x y"]


def test_keyword_hits_counts_each_keyword_once(spark):
    themes = {
        "military": ["strike", "troops", "war", "offensive"],
        "diplomacy": ["talks", "envoy"],
        "risk": ["warning", "tension"],
    }
    # a made-up headline and a small made-up lexicon
    df = spark.createDataFrame([("Strikes move toward talks; strike again",)], "t string")
    low = F.lower(F.col("t"))
    row = df.select(*[text.keyword_hits(low, kws).alias(k) for k, kws in themes.items()]).first()
    # 'strike' counts once although it appears twice; 'toward' contains 'war'
    assert (row["military"], row["diplomacy"], row["risk"]) == (2, 1, 0)


def test_contains_any_and_groups(spark):
    df = spark.createDataFrame([("Missile strike near Karsk",), ("talks only",)], "t string")
    low = F.lower(F.col("t"))
    got = df.select(text.matches_all_groups(low, [["strike", "drone"], ["karsk"]])).collect()
    assert [r[0] for r in got] == [True, False]
    assert df.select(text.matches_all_groups(low, [])).collect()[1][0] is True


def test_feed_entry_date_formats(spark):
    # made-up feed dates in the formats feeds use, with made-up fetch times
    import datetime as dt

    rows = [
        ("Sat, 30 May 2026 23:30:00 -0500", dt.datetime(2026, 6, 2, 1, 0)),
        ("Mon, 13 Oct 2025 12:52:04 GMT", dt.datetime(2026, 6, 2, 1, 0)),
        ("2025-04-21T23:58:37Z", dt.datetime(2026, 6, 2, 1, 0)),
        ("2025-04-21T01:00:00+05:30", dt.datetime(2026, 6, 2, 1, 0)),
        ("", dt.datetime(2026, 6, 2, 1, 0)),
        ("sometime yesterday", dt.datetime(2026, 6, 2, 1, 0)),
    ]
    df = spark.createDataFrame(rows, "p string, f timestamp_ntz")
    got = [r[0] for r in df.select(dates.feed_entry_date(F.col("p"), F.col("f"))).collect()]
    assert got == [
        dt.date(2026, 5, 30),
        dt.date(2025, 10, 13),
        dt.date(2025, 4, 21),
        dt.date(2025, 4, 20),
        dt.date(2026, 6, 2),
        dt.date(2026, 6, 2),
    ]


def test_query_matches_same_with_literal_and_automaton_scan(spark, sf001):
    from signalfold.functions import lexicon
    from signalfold.operators import collect, headlines
    from signalfold.sources.tables import read_table

    items = read_table(spark, sf001, "feed_items")
    terms = lexicon.terms(read_table(spark, sf001, "relevance_terms"))
    history = collect.headline_history(items, terms)
    news = read_table(spark, sf001, "news_timeline")
    literal = headlines.query_headline_matches(news, history)
    scanned = headlines.query_headline_matches(news, history, terms_per_pass=1)
    a = sorted(tuple(r) for r in literal.collect())
    b = sorted(tuple(r) for r in scanned.collect())
    assert a == b and len(a) > 0


def test_query_matches_are_counted_by_day_before_they_are_shuffled(spark):
    import datetime as dt
    from collections import Counter

    from signalfold.operators import headlines

    words = ["strike", "drone", "karsk", "velmora", "port"]
    items = [
        (f"l{i}", dt.date(2026, 1, 1 + i % 3), " ".join(w for k, w in enumerate(words) if i >> k & 1), None)
        for i in range(1200)
    ]
    history = spark.createDataFrame(items, "link string, date date, title string, description string")
    texts = [f'("{a}" OR "{b}") AND {c}' for a in words for b in words for c in words]
    news = spark.createDataFrame(list(enumerate([*texts, "", "port AND "])), "query_id long, query string")
    expected = Counter()
    for number, query in enumerate(texts):
        either, last = query.replace('"', "").strip("(").split(") AND ")
        for _, day, title, _ in items:
            if last in title and any(term in title for term in either.split(" OR ")):
                expected[number, day] += 1
    found = headlines.query_headline_matches(news, history)
    assert {(r["query_id"], r["date"]): r["matches"] for r in found.collect()} == dict(expected)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
