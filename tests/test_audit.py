"""Audits and hindsight on small tables, against results worked out by hand or in plain Python."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from signalfold.functions.lexicon import Lexicon
from signalfold.operators import audit, collect, editors, hindsight
from signalfold.sources.tables import ARTICLE_VIEWS, CONFLICT_EVENTS, FEED_ITEMS, HOTSPOTS, NEWS_TIMELINE, REVISIONS

DAY = dt.date(2025, 3, 10)


def day(n):
    return DAY + dt.timedelta(days=n)


def at(n, hour=0):
    return dt.datetime.combine(day(n), dt.time(hour))


def fates(df, key):
    return sorted((r[key], r["fate"]) for r in df.collect())


def test_every_landed_row_gets_the_first_reason_that_applies(spark):
    views = [(day(0), "A", 5, at(1)), (day(0), "A", 5, at(1)), (day(0), "A", 6, at(2)), (day(0), "A", 6, at(2)), (day(1), "A", None, at(1))]
    tagged = audit.view_fates(spark.createDataFrame(views, ARTICLE_VIEWS))
    assert sorted((r["date"], r["fetched_at"], r["fate"]) for r in tagged.collect()) == [
        (day(0), at(1), "repeated"), (day(0), at(1), "superseded"), (day(0), at(2), "repeated"), (day(0), at(2), "used"),
        (day(1), at(1), "used"),
    ]
    edits = [(1, "A", "t", "u", day(0)), (1, "A", "t", "u", day(0)), (2, "A", "t", "u", None), (2, "A", "t", "u", None)]
    assert fates(audit.revision_fates(spark.createDataFrame(edits, REVISIONS)), "rev_id") == [
        (1, "repeated"), (1, "used"), (2, "undated"), (2, "undated")
    ]
    items = [(i, 0, at(0), "F", title, None, "", link) for i, title, link in (
        (1, "calm", "x"), (2, "A WAR", "x"), (3, "war again", "x"), (4, "calm", "x"), (5, None, "y"), (6, "war", "z"))]
    assert fates(audit.entry_fates(spark.createDataFrame(items, FEED_ITEMS), ["war"]), "item_id") == [
        (1, "irrelevant"), (2, "used"), (3, "known_link"), (4, "irrelevant"), (5, "irrelevant"), (6, "used")
    ]
    points = [(1, "q", 1, "tone", "20250310T00", 1.0), (1, "q", 0, "tone", "20250310T06", 2.0), (1, "q", 0, "tone", "20250310T00", 2.0),
              (1, "q", 3, "volume", "20250310T00", 2.0)]
    found = audit.timeline_fates(spark.createDataFrame(points, NEWS_TIMELINE))
    assert fates(found, "chunk") == [(0, "used"), (0, "used"), (1, "superseded"), (3, "used")]

    def seen(when, lat, time):
        return (when, time, lat, 40.0, 300.0, None, 1.0, "n", "N", "V", "D", 0)

    spots = [seen("2025-03-10", 30.0, "a"), seen("2025-03-10", 30.0, "a"), seen("2025-03-10", 50.0, "b"), seen("10/3/2025", 50.0, "c")]
    assert fates(audit.hotspot_fates(spark.createDataFrame(spots, HOTSPOTS)), "acq_time") == [
        ("a", "repeated"), ("a", "used"), ("b", "outside"), ("c", "undated")
    ]
    events = [(i, when, "t", country, "a", 0.0, 0.0, 1, None, stamp) for i, when, country, stamp in (
        ("1", "2025-03-10", "Serath", 1), ("1", "2025-03-10", "SERATH", 2), ("2", "2025-03-10", "Serath", 1), ("3", "bad", "Serath", 1))]
    assert fates(audit.event_fates(spark.createDataFrame(events, CONFLICT_EVENTS)), "event_id_cnty") == [
        ("1", "outside"), ("1", "superseded"), ("2", "used"), ("3", "outside")
    ]


def test_fates_add_up_and_used_rows_give_the_same_days(spark, odd):
    table = spark.read.schema(ARTICLE_VIEWS).parquet(f"{odd}/article_views.parquet")
    tagged = audit.view_fates(table)
    account = {r["fate"]: r["rows"] for r in audit.row_account({"views": (table, tagged)}, lambda _, dropped: dropped).collect()}
    assert sum(account.values()) == table.count() and account["used"] == tagged.where("fate = 'used'").count()
    days = lambda df: sorted(map(tuple, collect.daily_page_views(collect.latest_article_views(df)).collect()))
    assert days(tagged.where("fate = 'used'")) == days(table)


def test_keywords_are_counted_alone_and_inside_words(spark):
    rows = [("Toward peace", "war"), ("toward", None), ("<b>oil</b>field éwar", ""), ("oil war 2war", ""), ("none", "")]
    history = spark.createDataFrame(rows, "title string, description string")
    found = audit.keyword_audit(history, ["war", "war", "b>oil"], [Lexicon("t", ("war", "oil", "x.y"))], [Lexicon("r", ("e",)), Lexicon("s", ())])
    got = {(r["list"], r["name"], r["keyword"]): (r["headlines"], r["sole"], r["inside_word"]) for r in found.collect()}
    assert got == {
        ("relevance", "relevance", "war"): (4, 3, 2),
        ("relevance", "relevance", "b>oil"): (1, 0, 0),
        ("theme", "t", "war"): (4, 2, 2),
        ("theme", "t", "oil"): (2, 0, 0),
        ("theme", "t", "x.y"): (0, 0, 0),
        # In 'peace', 'none' and, apart from its tags, 'field'.
        ("region", "r", "e"): (3, 3, 3),
    }


def test_articles_share_editors_with_topics(spark):
    edits = [("T1", "a"), ("T1", "a"), ("T1", "b"), ("T2", "c"), ("X", "a"), ("X", "c"), ("X", "z"), ("Y", "z"), ("Y", ""), ("Z", None), ("T1", "")]
    edits += [("U", "b"), ("x", "A")]
    topics = spark.createDataFrame([("T1", "L"), ("T2", "L"), ("U", "M")], "article string, label string")
    found = editors.articles_to_track(spark.createDataFrame(edits, "article string, user string"), topics)
    assert [tuple(r) for r in found.collect()] == [("L", "X", 3, 2, 2 / 4)]


def test_known_index_equals_one_built_from_what_was_known(spark):
    rng = random.Random(2)
    views, edits = [], []
    for n in range(12):
        for article in "ABC":
            for fetch in rng.sample(range(1, 9), rng.randrange(3)):
                views.append((day(n), article, rng.choice([None, 3, 40, 500]), at(n + fetch, rng.randrange(24))))
        edits += [(100 * n + i, "A", "t", "u", day(n)) for i in range(rng.randrange(5))]
    views.append((day(5), "D", 9, at(6, 23)))
    views.append((day(13), "A", 9, at(14)))

    def index(upto, known):
        latest = {}
        for when, article, value, fetched in views:
            if when <= upto and fetched < known and fetched > latest.get((when, article), (dt.datetime.min,))[0]:
                latest[when, article] = fetched, value or 0
        total = defaultdict(int)
        for (when, _), (_, value) in latest.items():
            total[when] += value
        count = {when: sum(e[4] == when for e in edits) for when in total}

        def scaled(values):
            logs = {when: math.log1p(v) for when, v in values.items()}
            low, high = min(logs.values(), default=0), max(logs.values(), default=0)
            return {when: (v - low) / (high - low) if high > low else 0 for when, v in logs.items()}

        by_views, by_edits = scaled(total), scaled(count)
        return {when: (total[when], 75 * by_views[when] + 25 * by_edits[when]) for when in total}

    final = index(day(99), at(99))
    found = hindsight.index_as_first_known(spark.createDataFrame(views, ARTICLE_VIEWS), spark.createDataFrame(edits, REVISIONS)).collect()
    assert {r["date"] for r in found} == set(final) - {day(13)}
    assert any(r["known_views"] is None for r in found)
    for r in found:
        known = index(r["date"], dt.datetime.combine(r["date"], dt.time()) + dt.timedelta(days=2)).get(r["date"], (None, None))
        assert (r["final_views"], r["known_views"]) == (final[r["date"]][0], known[0])
        assert r["final_score"] == pytest.approx(final[r["date"]][1])
        assert r["known_score"] == (None if known[1] is None else pytest.approx(known[1]))
