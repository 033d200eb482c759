"""Refreshing stored daily tables equals building them from all rows at once."""

import datetime as dt

import pytest

from signalfold.plans import daily_store
from signalfold.sources.tables import ARTICLE_VIEWS, FEED_ITEMS, RELEVANCE_TERMS, REVISIONS

CUT = dt.datetime(2025, 3, 10)


def day(n):
    return CUT.date() + dt.timedelta(days=n)


def at(n):
    return CUT + dt.timedelta(days=n)


@pytest.fixture
def landing(spark, tmp_path):
    views = [(day(-9), "A", 5, at(-8)), (day(-9), "A", 7, at(1)), (day(-5), "A", 1, at(-4)), (day(-5), "A", 1, at(2)), (day(1), "B", 3, at(2))]
    edits = [(1, "A", "t", "u", day(-2)), (1, "A", "t", "u", day(-2)), (2, "A", "t", None, day(0)), (3, "B", "t", "u", None)]

    def entry(number, fetched, link, published, title="war"):
        return (number, 0, at(fetched), "F", title, None, str(published), link)

    items = [
        entry(5, -3, "moved", day(-3)), entry(2, 1, "moved", day(-4)),  # an earlier entry arrives late
        entry(6, -3, "known", day(-6)), entry(9, 1, "known", day(-1)),  # a known link comes again
        entry(7, 2, "new", day(-6)), entry(8, 2, "calm", day(-7), "calm"),
    ]
    for name, rows, schema in (
        ("article_views", views, ARTICLE_VIEWS), ("revisions", edits, REVISIONS),
        ("feed_items", items, FEED_ITEMS), ("relevance_terms", [("war",)], RELEVANCE_TERMS),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def tables(spark, landing):
    return {name: sorted(map(tuple, daily_store.stored_days(spark, landing, name).collect())) for name in daily_store.SIGNALS}


def test_only_changed_days_are_rewritten(spark, landing):
    daily_store.build(spark, landing, CUT)
    changes = daily_store.refresh(spark, landing, CUT)
    assert sorted(map(tuple, changes.collect()), key=str) == sorted(
        [
            ("wiki_pageviews_total", day(-9), 5, 7),
            ("wiki_pageviews_total", day(1), None, 3),
            ("wiki_articles_tracked", day(1), None, 1),
            ("wiki_revision_count", day(0), None, 1),
            ("wiki_revision_users", day(0), None, 1),
            ("wiki_revision_articles", day(0), None, 1),
            ("rss_total", day(-3), 1, None),
            ("rss_total", day(-4), None, 1),
            ("rss_total", day(-6), 1, 2),
        ],
        key=str,
    )
    refreshed = tables(spark, landing)
    assert daily_store.refresh(spark, landing, CUT).count() == 0
    assert tables(spark, landing) == refreshed
    daily_store.build(spark, landing, at(99))
    assert tables(spark, landing) == refreshed
