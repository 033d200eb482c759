"""Daily regional risk on a hand-worked fortnight."""

import datetime as dt

import pytest

from signalfold.operators import regions

DAY = dt.date(2025, 3, 1)


def _day(n):
    return DAY + dt.timedelta(days=n)


def test_week_sums_risk_and_labels(spark):
    mentions = spark.createDataFrame(
        [(_day(-3), "A", 4), (_day(0), "A", 1), (_day(0), "B", 3), (_day(2), "B", 2)], "date date, region string, mentions long"
    )
    # Activity on days 0, 1, 2 and 9; a topic region with other spelling earns nothing.
    activity = spark.createDataFrame(
        [(_day(0), "A", 10, 0), (_day(1), "a", 99, 99), (_day(2), "B", 30, 4), (_day(9), "A", 6, 1)],
        "date date, region string, views long, revision_count long",
    )
    rows = regions.region_day_risk(mentions, activity, ["A", "B", "C"]).collect()
    got = {(r["region"], (r["date"] - DAY).days): r for r in rows}
    assert set(got) == {(name, day) for name in "ABC" for day in (0, 1, 2)}
    week = {key: (r["recent_mentions"], r["wiki_views_7d"], r["wiki_revisions_7d"]) for key, r in got.items()}
    assert week["A", 0] == (5, 10, 0) and week["B", 0] == (3, 0, 0) and week["C", 2] == (0, 0, 0)
    assert week["A", 2] == (5, 10, 0) and week["B", 2] == (5, 30, 4)
    # Day 0: A leads in mentions and views, and no region has edits.
    assert got["A", 0]["risk_intensity"] == pytest.approx(0.85)
    assert got["B", 0]["risk_intensity"] == pytest.approx(0.55 * 3 / 5)
    assert got["B", 2]["risk_intensity"] == pytest.approx(1)
    # On day 9 the week before holds A's own activity only, so A has 0.45 and B nothing.
    assert [got["A", d]["next_risk"] for d in (0, 1, 2)] == pytest.approx([0.85, 0.55 + 0.3 / 3, 0.45])
    assert got["B", 2]["next_risk"] == 0
    assert got["A", 0]["threshold"] == pytest.approx((0.85 + 0.65) / 2)
    assert [got["A", d]["label"] for d in (0, 1, 2)] == [1, 0, 0]
    assert [got["C", d]["label"] for d in (0, 1, 2)] == [1, 1, 1]
