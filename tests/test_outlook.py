"""The weekly event outlook: hand-worked counts, and no look into the future."""

import datetime as dt
import random

from signalfold.functions.lexicon import Lexicon
from signalfold.operators import outlook
from signalfold.sources.tables import CONFLICT_EVENTS

DAY = dt.date(2025, 3, 10)
REGIONS = [Lexicon("North", ("north",)), Lexicon("Pole", ("nor", "ice")), Lexicon("South", ("south",))]


def day(n):
    return DAY + dt.timedelta(days=n)


def event(number, when, country, killed=1, stamp=1):
    return (str(number), str(when), "t", country, "a", 0.0, 0.0, killed, None, stamp)


def test_events_count_for_every_region_in_the_country_name(spark):
    events = [event(1, day(0), "NORTHIA", 2), event(1, day(1), "Northia", 3, stamp=2), event(2, day(1), "Iceland"), event(3, "bad", "Southia")]
    found = outlook.region_events(spark.createDataFrame(events, CONFLICT_EVENTS), REGIONS).collect()
    assert sorted(map(tuple, found)) == [("North", day(1), 1, 3), ("Pole", day(1), 2, 4)]


def test_rows_compare_the_next_week_with_the_last(spark):
    weekly = [("A", day(n), 0, 0, 0) for n in range(30)]
    attention = spark.createDataFrame(weekly, "region string, date date, recent_mentions long, wiki_views_7d long, wiki_revisions_7d long")
    events = [("A", day(-3), 1, 5), ("A", day(4), 2, 0), ("A", day(25), 4, 1), ("B", day(4), 9, 9)]
    rows = outlook.outlook_rows(attention, spark.createDataFrame(events, "region string, date date, events long, fatalities long"))
    got = {(r["date"] - DAY).days: r for r in rows.collect()}
    assert len(got) == 30
    assert (got[3]["events_7d"], got[3]["fatalities_7d"], got[3]["label"]) == (1, 5, 1)
    assert (got[4]["events_7d"], got[4]["label"], got[17]["label"], got[18]["label"]) == (2, 0, 0, 1)
    assert [got[n]["label"] for n in (22, 23)] == [1, None]
    # 24 of 30 days come before the test; training rows are over a week before it.
    assert [got[n]["part"] for n in (16, 17, 23, 24, 29)] == ["train", None, None, "test", "test"]


def test_later_events_leave_earlier_chances_alone(spark):
    rng = random.Random(3)
    events = [event(i, day(rng.randrange(70)), rng.choice(("Northia", "Southia"))) for i in range(120)]
    activity = spark.createDataFrame([(day(n), "North", n % 9, n % 4) for n in range(70)], "date date, region string, views long, revision_count long")
    mentions = spark.createDataFrame([(day(n), "South", n % 5) for n in range(70)], "date date, region string, mentions long")

    def chances(rows):
        found = outlook.region_event_outlook(spark.createDataFrame(rows, CONFLICT_EVENTS), mentions, activity, REGIONS)
        quality = {r["model"]: r["roc_auc"] for r in outlook.outlook_quality(found).collect()}
        return {(r["region"], r["date"]): (r["events_only"], r["with_attention"]) for r in found.collect()}, quality

    before, quality = chances(events)
    after, _ = chances(events + [event(1000 + i, day(63), "Northia") for i in range(50)])
    assert len(before) == 3 * 14 and set(quality) == set(outlook.MODELS) and all(0 <= q <= 1 for q in quality.values())
    assert {k: v for k, v in before.items() if k[1] < day(63)} == {k: v for k, v in after.items() if k[1] < day(63)}
    assert before != after
    only_quiet, _ = chances([event(1, day(-60), "Northia")])
    assert set(only_quiet.values()) == {(None, None)}
