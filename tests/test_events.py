"""Events, new terms and ranks against plain calculations."""

import datetime as dt
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from signalfold.functions.lexicon import Lexicon
from signalfold.operators import events, headlines
from signalfold.operators.ranking import ranked
from signalfold.sources.tables import CONFLICT_EVENTS, HOTSPOTS

DAY = dt.date(2025, 6, 10)


def _away(a, b):
    (lat, lon), (lat2, lon2) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat - lat2) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon - lon2) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def test_nearby_heat_equals_all_pairs(spark):
    rng = np.random.default_rng(6)
    centres = [(35.0, 50.0), (0.1, 179.9), (89.8, 10.0), (-60.0, -180.0)]

    def places(n):
        return [(float(la + rng.normal() / 3), float((lo + rng.normal() / 3 + 180) % 360 - 180)) for la, lo in centres for _ in range(n)]

    where = [(min(lat, 90.0), lon) for lat, lon in places(12)]
    heat = [(min(lat, 90.0), lon) for lat, lon in places(60)]
    days = [DAY + dt.timedelta(int(d)) for d in rng.integers(0, 4, len(heat))]
    coded = [(f"E{i}", str(DAY + dt.timedelta(i % 3)), "Clash", "X", "a", lat, lon, i, None, 5) for i, (lat, lon) in enumerate(where)]
    old = [("E0", "2020-01-01", "Old", "X", "a", 0.0, 0.0, 0, None, 1), ("E99", "no day", "Clash", "X", "a", 0.0, 0.0, 0, None, 1)]
    seen = [(str(d), "0100", lat, lon, 1.0, None, float(i), "n", "N", "V", "D", 0) for i, (d, (lat, lon)) in enumerate(zip(days, heat))]
    got = events.events_with_heat(
        spark.createDataFrame(coded + old, CONFLICT_EVENTS), spark.createDataFrame(seen + seen[:50], HOTSPOTS)
    ).collect()
    assert len(got) == len(where)
    for row in got:
        i = row["fatalities"]
        near = [
            (_away(where[i], place), n) for n, (day, place) in enumerate(zip(days, heat))
            if abs((day - DAY).days - i % 3) <= 1 and _away(where[i], place) <= 50
        ]
        assert row["detections"] == len(near)
        assert row["nearest_km"] == (pytest.approx(min(near)[0]) if near else None)
        assert row["max_frp"] == (max(n for _, n in near) if near else None)
    assert sum(r["detections"] for r in got) > 100


def test_lagged_correlations_equal_numpy(spark):
    rng = np.random.default_rng(3)
    deaths = rng.integers(0, 9, 30)
    rows = [(DAY + dt.timedelta(i), int(n)) for i, n in enumerate(deaths) if n]
    coded = spark.createDataFrame(rows, "event_date date, fatalities long")
    views = {i: float(v) for i, v in enumerate(rng.normal(size=40), -3) if i % 7}
    signals = {
        "views": spark.createDataFrame([(DAY + dt.timedelta(i), v) for i, v in views.items()], "date date, value double"),
        "flat": spark.createDataFrame([(DAY, 1.0), (DAY + dt.timedelta(1), 1.0)], "date date, value double"),
    }
    got = {(r["signal"], r["measure"], r["lag"]): r for r in events.attention_lags(coded, signals, DAY, DAY + dt.timedelta(29)).collect()}
    assert len(got) == 2 * 2 * 29
    for lag in (-14, -2, 0, 5, 14):
        pairs = [(deaths[i], views[i + lag]) for i in range(30) if i + lag in views]
        row = got["views", "fatalities", lag]
        assert row["days"] == len(pairs) and row["corr"] == pytest.approx(np.corrcoef(np.array(pairs).T)[0, 1])
    assert (got["flat", "events", 0]["days"], got["flat", "events", 0]["corr"]) == (2, None)
    assert got["flat", "events", 14]["days"] == 0


def test_emerging_terms_equal_a_plain_count(spark):
    rng = np.random.default_rng(9)
    words = ["Drone", "drönE", "x1y", "toward", "été", "Karsk", "well-known", "бой", "Áb"]
    rows = [(DAY - dt.timedelta(int(rng.integers(0, 50))), " ".join(rng.choice(words, 4))) for _ in range(200)]
    rows += [(DAY, "only now now"), (None, "undated words")]
    got = {r["word"]: r for r in headlines.emerging_terms(spark.createDataFrame(rows, "date date, body_text string"), ["war", "KARSK"]).collect()}
    recent = [body.lower() for day, body in rows if day and (DAY - day).days <= 6]
    earlier = [body.lower() for day, body in rows if day and 7 <= (DAY - day).days <= 34]
    found = [[set(re.findall(r"[^\W\d_]+", body)) for body in part] for part in (recent, earlier)]
    expected = {w for body in found[0] for w in body if "war" not in w and "karsk" not in w}
    assert set(got) == expected and "now" in expected
    for word, row in got.items():
        r, e = (sum(word in body for body in part) for part in found)
        lift = ((r + 1) / (len(recent) + 1)) / ((e + 1) / (len(earlier) + 1))
        assert (row["recent"], row["earlier"]) == (r, e) and row["lift"] == pytest.approx(lift)


def test_region_theme_pairs(spark):
    rows = [
        (DAY, 2, 0, {"A": 1, "B": 3}), (DAY, 1, 1, {"A": 2, "B": 0}), (DAY - dt.timedelta(7), 9, 9, {"A": 9, "B": 9}),
    ]
    tagged = spark.createDataFrame(rows, "date date, theme_war long, theme_oil long, region_hits map<string,long>")
    themes, places = [Lexicon("war", ()), Lexicon("oil", ())], [Lexicon("A", ()), Lexicon("B", ())]
    got = {(r[0], r[1]): tuple(r)[2:] for r in headlines.region_theme_matrix(tagged, places, themes).collect()}
    assert got == {("A", "war"): (2, 3, 3), ("B", "war"): (1, 3, 2), ("A", "oil"): (1, 2, 1), ("B", "oil"): (0, 0, 0)}


def test_ranks_have_no_gaps(spark):
    df = spark.range(5000).withColumn("v", F.pmod(F.col("id") * 7919, F.lit(100))).repartition(7)
    got = [r["id"] for r in ranked(df, F.col("v").desc(), F.col("id").asc()).orderBy("rank").collect()]
    assert got == sorted(range(5000), key=lambda i: (-(i * 7919 % 100), i))
    assert ranked(df, F.col("v")).agg(F.max("rank")).first()[0] == 5000
