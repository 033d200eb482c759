"""Operators on small tables with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from signalfold.functions.lexicon import Lexicon
from signalfold.operators import classify, collect, features, headlines, regimes, regions, topics
from signalfold.sources.tables import CONFLICT_EVENTS, FEED_ITEMS, HOTSPOTS

DAY = dt.date(2025, 3, 10)
THEMES = [Lexicon("war", ("strike", "war")), Lexicon("oil", ("oil",))]
REGIONS = [Lexicon("North", ("north",)), Lexicon("South", ("south", "s. coast"))]


def day(n):
    return DAY + dt.timedelta(days=n)


def at(n, hour=0):
    return dt.datetime.combine(day(n), dt.time(hour))


# --- landing -----------------------------------------------------------------


def test_page_views_take_the_latest_fetch(spark):
    rows = [(day(0), "A", 5, at(1)), (day(0), "A", 7, at(2)), (day(0), "B", None, at(1)), (day(1), "A", 1, at(2))]
    latest = collect.latest_article_views(spark.createDataFrame(rows, "date date, article string, views long, fetched_at timestamp_ntz"))
    got = collect.daily_page_views(latest).orderBy("date").collect()
    assert [tuple(r)[1:] for r in got] == [(7, 2), (1, 1)]


def test_revisions_count_edits_editors_and_articles(spark):
    rows = [(1, "A", "u", day(0)), (1, "A", "u", day(0)), (2, "A", None, day(0)), (3, "B", "", day(0)), (4, "B", "u", None)]
    edits = spark.createDataFrame(rows, "rev_id long, article string, user string, date date")
    assert [tuple(r) for r in collect.daily_revisions(edits).collect()] == [(day(0), 3, 2, 2)]
    per_article = {r["article"]: r["revision_count"] for r in collect.revisions_per_article_day(edits).collect()}
    assert per_article == {"A": 2, "B": 1}


def test_news_chunks_share_a_day_and_the_earlier_wins(spark):
    nan = float("nan")
    rows = [(1, 0, "volume", "20250310T000000Z", 2.0), (1, 1, "volume", "20250310T000000Z", 9.0)]
    rows += [(1, 1, "volume", "20250311T000000Z", 4.0), (1, 0, "tone", "20250310T000000Z", nan), (2, 0, "tone", "20250310T000000Z", -3.0)]
    daily = collect.daily_news(spark.createDataFrame(rows, "query_id long, chunk long, measure string, date string, value double"))
    got = {(r["query_id"], r["date"]): (r["volume"], r["avg_tone"]) for r in daily.collect()}
    assert got == {(1, day(0)): (2.0, None), (1, day(1)): (4.0, None), (2, day(0)): (None, -3.0)}


def test_hotspots_are_cleaned_and_kept_within_the_area(spark):
    def seen(when, lat, lon, bright, time="0100"):
        return (when, time, lat, lon, bright, None, 1.0, "n", "N", "V", "D", 0)

    inside = seen("2025-03-10", 30.0, 40.0, 300.0)
    rows = [inside, inside, seen("2025-03-10", 40.0, 60.0, 310.0), seen("2025-03-10", 40.1, 50.0, 1.0), seen("", 30.0, 40.0, 1.0)]
    clean = collect.clean_hotspots(spark.createDataFrame(rows, HOTSPOTS))
    assert clean.count() == 3
    assert [tuple(r) for r in collect.daily_hotspots(clean).collect()] == [(day(0), 2, 305.0)]


def test_events_use_their_latest_version(spark):
    def event(name, when, country, version):
        return (name, when, "Clash", country, "a", 0.0, 0.0, version, None, version)

    rows = [event("1", "2025-03-10", "Karskia", 1), event("1", "2025-03-11", "Karskia", 2), event("2", "2025-03-10", "KARSKIA", 1)]
    rows += [event("3", "2025-03-10", "Karskia", 1), event("3", "2024-12-31", "Karskia", 2), event("4", "2026-05-31", "Serath", 1)]
    got = collect.select_conflict_events(spark.createDataFrame(rows, CONFLICT_EVENTS)).orderBy("event_id_cnty").collect()
    assert [(r["event_id_cnty"], str(r["event_date"]), r["fatalities"]) for r in got] == [("1", "2025-03-11", 2), ("4", "2026-05-31", 1)]


# --- headlines ----------------------------------------------------------------


@pytest.fixture(scope="module")
def history(spark):
    """Four headlines made up for the tests; one link is fetched twice and one entry is off-topic."""
    rows = [
        (1, 1, at(0), "Feed_A", "War in the North", "<b>Strike</b> &amp; war", "Mon, 10 Mar 2025 23:30:00 -0500", "l1"),
        (5, 2, at(1), "Feed_B", "War again", "later text", "", "l1"),
        (2, 1, at(0), "Feed_B", "Oil from the S. coast", None, "", "l2"),
        (3, 1, at(0), "Feed_A", "Cooking", "with olives", "", "l3"),
        (4, 2, at(1), "Feed_A", "South: oil, war", "toward the north", "2025-03-11T00:00:00Z", "l4"),
    ]
    return collect.headline_history(spark.createDataFrame(rows, FEED_ITEMS), ["war", "oil"])


def test_history_keeps_the_first_relevant_entry_of_a_link(history):
    got = {r["link"]: (r["item_id"], r["date"], r["description"]) for r in history.collect()}
    assert got == {"l1": (1, day(0), "<b>Strike</b> &amp; war"), "l2": (2, day(0), ""), "l4": (4, day(1), "toward the north")}


def test_headlines_are_tagged_and_summed_by_day(history):
    tagged = headlines.tag_headlines(history, THEMES, REGIONS)
    got = {r["link"]: (r["body_text"], r["theme_war"], r["theme_oil"], r["region_hits"]) for r in tagged.collect()}
    assert got["l1"] == ("War in the North Strike & war", 2, 0, {"North": 1, "South": 0})
    assert got["l2"] == ("Oil from the S. coast", 0, 1, {"North": 0, "South": 1})
    themes = {r["date"]: (r["theme_war"], r["theme_oil"]) for r in headlines.daily_theme_counts(tagged, THEMES).collect()}
    assert themes == {day(0): (2, 1), day(1): (1, 1)}
    mentions = {(r["date"], r["region"]): r["mentions"] for r in headlines.daily_region_mentions(tagged, REGIONS).collect()}
    assert mentions == {(day(0), "North"): 1, (day(0), "South"): 1, (day(1), "North"): 1, (day(1), "South"): 1}


def test_latest_headline_of_each_region(spark, history):
    tagged = headlines.tag_headlines(history, THEMES, REGIONS)
    places = spark.createDataFrame([("North",), ("South",), ("East",)], "region string")
    latest = headlines.latest_headline_per_region(tagged, REGIONS, places).collect()
    assert {tuple(r) for r in latest} == {("North", "South: oil, war"), ("South", "South: oil, war"), ("East", "")}


def test_recent_headlines_and_filter_choices(spark, history):
    recent = headlines.recent_headlines(history, str(day(1)), str(day(0)), ["Feed_A"], n=5).collect()
    assert [(r["rank"], r["headline"]) for r in recent] == [(1, "South: oil, war"), (2, "War in the North")]
    assert headlines.recent_headlines(history, str(day(0)), str(day(0)), ["Feed_A", "Feed_B"], n=1).count() == 1
    assert headlines.recent_headlines(history, str(day(0)), str(day(1)), []).count() == 0
    row = headlines.headline_filter_domains(history, spark.createDataFrame([("S",), ("N",)], "region string")).first()
    assert tuple(row) == (day(0), day(1), ["Feed_A", "Feed_B"], ["N", "S"])


def test_merging_a_batch_keeps_stored_rows_and_adds_once(spark, history):
    rows = [(9, 3, at(2), "Feed_C", "New war", "", "", "l9"), (8, 3, at(2), "Feed_C", "Changed war", "", "", "l1")]
    batch = spark.createDataFrame(rows, FEED_ITEMS)
    merged = headlines.merge_headline_history(history, batch, ["war"])
    assert {(r["link"], r["item_id"]) for r in merged.collect()} == {("l1", 1), ("l2", 2), ("l4", 4), ("l9", 9)}
    assert headlines.merge_headline_history(merged, batch, ["war"]).count() == 4


def test_selected_themes_in_long_form(spark):
    daily = spark.createDataFrame([(day(0), 3, 1), (day(1), 4, 2)], "date date, theme_war long, theme_oil long")
    got = headlines.selected_theme_counts(daily, ["war", "oil"], str(day(1)), str(day(1)), ["oil", "none"]).collect()
    assert [tuple(r) for r in got] == [(day(1), "oil", 2)]


# --- topics and regions -----------------------------------------------------------


@pytest.fixture(scope="module")
def activity(spark):
    views = spark.createDataFrame([(day(0), "War_A", 10), (day(1), "War_A", None), (day(1), "Other", 5)], "date date, article string, views long")
    edits = spark.createDataFrame([(day(0), "War A", 4), (day(-9), "War A", 2)], "date date, article string, revision_count long")
    tracked = spark.createDataFrame([("War_A", "War", "North"), ("War A", "War", "North")], "article string, label string, region string")
    return topics.topic_activity(views, edits, tracked)


def test_topic_activity_and_its_summaries(activity):
    got = {(r["date"], r["article"]): tuple(r)[2:] for r in activity.collect()}
    assert got[day(0), "War_A"] == (10, 0, "War", "North") and got[day(1), "Other"] == (5, 0, "Other", "Regional")
    assert len(got) == 5
    timeline = {(r["date"], r["topic_label"]): tuple(r)[2:] for r in topics.topic_timeline(activity).collect()}
    assert timeline[day(0), "War"] == (10, 4) and len(timeline) == 4
    assert {tuple(r) for r in topics.topic_mix(activity).collect()} == {("War", 10, 6), ("Other", 5, 0)}
    assert tuple(topics.topic_kpis(activity).first()) == (15, 6, 2, day(1), "War")
    matrix = {r["topic_label"]: tuple(r)[4:] for r in topics.topic_matrix(activity).collect()}
    assert matrix["War"] == (3, day(1), pytest.approx(100 * 10 / 15), pytest.approx(10 / 6))
    assert matrix["Other"] == (1, day(1), pytest.approx(100 * 5 / 15), 5.0)


@pytest.fixture(scope="module")
def snapshot(spark, activity):
    geo = spark.createDataFrame([("North", 1.0, 2.0), ("South", 3.0, 4.0), ("East", 5.0, 6.0)], "region string, lat double, lon double")
    rows = [(day(0), "North", 3), (day(-7), "North", 5), (day(-6), "South", 6), (day(-14), "South", 9)]
    mentions = spark.createDataFrame(rows, "date date, region string, mentions long")
    momentum, attention = regions.regional_momentum(mentions, geo), regions.regional_attention(activity, geo)
    assert {tuple(r) for r in momentum.collect()} == {("North", 3, -2), ("South", 6, 6), ("East", 0, 0)}
    assert {tuple(r) for r in attention.collect()} == {("North", 10, 4), ("South", 0, 0), ("East", 0, 0)}
    latest = spark.createDataFrame([("North", "Headline")], "region string, latest_headline string")
    return regions.region_snapshot(geo, momentum, attention, latest)


def test_regional_risk_ranks_and_links(snapshot):
    got = {r["region"]: r for r in snapshot.collect()}
    # North: half of South's mentions, but all views and edits.
    assert [got[r]["risk_intensity"] for r in ("North", "South", "East")] == [0.725, 0.55, 0.0]
    assert got["North"]["marker_size"] == pytest.approx(18 + 42 * 0.725) and got["South"]["latest_headline"] == ""
    assert [tuple(r)[:2] for r in regions.top_regions(snapshot, 2).collect()] == [(1, "North"), (2, "South")]
    links = {tuple(r)[:3]: r["weight"] for r in regions.hotspot_links(snapshot).collect()}
    assert links == {("North", "South", 2): pytest.approx(1.2 + 2.5 * 0.55), ("North", "East", 3): pytest.approx(1.2)}
    assert regions.select_regions(snapshot, ["East"]).count() == 1 and regions.select_regions(snapshot, []).count() == 3


# --- the feature table ---------------------------------------------------------------


def test_feature_table_on_page_views(spark):
    views = spark.createDataFrame([(day(n), v, 1) for n, v in enumerate((0, 99, 9, 0))], "date date, wiki_pageviews_total long, wiki_articles_tracked long")
    edits = spark.createDataFrame([(day(1), 9, 1, 1), (day(8), 5, 1, 1)], "date date, wiki_revision_count long, wiki_revision_users long, wiki_revision_articles long")
    counts = spark.createDataFrame([(day(2), 3, 3)], "date date, rss_a_count long, rss_total long")
    rows = features.build_feature_table(features.DailySources(None, views, edits, counts, None)).orderBy("date").collect()
    # ln(1 + x) of 0, 99, 9, 0 is 0, 2, 1, 0 in units of ln 10, and only day 1 has edits.
    assert [r["media_pressure_score"] for r in rows] == pytest.approx([0, 100, 37.5])
    assert [r["media_pressure_score_lag1"] for r in rows] == pytest.approx([0, 0, 100])
    assert [r["media_pressure_score_7d_avg"] for r in rows] == pytest.approx([0, 0, 50])
    assert [(r["wiki_revision_count"], r["rss_total"], r["volume"], r["firms_hotspots_count_lag1"]) for r in rows] == [(0, 0, 0, 0), (9, 0, 0, 0), (0, 3, 0, 0)]
    assert [r["target_next_day_score"] for r in rows] == pytest.approx([100, 37.5, 0])
    assert rows[0]["target_threshold_q75"] == pytest.approx(68.75)
    assert [r[features.LABEL] for r in rows] == [1, 0, 0] and rows[0]["target_source"] == features.VIEWS_TARGET
    assert [(r["day_of_week"], r["month"], r["days_since_start"]) for r in rows] == [(0, 3, 0), (1, 3, 1), (2, 3, 2)]
    with pytest.raises(ValueError, match="no base data"):
        features.build_feature_table(features.DailySources(None, views.limit(0), edits, counts, None))


def test_feature_table_on_news(spark):
    news = spark.createDataFrame([(day(0), 0.0, 2.0), (day(1), 9.0, -4.0), (day(2), None, None)], "date date, volume double, avg_tone double")
    rows = features.build_feature_table(features.DailySources(news, None, None, None, None)).orderBy("date").collect()
    assert [r["media_pressure_score"] for r in rows] == pytest.approx([0, 100]) and rows[1]["negative_tone"] == 4
    assert rows[1]["target_next_day_score"] == 0 and rows[0]["target_source"] == features.NEWS_TARGET


def test_splits_are_chronological(spark):
    table = spark.createDataFrame([(day(n), float(n % 7)) for n in range(60)], "date date, media_pressure_score double")
    rows = features.chronological_split(table, features.autoregressive_frame(table)).orderBy("date").collect()
    assert [r["classifier_split"] for r in rows] == ["train"] * 48 + ["test"] * 12
    assert [r["forecast_split"] for r in rows] == [None] * 14 + ["train"] * 36 + ["test"] * 10


# --- profiles -------------------------------------------------------------------------


# --- models, alerts -------------------------------------------------------------------------


def test_majority_class_and_its_share(spark):
    train = spark.createDataFrame([(day(n), int(n < 3)) for n in range(4)], "date date, label int")
    test = spark.createDataFrame([(day(9), 0)], "date date, label int")
    assert tuple(classify.majority_baseline(train, test).first()) == (day(9), 0, 0.75, 1)
    assert classify.majority_baseline(train.filter(F.col("date") > day(1)), test).first()["prediction"] == 0


def test_planted_regimes_are_found_and_named(spark):
    # Four blocks of days; each is high in another signal or in none.
    levels = [(0, 0, 0, 0, 0), (90, 90, 0, 10, 10), (0, 0, 90, 20, 80), (0, 0, 0, 90, 90)]
    rows = [(day(10 * b + n), *(float(x + (n + i) % 3) for i, x in enumerate(level))) for b, level in enumerate(levels) for n in range(10)]
    table = spark.createDataFrame(rows, "date date, " + ", ".join(f"{s} double" for s in regimes.REGIME_SIGNALS))
    got = regimes.conflict_regimes(table, starts=3).orderBy("date").collect()
    assert [r["regime_id"] for r in got] == [b for b in range(4) for _ in range(10)]
    assert [i for i, r in enumerate(got) if r["regime_change"]] == [0, 10, 20, 30]
    assert set(got[15]["regime_label"].split(" / ")) == {"Public attention", "Editorial churn"}
    assert got[25]["regime_label"].startswith("Headline pressure")
