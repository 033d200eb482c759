"""Daily CSV files, headline counts of many feeds, and the dashboard built from files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from signalfold.operators import collect
from signalfold.plans import dashboard, refresh
from signalfold.plans.common import Inputs
from signalfold.sources import landed

DAY = dt.date(2025, 3, 1)


def test_text_survives_a_round_trip_through_csv(spark, tmp_path):
    # Text made up to trip up a CSV reader.
    texts = ['say "hi", twice', "two\nlines\r\nand more", "  blanks  ", "", None, 'back\\slash "', ",", '"']
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    landed.write_csv(table, str(tmp_path / "t.csv"))
    again = landed.read_csv(spark, str(tmp_path / "t.csv"), table.schema)
    assert [r["text"] for r in again.orderBy("id").collect()] == texts


def test_files_are_conformed_by_their_headers(spark, tmp_path):
    (tmp_path / "news.csv").write_text("avg_tone,date,volume\n-2,2025-03-01,3\n,2025-03-01,4\n,2025-03-02,\n")
    (tmp_path / "headlines.csv").write_text("rss_b.c_count,date,rss_a_count\n2,2025-03-01,\n1,2025-03-02,5\n")
    (tmp_path / "edits.csv").write_text("date,wiki_revision_count\n2025-03-01,\n")
    rows = {(r["source"], r["signal"], r["date"].day): r["value"] for r in landed.landed_signals(spark, str(tmp_path)).collect()}
    assert rows == {
        ("news", "volume", 1): 7, ("news", "avg_tone", 1): -2, ("news", "volume", 2): 0, ("news", "avg_tone", 2): None,
        ("headlines", "rss_b.c_count", 1): 2, ("headlines", "rss_a_count", 1): None, ("headlines", "rss_total", 1): 2,
        ("headlines", "rss_b.c_count", 2): 1, ("headlines", "rss_a_count", 2): 5, ("headlines", "rss_total", 2): 6,
        ("edits", "wiki_revision_count", 1): None,
    }


def test_a_given_total_is_kept_and_errors_name_file_and_column(spark, tmp_path):
    counted = spark.createDataFrame([("2025-03-01", "1", "9")], "date string, rss_a_count string, rss_total string")
    assert landed.conform_daily(counted, "headlines").first()["rss_total"] == 9
    (tmp_path / "news.csv").write_text("date,volume\n2025-03-01,3\n")
    with pytest.raises(ValueError, match=r"news\.csv: no avg_tone column"):
        landed.landed_signals(spark, str(tmp_path))


def test_any_number_of_feeds_is_counted(spark):
    feeds = [f"Feed_{i}" for i in range(5001)]
    rows = [(DAY, name) for name in feeds] + [(DAY, "Feed_7"), (None, "Feed_7"), (DAY + dt.timedelta(1), "Feed_0")]
    history = spark.createDataFrame(rows, "date date, source string")
    first, second = collect.daily_headline_counts(history, feeds).orderBy("date").collect()
    assert (first["rss_feed_7_count"], first["rss_feed_5000_count"], first["rss_total"]) == (2, 1, 5002)
    assert (second["rss_feed_0_count"], second["rss_feed_7_count"], second["rss_total"]) == (1, 0, 1)


@pytest.fixture(scope="module")
def built(spark, data_root, tmp_path_factory):
    """A dashboard from files without edits, and the tables the files were written from."""
    base, folder = f"{data_root}/sf0.001", tmp_path_factory.mktemp("files")
    inp = Inputs(spark, base)
    files = {
        "feature_table": inp.feature_table,
        "headlines": inp.headline_history,
        "article_views": inp.latest_views.select("date", "article", "views"),
    }
    for name, table in files.items():
        landed.write_csv(table, f"{folder}/{name}.csv")
    return base, inp, dashboard.build_dashboard(spark, base, str(folder))


def test_the_dashboard_holds_all_tables_and_they_agree(spark, built):
    base, inp, tables = built
    assert len(tables) == 14
    listed = {r["output"]: r for r in dashboard.contents(tables).collect()}
    assert listed["forecast_frame"]["rows"] == 10 and listed["executive"]["rows"] == 1
    assert listed["anomaly_frame"]["rows"] == inp.feature_table.count()
    assert tables["theme_daily"].exceptAll(inp.theme_daily).count() == 0
    assert tables["topic_activity"].agg(F.sum("revision_count")).first()[0] == 0
    summary = tables["executive"].first()
    risks = tables["region_snapshot"].orderBy(F.col("risk_intensity").desc(), "region").first()
    assert (summary["regional_hotspot"], summary["regional_risk_proxy"]) == (risks["region"], risks["risk_intensity"])
    assert summary["forecast_peak"] == tables["forecast_frame"].agg(F.max("forecast_score")).first()[0]
    again = dashboard.latest_dashboard(spark, base, "anomaly_frame")
    assert again.exceptAll(tables["anomaly_frame"]).count() == 0


def test_a_missing_feature_table_is_named(spark, built, tmp_path):
    with pytest.raises(FileNotFoundError, match="feature_table.csv"):
        dashboard.build_dashboard(spark, built[0], str(tmp_path))


def test_absent_conflict_events_are_skipped(spark, data_root, tmp_path, monkeypatch):
    import shutil

    base = tmp_path / "landing"
    left_out = shutil.ignore_patterns("news_timeline*", "hotspots*", "conflict_events*")
    shutil.copytree(f"{data_root}/sf0.001", base, copy_function=shutil.copyfile, ignore=left_out)
    monkeypatch.setattr(refresh, "_training_rows", lambda *_: 0)
    steps = {r["step"]: r["status"] for r in refresh.refresh(spark, str(base)).collect()}
    assert [name for name, status in steps.items() if status == "skipped"] == [
        "collect_news_timeline", "collect_hotspots", "collect_conflict_events",
    ]
    assert set(steps.values()) == {"ok", "skipped"}
