"""Refresh entry point: every landing step, the feature build and training.

Steps run in order, each isolated: a failing step is reported with its
reason and the others still run.  A collect step whose optional table has not
landed is skipped.  Row counts are those of the written
outputs.  The status table is written next to the outputs.
"""

from __future__ import annotations

import datetime as dt
import traceback
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalfold import session
from signalfold.plans import feature_jobs, landing, model_jobs
from signalfold.sources.tables import is_missing

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("step", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("message", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("first_date", T.DateType()),
        T.StructField("last_date", T.DateType()),
    ]
)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the refresh and return one status row per step."""
    steps: list[tuple[str, Callable[[], int]]] = [
        ("collect_news_timeline", lambda: landing.land_news_timeline(spark, base_dir).rows),
        ("collect_page_views", lambda: landing.land_page_views(spark, base_dir).rows),
        ("collect_revisions", lambda: landing.land_revisions(spark, base_dir).rows),
        ("collect_headlines", lambda: landing.land_headlines(spark, base_dir).rows),
        ("collect_hotspots", lambda: landing.land_hotspots(spark, base_dir).rows),
        ("collect_conflict_events", lambda: landing.land_conflict_events(spark, base_dir).rows),
        ("build_feature_table", lambda: feature_jobs.build_feature_table(spark, base_dir).count()),
        ("train_next_day_classifiers", lambda: _training_rows(spark, base_dir)),
    ]
    results = []
    for name, run in steps:
        started = _now()
        source = name.removeprefix("collect_")
        try:
            if is_missing(spark, base_dir, source):
                results.append((name, "skipped", None, f"no {source} table", started, _now()))
                continue
            rows, status, message = int(run()), "ok", None
        except Exception as exc:  # isolate the step and report why it failed
            rows, status = None, "error"
            message = f"{type(exc).__name__}: {exc}"
            traceback.print_exc()
        results.append((name, status, rows, message, started, _now()))
    first = last = None
    if any(r[0] == "build_feature_table" and r[1] == "ok" for r in results):
        table = spark.read.parquet(session.output_path(spark, "dataset_daily", base_dir))
        bounds = table.agg(F.min("date"), F.max("date")).first()
        first, last = bounds[0], bounds[1]
    rows = [(*r, first, last) for r in results]
    status = spark.createDataFrame(rows, STATUS_SCHEMA)
    path = session.output_path(spark, "pipeline_status", base_dir)
    status.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.schema(STATUS_SCHEMA).parquet(path)


def _training_rows(spark: SparkSession, base_dir: str) -> int:
    metrics = model_jobs.train_and_save(spark, base_dir).first()
    return int(metrics["train_rows"]) + int(metrics["test_rows"])


def refresh_with_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh every table and the model, reporting per-step status."""
    return refresh(spark, base_dir)
