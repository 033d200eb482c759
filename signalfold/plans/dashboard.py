"""All tables behind the dashboard, built in one run from landed files.

Every table is written once and read by those that build on it, so alerts and summary
quote the very rows that are delivered. A run writes to a folder of its own and names it
in ``latest`` when all tables are there; readers never see half of a run.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalfold import session
from signalfold.operators import collect, forecast, regimes
from signalfold.plans import intel_jobs, model_jobs, topic_jobs
from signalfold.plans.common import Inputs
from signalfold.sources import landed
from signalfold.sources.sinks import write_table
from signalfold.sources.tables import REVISIONS

HEADLINES = T.StructType(
    [
        T.StructField("link", T.StringType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("published", T.StringType()),
    ]
)
ARTICLE_VIEWS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("article", T.StringType()),
        T.StructField("views", T.LongType()),
    ]
)
TEXT_COLUMNS = ("target_source",)


class LandedInputs(Inputs):
    """Inputs read from the CSV files of a refresh instead of the raw tables.

    Headlines, page views and edits may be missing and are empty then. The
    configuration tables come from ``base_dir``.
    """

    def __init__(self, spark: SparkSession, base_dir: str, folder: str):
        super().__init__(spark, base_dir)
        self.folder = folder.rstrip("/")

    def _optional(self, name: str, schema: T.StructType) -> DataFrame:
        found = landed.read_csv(self.spark, f"{self.folder}/{name}.csv", schema)
        return self.spark.createDataFrame([], schema) if found is None else found

    @cached_property
    def headline_history(self) -> DataFrame:
        return self._optional("headlines", HEADLINES)

    @cached_property
    def latest_views(self) -> DataFrame:
        return self._optional("article_views", ARTICLE_VIEWS)

    @cached_property
    def revisions_per_article_day(self) -> DataFrame:
        return collect.revisions_per_article_day(self._optional("revisions", REVISIONS))

    @cached_property
    def feature_table(self) -> DataFrame:
        table = landed.read_csv(self.spark, f"{self.folder}/feature_table.csv", required=True)
        return session.cut_lineage(
            table.select(
                F.col("date").cast("date"),
                *(
                    F.col(c) if c in TEXT_COLUMNS else F.col(c).cast("double").alias(c)
                    for c in table.columns
                    if c != "date"
                ),
            )
        )


def build_dashboard(spark: SparkSession, base_dir: str, folder: str) -> dict[str, DataFrame]:
    """Write the 14 dashboard tables and return them by name.

    ``folder`` holds ``feature_table.csv`` and, where they landed, ``headlines.csv``,
    ``article_views.csv`` and ``revisions.csv``. The model is the one saved for
    ``base_dir``, whose configuration tables are used.
    """
    inp = LandedInputs(spark, base_dir, folder)
    features = inp.feature_table
    model = model_jobs.saved_model(spark, base_dir)
    home = session.output_path(spark, "dashboard", base_dir)
    run = f"run-{uuid.uuid4().hex}"
    tables: dict[str, DataFrame] = {}

    def deliver(name: str, table: DataFrame) -> DataFrame:
        tables[name] = write_table(table, f"{home}/{run}/{name}").table
        return tables[name]

    inp.tagged_headlines = deliver("recent_events", inp.tagged_headlines)
    inp.theme_daily = deliver("theme_daily", inp.theme_daily)
    inp.region_daily = deliver("region_daily", inp.region_daily)
    inp.topic_activity = deliver("topic_activity", inp.topic_activity)
    found = intel_jobs.Findings(
        feature_table=features,
        probability=session.cut_lineage(model_jobs.latest_probability(features, model)),
        anomalies=deliver("anomaly_frame", intel_jobs.anomaly_table(inp)),
        forecast=deliver("forecast_frame", forecast.Forecaster.fit(features).forecast()),
        regions=deliver("region_snapshot", topic_jobs.build_region_snapshot(inp)),
        themes=intel_jobs.theme_signals(inp),
        alert_levels=inp.t.alert_levels,
    )
    deliver("alerts", intel_jobs.alerts_on(found))
    deliver("executive", intel_jobs.summary_on(found))
    deliver("regime_frame", regimes.conflict_regimes(features))
    deliver("model_metrics", model_jobs.saved_metrics(spark, base_dir))
    explained = deliver("shap_frame", intel_jobs.attributions_on(features, model))
    importances = deliver("feature_importance_frame", model_jobs.importance_table(spark, model))
    deliver("top_drivers", intel_jobs.drivers_of(features, explained, importances))
    write_table(spark.createDataFrame([(run,)], "run string"), f"{home}/latest")
    return tables


def latest_dashboard(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of the latest complete run."""
    home = session.output_path(spark, "dashboard", base_dir)
    run = spark.read.schema("run string").parquet(f"{home}/latest").first()["run"]
    return spark.read.parquet(f"{home}/{run}/{name}")


def contents(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its row count and the range of its dates, null without a date column."""
    rows = None
    for name, table in tables.items():
        day = F.col("date") if "date" in table.columns else F.lit(None)
        row = table.agg(
            F.lit(name).alias("output"),
            F.count("*").alias("rows"),
            F.min(day.cast("date")).alias("first_date"),
            F.max(day.cast("date")).alias("last_date"),
        )
        rows = row if rows is None else rows.unionAll(row)
    return rows
