"""Conflict events next to other signals: heat detections nearby and public attention."""

from __future__ import annotations

import datetime
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalfold.functions import dates
from signalfold.operators import collect

EARTH_KM = 6371.0


def _on_sphere(lat: Column, lon: Column) -> list[Column]:
    """A place as kilometres along three axes from the earth's centre."""
    lat, lon = F.radians(lat), F.radians(lon)
    return [EARTH_KM * F.cos(lat) * F.cos(lon), EARTH_KM * F.cos(lat) * F.sin(lon), EARTH_KM * F.sin(lat)]


def _distance(lat: Column, lon: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in kilometres."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    chord = half(lat, lat2) + F.cos(F.radians(lat)) * F.cos(F.radians(lat2)) * half(lon, lon2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def events_with_heat(events: DataFrame, hotspots: DataFrame, km: float = 50.0, days: int = 1) -> DataFrame:
    """Every event with the heat detections within ``km`` and ``days`` of it.

    Space is cut into cubes with an edge of ``2 * km``. A detection lies in one cube, and
    an event looks into the at most eight that its surroundings touch, so only rows close
    to each other meet. Cubes know neither poles nor a date line. Detections that are
    equal in every column count once, and events without a valid day are left out.
    """
    edge = 2 * km
    near = collect.latest_event_versions(events).withColumn("day", dates.iso_day(F.col("event_date")))
    near = near.where(F.col("day").isNotNull())
    seen = hotspots.distinct().select(
        dates.iso_day(F.col("acq_date")).alias("seen"), "latitude", "longitude", "frp"
    )
    cubes = [F.floor(c / edge) for c in _on_sphere(F.col("latitude"), F.col("longitude"))]
    seen = seen.where(F.col("seen").isNotNull()).select(
        "seen", F.array(*cubes).alias("cube"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "frp"
    )
    looks = near.select("event_id_cnty", "latitude", "longitude", "day")
    looks = looks.withColumn("seen", F.explode(F.sequence(F.date_sub("day", days), F.date_add("day", days))))
    for axis, c in enumerate(_on_sphere(F.col("latitude"), F.col("longitude"))):
        looks = looks.withColumn(f"c{axis}", F.explode(F.sequence(F.floor((c - km) / edge), F.floor((c + km) / edge))))
    away = _distance(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
    found = (
        looks.withColumn("cube", F.array("c0", "c1", "c2"))
        .join(seen, ["seen", "cube"])
        .withColumn("away", away)
        .where(F.col("away") <= km)
        .groupBy("event_id_cnty")
        .agg(F.count("*").alias("detections"), F.min("away").alias("nearest_km"), F.max("frp").alias("max_frp"))
    )
    return near.join(found, "event_id_cnty", "left").select(
        "event_id_cnty",
        F.col("day").alias("event_date"),
        "event_type",
        "country",
        "fatalities",
        F.coalesce("detections", F.lit(0)).cast("bigint").alias("detections"),
        "nearest_km",
        "max_frp",
    )


def attention_lags(
    events: DataFrame,
    signals: Mapping[str, DataFrame],
    start: datetime.date,
    end: datetime.date,
    most: int = 14,
) -> DataFrame:
    """Correlation of daily events and fatalities with signals up to ``most`` days before or after.

    ``signals`` maps a signal's name to its ``date`` and ``value``. Days without events
    count 0, and days without a signal are left out. At a positive ``lag`` the signal
    follows the events. The correlation is null where a side does not vary.
    """
    spark = events.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    daily = events.groupBy(F.col("event_date").alias("day")).agg(
        F.count("*").alias("events"), F.sum("fatalities").alias("fatalities")
    )
    zero = F.lit(0)
    measures = days.join(daily, "day", "left").select(
        "day",
        F.inline(
            F.array(
                *(
                    F.struct(F.lit(m).alias("measure"), F.coalesce(m, zero).cast("double").alias("size"))
                    for m in ("events", "fatalities")
                )
            )
        ),
    )
    lagged = measures.withColumn("lag", F.explode(F.sequence(F.lit(-most), F.lit(most))))
    values = None
    for name, table in signals.items():
        part = table.select(F.lit(name).alias("signal"), "date", F.col("value").cast("double").alias("value"))
        values = part if values is None else values.unionAll(part)
    names = F.array(*map(F.lit, signals))
    lagged = lagged.withColumn("signal", F.explode(names)).withColumn("date", F.expr("date_add(day, lag)"))
    varied = (F.min("size") < F.max("size")) & (F.min("value") < F.max("value"))
    corr = F.try_divide(F.covar_pop("size", "value"), F.stddev_pop("size") * F.stddev_pop("value"))
    known = F.when(F.col("value").isNotNull(), F.col("size"))
    return (
        lagged.join(values.where("value is not null"), ["signal", "date"], "left")
        .withColumn("size", known)
        .groupBy("signal", "measure", "lag")
        .agg(F.count("value").alias("days"), F.when(varied, corr).alias("corr"))
    )
