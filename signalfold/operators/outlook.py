"""A week's outlook on conflict events per region, with and without public attention."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalfold import session
from signalfold.functions import dates, text
from signalfold.functions.lexicon import Lexicon
from signalfold.operators import classify, collect, regions

EVENT_FEATURES = ("events_7d", "fatalities_7d")
ATTENTION_FEATURES = tuple(name for name, _ in regions.RISK_WEIGHTS)
#: Each model's column and the features it may use.
MODELS = {"events_only": EVENT_FEATURES, "with_attention": EVENT_FEATURES + ATTENTION_FEATURES}


def region_events(conflict_events: DataFrame, lexicons: Sequence[Lexicon]) -> DataFrame:
    """Events and fatalities per region and day, from the latest version of every event.

    An event counts for each region with a keyword inside its lower-cased country.
    """
    country = F.lower("country")
    of = F.array_compact(
        F.array(*(F.when(text.contains_any(country, r.keywords), F.lit(r.name)) for r in lexicons))
    )
    latest = collect.latest_event_versions(conflict_events)
    return (
        latest.select(F.explode(of).alias("region"), dates.iso_day(F.col("event_date")).alias("date"), "fatalities")
        .where("date is not null")
        .groupBy("region", "date")
        .agg(F.count("*").alias("events"), F.coalesce(F.sum("fatalities"), F.lit(0)).alias("fatalities"))
    )


def outlook_rows(weekly_attention: DataFrame, events: DataFrame, train_share: float = 0.8) -> DataFrame:
    """Features, label and ``part`` ('train', 'test' or null) of every region and day.

    ``weekly_attention`` has a row for each. The label is 1 when the next seven
    days bring more events than the last seven, and null where they are not over.
    Test days are those after the first ``train_share``; training rows are those
    whose next seven days end before the first test day.
    """
    none = F.lit(0).cast("bigint")
    grid = weekly_attention.select("region", "date", none.alias("events"), none.alias("fatalities"))
    daily = grid.unionByName(events).groupBy("region", "date").agg(
        F.sum("events").alias("events"), F.sum("fatalities").alias("fatalities")
    )
    series = Window.partitionBy("region").orderBy(F.unix_date("date"))
    week, following = series.rangeBetween(-6, 0), series.rangeBetween(1, 7)
    counted = daily.select(
        "region",
        "date",
        F.sum("events").over(week).alias("events_7d"),
        F.sum("fatalities").over(week).alias("fatalities_7d"),
        F.coalesce(F.sum("events").over(following), F.lit(0)).alias("next_events"),
    )
    days = weekly_attention.select("date").distinct()
    listed = F.sort_array(F.collect_list("date"))
    first_test = days.agg(F.get(listed, F.floor(F.count("*") * train_share).cast("int"))).scalar()
    last = weekly_attention.agg(F.max("date")).scalar()
    ends = F.date_add("date", 7)
    return weekly_attention.join(counted, ["region", "date"]).select(
        "region",
        "date",
        *EVENT_FEATURES,
        *ATTENTION_FEATURES,
        F.when(ends <= last, (F.col("next_events") > F.col("events_7d")).cast("int")).alias("label"),
        F.when(F.col("date") >= first_test, "test").when(ends < first_test, "train").alias("part"),
    )


def event_outlook(rows: DataFrame) -> DataFrame:
    """Every test day's chance of more events in the coming week, by each of the models.

    Each model is fitted once over all regions; its chances are null when the
    training rows have a single label.
    """
    train, scored = rows.where("part = 'train'"), rows.where("part = 'test'")
    two_labels = train.select("label").distinct().count() == 2
    for column, features in MODELS.items():
        if two_labels:
            model = classify.fit_logistic(train, classify.fit_scaler(train, features))
            scored = model.score(scored).withColumnRenamed("probability", column)
        else:
            scored = scored.withColumn(column, F.lit(None).cast("double"))
    return scored.select("region", "date", *EVENT_FEATURES, "label", *MODELS)


def outlook_quality(outlook: DataFrame) -> DataFrame:
    """ROC AUC of each model over the labelled rows."""
    labelled = outlook.where("label is not null")
    scores = (labelled.select(F.lit(m).alias("model"), "label", F.col(m).alias("score")) for m in MODELS)
    return classify.roc_auc(reduce(DataFrame.unionAll, scores).where("score is not null"), ["model"])


def region_event_outlook(
    conflict_events: DataFrame, region_daily: DataFrame, activity: DataFrame, lexicons: Sequence[Lexicon]
) -> DataFrame:
    """The outlook of all ``lexicons``' regions from events, headline mentions and topic activity."""
    attention = regions.weekly_attention(region_daily, activity, [r.name for r in lexicons])
    rows = outlook_rows(session.cut_lineage(attention), session.cut_lineage(region_events(conflict_events, lexicons)))
    return event_outlook(session.cut_lineage(rows))
