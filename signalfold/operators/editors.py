"""Articles that share their editors with tracked topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalfold import session


def articles_to_track(revisions: DataFrame, topics: DataFrame) -> DataFrame:
    """Untracked articles by the editors they share with each topic label.

    ``overlap`` is the share of people who edited both among all who edited either.
    Hidden editors (null or empty) are left out, and repeated edits change nothing.
    Editors of a topic are one row each with their labels, so a person's edits
    meet the few labels of the configuration, never each other.
    """
    edited = session.cut_lineage(
        revisions.where("user != ''").select("article", "user").distinct()
    )
    tracked = topics.where("label is not null").select("article", F.col("label").alias("topic_label"))
    topic_editors = session.cut_lineage(edited.join(tracked, "article").select("topic_label", "user").distinct())
    people = topic_editors.groupBy("topic_label").agg(F.count("*").alias("topic_editors"))
    labels = topic_editors.groupBy("user").agg(F.collect_list("topic_label").alias("labels"))

    candidates = edited.join(topics.select("article"), "article", "left_anti")
    editors = candidates.groupBy("article").agg(F.count("*").alias("editors"))
    shared = (
        candidates.join(labels, "user")
        .select("article", F.explode("labels").alias("topic_label"))
        .groupBy("topic_label", "article")
        .agg(F.count("*").alias("shared_editors"))
    )
    either = F.col("topic_editors") + F.col("editors") - F.col("shared_editors")
    return (
        shared.join(editors, "article")
        .join(people, "topic_label")
        .select("topic_label", "article", "editors", "shared_editors", (F.col("shared_editors") / either).alias("overlap"))
    )
