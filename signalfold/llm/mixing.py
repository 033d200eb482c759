"""Mixing of sources to target weights by weighted fair queueing.

Each source serves its documents in a shuffled order. A document's virtual
finish time is the words its source has served up to and including it, divided
by the source's target. All sources together are served in order of finish time
until the total budget is used up, which leaves each source near its target.
Served documents of one source and pass are the ones up to some place in its
shuffled order, so the result is a few limits per source, and texts need not be
shuffled to apply them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalfold.llm.common import fresh, table, words
from signalfold.session import discard, stored

#: Rows that one task puts in order; sources and time spans are cut to this size.
SLICE_ROWS = 100_000


def place(doc_id: Column, seed: int = 0) -> Column:
    """A document's place in its source's shuffled order, the same in every run."""
    return F.xxhash64(F.lit(seed), doc_id)


def _slice(at: Column, slices: Column) -> Column:
    """The slice of a place when the range of 64-bit places is cut evenly."""
    return F.floor((at / F.lit(2.0**64) + 0.5) * slices)


def source_targets(
    sizes: DataFrame, weights: Sequence[float], share: float, max_passes: int
) -> DataFrame:
    """One row per source: its size and the words the mix should take from it.

    ``weights`` are dealt in turn to the sources by code point, null last. The
    targets add up to ``share`` of all sizes. No target exceeds ``max_passes``
    times its source's size; what is cut off goes to the others by weight.
    ``sizes`` has ``source``, ``size`` and is reduced to one row per source first.
    """
    by_source = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("rows")
    )
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    dealt = by_source.withColumn(
        "weight",
        F.element_at(
            F.array(*(F.lit(float(w)) for w in weights)),
            ((rank - 1) % len(weights) + 1).cast("int"),
        ),
    ).withColumn("most", (max_passes * F.col("source_size")).cast("double"))
    # Sources reach their bound in order of most / weight, as the level rises.
    everything = Window.partitionBy()
    earlier = Window.orderBy(F.col("most") / F.col("weight"), F.col("source")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0.0))
    budget = share * F.sum("source_size").over(everything)
    level = (budget - before("most")) / (F.sum("weight").over(everything) - before("weight"))
    return (
        dealt.withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.least("most", F.col("weight") * F.col("level")))
        .select("source", "source_size", "rows", "target")
    )


def _served(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Each document with the words its source has served when its turn ends."""
    slices = F.ceil(F.col("rows") / SLICE_ROWS)
    cut = sized.join(
        targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))
    ).withColumn("slice", _slice(F.col("place"), slices))
    totals = cut.groupBy("of", "slice").agg(F.sum("size").alias("in_slice"))
    starts = totals.select(
        F.col("of").alias("of_"),
        F.col("slice").alias("slice_"),
        (
            F.sum("in_slice").over(Window.partitionBy("of").orderBy("slice")) - F.col("in_slice")
        ).alias("start"),
    )
    inside = F.sum("size").over(
        Window.partitionBy("of", "slice")
        .orderBy("place")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        cut.withColumn("inside", inside)
        .join(starts, F.col("of").eqNullSafe(F.col("of_")) & (F.col("slice") == F.col("slice_")))
        .select("source", "place", "size", "source_size", "target", (F.col("start") + F.col("inside")).alias("served"))
    )


def _closing_time(turns: DataFrame, budget: float, rows: int) -> float:
    """The last finish time at which all turns so far fit in the budget."""
    spans = max(1, -(-rows // SLICE_ROWS))
    timed = turns.withColumn("span", F.floor(F.least(F.col("finish"), F.lit(2.0)) * spans))
    totals = timed.groupBy("span").agg(F.sum("size").alias("words"), F.max("finish").alias("finish"))
    running = F.sum("words").over(Window.orderBy("span"))
    over = (
        totals.select("span", "words", running.alias("running"))
        .filter(F.col("running") > budget)
        .orderBy("span")
        .first()
    )
    if over is None:
        return float("inf")
    left = budget - (over["running"] - over["words"])
    running = F.sum("size").over(
        Window.orderBy("finish").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    last = (
        timed.filter(F.col("span") == over["span"])
        .select("finish", running.alias("running"))
        .filter(F.col("running") <= left)
        .agg(F.max("finish"))
        .first()[0]
    )
    return over["span"] / spans if last is None else last


def mixing_limits(
    sized: DataFrame,
    weights: Sequence[float],
    share: float = 1.0,
    max_passes: int = 2,
) -> DataFrame:
    """One row per source: size, target, and how far each pass over it comes.

    ``sized`` has ``source``, ``place`` and ``size``. ``limits`` holds, for each
    pass that takes anything, the last place taken in the shuffled order.
    Documents without words are never taken. Rows with equal places are taken
    together. An empty table gives no rows.
    """
    targets = stored(source_targets(sized, weights, share, max_passes), "mix-targets")
    served = _served(sized.filter("size > 0"), targets)
    turns = stored(
        served.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(max_passes - 1)))).select(
            "source",
            "place",
            "pass",
            "size",
            ((F.col("served") + F.col("pass") * F.col("source_size")) / F.col("target")).alias("finish"),
        ),
        "mix-turns",
    )
    total = targets.agg(F.sum("target").alias("budget"), F.sum("rows").alias("rows")).first()
    close = _closing_time(turns, total["budget"] or 0.0, max_passes * (total["rows"] or 0))
    limits = (
        turns.filter(F.col("finish") <= F.lit(close))
        .groupBy("source", "pass")
        .agg(F.max("place").alias("limit"))
        .groupBy(F.col("source").alias("of"))
        .agg(F.collect_list("limit").alias("limits"))
    )
    found = stored(
        targets.join(limits, F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source",
            "source_size",
            "target",
            F.coalesce("limits", F.array().cast("array<bigint>")).alias("limits"),
        ),
        "mix-limits",
    )
    discard(targets, turns)
    return found


def passes(at: Column, limits: Column) -> Column:
    """How often a document at a place of its source's order is taken."""
    return F.size(F.filter(limits, lambda last: at <= last))


def mix(
    docs: DataFrame,
    weights: Sequence[float],
    share: float = 1.0,
    max_passes: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The mixed corpus: each document as often as its source's target asks for.

    Columns stay as they are; a document taken twice appears twice. Null sources
    form one source; null texts have no words and are left out.
    """
    size = F.size(words(F.col(text_col))).cast("long")
    sized = stored(
        docs.select(
            F.col(source_col).alias("source"), place(F.col(id_col)).alias("place"), size.alias("size")
        ),
        "mix-sizes",
    )
    of, limits = fresh(docs, "mix_source"), fresh(docs, "mix_limits")
    found = mixing_limits(sized, weights, share, max_passes).select(
        F.col("source").alias(of), F.col("limits").alias(limits)
    )
    taken = F.when(size > 0, passes(place(F.col(id_col)), F.col(limits))).otherwise(0)
    return (
        docs.join(found, F.col(source_col).eqNullSafe(F.col(of)))
        .withColumn(limits, F.explode(F.array_repeat(F.lit(0), taken)))
        .select(*docs.columns)
    )


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words taken from every document when sources weigh 3, 1 and 2 in turn.

    The mix holds one and a half times the corpus, each document twice at most.
    """
    docs = table(spark, base_dir, "documents")
    sized = stored(
        docs.select(
            "doc_id",
            "source",
            F.size(words(F.col("text"))).cast("long").alias("size"),
            place(F.col("doc_id")).alias("place"),
        ),
        "mix-sizes",
    )
    found = mixing_limits(sized, (3, 1, 2), share=1.5, max_passes=2).withColumnRenamed("source", "of")
    return sized.join(found, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * passes(F.col("place"), F.col("limits"))).alias("taken"),
        "source",
    )
