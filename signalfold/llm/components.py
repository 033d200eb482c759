"""Groups of linked records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalfold.session import discard, stored


def to_roots(parents: DataFrame) -> DataFrame:
    """Let every ``node`` point to the last node on its way up instead of the next."""
    passed = None
    while True:
        up = parents.select(F.col("node").alias("via"), F.col("parent").alias("further"))
        moved = stored(
            parents.join(up, F.col("parent") == F.col("via")).select(
                "node", F.col("further").alias("parent"), (F.col("further") != F.col("parent")).alias("moved")
            ),
            "parents",
        )
        if passed is not None:
            discard(passed)
        passed, parents = moved, moved.select("node", "parent")
        if moved.filter("moved").isEmpty():
            return parents


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For each linked ``node``, the smallest node it can reach, as ``component``.

    ``links`` has ``a`` and ``b`` in any direction. In every round each node
    follows its smallest neighbour up to a root, and only links between different
    roots go on to the next round, so dense groups shrink at once and long chains
    take a logarithmic number of steps.
    """
    ends = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    links = stored(links.select(*ends).filter("a != b").distinct(), "links")
    found = None
    while found is None or not links.isEmpty():
        nearest = (
            links.selectExpr("a as node", "b as near")
            .unionAll(links.selectExpr("b as node", "a as near"))
            .groupBy("node")
            .agg(F.least("node", F.min("near")).alias("parent"))
        )
        nearest = stored(nearest, "parents")
        roots = to_roots(nearest)
        discard(nearest)
        if found is None:
            found = roots.withColumnRenamed("parent", "component")
        else:
            found = stored(
                found.join(roots.withColumnRenamed("node", "old"), F.col("component") == F.col("old"), "left").select(
                    "node", F.coalesce("parent", "component").alias("component")
                ),
                "components",
            )
        from_a = roots.select(F.col("node").alias("a"), F.col("parent").alias("root_a"))
        from_b = roots.select(F.col("node").alias("b"), F.col("parent").alias("root_b"))
        passed, links = links, stored(
            links.join(from_a, "a")
            .join(from_b, "b")
            .filter("root_a != root_b")
            .select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b"))
            .distinct(),
            "links",
        )
        discard(passed)
    return found
