"""Secrets in texts: patterns, and how widely each candidate is shared.

A key that many owners have in their texts is an example copied from a manual; one
that a few owners have is probably in use. So every candidate's hash is counted over
the whole corpus, by distinct repositories and owners. Matches of the fixed patterns
are always reported, with these counts; other opaque strings only when they look
random and few owners have them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalfold.llm.common import let, table
from signalfold.session import stored

#: An assignment's keyword and value; the value decides whether the match counts.
ASSIGNED = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ASSIGNED_CHARS = 12
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}+"
HEX_KEY = r"[0-9a-f]{16,}+"
#: Strings without a telling context, such as tokens in urls and headers.
OPAQUE = r"[A-Za-z0-9_-]{20,}+"
#: Distinct characters from which an opaque string counts as random.
RANDOM_CHARS = 12

#: Kinds of spans, in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "opaque")
BLOCK = 256


def running_totals(numbers: Column) -> Column:
    """The sum of an array's integers up to each element.

    Blocks are summed first and then shifted, so that a long array costs little
    more than its length.
    """

    def sums(xs: Column) -> Column:
        return F.aggregate(
            xs, F.array(F.lit(0)), lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x))
        )

    def shifted(blocks: Column) -> Column:
        return let(
            sums(F.transform(blocks, lambda b: F.element_at(b, -1))),
            lambda starts: F.flatten(
                F.transform(
                    blocks,
                    lambda b, i: F.transform(F.slice(b, 2, BLOCK), lambda x: x + F.get(starts, i)),
                )
            ),
        )

    def blocks(xs: Column) -> Column:
        last = F.floor((F.size(xs) - 1) / BLOCK).cast("int")
        return F.transform(
            F.sequence(F.lit(0), last), lambda b: sums(F.slice(xs, b * BLOCK + 1, BLOCK))
        )

    empty = F.array().cast("array<int>")
    return F.when(F.size(numbers) == 0, empty).otherwise(let(blocks(numbers), shifted))


def _matches(text: Column, pattern: str, kind: int, value_group: int = 0) -> Column:
    """All matches as structs of ``start``, ``kind``, ``end`` (exclusive) and ``value``.

    What lies between the matches gives their places, in code points.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)) if value_group else found

    def placed(parts: Column) -> Column:
        lengths = F.transform(parts["found"], F.length)
        steps = F.zip_with(
            F.slice(parts["between"], 1, F.size(parts["found"])), lengths, lambda b, n: F.length(b) + n
        )
        return let(
            running_totals(steps),
            lambda ends: F.transform(
                parts["found"],
                lambda m, i: F.struct(
                    (F.get(ends, i) - F.length(m)).alias("start"),
                    F.lit(kind).alias("kind"),
                    F.get(ends, i).alias("end"),
                    F.get(parts["values"], i).alias("value"),
                ),
            ),
        )

    parts = F.struct(
        found.alias("found"), values.alias("values"), F.split(text, pattern, -1).alias("between")
    )
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    return F.when(text.rlike(pattern), let(parts, placed)).otherwise(none)


def _looks_random(value: Column) -> Column:
    """Digits, capitals and small letters, and many different characters."""
    return (
        value.rlike("[0-9]")
        & value.rlike("[a-z]")
        & value.rlike("[A-Z]")
        & (F.size(F.array_distinct(F.split(value, ""))) >= RANDOM_CHARS)
    )


def candidates(text: Column) -> Column:
    """Everything in a text that may be a secret, by place, with a hash of its value."""
    text = F.coalesce(text, F.lit(""))
    assigned = F.filter(
        _matches(text, ASSIGNED, 0, value_group=2), lambda m: F.length(m["value"]) >= ASSIGNED_CHARS
    )
    opaque = F.filter(_matches(text, OPAQUE, 3), lambda m: _looks_random(m["value"]))
    every = F.concat(assigned, _matches(text, ACCESS_KEY, 1), _matches(text, HEX_KEY, 2), opaque)
    return F.array_sort(
        F.transform(
            every,
            lambda m: F.struct(
                m["start"].alias("start"),
                m["kind"].alias("kind"),
                m["end"].alias("end"),
                F.xxhash64(m["value"]).alias("value"),
            ),
        )
    )


def ownership(found: DataFrame) -> DataFrame:
    """One row per ``value``: its distinct ``owners`` and, within them, ``repositories``.

    Repeats are combined before each shuffle, so a value that is found everywhere
    meets in one task only as one row per owner and task.
    """
    return (
        found.select("value", "owner", "repository")
        .distinct()
        .groupBy("value", "owner")
        .agg(F.count("*").alias("repositories"))
        .groupBy("value")
        .agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )


def find_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    owner_col: str = "source",
    repository_col: str = "doc_id",
    max_owners: int = 3,
) -> DataFrame:
    """The secrets of every document, as ``id_col`` and ``secrets``.

    ``secrets`` lists ``start``, ``kind``, ``end``, ``owners``, ``repositories`` and
    ``copied`` by place, in code points with an exclusive end; ``copied`` marks values
    that more than ``max_owners`` owners have. A repository belongs to one owner.

    Null and empty texts have no secrets; whole texts are read, however long. A null
    owner or repository counts as one of its own. Repeated rows are reported once
    each, and an empty table gives no rows. Other columns are not read.
    """
    scanned = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).alias("document"),
            F.col(owner_col).alias("owner"),
            F.col(repository_col).alias("repository"),
            candidates(F.col(text_col)).alias("found"),
        ),
        "secret-candidates",
    )
    found = scanned.select("row", "owner", "repository", F.inline("found"))
    shared = ownership(found).withColumnRenamed("value", "shared")
    judged = (
        found.join(shared, F.col("value") == F.col("shared"))
        .withColumn("copied", F.col("owners") > max_owners)
        .filter((F.col("kind") < KINDS.index("opaque")) | ~F.col("copied"))
        .groupBy(F.col("row").alias("at"))
        .agg(
            F.array_sort(
                F.collect_list(F.struct("start", "kind", "end", "owners", "repositories", "copied"))
            ).alias("secrets")
        )
    )
    named = F.transform(
        "secrets", lambda s: s.withField("kind", F.get(F.array(*map(F.lit, KINDS)), s["kind"]))
    )
    none = F.array().cast(
        "array<struct<start:int,kind:string,end:int,owners:bigint,repositories:bigint,copied:boolean>>"
    )
    return scanned.join(judged, F.col("row") == F.col("at"), "left").select(
        F.col("document").alias(id_col), F.coalesce(named, none).alias("secrets")
    )


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, all spans, and those that look live."""
    secrets = find_secrets(table(spark, base_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    fixed = F.filter("secrets", lambda s: s["kind"] != "opaque")
    return secrets.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(listed(fixed), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        listed(F.filter("secrets", lambda s: ~s["copied"])).alias("live_spans"),
    )
