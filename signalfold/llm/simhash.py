"""SimHash near-dedup: fingerprints of word shingles, linked at a small bit distance.

Pairs are found by the general pigeonhole principle. The 64 bits are dealt into
parts and each part gets its own threshold, such that any pair within the total
distance is within the threshold of at least one part. Bits that tend to be set
together share a part. Number of parts and thresholds come from a dynamic program
over the expected cost of probes and candidates. One side of the join lists every
value within a part's threshold, the other its own value, and each match is
verified on all 64 bits, so no pair is missed and none is too far apart.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalfold.llm.common import table
from signalfold.llm.components import smallest_reachable
from signalfold.session import discard, stored

BITS = 64
SEED = 42
_SET = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def simhash(text: str | None, shingle: int) -> int:
    """Signed 64-bit fingerprint: a bit is set if over half of the shingle hashes set it."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), len(words)
    if n <= shingle:
        hashes = np.array([xxhash.xxh64_intdigest(joined, SEED)], dtype="<u8")
    else:
        sizes = np.fromiter(map(len, words), np.int64, n)
        ends = np.cumsum(sizes + 1) - 1
        spans = zip((ends - sizes)[: n - shingle + 1].tolist(), ends[shingle - 1 :].tolist())
        digest = xxhash.xxh64_intdigest
        hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), "<u8", n - shingle + 1)
    octets = hashes.view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(octets[:, i], minlength=256) @ _SET for i in range(8)])
    set_bits = (2 * counts > len(hashes)).astype(np.uint8)
    return int(np.packbits(set_bits, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return hashed(text)


def bit_products(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for each two bits how many have both set."""

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            octets = batch["fingerprint"].to_numpy("<i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(octets, axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
        yield pd.DataFrame({"pair": np.arange(BITS * BITS), "n": total.ravel()})

    rows = (
        prints.select("fingerprint")
        .mapInPandas(summed, "pair int, n double")
        .groupBy("pair")
        .agg(F.sum("n").alias("n"))
        .collect()
    )
    both = np.zeros(BITS * BITS)
    for row in rows:
        both[row["pair"]] = row["n"]
    return prints.count(), both.reshape(BITS, BITS)


def deal_bits(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Parts of nearly equal size, each grown from a bit by adding its most correlated ones."""
    mean = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    related = np.abs(both / max(n, 1) - np.outer(mean, mean)) / np.outer(spread, spread)
    free, dealt = set(range(BITS)), []
    for part in range(parts):
        size = len(free) // (parts - part)
        group = [min(free)]
        free.discard(group[0])
        while len(group) < size:
            near = max(free, key=lambda b: (related[b, group].sum(), -b))
            group.append(near)
            free.discard(near)
        dealt.append(sorted(group))
    return dealt


def within(differ: np.ndarray, most: int) -> np.ndarray:
    """Chance that two fingerprints differ in at most 0, 1, .. ``most`` bits of a part."""
    chance = np.zeros(most + 1)
    chance[0] = 1.0
    for p in differ:
        chance[1:] = chance[1:] * (1 - p) + chance[:-1] * p
        chance[0] *= 1 - p
    return np.cumsum(chance)


def probe_plan(n: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Parts and thresholds with the least expected probes and candidates.

    Thresholds plus one add up to ``distance`` plus one. A part may get no
    probes at all, written as threshold -1 and left out of the plan.
    """
    mean = np.diag(both) / max(n, 1)
    differ = 2 * mean * (1 - mean)
    best_cost, best_plan = float("inf"), []
    for parts in range(1, distance + 2):
        dealt = deal_bits(n, both, parts)
        # cheapest[s]: least cost and thresholds of the parts so far that use up s of distance + 1
        cheapest: dict[int, tuple[float, tuple[int, ...]]] = {0: (0.0, ())}
        for group in dealt:
            chance = within(differ[group], distance)
            step: dict[int, tuple[float, tuple[int, ...]]] = {}
            for used, (cost, chosen) in cheapest.items():
                for threshold in range(-1, distance - used + 1):
                    probes = sum(comb(len(group), k) for k in range(threshold + 1))
                    extra = n * probes + (n * n * chance[threshold] if threshold >= 0 else 0)
                    option = (cost + extra, (*chosen, threshold))
                    total = used + threshold + 1
                    if total not in step or option < step[total]:
                        step[total] = option
            cheapest = step
        cost, chosen = cheapest[distance + 1]
        if cost < best_cost:
            best_cost = cost
            best_plan = [(g, t) for g, t in zip(dealt, chosen) if t >= 0]
    return best_plan


def _signed(bits: Sequence[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _keyed(part: int, value: Column, bits: Sequence[int], flips: Sequence[int]) -> Column:
    """Part number and the value's bits there, once for each pattern of flipped bits."""
    own = value.bitwiseAND(F.lit(_signed(bits)))
    patterns = F.from_json(F.lit(str(list(flips))), "array<bigint>")
    return F.transform(
        patterns,
        lambda flip: F.struct(F.lit(part).alias("part"), own.bitwiseXOR(flip).alias("key")),
    )


def close_pairs(prints: DataFrame, distance: int) -> DataFrame:
    """All pairs ``a < b`` of distinct fingerprints that differ in ``distance`` bits or fewer."""
    n, both = bit_products(prints)
    value = F.col("fingerprint")
    plan = list(enumerate(probe_plan(n, both, distance)))
    keys = [_keyed(part, value, bits, [0]) for part, (bits, _) in plan]
    probes = [
        _keyed(part, value, bits, [_signed(c) for k in range(most + 1) for c in combinations(bits, k)])
        for part, (bits, most) in plan
    ]
    left = prints.select(value.alias("a"), F.inline(F.concat(*probes)))
    right = prints.select(value.alias("b"), F.inline(F.concat(*keys)))
    near_enough = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    return (
        left.join(right, ["part", "key"])
        .filter((F.col("a") < F.col("b")) & near_enough)
        .select("a", "b")
        .distinct()
    )


def near_duplicates(
    docs: DataFrame,
    shingle: int = 4,
    distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Each document's ``fingerprint`` and ``component_id``, the smallest id it is linked to.

    Links hold between fingerprints at most ``distance`` bits apart, and chains
    of links make one component. Texts without words have fingerprint 0 and are
    linked like others. Rows are returned as often as they occur. Null ids get
    the component of their fingerprint, or null if no id is there.
    """
    printed = stored(
        docs.select(F.col(id_col), fingerprint(F.col(text_col), shingle).alias("fingerprint")), "prints"
    )
    first = stored(printed.groupBy("fingerprint").agg(F.min(id_col).alias("first")), "distinct-prints")
    groups = smallest_reachable(close_pairs(first, distance))
    joined = first.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("of")
    )
    smallest = joined.groupBy("of").agg(F.min("first").alias("component_id"))
    members = stored(
        joined.join(smallest, "of").select(F.col("fingerprint").alias("print"), "component_id"), "print-groups"
    )
    discard(first)
    return printed.join(members, F.col("fingerprint") == F.col("print")).select(
        id_col, "fingerprint", "component_id"
    )


def first_of_each_group(
    docs: DataFrame,
    shingle: int = 4,
    distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The documents without near duplicates: of each component, the smallest id stays.

    Rows that share an id are one document, of which one row stays. Rows without
    an id stay. Only ids are shuffled, and texts of the ids that occur repeatedly.
    """
    found = near_duplicates(docs, shingle, distance, id_col, text_col).filter(F.col(id_col).isNotNull())
    seen = stored(
        found.groupBy(id_col)
        .agg(F.count("*").alias("rows"), F.min("component_id").alias("component_id"))
        .filter((F.col("rows") > 1) | (F.col(id_col) != F.col("component_id"))),
        "doubtful-ids",
    )
    repeated = seen.filter(F.col(id_col) == F.col("component_id")).select(id_col)
    once = docs.join(seen.select(id_col), id_col, "left_anti")
    again = docs.join(repeated, id_col, "left_semi").dropDuplicates([id_col])
    return once.select(*docs.columns).unionAll(again.select(*docs.columns))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint (hexadecimal) and near-duplicate component of every document."""
    found = near_duplicates(table(spark, base_dir, "documents"))
    return found.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
