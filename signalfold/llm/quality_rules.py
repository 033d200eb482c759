"""Quality rules: a table of thresholds compiled into one projection.

Every measure is a SQL expression over the whole text, so the rules run inside
the scan's stage, without a shuffle and without user functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalfold.llm.common import BLANKS, let, table, words

WINDOW = 8

#: Frequent function words of the corpus languages, in lower case.
STOP_WORDS = {
    "en": "a and are as at be by for from he in is it of on or that the this to was with",
    "de": "das dem den der des die ein eine für im in ist mit nicht sich und von zu auf auch",
    "fr": "au aux avec ce dans de des du en est et il la le les ne par pour que qui sur un une",
    "es": "al con de del el en es la las lo los no para por que se su un una y",
}


@dataclass(frozen=True)
class Rule:
    """A document passes when ``low <= measure <= high``; an open bound is None."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


#: Rules every document must meet before the ratios are looked at.
BASE_RULES = (
    Rule("too_short", "n_words", low=20),
    Rule("repeats_itself", "repeat_percent", high=30),
)
#: Ratios that tell running text from tables, symbol noise and shouting.
RATIO_RULES = (
    Rule("word_length", "mean_word_chars", low=2, high=15),
    Rule("symbols", "symbols_per_word", high=0.1),
    Rule("stop_words", "stop_word_ratio", low=0.03),
    Rule("echoes", "echo_ratio", high=0.3),
    Rule("repeated_lines", "dup_line_ratio", high=0.5),
)


def _repeated_words(tokens: Column) -> Column:
    """Words inside a window of eight words that occurs at least twice."""
    size = F.size(tokens)
    windows = F.when(
        size > WINDOW,
        F.transform(
            F.sequence(F.lit(0), F.greatest(size - WINDOW, F.lit(0))),
            lambda i: F.xxhash64(*(F.get(tokens, i + k) for k in range(WINDOW))),
        ),
    ).otherwise(F.array().cast("array<bigint>"))

    def starts(placed: Column) -> Column:
        def twin(x: Column, i: Column) -> Column:
            before, after = F.get(placed, i - 1)["h"], F.get(placed, i + 1)["h"]
            return (before == x["h"]) | (after == x["h"])

        return F.array_sort(F.transform(F.filter(placed, twin), lambda x: x["i"]))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(
            F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        )
        total = F.aggregate(
            let(placed, starts),
            F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
            lambda acc, i: F.struct(
                (acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n"), i.alias("last")
            ),
        )
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(total["n"])

    return let(windows, covered)


def _line_counts(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    return let(
        lines,
        lambda x: F.struct(
            F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")
        ),
    )


def measures(text: Column) -> Column:
    """A struct of counts over one whole text; null counts as the empty text."""
    text = F.coalesce(text, F.lit(""))
    stop = sorted({w for listed in STOP_WORDS.values() for w in listed.split()})
    counted = let(
        words(text),
        lambda w: F.struct(
            F.size(w).alias("n_words"),
            F.length(F.array_join(w, "")).alias("word_chars"),
            F.size(F.filter(w, lambda x: x.isin(stop))).alias("n_stop_words"),
            F.size(F.filter(w, lambda x, i: x == F.get(w, i - 1))).alias("n_echo_words"),
            _repeated_words(w).alias("n_repeat_words"),
        ),
    )
    symbols = F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))
    return F.struct(
        counted.alias("words"), _line_counts(text).alias("lines"), symbols.alias("n_symbols")
    )


def _broken(rules: tuple[Rule, ...], row: dict[str, Column]) -> list[Column]:
    """For each rule, its name where the document breaks it, else null."""
    broken = []
    for rule in rules:
        value = row[rule.measure]
        outside = F.lit(False)
        if rule.low is not None:
            outside = outside | (value < rule.low)
        if rule.high is not None:
            outside = outside | (value > rule.high)
        broken.append(F.when(outside, F.lit(rule.name)))
    return broken


def quality(
    text: Column,
    ratio_rules: tuple[Rule, ...] = RATIO_RULES,
    base_rules: tuple[Rule, ...] = BASE_RULES,
) -> Column:
    """A struct with a text's counts and the names of the rules it breaks.

    A null or blank text has zero words and fails the length rule.
    """

    def assessed(m: Column) -> Column:
        row = {
            "n_words": m["words"]["n_words"],
            "word_chars": m["words"]["word_chars"],
            "n_stop_words": m["words"]["n_stop_words"],
            "n_echo_words": m["words"]["n_echo_words"],
            "n_repeat_words": m["words"]["n_repeat_words"],
            "n_symbols": m["n_symbols"],
            "n_lines": m["lines"]["n_lines"],
            "n_dup_lines": m["lines"]["n_dup_lines"],
        }
        row = {name: count.cast("long") for name, count in row.items()}
        per_word = F.greatest(row["n_words"], F.lit(1))
        ratios = {
            "repeat_percent": 100 * row["n_repeat_words"] / per_word,
            "mean_word_chars": row["word_chars"] / per_word,
            "symbols_per_word": row["n_symbols"] / per_word,
            "stop_word_ratio": row["n_stop_words"] / per_word,
            "echo_ratio": row["n_echo_words"] / per_word,
            "dup_line_ratio": row["n_dup_lines"] / F.greatest(row["n_lines"], F.lit(1)),
        }
        return F.struct(
            *(count.alias(name) for name, count in row.items()),
            F.array_compact(F.array(*_broken(base_rules, row | ratios))).alias("broken_base_rules"),
            F.array_compact(F.array(*_broken(ratio_rules, row | ratios))).alias("broken_ratio_rules"),
        )

    return let(measures(text), assessed)


def good(quality: Column) -> Column:
    """True where no rule is broken."""
    return (F.size(quality["broken_base_rules"]) == 0) & (
        F.size(quality["broken_ratio_rules"]) == 0
    )


def good_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that break no rule, with their columns as they are.

    Repeated rows get equal verdicts, and an empty table stays empty.
    """
    return docs.filter(let(quality(F.col(text_col)), good))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = table(spark, base_dir, "documents").select("doc_id", quality(F.col("text")).alias("quality"))
    q = F.col("quality")
    return docs.select(
        "doc_id",
        *(q[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        (F.size(q["broken_base_rules"]) > 0).alias("base_failed"),
        good(q).alias("kept"),
        q["broken_ratio_rules"].alias("broken_ratio_rules"),
    )
