"""Headline operators: tagging, daily theme and region counts, search and lists.

Lexicons are configuration tables of a few dozen keywords.  They are expanded
into literal ``contains`` expressions over the lower-cased text, which is
computed once per row, so tagging is a single narrow projection.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from signalfold import session
from signalfold.functions import text
from signalfold.functions.lexicon import Lexicon
from signalfold.operators import collect

#: Query terms that share one scan of the headlines.
TERMS_PER_PASS = 100_000
#: Headlines matched together; with the terms of a pass they bound a task's memory.
HEADLINES_AT_ONCE = 512


def theme_column(theme: str) -> str:
    return f"theme_{theme}"


def body_text() -> Column:
    """A headline's cleaned ``title + ' ' + description``."""
    return text.clean_html(
        F.concat(F.coalesce(F.col("title"), F.lit("")), F.lit(" "), F.coalesce(F.col("description"), F.lit("")))
    )


def tag_headlines(
    history: DataFrame, themes: Sequence[Lexicon], regions: Sequence[Lexicon]
) -> DataFrame:
    """Clean each headline and count theme and region keyword hits.

    ``body_text`` is the cleaned ``title + ' ' + description``; hits count
    distinct keywords found as substrings of its lower-cased form.
    ``region_hits`` maps every configured region to its count.
    """
    cleaned = history.select(
        "link",
        "date",
        "source",
        body_text().alias("body_text"),
        text.clean_html(F.col("title")).alias("title_clean"),
    ).withColumn("_lower", F.lower("body_text"))
    low = F.col("_lower")
    theme_cols = [
        text.keyword_hits(low, th.keywords).alias(theme_column(th.name)) for th in themes
    ]
    names = F.array(*[F.lit(r.name) for r in regions]) if regions else F.array().cast(
        "array<string>"
    )
    counts = (
        F.array(*[text.keyword_hits(low, r.keywords) for r in regions])
        if regions
        else F.array().cast("array<bigint>")
    )
    return cleaned.select(
        "link",
        "date",
        "source",
        "body_text",
        "title_clean",
        *theme_cols,
        F.map_from_arrays(names, counts).alias("region_hits"),
    )


def daily_theme_counts(tagged: DataFrame, themes: Sequence[Lexicon]) -> DataFrame:
    """Per dated day, the summed hit count of each theme."""
    return (
        tagged.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            *[
                F.sum(theme_column(th.name)).cast("bigint").alias(theme_column(th.name))
                for th in themes
            ]
        )
    )


def daily_region_mentions(tagged: DataFrame, regions: Sequence[Lexicon]) -> DataFrame:
    """One row per (day with headlines, configured region): summed hits.

    Sums are taken per day first (one partial aggregate over all regions),
    then unpivoted, so no row is multiplied by the number of regions.
    """
    if not regions:
        return tagged.sparkSession.createDataFrame([], "date date, region string, mentions bigint")
    sums = (
        tagged.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            *[
                F.coalesce(F.sum(F.col("region_hits")[r.name]), F.lit(0))
                .cast("bigint")
                .alias(f"r{i}")
                for i, r in enumerate(regions)
            ]
        )
    )
    stacked = F.inline(
        F.array(
            *[
                F.struct(F.lit(r.name).alias("region"), F.col(f"r{i}").alias("mentions"))
                for i, r in enumerate(regions)
            ]
        )
    )
    return sums.select("date", stacked)


def region_theme_matrix(
    tagged: DataFrame, regions: Sequence[Lexicon], themes: Sequence[Lexicon]
) -> DataFrame:
    """Per region and theme, the latest week's headlines that hit both, and their hits.

    Every configured pair has a row. The week ends on the latest day with any headline.
    """
    last = tagged.agg(F.max("date")).scalar()
    hit_themes = F.filter(
        F.array(*(F.struct(F.lit(t.name).alias("theme"), F.col(theme_column(t.name)).alias("theme_hits")) for t in themes)),
        lambda t: t["theme_hits"] > 0,
    )
    pairs = (
        tagged.where(F.datediff(last, F.col("date")).between(0, 6))
        .select(F.explode("region_hits").alias("region", "mentions"), hit_themes.alias("themes"))
        .where("mentions > 0")
        .select("region", "mentions", F.inline("themes"))
        .groupBy("region", "theme")
        .agg(F.count("*").alias("headlines"), F.sum("mentions").alias("mentions"), F.sum("theme_hits").alias("theme_hits"))
    )
    every = tagged.sparkSession.createDataFrame(
        [(r.name, t.name) for r in regions for t in themes], "region string, theme string"
    )
    figures = (F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("headlines", "mentions", "theme_hits"))
    return every.join(pairs, ["region", "theme"], "left").select("region", "theme", *figures)


def emerging_terms(tagged: DataFrame, known: Sequence[str]) -> DataFrame:
    """Words of the latest week's headlines and how much more frequent they are than before.

    The week ends on the latest day; the four weeks before it are the comparison. A word
    is a run of letters, and a headline counts once for each of its words. Words that
    contain one of the ``known`` terms are left out. ``lift`` compares the smoothed
    shares of headlines with the word.
    """
    last = tagged.agg(F.max("date")).scalar()
    age = F.datediff(last, F.col("date"))
    window = tagged.where(age.between(0, 34)).select((age <= 6).alias("is_recent"), F.lower("body_text").alias("body"))
    words = (
        window.select("is_recent", F.explode(F.array_distinct(F.regexp_extract_all("body", F.lit(r"(\p{L}+)")))).alias("word"))
        .groupBy("word")
        .agg(F.count_if("is_recent").alias("recent"), F.count_if(~F.col("is_recent")).alias("earlier"))
    )
    totals = window.agg(F.count_if("is_recent").alias("recent"), F.count_if(~F.col("is_recent")).alias("earlier"))
    share = (F.col("recent") + 1) / (totals.select("recent").scalar() + 1)
    before = (F.col("earlier") + 1) / (totals.select("earlier").scalar() + 1)
    fresh = words.where((F.col("recent") > 0) & ~text.contains_any(F.col("word"), [k.lower() for k in known if k]))
    return fresh.select("word", "recent", "earlier", (share / before).alias("lift"))


def headline_term_search(history: DataFrame, groups: Sequence[Sequence[str]]) -> DataFrame:
    """Headlines whose raw lower-cased text has a term of every group."""
    body = text.raw_text("title", "description")
    return history.where(text.matches_all_groups(body, groups)).select("link", "date", "source")


def parse_query_groups(queries: DataFrame) -> DataFrame:
    """``("a" OR "b") AND c`` to one row per (query_id, group, term).

    Groups are the AND-joined parts and terms their OR-joined items, with
    quotes and parentheses removed and lower-cased.  Also returns the group
    count of each query in ``n_groups``.
    """
    split = F.split(F.col("query"), r"\s+AND\s+")
    parts = queries.select(
        "query_id",
        F.size(split).alias("n_groups"),
        F.posexplode(split).alias("group_idx", "part"),
    )
    terms = parts.select(
        "query_id",
        "n_groups",
        "group_idx",
        F.explode(
            F.split(F.trim(F.regexp_replace(F.col("part"), r"[()\"]", "")), r"\s+OR\s+")
        ).alias("term"),
    ).select("query_id", "n_groups", "group_idx", F.lower(F.trim("term")).alias("term"))
    return terms.where(F.col("term") != "")


def _daily_matches(days: DataFrame, queries: Sequence[Row]) -> DataFrame:
    """Number of headlines that satisfy each query, by day.

    ``days`` has ``date`` and ``body``, ordered by day in each partition. One Aho-Corasick
    pass over a text finds all terms. A term then is a row of bits, one for each headline,
    so a query is an OR of bits in each group and an AND over the groups, and only counts
    leave the task.
    """
    shared = days.sparkSession.sparkContext.broadcast([(q.query_id, [tuple(t) for t in q.terms]) for q in queries])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if not shared.value:
            return
        ids = np.array([query_id for query_id, _ in shared.value], dtype=object)
        rows = [(query, group, term) for query, (_, terms) in enumerate(shared.value) for group, term in terms]
        number = {term: k for k, term in enumerate(sorted({term for _, _, term in rows}))}
        term_of = np.array([number[term] for _, _, term in rows])
        groups = [k for k, row in enumerate(rows) if k == 0 or row[:2] != rows[k - 1][:2]]
        firsts = [k for k, at in enumerate(groups) if k == 0 or rows[at][0] != rows[groups[k - 1]][0]]
        automaton = ahocorasick.Automaton()
        for term, k in number.items():
            automaton.add_word(term, k)
        automaton.make_automaton()

        def matches(bodies: list[str]) -> np.ndarray:
            found = np.zeros((len(number), len(bodies)), dtype=bool)
            for headline, body in enumerate(bodies):
                for _, k in automaton.iter(body):
                    found[k, headline] = True
            in_group = np.bitwise_or.reduceat(np.packbits(found, axis=1)[term_of], groups, axis=0)
            return np.bitwise_count(np.bitwise_and.reduceat(in_group, firsts, axis=0)).sum(axis=1, dtype=np.int64)

        def counted(day, total: np.ndarray) -> pd.DataFrame:
            hit = np.flatnonzero(total)
            return pd.DataFrame({"query_id": ids[hit], "date": pd.Series([day] * len(hit), dtype=object), "matches": total[hit]})

        day, total = None, np.zeros(len(ids), np.int64)
        for batch in batches:
            for date, bodies in batch.groupby("date")["body"]:
                if date != day:
                    yield counted(day, total)
                    day, total = date, np.zeros(len(ids), np.int64)
                texts = bodies.to_list()
                for first in range(0, len(texts), HEADLINES_AT_ONCE):
                    total += matches(texts[first : first + HEADLINES_AT_ONCE])
        yield counted(day, total)

    return days.select("date", "body").mapInPandas(run, "query_id long, date date, matches long")


def query_headline_matches(
    news_timeline: DataFrame, history: DataFrame, terms_per_pass: int = TERMS_PER_PASS
) -> DataFrame:
    """Per news query and day, the headlines matching its boolean term query.

    A headline matches a query when it has a term of every group. Headlines are brought
    together by day and counted where they are scanned, so no row is made for a headline
    and a query, and what is shuffled grows with the headlines and the result. Queries are
    taken in order of their hash, about ``terms_per_pass`` terms at a time, so neither the
    driver nor a task holds them all.
    """
    queries = news_timeline.select("query_id", "query").distinct()
    wanted = session.cut_lineage(
        parse_query_groups(queries)
        .groupBy("query_id", "n_groups")
        .agg(F.sort_array(F.collect_set(F.struct("group_idx", "term"))).alias("terms"))
        .where(F.size(F.array_distinct("terms.group_idx")) == F.col("n_groups"))
    )
    passes = max(1, -(-(wanted.agg(F.sum(F.size("terms"))).first()[0] or 0) // terms_per_pass))
    days = (
        history.where(F.col("date").isNotNull())
        .select("date", "link", text.raw_text("title", "description").alias("body"))
        .repartitionByRange("date", "link")
        .sortWithinPartitions("date")
    )
    counts = None
    for number in range(passes):
        part = wanted.where(F.pmod(F.xxhash64("query_id"), F.lit(passes)) == number)
        found = _daily_matches(days, part.select("query_id", "terms").collect())
        counts = found if counts is None else counts.unionAll(found)
    return counts.groupBy("query_id", "date").agg(F.sum("matches").alias("matches"))


def _window_bounds(lo: str, hi: str) -> tuple[str, str]:
    return (lo, hi) if lo <= hi else (hi, lo)


def recent_headlines(
    history: DataFrame, lo: str, hi: str, sources: Sequence[str], n: int = 20
) -> DataFrame:
    """The ``n`` newest cleaned headlines in a date window and feed selection.

    Newest first, ties by link; an empty feed selection keeps nothing.  The
    top-n is taken before cleaning, so only ``n`` rows reach the cleaner.
    """
    lo, hi = _window_bounds(lo, hi)
    picked = (
        history.where(
            F.col("date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))
            & F.col("source").isin(list(sources))
        )
        .orderBy(F.col("date").desc(), F.col("link").asc())
        .limit(n)
    )
    order = Window.orderBy(F.col("date").desc(), F.col("link").asc())
    return picked.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "date",
        "source",
        text.clean_html(F.col("title")).alias("headline"),
        "link",
    )


def headline_filter_domains(history: DataFrame, geo_regions: DataFrame) -> DataFrame:
    """One row: date bounds, sorted distinct feeds and sorted region names.

    Feeds are reduced to one row each before the final one-row aggregate.
    """
    per_source = history.groupBy("source").agg(
        F.min("date").alias("lo"), F.max("date").alias("hi")
    )
    rows = per_source.select(
        "lo", "hi", "source", F.lit(None).cast("string").alias("region")
    ).unionByName(
        geo_regions.select(
            F.lit(None).cast("date").alias("lo"),
            F.lit(None).cast("date").alias("hi"),
            F.lit(None).cast("string").alias("source"),
            "region",
        )
    )
    return rows.agg(
        F.min("lo").alias("first_date"),
        F.max("hi").alias("last_date"),
        F.array_sort(F.collect_list("source")).alias("sources"),
        F.array_sort(F.collect_list("region")).alias("regions"),
    )


def latest_headline_per_region(
    tagged: DataFrame, regions: Sequence[Lexicon], geo_regions: DataFrame
) -> DataFrame:
    """Per configured region, the newest headline matching one of its keywords.

    Keywords are unescaped regular expressions over the lower-cased body.
    Each headline emits the regions it matches; the newest (date, then
    greatest link) per region is a partial ``max`` aggregate.
    """
    low = F.lower("body_text")
    matched = F.array_compact(
        F.array(*[F.when(text.regex_any(low, r.keywords), F.lit(r.name)) for r in regions])
        if regions
        else F.array().cast("array<string>")
    )
    best = (
        tagged.where(F.col("date").isNotNull())
        .select(F.explode(matched).alias("region"), "date", "link", "title_clean")
        .groupBy("region")
        .agg(F.max(F.struct("date", "link", "title_clean")).alias("best"))
    )
    return (
        geo_regions.select("region")
        .join(F.broadcast(best), "region", "left")
        .select("region", F.coalesce(F.col("best.title_clean"), F.lit("")).alias("latest_headline"))
    )


def merge_headline_history(
    stored: DataFrame, batch_entries: DataFrame, relevance_terms: Sequence[str]
) -> DataFrame:
    """Upsert a batch of raw entries into a stored history; stored rows win.

    The batch is filtered for relevance, reduced to its first entry per link,
    and anti-joined to the history.  Merging the same batch again adds
    nothing.
    """
    fresh = collect.headline_history(batch_entries, relevance_terms)
    new_rows = fresh.join(stored.select("link"), "link", "left_anti")
    return stored.select(*collect.HISTORY_COLUMNS).unionByName(
        new_rows.select(*collect.HISTORY_COLUMNS)
    )


def selected_theme_counts(
    theme_daily: DataFrame,
    known_themes: Sequence[str],
    lo: str,
    hi: str,
    selection: Sequence[str],
) -> DataFrame:
    """Daily counts of the selected themes in a date window, in long form.

    Unknown theme names are ignored; an empty selection gives no rows.
    """
    lo, hi = _window_bounds(lo, hi)
    chosen = [t for t in known_themes if t in set(selection)]
    empty = "date date, theme string, count bigint"
    if not chosen:
        return theme_daily.sparkSession.createDataFrame([], empty)
    window = theme_daily.where(
        F.col("date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))
    )
    return window.select(
        "date",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(t).alias("theme"),
                        F.col(theme_column(t)).cast("bigint").alias("count"),
                    )
                    for t in chosen
                ]
            )
        ),
    )
