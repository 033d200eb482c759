"""Audits of what the landing and tagging rules do: the fate of every row, the use of every keyword."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalfold.functions import dates, text
from signalfold.functions.lexicon import Lexicon
from signalfold.operators import collect, headlines

USED = "used"


def _reasons(*reasons: tuple[str, Column]) -> Column:
    """The name of the first condition that holds, else ``used``."""
    return F.coalesce(*(F.when(applies, F.lit(name)) for name, applies in reasons), F.lit(USED))


def view_fates(article_views: DataFrame) -> DataFrame:
    """Page views with their ``fate``: a further copy, a fetch with a later one, or used."""
    latest_first = Window.partitionBy("article", "date").orderBy(F.col("fetched_at").desc())
    fetch = F.rank().over(latest_first)
    return article_views.withColumn(
        "fate", _reasons(("repeated", F.row_number().over(latest_first) > fetch), ("superseded", fetch > 1))
    )


def revision_fates(revisions: DataFrame) -> DataFrame:
    """Edits with their ``fate``: without a date, a further copy of an edit, or used."""
    undated = F.col("date").isNull()
    copy = F.row_number().over(Window.partitionBy("rev_id", undated).orderBy("date"))
    return revisions.withColumn("fate", _reasons(("undated", undated), ("repeated", copy > 1)))


def entry_fates(feed_items: DataFrame, relevance_terms: Sequence[str]) -> DataFrame:
    """Feed entries with their ``fate``: off topic, a link known from an earlier entry, or used."""
    relevant = text.contains_any(text.raw_text("title", "description"), relevance_terms)
    # Entries that are off topic need no order, so each is a group of its own.
    alone = F.when(~F.col("relevant"), F.col("item_id"))
    place = F.row_number().over(Window.partitionBy("link", alone).orderBy("item_id"))
    return (
        feed_items.withColumn("relevant", relevant)
        .withColumn("fate", _reasons(("irrelevant", ~F.col("relevant")), ("known_link", place > 1)))
        .drop("relevant")
    )


def timeline_fates(news_timeline: DataFrame) -> DataFrame:
    """Timeline points with their ``fate``: a day that an earlier chunk has, or used."""
    day = dates.compact_day(F.col("date"))
    chunk = F.rank().over(Window.partitionBy("query_id", "measure", day).orderBy("chunk"))
    return news_timeline.withColumn("fate", _reasons(("superseded", chunk > 1)))


def hotspot_fates(hotspots: DataFrame) -> DataFrame:
    """Detections with their ``fate``: without a valid day, a further copy, outside the area, or used."""
    undated = dates.iso_day(F.col("acq_date")).isNull()
    copy = F.row_number().over(Window.partitionBy(*collect.HOTSPOT_KEY).orderBy("chunk"))
    return hotspots.withColumn(
        "fate", _reasons(("undated", undated), ("repeated", copy > 1), ("outside", ~collect.in_bbox()))
    )


def event_fates(
    events: DataFrame,
    countries: Sequence[str] = collect.CONFLICT_COUNTRIES,
    start: str = collect.CONFLICT_START,
    end: str = collect.CONFLICT_END,
) -> DataFrame:
    """Event versions with their ``fate``: replaced by a later one, outside countries or dates, or used."""
    version = F.row_number().over(Window.partitionBy("event_id_cnty").orderBy(F.col("timestamp").desc()))
    in_range = dates.iso_day(F.col("event_date")).between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    inside = F.coalesce(in_range & F.col("country").isin(list(countries)), F.lit(False))
    return events.withColumn("fate", _reasons(("superseded", version > 1), ("outside", ~inside)))


def row_account(
    sources: Mapping[str, tuple[DataFrame, DataFrame]], keep: Callable[[str, DataFrame], DataFrame]
) -> DataFrame:
    """How many rows of each source met which fate.

    ``sources`` gives a table and the same table with fates. ``keep`` stores the
    dropped rows of a source and returns them; used rows are never written, their
    number is what the dropped ones leave of the table.
    """
    account = None
    for name, (table, fates) in sources.items():
        dropped = keep(name, fates.where(F.col("fate") != USED))
        parts = dropped.groupBy("fate").agg(F.count("*").alias("rows"))
        gone = parts.agg(F.coalesce(F.sum("rows"), F.lit(0))).scalar()
        used = table.agg(F.count("*").alias("all")).select(F.lit(USED).alias("fate"), (F.col("all") - gone).alias("rows"))
        rows = parts.unionAll(used).where("rows > 0").select(F.lit(name).alias("source"), "fate", "rows")
        account = rows if account is None else account.unionAll(rows)
    return account


def _standalone(keyword: str) -> str:
    """A pattern for the keyword where no letter stands directly before or after it on both sides."""
    literal = "\\Q" + keyword.replace("\\E", "\\E\\\\E\\Q") + "\\E"
    return rf"(?<!\p{{L}}){literal}(?!\p{{L}})"


def keyword_use(lower_text: Column, lexicons: Iterable[tuple[str, Lexicon]]) -> Column:
    """The keywords found in a text: an array of ``list``, ``name``, ``keyword``, ``sole`` and ``inside_word``.

    ``sole``: no other keyword of the same list and name is found. ``inside_word``:
    the keyword never stands free of letters on both sides.
    """
    found = []
    for kind, lexicon in lexicons:
        words = F.array(*(
            F.struct(F.lit(k).alias("keyword"), F.lit(_standalone(k)).alias("pattern")) for k in dict.fromkeys(lexicon.keywords)
        ))
        hits = F.filter(words, lambda k: F.contains(lower_text, k["keyword"]))
        found.append(F.struct(F.lit(kind).alias("list"), F.lit(lexicon.name).alias("name"), hits.alias("hits")))
    with_sole = F.transform(
        F.array(*found),
        lambda of: F.transform(
            of["hits"],
            lambda k: F.struct(
                of["list"].alias("list"),
                of["name"].alias("name"),
                k["keyword"].alias("keyword"),
                (F.size(of["hits"]) == 1).alias("sole"),
                (~F.rlike(lower_text, k["pattern"])).alias("inside_word"),
            ),
        ),
    )
    return F.flatten(with_sole)


def keyword_audit(
    history: DataFrame, relevance_terms: Sequence[str], themes: Sequence[Lexicon], regions: Sequence[Lexicon]
) -> DataFrame:
    """What every configured keyword finds in the headline history.

    ``headlines`` contain the keyword, ``sole`` of them no other keyword of its list
    and name, and in ``inside_word`` of them it occurs only within longer words, as
    'war' does in 'toward'. Relevance terms are sought in the raw text, as when
    headlines are selected; the others in the cleaned text, as when they are tagged.
    """
    relevance = [("relevance", Lexicon("relevance", tuple(relevance_terms)))]
    tagging = [("theme", t) for t in themes] + [("region", r) for r in regions]
    tagging = [(kind, lexicon) for kind, lexicon in tagging if lexicon.keywords]
    every = history.sparkSession.createDataFrame(
        [(kind, lex.name, k) for kind, lex in relevance + tagging for k in dict.fromkeys(lex.keywords)],
        "list string, name string, keyword string",
    )
    texts = history.select(
        text.raw_text("title", "description").alias("raw"),
        F.lower(headlines.body_text()).alias("body"),
    )
    parts = [keyword_use(F.col(c), of) for c, of in (("raw", relevance), ("body", tagging)) if any(x.keywords for _, x in of)]
    if not parts:
        return every.selectExpr("*", *(f"0L as {c}" for c in ("headlines", "sole", "inside_word")))
    used = (
        texts.select(F.inline(F.concat(*parts)))
        .groupBy("list", "name", "keyword")
        .agg(
            F.count("*").alias("headlines"),
            F.count_if("sole").alias("sole"),
            F.count_if("inside_word").alias("inside_word"),
        )
    )
    return every.join(used, ["list", "name", "keyword"], "left").na.fill(0)
