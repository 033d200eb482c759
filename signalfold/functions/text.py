"""Text expressions: HTML to plain text, relevance and keyword matching.

Everything except HTML character-reference decoding is a built-in Spark
expression and stays inside whole-stage code generation.  Decoding the full
set of named references needs Python's ``html.unescape``; it runs as an
Arrow-batched pandas UDF and only touches values that contain ``&``.
"""

from __future__ import annotations

import html
from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# A tag: '<', one or more characters other than '>', then '>'.
TAG_PATTERN = r"<[^>]+>"
# A run of Unicode white space, the no-break space included.  Python's notion
# of white space also counts the four information separators U+001C-U+001F.
SPACE_RUN_PATTERN = r"(?U)[\s\x{1C}-\x{1F}]+"


def _unescape_one(value):
    if value is None or "&" not in value:
        return value
    return html.unescape(value)


@pandas_udf(T.StringType())
def unescape_entities(texts: pd.Series) -> pd.Series:
    """Decode named and numeric HTML character references."""
    return texts.map(_unescape_one)


def clean_html(col: Column | str) -> Column:
    """HTML fragment to plain text.

    Null becomes empty text; character references are decoded first (so an
    escaped tag disappears with the real ones); every tag becomes a space;
    white-space runs collapse to one space; the ends are trimmed.  Case is
    kept and text inside script elements survives.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = unescape_entities(F.coalesce(c, F.lit("")))
    text = F.regexp_replace(text, TAG_PATTERN, " ")
    text = F.regexp_replace(text, SPACE_RUN_PATTERN, " ")
    return F.trim(text)


def raw_text(title: Column | str, description: Column | str) -> Column:
    """Lower-cased ``title + ' ' + description`` with nulls as empty text."""
    t = F.col(title) if isinstance(title, str) else title
    d = F.col(description) if isinstance(description, str) else description
    return F.lower(F.concat(F.coalesce(t, F.lit("")), F.lit(" "), F.coalesce(d, F.lit(""))))


def _distinct_terms(terms: Iterable[str]) -> list[str]:
    seen: list[str] = []
    for term in terms:
        if term is not None and term not in seen:
            seen.append(term)
    return seen


def contains_any(text: Column, terms: Iterable[str]) -> Column:
    """True when ``text`` contains any of ``terms`` as a substring.

    Small lexicons are expanded into an OR of ``contains`` so the predicate
    stays in generated code.  No terms: nothing matches.
    """
    cond = F.lit(False)
    for term in _distinct_terms(terms):
        cond = cond | text.contains(F.lit(term))
    return cond


def matches_all_groups(text: Column, groups: Sequence[Sequence[str]]) -> Column:
    """An AND over groups of an OR over each group's terms (lower-cased)."""
    cond = F.lit(True)
    for group in groups:
        cond = cond & contains_any(text, [t.lower() for t in group if t is not None])
    return cond


def keyword_hits(lower_text: Column, keywords: Iterable[str]) -> Column:
    """How many distinct keywords occur as substrings of ``lower_text``.

    Each keyword counts once; 'toward' contains 'war'.
    """
    total = F.lit(0).cast("bigint")
    for kw in _distinct_terms(keywords):
        total = total + F.when(lower_text.contains(F.lit(kw)), 1).otherwise(0).cast("bigint")
    return total


def regex_any(lower_text: Column, patterns: Iterable[str]) -> Column:
    """True when any pattern, read as an unescaped regular expression, matches."""
    parts = [p for p in _distinct_terms(patterns) if p != ""]
    if not parts:
        return F.lit(False)
    joined = "|".join(f"(?:{p})" for p in parts)
    return lower_text.rlike(joined)
