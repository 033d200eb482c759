"""Small configuration tables (lexicons, regions, topics) read as data.

Dimension tables are configuration, not data: a handful of rows that stay the
same size as the raw tables grow.  They are brought to the driver once to
build literal expressions, behind a hard size check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_DIMENSION_ROWS = 5000


def collect_dimension(df: DataFrame, what: str, limit: int = MAX_DIMENSION_ROWS) -> list:
    """Collect a configuration table, refusing one larger than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; it is not a configuration table")
    return rows


def terms(relevance_terms: DataFrame) -> list[str]:
    rows = collect_dimension(relevance_terms.select("term"), "relevance_terms")
    return [r.term.lower() for r in rows if r.term is not None]


@dataclass(frozen=True)
class Lexicon:
    name: str
    keywords: tuple[str, ...]


def themes(themes_df: DataFrame) -> list[Lexicon]:
    rows = collect_dimension(themes_df.select("theme", "keywords"), "themes")
    return [Lexicon(r.theme, tuple(k for k in (r.keywords or []) if k is not None)) for r in rows]


def regions(geo_regions: DataFrame) -> list[Lexicon]:
    rows = collect_dimension(geo_regions.select("region", "keywords"), "geo_regions")
    return [
        Lexicon(r.region, tuple(k for k in (r.keywords or []) if k is not None)) for r in rows
    ]


def distinct_values(df: DataFrame, column: str) -> list[str]:
    """Sorted distinct non-null values that become column names (e.g. feed names)."""
    rows = df.select(column).where(F.col(column).isNotNull()).distinct().collect()
    return sorted(r[0] for r in rows)
