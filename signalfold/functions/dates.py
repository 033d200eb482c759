"""Date expressions for the landed text formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 'd MMM yyyy' part of an RFC 2822 date, after an optional weekday.
RFC2822_DAY = r"^\s*(?:[A-Za-z]{3},\s*)?(\d{1,2}\s+[A-Za-z]{3}\s+\d{4})\s"


def feed_entry_date(published: Column, fetched_at: Column) -> Column:
    """Calendar day of a feed entry.

    RFC 2822 text gives its date as written in its own offset (so
    'Sat, 30 May 2026 23:30:00 -0500' is 30 May although it is the 31st in
    UTC); ISO-8601 text gives its UTC day; empty or unparseable text falls
    back to the day of ``fetched_at``.
    """
    written = F.regexp_extract(published, RFC2822_DAY, 1)
    rfc_day = F.try_to_date(F.regexp_replace(written, r"\s+", " "), "d MMM yyyy")
    iso_day = F.to_date(F.try_to_timestamp(published))
    return F.coalesce(rfc_day, iso_day, F.to_date(fetched_at))


def compact_day(text: Column) -> Column:
    """Day from the first eight characters read as yyyyMMdd (bad ones null)."""
    return F.try_to_date(F.substring(text, 1, 8), "yyyyMMdd")


def iso_day(text: Column) -> Column:
    """Day from yyyy-MM-dd text; anything else is null."""
    return F.when(
        text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd")
    )


def weekday_monday0(date: Column) -> Column:
    """Day of week with Monday = 0."""
    return F.weekday(date)
