"""Date parsing and time-zone-independent date arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted business date layouts, tried in this order: month first, then ISO.
MDY_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_MICROS_PER_DAY = 86_400_000_000


def parse_date(c: Column) -> Column:
    """Read a feed date: ``M/d/yyyy`` (one- or two-digit month and day), else
    ``yyyy-MM-dd``, else NULL. Impossible dates such as ``2/30/2025`` or
    ``13/4/2024`` are NULL; other layouts are NULL.

    The shape check keeps the result independent of the parser's leniency, and
    ``try_to_date`` turns impossible calendar dates into NULL under ANSI mode.
    """
    return (
        F.when(c.rlike(MDY_SHAPE), F.try_to_date(c, "M/d/yyyy"))
        .when(c.rlike(ISO_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))
    )


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_date_text(ts: Column) -> Column:
    """``utc_date`` as ``yyyy-MM-dd`` text."""
    return utc_date(ts).cast("string")


def month_start_ts(d: Column) -> Column:
    """Midnight UTC of the first day of a date's month, as a timestamp."""
    return F.timestamp_seconds(F.unix_date(F.trunc(d, "month")).cast("long") * F.lit(86_400))
