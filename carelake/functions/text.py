"""Text helpers for headers and categorical values."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F



def normalize_header(name: str) -> str:
    """A landed header as a column name: its words (ASCII letters, digits and
    underscores) in lower case, joined by ``_``, without outer underscores. A
    header without any word is named ``col_unknown``.

    >>> normalize_header("payment_mode(UPI/cash)")
    'payment_mode_upi_cash'
    """
    words = re.findall(r"\w+", name.lower(), flags=re.ASCII)
    return "_".join(words).strip("_") or "col_unknown"


def upper_trim(c: Column) -> Column:
    """Upper-case after removing outer spaces (U+0020)."""
    return F.upper(F.trim(c))


def lower_trim(c: Column) -> Column:
    """Lower-case after removing outer spaces (U+0020)."""
    return F.lower(F.trim(c))


def digits_only(c: Column) -> Column:
    """Keep only the ASCII digits of a phone number; NULL stays NULL."""
    return F.regexp_replace(c, r"[^0-9]", "")


def email_domain_only(c: Column) -> Column:
    """``***@`` followed by the part after the last ``@``; NULL stays NULL.
    A value without ``@`` keeps the whole text as its domain part."""
    return F.when(c.isNotNull(), F.concat(F.lit("***@"), F.substring_index(c, "@", -1)))


def keep_last_chars(c: Column, keep: int = 4, mask: str = "X") -> Column:
    """Replace every character but the last ``keep`` with ``mask``; values of
    ``keep`` characters or fewer stay as they are, NULL stays NULL."""
    n = F.char_length(c)
    hidden = F.repeat(F.lit(mask), F.greatest(n - F.lit(keep), F.lit(0)))
    return F.when(n <= keep, c).otherwise(F.concat(hidden, F.substring(c, -keep, keep)))
