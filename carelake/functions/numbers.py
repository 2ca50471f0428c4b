"""Strict number parsing for text feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number is an optional sign, digits, an optional fraction and an optional
# exponent. Thousands separators, currency, NaN and words are not numbers.
NUMBER_SHAPE = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def parse_number(c: Column) -> Column:
    """Read trimmed text as a double, or NULL when it is not a plain number or exceeds the range of doubles."""
    t = F.trim(c)
    value = F.when(t.rlike(NUMBER_SHAPE), t.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def whole_number(c: Column) -> Column:
    """The whole-number part of a text number as an int (``35.7`` gives 35,
    ``-1.5`` gives -1); NULL when not a number or out of int range."""
    return parse_number(c).try_cast("int")
