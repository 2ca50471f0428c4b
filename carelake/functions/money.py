"""Exact money arithmetic and half-up rounding.

Double sums depend on the order in which partitions are combined, so a sum of
money can differ in its last bits from run to run and flip a half-up rounding.
Sums here run in ``DECIMAL(38, 6)``: exact and independent of partitioning.
Single amounts of 10^15 rupees or more, which only a faulty feed holds, are added
as doubles, so they neither stop a report nor vanish from it. Results are doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(38, 6)
#: Amounts below this are summed exactly.
LARGE = 1e15


def to_dec(c: Column) -> Column:
    """A double (or integer) as an exact decimal with 6 places; NULL if too large for one."""
    return c.try_cast(MONEY)


def exact_sum(c: Column) -> Column:
    """Sum of a double column computed exactly; NULL when all inputs are NULL."""
    large = F.abs(c) >= LARGE
    exact = F.sum(F.when(~large, to_dec(c))).cast("double")
    rest = F.sum(F.when(large, c.cast("double")))
    return F.when(rest.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + rest)


def exact_avg(c: Column) -> Column:
    """Mean of the non-NULL values of a double column: their exact sum by their number."""
    return F.try_divide(exact_sum(c), F.count(c).cast("double"))


def round_half_up(c: Column, scale: int) -> Column:
    """Round half up (away from zero) to ``scale`` places and return a double.

    A double input is first read as its shortest decimal text, so ``1.005``
    rounds to ``1.01`` as a reader of the number expects. A value too large
    for a decimal has no places to round and stays.
    """
    return F.coalesce(F.round(c.try_cast(DecimalType(38, 12)), scale).cast("double"), c.cast("double"))


def pct(numerator: Column, denominator: Column) -> Column:
    """``numerator * 100 / denominator`` in double precision; NULL when the
    denominator is 0 or either side is NULL.

    The inputs are exact sums or counts, so the quotient is within one unit in
    the last place of the true value, and ``round_half_up`` on its shortest
    text gives the decimal answer.
    """
    return F.try_divide(numerator.cast("double") * F.lit(100.0), denominator.cast("double"))


def share_pct(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` for money amounts with at most two decimals;
    NULL when ``whole`` is 0 or either side is NULL.

    Both sides are scaled to whole numbers first (``part`` in hundredths of a
    cent, ``whole`` in cents), so the quotient is one correctly rounded
    division of exact integers and ``round_half_up`` sees exact half-way
    values as such.
    """
    scaled = F.coalesce((to_dec(part) * F.lit(10000)).cast("double"), part.cast("double") * 10000.0)
    return F.try_divide(scaled, F.coalesce((to_dec(whole) * F.lit(100)).cast("double"), whole.cast("double") * 100.0))
