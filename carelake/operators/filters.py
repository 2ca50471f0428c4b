"""Dashboard filters as plain transforms, usable on a mart or on a report."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.numbering import number_rows

ALL = "ALL"


def multi_select(df: DataFrame, column: str, values: Iterable[str | None] | None = None) -> DataFrame:
    """Keep rows whose ``column`` is one of ``values`` (exact text). ``None``
    selects everything; ``None`` inside ``values`` selects the NULL rows."""
    if values is None:
        return df
    values = list(values)
    non_null = [v for v in values if v is not None]
    cond = F.col(column).isin(non_null) if non_null else F.lit(False)
    if len(non_null) < len(values):
        cond = cond | F.col(column).isNull()
    return df.filter(cond)


def single_select(df: DataFrame, column: str, value: str = ALL) -> DataFrame:
    """Keep rows whose ``column`` equals ``value`` exactly; ``ALL`` keeps all."""
    if value == ALL:
        return df
    return df.filter(F.col(column) == F.lit(value))


def date_range(df: DataFrame, column: str, start: dt.date, end: dt.date) -> DataFrame:
    """Keep rows whose date lies in the closed range; NULL never does."""
    return df.filter(F.col(column).between(F.lit(start), F.lit(end)))


def distinct_values(df: DataFrame, filter_name: str, column: str, *, keep_null: bool = True) -> DataFrame:
    """Distinct values of one column as ``(filter_name, value)`` rows."""
    values = df.select(F.lit(filter_name).alias("filter_name"), F.col(column).alias("value")).distinct()
    return values if keep_null else values.filter(F.col("value").isNotNull())


def number_values(values: DataFrame) -> DataFrame:
    """Add each value's 1-based ``position`` within its filter, in ascending
    code-point order with NULL first. A filter with very many values is
    numbered by several tasks."""
    numbered = number_rows(values, "filter_name", [F.col("value").asc_nulls_first()], "position")
    return numbered.select("filter_name", "value", F.col("position").cast("int").alias("position"))


def filter_values(df: DataFrame, filter_name: str, column: str, *, keep_null: bool = True) -> DataFrame:
    """Selectable values of one column with their positions."""
    return number_values(distinct_values(df, filter_name, column, keep_null=keep_null))


def having_any(df: DataFrame, key: str, facts: DataFrame, column: str, values: Iterable[str] | None = None) -> DataFrame:
    """Keep rows with at least one row of ``facts`` under the same ``key`` whose
    ``column`` is one of ``values``; ``None`` keeps everything.

    The chosen facts are reduced to distinct keys before the semi join, so a
    key with very many facts moves one row per task.
    """
    if values is None:
        return df
    return df.join(multi_select(facts, column, values).select(key).distinct(), key, "left_semi")
