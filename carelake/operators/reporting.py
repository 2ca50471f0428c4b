"""Reporting operators: banding, share of total, top-k and rounding helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def band(value: Column, bands: Sequence[tuple[Column, str]], otherwise: str) -> Column:
    """Label a value by the first matching condition; ``otherwise`` takes the
    rest, NULL values included."""
    expr = None
    for cond, label in bands:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(otherwise) if expr is None else expr.otherwise(F.lit(otherwise))


def with_share_of_total(df: DataFrame, part: str, out: str) -> DataFrame:
    """Add ``out`` = the sum of ``part`` over the whole frame (as a window over
    no partition). Meant for already-grouped inputs with one row per category,
    whose size is bounded by the category count, never by the data."""
    return df.withColumn(out, F.sum(F.col(part)).over(Window.partitionBy()))


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows by ``order`` (a total order: callers append the
    row's grain columns as tie-breakers). Planned as a per-partition top-k
    followed by one merge of k rows per partition."""
    return df.orderBy(*order).limit(k)
