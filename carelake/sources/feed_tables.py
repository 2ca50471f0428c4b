"""Landed feeds stored as tables (one Parquet dataset per feed).

Each row is one landed CSV line: every business column as text under the
feed's own header, plus ``delivery_file`` and ``delivered_at``.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.feeds import DELIVERED_AT, DQ_RULES_TABLE, Feed


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return read_table(spark, data_dir, feed.source)


def read_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DQ_RULES_TABLE)


def delivered_between(rows: DataFrame, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    """Landed rows that arrived from ``start`` on and before ``end``; None sets no bound."""
    def instant(moment: dt.datetime):
        return F.timestamp_micros(F.lit(int(moment.timestamp()) * 1_000_000 + moment.microsecond))
    if start is not None:
        rows = rows.where(F.col(DELIVERED_AT) >= instant(start))
    if end is not None:
        rows = rows.where(F.col(DELIVERED_AT) < instant(end))
    return rows
