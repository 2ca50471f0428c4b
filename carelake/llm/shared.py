"""Helpers that several operators share: packed rows and staged tables."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.sources.store import shared_work_dir

ROW = "row"


def packed(df: DataFrame, **keys: Column) -> DataFrame:
    """``df`` with each row as one struct named ``row``, beside named keys.

    Operators work on the keys and unpack the rows at the end, so no column
    of the caller can clash with a column of theirs.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias(ROW)
    return df.select(whole, *[column.alias(name) for name, column in keys.items()])


def unpacked(df: DataFrame, columns: list[str], **replaced: Column) -> DataFrame:
    """The columns of rows from ``packed``, some of them replaced."""
    return df.select(*[replaced.get(c, F.col(ROW).getField(c)).alias(c) for c in columns])


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    This cuts the lineage: a lost executor repeats only work after the last
    staged table.
    """
    spark = df.sparkSession
    path = posixpath.join(shared_work_dir(spark), f"{name}-{uuid.uuid4().hex}")
    with _shuffles_removed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove the shuffle files of each write when it ends. Else they stay until the session's memory is next cleaned up."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, True)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ascii_lower(text: Column) -> Column:
    """``text`` with A to Z in lower case; other letters stay."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
