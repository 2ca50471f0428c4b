"""Keep one row per key: the latest by an ordering.

The rows of a key are numbered in order and the first one stays. Spark keeps
only the first row per key of every input partition before the shuffle
(``WindowGroupLimit``), so a key with a large share of the rows, such as the
NULL key of a dirty feed, never lands whole in one task. Columns that a query
doesn't use are pruned before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER_COLUMNS = ("ingestion_timestamp", "record_hash")
#: Rows with one record hash have equal values; they can differ only in these.
TIE_BREAKS = ("source_file_name", "bronze_load_timestamp")


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ORDER_COLUMNS,
) -> DataFrame:
    """One row per distinct ``keys`` (NULLs form one group): the row with the
    greatest ``order`` tuple, and of ties the one with the greatest
    ``TIE_BREAKS`` that the table has."""
    ties = [c for c in TIE_BREAKS if c in df.columns and c not in order]
    ranked = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in (*order, *ties)])
    return df.withColumn("_place", F.row_number().over(ranked)).where(F.col("_place") == 1).drop("_place")
