"""Numbers for the rows of a group, however large the group is.

A window partitioned by the group would sort all its rows in one task. Here the
table is split into ranges of the whole sort order instead, so a large group
lies in several of them. Rows are numbered within their range, and the number of
the group's rows in earlier ranges is added. Only the first and last group of a
range can lie in others too, so there are at most two such numbers per range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.sources.store import staged


def number_rows(df: DataFrame, group: str, order: Sequence[Column], number: str, previous: dict[str, str] | None = None) -> DataFrame:
    """Add each row's place in its group as the long column ``number``, from 1.

    ``group`` has no NULLs. ``order`` are sort expressions such as
    ``F.col("day").asc_nulls_last()``; rows equal in all of them are numbered in
    any order. ``previous`` maps new columns to columns whose value they take
    from the row before, NULL in a group's first row.
    """
    previous = previous or {}
    before = F.struct(F.lit(True).alias("_is_row"), *[F.col(c).alias(new) for new, c in previous.items()])
    # Spark samples the rows to find even ranges; stored, they aren't computed twice for it.
    sorted_rows = staged(df, "unnumbered").repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    rows = staged(sorted_rows.select("*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_at")), "numbered")
    ends = rows.groupBy("_range").agg(F.array_distinct(F.array(F.min(group), F.max(group))).alias("ends"))
    ends = F.broadcast(ends.select("_range", F.explode("ends").alias(group)))
    chunks = rows.join(ends, ["_range", group]).groupBy("_range", group).agg(F.count(F.lit(1)).alias("_n"), F.max_by(before, "_at").alias("_last"))
    ranges = Window.partitionBy(group).orderBy("_range")
    earlier = chunks.select(
        "_range", group,
        F.sum("_n").over(ranges.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"),
        F.lag("_last").over(ranges).alias("_row_before"),
    )
    within = Window.partitionBy("_range", group).orderBy("_at")
    numbered = rows.select("*", F.row_number().over(within).alias("_place"), F.lag(before).over(within).alias("_lag"))
    row_before = F.coalesce("_lag", "_row_before")
    return numbered.join(F.broadcast(earlier), ["_range", group], "left").select(
        *df.columns,
        (F.col("_place") + F.coalesce("_earlier", F.lit(0))).cast("long").alias(number),
        *[row_before[new].alias(new) for new in previous],
    )
