"""Bronze layer: the current state of each feed, one trimmed row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.context import RunContext
from carelake.feeds import Feed
from carelake.operators.cleanse import stamp_layer, trim_strings
from carelake.operators.dedup import ORDER_COLUMNS, latest_per_key
from carelake.sources.partitions import PartitionedTable


def bronze_rows(raw_rows: DataFrame, feed: Feed, ctx: RunContext) -> DataFrame:
    """Raw rows trimmed and stamped, several per key."""
    return stamp_layer(
        trim_strings(raw_rows),
        {
            "bronze_load_timestamp": ctx.run_ts_col,
            "bronze_table_name": F.lit(feed.bronze_table),
        },
    )


def bronze_batch(raw_rows: DataFrame, feed: Feed, ctx: RunContext) -> DataFrame:
    """The latest row per trimmed key (latest ``ingestion_timestamp``, ties to
    the greatest ``record_hash``)."""
    return latest_per_key(bronze_rows(raw_rows, feed, ctx), feed.keys, ORDER_COLUMNS)


def merge_into_bronze(table: PartitionedTable, raw_rows: DataFrame, feed: Feed, ctx: RunContext, parts: Sequence[str] = ()) -> None:
    """Bring a stored bronze table up to date with raw rows.

    A matched key keeps the later of its stored row and the new ones, so the
    result equals bronze built from all rows whatever order they arrive in,
    and merging the same rows again changes no business column. Columns that
    the table lacks are added.
    """

    def latest(current: DataFrame | None, rows: DataFrame) -> DataFrame:
        found = rows if current is None else current.unionByName(rows, allowMissingColumns=True)
        # As bytes, hashes take half the room in the shuffle and sort as their text does.
        short = found.withColumn("record_hash", F.unhex("record_hash"))
        return latest_per_key(short, feed.keys, ORDER_COLUMNS).withColumn("record_hash", F.lower(F.hex("record_hash")))

    table.update(bronze_rows(raw_rows, feed, ctx), latest, parts)


def merge_counts(current: DataFrame | None, rows: DataFrame, feed: Feed) -> DataFrame:
    """What merging ``rows`` (trimmed, several per key) into ``current`` changes,
    as one row: rows of the batch, and how many of its keys are inserted,
    changed or left as they are."""
    order = F.struct(*ORDER_COLUMNS)
    both = rows.select(*feed.keys, order.alias("order"), F.lit(1).alias("delivered"))
    if current is not None:
        both = both.unionByName(current.select(*feed.keys, order.alias("order"), F.lit(0).alias("delivered")))
    per_key = both.groupBy(*feed.keys).agg(
        F.sum("delivered").alias("delivered"), F.max("order").alias("after"), F.max(F.when(F.col("delivered") == 0, F.col("order"))).alias("before")
    ).where("delivered > 0")
    same = F.col("after.record_hash") == F.col("before.record_hash")
    return per_key.agg(
        F.coalesce(F.sum("delivered"), F.lit(0)).alias("batch_rows"), F.count_if(F.col("before").isNull()).alias("inserted_keys"),
        F.count_if(~same).alias("changed_keys"), F.count_if(same).alias("unchanged_keys"),
    )
