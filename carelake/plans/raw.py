"""Raw layer: a landed feed as append-only history with lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.feeds import DELIVERED_AT, DELIVERY_COLUMNS, DELIVERY_FILE, Feed
from carelake.operators.lineage import add_lineage, normalize_headers


def source_columns(feed_rows: DataFrame) -> list[str]:
    """Business columns of a landed feed, in header order."""
    return [c for c in feed_rows.columns if c not in DELIVERY_COLUMNS]


def feed_to_raw(
    feed_rows: DataFrame,
    ingestion_ts: Column | None = None,
    source_file: Column | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """One raw row per landed line: normalized headers, the exact source text,
    and lineage. By default the ingestion instant is the delivery's arrival
    time and the source file is the delivered file's name; nothing is dropped
    or deduplicated.

    Given the ``feed``, the record hash covers the feed's own columns, so a
    column that newer files add doesn't make re-sent rows look changed."""
    df = normalize_headers(feed_rows, keep=DELIVERY_COLUMNS)
    return add_lineage(
        df,
        source_columns(df),
        F.col(DELIVERED_AT) if ingestion_ts is None else ingestion_ts,
        F.col(DELIVERY_FILE) if source_file is None else source_file,
        None if feed is None else [c for c in feed.columns if c in df.columns],
    )
