"""Incremental ingest with Structured Streaming.

Each feed's landing folder receives one file per delivery. A file stream
reads new files only; each micro-batch

1. appends its lines to the feed's raw table as the part ``batch=<id>``
   (a replayed batch rewrites the same part instead of adding a copy), and
2. upserts the part's rows into the bronze table, keeping per key the row
   with the later ``(ingestion_timestamp, record_hash)``, so replaying a
   batch or merging batches out of order gives the same bronze table.

Progress lives in the stream's checkpoint folder, so a restart resumes after
the last committed batch and a run with no new files changes nothing. With
``trigger(availableNow=True)`` a run processes what has landed and stops,
which suits a scheduled job; a continuous trigger works the same way.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from carelake import feeds
from carelake.context import DEFAULT_CONTEXT, RunContext
from carelake.feeds import Feed
from carelake.plans import bronze as bronze_plan
from carelake.plans.raw import feed_to_raw
from carelake.plans.warehouse import counts_frame
from carelake.sources.csv_feeds import read_csv_feed
from carelake.sources.store import TableStore


#: Columns of Spark's binary file source; only the path is read.
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def _merge_batch(store: TableStore, feed: Feed, ctx: RunContext, of_files: bool):
    def merge(batch: DataFrame, batch_id: int) -> None:
        if of_files:  # one row per new CSV file, whose number ``max_files_per_batch`` bounds
            batch = read_csv_feed(store.spark, [r.path for r in batch.select("path").collect()], feed.columns)
        part = f"batch={batch_id:012d}"
        store.write_part(feed_to_raw(batch, feed=feed), feed.raw_table, part)
        # The merge reads the part back from storage: the source is not read
        # twice, and bronze depends only on committed files.
        appended = store.spark.read.parquet(posixpath.join(store.path(feed.raw_table), part))
        bronze_plan.merge_into_bronze(store.partitioned(feed.bronze_table, feed.keys), appended, feed, ctx)
    return merge


def start_stream(
    spark: SparkSession,
    feed: Feed,
    landing_dir: str,
    schema: StructType,
    store: TableStore,
    checkpoint_dir: str,
    ctx: RunContext = DEFAULT_CONTEXT,
    max_files_per_batch: int | None = None,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Start processing every delivery file of one feed that has landed and
    not yet been processed; the query stops by itself when done.

    ``file_format`` ``parquet`` reads landed rows that carry their delivery
    columns (``schema`` includes them). ``csv`` reads CSV files with a header
    by ``read_csv_feed``, so later files may have other columns; the stream
    itself then only tracks which files are new, and ``schema`` isn't used.
    """
    reader = spark.readStream
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    if file_format == "csv":
        landed = reader.format("binaryFile").schema(FILE_SCHEMA).load(landing_dir).select("path")
    elif file_format == "parquet":
        landed = reader.schema(schema).parquet(landing_dir)
    else:
        raise ValueError(f"unsupported landing format {file_format!r}")
    return (
        landed.writeStream.foreachBatch(_merge_batch(store, feed, ctx, file_format == "csv"))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .queryName(f"ingest_{feed.name}")
        .start()
    )


def incremental_ingest(
    spark: SparkSession,
    landing: Mapping[str, str],
    schemas: Mapping[str, StructType],
    store: TableStore,
    checkpoint_root: str,
    ctx: RunContext = DEFAULT_CONTEXT,
    max_files_per_batch: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Ingest all seven feeds from their landing folders (``landing`` and
    ``schemas`` by feed name) and report each bronze table's row count."""
    # The seven streams run side by side; each stops when its landed files
    # are processed.
    with listing_tasks(spark, spark.sparkContext.defaultParallelism):
        _run_streams(spark, landing, schemas, store, checkpoint_root, ctx, max_files_per_batch, file_format)
    rows = []
    for feed in feeds.FEEDS:
        # A feed with no delivery landed yet has no bronze table: 0 rows.
        exists = store.exists(feed.bronze_table)
        rows.append((feed.bronze_table, store.read(feed.bronze_table).count() if exists else 0))
    return counts_frame(spark, rows, "bronze_table string, row_count long")


def _run_streams(spark, landing, schemas, store, checkpoint_root, ctx, max_files_per_batch, file_format) -> None:
    running = [
        start_stream(spark, feed, landing[feed.name], schemas[feed.name], store,
                     posixpath.join(checkpoint_root, feed.name), ctx, max_files_per_batch, file_format)
        for feed in feeds.FEEDS
    ]
    for query in running:
        query.awaitTermination()


@contextmanager
def listing_tasks(spark: SparkSession, tasks: int) -> Iterator[None]:
    """List landing folders in at most ``tasks`` tasks. By default Spark starts
    one for every folder, and a landing area has one folder per delivery."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, tasks)
    try:
        yield
    finally:
        spark.conf.set(setting, before)
