"""Jobs that write tables: the stored daily run and its stages, and the
post-run validation. Each takes a session and the folder of landed feed
tables, runs in a fresh warehouse under the session's shared checkpoint
folder (``spark.checkpoint.dir``), and returns its report as a DataFrame.

A stage job runs the stages before it first, since a fresh warehouse has no
earlier layer to read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake import feeds
from carelake.context import DEFAULT_CONTEXT, RunContext
from carelake.functions import utc_date
from carelake.operators.quality import load_rules
from carelake.plans import audits, gold
from carelake.plans.bronze import bronze_rows, merge_counts, merge_into_bronze
from carelake.plans.layers import Layers
from carelake.plans.raw import feed_to_raw
from carelake.plans.warehouse import DailyRun, concurrently, counts_frame, validate
from carelake.sources.csv_feeds import read_csv_feed
from carelake.sources.feed_tables import delivered_between, read_feed, read_rules
from carelake.sources.store import TableStore, new_warehouse_root, staged


def new_run(spark: SparkSession, data_dir: str, ctx: RunContext = DEFAULT_CONTEXT) -> DailyRun:
    """A daily run over the landed tables of ``data_dir`` into a new warehouse."""
    store = TableStore(spark, new_warehouse_root(spark, "warehouse"))
    landed = {f.name: read_feed(spark, data_dir, f) for f in feeds.FEEDS}
    return DailyRun(store, landed, read_rules(spark, data_dir), ctx)


def morning(day: dt.date, hour: int = 6) -> RunContext:
    """The run of a day, stamped ``hour`` o'clock UTC."""
    return RunContext(day, dt.datetime(day.year, day.month, day.day, hour, tzinfo=dt.timezone.utc))


def successive_runs(
    store: TableStore, data_dir: str, contexts: Iterable[RunContext], taking_part: Sequence[feeds.Feed] = feeds.FEEDS
) -> Iterator[DailyRun]:
    """Runs into one warehouse, each over the rows delivered since the run before it."""
    since = None
    for ctx in contexts:
        landed = {f.name: delivered_between(read_feed(store.spark, data_dir, f), since, ctx.run_ts) for f in taking_part}
        yield DailyRun(store, landed, read_rules(store.spark, data_dir), ctx)
        since = ctx.run_ts


def ingest_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run(spark, data_dir)
    return counts_frame(spark, run.ingest(), "raw_table string, source_feed string, rows_appended long")


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run(spark, data_dir)
    run.ingest()
    return counts_frame(spark, run.bronze(), "bronze_table string, row_count long")


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run(spark, data_dir)
    run.ingest()
    run.bronze()
    return counts_frame(spark, run.silver(), "silver_table string, row_count long, rejected_rows long")


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run(spark, data_dir)
    run.ingest()
    run.bronze()
    run.silver()
    return counts_frame(spark, run.gold(), "gold_table string, row_count long")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run(spark, data_dir)
    run.ingest()
    run.bronze()
    run.silver()
    run.gold()
    return counts_frame(spark, run.refresh(), "table_name string, row_count long")


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return new_run(spark, data_dir).run()


def run_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run(spark, data_dir)
    run.run()
    return validate(run.store)


#: Days of the runs that the audits over several runs look back on.
AUDITED_DAYS = (dt.date(2025, 1, 7), dt.date(2025, 7, 7), dt.date(2026, 1, 7))

MART_STATES = "mart_states"


def audit_stored_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored marts after each of three runs, of which the last stops
    after the patient master and so leaves the other marts stale."""
    store = TableStore(spark, new_warehouse_root(spark, "warehouse"))
    for run in successive_runs(store, data_dir, map(morning, AUDITED_DAYS)):
        run.ingest()
        run.bronze()
        run.silver()
        run.gold(feeds.GOLD_MARTS if run.ctx.as_of < AUDITED_DAYS[-1] else ("patient_master",))
        store.append(audits.mart_state(run.stored.gold_marts(), run.ctx), MART_STATES)
    return audits.audit_stored_marts(store.read_appended(MART_STATES))


def audit_rejection_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejections per rule and run, in a log to which three runs and a repeat of the last one append."""
    store = TableStore(spark, new_warehouse_root(spark, "warehouse"))
    rules = read_rules(spark, data_dir)
    ruled = {r.table_name for r in load_rules(rules)}
    taking_part = [f for f in feeds.FEEDS if f.silver_table in ruled]
    for run in successive_runs(store, data_dir, map(morning, AUDITED_DAYS), taking_part):
        run.ingest()
        run.bronze()
        run.silver()
        last = run
    DailyRun(store, last.landed, rules, morning(AUDITED_DAYS[-1], hour=12)).silver()
    return audits.audit_rejection_history(store.read_appended(feeds.REJECTION_LOG))


def gold_rollback(spark: SparkSession, data_dir: str, versions_kept: int = 3) -> DataFrame:
    """Take back the last of three runs: its marts return to their version before
    it. Then retire all but the newest versions, and list what is left."""
    store = TableStore(spark, new_warehouse_root(spark, "warehouse"))
    for run in successive_runs(store, data_dir, map(morning, AUDITED_DAYS)):
        run.ingest()
        run.bronze()
        run.silver()
        run.gold()
    for mart in feeds.GOLD_MARTS:
        before_last = sorted(store.versions(mart))[-2]
        store.restore(mart, before_last)
        store.keep_newest(mart, versions_kept)
    return audits.mart_versions(store, feeds.GOLD_MARTS)


#: From this date on, ``bronze_daily_merges`` merges each day's deliveries by themselves.
MERGED_FROM = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def bronze_daily_merges(spark: SparkSession, data_dir: str, start: dt.datetime = MERGED_FROM) -> DataFrame:
    """Load bronze from all earlier deliveries, merge each later day's into it, and record what every merge changed."""
    store = TableStore(spark, new_warehouse_root(spark, "warehouse"))

    def one(feed: feeds.Feed) -> list[tuple]:
        table, landed = store.partitioned(feed.bronze_table, feed.keys), read_feed(spark, data_dir, feed)
        merge_into_bronze(table, feed_to_raw(delivered_between(landed, None, start), feed=feed), feed, DEFAULT_CONTEXT)
        later = delivered_between(landed, start, None)
        days = [r[0] for r in later.select(utc_date(F.col("delivered_at"))).distinct().collect()]
        found = []
        for day in sorted(days):
            midnight = morning(day, hour=0).run_ts
            raw = feed_to_raw(delivered_between(later, midnight, midnight + dt.timedelta(days=1)), feed=feed)
            rows = bronze_rows(raw, feed, DEFAULT_CONTEXT)
            counts = merge_counts(table.beside(rows), rows, feed).first()
            merge_into_bronze(table, raw, feed, DEFAULT_CONTEXT, [day.isoformat()])
            found.append((feed.bronze_table, day, *counts, table.read().count()))
        return found

    columns = "batch_rows long, inserted_keys long, changed_keys long, unchanged_keys long, row_count long"
    merges = [row for rows in concurrently(one, feeds.FEEDS) for row in rows]
    return counts_frame(spark, merges, f"bronze_table string, delivery_date date, {columns}")


def master_changes(
    spark: SparkSession, data_dir: str, days: Sequence[dt.date] = (dt.date(2026, 1, 6), dt.date(2026, 1, 7))
) -> DataFrame:
    """Bring the stored patient master up to date with the last of two days, and list the patients that changed."""
    store = TableStore(spark, new_warehouse_root(spark, "warehouse"))
    first, second = (Layers(spark, data_dir, morning(day), as_known=True) for day in days)
    store.replace(first.gold_marts()["patient_master"], "patient_master")
    return update_master(store, second.gold_marts()["patient_master"])


def update_master(store: TableStore, master: DataFrame) -> DataFrame:
    """Replace the rows of changed patients in the stored master, and return the changes."""
    compared = staged(gold.compare_masters(store.read("patient_master"), master), "compared-master")
    store.replace(gold.updated_master(compared), "patient_master")
    return gold.master_changes(compared)


def daily_run_csv(spark: SparkSession, landing: Mapping[str, str], rules: DataFrame, ctx: RunContext = DEFAULT_CONTEXT) -> DailyRun:
    """The whole daily run over landed CSV files, of which later ones may have other columns.

    ``landing`` has each feed's folder by feed name. Returns the run, whose
    ``store`` holds the tables.
    """
    landed = {f.name: read_csv_feed(spark, landing[f.name], f.columns) for f in feeds.FEEDS}
    run = DailyRun(TableStore(spark, new_warehouse_root(spark, "warehouse")), landed, rules, ctx)
    run.run()
    return run
