"""The stored daily run: ingest, bronze, silver, gold and dashboard refresh,
writing each layer's tables to a ``TableStore``.

Each stage reads only tables that an earlier stage wrote, so the lineage is
cut at every layer: a lost executor recomputes at most one stage's tasks, and
a stopped run restarts at the failed stage. Row counts come from
``DataFrame.observe`` on the write itself, so no table is scanned a second
time to be counted.

Rerunning a stage gives the same bronze, silver and gold tables:

* raw appends are written as one part per run (``run=<id>``); rerunning a
  run id replaces its part, and a new run id adds a repeated copy, which raw
  is allowed to hold;
* bronze merges the run's part, keeping the later row per key, which is
  idempotent;
* silver and gold are rebuilt whole as new table versions.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carelake import feeds
from carelake.context import DEFAULT_CONTEXT, RunContext
from carelake.feeds import Feed
from carelake.operators.quality import load_rules, rules_for
from carelake.plans import bronze as bronze_plan
from carelake.plans import silver as silver_plan
from carelake.plans.raw import feed_to_raw
from carelake.sources.store import TableStore

# Rejection-log size above which the post-run validation warns.
REJECTION_WARN_ROWS = 1000

SILVER_LAYER, BRONZE_LAYER, GOLD_LAYER = "silver", "bronze", "gold"

# Raw parts written by daily runs.
RUN_PREFIX = "run="


def write_counted(df: DataFrame, write: Callable[[DataFrame], object]) -> int:
    """Run ``write`` on ``df`` and return how many rows it wrote, measured
    while writing."""
    obs = Observation()
    write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get["rows"])


def concurrently(fn: Callable, items: Iterable) -> list:
    """``[fn(x) for x in items]`` with each call submitted as its own Spark
    job from a driver thread, so independent tables of one stage share the
    cluster instead of queueing. Results keep the items' order; the first
    failure is raised after all calls finish, so a stage either succeeds
    whole or stops the run."""
    items = list(items)
    if len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        futures = [pool.submit(fn, x) for x in items]
    return [f.result() for f in futures]


def counts_frame(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A small report frame (one row per table) from driver-side counts;
    ``schema`` is a DDL string such as ``"table_name string, row_count long"``."""
    return spark.createDataFrame(list(rows), schema)


class DailyRun:
    """One as-of date's run over one warehouse.

    ``landed`` maps each feed to its landed rows (every business column as
    text plus ``delivery_file`` and ``delivered_at``), as read from CSV files
    (``carelake.sources.csv_feeds``) or landed tables. Feeds that it lacks take
    no part in the ingest, bronze and silver stages. ``rules`` is the
    declarative rule table.
    """

    def __init__(
        self,
        store: TableStore,
        landed: Mapping[str, DataFrame],
        rules: DataFrame,
        ctx: RunContext = DEFAULT_CONTEXT,
        run_id: str | None = None,
    ):
        self.store = store
        self.spark = store.spark
        self.landed = landed
        self.feeds = [f for f in feeds.FEEDS if f.name in landed]
        self.rules_table = rules
        self.ctx = ctx
        self.run_id = run_id or uuid.uuid4().hex[:12]
        self.stored = StoredLayers(store, ctx)

    @property
    def _part(self) -> str:
        return f"{RUN_PREFIX}{self.run_id}"

    # ingest ---------------------------------------------------------------
    def ingest(self) -> list[tuple[str, str, int]]:
        """Append every landed line of each feed to its raw table."""
        def one(feed: Feed) -> tuple[str, str, int]:
            raw = feed_to_raw(self.landed[feed.name], feed=feed)
            n = write_counted(raw, lambda df: self.store.write_part(df, feed.raw_table, self._part))
            return feed.raw_table, feed.source, n
        return concurrently(one, self.feeds)

    # bronze ---------------------------------------------------------------
    def bronze(self) -> list[tuple[str, int]]:
        """Upsert into each bronze table every raw part that it does not hold
        yet: this run's part, and the part of any earlier run that stopped
        before its bronze stage committed.

        A bronze table records which parts were merged into it, by their
        content, so a part that was written again is merged again. Merging a
        row twice changes nothing. Only the partitions that hold keys of the
        new rows are rewritten.
        """
        def one(feed: Feed) -> tuple[str, int]:
            table = self.store.partitioned(feed.bronze_table, feed.keys)
            parts = self.store.parts(feed.raw_table, RUN_PREFIX)
            merged = table.merged_parts()
            pending = {p: content for p, content in parts.items() if content not in merged}
            if pending:
                rows = self.store.read_parts(feed.raw_table, list(pending))
                bronze_plan.merge_into_bronze(table, rows, feed, self.ctx, list(pending.values()))
            return feed.bronze_table, table.read().count() if table.exists() else 0
        return concurrently(one, self.feeds)

    # silver ---------------------------------------------------------------
    def silver(self) -> list[tuple[str, int, int]]:
        """Rebuild each silver table from bronze and append its rejections."""
        rules = load_rules(self.rules_table)

        def one(feed: Feed) -> tuple[str, int, int]:
            standardized = silver_plan.standardize(self.store.read(feed.bronze_table), feed, self.ctx)
            clean = silver_plan.with_silver_stamp(
                silver_plan.build_silver(standardized, feed, rules, self.ctx), self.ctx
            )
            n = write_counted(clean, lambda df: self.store.replace(df, feed.silver_table))
            if not rules_for(rules, feed.silver_table):
                # No rules: nothing can be rejected, so no log job runs.
                return feed.silver_table, n, 0
            log = silver_plan.rejections(standardized, feed, rules, self.ctx)
            # Each run and table appends its own part of the log, so tables
            # write side by side and a replayed stage rewrites its part.
            part = f"{self._part}/table={feed.silver_table}"
            rejected = write_counted(log, lambda df: self.store.write_part(df, feeds.REJECTION_LOG, part))
            return feed.silver_table, n, rejected
        return concurrently(one, self.feeds)

    def silver_table(self, feed: Feed) -> DataFrame:
        return self.stored.silver(feed)

    # gold -----------------------------------------------------------------
    def gold(self, names: Sequence[str] = feeds.GOLD_MARTS) -> list[tuple[str, int]]:
        """Rebuild the six marts, or only those named; the risk mart is scored from the master as written."""
        s = self.silver_table
        stamp = {"gold_load_timestamp": self.ctx.run_ts_col}
        marts: list[tuple[str, Callable[[], DataFrame]]] = [
            ("patient_master", lambda: gold.patient_master(
                s(feeds.PATIENT), s(feeds.APPOINTMENT), s(feeds.DIAGNOSIS),
                s(feeds.MEDICATION), s(feeds.LAB), s(feeds.BILLING))),
            ("patient_clinical_summary", lambda: gold.clinical_summary(
                s(feeds.DIAGNOSIS), s(feeds.LAB), s(feeds.MEDICATION))),
            ("patient_financial_summary", lambda: gold.financial_summary(s(feeds.BILLING), s(feeds.PATIENT))),
            ("doctor_performance_summary", lambda: gold.doctor_performance(
                s(feeds.APPOINTMENT), s(feeds.DIAGNOSIS))),
            ("medication_adherence_summary", lambda: gold.medication_adherence(s(feeds.MEDICATION))),
        ]

        def one(mart: tuple[str, Callable[[], DataFrame]]) -> tuple[str, int]:
            name, build = mart
            return name, write_counted(build().withColumns(stamp), lambda df: self.store.replace(df, name))
        out = concurrently(one, [m for m in marts if m[0] in names])
        # The risk mart is scored from the master as written in this run.
        if "patient_risk_summary" in names:
            out.append(one(("patient_risk_summary", lambda: gold.risk_summary(self.mart("patient_master")))))
        return out

    def mart(self, name: str) -> DataFrame:
        return self.stored.mart(name)

    # dashboard refresh ------------------------------------------------------
    def refresh(self) -> list[tuple[str, int]]:
        tables = [
            ("kpi_summary", gold.kpi_summary(self.mart("patient_master"), self.ctx)),
            ("risk_distribution", gold.risk_distribution(self.mart("patient_risk_summary"), self.ctx)),
        ]
        return concurrently(lambda t: (t[0], write_counted(t[1], lambda d: self.store.replace(d, t[0]))), tables)

    # the whole run ------------------------------------------------------------
    def run(self) -> DataFrame:
        """All stages in order; a stage that raises stops the run before the
        next one starts. Returns row counts per bronze, silver and gold table."""
        self.ingest()
        rows = [(BRONZE_LAYER, t, n) for t, n in self.bronze()]
        rows += [(SILVER_LAYER, t, n) for t, n, _ in self.silver()]
        rows += [(GOLD_LAYER, t, n) for t, n in self.gold()]
        rows += [(GOLD_LAYER, t, n) for t, n in self.refresh()]
        return counts_frame(self.spark, rows, "layer string, table_name string, row_count long")


class StoredLayers:
    """The silver tables and marts a ``DailyRun`` wrote, under the attribute
    names of ``carelake.plans.layers.Layers``, so every view, KPI, report and
    audit function runs over written tables: scans prune columns and skip the
    bronze and silver work already done."""

    def __init__(self, store: TableStore, ctx: RunContext = DEFAULT_CONTEXT):
        self.store = store
        self.spark = store.spark
        self.ctx = ctx

    def silver(self, feed: Feed) -> DataFrame:
        return self.store.read(feed.silver_table).drop("silver_load_timestamp")

    def mart(self, name: str) -> DataFrame:
        """A mart as written, without its load stamp."""
        return self.store.read(name).drop("gold_load_timestamp")

    @property
    def patient_master(self) -> DataFrame:
        return self.mart("patient_master")

    @property
    def clinical_summary(self) -> DataFrame:
        return self.mart("patient_clinical_summary")

    @property
    def financial_summary(self) -> DataFrame:
        return self.mart("patient_financial_summary")

    @property
    def doctor_performance(self) -> DataFrame:
        return self.mart("doctor_performance_summary")

    @property
    def medication_adherence(self) -> DataFrame:
        return self.mart("medication_adherence_summary")

    @property
    def risk_summary(self) -> DataFrame:
        return self.mart("patient_risk_summary")

    @property
    def kpi_summary(self) -> DataFrame:
        return self.store.read("kpi_summary")

    @property
    def risk_distribution(self) -> DataFrame:
        return self.store.read("risk_distribution")

    @property
    def rejection_log(self) -> DataFrame:
        return self.store.read_appended(feeds.REJECTION_LOG)

    def gold_marts(self) -> dict[str, DataFrame]:
        return {name: self.store.read(name) for name in feeds.GOLD_MARTS}


VALIDATED_TABLES = (
    [(BRONZE_LAYER, f.bronze_table) for f in feeds.FEEDS]
    + [(SILVER_LAYER, f.silver_table) for f in feeds.FEEDS]
    + [(GOLD_LAYER, t) for t in feeds.GOLD_MARTS]
    + [(GOLD_LAYER, "kpi_summary")]
)


def _count_tables(tables: Sequence[tuple[str, str, DataFrame]]) -> dict[str, int | None]:
    """Row counts by table name: one job over a union of per-table counts, or,
    when some table fails to read, one job per table with NULL for the
    failures. Only one number per table reaches the driver."""
    if not tables:
        return {}
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("t"), "n") for _, name, df in tables]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    try:
        return {r["t"]: r["n"] for r in union.collect()}
    except Exception:
        out: dict[str, int | None] = {}
        for _, name, df in tables:
            try:
                out[name] = df.count()
            except Exception:
                out[name] = None
        return out


def validate(store: TableStore, warn_rejections: int = REJECTION_WARN_ROWS) -> DataFrame:
    """Count every bronze, silver and gold table and the rejection log.

    Unreadable tables are ERROR with a NULL count, empty ones WARN. A missing
    log counts as 0; a log above ``warn_rejections`` rows is WARN. The
    counts of all readable tables run as one union of aggregates; nothing
    here raises: the report is the result.
    """
    spark = store.spark
    readable: list[tuple[str, str, DataFrame]] = []
    missing: list[tuple[str, str]] = []
    for layer, name in VALIDATED_TABLES:
        try:
            readable.append((layer, name, store.read(name)))
        except Exception:
            missing.append((layer, name))
    log_layer = "audit"
    try:
        readable.append((log_layer, feeds.REJECTION_LOG, store.read_appended(feeds.REJECTION_LOG)))
    except Exception:
        missing.append((log_layer, feeds.REJECTION_LOG))
    counts = _count_tables(readable)
    schema = "layer string, table_name string, row_count long"
    rows = [(layer, name, counts.get(name)) for layer, name, _ in readable]
    rows += [(layer, name, 0 if name == feeds.REJECTION_LOG else None) for layer, name in missing]
    everything = spark.createDataFrame(rows, schema)
    is_log = F.col("table_name") == F.lit(feeds.REJECTION_LOG)
    status = (
        F.when(is_log, F.when(F.col("row_count") > warn_rejections, "WARN").otherwise("OK"))
        .when(F.col("row_count").isNull(), "ERROR")
        .when(F.col("row_count") == 0, "WARN")
        .otherwise("OK")
    )
    return everything.select("layer", "table_name", "row_count", status.alias("status"))
