"""The whole model as lazy DataFrames over a folder of landed feed tables.

``Layers`` declares raw -> bronze -> silver -> gold for one data folder and
run context without writing anything; each layer is built on first use and
reused by everything that needs it, so a report reads only the feeds it
depends on and Catalyst sees one plan from scan to result. The stored
pipeline (``carelake.plans.warehouse``) runs the same functions and writes the
tables instead.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from carelake import feeds
from carelake.context import DEFAULT_CONTEXT, RunContext
from carelake.feeds import Feed
from carelake.operators.quality import Rule, load_rules
from carelake.plans import bronze as bronze_plan
from carelake.plans import gold, silver as silver_plan
from carelake.plans.raw import feed_to_raw
from carelake.sources.feed_tables import delivered_between, read_feed, read_rules


class Layers:
    """The model of one folder and run. With ``as_known`` it covers only the rows
    delivered before the run's timestamp: what that run would have seen."""

    def __init__(self, spark: SparkSession, data_dir: str, ctx: RunContext = DEFAULT_CONTEXT, as_known: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.ctx = ctx
        self.as_known = as_known
        self._memo: dict[tuple[str, str], DataFrame] = {}

    def _get(self, layer: str, feed: Feed, build) -> DataFrame:
        key = (layer, feed.name)
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    # landed and raw ------------------------------------------------------
    def feed(self, feed: Feed) -> DataFrame:
        def landed() -> DataFrame:
            rows = read_feed(self.spark, self.data_dir, feed)
            return delivered_between(rows, None, self.ctx.run_ts) if self.as_known else rows
        return self._get("feed", feed, landed)

    def raw(self, feed: Feed) -> DataFrame:
        return self._get("raw", feed, lambda: feed_to_raw(self.feed(feed), feed=feed))

    def bronze(self, feed: Feed) -> DataFrame:
        return self._get("bronze", feed, lambda: bronze_plan.bronze_batch(self.raw(feed), feed, self.ctx))

    # silver --------------------------------------------------------------
    @cached_property
    def rules_table(self) -> DataFrame:
        return read_rules(self.spark, self.data_dir)

    @cached_property
    def rules(self) -> list[Rule]:
        return load_rules(self.rules_table)

    def standardized(self, feed: Feed) -> DataFrame:
        return self._get("standardized", feed,
                         lambda: silver_plan.standardize(self.bronze(feed), feed, self.ctx))

    def silver(self, feed: Feed) -> DataFrame:
        return self._get("silver", feed,
                         lambda: silver_plan.build_silver(self.standardized(feed), feed, self.rules, self.ctx))

    def rejections(self, feed: Feed) -> DataFrame:
        return self._get("rejections", feed,
                         lambda: silver_plan.rejections(self.standardized(feed), feed, self.rules, self.ctx))

    @cached_property
    def rejection_log(self) -> DataFrame:
        """Rejection-log rows of one silver run over every feed with rules."""
        tables = {r.table_name for r in self.rules}
        # Without any rule the log has the same columns and no rows.
        parts = [self.rejections(f) for f in feeds.FEEDS if f.silver_table in tables or not tables]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    @cached_property
    def standardized_by_table(self) -> dict[str, DataFrame]:
        """Silver-shaped rows before rules, by silver table name."""
        return {f.silver_table: self.standardized(f) for f in feeds.FEEDS}

    # gold ----------------------------------------------------------------
    @cached_property
    def patient_master(self) -> DataFrame:
        s = self.silver
        return gold.patient_master(
            s(feeds.PATIENT), s(feeds.APPOINTMENT), s(feeds.DIAGNOSIS),
            s(feeds.MEDICATION), s(feeds.LAB), s(feeds.BILLING),
        )

    @cached_property
    def clinical_summary(self) -> DataFrame:
        s = self.silver
        return gold.clinical_summary(s(feeds.DIAGNOSIS), s(feeds.LAB), s(feeds.MEDICATION))

    @cached_property
    def financial_summary(self) -> DataFrame:
        return gold.financial_summary(self.silver(feeds.BILLING), self.silver(feeds.PATIENT))

    @cached_property
    def doctor_performance(self) -> DataFrame:
        return gold.doctor_performance(self.silver(feeds.APPOINTMENT), self.silver(feeds.DIAGNOSIS))

    @cached_property
    def medication_adherence(self) -> DataFrame:
        return gold.medication_adherence(self.silver(feeds.MEDICATION))

    @cached_property
    def risk_summary(self) -> DataFrame:
        return gold.risk_summary(self.patient_master)

    def gold_marts(self) -> dict[str, DataFrame]:
        """The six marts by table name, each stamped with ``gold_load_timestamp``."""
        marts = {
            "patient_master": self.patient_master,
            "patient_clinical_summary": self.clinical_summary,
            "patient_financial_summary": self.financial_summary,
            "doctor_performance_summary": self.doctor_performance,
            "medication_adherence_summary": self.medication_adherence,
            "patient_risk_summary": self.risk_summary,
        }
        return {name: df.withColumn("gold_load_timestamp", self.ctx.run_ts_col) for name, df in marts.items()}

    @cached_property
    def kpi_summary(self) -> DataFrame:
        return gold.kpi_summary(self.patient_master, self.ctx)

    @cached_property
    def risk_distribution(self) -> DataFrame:
        return gold.risk_distribution(self.risk_summary, self.ctx)
