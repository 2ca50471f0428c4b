"""Money sums with faulty amounts, number and date text, and an empty rule table."""

from pyspark.sql import functions as F

from carelake import feeds, jobs
from carelake.context import DEFAULT_CONTEXT
from carelake.functions import exact_avg, exact_sum, round_half_up
from carelake.functions.numbers import parse_number
from carelake.operators.dedup import latest_per_key
from carelake.plans import audits
from carelake.plans.layers import Layers
from carelake.plans.warehouse import DailyRun


def test_huge_amounts_neither_stop_nor_vanish(spark):
    df = spark.createDataFrame([("0.1",), ("0.2",), ("1e40",), ("1e999",), ("5\n",), ("x",)], "t string").select(parse_number(F.col("t")).alias("v"))
    assert [r.v for r in df.collect()] == [0.1, 0.2, 1e40, None, None, None]
    row = df.agg(exact_sum(F.col("v")).alias("s"), round_half_up(exact_sum(F.col("v")), 2).alias("r")).first()
    assert row.s == 1e40 and row.r == 1e40
    assert df.where("v < 1").agg(exact_sum(F.col("v"))).first()[0] == 0.3


def test_means_are_not_cut(spark):
    df = spark.createDataFrame([(100.0,), (100.0,), (101.0,), (None,)], "v double")
    assert df.agg(exact_avg(F.col("v"))).first()[0] == 301 / 3
    assert df.where("v is null").agg(exact_avg(F.col("v"))).first()[0] is None


def test_latest_row_is_found_before_the_shuffle(spark, small_dir):
    trend = Layers(spark, small_dir).bronze(feeds.LAB).groupBy("lab_test_name").count()
    plan = trend._jdf.queryExecution().executedPlan().toString()
    partial = plan[plan.index("WindowGroupLimit") :]
    assert "Partial" in partial and "collect_report_y_n" not in plan[: plan.index("Exchange hashpartitioning(serial_number")]
    ties = spark.createDataFrame([(None, 1, "a"), (None, 2, "b"), (None, 2, "a"), (1, 0, "z")], "k int, ingestion_timestamp int, record_hash string")
    assert {(r.k, r.record_hash) for r in latest_per_key(ties, ["k"]).collect()} == {(None, "b"), (1, "z")}


def test_no_rules_give_no_rows(spark, small_dir):
    lay = Layers(spark, small_dir)
    lay.__dict__["rules"] = []
    assert lay.rejection_log.count() == 0
    assert audits.dq_pass_rate(lay.standardized_by_table, [], DEFAULT_CONTEXT).count() == 0
    assert audits.dq_rate_gate(lay.standardized_by_table, [], DEFAULT_CONTEXT).count() == 0


def test_rerun_with_more_rows_reaches_bronze(spark, small_dir):
    run = jobs.new_run(spark, small_dir)
    whole = dict(run.landed)
    part = {name: df.limit(5) for name, df in whole.items()}
    DailyRun(run.store, part, run.rules_table, run.ctx, "d1").ingest()
    DailyRun(run.store, part, run.rules_table, run.ctx, "d1").bronze()
    again = DailyRun(run.store, whole, run.rules_table, run.ctx, "d1")
    again.ingest()
    counts = dict(again.bronze())
    for feed in feeds.FEEDS:
        assert counts[feed.bronze_table] == Layers(spark, small_dir).bronze(feed).count()
    assert dict(again.bronze()) == counts
