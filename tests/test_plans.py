"""Plan shape: no Python in the hot path, no Cartesian products, scans read
only the columns they need."""

import pytest
from pyspark.sql import functions as F

from carelake import queries as Q

QUERIES = ["patient_master", "clinical_summary", "financial_summary", "doctor_performance",
           "kpi_clinical_rates", "kpi_case_counts", "kpi_status", "report_top_diseases", "fin_patient_detail",
           "audit_count_drift", "dq_rejection_log", "filter_options"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_or_cartesian(spark, small_dir, name):
    plan = _plan(getattr(Q, name)(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans {node}"


@pytest.mark.parametrize("name, feeds_read", [
    ("report_lab_trend", {"lab_reports"}),
    ("report_billing_status", {"billing_records", "dq_rules"}),
    ("medication_adherence", {"medications", "dq_rules"}),
    ("financial_summary", {"billing_records", "patient_records", "dq_rules"}),
])
def test_reports_scan_only_their_feeds(spark, small_dir, name, feeds_read):
    # Marts are taken from the lazy model: their queries read the stored table back.
    lazy = getattr(Q.layers(spark, small_dir), name, None)
    plan = _plan(getattr(Q, name)(spark, small_dir) if lazy is None else lazy)
    scanned = {f for f in ("patient_records", "appointment_records", "diagnosis_records", "medications",
                           "lab_reports", "billing_records", "patient_history")
               if f"{f}.parquet" in plan}
    assert scanned == feeds_read - {"dq_rules"}


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = Q.Layers(spark, small_dir).patient_master.collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = Q.Layers(spark, small_dir).patient_master.collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(a, key=lambda r: r.patient_id) == sorted(b, key=lambda r: r.patient_id)


@pytest.mark.parametrize("name", ["patient_master", "financial_summary", "silver_lab", "report_insurance"])
def test_results_do_not_depend_on_ansi_mode(spark, odd_dir, name):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        results = []
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            results.append(sorted(getattr(Q, name)(spark, odd_dir).collect(), key=str))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert results[0] == results[1]


@pytest.mark.parametrize("name", ["patient_master", "audit_count_drift", "feed_to_raw", "report_lab_trend",
                                  "audit_rejections_today", "exec_appt_trend"])
def test_results_do_not_depend_on_session_time_zone(spark, odd_dir, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            # Timestamps are compared as instants: epoch microseconds.
            out = getattr(Q, name)(spark, odd_dir)
            cols = [F.unix_micros(F.col(c)).alias(c) if t == "timestamp" else F.col(c) for c, t in out.dtypes]
            results.append(sorted(out.select(*cols).collect(), key=str))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
