"""Operators on small rows built here, odd rows included (NULL keys, padded
text, repeats). The names and values are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from carelake import feeds
from carelake.context import RunContext
from carelake.functions import normalize_header, parse_date, parse_number, whole_number
from carelake.operators.dedup import latest_per_key
from carelake.operators.lineage import normalize_headers
from carelake.operators.quality import Rule, dq_clean, dq_rejections
from carelake.operators.upsert import upsert_by_key
from carelake.plans import silver
from carelake.plans.bronze import bronze_batch
from carelake.plans.raw import feed_to_raw

CTX = RunContext()
TS1 = dt.datetime(2024, 1, 1, 2, 0, tzinfo=dt.timezone.utc)
TS2 = dt.datetime(2024, 6, 1, 2, 0, tzinfo=dt.timezone.utc)


def _feed(spark, rows):
    schema = "Patient_ID string, Patient_NAME string, delivery_file string, delivered_at timestamp"
    return spark.createDataFrame(rows, schema)


def test_header_normalization():
    assert normalize_header("Patient_ID") == "patient_id"
    assert normalize_header("payment_mode(UPI/cash)") == "payment_mode_upi_cash"
    assert normalize_header("__Doctor's id__") == "doctor_s_id"
    assert normalize_header("???") == "col_unknown"


def test_header_collision_raises(spark):
    df = spark.createDataFrame([("a", "b")], "`A b` string, `a_b` string")
    try:
        normalize_headers(df)
    except ValueError as e:
        assert "a_b" in str(e)
    else:
        raise AssertionError("collision not detected")


def test_lineage_and_hash(spark):
    raw = feed_to_raw(_feed(spark, [
        ("P001", "Ann", "Patient_records_20240101.csv", TS1),
        ("P002", None, "Patient_records_20240101.csv", TS1),
    ]))
    rows = {r.patient_id: r for r in raw.collect()}
    assert set(raw.columns) >= set(feeds.LINEAGE_COLUMNS)
    assert rows["P001"].source_file_name == "Patient_records_20240101.csv"
    assert rows["P001"].load_date == "2024-01-01"
    assert rows["P001"].record_hash != rows["P002"].record_hash
    # NULLs are skipped by the hash: the hash of (P002, NULL) is that of "P002".
    import hashlib
    assert rows["P002"].record_hash == hashlib.md5(b"P002").hexdigest()


def test_raw_keeps_every_line(spark):
    rows = [("P001", "Ann", "f1", TS1), ("P001", "Ann", "f1", TS1), (None, "x", "f1", TS1)]
    assert feed_to_raw(_feed(spark, rows)).count() == 3


def test_bronze_trims_and_keeps_latest(spark):
    raw = feed_to_raw(_feed(spark, [
        ("  P001 ", " Ann  ", "f1", TS1),
        ("P001", "Anne", "f2", TS2),
        ("P002", None, "f1", TS1),
        (None, "nobody", "f1", TS1),
        (None, "nobody again", "f2", TS2),
    ]))
    out = {r.patient_id: r for r in bronze_batch(raw, feeds.PATIENT, CTX).collect()}
    assert set(out) == {"P001", "P002", None}
    assert out["P001"].patient_name == "Anne"
    assert out[None].patient_name == "nobody again"
    assert out["P001"].bronze_table_name == "bronze_patient"


def test_latest_per_key_breaks_ties_by_hash(spark):
    df = spark.createDataFrame(
        [("k", TS1, "a", 1), ("k", TS1, "b", 2), ("j", TS1, "a", 3)],
        "k string, ingestion_timestamp timestamp, record_hash string, v int",
    )
    out = {r.k: r.v for r in latest_per_key(df, ["k"]).collect()}
    assert out == {"k": 2, "j": 3}


def test_upsert_replaces_inserts_keeps_and_is_idempotent(spark):
    target = spark.createDataFrame([("A", 1), ("B", 2), (None, 3)], "id string, v int")
    batch = spark.createDataFrame([("B", 20, "x"), ("C", 30, "y"), (None, 40, "z")], "id string, v int, extra string")
    once = upsert_by_key(target, batch, ["id"])
    twice = upsert_by_key(once, batch, ["id"])
    expect = {("A", 1, None), ("B", 20, "x"), ("C", 30, "y"), (None, 40, "z")}
    assert {tuple(r) for r in once.select("id", "v", "extra").collect()} == expect
    assert {tuple(r) for r in twice.select("id", "v", "extra").collect()} == expect
    assert twice.count() == 4


def test_dates_and_numbers(spark):
    df = spark.createDataFrame(
        [("3/7/2024",), ("2024-03-07",), ("2/30/2025",), ("13/4/2024",), ("07-03-2024",), ("2024/03/07",), ("",), (None,)],
        "d string",
    )
    got = [r[0] for r in df.select(parse_date(F.col("d"))).collect()]
    assert got == [dt.date(2024, 3, 7), dt.date(2024, 3, 7), None, None, None, None, None, None]
    nums = spark.createDataFrame(
        [("1,250.00",), ("Rs 400.00",), ("NaN",), ("N/A",), ("1.2e4",), ("free",), (" -3.50 ",), ("35.7",)], "n string"
    )
    got = [tuple(r) for r in nums.select(parse_number(F.col("n")), whole_number(F.col("n"))).collect()]
    assert got == [(None, None), (None, None), (None, None), (None, None), (12000.0, 12000),
                   (None, None), (-3.5, -3), (35.7, 35)]


RULES = [
    Rule("DQ004", "treatment_cost_non_negative", "silver_billing", "treatment_cost", "treatment_cost >= 0", "cost"),
    Rule("DQ006", "email_format_valid", "silver_patient", "email",
         r"email RLIKE '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}$'", "email"),
    Rule("DQ007", "booking_date_not_future", "silver_appointment", "booking_date",
         "booking_date <= current_date()", "date"),
    Rule("DQ008", "patient_age_valid_range", "silver_patient", "age", "age BETWEEN 0 AND 120", "age"),
]


def test_rules_clean_and_log(spark):
    bills = spark.createDataFrame([(500.0, "B1"), (-100.0, "B2"), (0.0, "B3"), (None, "B4")],
                                  "treatment_cost double, bill_id string")
    rules = [r for r in RULES if r.table_name == "silver_billing"]
    assert dq_clean(bills, rules, CTX).count() == 2
    log = dq_rejections(bills, rules, CTX).collect()
    assert [(r.rule_id, r.failed_value) for r in log] == [("DQ004", "-100.0")]
    patients = spark.createDataFrame(
        [("a@b.co", 25), ("x.y@z.org", -1), ("not-an-email", 121), ("c@d.in", 0), ("e@f.io", 120), (None, 30)],
        "email string, age int",
    )
    rules = [r for r in RULES if r.table_name == "silver_patient"]
    assert dq_clean(patients, rules, CTX).count() == 3
    failed = sorted((r.rule_id, r.failed_value) for r in dq_rejections(patients, rules, CTX).collect())
    assert failed == [("DQ006", "not-an-email"), ("DQ008", "-1"), ("DQ008", "121")]


def test_booking_rule_uses_run_date(spark):
    appts = spark.createDataFrame([(dt.date(2024, 1, 15), "A1"), (dt.date(2099, 12, 31), "A2"), (None, "A3")],
                                  "booking_date date, appointment_id string")
    rules = [r for r in RULES if r.table_name == "silver_appointment"]
    assert [r.appointment_id for r in dq_clean(appts, rules, CTX).collect()] == ["A1"]


def test_lab_status(spark):
    bronze = spark.createDataFrame(
        [("L1", "5", "4", "8"), ("L2", "10", "4", "8"), ("L3", "2", "4", "8"), ("L4", "pending", "4", "8"),
         ("L5", "8", "4", "8"), ("L6", "9", None, None)],
        "serial_number string, test_result string, normal_range_min string, normal_range_max string",
    ).select("*", *[F.lit(None).cast("string").alias(c) for c in (
        "patient_id", "doctor_s_id", "lab_test_name", "booking_date", "collect_report_date",
        "collect_report_y_n", "cost")])
    out = {r.serial_number: r.lab_status for r in silver.standardize_lab(bronze, CTX).collect()}
    assert out == {"L1": "NORMAL", "L2": "ABOVE_NORMAL", "L3": "BELOW_NORMAL", "L4": "NORMAL",
                   "L5": "NORMAL", "L6": "NORMAL"}


def test_documented_mappings(spark):
    bills = spark.createDataFrame([("B1", "paid ", " INS-1 ", "Acme "), ("B2", None, None, None)],
                                  "bill_id string, payment_status string, insurence_number string, "
                                  "insurence_provider string")
    out = {r.bill_id: r for r in silver.documented_mappings(bills, feeds.BILLING).collect()}
    assert (out["B1"].payment_status, out["B1"].insurance_number, out["B1"].insurance_provider) == ("PAID", "INS-1", "Acme")
    assert out["B2"].payment_status is None
    # As for kept appointments, only the exact text "y" counts.
    labs = spark.createDataFrame([("L1", "DR1", "y"), ("L2", "DR2", "Y"), ("L3", None, "yes"), ("L4", "DR4", None)],
                                 "serial_number string, doctor_s_id string, collect_report_y_n string")
    got = {r.serial_number: (r.doctors_id, r.collect_report_flag)
           for r in silver.documented_mappings(labs, feeds.LAB).collect()}
    assert got == {"L1": ("DR1", True), "L2": ("DR2", False), "L3": (None, False), "L4": ("DR4", False)}
    diags = spark.createDataFrame([("R1", "01"), ("R2", "x"), ("R3", None)], "record_id string, rank string")
    ranks = {r.record_id: r.rank for r in silver.documented_mappings(diags, feeds.DIAGNOSIS).collect()}
    assert ranks == {"R1": 1, "R2": None, "R3": None}


def test_rules_for_unknown_tables_are_reported(spark):
    from carelake.plans import audits
    rows = spark.createDataFrame([(1,)], "a int")
    bad = [Rule("X1", "x", "silver_nowhere", "a", "a > 0", "made-up rule")]
    try:
        audits.dq_pass_rate({"silver_patient": rows}, bad, CTX)
    except ValueError as e:
        assert "silver_nowhere" in str(e)
    else:
        raise AssertionError("unknown table not reported")
