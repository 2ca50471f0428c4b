"""The stored run and the streaming ingest on feed rows built here. The
patients and deliveries are made up for the tests."""

import datetime as dt
import os

from pyspark.sql.types import StringType, StructField, StructType

from carelake import feeds, jobs
from carelake import queries as Q
from carelake.context import DEFAULT_CONTEXT
from carelake.plans.bronze import bronze_batch
from carelake.plans.raw import feed_to_raw
from carelake.plans import audits, reports, views
from carelake.plans.warehouse import StoredLayers, validate
from carelake.sources.store import TableStore
from carelake.streaming.incremental import incremental_ingest

UTC = dt.timezone.utc
PATIENT_SCHEMA = ("Patient_ID string, Patient_NAME string, SEX string, State string, Age string, "
                  "Diease_name string, Doctor_id string, Doctors_name string, DOB string, Contact string, "
                  "email string, address string, delivery_file string, delivered_at timestamp")


def _patients(spark, rows):
    return spark.createDataFrame(rows, PATIENT_SCHEMA)


def _row(pid, name, email, day, resend=False):
    stamp = dt.datetime(2024, 1, day, 2, 0, tzinfo=UTC)
    file = f"Patient_records_202401{day:02d}{'_resend' if resend else ''}.csv"
    return (pid, name, "F", "KARUKO", "40", "Asthma", "DR000000001", "Dr X", "1/2/1984", "98-76", email,
            "Street 1", file, stamp)


def test_stored_run_matches_lazy_layers_and_reruns_cleanly(spark, small_dir):
    run = jobs.new_run(spark, small_dir)
    first = {r.table_name: r.row_count for r in run.run().collect()}
    lay = Q.layers(spark, small_dir)
    for f in feeds.FEEDS:
        assert first[f.bronze_table] == lay.bronze(f).count()
        assert first[f.silver_table] == lay.silver(f).count()
    assert first["patient_master"] == lay.patient_master.count()
    # A second run of the same day over the same warehouse: raw gets a repeated
    # copy, the other layers stay equal.
    again = jobs.DailyRun(run.store, run.landed, run.rules_table, run.ctx)
    second = {r.table_name: r.row_count for r in again.run().collect()}
    assert second == first
    master_cols = [c for c in run.store.read("patient_master").columns if c != "gold_load_timestamp"]
    assert run.store.read("patient_master").select(master_cols).exceptAll(
        lay.patient_master.select(master_cols)).count() == 0
    report = {r.table_name: r.status for r in validate(run.store).collect()}
    assert report["patient_master"] == "OK" and report[feeds.REJECTION_LOG] in ("OK", "WARN")


def test_validation_flags_missing_tables(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "empty"))
    report = {r.table_name: (r.row_count, r.status) for r in validate(store).collect()}
    assert report["bronze_patient"] == (None, "ERROR")
    assert report[feeds.REJECTION_LOG] == (0, "OK")


def test_streaming_ingest_resumes_without_repeats(spark, tmp_path):
    landing = {f.name: str(tmp_path / "landing" / f.name) for f in feeds.FEEDS}
    wave1 = [_row("P1", "Ann", "a@b.co", 1), _row("P1", "Ann", "a@b.co", 1), _row(" P2 ", "Bo", "b@c.co", 1),
             _row(None, "nobody", None, 1)]
    wave2 = [_row("P1", "Ann Lee", "a@b.co", 2), _row("P3", "Cy", "c@d.co", 2),
             _row("P2", "Bo", "b@c.co", 1, resend=True)]
    empty = {f.name: spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001",
                                                     f"{f.source}.parquet")).limit(0) for f in feeds.FEEDS}
    schemas = {name: df.schema for name, df in empty.items()}
    for name, df in empty.items():
        if name != feeds.PATIENT.name:
            df.write.mode("append").partitionBy("delivery_file").parquet(landing[name])
    store = TableStore(spark, str(tmp_path / "warehouse"))
    checkpoints = str(tmp_path / "checkpoints")
    _patients(spark, wave1).write.mode("append").partitionBy("delivery_file").parquet(landing["patient"])
    incremental_ingest(spark, landing, schemas, store, checkpoints)
    _patients(spark, wave2).write.mode("append").partitionBy("delivery_file").parquet(landing["patient"])
    incremental_ingest(spark, landing, schemas, store, checkpoints)
    report = incremental_ingest(spark, landing, schemas, store, checkpoints)
    counts = {r.bronze_table: r.row_count for r in report.collect()}
    assert counts["bronze_patient"] == 4
    raw = store.read_appended(feeds.PATIENT.raw_table)
    assert raw.count() == len(wave1) + len(wave2)
    batch = bronze_batch(feed_to_raw(_patients(spark, wave1 + wave2)), feeds.PATIENT, DEFAULT_CONTEXT)
    cols = [c for c in batch.columns if c not in ("bronze_load_timestamp",)]
    streamed = store.read(feeds.PATIENT.bronze_table).select(cols)
    assert streamed.exceptAll(batch.select(cols)).count() == 0
    assert batch.select(cols).exceptAll(streamed).count() == 0
    names = {r.patient_id: r.patient_name for r in streamed.collect()}
    assert names["P1"] == "Ann Lee" and names["P2"] == "Bo" and names[None] == "nobody"


def test_reports_over_stored_marts_equal_lazy_ones(spark, small_dir):
    run = jobs.new_run(spark, small_dir)
    run.run()
    stored = StoredLayers(run.store, run.ctx)
    lazy = Q.layers(spark, small_dir)
    pairs = [
        (reports.report_top_diseases(stored.patient_master), reports.report_top_diseases(lazy.patient_master)),
        (views.kpi_clinical_rates(stored.medication_adherence, stored.clinical_summary),
         views.kpi_clinical_rates(lazy.medication_adherence, lazy.clinical_summary)),
        (reports.fin_by_state(stored.patient_master, stored.financial_summary),
         reports.fin_by_state(lazy.patient_master, lazy.financial_summary)),
        (audits.audit_rejections_today(stored.rejection_log, run.ctx),
         audits.audit_rejections_today(lazy.rejection_log, run.ctx)),
        (reports.report_lab_trend(stored.silver(feeds.LAB)), reports.report_lab_trend(lazy.silver(feeds.LAB))),
    ]
    for from_store, from_feeds in pairs:
        assert sorted(from_store.collect(), key=str) == sorted(from_feeds.collect(), key=str)


def test_streaming_ingest_reads_csv_deliveries(spark, tmp_path):
    header = ["Patient_ID", "Patient_NAME", "SEX", "State", "Age", "Diease_name", "Doctor_id", "Doctors_name",
              "DOB", "Contact", "email", "address"]
    landing = {f.name: str(tmp_path / "landing" / f.name) for f in feeds.FEEDS}
    for folder in landing.values():
        os.makedirs(folder)
    line = "{pid},{name},F,KARUKO,40,Asthma,DR000000001,Dr X,1/2/1984,98-76,a@b.co,\"Street 1\nBlock 2\"\n"
    with open(os.path.join(landing["patient"], "Patient_records_20240101.csv"), "w", encoding="utf-8") as fh:
        fh.write(",".join(header) + "\n" + line.format(pid="P1", name="Ann") + line.format(pid="P2", name="Bo"))
    schemas = {f.name: StructType([StructField(h, StringType()) for h in header]) for f in feeds.FEEDS}
    store = TableStore(spark, str(tmp_path / "warehouse"))
    checkpoints = str(tmp_path / "checkpoints")
    incremental_ingest(spark, landing, schemas, store, checkpoints, file_format="csv")
    with open(os.path.join(landing["patient"], "Patient_records_20240102.csv"), "w", encoding="utf-8") as fh:
        fh.write(",".join(header) + "\n" + line.format(pid="P1", name="Ann Lee"))
    report = incremental_ingest(spark, landing, schemas, store, checkpoints, file_format="csv")
    counts = {r.bronze_table: r.row_count for r in report.collect()}
    assert counts["bronze_patient"] == 2 and counts["bronze_lab"] == 0
    rows = {r.patient_id: r for r in store.read(feeds.PATIENT.bronze_table).collect()}
    assert rows["P1"].patient_name == "Ann Lee" and rows["P1"].address == "Street 1\nBlock 2"
    assert rows["P1"].source_file_name == "Patient_records_20240102.csv"
    assert store.read_appended(feeds.PATIENT.raw_table).count() == 3


def test_run_after_a_stop_between_ingest_and_bronze(spark, tmp_path):
    first_day = [_row("P1", "Ann", "a@b.co", 1), _row("P2", "Bo", "b@c.co", 1)]
    second_day = [_row("P1", "Ann Lee", "a@b.co", 2), _row("P3", "Cy", "c@d.co", 2)]
    rules = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "dq_rules.parquet"))
    empty = {f.name: spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001",
                                                     f"{f.source}.parquet")).limit(0) for f in feeds.FEEDS}
    store = TableStore(spark, str(tmp_path / "warehouse"))
    stopped = jobs.DailyRun(store, {**empty, "patient": _patients(spark, first_day)}, rules, run_id="day1")
    stopped.ingest()
    # The first day's run stops here; the next day's run must still merge day 1.
    nxt = jobs.DailyRun(store, {**empty, "patient": _patients(spark, second_day)}, rules, run_id="day2")
    nxt.ingest()
    counts = dict(nxt.bronze())
    assert counts["bronze_patient"] == 3
    names = {r.patient_id: r.patient_name for r in store.read("bronze_patient").collect()}
    assert names == {"P1": "Ann Lee", "P2": "Bo", "P3": "Cy"}
    # Nothing pending: the bronze stage changes nothing.
    assert dict(nxt.bronze())["bronze_patient"] == 3
