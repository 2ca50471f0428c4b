"""The named queries: each takes a session and the folder holding the landed
feed tables (``<name>.parquet`` per feed, plus ``dq_rules``) and returns a
DataFrame.

Queries of one session and folder share one ``Layers`` object, so a mart is
declared once and every report on it extends the same plan; nothing is
computed until the caller runs an action. Queries that write tables (the
stored pipeline) live in ``carelake.plans.warehouse`` and
``carelake.streaming``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake import feeds
from carelake.context import DEFAULT_CONTEXT, RunContext
from carelake.operators.quality import load_rules
from carelake.plans import audits, reconcile, reports, sharing, silver, timeline, views
from carelake.plans.bronze import bronze_batch, bronze_rows
from carelake.plans.layers import Layers
from carelake.operators.upsert import upsert_by_key
from carelake.sources.feed_tables import read_table
from carelake.sources.store import TableStore, new_warehouse_root, staged

#: The stored table of each mart.
MART_TABLES = {
    "patient_master": "patient_master",
    "clinical_summary": "patient_clinical_summary",
    "financial_summary": "patient_financial_summary",
    "doctor_performance": "doctor_performance_summary",
    "medication_adherence": "medication_adherence_summary",
}

_LAYERS: dict[tuple[str, str, str, RunContext], Layers] = {}


def layers(spark: SparkSession, data_dir: str, ctx: RunContext = DEFAULT_CONTEXT) -> Layers:
    """The shared lazy model of one session, data folder and run context.
    Plans are bound to the session time zone when analyzed, so a change of
    zone gets a model of its own."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    key = (spark.sparkContext.applicationId, zone, data_dir, ctx)
    found = _LAYERS.get(key)
    if found is None or found.spark is not spark:
        found = _LAYERS[key] = Layers(spark, data_dir, ctx)
    return found


def stored(spark: SparkSession, tables: dict[str, DataFrame], store: TableStore | None = None) -> TableStore:
    """Overwrite each table in a warehouse, by default a fresh one."""
    store = store or TableStore(spark, new_warehouse_root(spark, "tables"))
    for name, df in tables.items():
        store.replace(df, name)
    return store


def _mart(name: str, doc: str):
    """A query that overwrites the stored table of a mart and returns its rows, without the load stamp."""
    def query(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
        lay, table = layers(spark, data_dir), MART_TABLES.get(name, name)
        rows = getattr(lay, name)
        if name in MART_TABLES:  # the summary tables have a refresh stamp of their own
            rows = rows.withColumn("gold_load_timestamp", lay.ctx.run_ts_col)
        return stored(spark, {table: rows}, store).read(table).drop("gold_load_timestamp")
    query.__name__, query.__doc__ = name, doc
    return query


# Raw and bronze ---------------------------------------------------------------

def feed_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lab-report feed as raw history: every landed line with lineage."""
    return layers(spark, data_dir).raw(feeds.LAB)


def bronze_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers(spark, data_dir).bronze(feeds.PATIENT)


def bronze_patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers(spark, data_dir).bronze(feeds.HISTORY)


UPSERT_CUTOFF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def upsert_batch(spark: SparkSession, data_dir: str, cutoff: dt.datetime = UPSERT_CUTOFF) -> DataFrame:
    """Bronze appointments from deliveries before ``cutoff``, upserted with the
    batch of deliveries from ``cutoff`` on."""
    lay = layers(spark, data_dir)
    raw = lay.raw(feeds.APPOINTMENT)
    micros = int(cutoff.timestamp()) * 1_000_000
    before = F.unix_micros(F.col("ingestion_timestamp")) < F.lit(micros)
    target = bronze_batch(raw.filter(before), feeds.APPOINTMENT, lay.ctx)
    batch = bronze_batch(raw.filter(~before), feeds.APPOINTMENT, lay.ctx)
    table = feeds.APPOINTMENT.bronze_table
    store = stored(spark, {table: upsert_by_key(target, batch, feeds.APPOINTMENT.keys)})
    return store.read(table).select(
        "appointment_id", "patient_id", "doctor_name", "doctore_id", "booking_date", "department",
        "visit_type", "status_y_n", "ingestion_timestamp", "record_hash",
    )


# Silver and data quality ---------------------------------------------------------

def _silver(feed: feeds.Feed):
    def query(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
        lay = layers(spark, data_dir)
        store = stored(spark, {feed.silver_table: silver.with_silver_stamp(lay.silver(feed), lay.ctx)}, store)
        if any(rule.table_name == feed.silver_table for rule in lay.rules):
            store.append(lay.rejections(feed), feeds.REJECTION_LOG)
        return store.read(feed.silver_table).drop("silver_load_timestamp")
    query.__name__ = feed.silver_table
    query.__doc__ = f"Write the clean, typed {feed.name} table and log the rows that its rules reject."
    return query


silver_patient = _silver(feeds.PATIENT)
silver_appointment = _silver(feeds.APPOINTMENT)
silver_diagnosis = _silver(feeds.DIAGNOSIS)
silver_medication = _silver(feeds.MEDICATION)
silver_lab = _silver(feeds.LAB)
silver_billing = _silver(feeds.BILLING)
silver_patient_history = _silver(feeds.HISTORY)


def dq_rejection_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every table's rejected rows to the rejection log and return it."""
    store = TableStore(spark, new_warehouse_root(spark, "tables"))
    store.append(layers(spark, data_dir).rejection_log, feeds.REJECTION_LOG)
    return store.read_appended(feeds.REJECTION_LOG)


def dq_pass_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = layers(spark, data_dir)
    return audits.dq_pass_rate(lay.standardized_by_table, lay.rules, lay.ctx)


def dq_rate_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = layers(spark, data_dir)
    return audits.dq_rate_gate(lay.standardized_by_table, lay.rules, lay.ctx)


# Gold marts ---------------------------------------------------------------------

patient_master = _mart("patient_master", "One row per patient with visits, labs and money.")


clinical_summary = _mart("clinical_summary", "One row per diagnosed patient with labs and active medication.")


financial_summary = _mart("financial_summary", "One row per billed patient.")


doctor_performance = _mart("doctor_performance", "One row per doctor, name and department.")


medication_adherence = _mart("medication_adherence", "One row per patient and disease.")


kpi_summary = _mart("kpi_summary", "One row of headline figures.")


risk_distribution = _mart("risk_distribution", "Scored patients per risk category.")


# Views and KPIs -----------------------------------------------------------------

def vw_patient_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.vw_patient_overview(layers(spark, data_dir).risk_summary)


def vw_executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = layers(spark, data_dir)
    return views.vw_executive_kpis(lay.patient_master, lay.ctx)


def vw_disease_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.vw_disease_prevalence(layers(spark, data_dir).patient_master)


def vw_high_risk_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.vw_high_risk_patients(layers(spark, data_dir).risk_summary)


def vw_doctor_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.vw_doctor_revenue(layers(spark, data_dir).doctor_performance)


def vw_medication_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.vw_medication_adherence(layers(spark, data_dir).medication_adherence)


def kpi_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = layers(spark, data_dir)
    return views.kpi_headline(lay.risk_summary, lay.ctx)


def kpi_financial(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.kpi_financial(layers(spark, data_dir).financial_summary)


def kpi_clinical_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = layers(spark, data_dir)
    return views.kpi_clinical_rates(lay.medication_adherence, lay.clinical_summary)


def kpi_doctor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.kpi_doctor_counts(layers(spark, data_dir).doctor_performance)


def kpi_disease_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.kpi_disease_distribution(layers(spark, data_dir).patient_master)


def kpi_revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.kpi_revenue_by_state(layers(spark, data_dir).financial_summary)


def kpi_doctor_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.kpi_doctor_workload(layers(spark, data_dir).doctor_performance)


def kpi_risk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.kpi_risk_counts(layers(spark, data_dir).risk_distribution)


def kpi_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.kpi_status(kpi_headline(spark, data_dir), kpi_clinical_rates(spark, data_dir))


def kpi_avg_out_of_pocket(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.kpi_avg_out_of_pocket(layers(spark, data_dir).financial_summary)


def kpi_case_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = layers(spark, data_dir)
    return views.kpi_case_counts(lay.clinical_summary, lay.silver(feeds.DIAGNOSIS))


# Reports --------------------------------------------------------------------------

def report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = layers(spark, data_dir)
    return reports.report_totals(lay.patient_master, lay.ctx)


def report_state_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_state_revenue(layers(spark, data_dir).financial_summary)


def report_appointment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_appointment_trend(layers(spark, data_dir).patient_master)


def report_age_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_age_groups(layers(spark, data_dir).patient_master)


def report_top_diseases(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_top_diseases(layers(spark, data_dir).patient_master)


def report_risk_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_risk_categories(layers(spark, data_dir).risk_summary)


def report_lab_abnormality(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_lab_abnormality(layers(spark, data_dir).clinical_summary)


def report_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_adherence(layers(spark, data_dir).medication_adherence)


def report_high_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_high_risk(layers(spark, data_dir).risk_summary)


def report_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_doctors(layers(spark, data_dir).doctor_performance)


def report_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_departments(layers(spark, data_dir).doctor_performance)


def report_visit_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_visit_frequency(layers(spark, data_dir).patient_master)


def report_insurance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_insurance(layers(spark, data_dir).financial_summary)


def report_payment_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_payment_modes(layers(spark, data_dir).financial_summary)


def report_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_revenue_trend(layers(spark, data_dir).silver(feeds.BILLING))


def report_billing_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_billing_status(layers(spark, data_dir).silver(feeds.BILLING))


def report_active_split(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = layers(spark, data_dir)
    return reports.report_active_split(lay.patient_master, lay.ctx)


def report_lab_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_lab_trend(layers(spark, data_dir).silver(feeds.LAB))


def report_busiest_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_busiest_department(layers(spark, data_dir).doctor_performance)


def report_top_insurers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_top_insurers(layers(spark, data_dir).silver(feeds.BILLING))


# Dashboard datasets ----------------------------------------------------------------

def exec_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = layers(spark, data_dir)
    return reports.exec_kpi(lay.patient_master, lay.ctx)


def exec_kpi_fin(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.exec_kpi_fin(layers(spark, data_dir).financial_summary)


def exec_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = layers(spark, data_dir)
    return reports.exec_by_state(lay.patient_master, lay.financial_summary)


def exec_appt_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.exec_appt_trend(layers(spark, data_dir).patient_master)


def exec_sex_dist(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.exec_sex_dist(layers(spark, data_dir).patient_master)


def clin_kpi_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.clin_kpi_lab(layers(spark, data_dir).clinical_summary)


def clin_kpi_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.clin_kpi_adherence(layers(spark, data_dir).medication_adherence)


def clin_adherence_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.clin_adherence_detail(layers(spark, data_dir).medication_adherence)


def clin_risk_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.clin_risk_detail(layers(spark, data_dir).risk_summary)


def clin_disease_dist(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.clin_disease_dist(layers(spark, data_dir).patient_master)


def clin_unique_diseases(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.clin_unique_diseases(layers(spark, data_dir).patient_master)


def op_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.op_kpi(layers(spark, data_dir).doctor_performance)


def op_by_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.op_by_dept(layers(spark, data_dir).doctor_performance)


def op_doctor_perf(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.op_doctor_perf(layers(spark, data_dir).doctor_performance)


def op_revenue_by_doctor(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.op_revenue_by_doctor(layers(spark, data_dir).doctor_performance)


def op_avg_appts_per_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.op_avg_appts_per_dept(layers(spark, data_dir).doctor_performance)


def fin_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fin_kpi(layers(spark, data_dir).financial_summary)


def fin_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = layers(spark, data_dir)
    return reports.fin_by_state(lay.patient_master, lay.financial_summary)


def fin_rev_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = layers(spark, data_dir)
    return reports.fin_rev_trend(lay.patient_master, lay.financial_summary)


def fin_patient_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = layers(spark, data_dir)
    return reports.fin_patient_detail(lay.patient_master, lay.financial_summary)


# Filters and sharing -----------------------------------------------------------------

def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = layers(spark, data_dir)
    return sharing.filter_options(lay.patient_master, lay.doctor_performance, lay.silver(feeds.BILLING))


def filter_master(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = layers(spark, data_dir)
    return sharing.filter_master(lay.patient_master, lay.ctx)


def filter_lab_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return sharing.filter_lab_status(layers(spark, data_dir).silver(feeds.LAB))


def mask_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    return sharing.mask_pii(layers(spark, data_dir).patient_master)


# Audits ----------------------------------------------------------------------------

def audit_raw_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = layers(spark, data_dir)
    return audits.audit_raw_counts({f.raw_table: lay.raw(f) for f in feeds.FEEDS})


def audit_layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = layers(spark, data_dir)
    return audits.audit_layer_counts(lay.bronze(feeds.PATIENT), lay.silver(feeds.PATIENT))


def audit_rejections_today(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = layers(spark, data_dir)
    return audits.audit_rejections_today(lay.rejection_log, lay.ctx)


def audit_rejection_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = layers(spark, data_dir)
    return audits.audit_rejection_trend(lay.rejection_log, lay.ctx)


def audit_rejection_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = layers(spark, data_dir)
    return audits.audit_rejection_rows(lay.rejection_log, lay.ctx)


def audit_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.audit_freshness(layers(spark, data_dir).gold_marts())


def audit_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = layers(spark, data_dir)
    return audits.audit_orphans(lay.silver(feeds.APPOINTMENT), lay.silver(feeds.PATIENT))


def audit_age_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.audit_age_validity(layers(spark, data_dir).silver(feeds.PATIENT))


def audit_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.audit_nulls(layers(spark, data_dir).patient_master)


def audit_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = layers(spark, data_dir)
    return audits.audit_count_drift({f.source: lay.feed(f) for f in feeds.FEEDS})


def dq_rules_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the revised rule set (``dq_rules_next``) would newly drop or win back."""
    lay = layers(spark, data_dir)
    following = load_rules(read_table(spark, data_dir, "dq_rules_next"))
    return audits.dq_rules_dry_run(lay.standardized_by_table, lay.rules, following, lay.ctx)


def bronze_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and month, the rows that arrived a week or more late and what they changed."""
    lay = layers(spark, data_dir)
    dated = [f for f in feeds.FEEDS if f.name in audits.BUSINESS_DATES]
    return reduce(DataFrame.unionByName, [audits.bronze_late_rows(bronze_rows(lay.raw(f), f, lay.ctx), f) for f in dated])


# Patients over time and in cohorts -------------------------------------------------------

def patient_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's visits, diagnoses, prescriptions, lab tests and bills in one dated sequence."""
    return timeline.patient_timeline(layers(spark, data_dir).silver)


#: The run whose risk categories ``risk_changes`` compares with the present ones.
PREVIOUS_RUN = RunContext(dt.date(2025, 7, 7), dt.datetime(2025, 7, 7, 6, tzinfo=dt.timezone.utc))


#: The values that ``filter_cohort`` selects by default.
COHORT = {
    "sexes": ("F", "FEMALE"),
    "risk_categories": ("HIGH_RISK", "MEDIUM_RISK"),
    "diseases": ("HYPERTENSION", "TYPE 2 DIABETES", "ASTHMA"),
    "departments": ("CARDIOLOGY", "GENERAL MEDICINE"),
    "payment_modes": ("UPI",),
}


def filter_cohort(spark: SparkSession, data_dir: str, **filters: Iterable[str] | None) -> DataFrame:
    """Patients who pass the dashboards' filters together; ``filters`` replace those of ``COHORT``, None selects all."""
    lay = layers(spark, data_dir)
    chosen = COHORT | filters
    return sharing.filter_cohort(lay.risk_summary, lay.silver(feeds.APPOINTMENT), lay.silver(feeds.BILLING), **chosen)


def silver_documented_mappings(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write the clean patients, diagnoses and labs with the documented mapping's
    columns, and return what these add."""
    lay = layers(spark, data_dir)
    mapped = {f.silver_table: silver.documented_mappings(lay.silver(f), f) for f in (feeds.PATIENT, feeds.DIAGNOSIS, feeds.LAB)}
    store = stored(spark, {name: silver.with_silver_stamp(df, lay.ctx) for name, df in mapped.items()}, store)
    return silver.documented_extras({name: store.read(name) for name in mapped})


# Reconciliation --------------------------------------------------------------------------

def patient_versions(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write every earlier state of the patients' records with its validity period."""
    lay = layers(spark, data_dir)
    rows = bronze_rows(lay.raw(feeds.PATIENT), feeds.PATIENT, lay.ctx)
    return stored(spark, {"patient_versions": reconcile.patient_versions(rows)}, store).read("patient_versions")


def visit_billing_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits never billed and bills without a visit, per department and month."""
    lay = layers(spark, data_dir)
    return reconcile.visit_billing_match(lay.silver(feeds.APPOINTMENT), lay.silver(feeds.BILLING), lay.bronze(feeds.BILLING))


def medication_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the past year's days with a running prescription, per patient and disease."""
    lay = layers(spark, data_dir)
    return reconcile.medication_coverage(lay.silver(feeds.MEDICATION), lay.ctx)


def lineage_trace(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write the rows that rules removed to quarantine tables, and account for every raw row per feed and load date."""
    lay = layers(spark, data_dir)
    store = store or TableStore(spark, new_warehouse_root(spark, "tables"))
    traces = []
    for feed in feeds.FEEDS:
        bronze = staged(lay.bronze(feed), feed.bronze_table)
        outcomes = reconcile.rule_outcomes(bronze, feed, lay.rules, lay.ctx)
        store.replace(outcomes.where(F.size(reconcile.FAILED_RULES) > 0), f"quarantine_{feed.name}")
        traces.append(reconcile.lineage_trace(lay.raw(feed), bronze, outcomes, feed))
    return reduce(DataFrame.unionByName, traces)


# SQL access ---------------------------------------------------------------------------

# Marts, views and summary tables that SQL users query by name.
SQL_VIEWS = (
    "patient_master", "clinical_summary", "financial_summary", "doctor_performance", "medication_adherence",
    "kpi_summary", "risk_distribution", "vw_patient_overview", "vw_executive_kpis",
    "vw_disease_prevalence", "vw_high_risk_patients", "vw_doctor_revenue", "vw_medication_adherence",
)


def register_views(spark: SparkSession, data_dir: str, names: tuple[str, ...] = SQL_VIEWS) -> list[str]:
    """Register the named queries as temporary views of this session, so that
    ``spark.sql("SELECT ... FROM vw_executive_kpis")`` runs the same plan.
    Views are lazy: nothing is computed until a SQL query reads them."""
    for name in names:
        globals()[name](spark, data_dir).createOrReplaceTempView(name)
    return list(names)


def silver_billing_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bills with the source-to-target mapping's extras: upper-case
    payment status and the insurance number and provider under their
    corrected names."""
    return silver.documented_mappings(layers(spark, data_dir).silver(feeds.BILLING), feeds.BILLING)
