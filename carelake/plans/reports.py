"""Report queries and dashboard datasets over the gold marts and two silver
tables (billing and lab).

Reports round money to 2 decimals and show rates as percentages; dashboard
datasets round money to whole rupees and show rates as fractions of 1. The
near-duplicates share one parameterized function. Every top-k appends the
row's grain columns to its sort so the kept rows are deterministic, and is
planned as a per-partition top-k merged once (``TakeOrderedAndProject``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.context import RunContext
from carelake.functions import exact_avg, exact_sum, month_start_ts, pct, round_half_up, to_dec
from carelake.operators.reporting import band, top_k
from carelake.plans.views import (
    active_since,
    adherence_by_disease,
    disease_counts,
    executive_figures,
    high_risk_rows,
    lab_abnormality_rate,
)

# Age bands of the patient reports, as (exclusive upper bound, label); older
# and unknown ages fall in the last label.
AGE_BANDS = ((18, "0-17"), (35, "18-34"), (50, "35-49"), (65, "50-64"))
OLDEST_AGE_BAND = "65+"

# Visit-frequency bands as (low, high, label), inclusive; the rest, including
# patients without appointments, fall in the last label.
VISIT_BANDS = ((1, 1, "1 visit"), (2, 5, "2-5 visits"), (6, 10, "6-10 visits"))
MOST_VISITS_BAND = "10+ visits"

DOCTOR_GRAIN = ("doctore_id", "doctor_name", "department")


def _whole(c: Column) -> Column:
    return round_half_up(c, 0)


def _asc(*names: str) -> list[Column]:
    return [F.col(n).asc_nulls_first() for n in names]


# Executive --------------------------------------------------------------------

def report_totals(master: DataFrame, ctx: RunContext) -> DataFrame:
    return executive_figures(master, ctx).select(
        "total_patients", "total_appointments", "total_revenue_inr", "avg_treatment_cost_inr", "active_patients"
    )


def exec_kpi(master: DataFrame, ctx: RunContext) -> DataFrame:
    return executive_figures(master, ctx).select("total_patients", "total_appointments", "active_patients")


def report_state_revenue(financial: DataFrame) -> DataFrame:
    return financial.filter(F.col("state").isNotNull()).groupBy("state").agg(
        F.count_distinct("patient_id").alias("patient_count"),
        round_half_up(exact_sum(F.col("total_treatment_cost")), 2).alias("total_revenue_inr"),
        round_half_up(exact_avg(F.col("total_treatment_cost")), 2).alias("avg_revenue_per_patient"),
    ).orderBy(F.col("total_revenue_inr").desc_nulls_last(), F.col("state"))


def _last_visit_months(master: DataFrame, month: Column, month_name: str, count_name: str) -> DataFrame:
    return master.filter(F.col("last_appointment_date").isNotNull()).groupBy(month.alias(month_name)).agg(
        F.count_distinct("patient_id").alias(count_name),
        F.sum("total_appointments").alias("total_appointments"),
    ).orderBy(month_name)


def report_appointment_trend(master: DataFrame) -> DataFrame:
    """Patients by ``yyyy-MM`` of their last appointment, with lifetime totals."""
    month = F.date_format(F.col("last_appointment_date"), "yyyy-MM")
    return _last_visit_months(master, month, "month", "active_patients")


def exec_appt_trend(master: DataFrame) -> DataFrame:
    """As ``report_appointment_trend``, keyed by the month's first instant (UTC)."""
    return _last_visit_months(master, month_start_ts(F.col("last_appointment_date")), "appt_month", "patient_count")


def _age_group() -> Column:
    age = F.col("age")
    return band(age, [(age < upper, label) for upper, label in AGE_BANDS], OLDEST_AGE_BAND)


def report_age_groups(master: DataFrame) -> DataFrame:
    return master.groupBy(_age_group().alias("age_group")).agg(
        F.count("patient_id").alias("patient_count")
    ).filter(F.col("patient_count") > 0).orderBy("age_group")


def report_visit_frequency(master: DataFrame) -> DataFrame:
    visits = F.col("total_appointments")
    label = band(visits, [(visits.between(lo, hi), name) for lo, hi, name in VISIT_BANDS], MOST_VISITS_BAND)
    return master.groupBy(label.alias("visit_frequency_band")).agg(
        F.count("patient_id").alias("patient_count")
    ).filter(F.col("patient_count") > 0).orderBy("visit_frequency_band")


def exec_sex_dist(master: DataFrame) -> DataFrame:
    return master.groupBy(F.coalesce(F.col("sex"), F.lit("Unknown")).alias("sex")).agg(
        F.count_distinct("patient_id").alias("patient_count")
    ).orderBy(F.col("patient_count").desc(), "sex")


def report_active_split(master: DataFrame, ctx: RunContext) -> DataFrame:
    """ACTIVE and INACTIVE patient counts; both rows always appear."""
    known = F.col("patient_id").isNotNull()
    active = active_since(F.col("last_appointment_date"), ctx)
    counts = master.agg(
        F.count_if(known & active).alias("ACTIVE"),
        F.count_if(known & ~active).alias("INACTIVE"),
    )
    return counts.select(F.inline(F.array(
        F.struct(F.lit("ACTIVE").alias("activity"), F.col("ACTIVE").alias("patient_count")),
        F.struct(F.lit("INACTIVE").alias("activity"), F.col("INACTIVE").alias("patient_count")),
    )))


def _paired_with_master(master: DataFrame, financial: DataFrame, master_cols: list[str]) -> DataFrame:
    """Financial rows of clean patients, each with the named master columns.
    Both sides hold at most one row per non-NULL patient id."""
    return financial.drop("state").join(master.select("patient_id", *master_cols), "patient_id", "inner")


def exec_by_state(master: DataFrame, financial: DataFrame) -> DataFrame:
    pairs = _paired_with_master(master.filter(F.col("state").isNotNull()), financial,
                                ["state", "total_appointments"])
    return pairs.groupBy("state").agg(
        F.count_distinct("patient_id").alias("patient_count"),
        F.sum("total_appointments").alias("total_appointments"),
        _whole(exact_sum(F.col("total_treatment_cost"))).alias("total_revenue_inr"),
        _whole(exact_avg(F.col("total_treatment_cost"))).alias("avg_treatment_cost_inr"),
    ).orderBy(F.col("total_revenue_inr").desc_nulls_last(), "state")


def _financial_tile(financial: DataFrame, extra: list[Column]) -> DataFrame:
    return financial.agg(
        _whole(exact_sum(F.col("total_treatment_cost"))).alias("total_revenue_inr"),
        _whole(exact_avg(F.col("total_treatment_cost"))).alias("avg_treatment_cost_inr"),
        round_half_up(exact_avg(F.col("insurance_coverage_pct")) / F.lit(100), 4).alias("avg_insurance_pct"),
        *extra,
    )


def exec_kpi_fin(financial: DataFrame) -> DataFrame:
    return _financial_tile(financial, [])


def fin_kpi(financial: DataFrame) -> DataFrame:
    return _financial_tile(financial, [
        F.sum("paid_bills").alias("total_paid_bills"),
        F.sum("total_bills").alias("total_bills"),
        F.sum("upi_payments").alias("total_upi_payments"),
        F.sum("cash_payments").alias("total_cash_payments"),
    ])


# Clinical --------------------------------------------------------------------

def report_top_diseases(master: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` most common primary diseases; the share is of all diseased
    patients, taken before the limit."""
    ranked = disease_counts(master).select("primary_disease", "patient_count", F.col("pct").alias("pct_of_total"))
    return top_k(ranked, k, [F.col("patient_count").desc(), F.col("primary_disease").asc()])


def clin_disease_dist(master: DataFrame, k: int = 10) -> DataFrame:
    ranked = disease_counts(master).select("primary_disease", "patient_count")
    return top_k(ranked, k, [F.col("patient_count").desc(), F.col("primary_disease").asc()])


def clin_unique_diseases(master: DataFrame, k: int = 10) -> DataFrame:
    """Rows of the top-``k`` disease list: the smaller of ``k`` and the number
    of distinct primary diseases."""
    distinct = master.agg(F.count_distinct("primary_disease").alias("n"))
    return distinct.select(F.least(F.col("n"), F.lit(k).cast("long")).alias("unique_diseases"))


def report_risk_categories(risk: DataFrame) -> DataFrame:
    return risk.groupBy("risk_category").agg(
        F.count("patient_id").alias("patient_count"),
        round_half_up(F.avg(F.col("overall_risk_score").cast("decimal(38,0)")), 2).alias("avg_risk_score"),
    ).orderBy(F.col("avg_risk_score").desc_nulls_last(), "risk_category")


def report_lab_abnormality(clinical: DataFrame, k: int = 50) -> DataFrame:
    abnormal = F.col("above_normal_count") + F.col("below_normal_count")
    rows = clinical.select(
        "patient_id", "total_lab_tests", "above_normal_count", "below_normal_count",
        round_half_up(pct(abnormal, F.col("total_lab_tests")), 2).alias("abnormality_rate_pct"),
        "lab_risk_flag",
    )
    return top_k(rows, k, [F.col("abnormality_rate_pct").desc_nulls_last(), F.col("patient_id").asc_nulls_last()])


def report_adherence(adherence: DataFrame) -> DataFrame:
    return adherence_by_disease(adherence).select(
        "disease", "patient_count",
        F.col("avg_adherence_pct").alias("avg_adherence_rate"),
        F.col("total_cost").alias("total_medicine_cost"),
    )


def _named_disease(adherence: DataFrame) -> DataFrame:
    return adherence.filter(F.col("disease").isNotNull() & (F.col("disease") != F.lit("")))


def clin_kpi_adherence(adherence: DataFrame) -> DataFrame:
    return _named_disease(adherence).agg(
        round_half_up(exact_avg(F.col("adherence_rate")) / F.lit(100), 4).alias("avg_adherence_rate")
    )


def clin_adherence_detail(adherence: DataFrame) -> DataFrame:
    return _named_disease(adherence).groupBy("disease").agg(
        F.count_distinct("patient_id").alias("patient_count"),
        round_half_up(exact_avg(F.col("adherence_rate")) / F.lit(100), 4).alias("avg_adherence_rate"),
        _whole(exact_sum(F.col("total_medicine_cost"))).alias("total_medicine_cost"),
    ).orderBy(F.col("avg_adherence_rate").asc_nulls_first(), "disease")


def clin_kpi_lab(clinical: DataFrame) -> DataFrame:
    known = F.col("patient_id").isNotNull()
    return clinical.agg(
        F.count("patient_id").alias("total_patients"),
        F.sum("unique_diseases").alias("total_disease_records"),
        round_half_up(to_dec(lab_abnormality_rate(clinical)) / F.lit(100), 4).alias("lab_abnormality_pct"),
        F.count_if(known & F.col("lab_risk_flag")).alias("lab_risk_patients"),
        F.sum("active_med_count").alias("total_active_medications"),
    )


def report_high_risk(risk: DataFrame) -> DataFrame:
    """HIGH_RISK patients with factors, appointments and unrounded cost. The
    risk mart carries the master's measures, so no second join is needed."""
    return high_risk_rows(risk).select(
        "patient_id", "risk_category", "overall_risk_score", "age_risk", "lab_risk", "financial_risk",
        "total_appointments", "total_treatment_cost",
    ).orderBy(F.col("overall_risk_score").desc(), F.col("patient_id").asc())


def clin_risk_detail(risk: DataFrame, k: int = 50) -> DataFrame:
    rows = risk.filter(F.col("patient_id").isNotNull()).select(
        "patient_id", "risk_category", "overall_risk_score", "age_risk", "lab_risk", "financial_risk",
        "total_appointments", _whole(F.col("total_treatment_cost")).alias("total_treatment_cost"),
    )
    return top_k(rows, k, [F.col("overall_risk_score").desc(), F.col("patient_id").asc()])


def report_lab_trend(lab: DataFrame) -> DataFrame:
    abnormal = F.col("lab_status").isin("BELOW_NORMAL", "ABOVE_NORMAL")
    return lab.groupBy(F.date_format(F.col("booking_date"), "yyyy-MM").alias("month")).agg(
        F.count("serial_number").alias("total_tests"),
        F.count_if(abnormal).alias("abnormal_tests"),
    ).orderBy(F.col("month").asc_nulls_first())


# Operational -----------------------------------------------------------------

def _doctor_order() -> list[Column]:
    return [F.col("total_appointments").desc(), *_asc(*DOCTOR_GRAIN)]


def _doctor_rows(doctors: DataFrame, digits: int) -> DataFrame:
    return doctors.select(
        *DOCTOR_GRAIN, "total_appointments", "unique_patients",
        round_half_up(F.col("avg_charge_inr"), digits).alias("avg_charge_inr"),
        round_half_up(F.col("total_revenue_inr"), digits).alias("total_revenue_inr"),
    )


_DOCTOR_REPORT = ("doctor_name", "department", "total_appointments", "unique_patients",
                  "avg_charge_inr", "total_revenue_inr")


def report_doctors(doctors: DataFrame) -> DataFrame:
    return _doctor_rows(doctors, 2).orderBy(*_doctor_order()).select(*_DOCTOR_REPORT)


def op_doctor_perf(doctors: DataFrame, k: int = 15) -> DataFrame:
    return top_k(_doctor_rows(doctors, 0), k, _doctor_order()).select(*_DOCTOR_REPORT)


def op_revenue_by_doctor(doctors: DataFrame, k: int = 12) -> DataFrame:
    rows = doctors.filter(F.col("total_revenue_inr").isNotNull()).select(
        *DOCTOR_GRAIN, "total_appointments", F.col("total_revenue_inr").alias("_revenue"),
        _whole(F.col("total_revenue_inr")).alias("total_revenue_inr"),
    )
    return top_k(rows, k, [F.col("_revenue").desc(), *_asc(*DOCTOR_GRAIN)]).select(
        "doctor_name", "total_revenue_inr", "total_appointments"
    )


def report_departments(doctors: DataFrame) -> DataFrame:
    return doctors.groupBy("department").agg(
        F.sum("total_appointments").alias("total_appointments"),
        F.count_distinct("doctore_id").alias("doctor_count"),
        round_half_up(F.avg(F.col("total_appointments").cast("decimal(38,0)")), 1).alias("avg_appts_per_doctor"),
    ).orderBy(F.col("total_appointments").desc(), F.col("department").asc_nulls_last())


def op_by_dept(doctors: DataFrame) -> DataFrame:
    return doctors.groupBy("department").agg(
        F.sum("total_appointments").alias("total_appointments"),
        F.count_distinct("doctore_id").alias("doctor_count"),
        F.sum("unique_patients").alias("total_patients"),
    ).orderBy(F.col("total_appointments").desc(), F.col("department").asc_nulls_last())


def op_avg_appts_per_dept(doctors: DataFrame) -> DataFrame:
    per_dept = doctors.groupBy("department").agg(F.sum("total_appointments").alias("total_appointments"))
    return per_dept.agg(F.avg("total_appointments").alias("avg_appts_per_dept"))


def report_busiest_department(doctors: DataFrame) -> DataFrame:
    per_dept = doctors.groupBy("department").agg(F.sum("total_appointments").alias("total_appointments"))
    return top_k(per_dept, 1, [F.col("total_appointments").desc(), F.col("department").asc_nulls_last()])


def op_kpi(doctors: DataFrame) -> DataFrame:
    return doctors.agg(
        F.count_distinct("doctor_name").alias("total_doctors"),
        F.count_distinct("department").alias("total_departments"),
        F.sum("total_appointments").alias("total_appointments"),
        F.sum("unique_patients").alias("total_unique_patients"),
        _whole(exact_sum(F.col("total_revenue_inr"))).alias("total_revenue_inr"),
    )


# Financial -------------------------------------------------------------------

def _out_of_pocket() -> Column:
    return to_dec(F.col("total_treatment_cost")) - to_dec(F.col("total_insurance_coverage"))


def report_insurance(financial: DataFrame) -> DataFrame:
    rows = financial.select(
        "patient_id", "state",
        round_half_up(F.col("total_treatment_cost"), 2).alias("total_cost"),
        round_half_up(F.col("total_insurance_coverage"), 2).alias("total_covered"),
        round_half_up(_out_of_pocket(), 2).alias("out_of_pocket"),
        round_half_up(F.col("insurance_coverage_pct"), 2).alias("coverage_pct"),
    )
    return rows.orderBy(F.col("out_of_pocket").desc_nulls_last(), *_asc("patient_id", "state"))


def fin_patient_detail(master: DataFrame, financial: DataFrame, k: int = 50) -> DataFrame:
    pairs = _paired_with_master(master, financial, ["state"])
    rows = pairs.select(
        "patient_id", "state",
        _whole(F.col("total_treatment_cost")).alias("total_cost"),
        _whole(F.col("total_insurance_coverage")).alias("insurance_covered"),
        _whole(_out_of_pocket()).alias("out_of_pocket"),
        round_half_up(F.col("insurance_coverage_pct"), 2).alias("coverage_pct"),
        "upi_payments", "cash_payments", "paid_bills", "total_bills",
    )
    return top_k(rows, k, [F.col("out_of_pocket").desc_nulls_last(), F.col("patient_id").asc()])


def fin_by_state(master: DataFrame, financial: DataFrame) -> DataFrame:
    pairs = _paired_with_master(master.filter(F.col("state").isNotNull()), financial, ["state"])
    return pairs.groupBy("state").agg(
        F.count_distinct("patient_id").alias("patient_count"),
        _whole(exact_sum(F.col("total_treatment_cost"))).alias("total_revenue_inr"),
        _whole(exact_avg(F.col("total_treatment_cost"))).alias("avg_treatment_cost_inr"),
        round_half_up(exact_avg(F.col("insurance_coverage_pct")) / F.lit(100), 4).alias("avg_insurance_pct"),
        F.sum("paid_bills").alias("paid_bills"),
        F.sum("total_bills").alias("total_bills"),
    ).orderBy(F.col("total_revenue_inr").desc_nulls_last(), "state")


def fin_rev_trend(master: DataFrame, financial: DataFrame) -> DataFrame:
    seen = master.filter(F.col("last_appointment_date").isNotNull())
    pairs = _paired_with_master(seen, financial, ["last_appointment_date"])
    return pairs.groupBy(month_start_ts(F.col("last_appointment_date")).alias("revenue_month")).agg(
        _whole(exact_sum(F.col("total_treatment_cost"))).alias("monthly_revenue"),
        F.count_distinct("patient_id").alias("patient_count"),
    ).orderBy("revenue_month")


def report_payment_modes(financial: DataFrame) -> DataFrame:
    """Exactly two rows (UPI, CASH) from one aggregate."""
    sums = financial.agg(F.sum("upi_payments").alias("UPI"), F.sum("cash_payments").alias("CASH"))
    return sums.select(F.inline(F.array(
        F.struct(F.lit("UPI").alias("payment_mode"), F.col("UPI").alias("transaction_count")),
        F.struct(F.lit("CASH").alias("payment_mode"), F.col("CASH").alias("transaction_count")),
    )))


def report_revenue_trend(billing: DataFrame) -> DataFrame:
    return billing.groupBy(F.date_format(F.col("payment_date"), "yyyy-MM").alias("month")).agg(
        round_half_up(exact_sum(F.col("treatment_cost")), 2).alias("monthly_revenue"),
        F.count("bill_id").alias("bill_count"),
    ).orderBy(F.col("month").asc_nulls_first())


def report_billing_status(billing: DataFrame) -> DataFrame:
    return billing.groupBy("payment_status").agg(
        F.count(F.lit(1)).alias("bill_count"),
        round_half_up(exact_sum(F.col("treatment_cost")), 2).alias("total_amount"),
    ).orderBy(F.col("payment_status").asc_nulls_first())


def report_top_insurers(billing: DataFrame, k: int = 10) -> DataFrame:
    per = billing.filter(F.col("insurence_provider").isNotNull()).groupBy(
        F.col("insurence_provider").alias("insurance_provider")
    ).agg(
        exact_sum(F.col("insurance_coverage")).alias("_covered"),
        F.count(F.lit(1)).alias("bill_count"),
        F.count_distinct("patient_id").alias("patient_count"),
    )
    rows = per.select(
        "insurance_provider", round_half_up(F.col("_covered"), 2).alias("covered_amount"),
        "bill_count", "patient_count", "_covered",
    )
    return top_k(rows, k, [F.col("_covered").desc_nulls_last(), F.col("insurance_provider").asc()]).drop("_covered")

