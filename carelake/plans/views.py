"""Reporting views and catalog KPIs over the gold marts.

All inputs are marts (one row per patient, bill-payer, doctor row or
patient-disease pair), so every aggregate here runs a partial step per input
partition and shuffles at most one row per group and partition. Whole-table
shares (``patient_count / total``) use a window over the already-grouped rows,
whose size is bounded by the number of categories, never by the data.

Money is summed and averaged exactly (``exact_sum``/``exact_avg``) and rounded
half up, so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.context import RunContext
from carelake.functions import exact_avg, exact_sum, pct, round_half_up, to_dec

HIGH_RISK = "HIGH_RISK"


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Put one-row aggregates with distinct column names next to each other.

    Each frame contributes its own columns and NULL elsewhere; a ``max`` per
    column then folds the rows into one. No join is needed, and a NULL value
    stays NULL because every other row is NULL in that column too.
    """
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])


def active_since(last_visit: Column, ctx: RunContext, days: int = 90) -> Column:
    """TRUE when the last visit is on or after ``as_of - days``; NULL dates never count."""
    return F.coalesce(last_visit >= F.date_sub(ctx.as_of_col, days), F.lit(False))


def disease_counts(master: DataFrame) -> DataFrame:
    """Distinct patients per non-NULL primary disease, with the share of all
    diseased patients (``pct``, rounded half up to 2 decimals)."""
    grouped = master.filter(F.col("primary_disease").isNotNull()).groupBy("primary_disease").agg(
        F.count_distinct("patient_id").alias("patient_count"),
        exact_avg(F.col("total_treatment_cost")).cast("double").alias("avg_treatment_cost"),
    )
    total = F.sum("patient_count").over(Window.partitionBy())
    return grouped.withColumn("pct", round_half_up(pct(F.col("patient_count"), total), 2))


def vw_patient_overview(risk: DataFrame) -> DataFrame:
    """One row per clean patient with its measures and risk score; the disease
    shown is the patient feed's own ``diease_name``. The risk mart holds one
    row per master row with every master column, so the view is a projection
    of it rather than a join of the master with itself."""
    return risk.select(
        "patient_id", "patient_name", "sex", "state", "age",
        F.col("diease_name").alias("primary_disease"),
        "total_appointments", "last_appointment_date", "unique_diagnoses", "active_medications",
        "total_lab_tests", "abnormal_lab_count", "total_treatment_cost", "total_insurance_coverage",
        "risk_category", "overall_risk_score",
    )


def executive_figures(master: DataFrame, ctx: RunContext) -> DataFrame:
    """Patients, patients active in 90 days, appointments, revenue and mean
    cost over the master, money rounded half up to 2 decimals. ``patient_id``
    is the master's key, so counting ids counts distinct patients."""
    return master.agg(
        F.count("patient_id").alias("total_patients"),
        F.count_if(F.col("patient_id").isNotNull() & active_since(F.col("last_appointment_date"), ctx))
        .alias("active_patients"),
        F.sum("total_appointments").alias("total_appointments"),
        round_half_up(exact_sum(F.col("total_treatment_cost")), 2).alias("total_revenue_inr"),
        round_half_up(exact_avg(F.col("total_treatment_cost")), 2).alias("avg_treatment_cost_inr"),
    )


def vw_executive_kpis(master: DataFrame, ctx: RunContext) -> DataFrame:
    return executive_figures(master, ctx).select(
        "total_patients", "active_patients", "total_appointments", "total_revenue_inr", "avg_treatment_cost_inr"
    )


def vw_disease_prevalence(master: DataFrame) -> DataFrame:
    return disease_counts(master).select(
        "primary_disease", "patient_count", F.col("pct").alias("prevalence_pct"), "avg_treatment_cost"
    )


def high_risk_rows(risk: DataFrame) -> DataFrame:
    return risk.filter(F.col("risk_category") == F.lit(HIGH_RISK))


def vw_high_risk_patients(risk: DataFrame) -> DataFrame:
    """HIGH_RISK patients with name, age, state, cost and abnormal count.
    The risk mart carries every master column of the same patient (one risk
    row per master row), so they are read from it instead of joining the
    master again."""
    return high_risk_rows(risk).select(
        "patient_id", "patient_name", "age", "state", "risk_category", "overall_risk_score",
        "age_risk", "lab_risk", "financial_risk", "total_treatment_cost", "abnormal_lab_count",
    ).orderBy(F.col("overall_risk_score").desc(), F.col("patient_id").asc())


def vw_doctor_revenue(doctors: DataFrame) -> DataFrame:
    # Revenue in cents over patients in cents: one division of exact integers.
    per_patient = F.try_divide(
        (to_dec(F.col("total_revenue_inr")) * F.lit(100)).cast("double"),
        (F.col("unique_patients") * F.lit(100)).cast("double"),
    )
    return doctors.select(
        "doctor_name", "department", "total_appointments", "unique_patients",
        round_half_up(F.col("avg_charge_inr"), 2).alias("avg_charge_inr"),
        round_half_up(F.col("total_revenue_inr"), 2).alias("total_revenue_inr"),
        round_half_up(per_patient, 2).alias("revenue_per_patient"),
        F.col("total_revenue_inr").alias("_revenue"),
        "doctore_id",
    ).orderBy(
        F.col("_revenue").desc_nulls_last(), "doctore_id", "doctor_name", "department"
    ).drop("_revenue", "doctore_id")


def adherence_by_disease(adherence: DataFrame) -> DataFrame:
    """Per disease text (NULL one group): distinct patients, mean of the
    already-rounded adherence rates, total medicine cost; lowest adherence first."""
    return adherence.groupBy("disease").agg(
        F.count_distinct("patient_id").alias("patient_count"),
        round_half_up(exact_avg(F.col("adherence_rate")), 2).alias("avg_adherence_pct"),
        round_half_up(exact_sum(F.col("total_medicine_cost")), 2).alias("total_cost"),
    ).orderBy(F.col("avg_adherence_pct").asc_nulls_first(), F.col("disease").asc_nulls_first())


def vw_medication_adherence(adherence: DataFrame) -> DataFrame:
    return adherence_by_disease(adherence)


# Catalog KPIs ----------------------------------------------------------------

def kpi_headline(risk: DataFrame, ctx: RunContext) -> DataFrame:
    """Patients, active patients, appointments and the HIGH_RISK count, in one
    pass over the risk mart (one row per master row, master columns included)."""
    return risk.agg(
        F.count("patient_id").alias("total_patients"),
        F.count_if(F.col("patient_id").isNotNull() & active_since(F.col("last_appointment_date"), ctx))
        .alias("active_patients"),
        F.sum("total_appointments").alias("total_appointments"),
        F.count_if(F.col("patient_id").isNotNull() & (F.col("risk_category") == F.lit(HIGH_RISK)))
        .alias("high_risk_count"),
    )


def kpi_financial(financial: DataFrame) -> DataFrame:
    return financial.agg(
        round_half_up(exact_sum(F.col("total_treatment_cost")), 2).alias("total_revenue"),
        round_half_up(exact_avg(F.col("total_treatment_cost")), 2).alias("avg_treatment_cost_inr"),
        round_half_up(exact_avg(F.col("insurance_coverage_pct")), 2).alias("avg_insurance_coverage_pct"),
        round_half_up(pct(F.sum("upi_payments"), F.sum("total_bills")), 2).alias("upi_share"),
    )


def lab_abnormality_rate(clinical: DataFrame) -> Column:
    """Aggregate: abnormal results * 100 / tests over clinical rows, rounded half
    up to 2 decimals; NULL when there are no tests."""
    abnormal = F.sum(F.col("above_normal_count") + F.col("below_normal_count"))
    return round_half_up(pct(abnormal, F.sum("total_lab_tests")), 2)


def kpi_clinical_rates(adherence: DataFrame, clinical: DataFrame) -> DataFrame:
    adh = adherence.agg(
        round_half_up(exact_avg(F.col("adherence_rate")), 2).alias("overall_adherence_rate_pct")
    )
    lab = clinical.agg(lab_abnormality_rate(clinical).alias("lab_abnormality_rate_pct"))
    return side_by_side(adh, lab)


def kpi_doctor_counts(doctors: DataFrame) -> DataFrame:
    return doctors.agg(
        F.count_distinct("doctore_id").alias("total_doctors"),
        round_half_up(F.avg(F.col("unique_patients").cast("decimal(38,0)")), 1).alias("avg_patients_per_doctor"),
    )


def kpi_disease_distribution(master: DataFrame) -> DataFrame:
    return disease_counts(master).select("primary_disease", "patient_count", "pct").orderBy(
        F.col("patient_count").desc(), F.col("primary_disease").asc()
    )


def kpi_revenue_by_state(financial: DataFrame) -> DataFrame:
    return financial.groupBy("state").agg(
        round_half_up(exact_sum(F.col("total_treatment_cost")), 2).alias("total_revenue_inr")
    ).orderBy(F.col("total_revenue_inr").desc_nulls_last(), F.col("state").asc_nulls_first())


def kpi_doctor_workload(doctors: DataFrame) -> DataFrame:
    return doctors.orderBy(
        F.col("total_appointments").desc(), "doctore_id", "doctor_name", "department"
    ).select("doctor_name", "department", "total_appointments", "unique_patients")


def kpi_risk_counts(distribution: DataFrame) -> DataFrame:
    return distribution.select("risk_category", "patient_count").orderBy(
        F.col("patient_count").desc(), "risk_category"
    )


def kpi_avg_out_of_pocket(financial: DataFrame) -> DataFrame:
    cost, covered = F.col("total_treatment_cost"), F.col("total_insurance_coverage")
    both = financial.filter(cost.isNotNull() & covered.isNotNull())
    return both.agg(
        round_half_up(F.avg(F.col("total_treatment_cost").cast("decimal(38,6)")
                            - F.col("total_insurance_coverage").cast("decimal(38,6)")), 2)
        .alias("avg_out_of_pocket")
    )


def kpi_case_counts(clinical: DataFrame, diagnosis: DataFrame) -> DataFrame:
    cases = clinical.agg(
        F.count_if(F.col("patient_id").isNotNull() & (F.col("active_med_count") > 0)).alias("active_cases"),
        F.sum("total_diagnoses").alias("total_diagnoses"),
    )
    diseases = diagnosis.agg(F.count_distinct("disease_name").alias("distinct_diseases"))
    return side_by_side(cases, diseases)


# Thresholds of the KPIs that carry a traffic light. ``higher`` KPIs are worse
# when large; ``lower`` ones when small. Bounds are inclusive.
KPI_THRESHOLDS = (
    ("high_risk_count", "higher", None, 100.0),
    ("lab_abnormality_rate_pct", "higher", 20.0, 40.0),
    ("overall_adherence_rate_pct", "lower", 70.0, 50.0),
)


def kpi_status(headline: DataFrame, rates: DataFrame) -> DataFrame:
    """Three rows (kpi_name, value, status) from one-row KPI frames."""
    wide = side_by_side(
        headline.select("high_risk_count"),
        rates.select("lab_abnormality_rate_pct", "overall_adherence_rate_pct"),
    )
    long = wide.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("kpi_name"), F.col(name).cast("double").alias("value"))
        for name, *_ in KPI_THRESHOLDS
    ])))
    status = None
    for name, direction, warning, critical in KPI_THRESHOLDS:
        v = F.col("value")
        worse = (lambda bound: v >= bound) if direction == "higher" else (lambda bound: v <= bound)
        rule = F.when(v.isNull(), "UNKNOWN").when(worse(critical), "CRITICAL")
        if warning is not None:
            rule = rule.when(worse(warning), "WARNING")
        rule = rule.otherwise("OK")
        cond = F.col("kpi_name") == name
        status = F.when(cond, rule) if status is None else status.when(cond, rule)
    return long.select("kpi_name", "value", status.alias("status"))
