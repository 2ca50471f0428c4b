"""Dashboard filters and a shareable patient master.

Filters are plain transforms (``carelake.operators.filters``) bound here to
the marts and silver tables the dashboards offer them on.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.context import RunContext
from carelake.functions import email_domain_only, keep_last_chars
from carelake.operators.filters import ALL, date_range, distinct_values, having_any, multi_select, number_values, single_select


def filter_options(master: DataFrame, doctors: DataFrame, billing: DataFrame) -> DataFrame:
    """Selectable values per filter with their position (code-point order,
    NULL first). Each filter reads only the distinct values of one column."""
    values = (
        distinct_values(master, "state", "state")
        .unionByName(distinct_values(master, "disease", "primary_disease", keep_null=False))
        .unionByName(distinct_values(doctors, "department", "department"))
        .unionByName(distinct_values(doctors, "doctor", "doctor_name"))
        .unionByName(distinct_values(billing, "insurance_provider", "insurence_provider"))
    )
    return number_values(values)


def filter_master(
    master: DataFrame,
    ctx: RunContext,
    states: Iterable[str | None] | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Clean patients in the chosen states whose last appointment lies in
    [start, end] (default: the 90 days up to ``as_of``)."""
    end = ctx.as_of if end is None else end
    start = ctx.as_of - dt.timedelta(days=90) if start is None else start
    rows = master.select("patient_id", "state", "last_appointment_date")
    return date_range(multi_select(rows, "state", states), "last_appointment_date", start, end)


def filter_cohort(
    risk: DataFrame,
    appointment: DataFrame,
    billing: DataFrame,
    sexes: Iterable[str] | None = None,
    risk_categories: Iterable[str] | None = None,
    diseases: Iterable[str] | None = None,
    departments: Iterable[str] | None = None,
    payment_modes: Iterable[str] | None = None,
) -> DataFrame:
    """Clean patients who pass all of the dashboards' filters; ``None`` selects
    everyone, also those with NULL or without appointments or bills.

    ``risk`` has the master's columns and the risk category. A patient passes
    the department and payment filters with any one appointment or bill, and
    keeps the measures over all of them.
    """
    rows = multi_select(multi_select(multi_select(risk, "sex", sexes), "risk_category", risk_categories), "primary_disease", diseases)
    rows = having_any(rows, "patient_id", appointment, "department", departments)
    rows = having_any(rows, "patient_id", billing, "payment_mode", payment_modes)
    return rows.select("patient_id", "sex", "risk_category", "primary_disease", "total_appointments", "total_treatment_cost")


def filter_lab_status(lab: DataFrame, status: str = ALL) -> DataFrame:
    rows = lab.select("serial_number", "patient_id", "lab_test_name", "lab_status")
    return single_select(rows, "lab_status", status)


def mask_pii(master: DataFrame) -> DataFrame:
    """The master without name and address, email reduced to its domain and
    contact to its last four characters."""
    return master.select(
        "patient_id", "sex", "state", "age",
        email_domain_only(F.col("email")).alias("email"),
        keep_last_chars(F.col("contact")).alias("contact"),
        "total_appointments", "last_appointment_date", "primary_disease", "total_treatment_cost",
    )


def master_with_contact(master: DataFrame, bronze_patient: DataFrame) -> DataFrame:
    """The master's main columns with how each patient prefers to be contacted,
    from the current patient row; NULL where its file had no such column."""
    preferred = F.col("preferred_contact") if "preferred_contact" in bronze_patient.columns else F.lit(None).cast("string")
    contact = bronze_patient.select("patient_id", preferred.alias("preferred_contact"))
    return master.join(contact, "patient_id", "left").select(
        "patient_id", "patient_name", "sex", "state", "age", "email", "address", "total_appointments",
        "last_appointment_date", "primary_disease", "active_medications", "total_lab_tests", "abnormal_lab_count",
        "total_treatment_cost", "total_insurance_coverage", "preferred_contact",
    )
