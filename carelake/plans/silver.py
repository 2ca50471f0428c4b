"""Silver layer: typed, standardized and rule-checked entities.

Each ``standardize_*`` function turns bronze rows into the silver shape before
rules (that is the input the rules evaluate and the rejection log reports on);
``build_silver`` then applies the table's declarative rules.

Text rules shared by all entities: dates are ``M/d/yyyy`` or ``yyyy-MM-dd``
(``carelake.functions.parse_date``), numbers are plain decimal text
(``carelake.functions.parse_number``); anything else reads as NULL.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake import feeds
from carelake.context import RunContext
from carelake.feeds import Feed
from carelake.functions import digits_only, lower_trim, parse_date, parse_number, upper_trim, whole_number
from carelake.operators.quality import Rule, dq_clean, dq_rejections, rules_for


_CARRIED = "_carried_"


def carried(column: str) -> str:
    """A name under which a bronze column passes through the standardizing functions."""
    return _CARRIED + column


def _carried_columns(bronze: DataFrame) -> list[str]:
    return [c for c in bronze.columns if c.startswith(_CARRIED)]


def standardize_patient(bronze: DataFrame, ctx: RunContext) -> DataFrame:
    return bronze.filter(F.col("patient_id").isNotNull()).select(
        *_carried_columns(bronze),
        "patient_id",
        upper_trim(F.col("patient_name")).alias("patient_name"),
        upper_trim(F.col("sex")).alias("sex"),
        upper_trim(F.col("state")).alias("state"),
        whole_number(F.col("age")).alias("age"),
        "diease_name",
        "doctor_id",
        "doctors_name",
        parse_date(F.col("dob")).alias("dob"),
        digits_only(F.col("contact")).alias("contact"),
        lower_trim(F.col("email")).alias("email"),
        "address",
    )


def standardize_appointment(bronze: DataFrame, ctx: RunContext) -> DataFrame:
    return bronze.filter(F.col("appointment_id").isNotNull()).select(
        *_carried_columns(bronze),
        "appointment_id",
        "patient_id",
        "doctor_name",
        "doctore_id",
        parse_date(F.col("booking_date")).alias("booking_date"),
        upper_trim(F.col("department")).alias("department"),
        lower_trim(F.col("visit_type")).alias("visit_type"),
        "status_y_n",
        # Only the exact text "y" means a kept appointment; Y, yes and empty do not.
        F.col("status_y_n").eqNullSafe(F.lit("y")).alias("status_flag"),
    )


def standardize_diagnosis(bronze: DataFrame, ctx: RunContext) -> DataFrame:
    return bronze.filter(F.col("diagnosis_code").isNotNull()).select(
        *_carried_columns(bronze),
        "record_id",
        "patient_id",
        "doctor_name",
        "doctor_id",
        upper_trim(F.col("disease_name")).alias("disease_name"),
        "diagnosis_description",
        "encounter_id",
        "rank",
        parse_date(F.col("checkup_date")).alias("checkup_date"),
        upper_trim(F.col("diagnosis_code")).alias("diagnosis_code"),
        parse_number(F.col("doctor_charge_inr")).alias("doctor_charge_inr"),
    )


def standardize_medication(bronze: DataFrame, ctx: RunContext) -> DataFrame:
    end_date = parse_date(F.col("end_date"))
    return bronze.select(
        *_carried_columns(bronze),
        "medication_id",
        "doctor_id",
        "patient_id",
        "encounter_id",
        "medication_name",
        "dosage",
        lower_trim(F.col("route")).alias("route"),
        parse_date(F.col("start_date")).alias("start_date"),
        end_date.alias("end_date"),
        "is_active",
        "disease",
        parse_number(F.col("medicine_price")).alias("medicine_price"),
        # Active means not yet ended on the run date; an open or unreadable end is active.
        (end_date.isNull() | (end_date >= ctx.as_of_col)).alias("is_active_flag"),
    )


def standardize_lab(bronze: DataFrame, ctx: RunContext) -> DataFrame:
    result = parse_number(F.col("test_result"))
    low = parse_number(F.col("normal_range_min"))
    high = parse_number(F.col("normal_range_max"))
    return bronze.select(
        *_carried_columns(bronze),
        "serial_number",
        "patient_id",
        "doctor_s_id",
        "lab_test_name",
        "test_result",
        result.alias("test_result_num"),
        low.alias("normal_range_min"),
        high.alias("normal_range_max"),
        parse_date(F.col("booking_date")).alias("booking_date"),
        parse_date(F.col("collect_report_date")).alias("collect_report_date"),
        "collect_report_y_n",
        parse_number(F.col("cost")).alias("cost"),
        # Bounds are inclusive; a NULL result or bound never crosses.
        F.when(result < low, F.lit("BELOW_NORMAL"))
        .when(result > high, F.lit("ABOVE_NORMAL"))
        .otherwise(F.lit("NORMAL"))
        .alias("lab_status"),
    )


def standardize_billing(bronze: DataFrame, ctx: RunContext) -> DataFrame:
    cost = parse_number(F.col("treatment_cost"))
    coverage = parse_number(F.col("insurence_coverage"))
    return bronze.select(
        *_carried_columns(bronze),
        "bill_id",
        "patient_id",
        "patient_name",
        "appointment_id",
        cost.alias("treatment_cost"),
        "insurence_number",
        coverage.alias("insurance_coverage"),
        "payment_status",
        upper_trim(F.col("payment_mode_upi_cash")).alias("payment_mode"),
        parse_date(F.col("payment_date")).alias("payment_date"),
        "insurence_provider",
        # Uninsured bills count as zero coverage; coverage above cost goes negative.
        (cost - F.coalesce(coverage, F.lit(0.0))).alias("out_of_pocket"),
    )


def standardize_patient_history(bronze: DataFrame, ctx: RunContext) -> DataFrame:
    current = parse_date(F.col("current_visit_date"))
    prior = parse_date(F.col("prior_visit_date"))
    return bronze.select(
        *_carried_columns(bronze),
        "appointment_id",
        "patient_id",
        "doctor_name",
        "doctor_id",
        lower_trim(F.col("visit_type")).alias("visit_type"),
        current.alias("current_visit_date"),
        prior.alias("prior_visit_date"),
        F.datediff(current, prior).alias("days_between_visits"),
    )


STANDARDIZERS: dict[str, Callable[[DataFrame, RunContext], DataFrame]] = {
    feeds.PATIENT.name: standardize_patient,
    feeds.APPOINTMENT.name: standardize_appointment,
    feeds.DIAGNOSIS.name: standardize_diagnosis,
    feeds.MEDICATION.name: standardize_medication,
    feeds.LAB.name: standardize_lab,
    feeds.BILLING.name: standardize_billing,
    feeds.HISTORY.name: standardize_patient_history,
}


def standardize(bronze: DataFrame, feed: Feed, ctx: RunContext) -> DataFrame:
    """Bronze rows of ``feed`` in silver shape, before rules."""
    return STANDARDIZERS[feed.name](bronze, ctx)


def build_silver(standardized: DataFrame, feed: Feed, rules: Sequence[Rule], ctx: RunContext) -> DataFrame:
    """Apply the feed's rules; rows where any rule is FALSE or NULL are dropped."""
    return dq_clean(standardized, rules_for(rules, feed.silver_table), ctx)


def rejections(standardized: DataFrame, feed: Feed, rules: Sequence[Rule], ctx: RunContext) -> DataFrame:
    """Rejection-log rows for ``feed``: one per (row, rule) that is FALSE."""
    return dq_rejections(standardized, rules_for(rules, feed.silver_table), ctx)


def with_silver_stamp(silver: DataFrame, ctx: RunContext) -> DataFrame:
    return silver.withColumn("silver_load_timestamp", ctx.run_ts_col)


def documented_mappings(silver_rows: DataFrame, feed: Feed) -> DataFrame:
    """Opt-in extras that the source-to-target mapping documents on top of
    the silver tables: ``disease_name`` for patients, an integer ``rank`` for
    diagnoses, ``doctors_id`` and a boolean ``collect_report_flag`` for labs,
    and ``insurance_number``, ``insurance_provider`` and an upper-case
    ``payment_status`` for bills. Other tables pass through."""
    if feed is feeds.PATIENT:
        return silver_rows.withColumn("disease_name", F.trim(F.col("diease_name")))
    if feed is feeds.DIAGNOSIS:
        rank = F.col("rank")
        return silver_rows.withColumn("rank", F.when(rank.rlike(r"^[+-]?[0-9]+\z"), rank.try_cast("int")))
    if feed is feeds.LAB:
        return silver_rows.withColumns({
            "doctors_id": F.trim(F.col("doctor_s_id")),
            # As for appointments, only the exact text "y" counts.
            "collect_report_flag": F.col("collect_report_y_n").eqNullSafe(F.lit("y")),
        })
    if feed is feeds.BILLING:
        return silver_rows.withColumns({
            "insurance_number": F.trim(F.col("insurence_number")),
            "insurance_provider": F.trim(F.col("insurence_provider")),
            "payment_status": upper_trim(F.col("payment_status")),
        })
    return silver_rows


def documented_extras(tables: dict[str, DataFrame]) -> DataFrame:
    """What the documented mapping adds to patients, diagnoses and labs, as one
    list of (silver_table, record_key, disease_name, rank, doctors_id,
    collect_report_flag); ``tables`` holds their ``documented_mappings``."""
    extras = {
        "disease_name": (("silver_patient", "silver_diagnosis"), "string"),
        "rank": (("silver_diagnosis",), "int"),
        "doctors_id": (("silver_lab",), "string"),
        "collect_report_flag": (("silver_lab",), "boolean"),
    }
    keys = {f.silver_table: f.keys[0] for f in (feeds.PATIENT, feeds.DIAGNOSIS, feeds.LAB)}
    parts = [
        rows.select(
            F.lit(name).alias("silver_table"), F.col(keys[name]).alias("record_key"),
            *[(F.col(c) if name in having else F.lit(None)).cast(kind).alias(c) for c, (having, kind) in extras.items()],
        )
        for name, rows in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)
