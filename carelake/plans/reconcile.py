"""Reports that compare tables with each other or with their own past: the
versions of patient records, visits against bills, prescriptions against the
calendar, and where every delivered row went."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.context import RunContext
from carelake.feeds import PATIENT, Feed
from carelake.functions import exact_sum, pct, round_half_up
from carelake.operators.dedup import latest_per_key
from carelake.operators.quality import Rule, rule_column, rules_for
from carelake.plans.silver import carried, standardize


def patient_versions(bronze_rows: DataFrame) -> DataFrame:
    """Every state that a patient's record has had, with its period of validity.

    ``bronze_rows`` holds trimmed raw rows. Of rows that arrived together under
    one id, the one that bronze prefers counts. A row starts a version if any
    business column differs from the row before. A patient has at most one row
    per delivery by then, so the window's groups are bounded.
    """
    business = [c for c in PATIENT.columns if c not in PATIENT.keys]
    rows = bronze_rows.where(F.col("patient_id").isNotNull())
    rows = latest_per_key(rows, ("patient_id", "ingestion_timestamp"), ("record_hash",))
    in_time = Window.partitionBy("patient_id").orderBy("ingestion_timestamp")
    rows = rows.withColumn("_before", F.lag(F.struct(*business)).over(in_time))
    differing = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("_before")[c]), F.lit(c)) for c in business]))
    starts = rows.withColumn("_changed", differing).where(F.col("_before").isNull() | (F.size("_changed") > 0))
    return starts.select(
        "patient_id",
        F.row_number().over(in_time).alias("version_no"),
        F.col("ingestion_timestamp").alias("valid_from"),
        F.lead("ingestion_timestamp").over(in_time).alias("valid_to"),
        F.when(F.col("_before").isNotNull(), F.array_join("_changed", ",")).alias("changed_columns"),
        "patient_name", "state", "age", "contact", "email", "address",
    )


def visit_billing_match(appointment: DataFrame, billing: DataFrame, bronze_billing: DataFrame) -> DataFrame:
    """Visits without a bill and bills without a visit, per department and month.

    Bills are added up per visit and patient before any join, so a visit with
    very many bills moves few rows.
    """
    cost = F.col("treatment_cost")
    per_patient = billing.where("appointment_id is not null").groupBy("appointment_id", F.col("patient_id").alias("billed_patient")).agg(
        F.count(F.lit(1)).alias("n"), exact_sum(cost).alias("amount")
    )
    visits = appointment.select("appointment_id", "patient_id", "department", F.date_format("booking_date", "yyyy-MM").alias("month"))
    other = F.when(~F.col("billed_patient").eqNullSafe(F.col("patient_id")), F.col("n")).otherwise(0)
    billed = per_patient.join(visits.select("appointment_id", "patient_id"), "appointment_id").groupBy("appointment_id").agg(
        F.sum("n").alias("bills"), F.sum("amount").alias("amount"), F.sum(other).alias("other_patient_bills")
    )
    faulty = bronze_billing.select("appointment_id").where("appointment_id is not null").distinct().withColumn("faulty", F.lit(True))
    finding = F.when(F.col("bills").isNotNull(), "BILLED").when(F.col("faulty"), "FAULTY_BILL").otherwise("UNBILLED")
    of_visits = visits.join(billed, "appointment_id", "left").join(faulty, "appointment_id", "left").groupBy(
        finding.alias("finding"), "department", "month"
    ).agg(F.count(F.lit(1)).alias("visits"), F.sum("bills").alias("bills"), F.sum("amount").alias("amount"), F.sum("other_patient_bills").alias("other_patient_bills"))
    without_visit = billing.groupBy("appointment_id", F.date_format("payment_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), exact_sum(cost).alias("amount")
    ).join(visits.select("appointment_id"), "appointment_id", "left_anti").groupBy("month").agg(F.sum("n").alias("bills"), F.sum("amount").alias("amount"))
    found = of_visits.unionByName(without_visit.withColumn("finding", F.lit("NO_VISIT")), allowMissingColumns=True)

    def or_zero(column: str, kind: str) -> Column:
        return F.coalesce(F.col(column).cast(kind), F.lit(0).cast(kind))

    return found.select(
        "finding", "department", "month", or_zero("visits", "long").alias("visits"), or_zero("bills", "long").alias("bills"),
        or_zero("amount", "double").alias("billed_amount"), or_zero("other_patient_bills", "long").alias("other_patient_bills"),
    )


def medication_coverage(medication: DataFrame, ctx: RunContext, days: int = 365) -> DataFrame:
    """Per patient and disease, the days of the year up to the run's date on
    which some prescription ran, and the longest time without one.

    Prescriptions that start on the same day of the year are reduced to the
    longest first, which leaves at most one row per day and group.
    """
    today = F.unix_date(ctx.as_of_col)
    year = today - (days - 1)
    start, end = F.unix_date("start_date"), F.unix_date("end_date")
    valid = medication.where((F.col("start_date") <= ctx.as_of_col) & F.coalesce(F.col("end_date") >= F.col("start_date"), F.col("end_date").isNull()))
    group = ["patient_id", "disease"]
    spans = valid.groupBy(*group, F.greatest(start, year).alias("start")).agg(
        # A prescription that ended before the year covers none of its days, but tells that the period began earlier.
        F.max(F.greatest(F.least(F.coalesce(end, today), today), year - 1)).alias("end")
    )
    earlier = Window.partitionBy(*group).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("covered_to", F.coalesce(F.max("end").over(earlier), F.col("start") - 1))
    first_new = F.greatest(F.col("start"), F.col("covered_to") + 1)
    found = spans.groupBy(*group).agg(
        (today - F.min("start") + 1).alias("period_days"),
        F.sum(F.greatest(F.col("end") - first_new + 1, F.lit(0))).cast("int").alias("covered_days"),
        F.greatest(F.max(F.col("start") - F.col("covered_to") - 1), today - F.max("end"), F.lit(0)).alias("longest_gap_days"),
    ).where("covered_days > 0")
    share = round_half_up(pct(F.col("covered_days"), F.col("period_days")), 2)
    return found.select(*group, "period_days", "covered_days", share.alias("coverage_pct"), "longest_gap_days")


LOAD_DATE = carried("load_date")
FAILED_RULES = "failed_rules"


def rule_outcomes(bronze: DataFrame, feed: Feed, rules: list[Rule], ctx: RunContext) -> DataFrame:
    """The feed's standardized rows with their load date, the ids of the rules
    that they don't pass, and whether the rejection log has them."""
    ruled = rules_for(rules, feed.silver_table)
    rows = standardize(bronze.withColumn(LOAD_DATE, F.col("load_date")), feed, ctx)
    failed = [F.when(~F.coalesce(rule_column(r, ctx), F.lit(False)), F.lit(r.rule_id)) for r in ruled]
    false = reduce(Column.__or__, [F.coalesce(~rule_column(r, ctx), F.lit(False)) for r in ruled], F.lit(False))
    failed_ids = F.array_compact(F.array(*failed)) if failed else F.array().cast("array<string>")
    return rows.withColumns({FAILED_RULES: failed_ids, "is_logged": false})


def lineage_trace(raw: DataFrame, bronze: DataFrame, outcomes: DataFrame, feed: Feed) -> DataFrame:
    """What became of one feed's raw rows, per load date; every row counts once.

    Counts of the three layers are added up in one aggregate, without a join.
    """
    def counted(rows: DataFrame, date: str, **columns: Column) -> DataFrame:
        return rows.groupBy(F.col(date).alias("load_date")).agg(*[c.alias(n) for n, c in columns.items()])

    every = F.count(F.lit(1))
    removed = F.size(FAILED_RULES) > 0
    layers = [
        counted(raw, "load_date", raw_rows=every),
        counted(bronze, "load_date", current=every),
        counted(outcomes, LOAD_DATE, keyed=every, logged=F.count_if(F.col("is_logged")),
                unlogged=F.count_if(removed & ~F.col("is_logged")), silver_rows=F.count_if(~removed)),
    ]
    names = ("raw_rows", "current", "keyed", "logged", "unlogged", "silver_rows")
    every_layer = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), layers)
    total = every_layer.groupBy("load_date").agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names])
    return total.select(
        F.lit(feed.source).alias("feed"), "load_date", "raw_rows",
        (F.col("raw_rows") - F.col("current")).alias("superseded"), (F.col("current") - F.col("keyed")).alias("unkeyed"),
        "logged", "unlogged", "silver_rows",
    )
