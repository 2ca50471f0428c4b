"""Audits and data-quality monitoring.

Counts over several tables are one union of per-table aggregates, so Spark
runs them as one job with a partial count per input partition, instead of one
driver round trip per table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.context import RunContext
from carelake.feeds import APPOINTMENT, BILLING, DELIVERED_AT, DIAGNOSIS, HISTORY, LAB, MEDICATION, Feed
from carelake.functions import parse_date, pct, round_half_up, utc_date
from carelake.operators.quality import Rule, dq_rule_counts, dq_table_counts, passes_all, rules_for
from carelake.sources.store import TableStore

# Day-over-day change in delivered rows above which a feed is flagged, in percent.
DRIFT_LIMIT_PCT = 20.0

# A rule whose rejection rate reaches this percentage fails the gate.
RULE_GATE_PCT = 5.0


def table_counts(tables: Mapping[str, DataFrame], name_col: str, count_col: str) -> DataFrame:
    """One row per named table with its row count."""
    parts = [
        df.agg(F.count(F.lit(1)).alias(count_col)).select(F.lit(name).alias(name_col), count_col)
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_raw_counts(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    return table_counts(raw_tables, "table_name", "record_count")


def audit_layer_counts(bronze_patient: DataFrame, silver_patient: DataFrame) -> DataFrame:
    return table_counts(
        {"bronze_patient": bronze_patient, "silver_patient": silver_patient}, "bronze_table", "bronze_count"
    )


def _on_day(ts: Column, ctx: RunContext) -> Column:
    return utc_date(ts) == ctx.as_of_col


def audit_rejection_rows(log: DataFrame, ctx: RunContext) -> DataFrame:
    """Rejection log rows stamped on ``as_of`` (UTC), repeats kept."""
    return log.filter(_on_day(F.col("rejection_timestamp"), ctx))


def audit_rejections_today(log: DataFrame, ctx: RunContext) -> DataFrame:
    return audit_rejection_rows(log, ctx).groupBy("rule_name", "source_table").agg(
        F.count(F.lit(1)).alias("rejection_count"),
        F.max("rejection_timestamp").alias("last_rejected_at"),
    ).orderBy(F.col("rejection_count").desc(), "rule_name", "source_table")


def audit_rejection_trend(log: DataFrame, ctx: RunContext, days: int = 7) -> DataFrame:
    day = utc_date(F.col("rejection_timestamp"))
    return log.filter(day >= F.date_sub(ctx.as_of_col, days)).groupBy(
        "rule_name", "source_table", day.alias("rejection_date")
    ).agg(F.count(F.lit(1)).alias("rejection_count")).select(
        "rule_name", "source_table", "rejection_count", "rejection_date"
    ).orderBy(F.col("rejection_date").desc(), F.col("rejection_count").desc(), "rule_name", "source_table")


def audit_freshness(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Latest ``gold_load_timestamp`` per mart; NULL for an empty mart."""
    parts = [
        df.agg(F.max("gold_load_timestamp").alias("last_updated")).select(
            F.lit(name).alias("gold_table"), "last_updated"
        )
        for name, df in marts.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_orphans(appointment: DataFrame, patient: DataFrame) -> DataFrame:
    """Clean appointments whose patient id matches no clean patient; a NULL id
    never matches.

    Appointments are first counted per patient id (a partial aggregate), so
    the anti join sees one row per id however many appointments a patient
    has; NULL ids are orphans by definition and skip the join entirely."""
    per_patient = appointment.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n"))
    known = per_patient.filter(F.col("patient_id").isNotNull())
    unmatched = known.join(patient.select("patient_id"), "patient_id", "left_anti").select("n")
    unknown = per_patient.filter(F.col("patient_id").isNull()).select("n")
    total = unmatched.unionByName(unknown).agg(F.sum("n").alias("orphan_appointments"))
    return total.select(F.coalesce(F.col("orphan_appointments"), F.lit(0)).cast("long").alias("orphan_appointments"))


def audit_age_validity(patient: DataFrame) -> DataFrame:
    age = F.col("age")
    label = F.when((age < 0) | (age > 120), F.lit("OUT_OF_RANGE")).otherwise(F.lit("VALID"))
    return patient.groupBy(label.alias("age_validity")).agg(F.count(F.lit(1)).alias("count"))


def audit_nulls(master: DataFrame) -> DataFrame:
    return master.agg(
        F.count_if(F.col("patient_id").isNull()).alias("null_patient_ids"),
        F.count_if(F.col("total_treatment_cost").isNull()).alias("null_costs"),
        F.count_if(F.col("total_appointments").isNull()).alias("null_appts"),
    )


def audit_count_drift(feeds: Mapping[str, DataFrame], limit_pct: float = DRIFT_LIMIT_PCT) -> DataFrame:
    """Rows delivered per feed and UTC delivery date, against the feed's
    previous delivery date. Counting runs a partial aggregate per partition;
    the window then sees one row per feed and day."""
    daily = None
    for name, df in feeds.items():
        part = df.groupBy(utc_date(F.col(DELIVERED_AT)).alias("delivery_date")).agg(
            F.count(F.lit(1)).alias("row_count")
        ).select(F.lit(name).alias("feed"), "delivery_date", "row_count")
        daily = part if daily is None else daily.unionByName(part)
    prev = F.lag("row_count").over(Window.partitionBy("feed").orderBy("delivery_date"))
    with_prev = daily.withColumn("prev_count", prev)
    change = pct(F.col("row_count") - F.col("prev_count"), F.col("prev_count"))
    return with_prev.select(
        "feed", "delivery_date", "row_count", "prev_count",
        round_half_up(change, 2).alias("change_pct"),
        F.coalesce(F.abs(change) > F.lit(limit_pct), F.lit(False)).alias("alert"),
    )


def _rounded_rate(part: Column, whole: Column) -> Column:
    return F.coalesce(round_half_up(pct(part, whole), 2), F.lit(0.0))


def _ruled_tables(standardized: Mapping[str, DataFrame], rules: Sequence[Rule]) -> list[str]:
    """Tables named by the rules, checked against the tables there are."""
    tables = sorted({r.table_name for r in rules})
    unknown = [t for t in tables if t not in standardized]
    if unknown:
        raise ValueError(f"rules name tables that do not exist: {unknown}")
    return tables


def dq_pass_rate(standardized: Mapping[str, DataFrame], rules: Sequence[Rule], ctx: RunContext) -> DataFrame:
    """Per table with rules: rows tested, kept, dropped and the pass percent
    (0 when the table is empty)."""
    tables = _ruled_tables(standardized, rules)
    parts = [
        dq_table_counts(standardized[t], t, [r for r in rules if r.table_name == t], ctx)
        for t in tables or standardized
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.lit(bool(tables))).select(
        "table_name", "total_rows", "passed_rows",
        (F.col("total_rows") - F.col("passed_rows")).alias("failed_rows"),
        _rounded_rate(F.col("passed_rows"), F.col("total_rows")).alias("pass_pct"),
    )


def dq_rate_gate(
    standardized: Mapping[str, DataFrame],
    rules: Sequence[Rule],
    ctx: RunContext,
    limit_pct: float = RULE_GATE_PCT,
) -> DataFrame:
    """Per rule: rows tested, rows it removes (FALSE or NULL), the rejection
    rate and PASS when the unrounded rate is below ``limit_pct``."""
    tables = _ruled_tables(standardized, rules)
    parts = [
        dq_rule_counts(standardized[t], [r for r in rules if r.table_name == t], ctx)
        for t in tables or standardized
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    rate = pct(F.col("failed_rows"), F.col("tested_rows"))
    return out.select(
        "rule_id", "tested_rows", "failed_rows",
        _rounded_rate(F.col("failed_rows"), F.col("tested_rows")).alias("rejection_rate_pct"),
        F.when(F.coalesce(rate, F.lit(0.0)) < F.lit(limit_pct), "PASS").otherwise("FAIL").alias("gate"),
    ).orderBy("rule_id")


def mart_state(marts: Mapping[str, DataFrame], ctx: RunContext) -> DataFrame:
    """What a run left behind: rows and latest load stamp of each stored mart."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count"), F.max("gold_load_timestamp").alias("last_updated")).select(
            ctx.as_of_col.alias("as_of"), ctx.run_ts_col.alias("run_ts"), F.lit(name).alias("gold_table"), "row_count", "last_updated"
        )
        for name, df in marts.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def audit_stored_marts(states: DataFrame, limit_pct: float = DRIFT_LIMIT_PCT) -> DataFrame:
    """Marts whose rows moved by more than ``limit_pct`` since the audit before,
    and marts that a run left stale, from the ``mart_state`` rows of all runs.

    The window sees one row per mart and run.
    """
    runs = Window.partitionBy("gold_table").orderBy("run_ts")
    compared = states.withColumn("prev_count", F.lag("row_count").over(runs))
    change = pct(F.col("row_count") - F.col("prev_count"), F.col("prev_count"))
    return compared.select(
        "as_of", "gold_table", "row_count", "prev_count",
        round_half_up(change, 2).alias("change_pct"),
        F.coalesce(F.abs(change) > F.lit(limit_pct), F.lit(False)).alias("alert"),
        "last_updated",
        F.coalesce(F.col("last_updated") < F.col("run_ts"), F.lit(True)).alias("stale"),
    )


def audit_rejection_history(log: DataFrame) -> DataFrame:
    """Rejections per run and rule, from a log that several runs appended to."""
    run = F.col("rejection_timestamp").alias("run_ts")
    return log.groupBy(run, "rule_id", "rule_name", "source_table").agg(F.count(F.lit(1)).alias("rejection_count"))


def mart_versions(store: TableStore, names: Sequence[str]) -> DataFrame:
    """Rows and latest load stamp of every version of the named marts that can still be read."""
    parts = []
    for name in names:
        versions = store.versions(name)
        parts += [
            store.read(name, v).agg(F.count(F.lit(1)).alias("row_count"), F.max("gold_load_timestamp").alias("last_updated")).select(
                F.lit(name).alias("gold_table"), F.lit(v).alias("version"), "row_count", "last_updated", F.lit(v == max(versions)).alias("is_current")
            )
            for v in versions
        ]
    return reduce(DataFrame.unionByName, parts)


def dq_rules_dry_run(
    standardized: Mapping[str, DataFrame], now: Sequence[Rule], following: Sequence[Rule], ctx: RunContext
) -> DataFrame:
    """What a revised rule set would change: per table named in either set, the
    rows that each set keeps, and those that only one of them does.

    Both sets are tested in one pass over each table.
    """
    parts = []
    tables = _ruled_tables(standardized, [*now, *following])
    for table in tables or standardized:
        kept, kept_next = (passes_all(rules_for(rules, table), ctx) for rules in (now, following))
        parts.append(standardized[table].select(kept.alias("kept"), kept_next.alias("kept_next")).agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if("kept").alias("kept_now"),
            F.count_if("kept_next").alias("kept_next"),
            F.count_if(F.col("kept") & ~F.col("kept_next")).alias("newly_dropped"),
            F.count_if(~F.col("kept") & F.col("kept_next")).alias("won_back"),
        ).withColumn("table_name", F.lit(table)))
    columns = ("table_name", "total_rows", "kept_now", "kept_next", "newly_dropped", "won_back")
    return reduce(DataFrame.unionByName, parts).where(F.lit(bool(tables))).select(*columns)


#: The date of each feed's own events.
BUSINESS_DATES = {
    APPOINTMENT.name: "booking_date",
    LAB.name: "booking_date",
    DIAGNOSIS.name: "checkup_date",
    MEDICATION.name: "start_date",
    BILLING.name: "payment_date",
    HISTORY.name: "current_visit_date",
}
#: Days after its business date from which a row counts as late.
LATE_DAYS = 8


def bronze_late_rows(bronze_rows: DataFrame, feed: Feed, late_days: int = LATE_DAYS) -> DataFrame:
    """Late rows of one feed per month, and what they did to its current rows.

    ``bronze_rows`` holds trimmed raw rows, several per key. Each key's current
    row and the one it would have without late rows come from one aggregate,
    so the feed is shuffled once, and a key's rows are reduced before that.
    """
    date = parse_date(F.col(BUSINESS_DATES[feed.name]))
    late = F.coalesce(F.datediff(utc_date(F.col("ingestion_timestamp")), date) >= late_days, F.lit(False))
    order = F.struct("ingestion_timestamp", "record_hash")
    rows = bronze_rows.select(*feed.keys, order.alias("order"), late.alias("late"), F.date_format(date, "yyyy-MM").alias("month"))
    # Rows with one record hash have equal values, and so equal months and lateness if they arrived together.
    per_key = rows.groupBy(*feed.keys).agg(
        F.max(F.struct("order", "late", "month")).alias("now"),
        F.max(F.when(~F.col("late"), F.col("order"))).alias("in_time"),
    ).where("now.late")
    same = F.col("in_time.record_hash") == F.col("now.order.record_hash")
    effects = per_key.groupBy(F.col("now.month").alias("month")).agg(
        F.count_if(F.col("in_time").isNull()).alias("added_keys"),
        F.count_if(~same).alias("changed_keys"),
        F.count_if(same).alias("unchanged_keys"),
    )
    counts = rows.where("late").groupBy("month").agg(F.count(F.lit(1)).alias("late_rows"))
    none = F.lit(0).cast("long")
    return counts.join(effects, "month", "left").select(
        F.lit(feed.source).alias("feed"), "month", "late_rows",
        *[F.coalesce(c, none).alias(c) for c in ("added_keys", "changed_keys", "unchanged_keys")],
    )
