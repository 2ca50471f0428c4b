"""Declarative data-quality rules.

A rule is a SQL boolean expression over one table's columns, kept as data
(``rule_id, rule_name, table_name, column_name, condition, description``) so
that rules change without code changes. A row is clean when every rule of its
table is TRUE; a rule that evaluates to FALSE is logged, one log row per
(record, rule); a rule that evaluates to NULL removes the row without a log row.

However many rules a table has, cleaning is one filter and logging is one pass
that turns each row into 0..n log rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from carelake.context import RunContext

_CURRENT_DATE = re.compile(r"(?i)\bcurrent_date\b(\s*\(\s*\))?")
_CURRENT_TIMESTAMP = re.compile(r"(?i)\b(current_timestamp|now)\b(\s*\(\s*\))?")

REJECTION_LOG_SCHEMA = StructType([
    StructField("rule_id", StringType()),
    StructField("rule_name", StringType()),
    StructField("failed_column", StringType()),
    StructField("rule_description", StringType()),
    StructField("source_table", StringType()),
    StructField("rejection_timestamp", TimestampType()),
    StructField("failed_value", StringType()),
])


@dataclass(frozen=True)
class Rule:
    rule_id: str
    rule_name: str
    table_name: str
    column_name: str
    condition: str
    description: str


def load_rules(rules: DataFrame) -> list[Rule]:
    """Read the rule catalogue. It is configuration (a handful of rows), so it
    is brought to the driver to build expressions; the data never is."""
    rows = rules.select(
        "rule_id", "rule_name", "table_name", "column_name", "condition", "description"
    ).orderBy("rule_id").collect()
    return [Rule(*[r[i] for i in range(6)]) for r in rows]


def rules_for(rules: Iterable[Rule], table: str) -> list[Rule]:
    return [r for r in rules if r.table_name == table]


def bind_clock(condition: str, ctx: RunContext) -> str:
    """Replace ``current_date()`` and ``current_timestamp()`` in a rule with the
    run's ``as_of`` and ``run_ts``, so that reruns evaluate rows alike."""
    condition = _CURRENT_DATE.sub(ctx.as_of_sql, condition)
    return _CURRENT_TIMESTAMP.sub(ctx.run_ts_sql, condition)


def rule_column(rule: Rule, ctx: RunContext) -> Column:
    return F.expr(bind_clock(rule.condition, ctx))


def passes_all(rules: Sequence[Rule], ctx: RunContext) -> Column:
    """TRUE when every rule is TRUE; FALSE when any is FALSE or NULL."""
    if not rules:
        return F.lit(True)
    conj = reduce(lambda a, b: a & b, [rule_column(r, ctx) for r in rules])
    return F.coalesce(conj, F.lit(False))


def dq_clean(df: DataFrame, rules: Sequence[Rule], ctx: RunContext) -> DataFrame:
    """Keep the rows for which every rule is TRUE; no rules keeps all rows."""
    if not rules:
        return df
    return df.filter(passes_all(rules, ctx))


def dq_rejections(df: DataFrame, rules: Sequence[Rule], ctx: RunContext) -> DataFrame:
    """Log rows for every (row, rule) whose condition is FALSE, in one pass.

    ``failed_value`` is the tested column's value as text (dates as
    ``yyyy-MM-dd``); ``rejection_timestamp`` is the run timestamp.
    """
    if not rules:
        return df.sparkSession.createDataFrame([], REJECTION_LOG_SCHEMA)
    entries = [
        F.when(
            ~rule_column(r, ctx),
            F.struct(
                F.lit(r.rule_id).alias("rule_id"),
                F.lit(r.rule_name).alias("rule_name"),
                F.lit(r.column_name).alias("failed_column"),
                F.lit(r.description).alias("rule_description"),
                F.lit(r.table_name).alias("source_table"),
                ctx.run_ts_col.alias("rejection_timestamp"),
                F.col(r.column_name).cast("string").alias("failed_value"),
            ),
        )
        for r in rules
    ]
    return df.select(F.inline(F.array_compact(F.array(*entries))))


def dq_table_counts(df: DataFrame, table: str, rules: Sequence[Rule], ctx: RunContext) -> DataFrame:
    """One row for a table: ``total_rows`` tested, ``passed_rows`` kept."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(passes_all(rules, ctx)).alias("passed_rows"),
    ).select(F.lit(table).alias("table_name"), "total_rows", "passed_rows")


def dq_rule_counts(df: DataFrame, rules: Sequence[Rule], ctx: RunContext) -> DataFrame:
    """One row per rule: ``tested_rows`` and ``failed_rows`` (FALSE or NULL),
    from a single aggregate over the table."""
    if not rules:
        return df.sparkSession.createDataFrame(
            [], "rule_id string, tested_rows long, failed_rows long"
        )
    aggs = [F.count(F.lit(1)).alias("tested_rows")] + [
        F.count_if(~F.coalesce(rule_column(r, ctx), F.lit(False))).alias(f"f{i}")
        for i, r in enumerate(rules)
    ]
    per_rule = F.array(*[
        F.struct(F.lit(r.rule_id).alias("rule_id"), F.col(f"f{i}").alias("failed_rows"))
        for i, r in enumerate(rules)
    ])
    return (
        df.agg(*aggs)
        .select("tested_rows", F.inline(per_rule))
        .select("rule_id", "tested_rows", "failed_rows")
    )
