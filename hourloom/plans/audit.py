"""Audit the row counts of a monthly run without executing it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourloom.functions.numbers import any_of
from hourloom.functions.text import trimmed
from hourloom.operators.attendance import count_active_days
from hourloom.operators.checks import build_row_count_aggs
from hourloom.operators.cleaning import (
    coerce_numeric,
    parse_months,
    project_report,
    trim_columns,
)
from hourloom.operators.records import row_outcome_rules, rejection_reason
from hourloom.operators.totals import add_time_buckets, sums
from hourloom.schema import BUCKETED_METRICS, DEFAULT_YEAR, HOUR_MEASURES, IDENTITY

_OUTCOME_COUNT_COLUMNS = (
    "blank_key_rows",
    "bad_month_rows",
    "other_year_rows",
    "kept_rows",
)
_MONTHS = range(1, 13)


def audit_row_counts(
    attendance: DataFrame, report: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return one row with a run's input, dropped, aggregated, joined and published row counts.

    Join cardinality is computed without performing the join. Each of a member's identities pairs
    with each of their roster rows, and a pair is published for a month unless it has neither hours
    nor active days. Each sheet is therefore scanned once, and only a few counters per member are
    combined across sheets.
    """
    counts = _counts_per_identity(report, year).unionByName(
        _counts_per_roster_row(attendance, year), allowMissingColumns=True
    )
    count_columns = [name for name in counts.columns if name != "member_id"]
    member_counts = counts.groupBy("member_id").agg(*sums(count_columns)).fillna(0)

    join_fanout = "greatest(roster_rows, 1)"
    published_in_year = " + ".join(
        f"identities * {join_fanout} - (identities - with_hours_{month}) * ({join_fanout} - present_{month})"
        for month in _MONTHS
    )
    count_exprs = {
        "report_rows": " + ".join(_OUTCOME_COUNT_COLUMNS),
        **{
            name: name
            for name in (
                *_OUTCOME_COUNT_COLUMNS,
                "identity_months",
                "identities",
                "roster_rows",
            )
        },
        "activity_rows": "if(member_id != '', roster_rows, 0)",
        "breakdown_rows": f"identities * {join_fanout}",
        "summary_rows": f"{published_in_year} + identities * present_in_other_years",
    }
    return member_counts.selectExpr(
        *(f"coalesce(sum({expr}), 0) AS {name}" for name, expr in count_exprs.items())
    )


def _counts_per_identity(report: DataFrame, year: int) -> DataFrame:
    """Compute audit counts per identity. Dropped rows are grouped under a null identity."""
    is_valid = F.col("reason").isNull()
    keys = (*IDENTITY, "month_start")
    has_hours = any_of(F.col(name) != 0 for name in HOUR_MEASURES)
    return (
        project_report(report)
        .withColumn("reason", rejection_reason(year))
        .transform(parse_months)
        .transform(trim_columns, IDENTITY)
        .transform(coerce_numeric, BUCKETED_METRICS)
        .transform(add_time_buckets)
        .groupBy(*(F.when(is_valid, F.col(key)).alias(key) for key in keys))
        .agg(*build_row_count_aggs(row_outcome_rules()), *sums(HOUR_MEASURES))
        .withColumn("month_with_hours", F.when(has_hours, F.month("month_start")))
        .groupBy(*IDENTITY)
        .agg(
            *sums(_OUTCOME_COUNT_COLUMNS),
            F.count("month_start").alias("identity_months"),
            *(
                F.expr(f"count_if(month_with_hours = {m}) AS with_hours_{m}")
                for m in _MONTHS
            ),
        )
        .withColumn("identities", F.col("member_id").isNotNull().cast("long"))
        .drop(*IDENTITY[1:])
    )


def _counts_per_roster_row(attendance: DataFrame, year: int) -> DataFrame:
    """Compute audit counts per roster row."""
    other_year_activity = F.map_filter(
        "days_by_month", lambda month, days: (F.year(month) != year) & (days > 0)
    )
    return count_active_days(attendance).select(
        trimmed("member_id").alias("member_id"),
        F.lit(1).alias("roster_rows"),
        F.size(other_year_activity).alias("present_in_other_years"),
        *(
            F.expr(f"int(days_by_month[DATE '{year}-{m}'] > 0) AS present_{m}")
            for m in _MONTHS
        ),
    )
