"""Validation and cleaning of time records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourloom.functions.dates import parse_month
from hourloom.functions.text import is_blank
from hourloom.operators.checks import check_columns
from hourloom.operators.cleaning import (
    check_year,
    coerce_numeric,
    drop_blank_keys,
    drop_invalid_months,
    filter_year,
    parse_months,
    trim_columns,
)
from hourloom.schema import IDENTITY, METRICS, REPORT_COLUMNS

# Column order of a stored table of valid records.
CLEAN_COLUMNS = (
    "entry_id",
    "month_start",
    *IDENTITY,
    *METRICS,
    "work_date",
    "project_code",
    "submitted_at",
)


def valid_records(
    report: DataFrame, year: int | None = None, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Return the time report rows with a member and a parseable month, filtered to `year` if given.

    Trims the identity and any `project_code`, adds `month_start`, and coerces `metrics` to doubles.
    Other columns pass through. Duplicate rows are kept, because the report counts them.
    """
    check_columns(report, ("report_month", *IDENTITY, *metrics), "The time report")
    if year is None:
        parsed = report.transform(parse_months).transform(drop_invalid_months)
    else:
        # The year filter implies this predicate, but only this one can be pushed down to Parquet.
        prefiltered = report.filter(F.col("report_month").contains(f"{year}-"))
        parsed = prefiltered.transform(parse_months).transform(filter_year, year)
    text_columns = [
        name for name in (*IDENTITY, "project_code") if name in report.columns
    ]
    return (
        parsed.transform(trim_columns, text_columns)
        .transform(drop_blank_keys, ["member_id"])
        .transform(coerce_numeric, metrics)
    )


def rejection_reason(year: int | None = None) -> Column:
    """Return the first reason `valid_records` would drop a raw row, or null if the row is valid."""
    month = parse_month("report_month")
    reason = (
        F.when(is_blank("member_id"), "blank_member_id")
        .when(is_blank("report_month"), "blank_month")
        .when(month.isNull(), "invalid_month")
    )
    return (
        reason
        if year is None
        else reason.when(F.year(month) != check_year(year), "other_year")
    )


def rejected_records(report: DataFrame, year: int | None = None) -> DataFrame:
    """Return the raw rows that `valid_records` drops, with a rejection `reason`."""
    check_columns(report, REPORT_COLUMNS, "The time report")
    return report.withColumn("reason", rejection_reason(year)).filter(
        F.col("reason").isNotNull()
    )


def row_outcome_rules() -> dict[str, Column]:
    """Return predicates on `reason` that classify each report row as one of four outcomes."""
    reason = F.col("reason")
    return {
        "blank_key_rows": reason.isin("blank_member_id", "blank_month"),
        "bad_month_rows": reason == "invalid_month",
        "other_year_rows": reason == "other_year",
        "kept_rows": reason.isNull(),
    }
