"""Standalone queries for each step of the monthly report, run on the tables in a data directory.

They expose intermediate results, which helps to debug unexpected values in the report.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourloom.operators import (
    attendance,
    checks,
    cleaning,
    joins,
    reshape,
    summary,
    totals,
)
from hourloom.operators.presence import create_dates_df
from hourloom.schema import (
    BREAKDOWN_IDS,
    DEFAULT_YEAR,
    HOUR_MEASURES,
    IDENTITY,
    METRICS,
    REPORT_COLUMNS,
    ROSTER_COLUMNS,
    SUMMARY_MEASURES,
)
from hourloom.sources.tables import (
    read_attendance,
    read_legacy_breakdown,
    read_report,
    read_valid_records,
)


def check_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time report after validating that it has a header."""
    return checks.check_source(read_report(spark, data_dir), "The time report")


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time report after validating that it has every required column."""
    return checks.check_columns(
        read_report(spark, data_dir), REPORT_COLUMNS, "The time report"
    )


def check_has_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of the year's valid records, failing if there are none."""
    records = checks.check_has_rows(
        _read_default_year_records(spark, data_dir), "valid time records"
    )
    return records.select("entry_id", *IDENTITY, "month_start")


def project_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 21 required columns of the time report."""
    return cleaning.project_report(read_report(spark, data_dir))


def trim_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace from each time record's month and identity columns."""
    keys = ["report_month", *IDENTITY]
    return cleaning.trim_columns(
        read_report(spark, data_dir).select("entry_id", *keys), keys
    )


def drop_blank_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed records that have both a member and a month."""
    return cleaning.drop_blank_keys(
        trim_columns(spark, data_dir), ["member_id", "report_month"]
    )


def parse_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each time record's raw and parsed month."""
    report = read_report(spark, data_dir)
    return cleaning.parse_months(report.select("entry_id", "member_id", "report_month"))


def drop_invalid_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records with a parseable month."""
    return cleaning.drop_invalid_months(parse_months(spark, data_dir))


def filter_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose month is in the report year."""
    return cleaning.filter_year(parse_months(spark, data_dir), DEFAULT_YEAR)


def label_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each time record's month with its published label."""
    return cleaning.label_months(parse_months(spark, data_dir))


def months_from_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell of the legacy breakdown with the month parsed from its header, if any."""
    cells = read_legacy_breakdown(spark, data_dir).unpivot(
        "member_id", None, "header", "cell"
    )
    return cleaning.months_from_labels(cells, "header")


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce each time record's 16 metrics to doubles."""
    report = read_report(spark, data_dir)
    return cleaning.coerce_numeric(report.select("entry_id", *METRICS), METRICS)


def add_time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three hour measures for each of the year's valid records."""
    bucketed = totals.add_time_buckets(_read_default_year_records(spark, data_dir))
    return bucketed.select("entry_id", "member_id", "month_start", *HOUR_MEASURES)


def sum_monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the year's 16 metrics by identity and month."""
    return totals.sum_monthly_metrics(_read_default_year_records(spark, data_dir))


def distinct_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the breakdown's months: those in the year's records or in the attendance grid."""
    grid_months = attendance.get_grid_months(read_attendance(spark, data_dir))
    grid_months_df = create_dates_df(spark, grid_months, "month_start")
    return totals.distinct_months(
        _read_default_year_records(spark, data_dir), grid_months_df
    )


def pivot_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each identity's effective hours by month, with null for unreported months."""
    records = _read_default_year_records(spark, data_dir)
    months = totals.list_months(records)
    return reshape.pivot_months(records, IDENTITY, "effective_work_hour", months)


def combine_metric_pivots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each identity's 16 metrics by month, with null for unreported months."""
    records = _read_default_year_records(spark, data_dir)
    return reshape.combine_metric_pivots(
        records, IDENTITY, METRICS, totals.list_months(records)
    )


def fill_month_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each identity's three hour measures by month, with 0 for unreported months."""
    records = totals.add_time_buckets(_read_default_year_records(spark, data_dir))
    months = totals.list_months(records)
    pivoted = reshape.combine_metric_pivots(records, IDENTITY, HOUR_MEASURES, months)
    return reshape.fill_month_grid(pivoted, months, HOUR_MEASURES)


def select_day_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the roster's ID, joining date and the columns whose header is a valid date."""
    return attendance.select_day_columns(read_attendance(spark, data_dir))


def flag_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each mark in the attendance grid with a presence flag."""
    grid = select_day_columns(spark, data_dir)
    return attendance.flag_presence(grid, list(attendance.get_grid_days(grid)))


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each roster row's joining date to ISO format where it can be parsed."""
    roster = read_attendance(spark, data_dir).select(*ROSTER_COLUMNS)
    return cleaning.normalize_dates(roster, "joining_date")


def count_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells marked present for each roster row and month."""
    day_counts = attendance.count_active_days(
        read_attendance(spark, data_dir), ["member_id"]
    )
    months = F.explode("days_by_month").alias("month_start", "active_days")
    return day_counts.select("member_id", months)


def add_office_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active days and corresponding office hours for each roster row and month."""
    return attendance.add_office_hours(count_active_days(spark, data_dir))


def widen_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw roster row with monthly columns for active days and office hours."""
    grid = read_attendance(spark, data_dir)
    day_counts = attendance.count_active_days(grid)
    return attendance.widen_activity(day_counts, attendance.get_grid_months(grid))


def join_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each identity's effective hours for the year to its member's roster rows."""
    grid = read_attendance(spark, data_dir)
    activity = attendance.roster_activity(grid)
    hours = (
        _read_default_year_records(spark, data_dir)
        .groupBy(*IDENTITY)
        .agg(*totals.sums(["effective_work_hour"]))
    )
    joined = joins.join_activity(hours, activity)
    return attendance.widen_activity(joined, attendance.get_grid_months(grid))


def sort_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the joined identity and roster rows in breakdown order."""
    return summary.sort_breakdown(join_activity(spark, data_dir))


def order_breakdown_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order the legacy breakdown's columns by month and metric priority."""
    return reshape.order_breakdown_columns(read_legacy_breakdown(spark, data_dir))


def unpivot_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the legacy breakdown to a row per month and a column per metric."""
    return reshape.unpivot_months(read_legacy_breakdown(spark, data_dir), BREAKDOWN_IDS)


def drop_all_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy breakdown's monthly rows with nonzero effective hours or active days."""
    months = unpivot_months(spark, data_dir)
    return cleaning.drop_all_zero(months, ["effective_work_hour", "active_days"])


def sort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the summary rows in their published order, keeping the month as a date."""
    summary_df = _build_monthly_summary(spark, data_dir).select(
        *BREAKDOWN_IDS, "month_start", *SUMMARY_MEASURES
    )
    return summary.sort_summary(summary_df)


def project_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 11 summary columns from the two source sheets, without sorting or publishing."""
    return summary.project_summary(_build_monthly_summary(spark, data_dir))


def _read_default_year_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_valid_records(spark, data_dir, DEFAULT_YEAR)


def _build_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    activity = attendance.roster_activity(read_attendance(spark, data_dir))
    return summary.summarize(
        totals.add_time_buckets(_read_default_year_records(spark, data_dir)), activity
    )
