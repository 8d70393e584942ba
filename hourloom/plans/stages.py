"""The monthly report as four separate stages, for callers that need the intermediate tables.

    attendance_activity(attendance) --.
                                       >-- member_breakdown --> member_summary
    report_metrics(report, year) -----'

`monthly_report` produces the same two outputs without pivoting and then unpivoting the data. Its
`publish` writes any of these tables and logs its rows and columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourloom.errors import DataValidationError
from hourloom.functions.text import strip
from hourloom.operators.attendance import (
    get_grid_months,
    roster_activity,
    widen_activity,
)
from hourloom.operators.checks import check_columns, check_has_rows
from hourloom.operators.cleaning import drop_all_zero, project_report, trim_columns
from hourloom.operators.joins import join_activity
from hourloom.operators.records import (
    row_outcome_rules,
    rejection_reason,
    valid_records,
)
from hourloom.operators.reshape import (
    fill_month_grid,
    nest_months,
    order_breakdown_columns,
    unpivot_months,
    widen_totals,
)
from hourloom.operators.summary import project_summary, sort_breakdown, sort_summary
from hourloom.operators.totals import add_time_buckets, list_months, sum_monthly_metrics
from hourloom.plans.stage_log import StageRowCounter
from hourloom.schema import (
    BREAKDOWN_IDS,
    BUCKETED_METRICS,
    DEFAULT_YEAR,
    IDENTITY,
    METRICS,
    ROSTER_COLUMNS,
    SUMMARY_MEASURES,
)
from hourloom.sources.scratch import materialize


def attendance_activity(attendance: DataFrame) -> DataFrame:
    """Return joining date, monthly active days and office hours per roster row with a member id."""
    return roster_activity(attendance).transform(
        widen_activity, get_grid_months(attendance)
    )


def report_metrics(report: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Aggregate the 16 metrics per identity for each month of `year` that has any valid records.

    Scans the records once and logs the input, dropped and grouped row counts.
    """
    row_counter = StageRowCounter()
    totals = materialize(
        project_report(report)
        .withColumn("reason", rejection_reason(year))
        .transform(row_counter.count, "Time report", row_outcome_rules())
        .transform(valid_records, year)
        .transform(sum_monthly_metrics)
        .transform(row_counter.count, "Identity months")
        .transform(nest_months, IDENTITY, METRICS)
        .transform(row_counter.count, "Identities")
    )
    months = list_months(
        totals.selectExpr("explode(map_keys(totals_by_month)) AS month_start")
    )
    if not months:
        raise DataValidationError(f"There are no valid time records for {year}")
    row_counter.write()
    return totals.transform(widen_totals, months, METRICS).transform(
        fill_month_grid, months
    )


def member_breakdown(metrics: DataFrame, activity: DataFrame) -> DataFrame:
    """Return one sorted row per identity and matching roster row, with columns ordered by month."""
    check_columns(metrics, IDENTITY, "The report metrics")
    check_columns(activity, ROSTER_COLUMNS, "The attendance activity")
    check_has_rows(activity, "roster rows with a member id")
    joined = join_activity(metrics, activity)
    return joined.transform(order_breakdown_columns).transform(sort_breakdown)


def member_summary(breakdown: DataFrame) -> DataFrame:
    """Build the sorted summary of a typed or manually maintained breakdown.

    Months come from the column headers. Values are used as is, even if days and office hours are
    inconsistent. A null joining date, which indicates a member with no roster row, stays null.
    """
    metrics = (*BUCKETED_METRICS, "active_days", "active_days_office_hours")
    return (
        check_columns(breakdown, BREAKDOWN_IDS, "The breakdown")
        .transform(trim_columns, IDENTITY)
        .withColumn("joining_date", strip(F.col("joining_date").cast("string")))
        .transform(unpivot_months, BREAKDOWN_IDS, metrics)
        .transform(add_time_buckets)
        .withColumnRenamed("active_days_office_hours", "active_hour")
        .transform(drop_all_zero, SUMMARY_MEASURES)
        .transform(sort_summary)
        .transform(project_summary)
    )
