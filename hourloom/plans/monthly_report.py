"""Monthly job that builds a wide breakdown and a long summary from two manually entered sheets."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourloom.errors import ConfigurationError, DataValidationError
from hourloom.functions.text import is_blank
from hourloom.operators.attendance import (
    get_grid_months,
    roster_activity,
    widen_activity,
)
from hourloom.operators.cleaning import check_year, project_report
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
    widen_totals,
)
from hourloom.operators.summary import (
    monthly_rows,
    project_summary,
    sort_breakdown,
    sort_summary,
)
from hourloom.operators.totals import add_time_buckets, list_months, sum_monthly_metrics
from hourloom.plans.stage_log import StageRowCounter
from hourloom.schema import (
    ABSENT_MARKS,
    DEFAULT_YEAR,
    HOUR_MEASURES,
    HOURS_PER_DAY,
    IDENTITY,
    METRICS,
)
from hourloom.sources.files import Location
from hourloom.sources.scratch import materialize
from hourloom.sources.sheet_headers import from_sheet_headers, to_sheet_headers
from hourloom.sources.text_tables import check_format, overwrite_table, scan_text_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReportSettings:
    """Sources, targets and report year for a monthly run.

    Set `member_header` to the header of the member key when the sources have spreadsheet headers
    such as 'Full Name' and '01/05/2026'. The outputs then use the same header style.
    `absent_marks` lists the cell values, besides blanks, that do not count as an active day.
    """

    attendance_source: str
    report_source: str
    breakdown_target: str
    summary_target: str
    year: int = DEFAULT_YEAR
    source_format: str = "parquet"
    target_format: str = "parquet"
    member_header: str | None = None
    absent_marks: Sequence[str] = ABSENT_MARKS
    hours_per_day: int = HOURS_PER_DAY

    def __post_init__(self) -> None:
        required = [
            "attendance_source",
            "report_source",
            "breakdown_target",
            "summary_target",
        ]
        if self.member_header is not None:
            required.append("member_header")
        if blank := [
            name for name in required if not (getattr(self, name) or "").strip()
        ]:
            raise ConfigurationError(f"These settings are blank: {', '.join(blank)}")
        check_year(self.year)
        check_format(self.source_format)
        check_format(self.target_format)


class MonthlyReport(NamedTuple):
    """The two outputs of a run, validated and ready to write."""

    breakdown: DataFrame
    summary: DataFrame


def monthly_report(
    attendance: DataFrame,
    report: DataFrame,
    year: int = DEFAULT_YEAR,
    absent_marks: Sequence[str] = ABSENT_MARKS,
    hours_per_day: int = HOURS_PER_DAY,
) -> MonthlyReport:
    """Validate both sheets and build both outputs, logging the row count of each stage.

    The time records are read once and joined to the roster once, with monthly values nested in map
    columns. Each output is then a projection and a sort of the joined rows.
    """
    activity = roster_activity(attendance, absent_marks)
    raw_records = project_report(report).withColumn("reason", rejection_reason(year))
    _check_roster(attendance)

    counter = StageRowCounter()
    joined = materialize(
        raw_records.transform(counter.count, "Time report", row_outcome_rules())
        .transform(valid_records, year)
        .transform(sum_monthly_metrics)
        .transform(counter.count, "Identity months")
        .transform(add_time_buckets)
        .transform(nest_months, IDENTITY, (*METRICS, *HOUR_MEASURES))
        .transform(counter.count, "Identities")
        .transform(join_activity, activity)
    )
    months = list_months(
        joined.selectExpr("explode(map_keys(totals_by_month)) AS month_start")
    )
    if not months:
        raise DataValidationError(f"There are no valid time records for {year}")
    counter.write()

    breakdown = (
        joined.transform(widen_activity, get_grid_months(attendance), hours_per_day)
        .transform(widen_totals, months, METRICS)
        .transform(fill_month_grid, months)
        .transform(order_breakdown_columns)
        .transform(sort_breakdown)
    )
    summary = (
        monthly_rows(joined, hours_per_day)
        .transform(sort_summary)
        .transform(project_summary)
    )
    return MonthlyReport(breakdown, summary)


def prepare_report(spark: SparkSession, settings: ReportSettings) -> MonthlyReport:
    """Read the sources, run all validation and build the outputs without writing any target."""
    _check_targets(spark, settings)
    sheets = [
        scan_text_table(spark, source, settings.source_format, keep_nulls=True)
        for source in (settings.attendance_source, settings.report_source)
    ]
    report_args = (settings.year, settings.absent_marks, settings.hours_per_day)
    if settings.member_header is None:
        return monthly_report(*sheets, *report_args)
    sheets = [from_sheet_headers(sheet, settings.member_header) for sheet in sheets]
    outputs = monthly_report(*sheets, *report_args)
    return MonthlyReport(
        *(to_sheet_headers(df, settings.member_header) for df in outputs)
    )


def publish(df: DataFrame, target: str, format: str = "parquet") -> None:
    """Overwrite `target` and log its row and column counts."""
    counter = StageRowCounter()
    overwrite_table(
        counter.count(df, f"{target} ({len(df.columns)} columns)"), target, format
    )
    counter.write()


def run_monthly_report(spark: SparkSession, settings: ReportSettings) -> None:
    """Publish the breakdown and then the summary.

    A validation failure leaves both targets unchanged. Each write is a full overwrite, so an
    interrupted run can be recovered by rerunning it.
    """
    outputs = prepare_report(spark, settings)
    publish(outputs.breakdown, settings.breakdown_target, settings.target_format)
    publish(outputs.summary, settings.summary_target, settings.target_format)


def _check_roster(attendance: DataFrame) -> None:
    row_count, valid_count = attendance.agg(
        F.count("*"), F.count_if(~is_blank("member_id"))
    ).first()
    log.info("Attendance sheet: %s rows, %s with a member", row_count, valid_count)
    if not valid_count:
        raise DataValidationError("There are no roster rows with a member id")


def _check_targets(spark: SparkSession, settings: ReportSettings) -> None:
    """Reject a target if overwriting it would delete anything other than a previous output."""
    targets = (settings.breakdown_target, settings.summary_target)
    sources = (settings.attendance_source, settings.report_source)
    for target, other in [targets, *product(targets, sources)]:
        target_location = Location(spark, target)
        other_location = Location(spark, other)
        if target_location.contains(other_location) or other_location.contains(
            target_location
        ):
            raise ConfigurationError(f"The target {target} overlaps {other}")
    if settings.target_format != "table":
        for target in targets:
            Location(spark, target).check_replaceable()
