"""Entry points that run each data-quality check on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hourloom.operators.cleaning import project_report
from hourloom.operators.records import valid_records
from hourloom.operators.totals import sum_monthly_hours
from hourloom.quality import identities, records, repairs, roster, sampling
from hourloom.schema import DEFAULT_YEAR
from hourloom.sources.scratch import materialize
from hourloom.sources.tables import (
    read_attendance,
    read_report,
    read_table,
    read_valid_records,
)


def rejected_time_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time records the monthly report drops, with the reason and the hours lost."""
    return records.rejected_time_records(read_report(spark, data_dir))


def unparsed_metric_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metric's unparseable values, which silently default to zero."""
    return records.unparsed_metric_cells(read_report(spark, data_dir))


def time_record_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find time records with inconsistent numbers or dates."""
    return records.time_record_violations(read_valid_records(spark, data_dir))


def effective_hour_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find time records whose effective hours are outliers within their peer group."""
    return records.effective_hour_outliers(read_report(spark, data_dir))


def repair_mistyped_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the intended value of each unparseable metric, month and joining date."""
    report = read_report(spark, data_dir)
    return repairs.repair_mistyped_cells(report, read_attendance(spark, data_dir))


def repair_paper_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer repairs for the field crew's records and joining dates, transcribed from paper."""
    paper_records = read_table(spark, data_dir, "paper_records")
    report = paper_records.selectExpr("*", "timestamp(NULL) AS submitted_at")
    return repairs.repair_mistyped_cells(
        report, read_table(spark, data_dir, "paper_roster")
    )


def repaired_monthly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the year's hours per identity and month after applying trusted repairs."""
    repaired = repairs.repair_report(read_report(spark, data_dir))
    return sum_monthly_hours(
        valid_records(materialize(project_report(repaired)), DEFAULT_YEAR)
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 2% sample of the year's time records, stratified by month and role."""
    return sampling.audit_sample(read_valid_records(spark, data_dir, DEFAULT_YEAR))


def normalize_joining_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw joining date to its ISO date, flagging unparseable and ambiguous values."""
    return roster.normalize_joining_dates(read_attendance(spark, data_dir))


def month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months covered by either sheet, with their labels and gaps."""
    return roster.month_coverage(*_records_and_grid(spark, data_dir))


def roster_report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members that the report drops, leaves without attendance or counts more than once."""
    return roster.roster_report_reconciliation(
        *_records_and_grid(spark, data_dir, DEFAULT_YEAR)
    )


def daily_attendance_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a member's attendance and time records do not match."""
    return roster.daily_attendance_mismatches(*_records_and_grid(spark, data_dir))


def timesheet_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each team's timesheet completeness and timeliness for the days it was present."""
    return roster.timesheet_compliance(*_records_and_grid(spark, data_dir))


def activity_before_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members with attendance or time records before their joining date."""
    return roster.activity_before_joining(*_records_and_grid(spark, data_dir))


def suggest_roster_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest roster members by fuzzy name match for report ids with no roster row."""
    return identities.suggest_roster_matches(*_records_and_grid(spark, data_dir))


def link_member_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group member ids that may belong to one person due to typos, rehires or name changes."""
    report = read_report(spark, data_dir)
    return identities.link_member_ids(report, read_attendance(spark, data_dir))


def _records_and_grid(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> tuple[DataFrame, DataFrame]:
    return read_valid_records(spark, data_dir, year), read_attendance(spark, data_dir)
