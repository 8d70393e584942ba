"""Entry points that run each batch job on the tables in a data directory.

Jobs write to a new scratch folder, and each query returns the stored result. To keep the output
tables, call the job directly with your own targets.
"""

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from hourloom.operators.records import valid_records
from hourloom.operators.totals import sum_monthly_hours
from hourloom.plans import (
    attendance_marks,
    audit,
    backfill,
    breakdown,
    corrections,
    history,
    stages,
    time_records,
    workbooks,
    year_close,
)
from hourloom.plans.monthly_report import (
    ReportSettings,
    prepare_report,
    publish,
    run_monthly_report,
)
from hourloom.schema import DEFAULT_YEAR
from hourloom.sources.scratch import create_scratch_folder
from hourloom.sources.tables import (
    read_attendance,
    read_changes,
    read_exports,
    read_legacy_breakdown,
    read_marks,
    read_report,
    read_sheet_rows,
    table_path,
)


def attendance_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each roster row's joining date, monthly active days and office hours (wide format)."""
    return stages.attendance_activity(read_attendance(spark, data_dir))


def report_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each identity's 16 metrics for every reported month of the year (wide format)."""
    return stages.report_metrics(read_report(spark, data_dir))


def member_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide breakdown of monthly metrics and attendance per identity and roster row."""
    metrics = report_metrics(spark, data_dir)
    return stages.member_breakdown(metrics, attendance_activity(spark, data_dir))


def member_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the long-format summary derived from the wide breakdown."""
    return stages.member_summary(member_breakdown(spark, data_dir))


def monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both sheets, publish the breakdown and the summary, and return the summary."""
    settings = _build_scratch_settings(spark, data_dir)
    run_monthly_report(spark, settings)
    return spark.read.parquet(settings.summary_target)


def monthly_report_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery from a run interrupted between its two writes.

    Publish this year's report, overwrite only the breakdown with last year's, then rerun last
    year's report in full.
    """
    this_year = _build_scratch_settings(spark, data_dir)
    last_year = replace(this_year, year=this_year.year - 1)
    run_monthly_report(spark, this_year)
    publish(prepare_report(spark, last_year).breakdown, last_year.breakdown_target)
    run_monthly_report(spark, last_year)
    return spark.read.parquet(last_year.summary_target)


def summary_from_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the summary of the legacy breakdown, whose source time records no longer exist."""
    target = f"{create_scratch_folder(spark, 'legacy')}/summary"
    publish(stages.member_summary(read_legacy_breakdown(spark, data_dir)), target)
    return spark.read.parquet(target)


def unpivot_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the legacy breakdown into a long table of month, metric and amount."""
    return breakdown.unpivot_breakdown(read_legacy_breakdown(spark, data_dir))


def audit_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that a monthly run reads, drops, aggregates, joins and publishes."""
    return audit.audit_row_counts(
        read_attendance(spark, data_dir), read_report(spark, data_dir)
    )


def backfill_yearly_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the summary for every report year, with one partition per year."""
    sheets = read_attendance(spark, data_dir), read_report(spark, data_dir)
    target = f"{create_scratch_folder(spark, 'backfill')}/summaries"
    return backfill.backfill_yearly_summaries(*sheets, target).read()


def validate_sheet_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every exported sheet and report any errors."""
    return workbooks.validate_sheet_exports(*_read_exported_sheets(spark, data_dir))


def merge_report_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every workbook's current report sheet into one table, regardless of column order."""
    folder = create_scratch_folder(spark, "report-exports")
    sheets = _read_exported_sheets(spark, data_dir)
    workbooks.merge_report_exports(*sheets, f"{folder}/merged", f"{folder}/skipped")
    return spark.read.parquet(f"{folder}/merged")


def attendance_export_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot every workbook's current attendance grid into one table of daily marks."""
    folder = create_scratch_folder(spark, "attendance-exports")
    sheets = _read_exported_sheets(spark, data_dir)
    workbooks.attendance_export_days(*sheets, f"{folder}/days", f"{folder}/skipped")
    return spark.read.parquet(f"{folder}/days")


def workbook_monthly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the summaries of all workbooks in one run, recording failed workbooks separately."""
    folder = create_scratch_folder(spark, "workbooks")
    sheets = _read_exported_sheets(spark, data_dir)
    workbooks.workbook_monthly_reports(
        *sheets, f"{folder}/summary", f"{folder}/failures"
    )
    return spark.read.parquet(f"{folder}/summary")


def double_booked_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members marked present at several sites on the same date, with double-counted hours."""
    return workbooks.double_booked_members(*_read_exported_sheets(spark, data_dir))


def report_export_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows and hours added and removed by each site's latest report export."""
    return workbooks.report_export_revisions(*_read_exported_sheets(spark, data_dir))


def clean_time_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and cast time records, write them partitioned by month, and quarantine invalid rows."""
    folder = create_scratch_folder(spark, "clean-records")
    report = read_report(spark, data_dir)
    return time_records.clean_time_records(
        report, f"{folder}/clean", f"{folder}/quarantine"
    ).read()


def dedupe_time_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate pasted, resubmitted and superseded records, and report the overcounted hours."""
    target = f"{create_scratch_folder(spark, 'dedupe')}/records"
    table = time_records.dedupe_time_records(read_report(spark, data_dir), target)
    return time_records.summarize_dedupe_impact(table.read())


def apply_report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the time records and merge the change feed into them."""
    table = corrections.report_table(
        spark, f"{create_scratch_folder(spark, 'corrections')}/report"
    )
    corrections.store_report(read_report(spark, data_dir), table)
    corrections.apply_report_changes(table, read_changes(spark, data_dir))
    return table.read().drop(table.partition_column)


def refresh_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the monthly totals, then recompute only the months affected by the change feed."""
    report = read_report(spark, data_dir)
    table = corrections.totals_table(
        spark, f"{create_scratch_folder(spark, 'corrections')}/totals"
    )
    corrections.store_monthly_totals(report, table)
    corrections.refresh_monthly_totals(table, report, read_changes(spark, data_dir))
    return table.read()


def changed_monthly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which published hours the pending corrections would add, remove or change."""
    report = read_report(spark, data_dir)
    return corrections.changed_monthly_hours(report, read_changes(spark, data_dir))


def monthly_hours_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the year's monthly hours as of the November 15 run."""
    cutoff = datetime(DEFAULT_YEAR, 11, 15, tzinfo=timezone.utc)
    report = read_report(spark, data_dir)
    changes = read_changes(spark, data_dir)
    snapshot = corrections.report_as_of(report, changes, cutoff)
    return sum_monthly_hours(valid_records(snapshot, DEFAULT_YEAR))


def apply_attendance_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store attendance by member and date, upsert the day marks, and compare before and after."""
    folder = create_scratch_folder(spark, "marks")
    table = attendance_marks.attendance_table(spark, f"{folder}/attendance")
    attendance_marks.store_attendance(read_attendance(spark, data_dir), table)
    marks = read_marks(spark, data_dir)
    return attendance_marks.apply_attendance_marks(table, marks, f"{folder}/quarantine")


def close_report_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply both pending feeds and publish the year's final hours compared with office hours."""
    sheets = read_attendance(spark, data_dir), read_report(spark, data_dir)
    feeds = read_marks(spark, data_dir), read_changes(spark, data_dir)
    return year_close.close_report_year(
        *sheets, *feeds, create_scratch_folder(spark, "year-close")
    )


def consolidate_hours_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the main sheets, site exports and legacy breakdown into one monthly history."""
    folder = create_scratch_folder(spark, "history")
    history.consolidate_hours_history(
        read_attendance(spark, data_dir),
        read_report(spark, data_dir),
        *_read_exported_sheets(spark, data_dir),
        read_legacy_breakdown(spark, data_dir),
        f"{folder}/history",
        f"{folder}/skipped",
    )
    return spark.read.parquet(f"{folder}/history")


def _build_scratch_settings(spark: SparkSession, data_dir: str) -> ReportSettings:
    folder = create_scratch_folder(spark, "monthly-report")
    return ReportSettings(
        attendance_source=table_path(data_dir, "attendance_raw"),
        report_source=table_path(data_dir, "report_raw"),
        breakdown_target=f"{folder}/breakdown",
        summary_target=f"{folder}/summary",
    )


def _read_exported_sheets(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_exports(spark, data_dir), read_sheet_rows(spark, data_dir)
