"""Queries that run each streaming job on a replay of the tables in a data folder.

The input is replayed out of order in several batches, and the job is restarted between them. Each
query writes its tables to a new scratch folder and returns their final contents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hourloom.operators.attendance import roster_activity
from hourloom.schema import (
    BUCKETED_METRICS,
    CHANGE_SCHEMA,
    IDENTITY,
    MARK_SCHEMA,
    REPORT_SCHEMA,
)
from hourloom.sources.scratch import create_scratch_folder
from hourloom.sources.tables import (
    read_attendance,
    read_changes,
    read_marks,
    read_report,
)
from hourloom.streaming import ingest, reminders, sittings, totals
from hourloom.streaming.feeds import replay


def stream_clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest time records into clean and quarantine tables, and summarize the outcomes."""
    folder = create_scratch_folder(spark, "ingest")
    clean = ingest.clean_log(spark, f"{folder}/clean")
    quarantine = ingest.quarantine_log(spark, f"{folder}/quarantine")
    replay(
        lambda report: ingest.ingest_records(report, clean, quarantine),
        (read_report(spark, data_dir), REPORT_SCHEMA),
    )
    return ingest.summarize_ingest_outcomes(clean, quarantine)


def stream_report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest version of every corrected record, including tombstones."""
    table = ingest.entry_state_table(
        spark, f"{create_scratch_folder(spark, 'changes')}/entries"
    )
    replay(
        lambda changes: ingest.track_entry_state(changes, table),
        (read_changes(spark, data_dir), CHANGE_SCHEMA),
    )
    return table.read()


def stream_dedupe_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate attendance marks and compute how many days late each was recorded."""
    log = ingest.mark_log(spark, f"{create_scratch_folder(spark, 'marks')}/log")
    replay(
        lambda marks: ingest.append_new_marks(marks, log),
        (read_marks(spark, data_dir), MARK_SCHEMA),
    )
    return log.read().drop(*log.partition_columns)


def stream_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the monthly summary as time records arrive."""
    activity = roster_activity(read_attendance(spark, data_dir))
    table = totals.summary_table(
        spark, f"{create_scratch_folder(spark, 'summary')}/summary"
    )
    replay(
        lambda report: totals.maintain_summary(report, activity, table),
        _report_feed(spark, data_dir, *BUCKETED_METRICS),
    )
    return table.read()


def stream_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each member's active days and office hours as attendance marks arrive."""
    table = totals.active_days_table(
        spark, f"{create_scratch_folder(spark, 'active-days')}/totals"
    )
    replay(
        lambda marks: totals.maintain_active_days(marks, table),
        (read_marks(spark, data_dir), MARK_SCHEMA),
    )
    return table.read()


def stream_submission_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate record counts, hours and downtime per project over sliding 24-hour windows."""
    table = totals.submission_windows_table(
        spark, f"{create_scratch_folder(spark, 'windows')}/windows"
    )
    metrics = ("effective_work_hour", "server_downtime_minutes")
    replay(
        lambda report: totals.maintain_submission_windows(report, table),
        _report_feed(spark, data_dir, "submitted_at", "project_code", *metrics),
    )
    return table.read()


def stream_backfill_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sessions in which a member submits records for three or more work dates."""
    table = sittings.sittings_table(
        spark, f"{create_scratch_folder(spark, 'sittings')}/sittings"
    )
    replay(
        lambda report: sittings.maintain_sittings(report, table),
        _report_feed(
            spark, data_dir, "submitted_at", "work_date", "effective_work_hour"
        ),
    )
    return sittings.find_backfill_sessions(table)


def stream_missing_time_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the present marks that have no matching time record within 48 hours."""
    table = reminders.reminders_table(
        spark, f"{create_scratch_folder(spark, 'reminders')}/events"
    )
    replay(
        lambda marks, report: reminders.maintain_reminders(marks, report, table),
        (read_marks(spark, data_dir), MARK_SCHEMA),
        _report_feed(spark, data_dir, "submitted_at", "work_date"),
    )
    return reminders.due_reminders(table)


def _report_feed(
    spark: SparkSession, data_dir: str, *columns: str
) -> tuple[DataFrame, StructType]:
    """Build a time record feed of only the keys and `columns`, to avoid copying unused columns."""
    fields = [REPORT_SCHEMA[name] for name in ("report_month", *IDENTITY, *columns)]
    return read_report(spark, data_dir), StructType(fields)
