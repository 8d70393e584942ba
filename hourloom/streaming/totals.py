"""Streaming aggregations: the monthly summary, active days, and sliding submission windows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hourloom.operators.attendance import add_office_hours
from hourloom.operators.changes import MARK_ORDER, valid_marks
from hourloom.operators.records import valid_records
from hourloom.operators.summary import project_summary, summarize
from hourloom.operators.totals import sum_monthly_hours
from hourloom.schema import (
    BUCKETED_METRICS,
    DEFAULT_YEAR,
    HOUR_MEASURES,
    IDENTITY,
    table_schema,
)
from hourloom.sources.text_tables import overwrite_table
from hourloom.streaming.keyed_log import KeyedLog


@dataclass(frozen=True)
class StoredSummary:
    """The monthly summary, stored as two tables: streaming hours and static roster activity.

    They are combined at read time, so a micro-batch neither scans nor rewrites the roster data.
    """

    hours: KeyedLog
    activity_path: str

    def read(self) -> DataFrame:
        """Return the summary of all records processed so far."""
        activity = self.hours.spark.read.parquet(self.activity_path)
        return project_summary(summarize(self.hours.read(), activity))


def summary_table(spark: SparkSession, path: str) -> StoredSummary:
    """Return the monthly summary table that `maintain_summary` writes under `path`."""
    schema = table_schema(
        (IDENTITY, "string"), ("month_start", "date"), (HOUR_MEASURES, "double")
    )
    hours = KeyedLog(spark, f"{path}/hours", schema, [*IDENTITY, "month_start"])
    return StoredSummary(hours, f"{path}/activity")


def maintain_summary(
    report: DataFrame,
    activity: DataFrame,
    table: StoredSummary,
    year: int = DEFAULT_YEAR,
) -> DataStreamWriter:
    """Return a stream writer that incrementally updates the summary for `year`.

    `activity`, the output of `roster_activity`, is written immediately.
    """
    overwrite_table(activity, table.activity_path)
    return table.hours.follow(
        sum_monthly_hours(valid_records(report, year, BUCKETED_METRICS))
    )


def active_days_table(spark: SparkSession, path: str) -> KeyedLog:
    """Return the table of marked days, active days and office hours per member and month."""
    counts = ("marked_days", "active_days", "office_hours")
    schema = table_schema(
        ("member_id", "string"), ("month_start", "date"), (counts, "long")
    )
    return KeyedLog(spark, path, schema, ["member_id", "month_start"])


def maintain_active_days(marks: DataFrame, table: KeyedLog) -> DataStreamWriter:
    """Return a stream writer that updates each member's monthly day counts from attendance marks.

    Each member and month has one state row holding the latest mark per day. Totals are recomputed
    from that row, so a later mark can retract an active day.
    """
    mark_struct = f"struct({', '.join(MARK_ORDER)}, present)"
    latest_presence_exprs = (
        f"max(if(day(work_date) = {day}, {mark_struct}, NULL)).present"
        for day in range(1, 32)
    )
    totals = (
        valid_marks(marks)
        .groupBy(*table.keys)
        .agg(
            F.expr(f"array_compact(array({', '.join(latest_presence_exprs)}))").alias(
                "days"
            )
        )
        .withColumn("marked_days", F.size("days").cast("long"))
        .withColumn("active_days", F.size(F.array_remove("days", False)).cast("long"))
    )
    return table.follow(add_office_hours(totals))


def submission_windows_table(spark: SparkSession, path: str) -> KeyedLog:
    """Return the table of totals per sliding window and project."""
    schema = table_schema(
        ("window_start", "timestamp"),
        ("project_code", "string"),
        ("records", "long"),
        (("effective_hours", "downtime_minutes"), "double"),
    )
    return KeyedLog(spark, path, schema, ["window_start", "project_code"])


def maintain_submission_windows(
    report: DataFrame,
    table: KeyedLog,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> DataStreamWriter:
    """Return a stream writer that aggregates record counts, hours and server downtime per project.

    Uses sliding windows over submission time. State size grows with the number of projects and
    windows, not with the number of records.
    """
    window_totals = (
        valid_records(
            report, metrics=["effective_work_hour", "server_downtime_minutes"]
        )
        .groupBy(
            F.window("submitted_at", window_duration, slide_duration), "project_code"
        )
        .agg(
            F.count("*").alias("records"),
            F.sum("effective_work_hour").alias("effective_hours"),
            F.sum("server_downtime_minutes").alias("downtime_minutes"),
        )
    )
    return table.follow(window_totals.withColumn("window_start", F.col("window.start")))
