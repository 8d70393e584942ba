"""Column names, metric groups and business constants shared by every job."""

from collections.abc import Sequence

from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DEFAULT_YEAR = 2026
HOURS_PER_DAY = 8

# Only these marks and blank cells count as absent. Even "Leave" counts as present.
ABSENT_MARKS = ("unavailable",)

# One member can report under several identities, for example after a change of role.
IDENTITY = ("member_id", "full_name", "resource_type", "resource_allocation")

# Time record metrics, in sheet order.
PRODUCTION_METRICS = ("annotation_minutes", "qa_minutes")
OTHER_TIME_METRICS = (
    "crosscheck_minutes",
    "meeting_minutes",
    "project_study_minutes",
    "resource_training_minutes",
    "group_support_minutes",
    "documentation_minutes",
    "demo_minutes",
    "break_minutes",
    "server_downtime_minutes",
    "free_minutes",
)
MINUTE_METRICS = (*PRODUCTION_METRICS, *OTHER_TIME_METRICS)
METRICS = (
    "effective_work_hour",
    "final_working_hour",
    "client_billing_hours",
    *MINUTE_METRICS,
    "total_logged_hours",
)

# Required columns for each sheet.
REPORT_COLUMNS = ("report_month", *IDENTITY, *METRICS)
ROSTER_COLUMNS = ("member_id", "joining_date")

# Maps each summary hour measure to the metrics it sums. The published figures have always
# summed minutes without converting them to hours, so nothing here is divided by 60.
HOUR_MEASURE_METRICS = {
    "effective_hours": ("effective_work_hour",),
    "production_hours": PRODUCTION_METRICS,
    "other_time_tracking_hours": OTHER_TIME_METRICS,
}
HOUR_MEASURES = tuple(HOUR_MEASURE_METRICS)
BUCKETED_METRICS = tuple(
    metric for metrics in HOUR_MEASURE_METRICS.values() for metric in metrics
)

# Breakdown column order: the leading identifiers, then the columns within each month.
BREAKDOWN_IDS = (
    "member_id",
    "full_name",
    "joining_date",
    "resource_type",
    "resource_allocation",
)
BREAKDOWN_PRIORITY = (
    "effective_work_hour",
    "final_working_hour",
    "client_billing_hours",
    "total_logged_hours",
    *MINUTE_METRICS,
    "active_days",
    "active_days_office_hours",
)

SUMMARY_MEASURES = (*HOUR_MEASURES, "active_days", "active_hour")
SUMMARY_COLUMNS = (*BREAKDOWN_IDS, "month_label", *SUMMARY_MEASURES)

# Explicit schemas for the three feeds. A correction contains the full replacement record.
RECORD_FIELDS = (
    *(StructField(name, StringType()) for name in REPORT_COLUMNS),
    StructField("work_date", DateType()),
    StructField("project_code", StringType()),
    StructField("remarks", StringType()),
    StructField("submitted_at", TimestampType()),
)
REPORT_SCHEMA = StructType([StructField("entry_id", LongType()), *RECORD_FIELDS])
CHANGE_SCHEMA = StructType(
    [
        StructField("change_id", LongType()),
        StructField("entry_id", LongType()),
        StructField("op", StringType()),
        StructField("changed_at", TimestampType()),
        *RECORD_FIELDS,
    ]
)
MARK_SCHEMA = StructType(
    [
        StructField("mark_id", LongType()),
        StructField("member_id", StringType()),
        StructField("work_date", DateType()),
        StructField("mark", StringType()),
        StructField("marked_at", TimestampType()),
    ]
)


def table_schema(*columns: tuple[str | Sequence[str], str]) -> StructType:
    """Build a schema from (column name or names, SQL type) pairs."""
    fields = (
        f"{name} {sql_type}"
        for names, sql_type in columns
        for name in ([names] if isinstance(names, str) else names)
    )
    return StructType.fromDDL(", ".join(fields))
