"""Mapping between spreadsheet headers and the library's column names."""

import re
from datetime import date

from pyspark.sql import DataFrame

from hourloom.functions.headers import (
    MONTH_NAMES,
    parse_day_column,
    month_column_name,
    find_month_columns,
)
from hourloom.schema import BREAKDOWN_PRIORITY

DEFAULT_MEMBER_HEADER = "Member ID"

# Spreadsheet header for each column, except the member key, whose header varies by site.
SHEET_HEADERS = {
    "report_month": "REPORT_MONTH",
    "full_name": "Full Name",
    "joining_date": "Joining Date",
    "resource_type": "Resource Type",
    "resource_allocation": "Resource Allocation",
    "effective_work_hour": "Effective Work Hour",
    "final_working_hour": "Final Working Hour",
    "client_billing_hours": "Client Billing Hours",
    "annotation_minutes": "Annotation Time (Minutes)",
    "qa_minutes": "QA Time (Minutes)",
    "crosscheck_minutes": "Crosscheck Time (Minutes)",
    "meeting_minutes": "Meeting Time (Minutes)",
    "project_study_minutes": "Project Study (Minutes)",
    "resource_training_minutes": "Resource Training (Minutes) - This section is for lead",
    "group_support_minutes": "Q&A Group support (Minutes)",
    "documentation_minutes": "Documentation (Minutes)",
    "demo_minutes": "Demo (Minutes)",
    "break_minutes": "Break Time (Minutes)",
    "server_downtime_minutes": "Server Downtime (Minutes)",
    "free_minutes": "Free time (Minutes)",
    "total_logged_hours": "Total Logged Hours",
    "active_days": "Active Days",
    "active_days_office_hours": "Active Days Office Hours",
    "month_label": "Month",
    "effective_hours": "Effective Hours",
    "production_hours": "Production Hours",
    "other_time_tracking_hours": "Other Time Tracking Hours",
    "active_hour": "Active Hour",
}


def from_sheet_headers(
    df: DataFrame, member_header: str = DEFAULT_MEMBER_HEADER
) -> DataFrame:
    """Rename a downloaded sheet's columns: 'Full Name' to full_name, '1/5/2026' to day_1_5_2026."""
    names = {header: name for name, header in SHEET_HEADERS.items()} | {
        member_header: "member_id"
    }
    for month in {column.month for column in find_month_columns(df.columns)}:
        names |= {
            _format_month_header(month, metric): month_column_name(month, metric)
            for metric in BREAKDOWN_PRIORITY
        }
    return df.toDF(
        *(
            names.get(header) or _to_day_column_name(header) or header
            for header in df.columns
        )
    )


def to_sheet_headers(
    df: DataFrame, member_header: str = DEFAULT_MEMBER_HEADER
) -> DataFrame:
    """Rename the columns of a breakdown or summary to their spreadsheet headers."""
    headers = SHEET_HEADERS | {"member_id": member_header}
    for name, month, metric in find_month_columns(df.columns):
        headers[name] = _format_month_header(month, metric)
    return df.toDF(*(headers.get(name, name) for name in df.columns))


def _to_day_column_name(header: str) -> str | None:
    if not re.fullmatch(r"\d+/\d+/\d+", header.strip()):
        return None
    name = "day_" + header.strip().replace("/", "_")
    return name if parse_day_column(name) else None


def _format_month_header(month: date, metric: str) -> str:
    label = f"{MONTH_NAMES[month.month - 1].title()} - {month.year:04d}"
    separator = " " if metric.startswith("active_days") else "_"
    return f"{label}{separator}{SHEET_HEADERS.get(metric, metric)}"
