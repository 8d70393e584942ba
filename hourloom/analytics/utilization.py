"""Utilization metrics from reported time and attendance. `records` is the output of `valid_records`.

Unlike the published summary, these count each member once: both inputs are aggregated to one row
per member, or member and month, before joining, so duplicate roster rows cause no join fan-out.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourloom.functions.dates import calendar_months_between
from hourloom.operators.cleaning import filter_year
from hourloom.operators.presence import add_teams, joining_dates, member_months
from hourloom.operators.totals import sum_effective_hours, sum_monthly_metrics, sums
from hourloom.schema import DEFAULT_YEAR, HOURS_PER_DAY

_MEMBER_MONTH_KEYS = ["member_id", "month_start"]


def compute_member_month_utilization(
    records: DataFrame, attendance: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute the monthly ratio of effective hours to office hours for members in either input."""
    monthly_df = _join_hours_and_attendance(records, attendance, year).drop("silent")
    return monthly_df.withColumn(
        "utilization", F.try_divide("effective_hours", "office_hours")
    )


def compute_team_month_utilization(
    records: DataFrame, attendance: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute utilization per team and month, and count present members who reported no time."""
    return (
        _join_hours_and_attendance(records, attendance, year)
        .transform(add_teams, attendance)
        .groupBy("team", "month_start")
        .agg(
            F.count("*").alias("members"),
            F.count_if("silent").alias("silent_members"),
            *sums(["effective_hours", "office_hours"]),
        )
        .withColumn("utilization", F.try_divide("effective_hours", "office_hours"))
    )


def allocate_office_hours_by_project(
    records: DataFrame, attendance: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Allocate each member's monthly office hours to projects in proportion to effective hours.

    Office hours of members with no positive effective hours are allocated to project code ''.
    """
    worked_df = filter_year(records, year).filter(F.col("effective_work_hour") > 0)
    member_month_window = Window.partitionBy(*_MEMBER_MONTH_KEYS)
    shares_df = sum_effective_hours(
        worked_df, ["member_id", "project_code"]
    ).withColumn(
        "share",
        F.col("effective_hours") / F.sum("effective_hours").over(member_month_window),
    )
    allocated_hours = F.col("office_hours") * F.coalesce("share", F.lit(1.0))
    return (
        _compute_office_hours(attendance, year)
        .join(shares_df, _MEMBER_MONTH_KEYS, "left")
        .fillna("", ["project_code"])
        .groupBy("project_code", "month_start")
        .agg(
            F.sum(allocated_hours).alias("office_hours"), F.count("*").alias("members")
        )
    )


def compute_tenure_ramp_up(records: DataFrame, attendance: DataFrame) -> DataFrame:
    """Compute the ratio of effective hours to logged hours by role and months of tenure."""
    keys = ["member_id", "resource_type"]
    metrics = ["effective_work_hour", "total_logged_hours"]
    return (
        sum_monthly_metrics(records, keys, metrics)
        .join(joining_dates(attendance), "member_id")
        .withColumn("tenure_month", calendar_months_between("joined_on", "month_start"))
        .filter(F.col("tenure_month") >= 0)
        .groupBy("resource_type", "tenure_month")
        .agg(
            F.count_distinct("member_id").alias("members"),
            F.sum("effective_work_hour").alias("effective_hours"),
            F.sum("total_logged_hours").alias("logged_hours"),
        )
        .withColumn("effective_share", F.try_divide("effective_hours", "logged_hours"))
    )


def _compute_office_hours(attendance: DataFrame, year: int) -> DataFrame:
    present_df = filter_year(member_months(attendance), year).filter(
        F.col("present_days") > 0
    )
    office_hours = (F.col("present_days") * HOURS_PER_DAY).alias("office_hours")
    return present_df.select(*_MEMBER_MONTH_KEYS, "present_days", office_hours)


def _join_hours_and_attendance(
    records: DataFrame, attendance: DataFrame, year: int
) -> DataFrame:
    hours_df = sum_effective_hours(filter_year(records, year))
    return hours_df.join(
        _compute_office_hours(attendance, year), _MEMBER_MONTH_KEYS, "full"
    ).select(
        *_MEMBER_MONTH_KEYS,
        *(
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("effective_hours", "present_days", "office_hours")
        ),
        F.col("effective_hours").isNull().alias("silent"),
    )
