"""Query entry points that run each analysis on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hourloom.analytics import (
    attendance,
    estimates,
    hours,
    members,
    projects,
    reporting_lines,
    utilization,
)
from hourloom.operators.totals import sum_monthly_metrics
from hourloom.schema import DEFAULT_YEAR
from hourloom.sources.scratch import create_scratch_folder
from hourloom.sources.tables import (
    read_attendance,
    read_legacy_breakdown,
    read_valid_records,
)
from hourloom.sources.text_tables import overwrite_table

# The year covered by the manually maintained legacy breakdown.
LEGACY_YEAR = 2024


def monthly_metric_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all 16 metrics per identity and month, for every year."""
    return sum_monthly_metrics(read_valid_records(spark, data_dir))


def hours_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year's hours and headcount by role, allocation and month, with all subtotals."""
    return hours.hours_subtotals(read_valid_records(spark, data_dir, DEFAULT_YEAR))


def time_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each role's monthly tracked time across the twelve activities."""
    return hours.compute_time_category_mix(
        read_valid_records(spark, data_dir, DEFAULT_YEAR)
    )


def top_members_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten members by effective hours for each role and month."""
    return hours.top_members_by_month(read_valid_records(spark, data_dir, DEFAULT_YEAR))


def monthly_hours_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, stddev and exact percentiles of members' monthly hours per allocation."""
    return hours.compute_monthly_hours_percentiles(
        read_valid_records(spark, data_dir, DEFAULT_YEAR)
    )


def late_record_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how late-arriving records change each month's hours between runs on the 15th."""
    return hours.compute_late_record_restatements(
        read_valid_records(spark, data_dir, DEFAULT_YEAR)
    )


def year_over_year_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare this year's hours and headcount per role and month with the legacy breakdown."""
    breakdown = read_legacy_breakdown(spark, data_dir)
    records = read_valid_records(spark, data_dir, DEFAULT_YEAR)
    return hours.compare_year_over_year_hours(
        breakdown, LEGACY_YEAR, records, DEFAULT_YEAR
    )


def member_role_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each member's role and allocation."""
    return members.build_member_role_history(read_valid_records(spark, data_dir))


def member_hours_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly hours per member with the change, 3-month mean and year-to-date total."""
    return members.member_hours_trend(read_valid_records(spark, data_dir, DEFAULT_YEAR))


def weekly_overtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weeks in which a member logged more than 40 hours."""
    return members.compute_weekly_overtime(read_valid_records(spark, data_dir))


def project_billing_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and year-to-date unbilled hours per project."""
    return projects.compute_project_billing_gap(
        read_valid_records(spark, data_dir, DEFAULT_YEAR)
    )


def project_key_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top contributor and their share of hours per project and quarter."""
    return projects.find_project_key_members(read_valid_records(spark, data_dir))


def downtime_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive days when server downtime affected at least half of a project's members."""
    return projects.find_downtime_incidents(read_valid_records(spark, data_dir))


def project_staff_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of projects that share members in the same months."""
    return projects.compute_project_staff_overlap(
        read_valid_records(spark, data_dir, DEFAULT_YEAR)
    )


def daily_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct members present each day and over rolling 7- and 28-day windows."""
    return attendance.compute_daily_headcount(read_attendance(spark, data_dir))


def absence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find absences of a week or more and flag whether the member returned."""
    return attendance.absence_spells(read_attendance(spark, data_dir))


def presence_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of a week or more that a member worked without a day off."""
    return attendance.find_presence_streaks(read_attendance(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for each joining-month cohort."""
    return attendance.compute_cohort_retention(read_attendance(spark, data_dir))


def headcount_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly headcount movement into new, retained, returning and churned members."""
    return attendance.headcount_movement(read_attendance(spark, data_dir))


def attendance_mark_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each attendance mark per month."""
    return attendance.profile_attendance_marks(read_attendance(spark, data_dir))


def leave_adjusted_office_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute members' monthly office hours excluding leave."""
    return attendance.compute_leave_adjusted_office_hours(
        read_attendance(spark, data_dir)
    )


def member_month_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare effective hours with office hours per member and month."""
    return utilization.compute_member_month_utilization(
        *_read_records_and_attendance(spark, data_dir)
    )


def team_month_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare effective hours with office hours per team and month."""
    return utilization.compute_team_month_utilization(
        *_read_records_and_attendance(spark, data_dir)
    )


def office_hours_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate monthly office hours to the projects that members worked on."""
    return utilization.allocate_office_hours_by_project(
        *_read_records_and_attendance(spark, data_dir)
    )


def tenure_ramp_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effective share of logged time by months of tenure."""
    return utilization.compute_tenure_ramp_up(
        *_read_records_and_attendance(spark, data_dir)
    )


def reporting_line_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up headcount and effective hours over each lead's direct and indirect reports."""
    return reporting_lines.roll_up_reporting_lines(
        *_read_records_and_attendance(spark, data_dir)
    )


def approx_distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write member sketches per project and month, then merge them to estimate distinct counts."""
    path = f"{create_scratch_folder(spark, 'sketches')}/project_members"
    overwrite_table(
        estimates.sketch_project_members(read_valid_records(spark, data_dir)), path
    )
    return estimates.estimate_distinct_members(spark.read.parquet(path))


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of every metric per month."""
    return estimates.approx_metric_quantiles(
        read_valid_records(spark, data_dir, DEFAULT_YEAR)
    )


def approx_shared_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find member ids with an implausibly large share of a month's records."""
    return estimates.approx_shared_logins(
        read_valid_records(spark, data_dir, DEFAULT_YEAR)
    )


def _read_records_and_attendance(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_valid_records(spark, data_dir, DEFAULT_YEAR), read_attendance(
        spark, data_dir
    )
