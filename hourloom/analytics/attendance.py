"""Analyses of the attendance grid."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourloom.functions.dates import calendar_months_between
from hourloom.functions.text import count_present, is_present, trimmed
from hourloom.operators.attendance import cells_by_month, get_grid_days, get_grid_months
from hourloom.operators.checks import build_row_count_aggs
from hourloom.operators.presence import (
    is_work_date_bit_set,
    create_dates_df,
    explode_days,
    joining_dates,
    member_months,
    present_dates,
    roster_rows,
)
from hourloom.schema import ABSENT_MARKS, HOURS_PER_DAY

# Marks that the report counts as present even though they indicate that no work was done.
LEAVE_MARKS = ("leave", "sick leave", "absent", "0", "-")

_DAY_BITS = 31


def compute_daily_headcount(attendance: DataFrame) -> DataFrame:
    """Count distinct members present on each date and over rolling 7- and 28-day windows.

    Recent presence is derived from each member's day bitmask, so the exact rolling distinct
    counts reduce to sums and need no range join.
    """
    days = get_grid_days(attendance).values()
    windows = {"present_members": 1, "members_7d": 7, "members_28d": 28}
    # Shift the previous month's bits to end directly below the current month's bits.
    timeline_expr = (
        f"shiftleft(bigint(day_bits), {_DAY_BITS})"
        f" | shiftleft(bigint(bits_before), {_DAY_BITS} - day(month_start - 1))"
    )
    counts = (
        member_months(attendance)
        .withColumn("bits_before", _previous_month_mask())
        .withColumn("timeline", F.expr(timeline_expr))
        .select(
            "month_start",
            *(
                _rolling_presence_mask(size).alias(name)
                for name, size in windows.items()
            ),
        )
        .transform(explode_days, days)
        .groupBy("work_date")
        .agg(
            *build_row_count_aggs(
                {name: is_work_date_bit_set(name) for name in windows}
            )
        )
    )
    calendar = create_dates_df(attendance.sparkSession, set(days), "work_date")
    return calendar.join(counts, "work_date", "left").fillna(0)


def _rolling_presence_mask(window_days: int) -> Column:
    """Return a bitmask of days with presence on that day or in the prior `window_days - 1` days."""
    return F.expr(
        " | ".join(f"shiftright(timeline, {_DAY_BITS - i})" for i in range(window_days))
    )


def _previous_month_mask() -> Column:
    """Return the member's day bitmask for the previous calendar month, or 0 if not in the grid."""
    by_month = Window.partitionBy("member_id").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(by_month) == F.add_months(
        "month_start", -1
    )
    return F.when(is_consecutive, F.lag("day_bits").over(by_month)).otherwise(0)


def absence_spells(attendance: DataFrame, min_days: int = 7) -> DataFrame:
    """Find absences of at least `min_days` consecutive calendar days that follow a present date.

    An ongoing absence ends on the last date of the grid and has `came_back` set to false.
    """
    dates = F.col("present_dates")
    grid_end = F.lit(max(get_grid_days(attendance).values()))
    next_present = F.get(dates, F.col("position") + 1)
    last_date = F.coalesce(F.date_sub(next_present, 1), grid_end)
    return (
        present_dates(attendance)
        .select("*", F.posexplode_outer(dates).alias("position", "last_present"))
        .select(
            "member_id",
            F.date_add("last_present", 1).alias("first_date"),
            last_date.alias("last_date"),
            F.datediff(last_date, "last_present").cast("long").alias("absent_days"),
            next_present.isNotNull().alias("came_back"),
        )
        .filter(F.col("absent_days") >= min_days)
    )


def find_presence_streaks(attendance: DataFrame, min_days: int = 7) -> DataFrame:
    """Find streaks of at least `min_days` consecutive days on which a member was present."""
    return (
        present_dates(attendance)
        .select(
            "member_id",
            F.posexplode_outer("present_dates").alias("position", "work_date"),
        )
        .groupBy("member_id", F.date_sub("work_date", "position").alias("streak"))
        .agg(
            F.min("work_date").alias("first_date"),
            F.max("work_date").alias("last_date"),
            F.count("work_date").alias("present_days"),
        )
        .filter(F.col("present_days") >= min_days)
        .drop("streak")
    )


def compute_cohort_retention(attendance: DataFrame) -> DataFrame:
    """Compute the share of each joining-month cohort present in that month and each later one."""
    cohorts = joining_dates(attendance).select(
        "member_id", F.trunc("joined_on", "month").alias("cohort_month")
    )
    months_since = calendar_months_between("cohort_month", "month_start").alias(
        "months_since"
    )
    return (
        member_months(attendance)
        .join(cohorts, "member_id")
        .filter(F.col("month_start") >= F.col("cohort_month"))
        .groupBy("cohort_month", "month_start", months_since)
        .agg(
            F.count("*").alias("cohort_members"),
            F.count_if(F.col("present_days") > 0).alias("active_members"),
        )
        .withColumn("retention", F.col("active_members") / F.col("cohort_members"))
    )


def headcount_movement(attendance: DataFrame) -> DataFrame:
    """Count active members (new, retained and returning) and churned members per month."""
    by_month = Window.partitionBy("member_id").orderBy("month_start")
    is_active = F.col("day_bits") != 0
    was_active = F.col("was_active")
    is_first = F.col("is_first")
    conditions = {
        "active_members": is_active,
        "new_members": is_active & is_first,
        "staying_members": is_active & was_active,
        "returning_members": is_active & ~is_first & ~was_active,
        "lost_members": ~is_active & was_active,
    }
    counts = (
        member_months(attendance)
        .withColumns(
            {
                "was_active": _previous_month_mask() != 0,
                "is_first": F.count_if(is_active).over(by_month) == 1,
            }
        )
        .groupBy("month_start")
        .agg(*build_row_count_aggs(conditions))
    )
    calendar = create_dates_df(
        attendance.sparkSession, get_grid_months(attendance), "month_start"
    )
    return calendar.join(counts, "month_start", "left").fillna(0)


def profile_attendance_marks(attendance: DataFrame) -> DataFrame:
    """Count each attendance mark per month to reveal leave and typos that count as present."""
    return (
        _unpivot_monthly_marks(attendance)
        .withColumn("cell", F.explode("marks"))
        .groupBy("month_start", F.lower(trimmed("cell")).alias("mark"))
        .agg(
            F.count("*").alias("cells"), F.count_distinct("member_id").alias("members")
        )
        .withColumn("counts_as_present", is_present("mark"))
    )


def compute_leave_adjusted_office_hours(
    attendance: DataFrame, leave_marks: Sequence[str] = LEAVE_MARKS
) -> DataFrame:
    """Return published and leave-adjusted office hours for member-months that include leave."""
    marks = F.col("marks")
    published_days = F.sum(count_present(marks))
    worked_days = F.sum(count_present(marks, (*ABSENT_MARKS, *leave_marks)))
    return (
        _unpivot_monthly_marks(attendance)
        .groupBy("member_id", "month_start")
        .agg(
            (published_days - worked_days).alias("leave_days"),
            (published_days * HOURS_PER_DAY).alias("office_hours"),
            (worked_days * HOURS_PER_DAY).alias("adjusted_hours"),
        )
        .filter(F.col("leave_days") > 0)
    )


def _unpivot_monthly_marks(attendance: DataFrame) -> DataFrame:
    """Unpivot to one row per roster row and month, with the daily values in the `marks` array."""
    return (
        roster_rows(attendance, (), cells_by_month(attendance).alias("by_month"))
        .select("member_id", F.explode_outer("by_month").alias("month_start", "month"))
        .select("member_id", "month_start", "month.marks")
    )
