"""Analyses of each member's reported time. `records` is the output of `valid_records`.

All window functions run over monthly totals rather than raw records, so window partitions are
not skewed even when a shared login accounts for a third of all records.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourloom.operators.totals import sum_effective_hours
from hourloom.schema import HOURS_PER_DAY


def build_member_role_history(records: DataFrame) -> DataFrame:
    """Build a monthly SCD Type 2 history of each member's role and allocation.

    Each month uses the (role, allocation) pair with the most records, or the smallest pair on a
    tie. A new version starts whenever the pair differs from the member's previous reported month.
    """
    tracked_cols = ["resource_type", "resource_allocation"]
    most_frequent = F.min(F.struct(-F.col("count"), *tracked_cols))
    by_month = Window.partitionBy("member_id").orderBy("month_start")
    by_version = Window.partitionBy("member_id").orderBy("version_no")
    has_changed = ~F.struct(*tracked_cols).eqNullSafe(
        F.lag(F.struct(*tracked_cols)).over(by_month)
    )
    return (
        records.groupBy("member_id", "month_start", *tracked_cols)
        .count()
        .groupBy("member_id", "month_start")
        .agg(*(most_frequent[name].alias(name) for name in tracked_cols))
        .withColumn("changed", has_changed)
        .withColumn("version_no", F.count_if("changed").over(by_month))
        .groupBy("member_id", "version_no", *tracked_cols)
        .agg(
            F.min("month_start").alias("valid_from"),
            F.count("*").alias("reported_months"),
        )
        .withColumn("valid_to", F.lead("valid_from").over(by_version))
        .select(
            "member_id",
            "version_no",
            *tracked_cols,
            "valid_from",
            "valid_to",
            "reported_months"
        )
    )


def member_hours_trend(records: DataFrame) -> DataFrame:
    """Compute monthly effective hours per member with the change, 3-month mean and running total.

    Missing months between a member's first and last reported month are filled with 0.
    """
    by_month = Window.partitionBy("member_id").orderBy("month_start")
    month = F.col("month_start")
    hours = F.col("effective_hours")
    gap_end = F.coalesce(F.add_months(F.lead(month).over(by_month), -1), month)
    gap_filled = (
        sum_effective_hours(records)
        .withColumn("gap_end", gap_end)
        .withColumn(
            "filled",
            F.explode(F.sequence(month, "gap_end", F.expr("INTERVAL 1 MONTH"))),
        )
        .select(
            "member_id",
            F.col("filled").alias("month_start"),
            F.when(F.col("filled") == month, hours)
            .otherwise(0.0)
            .alias("effective_hours"),
        )
    )
    return gap_filled.withColumns(
        {
            "hours_change": hours - F.lag(hours).over(by_month),
            "three_month_mean": F.avg(hours).over(by_month.rowsBetween(-2, 0)),
            "hours_to_date": F.sum(hours).over(by_month),
        }
    )


def compute_weekly_overtime(
    records: DataFrame, hours_per_day: int = HOURS_PER_DAY, days_per_week: int = 5
) -> DataFrame:
    """Return the weeks (starting Monday) in which a member logged more than the standard hours."""
    standard_weekly_hours = hours_per_day * days_per_week
    week_start = F.date_sub("work_date", F.weekday("work_date"))
    return (
        records.dropna(subset="work_date")
        .groupBy("member_id", "work_date")
        .agg(F.sum("total_logged_hours").alias("day_hours"))
        .groupBy("member_id", week_start.alias("week_start"))
        .agg(
            F.round(F.sum("day_hours"), 6).alias("logged_hours"),
            F.count("*").alias("days_worked"),
            F.count_if(F.round("day_hours", 6) > hours_per_day).alias("long_days"),
        )
        .filter(F.col("logged_hours") > standard_weekly_hours)
        .withColumn("overtime_hours", F.col("logged_hours") - standard_weekly_hours)
        .select(
            "member_id",
            "week_start",
            "logged_hours",
            "overtime_hours",
            "days_worked",
            "long_days",
        )
    )
