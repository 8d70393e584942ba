"""Analyses of reported time by role and month. `records` is the output of `valid_records`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourloom.functions.dates import utc_date
from hourloom.functions.headers import find_month_columns
from hourloom.functions.numbers import add_up
from hourloom.operators.cleaning import drop_blank_keys, filter_year, trim_columns
from hourloom.operators.order_statistics import histogram, percentiles
from hourloom.operators.reshape import unpivot_months
from hourloom.operators.totals import sum_effective_hours, sum_monthly_hours, sums
from hourloom.schema import HOUR_MEASURES, IDENTITY, MINUTE_METRICS, PRODUCTION_METRICS
from hourloom.sources.scratch import materialize


def hours_subtotals(records: DataFrame) -> DataFrame:
    """Aggregate hours and exact headcount by role, allocation and month, with all subtotals.

    Rolled-up dimensions are null in subtotal rows. Records are pre-aggregated per member, so the
    cube's eightfold row expansion applies to those totals rather than to the raw records.
    """
    keys = ["resource_type", "resource_allocation"]
    return (
        sum_monthly_hours(records, [*keys, "member_id"])
        .cube(*keys, "month_start")
        .agg(
            F.sum("records").alias("records"),
            F.count_distinct("member_id").alias("members"),
            *sums(HOUR_MEASURES),
        )
    )


def compute_time_category_mix(records: DataFrame) -> DataFrame:
    """Break down each role's monthly tracked minutes across the twelve activities."""
    keys = ["resource_type", "month_start"]
    per_member = records.groupBy(*keys, "member_id").agg(
        *sums(MINUTE_METRICS),
        *(F.expr(f"max({m} > 0) AS did_{m}") for m in MINUTE_METRICS),
    )
    per_role = per_member.groupBy(*keys).agg(
        *sums(MINUTE_METRICS),
        *(F.expr(f"count_if(did_{m}) AS did_{m}") for m in MINUTE_METRICS),
    )
    stack_args = ", ".join(
        f"'{metric}', {metric}, did_{metric}" for metric in MINUTE_METRICS
    )
    is_production = F.col("metric").isin(list(PRODUCTION_METRICS))
    return per_role.select(
        *keys,
        add_up(MINUTE_METRICS).alias("all_minutes"),
        F.expr(
            f"stack({len(MINUTE_METRICS)}, {stack_args}) AS (metric, total_minutes, members)"
        ),
    ).select(
        *keys,
        "metric",
        F.when(is_production, "production").otherwise("other").alias("bucket"),
        "total_minutes",
        "members",
        F.try_divide("total_minutes", "all_minutes").alias("time_share"),
    )


def top_members_by_month(records: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the members with the most effective hours per month and role. Ties share a rank.

    Filtering directly on the rank lets Spark keep only each task's top rows before the shuffle,
    so no single task has to process an entire role.
    """
    keys = ["month_start", "resource_type"]
    totals = materialize(
        sum_effective_hours(records, ["resource_type", "member_id"]).withColumn(
            "effective_hours", F.round("effective_hours", 6)
        )
    )
    by_hours = Window.partitionBy(*keys).orderBy(F.desc("effective_hours"))
    ranked = totals.withColumn("hours_rank", F.rank().over(by_hours))
    group_sizes = totals.groupBy(*keys).agg(F.count("*").alias("group_members"))
    return (
        ranked.filter(F.col("hours_rank") <= top_n)
        .join(group_sizes, keys)
        .withColumn("hours_rank", F.col("hours_rank").cast("long"))
        .select(*keys, "member_id", "effective_hours", "hours_rank", "group_members")
    )


def compute_monthly_hours_percentiles(records: DataFrame) -> DataFrame:
    """Compute mean, stddev and exact percentiles of monthly effective hours per allocation."""
    keys = ["resource_allocation", "month_start"]
    fractions = {"p10_hours": 0.1, "median_hours": 0.5, "p90_hours": 0.9}
    totals = materialize(
        sum_effective_hours(records, ["resource_allocation", "member_id"])
    )
    summary_stats = totals.groupBy(*keys).agg(
        F.count("*").alias("members"),
        F.avg("effective_hours").alias("mean_hours"),
        F.stddev_samp("effective_hours").alias("stddev_hours"),
    )
    quantiles = percentiles(
        histogram(totals, keys, F.col("effective_hours")), keys, fractions
    )
    return summary_stats.join(quantiles.drop("n"), keys)


def compute_late_record_restatements(
    records: DataFrame, run_day: int = 15
) -> DataFrame:
    """Compute how late-arriving records change each month's published hours across scheduled runs.

    Runs start at midnight UTC on `run_day`, and each month is first published in the following
    month. A record is included in the first such run after its submission.
    """
    run_offset = run_day - 1
    cycle_month = F.trunc(F.date_sub(utc_date("submitted_at"), run_offset), "month")
    run_date = F.date_add(
        F.add_months(F.greatest("month_start", cycle_month), 1), run_offset
    )
    by_run_date = Window.partitionBy("month_start").orderBy("run_date")
    return (
        records.groupBy("month_start", run_date.alias("run_date"))
        .agg(
            F.count("*").alias("new_records"),
            F.count_distinct("member_id").alias("members"),
            F.sum("effective_work_hour").alias("new_hours"),
        )
        .withColumn("published_hours", F.sum("new_hours").over(by_run_date))
    )


def compare_year_over_year_hours(
    breakdown: DataFrame, old_year: int, records: DataFrame, new_year: int
) -> DataFrame:
    """Compare a legacy breakdown with new records on monthly effective hours and headcount by role.

    The breakdown repeats an identity for each roster row, so its hours are deduplicated with max
    rather than summed. The `old_year` values are null for months with no column in the breakdown.
    """
    metric = "effective_work_hour"
    old_totals = (
        breakdown.transform(trim_columns, IDENTITY)
        .transform(drop_blank_keys, ["member_id"])
        .transform(unpivot_months, IDENTITY, [metric])
        .transform(filter_year, old_year)
        .groupBy(*IDENTITY, "month_start")
        .agg(F.max(metric).alias("effective_hours"))
    )
    new_totals = sum_effective_hours(filter_year(records, new_year), IDENTITY)
    old_months = [
        column.month.month
        for column in find_month_columns(breakdown.columns)
        if column.metric == metric and column.month.year == old_year
    ]

    coverage_by_year = {
        old_year: F.col("month_no").isin(old_months),
        new_year: F.lit(True),
    }
    hours_aggs, headcount_aggs = [], []
    for year, is_covered in coverage_by_year.items():
        in_year = F.year("month_start") == year
        total = F.sum(F.when(in_year, F.col("effective_hours")).otherwise(0.0))
        hours_aggs.append(F.when(is_covered, total).alias(f"hours_{year}"))
        headcount_aggs.append(
            F.when(is_covered, F.count_if(in_year)).alias(f"members_{year}")
        )
    return (
        old_totals.unionByName(new_totals)
        .filter(F.col("effective_hours") != 0)
        .groupBy("resource_type", "member_id", "month_start")
        .agg(*sums(["effective_hours"]))
        .withColumn("month_no", F.month("month_start").cast("long"))
        .groupBy("resource_type", "month_no")
        .agg(*hours_aggs, *headcount_aggs)
        .withColumn(
            "hours_ratio", F.try_divide(f"hours_{new_year}", f"hours_{old_year}")
        )
    )
