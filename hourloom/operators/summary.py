"""Build summary rows, and project and sort the published tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourloom.functions.headers import find_month_columns
from hourloom.functions.text import quoted
from hourloom.operators.attendance import add_office_hours
from hourloom.operators.cleaning import drop_all_zero, label_months
from hourloom.operators.joins import join_activity
from hourloom.operators.reshape import nest_months
from hourloom.operators.totals import sum_monthly_metrics
from hourloom.schema import (
    BREAKDOWN_IDS,
    HOUR_MEASURES,
    HOURS_PER_DAY,
    IDENTITY,
    SUMMARY_MEASURES,
)


def monthly_rows(pairs: DataFrame, hours_per_day: int = HOURS_PER_DAY) -> DataFrame:
    """Explode each joined identity-roster pair into one row per month with the five measures.

    Months come from the keys of `totals_by_month` and `days_by_month`. Other columns pass through.
    Rows whose measures are all 0 are dropped.
    """
    totals = F.col("totals_by_month")
    days = F.col("days_by_month")
    month = F.col("month_start")
    return (
        pairs.withColumn(
            "month_start", F.explode(F.array_union(_keys(totals), _keys(days)))
        )
        .withColumns(
            {"hours": totals[month], "active_days": F.coalesce(days[month], F.lit(0))}
        )
        .selectExpr(
            "* EXCEPT (totals_by_month, days_by_month, hours)",
            *(f"coalesce(hours.{name}, 0D) AS {name}" for name in HOUR_MEASURES),
        )
        .transform(add_office_hours, hours_per_day, "active_hour")
        .transform(drop_all_zero, SUMMARY_MEASURES)
    )


def _keys(month_map: Column) -> Column:
    return F.coalesce(F.map_keys(month_map), F.array())


def summarize(
    hours: DataFrame, activity: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Aggregate `hours` by identity and month, join roster activity, and return `monthly_rows`.

    `scope` lists extra grouping columns, such as a report year, that split `hours` into
    independent reports.
    """
    keys = [*scope, *IDENTITY]
    return (
        hours.transform(sum_monthly_metrics, keys, HOUR_MEASURES)
        .transform(nest_months, keys, HOUR_MEASURES)
        .transform(join_activity, activity)
        .transform(monthly_rows)
    )


def sort_summary(df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Sort by member, calendar month and name, with tiebreakers for a deterministic order."""
    tiebreakers = (
        "resource_type",
        "resource_allocation",
        "joining_date",
        *SUMMARY_MEASURES,
    )
    return _sort(df, *scope, "member_id", "month_start", "full_name", *tiebreakers)


def project_summary(df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Project `monthly_rows` to any `scope` columns followed by the 11 published columns."""
    measures = (f"double({name}) AS {name}" for name in SUMMARY_MEASURES)
    return label_months(df).selectExpr(*scope, *BREAKDOWN_IDS, "month_label", *measures)


def sort_breakdown(df: DataFrame) -> DataFrame:
    """Sort by identity, breaking ties between roster rows by joining date and active days."""
    active_day_columns = (
        c.name for c in find_month_columns(df.columns) if c.metric == "active_days"
    )
    return _sort(df, *IDENTITY, "joining_date", *map(quoted, active_day_columns))


def _sort(df: DataFrame, *keys: str) -> DataFrame:
    # Salt the sort with the partition ID so that heavily duplicated rows don't skew one task.
    return df.orderBy(*keys, F.spark_partition_id())
