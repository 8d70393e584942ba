"""Time record aggregations. Each uses partial aggregation before the shuffle."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourloom.functions.text import quoted
from hourloom.schema import HOUR_MEASURES, IDENTITY, METRICS, HOUR_MEASURE_METRICS


def sums(column_names: Sequence[str]) -> list[Column]:
    """Build a sum expression for each column, aliased to the column's name."""
    return [F.expr(f"sum({quoted(name)}) AS {quoted(name)}") for name in column_names]


def sum_monthly_metrics(
    df: DataFrame, keys: Sequence[str] = IDENTITY, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Group by `keys` and month, counting rows as `records` and summing `metrics`."""
    return df.groupBy(*keys, "month_start").agg(
        F.count("*").alias("records"), *sums(metrics)
    )


def add_time_buckets(
    df: DataFrame, buckets: Mapping[str, Sequence[str]] = HOUR_MEASURE_METRICS
) -> DataFrame:
    """Add one column per bucket with the sum of its metrics, treating nulls as 0."""
    return df.withColumns(
        {
            bucket: F.expr(
                " + ".join(f"coalesce({quoted(metric)}, 0D)" for metric in metrics)
            )
            for bucket, metrics in buckets.items()
        }
    )


def sum_monthly_hours(records: DataFrame, keys: Sequence[str] = IDENTITY) -> DataFrame:
    """Sum the three hour measures by `keys` and month.

    Combining the metrics into measures first means shuffling 3 sums instead of 13.
    """
    return records.transform(add_time_buckets).transform(
        sum_monthly_metrics, keys, HOUR_MEASURES
    )


def sum_effective_hours(
    records: DataFrame, keys: Sequence[str] = ("member_id",)
) -> DataFrame:
    """Sum effective hours by `keys` and month; by default per member, across their identities."""
    total = F.sum("effective_work_hour").alias("effective_hours")
    return records.groupBy(*keys, "month_start").agg(total)


def distinct_months(*dfs: DataFrame) -> DataFrame:
    """Return the distinct non-null `month_start` values across `dfs`, in calendar order."""
    months = reduce(DataFrame.unionByName, (df.select("month_start") for df in dfs))
    return months.dropna().distinct().orderBy("month_start")


def list_months(df: DataFrame) -> list[date]:
    """Collect the distinct months in calendar order, for use in column names.

    Months have low cardinality, so they are safe to collect to the driver.
    """
    return sorted(df.agg(F.collect_set("month_start")).first()[0])
