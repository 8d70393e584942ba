"""Reshaping of monthly data between long format, map columns and wide format."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from hourloom.functions.dates import date_array
from hourloom.functions.headers import month_column_name, find_month_columns
from hourloom.functions.numbers import number_sql
from hourloom.functions.text import quoted
from hourloom.operators.checks import check_no_duplicate_headers
from hourloom.operators.totals import sum_monthly_metrics
from hourloom.schema import BREAKDOWN_IDS, BREAKDOWN_PRIORITY, METRICS


def nest_months(
    totals: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Aggregate one row per key and month into one row per key, with a `totals_by_month` map.

    The map has one entry per month, regardless of the number of source records.
    """
    entries = F.collect_list(F.struct("month_start", F.struct(*metrics)))
    return totals.groupBy(*keys).agg(
        F.map_from_entries(entries).alias("totals_by_month")
    )


def widen_totals(
    df: DataFrame, months: Sequence[date], metrics: Sequence[str]
) -> DataFrame:
    """Flatten `totals_by_month` into a column per month and metric, null for a missing month."""
    other_cols = [quoted(name) for name in df.columns if name != "totals_by_month"]
    month_exprs = (f"totals_by_month[DATE '{month}'] AS `{month}`" for month in months)
    metric_exprs = (
        f"`{month}`.{quoted(metric)} AS {quoted(month_column_name(month, metric))}"
        for month in months
        for metric in metrics
    )
    return df.selectExpr(*other_cols, *month_exprs).selectExpr(
        *other_cols, *metric_exprs
    )


def combine_metric_pivots(
    df: DataFrame, keys: Sequence[str], metrics: Sequence[str], months: Sequence[date]
) -> DataFrame:
    """Sum `metrics` into one row per key, with a column for each month and metric.

    All metrics share the same aggregation, so no join is needed afterwards.
    """
    return (
        df.transform(sum_monthly_metrics, keys, metrics)
        .transform(nest_months, keys, metrics)
        .transform(widen_totals, months, metrics)
    )


def pivot_months(
    df: DataFrame, keys: Sequence[str], metric: str, months: Sequence[date]
) -> DataFrame:
    """Sum one metric into one row per key, with a column for each month."""
    return combine_metric_pivots(df, keys, [metric], months)


def fill_month_grid(
    df: DataFrame, months: Sequence[date], metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Put a column per month and metric last, by month. Nulls and missing columns become 0."""
    existing_cols = set(df.columns)
    fill_exprs = {
        name: f"coalesce({quoted(name)}, 0D)" if name in existing_cols else "0D"
        for name in (
            month_column_name(month, metric) for month in months for metric in metrics
        )
    }
    return df.selectExpr(
        *(quoted(name) for name in df.columns if name not in fill_exprs),
        *(f"{expr} AS {quoted(name)}" for name, expr in fill_exprs.items()),
    )


def metric_rank(metric: str, priority: Sequence[str] = BREAKDOWN_PRIORITY) -> int:
    """Return a metric's one-based rank within its month. Unknown metrics tie for last."""
    return (priority.index(metric) if metric in priority else len(priority)) + 1


def order_breakdown_columns(
    df: DataFrame, priority: Sequence[str] = BREAKDOWN_PRIORITY
) -> DataFrame:
    """Put the ID columns first, then month columns by month and `priority`, then any others."""
    columns = df.columns
    month_cols = sorted(
        find_month_columns(columns),
        key=lambda column: (column.month, metric_rank(column.metric, priority)),
    )
    ids = [name for name in BREAKDOWN_IDS if name in columns]
    ordered_cols = dict.fromkeys(
        [*ids, *(column.name for column in month_cols), *columns]
    )
    return df.selectExpr(*map(quoted, ordered_cols))


def unpivot_months(
    df: DataFrame, ids: Sequence[str], metrics: Sequence[str] = BREAKDOWN_PRIORITY
) -> DataFrame:
    """Unpivot month columns to one row per input row and month, with `metrics` as doubles.

    Missing columns, nulls and non-numeric values all become 0.
    """
    month_cols = find_month_columns(df.columns)
    metric_cols = [column for column in month_cols if column.metric in metrics]
    check_no_duplicate_headers(
        (month_column_name(c.month, c.metric) for c in metric_cols), "The breakdown"
    )
    col_refs = {
        (column.month, column.metric): quoted(column.name) for column in metric_cols
    }
    all_numeric = all(
        isinstance(df.schema[column.name].dataType, NumericType)
        for column in metric_cols
    )
    cell_type, parse_sql = (
        ("double", "nanvl(cell, 0D)") if all_numeric else ("string", number_sql("cell"))
    )

    def build_month_sql(month: date) -> str:
        casts = (
            f"{cell_type}({col_refs.get((month, metric), 'NULL')})"
            for metric in metrics
        )
        return f"array({', '.join(casts)})"

    # Parse values before the explode, so a downstream filter cannot make Spark parse them again.
    months = sorted({column.month for column in month_cols})
    grid_sql = f"CAST(array({', '.join(map(build_month_sql, months))}) AS ARRAY<ARRAY<{cell_type}>>)"
    parsed = F.expr(
        f"transform({grid_sql}, row -> transform(row, cell -> coalesce({parse_sql}, 0D)))"
    )
    return df.select("*", F.posexplode(parsed).alias("_month", "_numbers")).select(
        *map(quoted, ids),
        date_array(months)[F.col("_month")].alias("month_start"),
        *(
            F.expr(f"_numbers[{index}]").alias(metric)
            for index, metric in enumerate(metrics)
        ),
    )
