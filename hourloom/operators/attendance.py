"""Row-level transformations of the attendance grid.

The monthly report treats each roster row independently, even with duplicate IDs, so these
transformations are projections and never shuffle. See `presence` for per-member aggregation.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourloom.errors import DataValidationError
from hourloom.functions.headers import find_day_columns, month_column_name
from hourloom.functions.text import count_present, is_present, quoted, text_array_sql
from hourloom.operators.checks import check_columns, check_no_duplicate_headers
from hourloom.operators.cleaning import drop_blank_keys, normalize_dates, trim_columns
from hourloom.schema import ABSENT_MARKS, HOURS_PER_DAY, ROSTER_COLUMNS


def get_grid_days(attendance: DataFrame) -> dict[str, date]:
    """Map the grid's day columns to their dates. Raises if there are none or any is duplicated."""
    header = attendance.columns
    days = find_day_columns(header)
    if not days:
        raise DataValidationError(
            "The attendance sheet has no day column such as day_01_05_2026"
        )
    check_no_duplicate_headers(
        (name for name in header if name in days), "The attendance sheet"
    )
    return days


def get_grid_months(attendance: DataFrame) -> list[date]:
    """Return the months covered by the grid's day columns, in chronological order."""
    return sorted({day.replace(day=1) for day in get_grid_days(attendance).values()})


def select_day_columns(
    df: DataFrame, keep: Sequence[str] = ROSTER_COLUMNS
) -> DataFrame:
    """Select the required columns in `keep`, followed by the day columns."""
    check_columns(df, keep, "The attendance sheet")
    return df.selectExpr(*map(quoted, [*keep, *get_grid_days(df)]))


def cells_by_month(attendance: DataFrame) -> Column:
    """Pack a row's day cells into a map from month to two parallel arrays, `days` and `marks`.

    Per-cell logic can then be applied once over an array instead of to each of several hundred
    columns, which keeps query plans and generated code small.
    """
    columns_by_month: dict[date, dict[str, int]] = {}
    for name, day in get_grid_days(attendance).items():
        columns_by_month.setdefault(day.replace(day=1), {})[name] = day.day
    entries = (
        f"DATE '{month}', named_struct('days', array({', '.join(map(str, days.values()))}),"
        f" 'marks', {text_array_sql(days)})"
        for month, days in sorted(columns_by_month.items())
    )
    return F.expr(f"map({', '.join(entries)})")


def flag_presence(
    df: DataFrame, cols: Sequence[str], absent: Sequence[str] = ABSENT_MARKS
) -> DataFrame:
    """Convert the attendance marks in `cols` to boolean presence flags."""
    flags = F.transform(
        F.expr(text_array_sql(cols)), lambda mark: is_present(mark, absent)
    )
    flag_exprs = {
        name: f"_flags[{index}] AS {quoted(name)}" for index, name in enumerate(cols)
    }
    return df.withColumn("_flags", flags).selectExpr(
        *(flag_exprs.get(name, quoted(name)) for name in df.columns)
    )


def count_active_days(
    df: DataFrame,
    keep: Sequence[str] = ROSTER_COLUMNS,
    absent: Sequence[str] = ABSENT_MARKS,
) -> DataFrame:
    """Return each row's `keep` columns and `days_by_month`, a map from month to days present."""
    grid = select_day_columns(df, keep)
    days_by_month = F.transform_values(
        cells_by_month(grid), lambda _, cells: count_present(cells.marks, absent)
    )
    return grid.select(*keep, days_by_month.alias("days_by_month"))


def clean_roster(df: DataFrame) -> DataFrame:
    """Trim member IDs, drop rows with a blank ID and normalize joining dates."""
    return (
        df.transform(trim_columns, ["member_id"])
        .transform(drop_blank_keys, ["member_id"])
        .transform(normalize_dates, "joining_date")
    )


def roster_activity(
    attendance: DataFrame, absent: Sequence[str] = ABSENT_MARKS
) -> DataFrame:
    """Return `member_id`, `joining_date` and `days_by_month` for each roster row with an ID."""
    return attendance.transform(count_active_days, ROSTER_COLUMNS, absent).transform(
        clean_roster
    )


def add_office_hours(
    df: DataFrame, hours_per_day: int = HOURS_PER_DAY, name: str = "office_hours"
) -> DataFrame:
    """Add office hours from `active_days`, with no adjustment for weekends or part-time work."""
    return df.withColumn(name, F.col("active_days") * hours_per_day)


def widen_activity(
    df: DataFrame, months: Sequence[date], hours_per_day: int = HOURS_PER_DAY
) -> DataFrame:
    """Flatten `days_by_month` into active-days and office-hours columns for each month."""
    month_exprs = []
    for month in months:
        days_sql = f"bigint(days_by_month[DATE '{month}'])"
        month_exprs += [
            f"{days_sql} AS {month_column_name(month, 'active_days')}",
            f"{days_sql} * {hours_per_day} AS {month_column_name(month, 'active_days_office_hours')}",
        ]
    return df.selectExpr("* EXCEPT (days_by_month)", *month_exprs)
