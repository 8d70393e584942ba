"""Row-wise cleaning of manually entered tables. None of these transformations shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from hourloom.errors import ConfigurationError
from hourloom.functions.dates import (
    DATE_FORMATS,
    parse_month_label,
    month_label,
    parse_date,
    parse_month,
)
from hourloom.functions.numbers import any_of, number_or_zero
from hourloom.functions.text import as_column, trimmed
from hourloom.operators.checks import check_columns
from hourloom.schema import REPORT_COLUMNS


def project_report(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the 21 required columns of a time report in sheet order, followed by `keep`."""
    cols = [*REPORT_COLUMNS, *keep]
    return check_columns(df, cols, "The time report").select(*cols)


def trim_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Cast columns to string and trim whitespace. Nulls become ''; case is preserved."""
    return df.withColumns({name: trimmed(name) for name in cols})


def coerce_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Cast columns to double. Null, NaN and non-numeric values become 0."""
    numeric_cols = {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }
    zero = F.lit(0.0)
    return df.withColumns(
        {
            name: (
                F.nanvl(F.coalesce(as_column(name).cast("double"), zero), zero)
                if name in numeric_cols
                else number_or_zero(name)
            )
            for name in cols
        }
    )


def normalize_dates(
    df: DataFrame, col: str, formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Format the dates in `col` as 'YYYY-MM-DD'. Unparseable values are only trimmed."""
    iso_date = parse_date(col, formats).cast("string")
    return trim_columns(df, [col]).withColumn(col, F.coalesce(iso_date, as_column(col)))


def parse_months(df: DataFrame, col: str = "report_month") -> DataFrame:
    """Add `month_start`, the month parsed from `col`, or null if it cannot be parsed."""
    return df.withColumn("month_start", parse_month(col))


def label_months(df: DataFrame, col: str = "month_start") -> DataFrame:
    """Add `month_label`, the month of `col` in the form 'January - 2026'."""
    return df.withColumn("month_label", month_label(col))


def months_from_labels(df: DataFrame, col: str = "month_label") -> DataFrame:
    """Add `month_start`, the month parsed from a label or breakdown header, or null."""
    return df.withColumn("month_start", parse_month_label(col))


def drop_blank_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop the rows in which any of the already trimmed `keys` is empty or null."""
    return df.filter(~any_of(as_column(key) == "" for key in keys))


def drop_invalid_months(df: DataFrame) -> DataFrame:
    """Drop the rows whose month `parse_months` could not parse."""
    return df.filter(F.col("month_start").isNotNull())


def filter_year(df: DataFrame, year: int) -> DataFrame:
    """Keep the rows whose `month_start` is in `year`."""
    return df.filter(F.year("month_start") == check_year(year))


def check_year(year: int) -> int:
    """Require a four-digit year, since an abbreviation such as 26 would silently match nothing."""
    if not isinstance(year, int) or not 1000 <= year <= 9999:
        raise ConfigurationError(
            f"The year must be a number of four digits, not {year!r}"
        )
    return year


def drop_all_zero(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Keep the rows in which at least one of `measures` is nonzero."""
    return df.filter(any_of(as_column(name) != 0 for name in measures))
