"""Fail-fast validation. DataFrame checks return their input, so they chain with `df.transform`."""

import logging
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourloom.errors import DataValidationError

log = logging.getLogger(__name__)


def check_source(df: DataFrame, label: str) -> DataFrame:
    """Fail if the source has no header, and warn if it has a header but no rows."""
    if not df.columns:
        raise DataValidationError(f"{label} is empty: it has no header")
    if df.select(F.lit(1)).isEmpty():
        log.warning("%s has a header but no rows", label)
    return df


def check_columns(df: DataFrame, required_cols: Sequence[str], label: str) -> DataFrame:
    """Fail unless each required column appears exactly once. Case and whitespace must match."""
    columns = df.columns
    if missing := [name for name in required_cols if name not in columns]:
        raise DataValidationError(
            f"{label} lacks required columns: {', '.join(missing)}"
        )
    check_no_duplicate_headers(
        (name for name in columns if name in required_cols), label
    )
    return df


def check_no_duplicate_headers(headers: Iterable[str], label: str) -> None:
    """Fail on duplicate headers, which make column references ambiguous."""
    if duplicates := [name for name, count in Counter(headers).items() if count > 1]:
        raise DataValidationError(f"{label} repeats headers: {', '.join(duplicates)}")


def check_has_rows(df: DataFrame, label: str) -> DataFrame:
    """Fail if the DataFrame is empty. The scan stops at the first row found."""
    if df.select(F.lit(1)).isEmpty():
        raise DataValidationError(f"There are no {label}")
    return df


def build_row_count_aggs(rules: Mapping[str, Column]) -> list[Column]:
    """Build aggregates for `agg` or `observe` that count the rows matching each named rule."""
    return [F.count_if(rule).alias(name) for name, rule in rules.items()]
