"""Parsing of sheets exported as rows of cell arrays, where each sheet has its own header.

Thousands of sheets share one query plan: each header is parsed into a small *layout* of column
positions, and the data rows are joined to their sheet's layout. A sheet's rows are never
collected into a single task, so one huge sheet scales as well as many small ones.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourloom.functions.dates import parse_date_with_format
from hourloom.functions.text import count_present, strip
from hourloom.operators.changes import get_latest_per_key
from hourloom.operators.joins import broadcast_if_small, join_lookup
from hourloom.schema import REPORT_COLUMNS, ROSTER_COLUMNS
from hourloom.sources.scratch import materialize

HeaderDateParser = Callable[[Column], Column]


def day_of_sheet_header(name: Column) -> Column:
    """Parse a header such as '01/05/2026' (January 5) as a date, or return null."""
    return parse_date_with_format(strip(name), "M/d/yyyy")


def parse_day_header(name: Column) -> Column:
    """Parse a header such as 'day_01_05_2026' (January 5) as a date, or return null."""
    return parse_date_with_format(name, "'day_'M_d_yyyy")


def current_exports(exports: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return the latest export per workbook for each of `kinds`."""
    matching_exports = exports.filter(F.col("kind").isin(list(kinds)))
    return get_latest_per_key(
        matching_exports, ["workbook_id", "kind"], ["exported_at", "export_id"]
    )


def sheet_headers(rows: DataFrame, key: str = "export_id") -> DataFrame:
    """Return each sheet's first row (`header`), its number (`header_no`) and a `data_rows` count.

    Aggregating arrays makes Spark sort each task's entire input. Header rows are therefore
    identified by row number first, so only their cells go through the sort-based aggregation.
    """
    row_stats = rows.groupBy(key).agg(
        F.min("row_no").alias("header_no"), (F.count("*") - 1).alias("data_rows")
    )
    row_stats = materialize(row_stats)
    header_keys = broadcast_if_small(
        row_stats.select(F.xxhash64(key, "header_no").alias("place"))
    )
    header_rows = rows.select(key, "row_no", "cells").join(
        header_keys, F.xxhash64(key, "row_no") == F.col("place"), "left_semi"
    )
    return (
        header_rows.unionByName(row_stats, allowMissingColumns=True)
        .groupBy(key)
        .agg(
            F.min_by("cells", "row_no").alias("header"),
            *(F.max(name).alias(name) for name in ("header_no", "data_rows")),
        )
    )


def parse_layouts(
    headers: DataFrame,
    date_parser: HeaderDateParser = day_of_sheet_header,
    all_names_unique: bool = False,
) -> DataFrame:
    """Validate each sheet's `header` against its `kind` and replace it with layout columns.

    - `positions`: the 1-based position of each required column, or 0 if it is missing
    - `days`: the `column_no` and `work_date` of each day header
    - `missing_columns`: the missing column names, comma-separated
    - `fault`: the first validation error, or null if the header is valid

    Required and day column names must be unique. With `all_names_unique`, so must all other
    non-blank names.
    """
    is_attendance = F.col("kind") == "attendance"
    names = F.col("names")
    required = F.col("required")
    days = F.col("days")
    column_dates = F.transform(
        names,
        lambda name, index: F.struct(
            (index + 1).alias("column_no"), date_parser(name).alias("work_date")
        ),
    )
    missing = F.filter(required, lambda name: F.array_position(names, name) == 0)
    day_names = F.transform(days, lambda day: F.element_at(names, day.column_no))
    must_be_unique = F.concat(
        F.filter(names, lambda name: F.array_contains(required, name)),
        F.when(is_attendance, day_names).otherwise(F.array()),
    )
    if all_names_unique:
        must_be_unique = F.filter(names, lambda name: strip(name) != "")
    validation_error = (
        F.when(F.col("header").isNull(), "empty")
        .when(F.col("missing_columns") != "", "missing_columns")
        .when(
            F.size(must_be_unique) > F.size(F.array_distinct(must_be_unique)),
            "repeated_header",
        )
        .when(is_attendance & (F.size(days) == 0), "no_day_columns")
    )
    return (
        headers.withColumns(
            {
                "names": F.coalesce("header", F.array()),
                "required": F.when(
                    is_attendance, F.lit(list(ROSTER_COLUMNS))
                ).otherwise(F.lit(list(REPORT_COLUMNS))),
            }
        )
        .withColumns(
            {
                "positions": F.transform(
                    required, lambda name: F.array_position(names, name).cast("int")
                ),
                "days": F.filter(column_dates, lambda day: day.work_date.isNotNull()),
                "missing_columns": F.array_join(missing, ", "),
            }
        )
        .withColumn("fault", validation_error)
        .drop("header", "names", "required")
    )


def export_layouts(exports: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Add layout columns to `exports`, setting `fault` to 'empty' for exports with no rows."""
    headers = exports.join(sheet_headers(sheet_rows), "export_id", "left")
    return parse_layouts(headers.fillna(0, ["data_rows"]))


def data_rows(rows: DataFrame, layouts: DataFrame, key: str = "export_id") -> DataFrame:
    """Return the non-header rows of each valid sheet, joined to the sheet's layout."""
    valid_layouts = layouts.filter(F.col("fault").isNull())
    joined = join_lookup(
        rows, valid_layouts, [key], spread_by=["row_no"], part_of=layouts
    )
    return joined.filter(F.col("row_no") > F.col("header_no"))


def cell_at(position: Column) -> Column:
    """Return the cell at a 1-based `position`, or '' if it is null or out of bounds."""
    return F.coalesce(F.try_element_at("cells", position), F.lit(""))


def required_cells(required: Sequence[str]) -> list[Column]:
    """Extract the required cells as named columns, using the positions in the sheet's layout."""
    return [
        F.expr(f"coalesce(try_element_at(cells, positions[{index}]), '') AS {name}")
        for index, name in enumerate(required)
    ]


def group_days_by_month(layouts: DataFrame) -> DataFrame:
    """Replace `days` with `columns_by_month`, a map from month to day column positions."""

    def get_month_start(day: Column) -> Column:
        return F.trunc(day.work_date, "month")

    entries = F.transform(
        F.array_distinct(F.transform("days", get_month_start)),
        lambda month: F.struct(
            month, F.filter("days", lambda day: get_month_start(day) == month).column_no
        ),
    )
    return layouts.withColumn("columns_by_month", F.map_from_entries(entries)).drop(
        "days"
    )


def present_cells_by_month() -> Column:
    """Map each month to the row's count of cells marked present. Requires `group_days_by_month`."""
    return F.transform_values(
        "columns_by_month",
        lambda _, positions: count_present(F.transform(positions, cell_at)),
    )
