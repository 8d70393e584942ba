"""Consolidate hours and active days from the main sheets, site exports and legacy breakdown."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourloom.operators.attendance import add_office_hours
from hourloom.operators.checks import check_columns
from hourloom.operators.cleaning import drop_all_zero, drop_blank_keys, trim_columns
from hourloom.operators.presence import day_bit, member_months
from hourloom.operators.records import valid_records
from hourloom.operators.reshape import unpivot_months
from hourloom.plans.workbooks import current_layouts, extract_day_marks, skipped_exports
from hourloom.schema import IDENTITY, REPORT_COLUMNS
from hourloom.sources.exports import data_rows, required_cells
from hourloom.sources.text_tables import overwrite_table

_KEYS = ["member_id", "month_start"]
_HOURS_COLUMN = "effective_work_hour"


def consolidate_hours_history(
    attendance: DataFrame,
    report: DataFrame,
    exports: DataFrame,
    sheet_rows: DataFrame,
    legacy: DataFrame,
    target: str,
    skipped_target: str,
) -> None:
    """Write effective hours, active days and office hours per member and month, for all years.

    Records from the main sheets and each workbook's current exports are unioned, and attendance
    dates are deduplicated across grids. `sites` is the number of workbooks contributing to a row,
    counting the main sheets as one. The `legacy` breakdown is a fallback for member-months missing
    from every other source. Invalid exports are listed in `skipped_target`, with no fallback to an
    older export.
    """
    layouts = current_layouts(exports, sheet_rows, "attendance", "report")
    monthly_totals = (
        _union_tables(
            [
                *_extract_main_sheets(attendance, report),
                *_extract_site_sheets(sheet_rows, layouts),
            ]
        )
        .groupBy(*_KEYS, "workbook_id")
        .agg(
            F.sum(_HOURS_COLUMN).alias(_HOURS_COLUMN),
            F.bit_or("day_bits").alias("day_bits"),
        )
        .groupBy(*_KEYS)
        .agg(
            F.zeroifnull(F.sum(_HOURS_COLUMN)).alias("effective_hours"),
            F.zeroifnull(F.bit_count(F.bit_or("day_bits")))
            .cast("double")
            .alias("active_days"),
            F.count("*").alias("sites"),
        )
    )
    history = monthly_totals.join(_legacy_monthly_totals(legacy), _KEYS, "full").select(
        *_KEYS,
        F.coalesce("effective_hours", "legacy_hours").alias("effective_hours"),
        F.coalesce("active_days", "legacy_days").alias("active_days"),
        "sites",
    )
    output = add_office_hours(history).selectExpr(
        "* EXCEPT (sites)", "zeroifnull(sites) AS sites", "sites IS NULL AS from_legacy"
    )
    overwrite_table(skipped_exports(layouts), skipped_target)
    overwrite_table(output, target)


def _union_tables(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _extract_main_sheets(
    attendance: DataFrame, report: DataFrame
) -> tuple[DataFrame, DataFrame]:
    return (
        valid_records(report, metrics=[_HOURS_COLUMN]).select(*_KEYS, _HOURS_COLUMN),
        member_months(attendance)
        .filter(F.col("day_bits") != 0)
        .select(*_KEYS, "day_bits"),
    )


def _extract_site_sheets(
    sheet_rows: DataFrame, layouts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    report_rows = data_rows(sheet_rows, layouts.filter(F.col("kind") == "report"))
    raw_records = report_rows.select("workbook_id", *required_cells(REPORT_COLUMNS))
    present_marks = extract_day_marks(
        sheet_rows, layouts.filter(F.col("kind") == "attendance")
    ).filter("present")
    return (
        valid_records(raw_records, metrics=[_HOURS_COLUMN]).select(
            "workbook_id", *_KEYS, _HOURS_COLUMN
        ),
        present_marks.select(
            "workbook_id",
            "member_id",
            F.trunc("work_date", "month").alias("month_start"),
            day_bit(F.dayofmonth("work_date")).alias("day_bits"),
        ),
    )


def _legacy_monthly_totals(legacy: DataFrame) -> DataFrame:
    """Aggregate the legacy breakdown to hours and active days per member and month.

    A breakdown repeats hours per roster row and days per identity, so both are deduplicated.
    """
    return (
        check_columns(legacy, IDENTITY, "The breakdown")
        .transform(trim_columns, IDENTITY)
        .transform(drop_blank_keys, ["member_id"])
        .transform(unpivot_months, IDENTITY, [_HOURS_COLUMN, "active_days"])
        .groupBy(*IDENTITY, "month_start")
        .agg(F.max(_HOURS_COLUMN).alias("hours"), F.max("active_days").alias("days"))
        .groupBy(*_KEYS)
        .agg(F.sum("hours").alias("legacy_hours"), F.max("days").alias("legacy_days"))
        .transform(drop_all_zero, ["legacy_hours", "legacy_days"])
    )
