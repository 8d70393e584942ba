"""Repair unparseable cells that the report zeroes, drops or keeps as text.

Each cell has two independent candidate values. The *spelled* value comes from parsing its text
leniently. The *implied* value is inferred from the rest of the data:

- a minute metric is the remainder of the logged total, and the total is the sum of the minutes
- a month comes from the record's work date
- a joining date comes from a parseable one on another roster row for the same member

The repair uses the spelled value unless it is out of range: more than 24 hours, more minutes or
effective hours than the logged total, or a month that starts after the record was submitted. Final
and billed hours are agreed figures rather than components of the logged time, so only the 24-hour
limit applies to them. The implied value is the fallback. A repair's *basis* indicates confidence:

- 'confirmed': both candidates match
- 'spelling' or 'context': only one candidate is valid
- 'conflict': both candidates are valid but differ
- 'unknown': neither candidate is valid, so there is no repair
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourloom.functions.dates import parse_date, parse_month, utc_date
from hourloom.functions.numbers import number_sql, parse_number
from hourloom.functions.spellings import (
    normalize_text,
    parse_loose_amount,
    parse_loose_date,
    parse_loose_month,
)
from hourloom.functions.text import is_blank, strip, text_array_sql
from hourloom.operators.cleaning import trim_columns
from hourloom.operators.joins import join_aggregate
from hourloom.operators.presence import joining_dates
from hourloom.quality.records import unparsed_cells
from hourloom.schema import METRICS, MINUTE_METRICS

TRUSTED_BASES = ("confirmed", "spelling", "context")

_TOTAL_HOURS_COLUMN = "total_logged_hours"


def repair_mistyped_cells(report: DataFrame, attendance: DataFrame) -> DataFrame:
    """Return one row per non-blank, unparseable cell, with its candidate values and repair."""
    report_repairs = report.select(
        F.lit("report").alias("sheet"),
        "entry_id",
        "member_id",
        F.inline(_record_repairs()),
    )
    return trim_columns(report_repairs, ["member_id"]).unionByName(
        _joining_date_repairs(attendance), allowMissingColumns=True
    )


def repair_report(report: DataFrame, bases: Sequence[str] = TRUSTED_BASES) -> DataFrame:
    """Apply the repairs whose basis is in `bases` to the raw time records, without a shuffle."""
    accepted = F.filter(
        _record_repairs(), lambda repair: repair.basis.isin(list(bases))
    )
    entries = F.transform(
        accepted, lambda repair: F.struct(repair.column_name, repair.repaired_value)
    )
    columns = ("report_month", *METRICS)
    return (
        report.withColumn("_repairs", F.map_from_entries(entries))
        .withColumns(
            {name: F.expr(f"coalesce(_repairs['{name}'], {name})") for name in columns}
        )
        .drop("_repairs")
    )


def _record_repairs() -> Column:
    """Return the repairs for a raw time record as an array."""
    is_invalid_month = parse_month("report_month").isNull() & ~is_blank("report_month")
    invalid_months = F.when(is_invalid_month, F.array("report_month")).otherwise(
        F.array()
    )
    evidence = F.concat(
        F.transform(invalid_months, _month_evidence),
        F.transform(unparsed_cells(), _metric_evidence),
    )
    return F.transform(evidence, _resolve_repair)


def _month_evidence(text: Column) -> Column:
    parsed = parse_loose_month(normalize_text(text))
    candidates = (F.date_format(day, "yyyy-MM") for day in (parsed, "work_date"))
    return _build_evidence(
        F.lit("report_month"), text, *candidates, parsed > utc_date("submitted_at")
    )


def _metric_evidence(cell: Column) -> Column:
    is_minute_metric = cell.metric.isin(list(MINUTE_METRICS))
    logged_minutes = parse_number(_TOTAL_HOURS_COLUMN) * 60
    known_minutes = F.expr(
        f"aggregate({text_array_sql(MINUTE_METRICS)}, 0D,"
        f" (sum, text) -> sum + coalesce({number_sql('text')}, 0D))"
    )
    unparsed = F.filter(
        unparsed_cells(),
        lambda other: other.metric.isin(*MINUTE_METRICS, _TOTAL_HOURS_COLUMN),
    )
    remaining_minutes = F.round(logged_minutes - known_minutes)
    inferred = (
        F.when(F.size(unparsed) > 1, None)
        .when(is_minute_metric & (remaining_minutes >= 0), remaining_minutes)
        .when(cell.metric == _TOTAL_HOURS_COLUMN, F.round(known_minutes / 60, 2))
    )

    minutes_per_unit = F.when(is_minute_metric, 1).otherwise(60)
    parsed = F.round(
        parse_loose_amount(normalize_text(cell.cell_text), minutes_per_unit), 2
    )
    logged_total = F.when(is_minute_metric, F.round(logged_minutes)).when(
        cell.metric == "effective_work_hour", parse_number(_TOTAL_HOURS_COLUMN)
    )
    upper_bound = F.least(24 * 60 / minutes_per_unit, logged_total)
    return _build_evidence(
        cell.metric, cell.cell_text, parsed, inferred, parsed > upper_bound
    )


def _joining_date_repairs(attendance: DataFrame) -> DataFrame:
    def is_unparseable(cell: Column) -> Column:
        return (strip(cell) != "") & parse_date(strip(cell)).isNull()

    def build_date_evidence(text: Column) -> Column:
        parsed = parse_loose_date(normalize_text(text))
        return _build_evidence(
            F.lit("joining_date"), text, parsed, F.col("joined_on"), F.lit(False)
        )

    invalid_dates = F.filter(F.array("joining_date"), is_unparseable)
    repairs = F.transform(
        F.transform(F.array("typed"), build_date_evidence), _resolve_repair
    )
    return (
        attendance.select("member_id", F.explode(invalid_dates).alias("typed"))
        .transform(trim_columns, ["member_id"])
        .transform(join_aggregate, joining_dates(attendance), ["member_id"], "left")
        .select(F.lit("attendance").alias("sheet"), "member_id", F.inline(repairs))
    )


def _build_evidence(
    column_name: Column,
    text: Column,
    parsed: Column,
    inferred: Column,
    is_out_of_range: Column,
) -> Column:
    """Build a cell's evidence struct, with the candidate values as strings the report can parse."""
    return F.struct(
        column_name.alias("column_name"),
        text.alias("cell_text"),
        parsed.cast("string").alias("spelled_value"),
        inferred.cast("string").alias("implied_value"),
        is_out_of_range.alias("impossible"),
    )


def _resolve_repair(cell: Column) -> Column:
    """Add `repaired_value` and `basis` to a struct from `_build_evidence`."""
    parsed = F.when(cell.impossible, None).otherwise(cell.spelled_value)
    inferred = cell.implied_value
    basis = (
        F.when(parsed == inferred, "confirmed")
        .when(parsed != inferred, "conflict")
        .when(parsed.isNotNull(), "spelling")
        .when(inferred.isNotNull(), "context")
        .otherwise("unknown")
    )
    repaired = cell.withField("repaired_value", F.coalesce(parsed, inferred))
    return repaired.withField("basis", basis).dropFields("impossible")
