"""Year-end close: apply pending corrections and attendance marks, and publish the final totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourloom.operators.attendance import select_day_columns
from hourloom.operators.changes import (
    MARK_KEY,
    MARK_ORDER,
    get_latest_per_key,
    rejected_marks,
    unchanged_records,
    upserted_records,
    valid_marks,
    get_latest_changes,
)
from hourloom.operators.checks import check_columns
from hourloom.operators.presence import day_bit, member_months
from hourloom.operators.records import rejected_records
from hourloom.plans.corrections import hours_before_and_after
from hourloom.schema import DEFAULT_YEAR, HOUR_MEASURES, HOURS_PER_DAY, REPORT_COLUMNS
from hourloom.sources.scratch import materialize
from hourloom.sources.text_tables import overwrite_table

_KEYS = ("member_id", "month_start")


def close_report_year(
    attendance: DataFrame,
    report: DataFrame,
    marks: DataFrame,
    changes: DataFrame,
    output_dir: str,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Publish and return each member's monthly hours and days, before and after the change feeds.

    Writes the `closed` table to the year's subdirectory of `output_dir`, along with the
    `invalid_records` left after corrections and the `unusable_marks`, both with rejection reasons.
    Both sheets are validated before any write. Inputs are not modified, so the job is idempotent.
    """
    check_columns(report, ("entry_id", *REPORT_COLUMNS), "The time report")
    grid = select_day_columns(attendance)

    latest_changes = materialize(get_latest_changes(changes), measure=True)
    final_totals = _aggregate_final_totals(
        hours_before_and_after(report, latest_changes, year),
        _union_day_bits(grid, marks, year),
    )
    invalid_records = unchanged_records(
        rejected_records(report), latest_changes
    ).unionByName(
        rejected_records(upserted_records(latest_changes)), allowMissingColumns=True
    )
    overwrite_table(invalid_records, f"{output_dir}/{year}/invalid_records")
    overwrite_table(rejected_marks(marks), f"{output_dir}/{year}/unusable_marks")
    overwrite_table(final_totals, f"{output_dir}/{year}/closed")
    return report.sparkSession.read.parquet(f"{output_dir}/{year}/closed")


def _union_day_bits(grid: DataFrame, marks: DataFrame, year: int) -> DataFrame:
    """Union the grid's `day_bits` rows with bitmask rows for each day's latest valid mark."""
    in_year = F.year("month_start") == year
    day_mask = day_bit(F.dayofmonth("work_date"))
    latest_marks = get_latest_per_key(
        valid_marks(marks).filter(in_year), MARK_KEY, MARK_ORDER
    ).select(
        *_KEYS,
        day_mask.alias("marked_bits"),
        F.when(F.col("present"), day_mask).alias("present_bits"),
    )
    grid_days = member_months(grid).filter(in_year).select(*_KEYS, "day_bits")
    return grid_days.unionByName(latest_marks, allowMissingColumns=True)


def _aggregate_final_totals(hours: DataFrame, days: DataFrame) -> DataFrame:
    """Aggregate the union of hours and days, avoiding the join skew a shared login would cause."""

    def sum_measure(flag_column: str, measure: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col(flag_column), F.col(measure))), F.lit(0.0))

    bits_before, marked_bits, present_bits = (
        F.zeroifnull(F.bit_or(name))
        for name in ("day_bits", "marked_bits", "present_bits")
    )
    bits_after = bits_before.bitwiseAND(F.bitwise_not(marked_bits)).bitwiseOR(
        present_bits
    )
    return (
        hours.unionByName(days, allowMissingColumns=True)
        .groupBy(*_KEYS)
        .agg(
            sum_measure("old", "effective_hours").alias("hours_before"),
            *(sum_measure("new", measure).alias(measure) for measure in HOUR_MEASURES),
            F.bit_count(bits_before).cast("long").alias("days_before"),
            F.bit_count(bits_after).cast("long").alias("present_days"),
            F.count("old").alias("records"),
        )
        .filter(F.greatest("records", "days_before", "present_days") > 0)
        .drop("records")
        .withColumn("office_hours", F.col("present_days") * HOURS_PER_DAY)
        .withColumn("utilization", F.try_divide("effective_hours", "office_hours"))
    )
