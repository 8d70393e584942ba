"""Change feeds resolved to the latest row per key, regardless of arrival order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourloom.functions.text import is_blank, is_present, trimmed
from hourloom.operators.joins import join_lookup
from hourloom.schema import REPORT_SCHEMA

CHANGE_ORDER = ("changed_at", "change_id")
MARK_ORDER = ("marked_at", "mark_id")
MARK_KEY = ("member_id", "work_date")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate to one row per key, keeping the greatest by `order_by`. Nulls sort lowest.

    Uses an aggregate instead of a window, so each task emits one row per key before the shuffle
    and a hot key costs no more than any other.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("newest")
    return df.groupBy(*keys).agg(latest).select(*keys, "newest.*")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each entry in a corrections feed."""
    return get_latest_per_key(changes, ["entry_id"], CHANGE_ORDER)


def upserted_records(latest_changes: DataFrame) -> DataFrame:
    """Return the time records to upsert: one for each latest change that is not a delete."""
    return latest_changes.filter(F.col("op") != "delete").select(*REPORT_SCHEMA.names)


def unchanged_records(report: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Return the rows with no matching change, including those without an `entry_id`."""
    return _join_on_entry_id(report, latest_changes, "left_anti")


def replaced_records(report: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Return the rows that a change replaces or deletes."""
    return _join_on_entry_id(report, latest_changes, "left_semi")


def _join_on_entry_id(report: DataFrame, changes: DataFrame, how: str) -> DataFrame:
    return join_lookup(
        report, changes.select("entry_id"), ["entry_id"], how, part_of=changes
    )


def _mark_rejection_reason() -> Column:
    return F.when(is_blank("member_id"), "blank_member_id").when(
        F.col("work_date").isNull(), "missing_work_date"
    )


def rejected_marks(marks: DataFrame) -> DataFrame:
    """Return the raw day marks that lack a member or a date, with a rejection `reason`."""
    return marks.withColumn("reason", _mark_rejection_reason()).dropna(subset="reason")


def valid_marks(marks: DataFrame) -> DataFrame:
    """Return the valid day marks with a trimmed `member_id`, a `present` flag and `month_start`."""
    return marks.filter(_mark_rejection_reason().isNull()).select(
        trimmed("member_id").alias("member_id"),
        "work_date",
        is_present("mark").alias("present"),
        *MARK_ORDER,
        F.trunc("work_date", "month").alias("month_start"),
    )
