"""Maintain the attendance table, one row per member and date, from a feed of attendance marks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourloom.operators.changes import MARK_KEY, MARK_ORDER, rejected_marks, valid_marks
from hourloom.operators.presence import member_days
from hourloom.schema import table_schema
from hourloom.sources.partitioned import PartitionedTable
from hourloom.sources.scratch import materialize
from hourloom.sources.text_tables import overwrite_table


def attendance_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the attendance table, partitioned by month.

    Each row holds a member's `present` flag for one date and the mark that set it.
    """
    schema = table_schema(
        ("member_id", "string"),
        ("work_date", "date"),
        ("present", "boolean"),
        ("marked_at", "timestamp"),
        ("mark_id", "long"),
        ("month_start", "date"),
    )
    return PartitionedTable(spark, path, schema, "month_start")


def store_attendance(attendance: DataFrame, table: PartitionedTable) -> None:
    """Overwrite an `attendance_table` from the attendance grid.

    Grid cells have no timestamp, so any mark takes precedence over them.
    """
    null_mark_columns = {
        name: F.lit(None).cast(table.schema[name].dataType) for name in MARK_ORDER
    }
    table.replace_all(member_days(attendance).withColumns(null_mark_columns))


def apply_attendance_marks(
    table: PartitionedTable, marks: DataFrame, quarantine_target: str
) -> DataFrame:
    """Upsert the latest mark per member and date, and return monthly day counts before and after.

    Only month partitions that appear in the feed are rewritten. Marks without a member or a date
    are quarantined. Each row stores its mark, so stale or replayed marks have no effect.
    """
    keys = ["member_id", "month_start"]
    table.recover()
    present_days = F.count_if("present")
    before = materialize(
        table.read().groupBy(*keys).agg(present_days.alias("days_before"))
    )
    overwrite_table(rejected_marks(marks), quarantine_target)
    table.upsert_newest(valid_marks(marks), MARK_KEY, MARK_ORDER)
    after = (
        table.read()
        .groupBy(*keys)
        .agg(present_days.alias("days_after"), F.count("mark_id").alias("marked_days"))
    )
    comparison = after.join(before, keys, "left").fillna(0, ["days_before"])
    return comparison.select(*keys, "days_before", "days_after", "marked_days")
