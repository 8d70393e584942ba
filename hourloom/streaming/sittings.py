"""Group each member's submissions into sessions (sittings) with a 30-minute inactivity gap.

Spark's session window needs a watermark, which would drop late records, and it sorts all of a
member's records in one task. Instead, records are pre-aggregated into 30-minute slots, which cannot
contain a session boundary. The per-member sort is then bounded by elapsed time, not record count.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hourloom.functions.dates import time_bucket
from hourloom.operators.records import valid_records
from hourloom.schema import table_schema
from hourloom.streaming.keyed_log import KeyedLog

SESSION_GAP_SECONDS = 30 * 60


def sittings_table(spark: SparkSession, path: str) -> KeyedLog:
    """Return the table of submissions per member and 30-minute slot, used to build sessions."""
    schema = table_schema(
        ("member_id", "string"),
        (("slot", "records"), "long"),
        (("first_at", "last_at"), "timestamp"),
        ("work_dates", "array<date>"),
        ("effective_hours", "double"),
    )
    return KeyedLog(spark, path, schema, ["member_id", "slot"])


def maintain_sittings(report: DataFrame, table: KeyedLog) -> DataStreamWriter:
    """Aggregate incoming records by member and slot. A late record can merge two sessions."""
    slot_aggregates = (
        valid_records(report, metrics=["effective_work_hour"])
        .dropna(subset="submitted_at")
        .groupBy(
            "member_id", time_bucket("submitted_at", SESSION_GAP_SECONDS).alias("slot")
        )
        .agg(
            F.min("submitted_at").alias("first_at"),
            F.max("submitted_at").alias("last_at"),
            F.count("*").alias("records"),
            F.collect_set("work_date").alias("work_dates"),
            F.sum("effective_work_hour").alias("effective_hours"),
        )
    )
    return table.follow(slot_aggregates)


def find_backfill_sessions(table: KeyedLog, min_work_days: int = 3) -> DataFrame:
    """Return the open and closed sessions that cover at least `min_work_days` work dates."""
    member_window = Window.partitionBy("member_id").orderBy("slot")
    gap = F.expr(f"INTERVAL {SESSION_GAP_SECONDS} SECONDS")
    work_dates = F.array_distinct(F.flatten(F.collect_list("work_dates")))
    return (
        table.read()
        .withColumn(
            "after_pause",
            F.col("first_at") > F.lag("last_at").over(member_window) + gap,
        )
        .withColumn("sitting_no", F.count_if("after_pause").over(member_window))
        .groupBy("member_id", "sitting_no")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("records").alias("records"),
            F.size(work_dates).cast("long").alias("work_days"),
            F.sum("effective_hours").alias("effective_hours"),
        )
        .filter(F.col("work_days") >= min_work_days)
        .drop("sitting_no")
    )
