"""Reminders for days on which a member is marked present but submits no time record on time.

A stream-stream outer join would drop rows that arrive behind its watermark. Instead, both feeds
update one table and are joined at read time, so a matching record clears its reminder however late
it arrives.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hourloom.functions.dates import time_bucket
from hourloom.operators.changes import MARK_KEY, valid_marks
from hourloom.operators.joins import join_lookup
from hourloom.operators.records import valid_records
from hourloom.schema import table_schema
from hourloom.sources.scratch import materialize
from hourloom.streaming.keyed_log import KeyedLog

# A record matches a mark if it is submitted at most this long before or after the mark.
GRACE_SECONDS = 48 * 60 * 60


def reminders_table(spark: SparkSession, path: str) -> KeyedLog:
    """Return the table of present marks and time-bucketed submissions per member and work date.

    Each `slot` is one grace period long, so its submissions always match one contiguous time range.
    """
    schema = table_schema(
        ("member_id", "string"),
        ("work_date", "date"),
        (("mark_id", "slot"), "long"),
        (("first_at", "last_at"), "timestamp"),
    )
    return KeyedLog(spark, path, schema, [*MARK_KEY, "mark_id", "slot"])


def maintain_reminders(
    marks: DataFrame, report: DataFrame, table: KeyedLog
) -> DataStreamWriter:
    """Upsert the present marks and submissions for each work date, regardless of arrival order."""
    present_marks = (
        valid_marks(marks).filter("present").withColumnRenamed("marked_at", "at")
    )
    submissions = (
        valid_records(report, metrics=())
        .dropna(subset=["work_date", "submitted_at"])
        .selectExpr(*MARK_KEY, "submitted_at AS at")
        .withColumn("slot", time_bucket("at", GRACE_SECONDS))
    )
    events = present_marks.unionByName(submissions, allowMissingColumns=True).groupBy(
        *table.keys
    )
    return table.follow(
        events.agg(F.min("at").alias("first_at"), F.max("at").alias("last_at"))
    )


def due_reminders(table: KeyedLog, now: datetime | None = None) -> DataFrame:
    """Return the unmatched marks whose grace period has expired by `now`.

    Omit `now` to return all unmatched marks once the feeds have ended.
    """
    events = table.read()
    marked_at = F.col("first_at")
    grace_micros = GRACE_SECONDS * 1_000_000
    marks = events.filter(F.col("slot").isNull())
    if now is not None:
        marks = marks.filter(
            F.unix_seconds(F.lit(now)) - F.unix_seconds(marked_at) > GRACE_SECONDS
        )
    slots = F.collect_list(F.struct("first_at", "last_at")).alias("slots")
    submissions = materialize(
        events.dropna(subset="slot").groupBy(*MARK_KEY).agg(slots), measure=True
    )

    def matches_mark(slot: Column) -> Column:
        first = F.unix_micros(slot.first_at)
        last = F.unix_micros(slot.last_at)
        return F.unix_micros(marked_at).between(
            first - grace_micros, last + grace_micros
        )

    return (
        join_lookup(marks, submissions, MARK_KEY, "left", spread_by=["mark_id"])
        .filter(F.col("slots").isNull() | ~F.exists("slots", matches_mark))
        .select("mark_id", *MARK_KEY, marked_at.alias("marked_at"))
    )
