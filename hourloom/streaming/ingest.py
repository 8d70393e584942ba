"""Streaming ingestion: validate and quarantine records, upsert changes, and deduplicate marks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from hourloom.functions.dates import parse_month, utc_date
from hourloom.functions.numbers import number_or_zero
from hourloom.functions.text import is_present
from hourloom.operators.changes import CHANGE_ORDER, get_latest_changes
from hourloom.operators.cleaning import trim_columns
from hourloom.operators.records import rejected_records, valid_records
from hourloom.schema import (
    IDENTITY,
    MARK_SCHEMA,
    METRICS,
    RECORD_FIELDS,
    REPORT_SCHEMA,
    table_schema,
)
from hourloom.streaming.batch_log import BatchLog
from hourloom.streaming.keyed_log import KeyedLog


def clean_log(spark: SparkSession, path: str) -> BatchLog:
    """Return the log of valid records, trimmed, typed and partitioned by month."""
    schema = table_schema(
        ("entry_id", "long"),
        ("month_start", "date"),
        (IDENTITY, "string"),
        (METRICS, "double"),
        ("work_date", "date"),
        ("project_code", "string"),
        ("submitted_at", "timestamp"),
    )
    return BatchLog(spark, path, schema, ["month_start"])


def quarantine_log(spark: SparkSession, path: str) -> BatchLog:
    """Return the log of raw rejected rows and their rejection reasons."""
    return BatchLog(
        spark, path, StructType([*REPORT_SCHEMA, *table_schema(("reason", "string"))])
    )


def ingest_records(
    report: DataFrame, clean: BatchLog, quarantine: BatchLog
) -> DataStreamWriter:
    """Append each incoming row to either the clean or the quarantine log. The job is stateless."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        clean.append(valid_records(batch_df), batch_id)
        quarantine.append(rejected_records(batch_df), batch_id)

    return report.writeStream.foreachBatch(write_batch)


def summarize_ingest_outcomes(clean: BatchLog, quarantine: BatchLog) -> DataFrame:
    """Aggregate record counts and effective hours from both logs by outcome and month."""
    accepted_df = clean.read().select(
        F.lit("clean"), "month_start", "effective_work_hour"
    )
    rejected_df = quarantine.read().select(
        "reason", parse_month("report_month"), number_or_zero("effective_work_hour")
    )
    return (
        accepted_df.union(rejected_df)
        .toDF("outcome", "month_start", "hours")
        .groupBy("outcome", "month_start")
        .agg(F.count("*").alias("records"), F.sum("hours").alias("effective_hours"))
    )


def entry_state_table(spark: SparkSession, path: str) -> KeyedLog:
    """Return the table that holds the latest change for each entry."""
    cdc_fields = table_schema(
        (("entry_id", "change_id"), "long"),
        ("changed_at", "timestamp"),
        ("deleted", "boolean"),
    )
    return KeyedLog(
        spark,
        path,
        StructType([*cdc_fields, *RECORD_FIELDS]),
        ["entry_id"],
        CHANGE_ORDER,
    )


def track_entry_state(changes: DataFrame, table: KeyedLog) -> DataStreamWriter:
    """Upsert the latest change for each entry.

    Deletes are kept as tombstones so that an older upsert cannot restore the entry. Each change
    has its own ordering columns, so no state besides the table is needed to find the latest one.
    """
    state_columns = {
        "deleted": F.col("op") == "delete",
        **{
            field.name: F.expr(f"if(op = 'delete', NULL, {field.name})")
            for field in RECORD_FIELDS
        },
    }

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(get_latest_changes(batch_df), batch_id)

    return (
        changes.withColumns(state_columns)
        .drop("op")
        .writeStream.foreachBatch(upsert_batch)
    )


def mark_log(spark: SparkSession, path: str) -> BatchLog:
    """Return the log of deduplicated attendance marks, partitioned by the month of `marked_at`."""
    derived = table_schema(
        ("present", "boolean"), ("days_late", "long"), ("marked_month", "date")
    )
    return BatchLog(spark, path, StructType([*MARK_SCHEMA, *derived]), ["marked_month"])


def append_new_marks(marks: DataFrame, log: BatchLog) -> DataStreamWriter:
    """Append marks that are not yet in the log, dropping duplicates however late they arrive.

    The log itself is the deduplication state. A duplicate has the same timestamp as its original,
    so only the month partitions present in a batch are scanned, and only the ID column is read.
    """
    marked_date = utc_date("marked_at")
    enriched_marks = trim_columns(marks, ["member_id", "mark"]).withColumns(
        {
            "present": is_present("mark"),
            "days_late": F.datediff(marked_date, "work_date").cast("long"),
            "marked_month": F.trunc(marked_date, "month"),
        }
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        months = batch_df.agg(F.collect_set("marked_month")).first()[0]
        existing_df = log.read(before_batch=batch_id).filter(
            F.col("marked_month").isin(months)
        )
        log.append(
            batch_df.distinct().join(existing_df, "mark_id", "left_anti"), batch_id
        )

    return enriched_marks.writeStream.foreachBatch(write_batch)
