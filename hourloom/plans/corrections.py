"""Apply a change feed of corrected, late-arriving and deleted time records.

Only the latest change per entry is applied. A delete removes all of the entry's rows; any other
change replaces them with its own single row. Every job here is idempotent and rewrites only the
month partitions that hold the old or new version of a changed record.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from hourloom.functions.numbers import any_of
from hourloom.operators.changes import (
    replaced_records,
    unchanged_records,
    upserted_records,
    get_latest_changes,
)
from hourloom.operators.cleaning import parse_months
from hourloom.operators.joins import join_lookup
from hourloom.operators.records import valid_records
from hourloom.operators.totals import (
    add_time_buckets,
    sum_monthly_hours,
    sum_monthly_metrics,
)
from hourloom.schema import (
    DEFAULT_YEAR,
    HOUR_MEASURES,
    IDENTITY,
    REPORT_SCHEMA,
    table_schema,
)
from hourloom.sources.partitioned import PartitionedTable
from hourloom.sources.scratch import materialize


def report_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of raw time records, partitioned by month.

    Rows with an unparseable month go to the null partition.
    """
    schema = StructType([*REPORT_SCHEMA, StructField("month_start", DateType())])
    return PartitionedTable(spark, path, schema, "month_start")


def store_report(report: DataFrame, table: PartitionedTable) -> None:
    """Overwrite a `report_table` with raw time records, preserving their values."""
    table.replace_all(parse_months(report).hint("rebalance", "month_start"))


def apply_report_changes(table: PartitionedTable, changes: DataFrame) -> None:
    """Merge inserts, updates and deletes into a `report_table`."""
    table.recover()
    latest_changes = materialize(get_latest_changes(changes), measure=True)
    upserts = parse_months(upserted_records(latest_changes))
    table.rewrite(
        table.partitions_of(
            replaced_records(table.read(), latest_changes).unionByName(upserts)
        ),
        lambda existing: unchanged_records(existing, latest_changes).unionByName(
            upserts
        ),
    )


def totals_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the month-partitioned table of record counts and hours per identity and month."""
    schema = table_schema(
        (IDENTITY, "string"),
        ("month_start", "date"),
        ("records", "long"),
        (HOUR_MEASURES, "double"),
    )
    return PartitionedTable(spark, path, schema, "month_start")


def store_monthly_totals(report: DataFrame, table: PartitionedTable) -> None:
    """Overwrite a `totals_table` with monthly totals of the valid records from all years."""
    table.replace_all(
        sum_monthly_hours(valid_records(report)).hint("rebalance", "month_start")
    )


def refresh_monthly_totals(
    table: PartitionedTable, report: DataFrame, changes: DataFrame
) -> None:
    """Incrementally refresh a `totals_table` built from `report` to reflect `changes`.

    Affected months are recomputed in full. Subtracting the old rows would avoid rereading those
    months, but it would introduce floating-point error and would not be idempotent.
    """
    latest_changes = materialize(get_latest_changes(changes), measure=True)
    existing = _select_record_hours(report)
    upserts = _select_record_hours(upserted_records(latest_changes))
    months = table.partitions_of(
        replaced_records(existing, latest_changes).unionByName(upserts)
    )
    records = unchanged_records(
        existing.filter(table.within(months)), latest_changes
    ).unionByName(upserts)
    table.rewrite(
        months, lambda _: sum_monthly_metrics(records, IDENTITY, HOUR_MEASURES)
    )


def hours_before_and_after(
    report: DataFrame, latest_changes: DataFrame, year: int
) -> DataFrame:
    """Return hours per record for `year`, flagged `old` (pre-change), `new` (post-change) or both.

    This lets one aggregation compute both sets of totals from a single scan of the report.
    """
    change_ops = latest_changes.select("entry_id", "op")
    existing = join_lookup(
        _select_record_hours(report, year),
        change_ops,
        ["entry_id"],
        "left",
        (),
        latest_changes,
    )
    upserts = _select_record_hours(upserted_records(latest_changes), year)
    return existing.selectExpr(
        "* EXCEPT (op)", "true AS old", "op IS NULL AS new"
    ).unionByName(upserts.selectExpr("*", "false AS old", "true AS new"))


def changed_monthly_hours(
    report: DataFrame, changes: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the identity-months of `year` whose hours `changes` would add, remove or update."""
    latest_changes = materialize(get_latest_changes(changes), measure=True)
    measures = {
        f"{version}_{name}": F.sum(F.when(F.col(version), F.col(name)))
        for version in ("old", "new")
        for name in HOUR_MEASURES
    }
    change_kind = (
        F.when(F.col("old_effective_hours").isNull(), "added")
        .when(F.col("new_effective_hours").isNull(), "removed")
        .when(any_of(map(_measure_changed, HOUR_MEASURES)), "changed")
    )
    return (
        hours_before_and_after(report, latest_changes, year)
        .groupBy(*IDENTITY, "month_start")
        .agg(*(total.alias(name) for name, total in measures.items()))
        .select(*IDENTITY, "month_start", change_kind.alias("change_kind"), *measures)
        .dropna(subset="change_kind")
    )


def report_as_of(report: DataFrame, changes: DataFrame, cutoff: datetime) -> DataFrame:
    """Return a snapshot of the raw time records just before `cutoff`, with prior changes applied.

    Records with a null `submitted_at` are treated as submitted before any cutoff.
    """
    prior_changes = changes.filter(F.col("changed_at") < cutoff)
    latest_changes = materialize(get_latest_changes(prior_changes), measure=True)
    submitted = report.filter(
        F.col("submitted_at").isNull() | (F.col("submitted_at") < cutoff)
    )
    return unchanged_records(submitted, latest_changes).unionByName(
        upserted_records(latest_changes)
    )


def _select_record_hours(report: DataFrame, year: int | None = None) -> DataFrame:
    """Project valid records to the columns needed for totals, to reduce any join shuffle."""
    records = add_time_buckets(valid_records(report, year))
    return records.select("entry_id", *IDENTITY, "month_start", *HOUR_MEASURES)


def _measure_changed(measure: str) -> Column:
    return F.round(f"old_{measure}", 6) != F.round(f"new_{measure}", 6)
