"""Helpers for building small test tables. All people and records in the tests are synthetic."""

from collections.abc import Sequence
from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hourloom.schema import CHANGE_SCHEMA, MARK_SCHEMA, REPORT_SCHEMA


def parse_utc(text: str) -> datetime:
    """Parse an ISO timestamp as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_record(
    member: str | None = "M1", month: str | None = "2026-01", hours="1", **cells
) -> dict:
    """Build a time record. Columns with no given or default value are null."""
    identity = {
        "full_name": "Ada",
        "resource_type": "QA",
        "resource_allocation": "Full",
    }
    base_fields = {
        "member_id": member,
        "report_month": month,
        "effective_work_hour": hours,
    }
    return identity | base_fields | cells


def make_change(
    change_id: int, entry_id: int, changed_at: str, cells: dict | None = None
) -> dict:
    """Build a change event: an upsert of `cells`, or a delete if there are none."""
    metadata = {
        "change_id": change_id,
        "entry_id": entry_id,
        "changed_at": parse_utc(changed_at),
    }
    return (cells or {}) | metadata | {"op": "upsert" if cells else "delete"}


def make_mark(
    mark_id: int,
    member: str | None,
    work_date: date | None,
    mark: str | None,
    marked_at: str,
) -> dict:
    """Build a daily attendance mark."""
    return dict(
        zip(MARK_SCHEMA.names, (mark_id, member, work_date, mark, parse_utc(marked_at)))
    )


def make_arrow_table(rows: Sequence[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_string_table(
    header: Sequence[str], rows: Sequence[Sequence[str | None]]
) -> pa.Table:
    columns = [
        pa.array([row[i] for row in rows], pa.string()) for i in range(len(header))
    ]
    return pa.table(columns, names=list(header))


def table(spark: SparkSession, ddl: str, rows: Sequence[Sequence]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        make_arrow_table([dict(zip(schema.names, r)) for r in rows], schema)
    )


def make_sheet_df(
    spark: SparkSession, header: Sequence[str], *rows: Sequence[str | None]
) -> DataFrame:
    return spark.createDataFrame(make_string_table(header, rows))


def report_of(spark: SparkSession, *records: dict) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(records, REPORT_SCHEMA))


def changes_of(spark: SparkSession, *changes: dict) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(changes, CHANGE_SCHEMA))


def marks_of(spark: SparkSession, *marks: dict) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(marks, MARK_SCHEMA))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = collect_rows(df, *columns)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def list_data_files(directory: Path) -> set[Path]:
    """List the data files under `directory` recursively, excluding journal files.

    Spark uses new file names on every write, so equal sets mean nothing was rewritten.
    """
    return {path for path in directory.rglob("part-*") if "_journal" not in path.parts}
