"""Readers for the input tables in a data folder, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from hourloom.operators.records import valid_records
from hourloom.session import configure_safe_joins


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`, which may be a single file or a folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Configure the session for safe joins and read a table from `data_dir`."""
    return configure_safe_joins(spark).read.parquet(table_path(data_dir, name))


def read_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw time records."""
    return read_table(spark, data_dir, "report_raw")


def read_valid_records(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Read the cleaned, valid time records, optionally filtered to `year`."""
    return valid_records(read_report(spark, data_dir), year)


def read_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the attendance roster, which has one column per day."""
    return read_table(spark, data_dir, "attendance_raw")


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed of corrections not yet applied to the time records."""
    return read_table(spark, data_dir, "report_changes")


def read_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed of attendance marks not yet applied to the roster."""
    return read_table(spark, data_dir, "attendance_marks")


def read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the list of sheets exported from other sites' workbooks."""
    return read_table(spark, data_dir, "sheet_exports")


def read_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of the exported sheets, each as an array of cells."""
    return read_table(spark, data_dir, "sheet_rows")


def read_legacy_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained, wide-format breakdown of an earlier year."""
    return read_table(spark, data_dir, "legacy_breakdown")
