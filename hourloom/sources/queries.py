"""Queries that read and write sheets using the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from hourloom.operators.cleaning import project_report
from hourloom.operators.totals import sum_monthly_hours
from hourloom.schema import DEFAULT_YEAR
from hourloom.sources import text_tables
from hourloom.sources.scratch import create_scratch_folder
from hourloom.sources.tables import read_report, read_valid_records, table_path


def scan_text_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the roster with all columns as strings and missing values as ''."""
    return text_tables.scan_text_table(spark, table_path(data_dir, "attendance_raw"))


def overwrite_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the year's hours by identity and month to a table, then read it back."""
    output_path = f"{create_scratch_folder(spark, 'hours')}/monthly_hours"
    records = read_valid_records(spark, data_dir, DEFAULT_YEAR)
    text_tables.overwrite_table(sum_monthly_hours(records), output_path)
    return spark.read.parquet(output_path)


def report_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the time report, including remarks, to CSV and read it back losslessly."""
    folder = f"{create_scratch_folder(spark, 'export')}/report"
    sheet = project_report(read_report(spark, data_dir), keep=["remarks"])
    text_tables.overwrite_table(sheet, folder, "csv")
    return text_tables.scan_text_table(spark, folder, "csv")
