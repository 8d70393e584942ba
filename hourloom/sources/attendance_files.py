"""Ingestion of attendance CSV files whose day columns vary from file to file.

Spark aligns CSV columns by position, which assigns marks to the wrong dates when headers differ.
This module parses each file using its own header instead.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourloom.errors import DataValidationError
from hourloom.operators.attendance import add_office_hours, clean_roster
from hourloom.schema import ROSTER_COLUMNS
from hourloom.sources import exports
from hourloom.sources.scratch import materialize
from hourloom.sources.text_tables import overwrite_table, scan_csv_cells

log = logging.getLogger(__name__)


def load_attendance_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load attendance and total the roster rows, active days and office hours by member and month.

    Day headers may look like 'day_01_05_2026' or '01/05/2026'. The whole load fails if any file is
    missing a required column, has no day columns or has duplicate column names.
    """

    def parse_header_date(name: Column) -> Column:
        return F.coalesce(
            exports.parse_day_header(name), exports.day_of_sheet_header(name)
        )

    rows = scan_csv_cells(spark, folder)
    layouts = _materialize_layouts(
        exports.parse_layouts(
            _extract_file_headers(rows, folder),
            parse_header_date,
            all_names_unique=True,
        )
    )
    _check_layouts(layouts)
    return (
        _count_monthly_active_days(rows, layouts)
        .groupBy("member_id", "month_start")
        .agg(
            F.count("*").alias("roster_rows"), F.sum("active_days").alias("active_days")
        )
        .transform(add_office_hours)
    )


def ingest_attendance_grids(
    spark: SparkSession, folder: str, output_path: str, rejects_path: str
) -> None:
    """Write active days and office hours for each `file`, roster row and month in its header.

    Expects manually maintained grids with day headers like '01/05/2026'. Files with invalid headers
    are skipped and recorded in `rejects_path` with the reason; the rest are still ingested.
    """
    rows = scan_csv_cells(spark, folder)
    layouts = _materialize_layouts(
        exports.parse_layouts(_extract_file_headers(rows, folder))
    )
    _log_file_stats(layouts)
    validation_results = layouts.selectExpr(
        "file", "fault AS reason", "missing_columns"
    )
    overwrite_table(validation_results.dropna(subset="reason"), rejects_path)
    overwrite_table(
        add_office_hours(_count_monthly_active_days(rows, layouts)), output_path
    )
    log.info(
        "Built %s rows of monthly activity", spark.read.parquet(output_path).count()
    )


def _extract_file_headers(rows: DataFrame, folder: str) -> DataFrame:
    """Return the header and `named_columns` count for every file, including empty files."""
    files = rows.sparkSession.read.load(
        folder, "binaryFile", recursiveFileLookup=True
    ).select(
        F.col("_metadata.file_path").alias("file"), F.lit("attendance").alias("kind")
    )
    headers = files.join(exports.sheet_headers(rows, "file"), "file", "left")
    return headers.withColumn("named_columns", F.array_size(F.array_compact("header")))


def _materialize_layouts(layouts: DataFrame) -> DataFrame:
    return materialize(exports.group_days_by_month(layouts), measure=True)


def _count_monthly_active_days(rows: DataFrame, layouts: DataFrame) -> DataFrame:
    days = exports.present_cells_by_month().alias("days")
    return (
        exports.data_rows(rows, layouts, "file")
        .select("file", *exports.required_cells(ROSTER_COLUMNS), days)
        .transform(clean_roster)
        .select(
            "file",
            *ROSTER_COLUMNS,
            F.explode("days").alias("month_start", "active_days"),
        )
    )


def _check_layouts(layouts: DataFrame) -> None:
    invalid_layouts = layouts.filter(F.col("fault").isNotNull())
    n_invalid, first_error = invalid_layouts.agg(
        F.count("*"), F.min(F.struct("file", "fault", "missing_columns"))
    ).first()
    if n_invalid:
        detail = f"{first_error.fault} {first_error.missing_columns}".strip()
        raise DataValidationError(
            f"{n_invalid} attendance files are unusable. {first_error.file}: {detail}"
        )


def _log_file_stats(layouts: DataFrame) -> None:
    header_only_file = F.when(F.col("data_rows") == 0, F.col("file"))
    *stats, n_header_only, example_file = layouts.agg(
        F.count("*"),
        F.sum("data_rows"),
        F.max("named_columns"),
        F.count("fault"),
        F.count(header_only_file),
        F.min(header_only_file),
    ).first()
    log.info(
        "Loaded %s sheets with %s rows and up to %s columns; %s are unsound", *stats
    )
    if n_header_only:
        log.warning(
            "%s sheets have a header but no rows, such as %s",
            n_header_only,
            example_file,
        )
