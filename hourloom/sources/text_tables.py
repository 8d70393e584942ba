"""Read and write sheets as string-typed tables in CSV, Parquet, ORC, JSON or the catalog."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hourloom.errors import ConfigurationError, DataValidationError
from hourloom.functions.text import quoted
from hourloom.operators.checks import check_source
from hourloom.session import overridden
from hourloom.sources.files import Location
from hourloom.sources.scratch import materialize

# With the format "table", a path is the name of a table in the session's catalog.
FORMATS = ("parquet", "csv", "orc", "json", "table")

# Use RFC 4180 quoting and disable Spark's default whitespace trimming.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "encoding": "UTF-8",
}

# Number of cells the parser allows in a row beyond the width of the widest header.
_MAX_EXTRA_CELLS = 20_480

# Force one file per task by setting the file open cost to the maximum partition size.
_FILE_PER_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.files.openCostInBytes": "128m",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}


def check_format(format: str) -> str:
    """Return `format`, raising `ConfigurationError` if it is not one of `FORMATS`."""
    if format not in FORMATS:
        raise ConfigurationError(
            f"Unknown format {format!r}; use one of {', '.join(FORMATS)}"
        )
    return format


def scan_text_table(
    spark: SparkSession, path: str, format: str = "parquet", keep_nulls: bool = False
) -> DataFrame:
    """Load a sheet with its header as column names, casting cells to strings and nulls to ''.

    Raises if the source has no header, and warns if it has no rows. Callers that handle nulls
    themselves should set `keep_nulls`, which allows predicate pushdown.
    """
    source_df, header = _scan(spark, path, check_format(format))
    to_string = _cast_to_string if keep_nulls else _cast_to_string_or_empty
    exprs = (
        f"{to_string(old)} AS {quoted(new)}"
        for old, new in zip(source_df.columns, header)
    )
    return check_source(source_df.selectExpr(*exprs), path)


def overwrite_table(df: DataFrame, path: str, format: str = "parquet") -> None:
    """Overwrite the data and schema of the table at `path`, creating it if needed."""
    writer = df.write.mode("overwrite")
    if check_format(format) == "table":
        writer.saveAsTable(path)
        return
    Location(df.sparkSession, path).check_replaceable()
    if format == "csv":
        writer.options(**_CSV_OPTIONS).csv(
            path, header=True, quoteAll=True, lineSep="\n"
        )
    else:
        writer.save(path, format, ignoreNullFields=False)


def scan_csv_cells(spark: SparkSession, path: str) -> DataFrame:
    """Load CSV files whose headers may differ as `file`, `row_no` and an array of `cells`.

    All files under `path` are read by position in one scan, so the plan does not grow with the
    number of distinct headers. A file's header is its row with the lowest `row_no`, and every
    array is long enough for the widest header.
    """
    width = _max_header_width(spark, path)
    reader = _csv_reader(spark).option("maxColumns", width + _MAX_EXTRA_CELLS)
    return materialize(_read_csv_cells(reader, path, width))


def _max_header_width(spark: SparkSession, path: str) -> int:
    """Return an upper bound on the header width by counting commas, without parsing the CSV."""

    def count_char(character: str) -> Column:
        return F.octet_length("value") - F.octet_length(
            F.replace("value", F.lit(character))
        )

    lines = (
        spark.read.text(path, recursiveFileLookup=True)
        .filter("_metadata.file_block_start = 0 AND value != ''")
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.monotonically_increasing_id().alias("line_no"),
            count_char(",").alias("commas"),
            (count_char('"') % 2 == 1).alias("odd_quotes"),
        )
    )
    first_lines = lines.groupBy("file").agg(
        *(
            F.min_by(name, "line_no").alias(name)
            for name in ("line_no", "commas", "odd_quotes")
        )
    )
    commas, multiline = first_lines.agg(
        F.zeroifnull(F.max("commas")), F.max("odd_quotes")
    ).first()
    if multiline:
        # A header with a quoted line break ends on the next line with an odd number of quotes.
        header_ends = (
            lines.filter("odd_quotes")
            .join(
                first_lines.filter("odd_quotes").selectExpr(
                    "file", "line_no AS first_no"
                ),
                "file",
            )
            .filter("line_no > first_no")
            .groupBy("file")
            .agg(F.min("line_no").alias("last_no"))
        )
        headers = (
            lines.join(header_ends, "file")
            .filter("line_no <= last_no")
            .groupBy("file")
            .sum("commas")
        )
        commas = max(commas, headers.agg(F.zeroifnull(F.max("sum(commas)"))).first()[0])
    return commas + 1


def _scan(spark: SparkSession, path: str, format: str) -> tuple[DataFrame, list[str]]:
    """Return a source's rows and header. The header is empty if the source has none."""
    is_table = format == "table"
    if not (
        spark.catalog.tableExists(path) if is_table else Location(spark, path).exists()
    ):
        raise ConfigurationError(f"The source {path} does not exist")
    try:
        if format == "csv":
            return _scan_csv(spark, path)
        # Without schema merging, day columns found in only some files would be silently dropped.
        df = (
            spark.table(path)
            if is_table
            else spark.read.load(path, format, mergeSchema=True)
        )
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.range(0), []
    return df, df.columns


def _scan_csv(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """Return the rows of the CSV files at `path` and their raw header.

    Spark's header handling would rename blank and duplicate names, hiding them from validation.
    """
    raw_df = _csv_reader(spark).csv(path)
    if raw_df.columns and Location(spark, path).is_folder():
        names = _check_same_headers(spark, path, len(raw_df.columns))
    else:
        names = raw_df.head() or ()
    header = [name or "" for name in names]
    is_valid_header = all(header) and len({name.lower() for name in header}) == len(
        header
    )
    schema = _string_schema(header if is_valid_header else _positions(len(header)))
    return _csv_reader(spark).csv(path, schema, header=True), header


def _check_same_headers(spark: SparkSession, path: str, width: int) -> list[str | None]:
    """Check that all files have the same header and return its `width` column names.

    Headers must match because columns are aligned by position. Spark applies a limit within each
    task first, so only the first row of each file is read.
    """
    # Read one extra cell to detect a header that is longer than the others.
    df = _read_csv_cells(_csv_reader(spark), path, width + 1)
    observation = Observation()
    # The low 33 bits of `row_no` are the row index within a partition.
    header = F.when(F.col("row_no") % 2**33 == 0, F.struct("cells", "file"))
    df = df.observe(
        observation, F.min(header).alias("least"), F.max(header).alias("greatest")
    )
    with overridden(spark, _FILE_PER_TASK_SETTINGS):
        df.limit(1).write.save(format="noop", mode="append")
    min_header = observation.get["least"]
    max_header = observation.get["greatest"]
    if min_header.cells != max_header.cells:
        raise DataValidationError(
            f"The files have different headers; see {min_header.file} and {max_header.file}"
        )
    return min_header.cells[:width]


def _read_csv_cells(reader: DataFrameReader, path: str, width: int) -> DataFrame:
    # Pruning one extra column makes the parser pad short rows. Otherwise it would treat each of
    # them as malformed, which gives the same result but is slower.
    *columns, extra_column = _positions(width + 1)
    df = reader.option("columnPruning", True).csv(
        path, _string_schema([*columns, extra_column])
    )
    return df.selectExpr(
        "_metadata.file_path AS file",
        "monotonically_increasing_id() AS row_no",
        f"array({', '.join(columns)}) AS cells",
    )


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(**_CSV_OPTIONS, multiLine=True, recursiveFileLookup=True)


def _positions(width: int) -> list[str]:
    return [f"_c{position}" for position in range(width)]


def _string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _cast_to_string(column: str) -> str:
    return f"string({quoted(column)})"


def _cast_to_string_or_empty(column: str) -> str:
    return f"coalesce({_cast_to_string(column)}, '')"
