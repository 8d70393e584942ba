"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from hourloom.errors import ConfigurationError
from hourloom.session import overridden, configure_safe_joins
from hourloom.sources.files import Location

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Avoid sorting a task's rows by bucket unless the task encounters a second bucket.
_BUCKET_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "2"}

# Storage locations and measured sizes of the DataFrames returned by `materialize`.
_folders: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()
_sizes: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


class BucketSpec(NamedTuple):
    """A bucketing layout that lets Spark group a table by `column` without a shuffle."""

    number: int
    column: str


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    context = spark.sparkContext
    if (
        folder := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return folder
    if context.master.partition("[")[0] != "local":
        raise ConfigurationError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="hourloom-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a subfolder of the shared folder that lasts until the Spark application ends."""
    return _create_folder(spark, purpose).uri


def _create_folder(spark: SparkSession, purpose: str) -> Location:
    name = f"hourloom-{purpose}-{uuid.uuid4().hex}"
    folder = Location(spark, f"{shared_folder(spark).rstrip('/')}/{name}")
    folder.make_temporary_folder()
    return folder


def materialize(
    df: DataFrame, measure: bool = False, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write `df` to a scratch table and return a DataFrame that reads from it.

    This truncates lineage in a way that survives executor loss, and frees upstream shuffle files.
    If `measure` is set, the write also records the table's `size_in_bytes`. `options` are passed
    to the Parquet writer.
    """
    spark = configure_safe_joins(df.sparkSession)
    folder = _create_folder(spark, "stage")
    observation = Observation()
    output_df = (
        df.observe(observation, _total_bytes(df).alias("bytes")) if measure else df
    )
    with overridden(spark, _SHUFFLE_CLEANUP_SETTINGS):
        output_df.write.options(**(options or {})).parquet(f"{folder.uri}/rows")
    table = spark.read.schema(df.schema).parquet(f"{folder.uri}/rows")
    _folders[table] = folder
    if measure:
        _sizes[table] = observation.get["bytes"]
    return table


def materialize_buckets(
    df: DataFrame, buckets: BucketSpec, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialize `df` as a bucketed table. Each task writes one file per bucket in its data."""
    spark = configure_safe_joins(df.sparkSession)
    folder = _create_folder(spark, "stage")
    _write_buckets(
        spark, df.write.options(**(options or {})), f"{folder.uri}/rows", buckets
    )
    table = _read_buckets(spark, df.schema, f"{folder.uri}/rows", buckets)
    _folders[table] = folder
    return table


def union_buckets(tables: Sequence[DataFrame], buckets: BucketSpec) -> DataFrame:
    """Read identically bucketed tables in one scan. A regular union would lose the bucketing."""
    parents, names = zip(*(_folders[table].uri.rsplit("/", 1) for table in tables))
    pattern = parents[0] + "/{" + ",".join(names) + "}/rows"
    return _read_buckets(tables[0].sparkSession, tables[0].schema, pattern, buckets)


def _write_buckets(
    spark: SparkSession, writer: DataFrameWriter, path: str, buckets: BucketSpec
) -> None:
    settings = _SHUFFLE_CLEANUP_SETTINGS | _BUCKET_WRITE_SETTINGS
    with overridden(spark, settings), _temp_table_name(spark) as name:
        writer.bucketBy(buckets.number, buckets.column).saveAsTable(
            name, "parquet", path=path
        )


def _read_buckets(
    spark: SparkSession, schema: StructType, path: str, buckets: BucketSpec
) -> DataFrame:
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({buckets.column}) INTO {buckets.number} BUCKETS LOCATION '{location}'"
        )
        return spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name, since Spark tracks bucketing only in its catalog.

    The table is dropped on exit, which affects neither its files nor DataFrames created from it.
    """
    name = f"hourloom_stage_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def materialize_parts(
    df: DataFrame,
    partition_expr: Column,
    num_partitions: int,
    options: Mapping[str, str] | None = None,
    buckets: BucketSpec | None = None,
) -> list[DataFrame]:
    """Materialize `df` in a single pass as one table per value of `partition_expr`.

    Partitions are numbered from 0, and each table can be discarded independently.
    """
    spark = configure_safe_joins(df.sparkSession)
    path = f"{_create_folder(spark, 'stage').uri}/rows"
    folders = [
        Location(spark, f"{path}/_part={index}") for index in range(num_partitions)
    ]
    for folder in folders:
        folder.make_temporary_folder()
    writer = df.withColumn("_part", partition_expr).write.options(**(options or {}))
    writer = writer.mode("append").partitionBy("_part")
    if buckets is None:
        with overridden(spark, _SHUFFLE_CLEANUP_SETTINGS):
            writer.parquet(path)
        tables = [
            spark.read.schema(df.schema).parquet(folder.uri) for folder in folders
        ]
    else:
        _write_buckets(spark, writer, path, buckets)
        # Spark clears the location of a new table, so recreate the folders of empty partitions.
        for folder in folders:
            folder.make_folder()
        tables = [
            _read_buckets(spark, df.schema, folder.uri, buckets) for folder in folders
        ]
    _folders.update(zip(tables, folders))
    return tables


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables returned by `materialize`. They must not be read afterwards."""
    for table in tables:
        _folders.pop(table).remove_temporary_folder()


def size_in_bytes(df: DataFrame) -> int:
    """Return the uncompressed size of `df`. Requires a scan unless it was measured on write."""
    return _sizes[df] if df in _sizes else df.agg(_total_bytes(df)).first()[0]


def _total_bytes(df: DataFrame) -> Column:
    row_size = F.lit(8 * (1 + len(df.columns))).cast("long")
    for field in df.schema:
        value = F.col("`" + field.name.replace("`", "``") + "`")
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            row_size += F.zeroifnull(F.octet_length(F.to_json(value)))
        elif isinstance(field.dataType, (StringType, BinaryType)):
            row_size += F.zeroifnull(F.octet_length(value))
    return F.zeroifnull(F.sum(row_size))
