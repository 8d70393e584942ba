"""Helpers for running vectorized code on document blocks and joining the results back."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hourloom.errors import ConfigurationError
from hourloom.llm.arrays import bounded_slices
from hourloom.operators.joins import join_lookup
from hourloom.session import configure_safe_joins, set_defaults
from hourloom.sources.files import Location
from hourloom.sources.scratch import materialize, create_scratch_folder

# Approximate bytes of text a task processes at a time. A larger text gets its own block.
BLOCK_BYTES = 4 * 2**20

# Rows can be several megabytes, so the Parquet writer must check its buffer size after every row.
WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
}

Columns = Mapping[str, Any]

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def require(condition: bool, message: str) -> None:
    """Raise `ConfigurationError` if `condition` is false."""
    if not condition:
        raise ConfigurationError(message)


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size and ship this package to the executors."""
    configure_safe_joins(spark)
    set_defaults(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BLOCK_BYTES)}
    )
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _prepared_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{create_scratch_folder(spark, 'code')}/hourloom-tasks.zip"
    Location(spark, path).write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _prepared_contexts.add(spark.sparkContext)


def store(df: DataFrame, measure: bool = False) -> DataFrame:
    """Materialize `df` with write options tuned for large texts and packed arrays."""
    return materialize(df, measure, WRITE_OPTIONS)


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return (
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    )


def row_key() -> Column:
    """Build a join key by hashing `doc_id` and `text`."""
    composite_key = F.concat_ws(
        ":", F.col("doc_id").cast("string"), F.xxhash64(text_bytes())
    )
    return F.unhex(F.md5(composite_key)).alias("row_key")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def to_arrow_schema_type(schema: str | StructType) -> pa.Schema:
    """Convert a Spark schema or DDL string to an Arrow schema."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def extend_schema(df: DataFrame, extra_ddl: str) -> StructType:
    """Return the schema of `df`, made nullable, with the fields in `extra_ddl` appended."""
    return StructType([*df.schema.toNullable(), *StructType.fromDDL(extra_ddl)])


def to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from named lists or arrays."""
    return pa.record_batch([columns[name] for name in schema.names], schema=schema)


def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks with at most roughly `BLOCK_BYTES` of binary column data."""
    for batch in batches:
        binary_columns = [
            c for c in batch.columns if c.type in (pa.binary(), pa.large_binary())
        ]
        sizes = [
            pc.binary_length(column).fill_null(0).to_numpy()
            for column in binary_columns
        ]
        for row_slice in (
            bounded_slices(sum(sizes), BLOCK_BYTES) if sizes else [slice(None)]
        ):
            yield batch[row_slice]


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `func` to each block of `df` and build a DataFrame from the columns it yields."""
    return map_partitions(
        df,
        lambda batches: (out for block in blocks(batches) for out in func(block)),
        schema,
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `func` to each partition's batches and build a DataFrame from the columns it yields."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema_type(schema)
    return df.mapInArrow(
        lambda batches: (to_batch(columns, arrow_schema) for columns in func(batches)),
        schema,
    )


def with_computed_columns(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    *inputs: Column,
) -> DataFrame:
    """Add or replace the columns in `schema` by applying `func` to each block of `inputs`.

    Only the inputs are serialized to Python. Other columns stay in the JVM and can still be pruned.
    """
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema_type(schema)

    def process_batch(struct_array: pa.Array) -> pa.Array:
        input_blocks = blocks([pa.RecordBatch.from_struct_array(struct_array)])
        return pa.concat_arrays(
            [to_batch(func(b), arrow_schema).to_struct_array() for b in input_blocks]
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    udf = F.arrow_udf(process_batch, StructType.fromDDL(schema)).asNondeterministic()
    result_col = unique_column_name(df, "computed")
    return (
        df.withColumn(result_col, udf(F.struct(*inputs)))
        .withColumns({name: F.col(result_col)[name] for name in arrow_schema.names})
        .drop(result_col)
    )


def join_on_row_key(docs: DataFrame, values_df: DataFrame) -> DataFrame:
    """Add or replace columns by left-joining `values_df`, which must be unique on `row_key`."""
    join_key = unique_column_name(docs, "row_key")
    lookup_df = store(values_df.withColumnRenamed("row_key", join_key), measure=True)
    keyed_df = docs.withColumn(join_key, row_key()).drop(
        *values_df.drop("row_key").columns
    )
    return join_lookup(keyed_df, lookup_df, [join_key], "left").drop(join_key)


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent [`start`, `end`) ranges into sorted `spans` per `row_key`."""
    window_spec = Window.partitionBy("row_key").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy("row_key", "start")
        .agg(F.max("end").alias("end"))
        .withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("island", F.count_if("after_gap").over(window_spec))
        .groupBy("row_key", "island")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents with a `label` of 0 or 1, averaging multiple labels per `doc_id`."""
    valid_labels = labels.select("doc_id", F.col("label").cast("double")).where(
        F.col("label").isin(0, 1)
    )
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
    return join_lookup(docs.drop("label"), store(mean_labels, measure=True), ["doc_id"])
