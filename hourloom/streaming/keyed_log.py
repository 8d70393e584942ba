"""A merge-on-read changelog table that resolves to the latest row per key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from hourloom.operators.changes import get_latest_per_key
from hourloom.schema import table_schema
from hourloom.sources.partitioned import read_or_empty


@dataclass(frozen=True)
class KeyedLog:
    """A Parquet table with one partition per recent batch and two snapshot partitions.

    The current row for a key is the one with the highest `order` (by default, the batch ID). Every
    `compact_every` batches, the newer snapshot and those batches are compacted to replace the older
    snapshot, and later batches reuse the batch partitions. A write therefore only overwrites rows
    that are superseded or also stored elsewhere, so it is safe to interrupt and retry.

    Do not change `compact_every` for an existing table.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    order: Sequence[str] = ("batch_id",)
    compact_every: int = 100

    def follow(self, aggregated_df: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts the updated rows of a streaming aggregation."""
        return aggregated_df.writeStream.outputMode("update").foreachBatch(self.upsert)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Write the changed rows of a batch. Must be called for every batch, in order."""
        cycle, offset = divmod(batch_id, self.compact_every)
        self._write(
            df.selectExpr(*self.schema.names, f"{batch_id}L AS batch_id"),
            f"batch{offset}",
        )
        if offset == self.compact_every - 1:
            older_snapshot = f"snapshot{cycle % 2}"
            source_df = (
                self._stored().filter(F.col("part") != older_snapshot).drop("part")
            )
            self._write(
                get_latest_per_key(source_df, self.keys, self.order), older_snapshot
            )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return get_latest_per_key(self._stored(), self.keys, self.order).select(
            *self.schema.names
        )

    def _stored(self) -> DataFrame:
        metadata_fields = table_schema(("batch_id", "long"), ("part", "string"))
        return read_or_empty(
            self.spark, self.path, StructType([*self.schema, *metadata_fields])
        )

    def _write(self, df: DataFrame, partition: str) -> None:
        df.write.parquet(f"{self.path}/part={partition}", mode="overwrite")
