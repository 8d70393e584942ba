"""An append-only table that stores each streaming batch exactly once."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from hourloom.session import WRITE_SETTINGS, set_defaults
from hourloom.sources.partitioned import read_or_empty


@dataclass(frozen=True)
class BatchLog:
    """A Parquet table whose innermost partition is `batch_id`, so a batch overwrites only itself.

    A log is tied to a single checkpoint location, because the checkpoint determines the batch IDs.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_columns: Sequence[str] = ()

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, overwriting any partial output from an interrupted attempt."""
        set_defaults(df.sparkSession, WRITE_SETTINGS)
        batch_df = df.selectExpr(*self.schema.names, f"{batch_id}L AS batch_id")
        # Rebalance to avoid one small file per task in every partition.
        batch_df = batch_df.hint("rebalance", *self.partition_columns)
        writer = batch_df.write.partitionBy(*self.partition_columns, "batch_id")
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID lower than `before_batch`."""
        storage_schema = StructType([*self.schema, StructField("batch_id", LongType())])
        df = read_or_empty(self.spark, self.path, storage_schema)
        if before_batch is not None:
            df = df.filter(F.col("batch_id") < before_batch)
        return df.drop("batch_id")
