"""A partitioned Parquet table with partition-level overwrites and upserts."""

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourloom.functions.text import quoted
from hourloom.operators.changes import get_latest_per_key
from hourloom.operators.joins import broadcast_if_small
from hourloom.session import WRITE_SETTINGS, overridden, set_defaults
from hourloom.sources.files import Location

# The folder name that Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_MAX_CONCURRENT_PARTITIONS = 8

_ROWS_PER_REDUCER = 2**20


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table in `schema` column order, or return an empty DataFrame if missing."""
    if not Location(spark, path).exists():
        # limit(0) tells the optimizer the relation is empty, so it can prune joins and unions.
        return spark.createDataFrame([], schema).limit(0)
    return (
        spark.read.schema(schema).parquet(path).selectExpr(*map(quoted, schema.names))
    )


@dataclass(frozen=True)
class PartitionedTable:
    """A standard Parquet table partitioned by a column of dates, numbers or simple strings.

    Spark overwrites a partition by deleting it and then moving the new files in, so a failure
    between those steps would lose even the unchanged rows. New data is therefore staged in a
    `_journal` folder that readers ignore, and then moved into place. The next writer completes
    any interrupted commit. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_column: str

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        rows = read_or_empty(self.spark, self.path, self.schema)
        return rows if partitions is None else rows.filter(self.within(partitions))

    def within(self, partitions: Collection[str]) -> Column:
        """Return a predicate matching rows in `partitions`."""
        return self._partition_name().isin(list(partitions))

    def partitions(self) -> set[str]:
        """Return the partition values that have a folder in the table."""
        return self._partitions_in("")

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Collect the distinct partition values in `rows`, one short string per partition."""
        return {
            row[0] for row in rows.select(self._partition_name()).distinct().collect()
        }

    def replace_all(self, rows: DataFrame) -> None:
        """Overwrite the whole table with `rows`."""
        self._at().check_replaceable()
        self.recover()
        self._save(rows, self.path)

    def replace_partitions(
        self, partitions: Collection[str], rows: DataFrame, change_id: str | None = None
    ) -> None:
        """Overwrite `partitions` with `rows`, which may be derived from this table.

        A partition may end up empty. Pass a `change_id` to make retries idempotent: the write is
        skipped if its ID matches the last committed change.
        """
        self.recover()
        if not partitions or change_id == self._at("_journal/done").read_text():
            return
        self._save(rows, f"{self.path}/_journal/rows")
        if unexpected := self._partitions_in("_journal/rows") - set(partitions):
            raise ValueError(
                f"The change reaches partitions it did not read: {sorted(unexpected)}"
            )
        intent = {"id": change_id or uuid.uuid4().hex, "partitions": sorted(partitions)}
        self._at("_journal/intent").write_text(json.dumps(intent))
        self.recover()

    def rewrite(
        self,
        partitions: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        change_id: str | None = None,
    ) -> None:
        """Apply `transform` to the rows in `partitions` and overwrite them with the result."""
        self.recover()
        # Rebalance to write one file per small partition while splitting large ones across tasks.
        updated = transform(self.read(partitions)).hint(
            "rebalance", self.partition_column
        )
        self.replace_partitions(partitions, updated, change_id)

    def upsert_newest(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> None:
        """Upsert `rows`, keeping the latest existing or incoming row per key, ranked by `order`.

        A key must always belong to the same partition.
        """
        incoming_keys = broadcast_if_small(rows.select(*keys).distinct())

        def merge_rows(existing: DataFrame) -> DataFrame:
            candidates = existing.join(
                incoming_keys, list(keys), "left_semi"
            ).unionByName(rows)
            unchanged = existing.join(incoming_keys, list(keys), "left_anti")
            return unchanged.unionByName(get_latest_per_key(candidates, keys, order))

        self.recover()
        partitions = self.partitions_of(rows)
        with overridden(self.spark, self._reducers_for(self.read(partitions).count())):
            self.rewrite(partitions, merge_rows)

    def recover(self) -> None:
        """Commit the staged change, unless it has already been fully committed."""
        try:
            intent = json.loads(self._at("_journal/intent").read_text())
        except json.JSONDecodeError:
            # The intent record is missing or incomplete, so the table has not been modified.
            return
        for marker, step in (("cleared", self._clear), ("done", self._promote)):
            if intent["id"] != self._at(f"_journal/{marker}").read_text():
                with ThreadPoolExecutor(_MAX_CONCURRENT_PARTITIONS) as pool:
                    list(pool.map(step, intent["partitions"]))
                self._at(f"_journal/{marker}").write_text(intent["id"])

    def _reducers_for(self, n_rows: int) -> dict[str, str]:
        """Return shuffle settings sized by row count, as sorting costs far more than transfer."""
        if n_rows <= _ROWS_PER_REDUCER:
            return {}
        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return {
            "spark.sql.shuffle.partitions": str(
                max(n_rows // _ROWS_PER_REDUCER, shuffle_partitions)
            ),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }

    def _clear(self, partition: str) -> None:
        folder = self._at(f"{self.partition_column}={partition}")
        if folder.exists():
            fields = (
                field for field in self.schema if field.name != self.partition_column
            )
            empty_df = (
                self.spark.range(0).select().to(StructType(list(fields)).toNullable())
            )
            empty_df.write.parquet(folder.uri, mode="overwrite")

    def _promote(self, partition: str) -> None:
        folder = f"{self.partition_column}={partition}"
        if names := self._at(f"_journal/rows/{folder}").child_names():
            self._at(folder).make_folder()
        for name in names:
            self._at(f"_journal/rows/{folder}/{name}").move_to(
                self._at(f"{folder}/{name}")
            )

    def _at(self, subpath: str = "") -> Location:
        return Location(self.spark, f"{self.path}/{subpath}")

    def _partition_name(self) -> Column:
        return F.coalesce(
            F.col(self.partition_column).cast("string"), F.lit(_NULL_PARTITION)
        )

    def _partitions_in(self, subpath: str) -> set[str]:
        prefix = f"{self.partition_column}="
        names = self._at(subpath).child_names()
        return {name.removeprefix(prefix) for name in names if name.startswith(prefix)}

    def _save(self, rows: DataFrame, folder: str) -> None:
        set_defaults(rows.sparkSession, WRITE_SETTINGS)
        output_df = rows.selectExpr(*map(quoted, self.schema.names))
        writer = output_df.write.partitionBy(self.partition_column)
        writer.option("partitionOverwriteMode", "static").parquet(
            folder, mode="overwrite"
        )
