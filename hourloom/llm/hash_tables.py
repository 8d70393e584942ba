"""Tables of fixed-size records, sorted and range-partitioned by a 64-bit hash key.

A corpus has about as many distinct n-grams as words, and the overhead of one Spark row per n-gram
would be many times the payload. Instead, each row packs all the records from one block of documents
for one shard. Blocks pre-aggregate by key before the shuffle, which limits skew: the hottest key
puts no more load on its shard than any other key that occurs in every block.
"""

import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, groupby, islice
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourloom.llm.arrays import (
    sizes_to_offsets,
    distinct_hashes,
    from_varints,
    argsort_hashes,
    downcast_counts,
    factorize_hashes,
    find_sorted_indices,
    find_runs,
    to_varints,
)
from hourloom.llm.tasks import (
    BLOCK_BYTES,
    WRITE_OPTIONS,
    Columns,
    to_arrow_schema_type,
    blocks,
    map_blocks,
    map_partitions,
    require,
    store,
    to_batch,
)
from hourloom.operators import joins
from hourloom.sources.files import Location
from hourloom.sources.scratch import (
    BucketSpec,
    discard,
    materialize_buckets,
    materialize_parts,
    size_in_bytes,
    union_buckets,
)

SHARD_SCHEMA = "shard long, records binary"

_RECORDS_PER_SHARD = 2**20
_TEXT_BYTES_PER_BUCKET = 2 * BLOCK_BYTES

# In a `WavePool`, keys that differ only in this many low bits go to the same shard.
LOW_BITS = 40

# A request builder maps a block of rows to its lookup keys and a callback that builds the output
# from the looked-up values.
LookupCallback = Callable[[np.ndarray], Iterable[Columns]]
LookupRequestBuilder = Callable[[pa.RecordBatch], tuple[np.ndarray, LookupCallback]]


def estimate_shard_count(spark: SparkSession, records: float) -> int:
    """Return a shard count that keeps each shard small in memory and all reducers busy."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, math.ceil(records / _RECORDS_PER_SHARD))


def plan_block_buckets(spark: SparkSession, text_bytes: float) -> BucketSpec:
    """Choose block bucketing for `text_bytes` of text that keeps buckets small and cores busy."""
    target_buckets = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(text_bytes / _TEXT_BYTES_PER_BUCKET),
    )
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return BucketSpec(min(target_buckets, max_buckets), "block")


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard id of each key. Shard ids are non-decreasing in key order."""
    return ((keys >> 32) * np.uint64(num_shards) >> 32).view(np.int64)


def make_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from `fields`, filling omitted fields with zeros."""
    records = np.zeros(len(fields["key"]), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def sum_by_key(records: np.ndarray, *fields: str) -> np.ndarray:
    """Return one record per key in key order, summing `fields`; others keep their first value."""
    keys = np.ascontiguousarray(records["key"])
    order = argsort_hashes(keys)
    starts, _ = find_runs(keys.take(order))
    aggregated = records.take(order.take(starts))
    for name in fields:
        aggregated[name] = np.add.reduceat(records[name].take(order), starts)
    return aggregated


def _join(arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate record arrays in one byte copy; `np.concatenate` would copy field by field."""
    return (
        arrays[0]
        if len(arrays) == 1
        else np.frombuffer(b"".join(arrays), arrays[0].dtype)
    )


def partition_records(records: np.ndarray, num_shards: int) -> Columns:
    """Partition records, which must be sorted by key, into one packed row per shard."""
    shard_ids = assign_shards(records["key"], num_shards)
    starts, sizes = find_runs(shard_ids)
    return {"shard": shard_ids[starts], "records": _pack_records(records, sizes)}


def _pack_records(records: np.ndarray, sizes: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(sizes) * records.itemsize),
        pa.py_buffer(records),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


def unpack_records(rows: pa.RecordBatch | pa.Table, dtype: np.dtype) -> np.ndarray:
    """Unpack the binary `records` column into a single array, preserving row order."""
    column = rows["records"]
    buffers = []
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        if len(chunk):
            large_chunk = chunk.cast(pa.large_binary())
            _, offsets, data = large_chunk.buffers()
            start, end = np.frombuffer(offsets, np.int64)[
                [large_chunk.offset, large_chunk.offset + len(large_chunk)]
            ]
            buffers.append(data[start:end])
    return np.frombuffer(b"".join(buffers), dtype)


def aggregate_shards(
    sharded_df: DataFrame,
    dtype: np.dtype,
    fields: Sequence[str],
    finalize: Callable[[np.ndarray], Columns] = lambda aggregated: {
        "records": aggregated.tobytes()
    },
    schema: str = SHARD_SCHEMA,
) -> DataFrame:
    """Sum `fields` by key and materialize one row per shard, built from the sums by `finalize`.

    Records are aggregated incrementally, so memory use scales with a shard's distinct keys rather
    than the number of contributing blocks.
    """
    arrow_schema = to_arrow_schema_type(schema)

    def aggregate_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered: list[np.ndarray] = []
        for batch in batches:
            buffered.append(unpack_records(batch, dtype))
            if sum(map(len, buffered[1:])) > 2 * _RECORDS_PER_SHARD:
                buffered = [sum_by_key(_join(buffered), *fields)]
        row = finalize(sum_by_key(_join(buffered), *fields))
        yield pa.RecordBatch.from_pylist(
            [{"shard": batch["shard"][0].as_py(), **row}], arrow_schema
        )

    return store(
        sharded_df.groupBy("shard").applyInArrow(aggregate_shard, schema), measure=True
    )


class _SortedRecords:
    """In-memory sorted index for looking up the fields of `value_dtype` by key."""

    def __init__(self, records: np.ndarray, value_dtype: np.dtype) -> None:
        order = np.argsort(records["key"], kind="stable")
        self._keys = records["key"][order]
        self._values = np.zeros(len(records) + 1, value_dtype)
        for name in value_dtype.names:
            self._values[name][:-1] = records[name][order]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the values for each key, or zeros if the key is missing."""
        return self._values.take(find_sorted_indices(self._keys, keys))


@dataclass(frozen=True)
class HashTable:
    """Sharded table of records with unique keys, materialized in one or more `parts`."""

    parts: tuple[DataFrame, ...]
    dtype: np.dtype
    shards: int

    @property
    def rows(self) -> DataFrame:
        """The union of all parts. Each row holds sorted records from a single shard."""
        return union(part_df.select("shard", "records") for part_df in self.parts)

    def discard(self) -> None:
        """Release the scratch storage used by this table."""
        discard(*self.parts)

    def save(self, path: str, settings: Mapping[str, Any]) -> None:
        """Write the table and its model's `settings` to a new directory."""
        self.rows.write.options(**WRITE_OPTIONS).parquet(f"{path}/shards")
        metadata_json = json.dumps({"shards": self.shards, "settings": settings})
        Location(self.rows.sparkSession, f"{path}/model.json").write_text(metadata_json)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, dtype: np.dtype
    ) -> tuple["HashTable", dict]:
        """Load a saved table and its model settings."""
        metadata_json = Location(spark, f"{path}/model.json").read_text()
        require(metadata_json != "", f"There is no saved model in {path}")
        metadata = json.loads(metadata_json)
        shards_df = spark.read.parquet(f"{path}/shards")
        return cls((shards_df,), dtype, metadata["shards"]), metadata["settings"]

    def consult(
        self,
        df: DataFrame,
        build_request: LookupRequestBuilder,
        fields: Sequence[str],
        schema: str | StructType,
        waves: int = 6,
    ) -> list[DataFrame]:
        """Look up `fields` for the keys of each block of `df` and return the materialized results.

        The table is broadcast if its measured size is within the broadcast threshold. Otherwise,
        each block shuffles its distinct keys to their shards and receives the values. Blocks are
        processed in several `waves`, each releasing its shuffle files to limit peak disk usage.
        """
        value_dtype = np.dtype([(name, self.dtype[name]) for name in fields])
        if sum(map(size_in_bytes, self.parts)) <= joins.MAX_BROADCAST_BYTES:
            return [self._consult_copies(df, build_request, value_dtype, schema)]

        serialized_df = map_blocks(
            df, lambda block: [{"rows": [_serialize(block)]}], "rows binary"
        )
        # Assign adjacent blocks to the same wave so each wave can skip the others' row groups.
        blocks_df = store(
            serialized_df.withColumn(
                "block", F.monotonically_increasing_id()
            ).withColumn(
                "wave",
                (F.spark_partition_id() + F.shiftright(F.col("block") % 2**33, 4))
                % waves,
            )
        )
        results = []
        for wave in range(waves):
            wave_df = blocks_df.filter(F.col("wave") == wave).drop("wave")
            results.append(
                store(
                    self._consult_shards(wave_df, build_request, value_dtype, schema),
                    measure=True,
                )
            )
        discard(blocks_df)
        return results

    def _consult_copies(
        self,
        df: DataFrame,
        build_request: LookupRequestBuilder,
        value_dtype: np.dtype,
        schema: str | StructType,
    ) -> DataFrame:
        index = _SortedRecords(
            unpack_records(self.rows.toArrow(), self.dtype), value_dtype
        )
        broadcast_index = df.sparkSession.sparkContext.broadcast(index)

        def lookup_block(block: pa.RecordBatch) -> Iterable[Columns]:
            keys, callback = build_request(block)
            unique_keys, key_indices = factorize_hashes(keys)
            return callback(broadcast_index.value.find(unique_keys).take(key_indices))

        result_df = store(map_blocks(df, lookup_block, schema), measure=True)
        broadcast_index.destroy()
        return result_df

    def _consult_shards(
        self,
        blocks_df: DataFrame,
        build_request: LookupRequestBuilder,
        value_dtype: np.dtype,
        schema: str | StructType,
    ) -> DataFrame:
        dtype = self.dtype
        num_shards = self.shards
        arrow_schema = to_arrow_schema_type(schema)

        def emit_requests(batch: pa.RecordBatch) -> Iterator[Columns]:
            for block_id, payload in zip(batch["block"], batch["rows"]):
                keys, _ = build_request(_deserialize(payload))
                requests = partition_records(
                    distinct_hashes(keys).view([("key", "<u8")]), num_shards
                )
                yield {
                    **requests,
                    "block": np.full(len(requests["shard"]), block_id.as_py()),
                }

        def apply_responses(block: pa.Table, responses: pa.Table) -> pa.Table:
            keys, callback = build_request(_deserialize(block["rows"][0]))
            values = unpack_records(responses.sort_by("shard"), value_dtype)
            results = callback(values.take(factorize_hashes(keys)[1]))
            return pa.Table.from_batches(
                [to_batch(result, arrow_schema) for result in results], arrow_schema
            )

        message_schema = f"{SHARD_SCHEMA}, block long"
        shard_input_df = (
            map_blocks(blocks_df, emit_requests, message_schema)
            .unionByName(self.rows, allowMissingColumns=True)
            .repartition("shard")
            .sortWithinPartitions("shard", F.col("block").asc_nulls_first())
        )
        responses_df = map_partitions(
            shard_input_df,
            lambda batches: _serve_lookups(batches, dtype, value_dtype),
            message_schema,
        )
        cogrouped = blocks_df.groupBy("block").cogroup(responses_df.groupBy("block"))
        return cogrouped.applyInArrow(apply_responses, schema)


def _serve_lookups(
    batches: Iterator[pa.RecordBatch], dtype: np.dtype, value_dtype: np.dtype
) -> Iterator[Columns]:
    """Stream lookup responses. Each shard's data rows (null `block`) must precede its requests."""

    def iter_runs() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            is_request = batch["block"].is_valid().to_numpy(zero_copy_only=False)
            group_keys = 2 * batch["shard"].to_numpy() + is_request
            for start, length in zip(*find_runs(group_keys)):
                yield group_keys[start], batch.slice(start, length)

    index = _SortedRecords(np.empty(0, dtype), value_dtype)
    for group_key, group in groupby(iter_runs(), lambda run: run[0]):
        if group_key % 2 == 0:
            index = _SortedRecords(
                _join([unpack_records(rows, dtype) for _, rows in group]), value_dtype
            )
            continue
        for _, rows in group:
            values = index.find(unpack_records(rows, np.dtype("<u8")))
            sizes = pc.binary_length(rows["records"]).to_numpy() // 8
            yield {
                "shard": rows["shard"],
                "block": rows["block"],
                "records": _pack_records(values, sizes),
            }


class PartialAggregate(NamedTuple):
    """A block's partial `values` for distinct, sorted `keys`; `asking` requests their global sums.

    An aggregate that requests at least one key may also carry a `tally` for the keys it omits.
    """

    keys: np.ndarray
    values: Mapping[str, np.ndarray]
    asking: bool
    tally: list[int] | None = None


class BlockSums(NamedTuple):
    """Materialized sums for the keys each block requested, in key order.

    `source` identifies the pass that produced the sums and is also a column of `rows`.
    """

    rows: DataFrame
    dtype: np.dtype
    source: int


@dataclass(frozen=True)
class BlockPool:
    """Materialized blocks of rows that support summing values by key across blocks.

    Only the sums are stored, since each block can recompute its keys. Use `buckets` when blocks
    are joined with their sums over several passes: the blocks are then never shuffled, and each
    sum is shuffled only once.
    """

    blocks: DataFrame
    shards: int
    buckets: BucketSpec | None
    passes: Iterator[int]

    @classmethod
    def of(
        cls, df: DataFrame, num_shards: int, buckets: BucketSpec | None = None
    ) -> "BlockPool":
        """Split `df` into blocks and materialize them so every pass sees the same blocks."""
        serialized_df = map_blocks(
            df, lambda block: [{"rows": [_serialize(block)]}], "rows binary"
        )
        blocks_df = serialized_df.withColumn("block", F.monotonically_increasing_id())
        if buckets is None:
            return cls(store(blocks_df), num_shards, None, count())
        return cls(
            materialize_buckets(blocks_df, buckets, WRITE_OPTIONS),
            num_shards,
            buckets,
            count(),
        )

    def add_up(
        self,
        map_fn: Callable[..., Iterable[PartialAggregate]],
        dtype: np.dtype,
        prior_sums: Sequence[BlockSums] = (),
        tally: Callable[[np.ndarray, np.ndarray], list[int]] = lambda keys, sums: [],
    ) -> BlockSums:
        """Sum the partial aggregates that `map_fn` yields for each block and its `prior_sums`.

        At most one partial aggregate per block may request its sums. Each shard's first response
        also carries the `tally` of its keys and sums, plus any tallies from the partial aggregates.
        """
        num_shards = self.shards
        schema = f"{SHARD_SCHEMA}, block long, tally array<long>"
        arrow_schema = to_arrow_schema_type(schema)

        def emit_partials(block_id: int, *args: Any) -> Iterator[Columns]:
            for keys, values, is_request, omitted_tally in map_fn(*args):
                records = np.zeros(len(keys), dtype)
                shard_ids = assign_shards(keys, num_shards)
                for name, column in values.items():
                    records[name] = column
                starts, sizes = find_runs(shard_ids)
                yield {
                    "shard": shard_ids[starts],
                    "block": [block_id if is_request else None] * len(starts),
                    "keys": _pack_records(keys, sizes),
                    "records": _pack_records(records, sizes),
                    "tally": [None if i else omitted_tally for i in range(len(starts))],
                }

        def reduce_shard(partials: pa.Table) -> pa.Table:
            keys = unpack_records(
                pa.table({"records": partials["keys"]}), np.dtype("<u8")
            )
            unique_keys, key_indices = factorize_hashes(keys)
            records = unpack_records(partials, dtype)
            sums = np.zeros(len(unique_keys), dtype)
            for name in dtype.names:
                sums[name] = np.bincount(key_indices, records[name])
            sizes = pc.binary_length(partials["keys"]).to_numpy() // 8
            is_request = partials["block"].is_valid().to_numpy()
            requested_sums = sums.take(key_indices[np.repeat(is_request, sizes)])
            tallies = zip(
                tally(unique_keys, sums), *partials["tally"].drop_null().to_pylist()
            )
            shard_tally = [sum(subtotals) for subtotals in tallies]
            responses = {
                "shard": partials["shard"].to_numpy()[is_request],
                "block": partials["block"].drop_null().to_numpy(),
                "records": _pack_byte_planes(requested_sums, sizes[is_request]),
                "tally": [None if i else shard_tally for i in range(is_request.sum())],
            }
            return pa.Table.from_batches([to_batch(responses, arrow_schema)])

        partials_df = self._visit(emit_partials, prior_sums, f"{schema}, keys binary")
        pass_id = next(self.passes)
        responses_df = partials_df.groupBy("shard").applyInArrow(reduce_shard, schema)
        responses_df = responses_df.withColumn("source", F.lit(pass_id))
        if self.buckets is None:
            return BlockSums(store(responses_df), dtype, pass_id)
        repartitioned_df = responses_df.repartition(self.buckets.number, "block")
        return BlockSums(
            materialize_buckets(repartitioned_df, self.buckets, WRITE_OPTIONS),
            dtype,
            pass_id,
        )

    def finish(
        self,
        compute_fn: Callable[..., Iterable[Columns]],
        prior_sums: Sequence[BlockSums],
        schema: StructType,
    ) -> DataFrame:
        """Apply `compute_fn` to each block and its `prior_sums`, and materialize the output.

        The blocks and sums are discarded afterwards.
        """
        result_df = store(
            self._visit(lambda _, *args: compute_fn(*args), prior_sums, schema)
        )
        discard(self.blocks, *(sums.rows for sums in prior_sums))
        return result_df

    def _visit(
        self,
        compute_fn: Callable[..., Iterable[Columns]],
        prior_sums: Sequence[BlockSums],
        schema: str | StructType,
    ) -> DataFrame:
        dtypes_by_pass = {sums.source: sums.dtype for sums in prior_sums}
        arrow_schema = to_arrow_schema_type(schema)

        def process_blocks(
            rows: pa.RecordBatch | pa.Table, *block_sums: np.ndarray
        ) -> Iterator[Columns]:
            for block_id, payload in zip(rows["block"], rows["rows"]):
                yield from compute_fn(
                    block_id.as_py(), _deserialize(payload), *block_sums
                )

        def process_cogroup(block: pa.Table, responses: pa.Table) -> pa.Table:
            order = np.argsort(responses["shard"].to_numpy())
            pass_ids = responses["source"].to_numpy()
            block_sums = (
                _unpack_byte_planes(
                    responses.take(order[pass_ids[order] == pass_id]), dtype
                )
                for pass_id, dtype in dtypes_by_pass.items()
            )
            return pa.Table.from_batches(
                [
                    to_batch(result, arrow_schema)
                    for result in process_blocks(block, *block_sums)
                ],
                arrow_schema,
            )

        if not prior_sums:
            return map_blocks(self.blocks, process_blocks, schema)
        sum_dfs = [sums.rows for sums in prior_sums]
        responses_df = (
            union(sum_dfs)
            if self.buckets is None
            else union_buckets(sum_dfs, self.buckets)
        )
        cogrouped = self.blocks.groupBy("block").cogroup(
            responses_df.drop("tally").groupBy("block")
        )
        return cogrouped.applyInArrow(process_cogroup, schema)


# The state a block keeps between passes, and up to eight named arrays of per-key counts.
BlockState = Mapping[str, pa.BinaryScalar]
Counts = Mapping[str, np.ndarray]


class AggregationResults(NamedTuple):
    """The response DataFrames for each wave of blocks, and the tallies summed across shards."""

    waves: Sequence[Sequence[DataFrame]]
    tally: list[int]


@dataclass(frozen=True)
class WavePool:
    """Materialized blocks that exchange counts by key in waves to limit peak disk usage.

    Both the shuffle of keys to shards and the join of blocks with their responses run in waves.
    Each wave releases its shuffle files and consumed tables before the next one starts. A task
    writes one file per wave of blocks, so `tasks` caps the number of tasks per wave. Each wave's
    blocks stay in their `buckets`, so only keys and responses are shuffled.
    """

    waves: Sequence[DataFrame]
    tasks: int
    buckets: BucketSpec

    @classmethod
    def of(
        cls,
        df: DataFrame,
        init_fn: Callable[[pa.Table], BlockState],
        waves: int,
        max_tasks: int,
        buckets: BucketSpec,
    ) -> "WavePool":
        """Build the initial state of each block of `df` with `init_fn` and materialize it.

        Blocks are twice the usual size, so each key appears in fewer of them. A partition's states
        are sorted into buckets, so each partition should contain only a few blocks.
        """

        def init_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            input_blocks = blocks(batches)
            for first_block in input_blocks:
                yield _pack_state(
                    init_fn(
                        pa.Table.from_batches([first_block, *islice(input_blocks, 1)])
                    )
                )
            _release_memory()

        serialized_df = map_partitions(df, init_partition, "state binary")
        states_df = serialized_df.withColumn("block", F.monotonically_increasing_id())
        return cls(_store_waves(states_df, waves, buckets), max_tasks, buckets)

    def exchange(
        self,
        map_fn: Callable[[BlockState, int, int], tuple[np.ndarray, Counts]],
        reduce_fn: Callable[[np.ndarray, np.ndarray, Counts], tuple[Counts, list[int]]],
        fields: Sequence[str],
        num_shards: int,
        waves: int,
        tallies: int = 0,
    ) -> AggregationResults:
        """Shuffle the counts named in `fields` to their keys' shards and materialize the responses.

        `map_fn` returns a block's distinct, sorted keys within an inclusive key range, along with
        their counts. `reduce_fn` receives a shard's distinct keys, each input record's index into
        those keys, and the input counts. It returns counts for each input record, and a list of
        length `tallies` to be summed across shards.
        """
        counts_schema = ", ".join(f"{name} binary" for name in ("present", *fields))
        message_schema = f"shard long, block long, {counts_schema}"
        response_schema = f"{message_schema}, tally array<long>"
        arrow_schema = to_arrow_schema_type(response_schema)

        def emit_partials(
            min_key: int, max_key: int, batch: pa.RecordBatch
        ) -> Iterator[Columns]:
            for block_id, payload in zip(batch["block"], batch["state"]):
                keys, counts = map_fn(_unpack_state(payload), min_key, max_key)
                if len(keys):
                    shard_ids = assign_shards(keys >> LOW_BITS << LOW_BITS, num_shards)
                    starts, sizes = find_runs(shard_ids)
                    yield {
                        "shard": shard_ids[starts],
                        "block": np.full(len(starts), block_id.as_py()),
                        "records": _pack_byte_planes(keys, sizes),
                        **_pack_counts(counts, fields, sizes),
                    }
            _release_memory()

        def reduce_shard(partials: pa.Table) -> pa.Table:
            partials = partials.sort_by("block")
            unique_keys, key_indices = factorize_hashes(
                _unpack_byte_planes(partials, np.dtype("<u8"))
            )
            counts, tally = reduce_fn(
                unique_keys, key_indices, _unpack_counts(partials, fields)
            )
            sizes = pc.binary_length(partials["records"]).to_numpy() // 8
            responses = {
                "shard": partials["shard"].to_numpy(),
                "block": partials["block"].to_numpy(),
                "tally": [tally] + [None] * (len(partials) - 1),
                **_pack_counts(counts, fields, sizes),
            }
            _release_memory()
            return pa.Table.from_batches([to_batch(responses, arrow_schema)])

        key_bounds = [
            2 ** (64 - LOW_BITS) * wave // waves << LOW_BITS
            for wave in range(waves + 1)
        ]
        tally_exprs = [
            F.zeroifnull(F.sum(F.col("tally")[i])).alias(str(i)) for i in range(tallies)
        ]
        states_df = union(self.waves).coalesce(self.tasks)
        wave_responses, tally = [], np.zeros(tallies, np.int64)
        for wave in range(waves):
            emit_wave = partial(
                emit_partials, key_bounds[wave], key_bounds[wave + 1] - 1
            )
            observation = Observation()
            partials_df = map_blocks(
                states_df, emit_wave, f"{message_schema}, records binary"
            )
            responses_df = (
                partials_df.groupBy("shard")
                .applyInArrow(reduce_shard, response_schema)
                .coalesce(self.tasks)
            )
            if tallies:
                responses_df = responses_df.observe(observation, *tally_exprs)
            responses_df = responses_df.drop("tally").withColumn("wave", F.lit(wave))
            wave_responses.append(_store_waves(responses_df, len(self.waves)))
            if tallies:
                metrics = observation.get
                tally += [metrics[str(i)] for i in range(tallies)]
        return AggregationResults(list(zip(*wave_responses)), tally.tolist())

    def update(
        self,
        update_fn: Callable[[BlockState, pa.BinaryScalar], BlockState],
        responses: AggregationResults,
    ) -> "WavePool":
        """Return a new pool with updated block states, and discard this one.

        `update_fn` receives each state and its response, and returns the entries to add or replace.
        """

        def update_state(
            block_id: int, state: BlockState, response: pa.BinaryScalar
        ) -> list[Columns]:
            return [
                {
                    "block": [block_id],
                    **_pack_state({**state, **update_fn(state, response)}),
                }
            ]

        materialize_fn = partial(
            materialize_buckets, buckets=self.buckets, options=WRITE_OPTIONS
        )
        waves = self._visit(
            update_state, responses, "state binary, block long", materialize_fn
        )
        return WavePool(waves, self.tasks, self.buckets)

    def finish(
        self,
        compute_fn: Callable[[BlockState, pa.BinaryScalar], Iterable[Columns]],
        responses: AggregationResults,
        schema: str,
    ) -> list[DataFrame]:
        """Apply `compute_fn` to each state and its response, and materialize the output.

        The states and responses are discarded afterwards.
        """
        return self._visit(lambda _, *args: compute_fn(*args), responses, schema, store)

    def _visit(
        self,
        compute_fn: Callable[..., Iterable[Columns]],
        responses: AggregationResults,
        schema: str,
        materialize_fn: Callable[[DataFrame], DataFrame],
    ) -> list[DataFrame]:
        arrow_schema = to_arrow_schema_type(schema)

        def process_cogroup(block: pa.Table, block_responses: pa.Table) -> pa.Table:
            block_responses = block_responses.sort_by(
                [("wave", "ascending"), ("shard", "ascending")]
            )
            payload_columns = block_responses.drop_columns(
                ["wave", "shard", "block"]
            ).column_names
            concatenated = {
                name: [_unpack_bytes(block_responses, name).tobytes()]
                for name in payload_columns
            }
            response = pa.scalar(_serialize(pa.record_batch(concatenated)))
            results = compute_fn(
                block["block"][0].as_py(), _unpack_state(block["state"][0]), response
            )
            batches = [to_batch(result, arrow_schema) for result in results]
            _release_memory()
            return pa.Table.from_batches(batches, arrow_schema)

        result_dfs = []
        for states_df, response_parts in zip(self.waves, responses.waves):
            responses_df = union(response_parts).coalesce(self.tasks)
            cogrouped = states_df.groupBy("block").cogroup(
                responses_df.groupBy("block")
            )
            result_dfs.append(
                materialize_fn(cogrouped.applyInArrow(process_cogroup, schema))
            )
            discard(states_df, *response_parts)
        return result_dfs


def compress(values: np.ndarray) -> pa.BinaryScalar:
    """Compress an array for storage in a block's state, encoding each byte plane separately."""
    planes = map(
        np.ascontiguousarray, values.view(np.uint8).reshape(-1, values.itemsize).T
    )
    columns = {str(i): plane for i, plane in enumerate(planes) if i == 0 or plane.any()}
    return pa.scalar(_serialize(pa.record_batch(columns)))


def decompress(payload: pa.BinaryScalar, dtype: np.dtype | str) -> np.ndarray:
    """Restore an array encoded by `compress`."""
    planes = _deserialize(payload)
    values = np.zeros(len(planes), dtype)
    for name in planes.schema.names:
        values.view(np.uint8)[int(name) :: values.itemsize] = planes[name].to_numpy()
    return values


def decode_response(response: pa.BinaryScalar) -> Counts:
    """Decode the counts returned to a `WavePool` block, in the order of its keys."""
    batch = _deserialize(response)
    return _unpack_counts(batch, batch.schema.names[1:])


def clear_count_field(response: pa.BinaryScalar, field: str) -> pa.BinaryScalar:
    """Return the response with `field` set to zero. Zero counts take no space."""
    batch = _deserialize(response)
    columns = dict(zip(batch.schema.names, batch.columns))
    field_mask = np.uint8(1 << batch.schema.names[1:].index(field))
    presence_masks = (_unpack_bytes(batch, "present") & ~field_mask).tobytes()
    return pa.scalar(
        _serialize(
            pa.record_batch({**columns, "present": [presence_masks], field: [b""]})
        )
    )


def _release_memory() -> None:
    """Release unused Arrow memory; the pool retains it, and Python workers outlive their tasks."""
    pa.default_memory_pool().release_unused()


def _store_waves(
    df: DataFrame, waves: int, buckets: BucketSpec | None = None
) -> list[DataFrame]:
    """Assign each task's blocks to waves round-robin and materialize one DataFrame per wave."""
    round_robin_index = F.shiftright("block", 33) + F.col("block") % 2**33
    return materialize_parts(
        df, round_robin_index % waves, waves, WRITE_OPTIONS, buckets
    )


def _pack_state(state: BlockState) -> Columns:
    return {
        "state": [
            _serialize(pa.record_batch({name: [state[name].as_py()] for name in state}))
        ]
    }


def _unpack_state(payload: pa.BinaryScalar) -> BlockState:
    batch = _deserialize(payload)
    return {name: batch[name][0] for name in batch.schema.names}


def _pack_counts(counts: Counts, fields: Sequence[str], sizes: np.ndarray) -> Columns:
    """Pack counts into rows of `sizes` keys using a sparse encoding.

    A one-byte bitmask per key flags its nonzero counts, and only those are stored, as varints.
    """
    row_offsets, columns = sizes_to_offsets(sizes), {}
    presence_masks = np.zeros(row_offsets[-1], np.uint8)
    for bit, name in enumerate(fields):
        is_nonzero = counts[name] != 0
        presence_masks |= is_nonzero * np.uint8(1 << bit)
        nonzero_indices = np.flatnonzero(is_nonzero)
        data, byte_offsets = to_varints(counts[name].take(nonzero_indices))
        columns[name] = _pack_records(
            data, np.diff(byte_offsets[np.searchsorted(nonzero_indices, row_offsets)])
        )
    return {"present": _pack_records(presence_masks, sizes), **columns}


def _unpack_counts(rows: pa.RecordBatch | pa.Table, fields: Sequence[str]) -> Counts:
    """Unpack rows encoded by `_pack_counts` into one dense array per field."""
    presence_masks = _unpack_bytes(rows, "present")
    counts = {}
    for bit, name in enumerate(fields):
        values = downcast_counts(from_varints(_unpack_bytes(rows, name)))
        counts[name] = np.zeros(len(presence_masks), values.dtype)
        counts[name][np.flatnonzero(presence_masks & (1 << bit) != 0)] = values
    return counts


def _unpack_bytes(rows: pa.RecordBatch | pa.Table, column_name: str) -> np.ndarray:
    return unpack_records(pa.table({"records": rows[column_name]}), np.dtype("u1"))


def _pack_byte_planes(records: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack each row as byte planes (all first bytes, then second, etc.) for better compression."""
    record_size = records.itemsize
    planes = records.view(np.uint8).reshape(-1, record_size).T.ravel()
    return _pack_records(
        _transpose_chunks(planes, np.tile(sizes, (record_size, 1))), sizes * record_size
    )


def _unpack_byte_planes(rows: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Unpack rows encoded by `_pack_byte_planes` into a single array of records."""
    record_size = dtype.itemsize
    sizes = pc.binary_length(rows["records"]).to_numpy() // record_size
    planes = _transpose_chunks(
        unpack_records(rows, np.dtype("u1")), np.tile(sizes, (record_size, 1)).T
    )
    return planes.reshape(record_size, -1).T.ravel().view(dtype)


def _transpose_chunks(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Reorder byte chunks from row-major to column-major order, given a matrix of their `sizes`."""
    order = np.arange(sizes.size).reshape(sizes.shape).T.ravel()
    return unpack_records(
        pa.table({"records": _pack_records(data, sizes.ravel()).take(order)}),
        data.dtype,
    )


def _serialize(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize(payload: pa.BinaryScalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload.as_py(), options=options).read_next_batch()


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)
