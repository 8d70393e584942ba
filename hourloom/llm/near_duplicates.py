"""Near-duplicate document clustering with MinHash LSH and sequential Bayesian verification.

Documents with the same shingle set collapse into one node, so exact duplicates add no further work.
Nodes that share a bucket in any band are candidates, which are verified in two passes:

1. Compare each candidate with its bucket's pivot. This connects a cluster of close duplicates of
   any size with one comparison per member.
2. In buckets that still span several components, compare the members outside the largest component
   with all other members, in tiles of bounded size. This covers every remaining candidate pair
   that could merge two components.

Pairs are only materialized within a task, which emits one edge per pair of components it merges.
"""

import zlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourloom.llm.arrays import sizes_to_offsets, factorize_hashes
from hourloom.llm.minhash import MinHashScheme
from hourloom.llm.tasks import (
    Columns,
    map_partitions,
    row_key,
    unique_column_name,
    store,
    text_bytes,
    with_computed_columns,
    join_on_row_key,
)
from hourloom.operators.graphs import find_connected_components
from hourloom.operators.joins import join_aggregate, join_lookup
from hourloom.sources.scratch import discard

# Target number of shingles per block (one side of a tile). Short texts count as `_MIN_WEIGHT`,
# which also bounds the number of pairs in a tile.
_BLOCK_WEIGHT = 500_000
_MIN_WEIGHT = 500


def find_near_duplicate_groups(
    docs: DataFrame, scheme: MinHashScheme = MinHashScheme()
) -> DataFrame:
    """Group near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    Texts are split on ASCII whitespace, with A-Z lowercased. Every edge is verified against the
    full shingle sets. `component_id` is the smallest id in the connected component, and `kept` is
    true if it equals the row's id. Null texts and texts without words match nothing. Duplicate rows
    get identical results. Rows with a null id are grouped too, but are kept only if the group has
    no other id. Other columns are ignored.
    """
    component_id = F.coalesce("first.doc_id", "doc_id")
    return _group_rows(docs, scheme).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, scheme: MinHashScheme = MinHashScheme()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, with all columns unchanged.

    Each group yields exactly one row, even with duplicate rows or ids. Texts without words belong
    to no group and are all kept.
    """
    action_col = unique_column_name(docs, "fate")
    action = F.when(F.col("beaten"), "drop").when(F.col("count") > 1, "keep one")
    actions = (
        _group_rows(docs, scheme)
        .filter(F.col("n_shingles") > 0)
        .groupBy(
            "row_key", (F.col("row_key") != F.col("first.row_key")).alias("beaten")
        )
        .count()
        .select("row_key", action.alias(action_col))
        .dropna()
    )
    flagged = join_on_row_key(docs, actions)
    duplicates = flagged.filter(F.col(action_col) == "keep one").withColumn(
        action_col, row_key()
    )
    unique = flagged.filter(F.col(action_col).isNull())
    return unique.drop(action_col).union(
        duplicates.dropDuplicates([action_col]).drop(action_col)
    )


def _group_rows(docs: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Return each row's `row_key`, `doc_id`, `n_shingles` and group's canonical row (`first`)."""
    sketches = store(_compute_signatures(docs, scheme))
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    nodes = store(
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest", "n_shingles")
        .agg(F.min(sort_key).alias("first"), F.first("buckets").alias("buckets"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = store(_find_shared_buckets(nodes))
    candidates = store(_load_candidates(docs, nodes, members, scheme))

    roots = find_connected_components(
        _verify(_build_pivot_tiles(members), candidates, scheme)
    )
    tiles = _build_remaining_tiles(
        _resolve_component_roots(members.withColumn("component", F.col("node")), roots)
    )
    final_roots = find_connected_components(_verify(tiles, candidates, scheme))
    discard(members, candidates)

    assigned = nodes.select("digest", "first", F.col("node").alias("component"))
    assigned = _resolve_component_roots(
        _resolve_component_roots(assigned, roots), final_roots
    )
    canonical = assigned.groupBy("component").agg(F.min("first").alias("first"))
    by_digest = join_aggregate(assigned.drop("first"), canonical, ["component"]).drop(
        "component"
    )
    return join_aggregate(sketches.drop("buckets"), by_digest, ["digest"], "left")


def _compute_signatures(docs: DataFrame, scheme: MinHashScheme) -> DataFrame:
    def compute_sketches(block: pa.RecordBatch) -> Columns:
        shingle_sets = scheme.shingle_sets(block["text"].to_pylist())
        return {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            "buckets": [scheme.band_keys(shingles) for shingles in shingle_sets],
        }

    schema = "n_shingles long, digest binary, buckets array<long>"
    rows = docs.select(row_key(), "doc_id", "text")
    return with_computed_columns(rows, compute_sketches, schema, text_bytes()).drop(
        "text"
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of each multi-node `bucket`, with its `pivot` and `total` weight.

    Buckets with identical members are deduplicated, keeping the one with the smallest key.
    """
    weight = F.greatest("n_shingles", F.lit(_MIN_WEIGHT)).alias("weight")
    members = nodes.select("node", weight, F.explode("buckets").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket")
        .agg(
            F.min("node").alias("pivot"),
            F.max("node").alias("last"),
            F.sum("weight").alias("total"),
            F.bit_xor(F.xxhash64("node")).alias("roster"),
        )
        .filter(F.col("pivot") < F.col("last"))
        .groupBy("pivot", "total", "roster")
        .agg(F.min("bucket").alias("bucket"))
    )
    return join_lookup(
        members, store(shared_buckets.drop("roster"), measure=True), ["bucket"]
    )


def _load_candidates(
    docs: DataFrame, nodes: DataFrame, members: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Return `buckets`, `signature` and compressed `text` for each `node` in a shared bucket.

    Each node is shuffled to all of its tiles, and its text is much smaller than its shingle set.
    """

    def encode_candidates(block: pa.RecordBatch) -> Columns:
        texts = block["text"].to_pylist()
        return {
            "signature": [
                scheme.signature(shingles).tobytes()
                for shingles in scheme.shingle_sets(texts)
            ],
            "text": [zlib.compress(text, level=1) for text in texts],
        }

    lookup = nodes.join(members, "node", "left_semi").select(
        "first.row_key", "node", "buckets"
    )
    rows = docs.select(row_key(), text_bytes())
    texts = join_lookup(rows, store(lookup, measure=True), ["row_key"]).dropDuplicates(
        ["node"]
    )
    encoded = with_computed_columns(
        texts, encode_candidates, "signature binary, text binary", F.col("text")
    )
    return encoded.select("node", "buckets", "signature", "text")


def _resolve_component_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each row's `component` with its root, if it has one."""
    joined = rows.join(
        roots.withColumnRenamed("node", "component"), "component", "left"
    )
    return joined.withColumn("component", F.coalesce("root", "component")).drop("root")


def _block_count(weight: Column) -> Column:
    return F.ceil(weight / _BLOCK_WEIGHT)


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that each compare one pivot with a block of nodes sharing a bucket with it."""
    block = F.pmod(F.xxhash64("node"), _block_count(F.max("total")))
    pivot_pairs = (
        members.filter(F.col("node") != F.col("pivot"))
        .groupBy("pivot", "node")
        .agg(block.alias("block"))
    )
    return (
        pivot_pairs.select(
            F.concat_ws(":", "pivot", "block").alias("tile"),
            F.expr("stack(2, pivot, true, node, false) AS (node, probes)"),
        )
        .distinct()
        .withColumns({"component": F.col("node"), "bucket": F.lit(None).cast("long")})
    )


def _build_remaining_tiles(members: DataFrame) -> DataFrame:
    """Build tiles covering every pair in a bucket that includes a non-core node.

    The core is the bucket's largest component by weight. Non-core nodes are hashed into the first
    blocks and core nodes into the rest. Tile (i, j) pairs non-core block i with block j >= i.
    Pivots are excluded because the first pass already compared them with every member.
    """
    members = members.filter(F.col("node") != F.col("pivot"))
    buckets = (
        members.groupBy("bucket", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("weight", "component")).alias("core"),
            F.sum("weight").alias("all"),
        )
        .select(
            "bucket",
            F.col("core.component").alias("core"),
            _block_count(F.col("all") - F.col("core.weight")).alias("stray_blocks"),
            _block_count(F.col("core.weight")).alias("core_blocks"),
        )
        .filter(F.col("stray_blocks") > 0)
    )
    n_noncore = F.col("stray_blocks")
    n_core = F.col("core_blocks")
    node_hash = F.xxhash64("node")
    in_core = F.col("component") == F.col("core")
    block = F.when(in_core, n_noncore + F.pmod(node_hash, n_core)).otherwise(
        F.pmod(node_hash, n_noncore)
    )
    n_partner_blocks = F.when(in_core, n_noncore).otherwise(n_noncore + n_core)
    tile = F.concat_ws(
        ":", "bucket", F.least(block, "partner"), F.greatest(block, "partner")
    )
    return (
        join_lookup(members, store(buckets, measure=True), ["bucket"])
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partner_blocks - 1)))
        .withColumns({"tile": tile, "probes": block <= F.col("partner")})
        .select("tile", "node", "probes", "component", "bucket")
    )


def _verify(
    tiles: DataFrame, candidates: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Verify candidate pairs and return the edges between components as (`node`, `other`)."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for batch in batches for row in batch.to_pylist())
        edges = [
            edge
            for _, tile in groupby(rows, lambda row: row["tile"])
            for edge in _find_tile_edges(list(tile), scheme)
        ]
        yield dict(zip(("node", "other"), np.array(edges, np.int64).reshape(-1, 2).T))

    # Tiles are CPU-heavy for their size, so set the partition count to prevent AQE coalescing.
    n_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = tiles.join(candidates, "node").repartition(n_partitions, "tile")
    sorted_tiles = partitioned.sortWithinPartitions("tile", F.desc("probes"))
    return map_partitions(sorted_tiles, verify_partition, "node long, other long")


def _find_tile_edges(
    rows: list[dict], scheme: MinHashScheme
) -> Iterator[tuple[int, int]]:
    """Yield edges by comparing each probe with non-probe rows, or later rows if all are probes."""
    n_probes = sum(row["probes"] for row in rows)
    bucket = rows[0]["bucket"]
    components = np.array([row["component"] for row in rows])
    buckets = np.array([row["buckets"] for row in rows])
    signatures = np.array([np.frombuffer(row["signature"], np.uint8) for row in rows])
    sets = _TileShingleSets(
        scheme.shingle_sets([zlib.decompress(row["text"]) for row in rows])
    )

    for probe in range(n_probes):
        others = np.arange(n_probes if n_probes < len(rows) else probe + 1, len(rows))
        others = others[components[others] != components[probe]]
        if bucket is not None:
            # Compare a pair that shares several buckets only in the one with the smallest key.
            lower_keys = np.flatnonzero(buckets[probe] < bucket)
            others = others[
                (buckets[others][:, lower_keys] != buckets[probe, lower_keys]).all(
                    axis=1
                )
            ]
        others = scheme.survivors(signatures[probe], signatures, others)
        if not len(others):
            continue
        matches = others[scheme.reaches_threshold(*sets.compare(probe, others))]
        matched_components = np.unique(components[matches])
        yield from ((components[probe], component) for component in matched_components)
        components[np.isin(components, matched_components)] = components[probe]


class _TileShingleSets:
    """A tile's shingle sets, dictionary-encoded so an intersection takes one lookup per element."""

    def __init__(self, shingle_sets: list[np.ndarray]) -> None:
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        unique_hashes, codes = factorize_hashes(np.concatenate(shingle_sets))
        self._sets = np.split(codes, sizes_to_offsets(self._sizes)[1:-1])
        self._marked = np.zeros(len(unique_hashes), bool)

    def compare(self, probe: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of set `probe` with each set in `others`."""
        sizes = self._sizes[others]
        self._marked[self._sets[probe]] = True
        in_probe = self._marked.take(
            np.concatenate([self._sets[other] for other in others])
        )
        self._marked[self._sets[probe]] = False
        intersection_sizes = np.add.reduceat(
            in_probe, sizes_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return intersection_sizes, sizes + self._sizes[probe] - intersection_sizes
