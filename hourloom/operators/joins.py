"""Joins that handle data skew, where one key accounts for a large share of the rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourloom.session import configure_safe_joins
from hourloom.sources.scratch import size_in_bytes

# Maximum uncompressed size of an explicitly broadcast table.
MAX_BROADCAST_BYTES = 32 * 2**20

# A key is salted if it has more than 1/N of the rows, so there are at most N hot keys.
_MAX_HOT_KEYS = 200

# A join key that produces more output rows than this is split across tasks.
_MAX_PAIRS_PER_TASK = 1_000_000


def is_small(df: DataFrame) -> bool:
    """Return whether a table is safe to broadcast. Store it with `measure` to avoid a scan."""
    configure_safe_joins(df.sparkSession)
    return size_in_bytes(df) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table `is_small`, to avoid shuffling the other side of a join."""
    return F.broadcast(df) if is_small(df) else df


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
    part_of: DataFrame | None = None,
) -> DataFrame:
    """Join unaggregated `rows` to a materialized lookup table with one row per key.

    The lookup is broadcast if its measured size is small, so `rows` is not shuffled. Otherwise
    the hot keys, including null, are salted: their rows are distributed across all reducers, and
    their lookup rows are replicated to each. The salt is derived from a row's partition ID and its
    `spread_by` columns, so it also separates identical rows and is stable across task retries.

    `how` is any join type that drops unmatched lookup rows. If the lookup is a row or column subset
    of a table stored with its size, pass that table as `part_of` to avoid measuring the lookup.
    """
    if (part_of is not None and is_small(part_of)) or is_small(lookup):
        return rows.join(F.broadcast(lookup), list(on), how)

    key_hash = F.xxhash64(*on)
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts = F.when(
        key_hash.isin(_find_heavy_hitters(rows, key_hash)), n_partitions
    ).otherwise(1)
    salted = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(F.spark_partition_id(), *spread_by), n_salts)
    )
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def _find_heavy_hitters(rows: DataFrame, value: Column) -> list[int]:
    sketch = F.expr(f"approx_top_k(value, {_MAX_HOT_KEYS}, {20 * _MAX_HOT_KEYS})")
    n_rows, top_items = (
        rows.select(value.alias("value")).agg(F.count("*"), sketch).first()
    )
    return [item for item, count in top_items if count * _MAX_HOT_KEYS > n_rows]


def join_fanning_out(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Run a many-to-many inner join of two materialized tables of distinct rows.

    Adaptive query execution (AQE) detects skew by input size, so it misses a key whose few thousand
    rows per side produce millions. The keys with the most pairs are salted over a square grid of
    tasks instead: a left row is replicated across one grid row, and a right row across one column.
    """
    key = F.xxhash64(on).alias("key")
    all_keys = left.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    n_pairs = F.count_if("is_left").cast("double") * F.count_if(~F.col("is_left"))
    tasks_per_key = all_keys.groupBy("key").agg(
        (n_pairs / _MAX_PAIRS_PER_TASK).alias("tasks")
    )
    hot_keys = (
        tasks_per_key.filter("tasks > 1").orderBy(F.desc("tasks")).take(_MAX_HOT_KEYS)
    )
    if not hot_keys:
        return left.join(right, on)

    grid_widths = [math.ceil(math.sqrt(row.tasks)) for row in hot_keys]
    width_by_key = F.map_from_arrays(
        F.lit([row.key for row in hot_keys]), F.lit(grid_widths)
    )
    grid_width = F.coalesce(width_by_key[F.xxhash64(on)], F.lit(1)).cast("long")
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = [on, "_row", "_column"]

    def salt_and_replicate(
        rows: DataFrame, salt_col: str, replica_col: str
    ) -> DataFrame:
        salted = rows.withColumn(
            salt_col, F.pmod(F.xxhash64(*rows.columns), grid_width)
        )
        replicated = salted.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), grid_width - 1))
        )
        return replicated.repartition(n_partitions, *join_keys)

    joined = salt_and_replicate(left, "_row", "_column").join(
        salt_and_replicate(right, "_column", "_row"), join_keys
    )
    return joined.drop("_row", "_column")


def join_aggregate(
    rows: DataFrame, per_key: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a table just aggregated by the join key, leaving skew handling to AQE.

    Spark would run the join in the aggregation's stage to save a shuffle, and could then no longer
    split a hot key. Rebalancing the aggregated side, which is the smaller, prevents that.
    """
    configure_safe_joins(rows.sparkSession)
    return rows.join(per_key.hint("rebalance"), list(on), how)


def skew_safe_anti_join(
    rows: DataFrame, others: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the `rows` whose key does not occur in `others`. Either side may be skewed."""
    # Spark may push an anti join below an aggregate upstream of `rows`, which then cannot be reused
    # by other consumers of `rows` and is computed twice. An outer join is not pushed down.
    other_keys = others.groupBy(*on).agg(F.lit(True).alias("listed"))
    return (
        join_aggregate(rows, other_keys, on, "left")
        .filter(F.col("listed").isNull())
        .drop("listed")
    )


def join_activity(
    metrics: DataFrame, activity: DataFrame, on: Sequence[str] = ("member_id",)
) -> DataFrame:
    """Left join each row of `metrics` to its member's roster rows.

    Implemented as the union of an inner join and an anti join: an inner join can split a hot key on
    either side, whereas a left join would send all of that member's roster rows to one task.
    """
    matched = metrics.join(activity, list(on))
    return matched.unionByName(
        skew_safe_anti_join(metrics, activity, on), allowMissingColumns=True
    )
