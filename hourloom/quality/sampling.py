"""Deterministic stratified sampling of time records for manual audits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourloom.operators.joins import join_lookup
from hourloom.operators.order_statistics import values_at_positions
from hourloom.sources.scratch import materialize

_STRATUM_KEYS = ["month_start", "resource_type"]
_SAMPLE_COLUMNS = ["entry_id", "member_id", "work_date", "effective_hours"]

# Oversample candidates by this many standard deviations above the target sample size.
_SAFETY_MARGIN = 6.0

# Sampling scores are uniform, so bucketing candidates by score gives even slices without a shuffle.
_NUM_SLICES = 4096

# Duplicates of a record are numbered in blocks of this size, which can run in separate tasks.
_COPIES_PER_BLOCK = 10_000


def audit_sample(records: DataFrame, one_in: int = 50, seed: int = 0) -> DataFrame:
    """Sample exactly one in `one_in` valid records, rounded up, from each month and role.

    Each record is scored by hashing its values and duplicate number, and the lowest scores in each
    stratum are selected. Selection is therefore uniform and independent of row order and
    partitioning. Only low-scoring candidates are materialized and ranked. If any stratum has too
    few candidates, sampling is retried with a wider margin.
    """
    population = records.withColumnRenamed("effective_work_hour", "effective_hours")
    population = population.select(*_STRATUM_KEYS, *_SAMPLE_COLUMNS).withColumn(
        "cells", F.xxhash64(*_STRATUM_KEYS, *_SAMPLE_COLUMNS)
    )
    strata = materialize(
        population.groupBy(*_STRATUM_KEYS).agg(F.count("*").alias("stratum_records")),
        measure=True,
    )
    duplicate_counts = materialize(
        population.groupBy("cells").count().filter("count > 1"), measure=True
    )
    with_stratum_size = join_lookup(
        population, strata, _STRATUM_KEYS, spread_by=["cells"]
    )
    with_counts = join_lookup(with_stratum_size, duplicate_counts, ["cells"], "left")

    keys = [*_STRATUM_KEYS, "stratum_records"]
    sample_size = F.ceil(F.col("stratum_records") / one_in)
    n_strata, margin = strata.count(), _SAFETY_MARGIN
    while True:
        threshold = (sample_size + margin * (F.sqrt(sample_size) + margin)) / F.col(
            "stratum_records"
        )
        candidates = materialize(
            _build_candidate_histogram(with_counts, keys, threshold, seed)
        )
        cutoffs = materialize(
            values_at_positions(candidates, keys, {"last_winner": sample_size - 1}),
            measure=True,
        )
        if cutoffs.count() == n_strata:
            break
        margin = 2 * margin + 1
    return (
        join_lookup(candidates, cutoffs, keys, spread_by=["value"])
        .filter(F.col("value") <= F.col("last_winner"))
        .selectExpr(*keys, *(f"value.{name}" for name in _SAMPLE_COLUMNS))
    )


def _build_candidate_histogram(
    df: DataFrame, keys: list[str], threshold: Column, seed: int
) -> DataFrame:
    """Build a histogram of scores below `threshold`, shuffling only candidates and duplicates."""

    def compute_score(copy_no: Column) -> Column:
        return (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), "cells", copy_no), 11) / 2**53
        )

    is_eligible = F.col("count").isNotNull() | (
        compute_score(F.lit(1).cast("long")) < threshold
    )
    return (
        _number_duplicates(df.filter(is_eligible).drop("count"))
        .withColumn("ticket", compute_score(F.col("copy_no")))
        .filter(F.col("ticket") < threshold)
        .select(
            *keys,
            F.struct("ticket", *_SAMPLE_COLUMNS, "copy_no").alias("value"),
            F.lit(1).alias("weight"),
            F.floor(F.col("ticket") / threshold * _NUM_SLICES).alias("slice"),
        )
    )


def _number_duplicates(df: DataFrame) -> DataFrame:
    """Add `copy_no` to distinguish duplicate rows without shuffling them all to one task."""
    block_start = F.col("first")
    n_copies = F.col("count")
    row_counts = df.groupBy(*df.columns).count()
    small_groups = row_counts.filter(n_copies <= _COPIES_PER_BLOCK).withColumn(
        "first", F.lit(1)
    )
    large_groups = (
        row_counts.filter(n_copies > _COPIES_PER_BLOCK)
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), n_copies, F.lit(_COPIES_PER_BLOCK)))
        )
        .repartition(block_start)
    )
    copy_numbers = F.sequence(
        block_start, F.least(block_start + _COPIES_PER_BLOCK - 1, n_copies)
    )
    return small_groups.unionByName(large_groups).select(
        *df.columns, F.explode(copy_numbers).alias("copy_no")
    )
