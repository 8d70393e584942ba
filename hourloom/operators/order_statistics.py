"""Exact medians, percentiles and k-th values of groups too large for one task.

Spark's exact `percentile` holds a whole group in one buffer, and a window sorts it in one task.
Here the distinct values are range-partitioned into slices. Cumulative slice sizes identify the
slices that contain the requested positions, and only those slices are sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourloom.functions.numbers import any_of
from hourloom.operators.joins import broadcast_if_small
from hourloom.sources.scratch import materialize


def histogram(
    df: DataFrame, keys: Sequence[str], value: Column, weight: Column | None = None
) -> DataFrame:
    """Return each distinct `value` per group with its total `weight` and range partition, `slice`.

    Keys must not be null. The result is materialized, so it is cheap to reuse.
    """
    total_weight = F.count("*") if weight is None else F.sum(weight)
    counts = df.groupBy(*keys, value.alias("value")).agg(total_weight.alias("weight"))
    sliced = counts.repartitionByRange(*keys, "value").withColumn(
        "slice", F.spark_partition_id()
    )
    return materialize(sliced)


def values_at_positions(
    histogram_df: DataFrame, keys: Sequence[str], positions: Mapping[str, Column]
) -> DataFrame:
    """Return the value at each named position in sort order, for each group of a `histogram`.

    Positions are zero-based expressions over the column `n`, the group size.
    """

    def is_in_range(position: Column, size_col: str) -> Column:
        return (F.col("start") <= position) & (
            position < F.col("start") + F.col(size_col)
        )

    group_window = Window.partitionBy(*keys)
    target_slices = broadcast_if_small(
        histogram_df.groupBy(*keys, "slice")
        .agg(F.sum("weight").alias("size"))
        .withColumns(
            {
                "n": F.sum("size").over(group_window),
                "start": F.sum("size").over(group_window.orderBy("slice"))
                - F.col("size"),
            }
        )
        .filter(
            any_of(is_in_range(position, "size") for position in positions.values())
        )
    )
    slice_window = Window.partitionBy(*keys, "slice").orderBy("value")
    value_aggs = (
        F.max(F.when(is_in_range(position, "weight"), F.col("value"))).alias(name)
        for name, position in positions.items()
    )
    return (
        histogram_df.join(target_slices, [*keys, "slice"])
        .withColumn(
            "start",
            F.col("start") + F.sum("weight").over(slice_window) - F.col("weight"),
        )
        .groupBy(*keys, "n")
        .agg(*value_aggs)
    )


def percentiles(
    histogram_df: DataFrame, keys: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    """Compute the size `n` and linearly interpolated percentiles of each `histogram` group."""
    positions = {
        name: (F.col("n") - 1) * fraction for name, fraction in fractions.items()
    }
    bound_positions = {
        f"{name}_{side}": round_fn(position)
        for name, position in positions.items()
        for side, round_fn in (("below", F.floor), ("above", F.ceil))
    }

    def interpolate(name: str) -> Column:
        lower = F.col(f"{name}_below")
        upper = F.col(f"{name}_above")
        weight = positions[name] % 1
        return F.when(lower == upper, lower).otherwise(
            (1 - weight) * lower + weight * upper
        )

    bounds = values_at_positions(histogram_df, keys, bound_positions)
    return bounds.select(
        *keys, "n", *(interpolate(name).alias(name) for name in fractions)
    )
