"""Approximate aggregations using bounded-size sketches. `records` is the output of `valid_records`.

Each task shuffles one sketch per group rather than raw member ids or values.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourloom.schema import METRICS

# 2^14 HyperLogLog registers give a standard error of 0.8% and use at most 16 KB.
_REGISTER_BITS = 14

# This KLL sketch size keeps the rank error below 0.1% and uses about 100 KB.
_KLL_SIZE = 4096
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def sketch_project_members(records: DataFrame) -> DataFrame:
    """Count records and build a mergeable HLL sketch of member ids per project and month."""
    return records.groupBy("project_code", "month_start").agg(
        F.count("*").alias("records"),
        F.hll_sketch_agg("member_id", _REGISTER_BITS).alias("sketch"),
    )


def estimate_distinct_members(sketches: DataFrame) -> DataFrame:
    """Estimate distinct members per project by month, quarter and year from monthly sketches."""
    labels = (
        F.date_format("month_start", fmt) for fmt in ("yyyy-MM", "yyyy-'Q'Q", "yyyy")
    )
    return (
        sketches.withColumn("period_label", F.explode(F.array(*labels)))
        .groupBy("project_code", "period_label")
        .agg(
            F.sum("records").alias("records"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_members"),
        )
    )


def approx_metric_quantiles(records: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of each metric's non-zero values per month.

    Estimates come from a KLL sketch, so each is a value that occurs in the input.
    """
    summary_exprs = ", ".join(
        f"""struct(
            '{metric}' AS metric,
            count_if({metric} != 0) AS value_count,
            kll_sketch_agg_double(if({metric} != 0, {metric}, NULL), {_KLL_SIZE}) AS sketch)"""
        for metric in METRICS
    )
    quantiles = (
        F.kll_sketch_get_quantile_double("sketch", F.lit(fraction)).alias(name)
        for name, fraction in _QUANTILES.items()
    )
    return (
        records.groupBy("month_start")
        .agg(F.expr(f"array({summary_exprs})").alias("summaries"))
        .select("month_start", F.inline("summaries"))
        .filter(F.col("value_count") > 0)
        .select("month_start", "metric", "value_count", *quantiles)
    )


def approx_shared_logins(records: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Find heavy hitters: member ids with an estimated `min_share` or more of a month's records.

    The frequent-items sketch tracks enough ids to keep the error below a tenth of `min_share`.
    """
    k = math.ceil(2 / min_share)
    top_k = F.expr(f"approx_top_k(member_id, {k}, {20 * k})")
    return (
        records.groupBy("month_start")
        .agg(F.count("*").alias("month_records"), top_k.alias("heaviest"))
        .select("*", F.inline("heaviest").alias("member_id", "approx_records"))
        .filter(F.col("approx_records") >= F.col("month_records") * min_share)
        .select("month_start", "member_id", "month_records", "approx_records")
    )
