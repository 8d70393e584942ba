"""Cluster members and infer roles from time allocation. `records` come from `valid_records`."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourloom.functions.numbers import add_up
from hourloom.models.features import add_time_profile
from hourloom.operators.joins import join_lookup
from hourloom.operators.totals import sum_monthly_metrics, sums
from hourloom.schema import MINUTE_METRICS
from hourloom.sources.scratch import materialize

# Approximate number of roles scored against a profile at a time, regardless of role cardinality.
_ROLES_PER_BLOCK = 1000

# Weight of a monthly profile relative to the role priors, as an effective number of observed tasks.
_PROFILE_WEIGHT = 30


def cluster_work_profiles(
    records: DataFrame, n_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster members by time allocation with k-means, ignoring their stated role.

    `distance` is the Euclidean distance from a member's profile to their cluster's centroid.
    """
    totals = add_time_profile(records.groupBy("member_id").agg(*sums(MINUTE_METRICS)))
    members = materialize(totals.filter(F.col("total_minutes") > 0))
    points = members.withColumn("features", array_to_vector("profile"))
    if members.isEmpty():
        clustered = points.withColumn("cluster_id", F.lit(0))
    else:
        # Unlike the block solver, the row solver handles fewer distinct profiles than clusters.
        k_means = KMeans(
            k=n_clusters, seed=seed, solver="row", predictionCol="cluster_id"
        )
        clustered = k_means.fit(points).transform(points)

    means_sql = ", ".join(
        f"avg(profile[{index}])" for index in range(len(MINUTE_METRICS))
    )
    centroids = clustered.groupBy("cluster_id").agg(
        F.expr(f"array({means_sql})").alias("centre")
    )
    squared_diffs = F.zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # There is one centroid per cluster, so they are safe to broadcast.
    return clustered.join(F.broadcast(centroids), "cluster_id").select(
        "member_id",
        "total_minutes",
        F.col("cluster_id").cast("long"),
        distance.alias("distance"),
    )


def infer_resource_type(
    records: DataFrame, first_held_out_month: int = 10
) -> DataFrame:
    """Predict each member's monthly role from their minutes, alongside their stated role.

    A multinomial naive Bayes model learns each role's activity distribution in one pass. It trains
    only on months before `first_held_out_month`, leaving the rest for evaluation.
    """
    role = F.col("resource_type")
    most_common_role = F.min(
        F.when(role != "", F.struct(-F.col("records"), role))
    ).resource_type
    monthly_profiles = materialize(
        sum_monthly_metrics(records, ["member_id", "resource_type"], MINUTE_METRICS)
        .groupBy("member_id", "month_start")
        .agg(most_common_role.alias("stated_type"), *sums(MINUTE_METRICS))
        .withColumn("held_out", F.month("month_start") >= first_held_out_month)
        .transform(add_time_profile)
    )
    roles = materialize(
        _fit_role_model(
            monthly_profiles.filter(~F.col("held_out")).dropna(subset="stated_type")
        )
    )
    n_blocks = max(math.ceil(roles.count() / _ROLES_PER_BLOCK), 1)
    block_id = F.pmod(F.xxhash64("role"), n_blocks).alias("block")
    blocks = roles.groupBy(block_id).agg(F.collect_list(F.struct("*")).alias("roles"))

    def score_role(candidate: Column) -> Column:
        terms = (
            F.col("profile")[i] * candidate.log_shares[i]
            for i in range(len(MINUTE_METRICS))
        )
        log_prob = candidate.log_prior + _PROFILE_WEIGHT * add_up(terms)
        return F.struct(-log_prob, candidate.role.alias("role"))

    all_block_ids = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1).cast("long")))
    best_match = F.min(F.array_min(F.transform("roles", score_role)))
    return (
        monthly_profiles.withColumn("block", all_block_ids)
        .transform(
            join_lookup,
            materialize(blocks, measure=True),
            ["block"],
            "left",
            ["member_id"],
        )
        .groupBy("member_id", "month_start", "stated_type", "held_out")
        .agg(best_match.role.alias("predicted_type"))
    )


def _fit_role_model(examples: DataFrame) -> DataFrame:
    """Compute Laplace-smoothed log priors and log activity shares for every `role`, however rare."""
    counts = [
        F.sum(F.col("profile")[i]) * _PROFILE_WEIGHT + 1
        for i in range(len(MINUTE_METRICS))
    ]
    return examples.groupBy(F.col("stated_type").alias("role")).agg(
        F.log(F.count("*") + 1).alias("log_prior"),
        F.array(*(F.log(count / add_up(counts)) for count in counts)).alias(
            "log_shares"
        ),
    )
