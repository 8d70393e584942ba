"""Tests for physical plan properties that affect scalability on large clusters."""

import re

import pytest
from pyspark.sql import functions as F

from hourloom.catalog import discover_queries
from hourloom.operators import joins
from hourloom.operators.joins import (
    join_activity,
    join_aggregate,
    join_fanning_out,
    join_lookup,
)
from tests.builders import collect_sorted_rows

NO_BROADCAST_CONF = {"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}


def executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture
def plan_of(spark, sample_dir, configure):
    configure(NO_BROADCAST_CONF | {"spark.sql.maxMetadataStringLength": "2000"})
    return lambda name: executed_plan(discover_queries()[name](spark, sample_dir))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    {
        "attendance_activity": 0,
        "unpivot_breakdown": 0,
        "time_record_violations": 0,
        "monthly_metric_totals": 1,
        "absence_spells": 1,
        "approx_metric_quantiles": 1,
        "approx_shared_logins": 1,
        "member_hours_trend": 2,
    }.items(),
)
def test_queries_have_expected_shuffles_and_no_python_udfs_or_cross_joins(
    plan_of, name, shuffles
):
    plan = plan_of(name)
    assert len(re.findall(r"- Exchange ", plan)) == shuffles
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize(
    "name", ["project_summary", "audit_row_counts", "hours_subtotals"]
)
def test_time_records_are_scanned_once(plan_of, name):
    assert plan_of(name).count("report_raw.parquet") == 1


def test_scan_uses_year_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("member_hours_trend")
    assert "StringContains(report_month,2026-)" in plan
    assert (
        "struct<report_month:string,member_id:string,effective_work_hour:string>"
        in plan
    )


def test_top_members_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of("top_members_by_month"))


@pytest.mark.parametrize(
    "name",
    [
        "monthly_metric_totals",
        "audit_row_counts",
        "time_record_violations",
        "changed_monthly_hours",
        "validate_sheet_exports",
        "drop_all_zero",
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(
    spark, sample_dir, configure, capsys, name
):
    configure({"spark.sql.adaptive.enabled": "false"})
    discover_queries()[name](spark, sample_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


@pytest.mark.parametrize("hot_side", ["metrics", "activity"])
def test_roster_join_splits_skewed_key_on_either_side(spark, configure, hot_side):
    configure(
        NO_BROADCAST_CONF
        | {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )
    member_id = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("member_id")
    )
    skewed_df = spark.range(90_000, numPartitions=12).select(
        member_id, F.xxhash64("id").alias("payload")
    )
    uniform_df = spark.range(90_000).toDF("member_id")
    joined_df = (
        join_activity(skewed_df, uniform_df)
        if hot_side == "metrics"
        else join_activity(uniform_df, skewed_df)
    )
    tasks_pdf = (
        joined_df.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
    )
    rows_per_task = tasks_pdf[tasks_pdf.member_id == 0].task.value_counts()
    assert rows_per_task.sum() == 30_000 and rows_per_task.max() <= 10_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_join_salts_skewed_and_null_keys(
    spark, configure, monkeypatch, how
):
    configure(NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"})
    configure({"spark.sql.shuffle.partitions": "16"})
    join_key = F.expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END").alias("key")
    skewed_df = spark.range(9000, numPartitions=18).select(join_key)
    lookup_df = spark.range(0, 9000, 2).selectExpr("id AS key", "-id AS found")
    assert "BroadcastHashJoin" in executed_plan(
        join_lookup(skewed_df, lookup_df, ["key"], how)
    )

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    joined_df = join_lookup(skewed_df, lookup_df, ["key"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )
    tasks_pdf = (
        joined_df.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
    )
    assert tasks_pdf.groupby(["key", "task"], dropna=False).size().max() <= 1000


def test_default_session_avoids_estimate_based_broadcasts_and_splits_skewed_keys(
    spark, sample_dir
):
    default_session = spark.newSession()
    assert (
        default_session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin")
        == "false"
    )
    summary = discover_queries()["project_summary"](default_session, sample_dir)
    assert "Broadcast" not in summary._jdf.queryExecution().sparkPlan().toString()

    default_session = spark.newSession()
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        default_session.conf.set(f"spark.sql.adaptive.{setting}", "20k")
    default_session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "1k")
    default_session.conf.set("spark.sql.shuffle.partitions", "32")
    member_id = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("member_id")
    )
    skewed_df = default_session.range(90_000, numPartitions=12).select(
        member_id, F.xxhash64("id").alias("payload")
    )
    joined_df = join_aggregate(
        skewed_df, skewed_df.groupBy("member_id").count(), ["member_id"]
    )
    assert "skew=true" in executed_plan(
        joined_df.groupBy("member_id").max("payload", "count")
    )


def test_high_fanout_join_key_is_split_across_tasks(spark, configure, monkeypatch):
    configure({"spark.sql.shuffle.partitions": "16"})
    monkeypatch.setattr(joins, "_MAX_PAIRS_PER_TASK", 1000)
    left_df = spark.range(400).selectExpr("greatest(id, 299) AS key", "id")
    right_df = left_df.withColumnRenamed("id", "other")
    joined_df = join_fanning_out(left_df, right_df, "key")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    tasks_pdf = (
        joined_df.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
    )
    assert tasks_pdf.task.value_counts().max() < 90_000 / 5
