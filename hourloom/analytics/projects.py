"""Analyses by project. `records` is the output of `valid_records`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourloom.operators.cleaning import drop_blank_keys, filter_year
from hourloom.schema import DEFAULT_YEAR
from hourloom.sources.scratch import materialize

# Maximum block size when pairing a member's projects. Each block pair is processed independently.
_PROJECTS_PER_BLOCK = 64


def compute_project_billing_gap(records: DataFrame) -> DataFrame:
    """Compare final and billed hours per project and month, with a running total of the gap."""
    by_month = Window.partitionBy("project_code").orderBy("month_start")
    gap = F.col("final") - F.col("billed")
    return (
        records.groupBy("project_code", "month_start")
        .agg(
            F.sum("final_working_hour").alias("final"),
            F.sum("client_billing_hours").alias("billed"),
        )
        .select(
            "project_code",
            "month_start",
            F.round("final", 6).alias("final_hours"),
            F.round("billed", 6).alias("billed_hours"),
            F.round(gap, 6).alias("unbilled_hours"),
            F.round(F.sum(gap).over(by_month), 6).alias("unbilled_to_date"),
        )
        .withColumn("billed_ratio", F.try_divide("billed_hours", "final_hours"))
    )


def find_project_key_members(records: DataFrame) -> DataFrame:
    """Find the top contributor and measure workload concentration per project and quarter.

    `key_member` has the most effective hours, with ties broken by lowest id. `equivalent_members`
    is the inverse Herfindahl index: the size of an evenly loaded team with the same concentration.
    Only records with positive effective hours are included.
    """
    keys = ["project_code", "quarter_start"]
    hours = F.col("hours")
    return (
        drop_blank_keys(records, ["project_code"])
        .filter(F.col("effective_work_hour") > 0)
        .withColumn("quarter_start", F.trunc("month_start", "quarter"))
        .groupBy(*keys, "member_id")
        .agg(F.sum("effective_work_hour").alias("hours"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("members"),
            F.sum(hours).alias("effective_hours"),
            F.min(F.struct(-F.round(hours, 6), "member_id")).member_id.alias(
                "key_member"
            ),
            (F.max(hours) / F.sum(hours)).alias("key_member_share"),
            F.try_divide(F.sum(hours) ** 2, F.sum(hours**2)).alias(
                "equivalent_members"
            ),
        )
    )


def find_downtime_incidents(records: DataFrame) -> DataFrame:
    """Group each project's consecutive server downtime days into incidents and sum the hours lost.

    A day qualifies if at least two members, and at least half of those working, reported downtime.
    """
    keys = ["project_code", "work_date"]
    member_days = materialize(
        drop_blank_keys(records, ["project_code"])
        .dropna(subset="work_date")
        .groupBy(*keys, "member_id")
        .agg(F.sum(F.greatest("server_downtime_minutes", F.lit(0.0))).alias("minutes"))
    )
    has_downtime = F.col("minutes") > 0
    by_date = Window.partitionBy("project_code").orderBy("work_date")
    downtime_days = (
        member_days.groupBy(*keys)
        .agg(F.count("*").alias("working"), F.count_if(has_downtime).alias("hit"))
        .filter((F.col("hit") >= 2) & (F.col("hit") * 2 >= F.col("working")))
        .select(
            *keys,
            (F.unix_date("work_date") - F.row_number().over(by_date)).alias("incident")
        )
    )
    return (
        member_days.filter(has_downtime)
        .join(downtime_days, keys)
        .groupBy("project_code", "incident")
        .agg(
            F.min("work_date").alias("first_date"),
            F.max("work_date").alias("last_date"),
            F.count_distinct("member_id").alias("members_hit"),
            (F.sum("minutes") / 60).alias("lost_hours"),
        )
        .drop("incident")
    )


def compute_project_staff_overlap(
    records: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute staff overlap for project pairs that share a member in the same month of `year`.

    `overlap` is the Jaccard index of the two sets of member-months. A member's months on a project
    are encoded as a 12-bit mask, so each project pair is generated once per member regardless of
    the number of records or months, and is partially aggregated before the next shuffle. To limit
    skew from a shared login on every project, projects are split into blocks and the block pairs
    are distributed across the cluster.
    """
    staffing = materialize(
        drop_blank_keys(filter_year(records, year), ["project_code"])
        .groupBy("member_id", "project_code")
        .agg(F.expr("bit_or(shiftleft(1, month(month_start)))").alias("months"))
    )
    first, second = F.col("first"), F.col("second")
    n_shared = F.bit_count(first.months.bitwiseAND(second.months))
    pairs = (
        _build_block_pairs(staffing)
        .withColumn("first", F.explode("first_block"))
        .withColumn("second", F.explode("second_block"))
        .filter((first.project_code < second.project_code) & (n_shared > 0))
        .groupBy(
            first.project_code.alias("project_a"),
            second.project_code.alias("project_b"),
        )
        .agg(
            F.sum(n_shared).alias("shared_member_months"),
            F.count("*").alias("shared_members"),
        )
    )
    project_sizes = staffing.groupBy("project_code").agg(F.sum(F.bit_count("months")))
    union_size = F.col("size_a") + F.col("size_b") - F.col("shared_member_months")
    return (
        pairs.join(project_sizes.toDF("project_a", "size_a"), "project_a")
        .join(project_sizes.toDF("project_b", "size_b"), "project_b")
        .select(
            *pairs.columns,
            (F.col("shared_member_months") / union_size).alias("overlap")
        )
    )


def _build_block_pairs(staffing: DataFrame) -> DataFrame:
    """Split a member's sorted projects into blocks and pair each with itself and later blocks."""
    row_number = F.row_number().over(
        Window.partitionBy("member_id").orderBy("project_code")
    )
    blocks = (
        staffing.withColumn("block_no", F.ceil(row_number / _PROJECTS_PER_BLOCK))
        .groupBy("member_id", "block_no")
        .agg(F.collect_list(F.struct("project_code", "months")))
    )
    return (
        blocks.toDF("member_id", "first_no", "first_block")
        .join(blocks.toDF("member_id", "second_no", "second_block"), "member_id")
        .filter(F.col("first_no") <= F.col("second_no"))
        .repartition("member_id", "first_no", "second_no")
    )
