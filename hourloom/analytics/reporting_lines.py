"""Headcount and hours rollups over the roster's reporting hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourloom.operators.cleaning import drop_blank_keys
from hourloom.operators.graphs import shortest_paths
from hourloom.operators.joins import join_lookup
from hourloom.operators.presence import roster_rows
from hourloom.operators.totals import sums
from hourloom.sources.scratch import discard, materialize

# Aggregates over a node's descendants.
_ROLLUP_COLUMNS = ("reports", "levels", "hours")


def roll_up_reporting_lines(records: DataFrame, attendance: DataFrame) -> DataFrame:
    """Compute the count, depth and effective hours of each lead's direct and indirect reports.

    If all of a lead's descendants have a single parent, totals are summed up the tree at any depth.
    Only `tangled` leads (in a cycle or above a member with multiple leads) need shortest paths to
    avoid double counting, and whole subtrees are collapsed to one node for that search.
    """
    edges = materialize(
        roster_rows(attendance, ["lead_id"])
        .transform(drop_blank_keys, ["lead_id"])
        .filter(F.col("member_id") != F.col("lead_id"))
        .distinct()
    )
    nodes = _aggregate_subtrees(_build_hierarchy_nodes(records, edges))
    tree_totals = nodes.filter(~F.col("tangled")).selectExpr(
        "member_id AS target", *_ROLLUP_COLUMNS
    )
    direct_counts = nodes.selectExpr("member_id AS target", "direct")
    return (
        tree_totals.unionByName(_aggregate_multi_parent_reports(nodes, edges))
        .unionByName(direct_counts, allowMissingColumns=True)
        .groupBy(F.col("target").alias("lead_id"))
        .agg(
            F.sum("direct").alias("direct_reports"),
            F.sum("reports").alias("all_reports"),
            F.max("levels").alias("levels"),
            F.sum("hours").alias("effective_hours"),
        )
        .filter(F.col("direct_reports") > 0)
    )


def _build_hierarchy_nodes(records: DataFrame, edges: DataFrame) -> DataFrame:
    """Build one node per person in `edges`, with zeroed totals and any sole lead in `up`."""
    members = edges.groupBy("member_id").agg(
        F.when(F.count("*") == 1, F.min("lead_id")).alias("up")
    )
    lead_refs = edges.selectExpr("lead_id", "1 AS direct", "0 AS exclusive").union(
        members.dropna().selectExpr("up", "0", "1")
    )
    leads = lead_refs.groupBy(F.col("lead_id").alias("member_id")).agg(
        *sums(["direct"]), (F.sum("exclusive") < F.sum("direct")).alias("tangled")
    )
    hours = records.groupBy("member_id").agg(
        F.sum("effective_work_hour").alias("own_hours")
    )
    return (
        members.join(leads, "member_id", "full")
        .join(hours, "member_id", "left")
        .selectExpr(
            "member_id",
            "up",
            "up IS NOT NULL AS has_one_lead",
            "direct",
            "coalesce(own_hours, 0D) AS own_hours",
            "coalesce(tangled, false) AS tangled",
            "0L AS reports",
            "0L AS levels",
            "0D AS hours",
        )
    )


def _aggregate_subtrees(nodes: DataFrame) -> DataFrame:
    """Aggregate along single-parent edges by pointer doubling, with one row per node per iteration.

    In each iteration, every node propagates its totals to the ancestor in `up`, then doubles the
    pointer's distance. Nodes that are still pointed to at convergence are part of a cycle.
    """
    nodes = materialize(nodes, measure=True)
    distance = 1
    previous_count = None
    while (count := nodes.select("up").dropna().distinct().count()) not in (
        0,
        previous_count,
    ):
        ancestors = nodes.selectExpr("member_id AS up", "up AS next")
        advanced = join_lookup(
            nodes, ancestors, ["up"], "left", ["member_id"], part_of=nodes
        )
        contributions = nodes.dropna(subset="up").selectExpr(
            "up AS member_id", "tangled", *_subtree_total_exprs(distance)
        )
        aggregated = (
            advanced.unionByName(contributions, allowMissingColumns=True)
            .groupBy("member_id")
            .agg(
                F.max("next").alias("up"),
                *(
                    F.max(name).alias(name)
                    for name in ("has_one_lead", "direct", "own_hours")
                ),
                *(F.max(name).alias(name) for name in ("tangled", "levels")),
                *sums(["reports", "hours"]),
            )
        )
        previous = nodes
        nodes = materialize(aggregated, measure=True)
        discard(previous)
        distance, previous_count = 2 * distance, count
    cycle_nodes = nodes.selectExpr("up AS member_id", "true AS circles").distinct()
    return nodes.join(cycle_nodes, "member_id", "left").withColumn(
        "tangled", F.coalesce("circles", "tangled")
    )


def _subtree_total_exprs(hops: int) -> list[str]:
    """Return SQL expressions that total a node and its descendants, with depth offset by `hops`."""
    return [
        "reports + 1 AS reports",
        f"levels + {hops} AS levels",
        "hours + own_hours AS hours",
    ]


def _aggregate_multi_parent_reports(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return partial totals over disjoint groups that cover all reports of each `tangled` lead."""
    non_tree = F.col("tangled")
    targets = nodes.filter(non_tree).selectExpr("member_id AS lead_id")
    subgraph = materialize(
        edges.join(targets, "lead_id", "left_semi")
        .join(nodes, "member_id")
        .withColumns(
            {
                name: F.when(non_tree, 0).otherwise(F.col(name))
                for name in _ROLLUP_COLUMNS
            }
        )
    )
    is_collapsible = ~non_tree & F.col("has_one_lead")
    subtree_totals = (
        subgraph.filter(is_collapsible)
        .selectExpr("lead_id AS source", *_subtree_total_exprs(1))
        .groupBy("source")
        .agg(*sums(["reports", "hours"]), F.max("levels").alias("levels"))
    )
    path_edges = subgraph.filter(~is_collapsible)
    node_totals = path_edges.selectExpr(
        "member_id AS source", *_subtree_total_exprs(0)
    ).distinct()
    paths = shortest_paths(
        path_edges.selectExpr("member_id AS source", "lead_id AS target")
    )
    return (
        paths.join(subtree_totals.unionByName(node_totals), "source")
        .selectExpr("target", "reports", "levels + steps AS levels", "hours")
        .unionByName(subtree_totals.withColumnRenamed("source", "target"))
    )
