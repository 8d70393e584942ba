"""Identity resolution: find member ids that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourloom.operators.cleaning import drop_blank_keys, trim_columns
from hourloom.operators.graphs import find_connected_components
from hourloom.operators.joins import join_aggregate, skew_safe_anti_join
from hourloom.operators.names import normalize_name, join_within_one_edit
from hourloom.operators.presence import roster_rows
from hourloom.sources.scratch import materialize

_ID_NAME_COLUMNS = ["member_id", "full_name"]


def suggest_roster_matches(records: DataFrame, attendance: DataFrame) -> DataFrame:
    """Suggest roster ids by fuzzy name match for ids in valid records that the roster lacks."""
    roster = roster_rows(attendance, ["full_name"])
    unmatched = skew_safe_anti_join(
        records.select(*_ID_NAME_COLUMNS).distinct(), roster, ["member_id"]
    )
    unmatched_names, roster_names = (
        materialize(
            _normalize_member_names(drop_blank_keys(members, ["full_name"])).toDF(
                id_column, "name"
            )
        )
        for members, id_column in ((unmatched, "report_id"), (roster, "roster_id"))
    )
    matches = materialize(
        join_within_one_edit(unmatched_names, roster_names)
        .groupBy("report_id", "roster_id")
        .agg(F.min("distance").alias("distance"))
    )
    candidate_counts = matches.groupBy("report_id").agg(
        F.count("*").alias("candidates")
    )
    return join_aggregate(matches, candidate_counts, ["report_id"])


def link_member_ids(report: DataFrame, attendance: DataFrame) -> DataFrame:
    """Group member ids that are transitively linked by the same normalized id or name.

    Ids that differ only in case and punctuation are merged into one node before the graph is built.
    Nodes that share a name are linked to the smallest of them rather than pairwise, so a very
    common name adds only one edge per id.
    """
    members = report.select(*_ID_NAME_COLUMNS).unionByName(
        attendance.select(*_ID_NAME_COLUMNS)
    )
    normalized_id = F.lower(F.regexp_replace("member_id", "[^A-Za-z0-9]", ""))
    nodes = materialize(
        members.transform(trim_columns, _ID_NAME_COLUMNS)
        .transform(drop_blank_keys, ["member_id"])
        .transform(_normalize_member_names)
        .withColumn("node", F.coalesce(F.nullif(normalized_id, F.lit("")), "member_id"))
    )
    min_node_by_name = (
        drop_blank_keys(nodes, ["name"])
        .groupBy("name")
        .agg(F.min("node").alias("other"))
    )
    components = find_connected_components(
        join_aggregate(nodes, min_node_by_name, ["name"])
    )

    member_roots = (
        nodes.select("member_id", "node")
        .distinct()
        .join(components, "node", "left")
        .select("member_id", F.coalesce("root", "node").alias("root"))
    )
    groups = member_roots.groupBy("root").agg(
        F.min("member_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return join_aggregate(member_roots, groups, ["root"]).drop("root")


def _normalize_member_names(rows: DataFrame) -> DataFrame:
    distinct_names = rows.select(*_ID_NAME_COLUMNS).distinct()
    return distinct_names.select(
        "member_id", normalize_name(F.col("full_name")).alias("name")
    )
