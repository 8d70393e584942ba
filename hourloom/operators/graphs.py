"""Graph algorithms as iterative joins, with an iteration count logarithmic in path length.

Each iteration is materialized to truncate lineage and survive executor loss, and the previous one
is then discarded. Neighbours are never collected into a list, so a node with millions of them is
distributed across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourloom.operators.joins import join_aggregate, join_fanning_out
from hourloom.sources.scratch import discard, materialize


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` to the `root` of its component, given undirected edges (`node`, `other`).

    The root is the component's smallest node and has no row of its own. This alternates the
    large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), until every component is a star around its root.
    """
    edges = materialize(
        input_edges.filter(F.col("node") != F.col("other"))
        .select(
            F.greatest("node", "other").alias("node"),
            F.least("node", "other").alias("root"),
        )
        .distinct()
    )
    while not _is_star_forest(edges):
        previous = edges
        edges = materialize(_small_star(_large_star(edges)))
        discard(previous)
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_aggregate(edges, min_neighbours, ["root"], "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = join_aggregate(edges, _min_neighbours(edges), ["node"])
    return joined.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    nodes = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    degrees = nodes.groupBy("node").agg(
        F.count("*").alias("edges"), F.max("points").alias("points")
    )
    return degrees.filter(F.col("points") & (F.col("edges") > 1)).isEmpty()


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the minimum hop count, `steps`, from each `source` to each other reachable `target`.

    Expects distinct directed edges. Each iteration doubles the maximum path length. A longer
    shortest path is a path of exactly the current maximum length followed by a known path, so only
    that frontier is joined, and the loop terminates on cyclic graphs.
    """
    paths = materialize(
        edges.select("source", "target", F.lit(1).cast("long").alias("steps"))
    )
    max_steps = 1
    while not (frontier := paths.filter(F.col("steps") == max_steps)).isEmpty():
        extended = (
            frontier.select("source", F.col("target").alias("via"))
            .transform(
                join_fanning_out, paths.withColumnRenamed("source", "via"), "via"
            )
            .filter(F.col("source") != F.col("target"))
            .select("source", "target", (F.col("steps") + max_steps).alias("steps"))
        )
        grouped = paths.unionByName(extended).groupBy("source", "target")
        previous = paths
        paths = materialize(grouped.agg(F.min("steps").alias("steps")))
        discard(previous)
        max_steps *= 2
    return paths
