"""Randomized tests for distributed percentiles, graphs and name matching against brute force."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourloom.analytics.reporting_lines import roll_up_reporting_lines
from hourloom.operators.graphs import find_connected_components
from hourloom.operators.names import normalize_name, join_within_one_edit
from hourloom.operators.order_statistics import histogram, percentiles
from hourloom.operators.records import valid_records
from tests.builders import (
    make_record,
    report_of,
    collect_rows,
    collect_sorted_rows,
    make_sheet_df,
    table,
)


def bfs_distances(start, edges):
    """Return the BFS distance to every other node reachable from `start`."""
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    del distances[start]
    return distances


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(
                min(previous_row[j] + 1, row[-1] + 1, previous_row[j - 1] + (x != y))
            )
    return row[-1]


def test_percentiles_are_exact_when_a_group_spans_many_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "9",
        }
    )
    rng = random.Random(0)
    groups = {
        "hot": [rng.gauss(0, 50) for _ in range(3000)] + [7.0] * 1500,
        "even": [1.0, 2.0, 4.0, 8.0],
        "same": [3.0] * 10,
        "one": [-1.0],
    }
    input_df = table(
        spark, "key string, x double", [(k, x) for k in groups for x in groups[k]]
    )
    histogram_df = histogram(input_df, ["key"], F.col("x"))
    assert histogram_df.filter("key = 'hot'").select("slice").distinct().count() > 5

    fractions = {
        "least": 0.0,
        "low": 0.1,
        "middle": 0.5,
        "high": 0.937,
        "greatest": 1.0,
    }
    actual = collect_sorted_rows(percentiles(histogram_df, ["key"], fractions))
    assert [row[:2] for row in actual] == sorted(
        (key, len(xs)) for key, xs in groups.items()
    )
    for key, _, *quantiles in actual:
        assert quantiles == pytest.approx(
            np.quantile(groups[key], list(fractions.values()))
        )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, n) for n in range(1500, 2500)),
        (9000, 9000),
    ]
    edges += [(rng.randrange(400, 900), rng.randrange(400, 900)) for _ in range(220)]
    undirected_edges = edges + [(b, a) for a, b in edges]
    expected = {}
    for node in sorted({a for a, _ in undirected_edges}):
        if node not in expected:
            expected |= dict.fromkeys(bfs_distances(node, undirected_edges), node)
    components_df = find_connected_components(
        table(spark, "node long, other long", edges)
    )
    assert collect_sorted_rows(components_df) == sorted(expected.items())


def test_rollup_handles_deep_hierarchy_cycles_and_multiple_leads(spark):
    rng = random.Random(0)
    edges = [(f"C{n}", f"C{n + 1}") for n in range(70)] + [("C70", "C50"), ("C0", "C0")]
    edges += [(f"M{rng.randrange(90)}", f"M{rng.randrange(30)}") for _ in range(100)]
    edges += [(f"L{n}", rng.choice(["M1", "C60"])) for n in range(200)] * 2
    hours = {member: rng.randrange(9) for member, _ in edges[::2]}
    report = report_of(
        spark, *(make_record(member, hours=str(h)) for member, h in hours.items())
    )

    expected = []
    for lead in sorted({lead for member, lead in edges if member != lead}):
        descendants = bfs_distances(lead, [(b, a) for a, b in edges])
        depths = list(descendants.values())
        total_hours = sum(hours.get(member, 0) for member in descendants)
        expected.append((lead, depths.count(1), len(depths), max(depths), total_hours))
    roster_df = make_sheet_df(
        spark, ["member_id", "lead_id"], *edges, ("M1", " "), (None, "M1")
    )
    assert (
        collect_sorted_rows(roll_up_reporting_lines(valid_records(report), roster_df))
        == expected
    )


def test_deep_hierarchy_rollup_does_not_materialize_transitive_closure(
    spark, rows_written
):
    depth = 3000
    roster_df = make_sheet_df(
        spark, ["member_id", "lead_id"], *((f"C{n}", f"C{n + 1}") for n in range(depth))
    )
    report = report_of(spark, *(make_record(f"C{n}", hours="2") for n in range(depth)))
    actual = collect_sorted_rows(
        roll_up_reporting_lines(valid_records(report), roster_df)
    )
    assert actual == sorted((f"C{n}", 1, n, n, 2 * n) for n in range(1, depth + 1))
    assert sum(n_rows for _, n_rows in rows_written) < 1.5 * depth * np.log2(depth)


def test_fuzzy_join_finds_all_pairs_within_one_edit(spark):
    rng = random.Random(0)
    alphabet = "ab \xe9\U0001f600"
    left, right = (
        [(n, "".join(rng.choices(alphabet, k=rng.randrange(1, 6)))) for n in range(200)]
        for _ in range(2)
    )
    pairs = ((i, j, edit_distance(a, b)) for i, a in left for j, b in right)
    matches_df = join_within_one_edit(
        table(spark, "i long, name string", left),
        table(spark, "j long, name string", right),
    )
    assert collect_sorted_rows(matches_df, "i", "j", "distance") == [
        pair for pair in pairs if pair[2] <= 1
    ]


@pytest.mark.parametrize("length", [63, 64, 65, 128, 1000])
def test_fuzzy_join_matches_edit_at_any_position_in_long_name(spark, length):
    name = "".join(random.Random(0).choices("ab\xe9", k=length))
    positions = {*range(0, length, 1 + length // 150), length - 1}
    edit_ops = (("x", 0), ("x", 1), ("", 1))
    variants = {
        name[:i] + inserted + name[i + n_deleted :]
        for i in positions
        for inserted, n_deleted in edit_ops
    }
    matching = [*variants, name + "x"]
    non_matching = ["xx" + name[2:], name + "xx", ""]
    matches_df = join_within_one_edit(
        table(spark, "name string", [[name]]),
        table(spark, "j long, name string", list(enumerate(matching + non_matching))),
    )
    assert collect_sorted_rows(matches_df) == [(j, 1) for j in range(len(matching))]


def test_name_normalization_ignores_case_unicode_form_and_repeated_spaces(spark):
    names_df = make_sheet_df(
        spark, ["name"], ["ZOE\u0308   Ka"], ["zo\xeb ka"], ["Zoe\tKa"]
    )
    normalized = collect_rows(names_df.select(normalize_name(F.col("name"))))
    assert normalized == [("zo\xeb ka",), ("zo\xeb ka",), ("zoe\tka",)]
