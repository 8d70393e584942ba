"""Test that every query with an exact result matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hourloom.catalog import discover_queries
from hourloom.operators import joins
from hourloom.sql_specs import load_all_specs
from tests.awkward_tables import write_edge_case_tables
from tests.comparison import assert_same_table, run_sql

SPECS = load_all_specs()


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="class")
def results(spark, request):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""

    def run_query_and_spec(name, data_dir):
        return discover_queries()[name](spark, data_dir).toArrow(), run_sql(
            SPECS[name], data_dir
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                run_query_and_spec,
                case["name"],
                request.getfixturevalue(case["tables"]),
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name",
    [
        "apply_report_changes",
        "changed_monthly_hours",
        "dedupe_time_records",
        "effective_hour_outliers",
        "refresh_monthly_totals",
        "workbook_monthly_reports",
    ],
)
def test_query_matches_sql_without_broadcast_joins(
    spark, awkward_dir, configure, monkeypatch, name
):
    configure({"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    assert_same_table(
        discover_queries()[name](spark, awkward_dir), run_sql(SPECS[name], awkward_dir)
    )
