"""Tests for the workbook jobs on valid and invalid sheets, with hand-computed expected results."""

from datetime import date

import pytest

from hourloom.plans import workbooks
from hourloom.plans.history import consolidate_hours_history
from hourloom.schema import IDENTITY, REPORT_COLUMNS
from tests.builders import (
    parse_utc,
    make_record,
    report_of,
    collect_sorted_rows,
    make_sheet_df,
    table,
)

EXPORT_COLUMNS = "export_id long, workbook_id long, kind string, exported_at timestamp"
GRID = [["1/5/2026", "member_id", "joining_date"], ["P", "M1"]]
REPORT = [list(REPORT_COLUMNS), ["2026-01", "M1", "Ada", "QA", "Full", "5"]]

# Each workbook's exports, oldest first.
WORKBOOKS = {
    1: [("attendance", []), ("attendance", GRID), ("report", REPORT)],
    2: [("report", REPORT)],
    3: [("attendance", GRID), ("report", REPORT), ("report", [REPORT[0][:-1]])],
    4: [("attendance", [GRID[0] + ["1/5/2026"], GRID[1]]), ("report", REPORT)],
    5: [("attendance", [GRID[0], ["P", " "]]), ("report", REPORT)],
    6: [("attendance", GRID), ("report", [REPORT[0], ["2025-01", "M1"]])],
    7: [("attendance", GRID), ("report", [])],
}


@pytest.fixture(scope="module")
def sheets(spark):
    return make_export_dfs(spark, WORKBOOKS)


def make_export_dfs(spark, exports_by_workbook):
    exports = [
        (workbook_id, *export)
        for workbook_id, history in exports_by_workbook.items()
        for export in history
    ]
    metadata = [
        (n, workbook_id, kind, parse_utc("2026-12-01"))
        for n, (workbook_id, kind, _) in enumerate(exports)
    ]
    rows = [
        (n, *row)
        for n, (_, _, sheet_rows) in enumerate(exports)
        for row in enumerate(sheet_rows)
    ]
    return (
        table(spark, EXPORT_COLUMNS, metadata),
        table(spark, "export_id long, row_no long, cells array<string>", rows),
    )


def run_job(spark, job, sheets, output_dir):
    targets = str(output_dir / "result"), str(output_dir / "problems")
    job(*sheets, *targets)
    return map(spark.read.parquet, targets)


def test_failed_workbooks_are_reported_without_blocking_valid_ones(
    spark, sheets, tmp_path
):
    summary_df, failures_df = run_job(
        spark, workbooks.workbook_monthly_reports, sheets, tmp_path
    )
    assert collect_sorted_rows(
        summary_df, "workbook_id", "effective_hours", "active_hour"
    ) == [(1, 5, 8)]
    assert collect_sorted_rows(failures_df) == [
        (2, "attendance_missing"),
        (3, "report_missing_columns"),
        (4, "attendance_repeated_header"),
        (5, "attendance_no_usable_rows"),
        (6, "report_no_usable_rows"),
        (7, "report_empty"),
    ]


def test_skipped_report_does_not_fall_back_to_older_export(spark, sheets, tmp_path):
    merged_df, skipped_df = run_job(
        spark, workbooks.merge_report_exports, sheets, tmp_path
    )
    assert collect_sorted_rows(merged_df, "workbook_id") == [
        (1,),
        (2,),
        (4,),
        (5,),
        (6,),
    ]
    assert collect_sorted_rows(
        skipped_df, "workbook_id", "reason", "missing_columns"
    ) == [
        (3, "missing_columns", "total_logged_hours"),
        (7, "empty", ", ".join(REPORT_COLUMNS)),
    ]


def test_skipped_attendance_exports_are_reported(spark, sheets, tmp_path):
    days_df, skipped_df = run_job(
        spark, workbooks.attendance_export_days, sheets, tmp_path
    )
    assert collect_sorted_rows(days_df, "workbook_id") == [(1,), (3,), (6,), (7,)]
    assert collect_sorted_rows(skipped_df, "workbook_id", "reason") == [
        (4, "repeated_header")
    ]


def test_double_booking_check_uses_only_valid_current_grids(sheets):
    assert collect_sorted_rows(workbooks.double_booked_members(*sheets)) == [
        ("M1", date(2026, 1, 1), 1, 4, 24)
    ]


def test_revision_diff_ignores_row_order(spark):
    header, row = REPORT
    before = [header, row, row, [*row[:5], "3"]]
    after = [["remarks", *header], ["edited", *row[:5], "4.5"], ["", *row]]
    exports_by_workbook = {
        1: [("report", REPORT), ("report", before), ("report", after)],
        2: WORKBOOKS[2],
    }
    revisions_df = workbooks.report_export_revisions(
        *make_export_dfs(spark, exports_by_workbook)
    )
    assert collect_sorted_rows(revisions_df) == [(1, 1, 1, 2, -3.5)]


def test_history_aggregates_all_sites_and_falls_back_to_legacy_sheet(
    spark, sheets, tmp_path
):
    grid_df = make_sheet_df(
        spark, ["member_id", "day_1_5_2026", "day_1_6_2026"], ["M1", "P", "P"]
    )
    month_columns = ["january_2026_effective_work_hour", "may_2024_effective_work_hour"]
    legacy_df = make_sheet_df(
        spark,
        [*IDENTITY, *month_columns, "may_2024_active_days"],
        ["M1", "Ada", "QA", "Full", "999", "10", "3"],
        ["M1 ", "Ada", "QA", "Full", "999", "10", "4"],
        ["M1", "Ada", "Lead", "Full", None, "1", "4"],
        ["M2", "Bo", "QA", "Full", "0", "junk", None],
    )

    def consolidate(exports_df, rows_df, *targets):
        consolidate_hours_history(
            grid_df,
            report_of(spark, make_record()),
            exports_df,
            rows_df,
            legacy_df,
            *targets
        )

    history_df, skipped_df = run_job(spark, consolidate, sheets, tmp_path)
    assert collect_sorted_rows(history_df) == [
        ("M1", date(2024, 5, 1), 11, 4, 32, 0, True),
        ("M1", date(2025, 1, 1), 0, 0, 0, 1, False),
        ("M1", date(2026, 1, 1), 21, 2, 16, 8, False),
    ]
    assert collect_sorted_rows(skipped_df, "workbook_id") == [(3,), (4,), (7,)]
