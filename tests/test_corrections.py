"""Tests for jobs that clean, deduplicate and correct stored time records and attendance."""

from datetime import date

import pytest

from hourloom.errors import DataValidationError
from hourloom.plans import attendance_marks, corrections, time_records
from hourloom.plans.year_close import close_report_year
from tests.builders import (
    parse_utc,
    make_change,
    changes_of,
    list_data_files,
    make_mark,
    marks_of,
    make_record,
    report_of,
    collect_sorted_rows,
    make_sheet_df,
)

JANUARY, FEBRUARY, MARCH, APRIL = (date(2026, month, 1) for month in (1, 2, 3, 4))


@pytest.fixture(scope="module")
def report(spark):
    return report_of(
        spark,
        *[make_record(month="2026-01", hours="1", entry_id=1)] * 2,
        *[make_record(month="2026-01", hours="2")] * 2,
        make_record(month="2026-02", hours="3", entry_id=2),
        make_record(month="2026-03", hours="4", entry_id=3),
        make_record(month="March", hours="5", entry_id=4),
    )


@pytest.fixture(scope="module")
def changes(spark):
    return changes_of(
        spark,
        *[make_change(9, 1, "2026-09-02", make_record(month="2026-04", hours="6"))] * 2,
        make_change(10, 1, "2026-09-01"),
        make_change(5, 2, "2026-09-01", make_record(month="2026-03", hours="99")),
        make_change(6, 2, "2026-09-01"),
        make_change(7, 4, "2026-09-01", make_record(month="2026-01", hours="5")),
        make_change(8, 77, "2026-09-01"),
    )


def test_merge_rewrites_only_affected_month_partitions(
    spark, report, changes, tmp_path
):
    table = corrections.report_table(spark, str(tmp_path))
    corrections.store_report(report, table)
    march_files_before = list_data_files(tmp_path / f"month_start={MARCH}")
    for _ in range(2):
        corrections.apply_report_changes(table, changes)
        assert collect_sorted_rows(
            table.read(), "entry_id", "month_start", "effective_work_hour"
        ) == [
            *[(None, JANUARY, "2")] * 2,
            (1, APRIL, "6"),
            (3, MARCH, "4"),
            (4, JANUARY, "5"),
        ]
    assert list_data_files(tmp_path / f"month_start={MARCH}") == march_files_before


def test_refresh_updates_totals_and_drops_empty_months(
    spark, report, changes, tmp_path
):
    table = corrections.totals_table(spark, str(tmp_path))
    corrections.store_monthly_totals(report, table)
    march_files_before = list_data_files(tmp_path / f"month_start={MARCH}")
    for changes_df in (changes, changes, changes.limit(0)):
        corrections.refresh_monthly_totals(table, report, changes_df)
        assert collect_sorted_rows(
            table.read(), "month_start", "records", "effective_hours"
        ) == [
            (JANUARY, 3, 9),
            (MARCH, 1, 4),
            (APRIL, 1, 6),
        ]
    assert list_data_files(tmp_path / f"month_start={MARCH}") == march_files_before


def test_preview_excludes_changes_with_no_net_effect(spark, report, changes):
    noop_changes_df = changes_of(
        spark, make_change(1, 3, "2026-09-01", make_record(month="2026-3", hours="4.0"))
    )
    preview_df = corrections.changed_monthly_hours(
        report, changes.union(noop_changes_df)
    )
    assert collect_sorted_rows(
        preview_df, "change_kind", "old_effective_hours", "new_effective_hours"
    ) == [
        ("added", None, 6),
        ("changed", 6, 9),
        ("removed", 3, None),
    ]


def test_cleans_valid_rows_and_quarantines_invalid_rows_unchanged(spark, tmp_path):
    raw_df = report_of(
        spark,
        make_record(" M1 "),
        make_record("\t"),
        make_record(month=None),
        make_record(month=" 13 "),
    )
    output_paths = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    clean_table = time_records.clean_time_records(raw_df, *output_paths)
    assert (
        clean_table.partitions(),
        collect_sorted_rows(clean_table.read(), "member_id"),
    ) == ({"2026-01-01"}, [("M1",)])
    assert collect_sorted_rows(
        spark.read.parquet(output_paths[1]), "reason", "member_id", "report_month"
    ) == [
        ("blank_member_id", "\t", "2026-01"),
        ("blank_month", "M1", None),
        ("invalid_month", "M1", " 13 "),
    ]
    with pytest.raises(DataValidationError, match="demo_minutes, work_date"):
        time_records.clean_time_records(
            raw_df.drop("work_date", "demo_minutes"), *output_paths
        )


def test_deduplication_flags_duplicates_and_is_idempotent(spark, tmp_path):
    earlier_ts = parse_utc("2026-01-05")
    later_ts = parse_utc("2026-01-06")
    raw_df = report_of(
        spark,
        make_record(hours="1", entry_id=1),
        make_record(hours="7.5", entry_id=1, submitted_at=earlier_ts),
        *(
            make_record(hours=hours, entry_id=1, submitted_at=later_ts)
            for hours in ("3", "4")
        ),
        *[make_record(hours="7.5", qa_minutes="0")] * 500,
        make_record(" M1", hours="7.50", entry_id=2, project_code=" "),
    )
    table = time_records.dedupe_time_records(raw_df, str(tmp_path))
    assert collect_sorted_rows(table.read().groupBy("outcome").count()) == [
        ("duplicate", 500),
        ("kept", 3),
        ("superseded", 2),
    ]
    second_pass_df = time_records.flag_duplicates(table.read(["kept"]).drop("outcome"))
    assert collect_sorted_rows(second_pass_df, "effective_work_hour", "outcome") == [
        (h, "kept") for h in (3, 4, 7.5)
    ]


def test_latest_mark_is_not_overwritten_by_stale_replay(spark, tmp_path):
    jan_5, jan_6 = date(2026, 1, 5), date(2026, 1, 6)
    attendance_df = make_sheet_df(
        spark,
        ["member_id", "day_01_05_2026", "day_1_5_2026", "day_1_6_2026"],
        ["M1", "P", "P", ""],
        ["M1 ", "", "", "P"],
    )
    marks_df = marks_of(
        spark,
        make_mark(1, "M1", jan_5, None, "2026-12-02"),
        make_mark(2, "M1", jan_5, "P", "2026-12-01"),
        make_mark(3, "M9", FEBRUARY, "P", "2026-12-01"),
        make_mark(4, " ", jan_6, "P", "2026-12-01"),
        make_mark(5, "M1", None, "P", "2026-12-01"),
    )
    table = attendance_marks.attendance_table(spark, str(tmp_path / "attendance"))
    quarantine_path = str(tmp_path / "quarantine")
    attendance_marks.store_attendance(attendance_df, table)
    summary_df = attendance_marks.apply_attendance_marks(
        table, marks_df, quarantine_path
    )
    assert collect_sorted_rows(summary_df) == [
        ("M1", JANUARY, 2, 1, 1),
        ("M9", FEBRUARY, 0, 1, 1),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(quarantine_path), "mark_id", "reason"
    ) == [
        (4, "blank_member_id"),
        (5, "missing_work_date"),
    ]

    rows_before_replay = collect_sorted_rows(table.read())
    for replay_df in (marks_df, marks_df.filter("mark_id = 2")):
        attendance_marks.apply_attendance_marks(table, replay_df, quarantine_path)
        assert collect_sorted_rows(table.read()) == rows_before_replay


def test_writes_avoid_small_files_and_merge_writes_each_month_once(
    spark, changes, tmp_path, rows_written
):
    raw_df = report_of(
        spark, *(make_record(month=f"2026-{n % 4}") for n in range(2000))
    ).repartition(50)
    time_records.clean_time_records(
        raw_df, str(tmp_path / "clean"), str(tmp_path / "quarantine")
    )
    table = corrections.report_table(spark, str(tmp_path / "report"))
    corrections.store_report(raw_df, table)
    assert [
        len(list_data_files(tmp_path / name))
        for name in ("clean", "quarantine", "report")
    ] == [3, 1, 4]

    rows_written.clear()
    corrections.apply_report_changes(table, changes)
    assert (
        sum(row_count for path, row_count in rows_written if table.path in path)
        == 500 + 2
    )


def test_deduplication_materializes_only_candidate_duplicates_on_skewed_data(
    spark, tmp_path, rows_written
):
    candidates = [make_record("M0")] * 1000 + [make_record("M0", qa_minutes="5")]
    raw_df = report_of(
        spark, *candidates, *(make_record(f"M{n}", entry_id=n) for n in range(1, 2000))
    )
    table = time_records.dedupe_time_records(raw_df.repartition(8), str(tmp_path))
    assert collect_sorted_rows(table.read().groupBy("outcome").count()) == [
        ("duplicate", 999),
        ("kept", 2001),
    ]
    assert (
        sum(row_count for path, row_count in rows_written if table.path not in path)
        < 1010
    )


def test_year_close_applies_both_feeds_and_is_idempotent(
    spark, report, changes, tmp_path
):
    header = [
        "member_id",
        "joining_date",
        "day_12_31_2025",
        "day_1_5_2026",
        "day_1_6_2026",
    ]
    attendance_df = make_sheet_df(
        spark, header, ["M1", "", "P", "P", "P"], ["M2", "", "", "P", ""]
    )
    marks_df = marks_of(
        spark,
        make_mark(1, "M1", date(2026, 1, 5), "unavailable", "2026-12-02"),
        make_mark(2, "M1", date(2026, 1, 5), "P", "2026-12-01"),
        make_mark(3, "M2", date(2026, 1, 5), None, "2026-12-01"),
        make_mark(4, "M3", APRIL, "P", "2026-12-01"),
        make_mark(5, "M4", APRIL, "", "2026-12-01"),
        make_mark(6, "M4", None, "P", "2026-12-01"),
    )
    raw_df = report.union(report_of(spark, make_record(" ", entry_id=5)))
    with pytest.raises(DataValidationError, match="joining_date"):
        close_report_year(
            attendance_df.drop("joining_date"), raw_df, marks_df, changes, str(tmp_path)
        )
    assert not list(tmp_path.iterdir())

    for _ in range(2):
        assert collect_sorted_rows(
            close_report_year(attendance_df, raw_df, marks_df, changes, str(tmp_path))
        ) == [
            ("M1", JANUARY, 6, 9, 0, 0, 2, 1, 8, 1.125),
            ("M1", FEBRUARY, 3, 0, 0, 0, 0, 0, 0, None),
            ("M1", MARCH, 4, 4, 0, 0, 0, 0, 0, None),
            ("M1", APRIL, 0, 6, 0, 0, 0, 0, 0, None),
            ("M2", JANUARY, 0, 0, 0, 0, 1, 0, 0, None),
            ("M3", APRIL, 0, 0, 0, 0, 0, 1, 8, 0),
        ]
    invalid_records_df, unusable_marks_df = (
        spark.read.parquet(f"{tmp_path}/2026/{name}")
        for name in ("invalid_records", "unusable_marks")
    )
    assert collect_sorted_rows(invalid_records_df, "entry_id", "reason") == [
        (5, "blank_member_id")
    ]
    assert collect_sorted_rows(unusable_marks_df, "mark_id", "reason") == [
        (6, "missing_work_date")
    ]
