"""Edge-case tests for analytics and data quality checks, with hand-computed expected results."""

from datetime import date, timedelta

import pytest

from hourloom.analytics import attendance, hours, members, projects, utilization
from hourloom.operators.records import valid_records
from hourloom.plans.corrections import report_as_of
from hourloom.quality import identities, roster
from hourloom.quality import records as record_checks
from tests.builders import (
    parse_utc,
    make_change,
    changes_of,
    make_record,
    report_of,
    collect_sorted_rows,
    make_sheet_df,
)

JAN, FEB, MAR, APR = (date(2026, month, 1) for month in (1, 2, 3, 4))


def january_date(day):
    """Return the date for a 1-based day of 2026, which may fall outside January."""
    return JAN + timedelta(day - 1)


def make_attendance_grid(spark, *rows, columns=("member_id",), days=None):
    """Build an attendance grid from rows ending in a string with one character per day.

    "P" means present, "L" means leave, and any other character produces a blank cell.
    """
    days = days or [
        january_date(day + 1) for day in range(max(len(row[-1]) for row in rows))
    ]
    header = [*columns, *(f"day_{day.month}_{day.day}_{day.year}" for day in days)]
    marks = {"P": "P", "L": " Leave"}
    return make_sheet_df(
        spark,
        header,
        *([*row[:-1], *map(marks.get, row[-1].ljust(len(days)))] for row in rows),
    )


def make_valid_records_df(spark, *rows):
    return valid_records(report_of(spark, *rows))


def test_presence_streak_requires_seven_days_and_can_span_roster_rows_and_months(spark):
    rows = (
        ("M1", "PPPPPP.PPPPPPP"),
        ("M2", "." * 27 + "PPPP"),
        ("M2", "." * 30 + "PPPPP"),
    )
    assert collect_sorted_rows(
        attendance.find_presence_streaks(make_attendance_grid(spark, *rows))
    ) == [
        ("M1", january_date(8), january_date(14), 7),
        ("M2", january_date(28), date(2026, 2, 4), 8),
    ]


def test_absence_spell_requires_seven_days_after_a_present_day(spark):
    rows = ("M1", "P......P.......P"), ("M2", "........P......."), ("M3", "")
    assert collect_sorted_rows(
        attendance.absence_spells(make_attendance_grid(spark, *rows))
    ) == [
        ("M1", january_date(9), january_date(15), 7, True),
        ("M2", january_date(10), january_date(16), 7, False),
    ]


def test_rolling_headcounts_across_february(spark):
    days = [
        january_date(31),
        FEB,
        january_date(37),
        january_date(38),
        january_date(58),
        january_date(59),
        MAR,
        january_date(86),
        january_date(87),
    ]
    rows = ("M1", "P"), ("M2", ".P"), ("M2", ".P"), ("M3", ".....P")
    assert collect_sorted_rows(
        attendance.compute_daily_headcount(
            make_attendance_grid(spark, *rows, days=days)
        )
    ) == [
        (date(2026, 1, 31), 1, 1, 1),
        (date(2026, 2, 1), 1, 2, 2),
        (date(2026, 2, 6), 0, 2, 2),
        (date(2026, 2, 7), 0, 1, 2),
        (date(2026, 2, 27), 0, 0, 2),
        (date(2026, 2, 28), 1, 1, 2),
        (date(2026, 3, 1), 0, 1, 1),
        (date(2026, 3, 27), 0, 0, 1),
        (date(2026, 3, 28), 0, 0, 0),
    ]


def test_headcount_movement_and_cohort_retention(spark):
    rows = (
        ("M1", "1/31/2026", "PPP"),
        ("M2", "2026-01-02", "P.P"),
        ("M3", "2/1/2026", ".P."),
    )
    attendance_df = make_attendance_grid(
        spark, *rows, columns=["member_id", "joining_date"], days=[JAN, FEB, MAR]
    )
    assert collect_sorted_rows(attendance.headcount_movement(attendance_df)) == [
        (JAN, 2, 2, 0, 0, 0),
        (FEB, 2, 1, 1, 0, 1),
        (MAR, 2, 0, 1, 1, 1),
    ]
    assert collect_sorted_rows(attendance.compute_cohort_retention(attendance_df)) == [
        (JAN, JAN, 0, 2, 2, 1),
        (JAN, FEB, 1, 2, 1, 0.5),
        (JAN, MAR, 2, 2, 2, 1),
        (FEB, FEB, 0, 1, 1, 1),
        (FEB, MAR, 1, 1, 0, 0),
    ]


def test_leave_counts_as_presence_until_adjusted(spark):
    attendance_df = make_attendance_grid(
        spark, ("M1", "PLL."), ("M2", "PP.."), (" ", "LLLL")
    )
    assert collect_sorted_rows(
        attendance.compute_leave_adjusted_office_hours(attendance_df)
    ) == [("M1", JAN, 2, 24, 8)]
    assert collect_sorted_rows(attendance.profile_attendance_marks(attendance_df)) == [
        (JAN, "", 3, 2, False),
        (JAN, "leave", 2, 1, True),
        (JAN, "p", 3, 2, True),
    ]


def test_record_submitted_at_cutoff_is_deferred_to_next_run(spark):
    submissions = {
        "1": "2026-01-02",
        "2": "2026-02-14 23:59:59.999999",
        "4": "2026-02-15 00:00",
    }
    rows = [
        make_record(hours=raw_hours, submitted_at=parse_utc(ts))
        for raw_hours, ts in submissions.items()
    ]
    rows.append(make_record("M2", hours="8"))
    assert collect_sorted_rows(
        hours.compute_late_record_restatements(make_valid_records_df(spark, *rows))
    ) == [
        (JAN, date(2026, 2, 15), 3, 2, 11, 11),
        (JAN, date(2026, 3, 15), 1, 1, 4, 15),
    ]


def test_top_members_include_ties_at_rank_ten(spark):
    member_hours = [*range(20, 11, -1), 5, 5, 4]
    rows = [
        make_record(f"M{n}", hours=str(amount)) for n, amount in enumerate(member_hours)
    ]
    ranks = collect_sorted_rows(
        hours.top_members_by_month(make_valid_records_df(spark, *rows)),
        "hours_rank",
        "group_members",
    )
    assert ranks == [(rank, 12) for rank in (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 10)]


def test_percentiles_are_computed_over_member_totals(spark):
    rows = (
        make_record("M1", hours="0"),
        *[make_record("M2", hours="5")] * 2,
        make_record("M3", hours="20"),
    )
    actual = collect_sorted_rows(
        hours.compute_monthly_hours_percentiles(make_valid_records_df(spark, *rows))
    )
    assert actual == [pytest.approx(("Full", JAN, 3, 10, 10, 2, 10, 18))]


def test_subtotals_count_a_member_with_two_roles_once(spark):
    rows = (
        make_record(hours="2"),
        make_record(hours="3", resource_type=" "),
        make_record("M2", "2026-02"),
    )
    role_subtotals_df = hours.hours_subtotals(
        make_valid_records_df(spark, *rows)
    ).filter("resource_allocation IS NULL AND month_start IS NULL")
    assert collect_sorted_rows(
        role_subtotals_df, "resource_type", "records", "members", "effective_hours"
    ) == [
        (None, 3, 2, 6),
        ("", 1, 1, 3),
        ("QA", 2, 2, 3),
    ]


def test_negative_minutes_reduce_share_without_increasing_member_count(spark):
    rows = make_record(qa_minutes="100", demo_minutes="30"), make_record(
        "M2", qa_minutes="-10"
    )
    category_mix_df = hours.compute_time_category_mix(
        make_valid_records_df(spark, *rows)
    )
    assert category_mix_df.count() == 12
    assert collect_sorted_rows(category_mix_df.filter("total_minutes != 0")) == [
        ("QA", JAN, "demo_minutes", "other", 30, 1, 0.25),
        ("QA", JAN, "qa_minutes", "production", 90, 1, 0.75),
    ]


def test_year_over_year_deduplicates_legacy_sheet_identities(spark):
    header = ["member_id", "full_name", "resource_type", "resource_allocation"]
    rows = [["M1", "Ada", "QA", "Full", raw_hours] for raw_hours in ("10", "8")]
    legacy_df = make_sheet_df(
        spark, [*header, "january_2024_effective_work_hour"], *rows
    )
    current_df = make_valid_records_df(
        spark, make_record(hours="15"), make_record(month="2026-02", hours="2")
    )
    assert collect_sorted_rows(
        hours.compare_year_over_year_hours(legacy_df, 2024, current_df, 2026)
    ) == [
        ("QA", 1, 10, 15, 1, 1, 1.5),
        ("QA", 2, None, 2, None, 1, None),
    ]


def test_role_history_spans_gaps_and_adds_a_version_per_role_change(spark):
    monthly_roles = [(1, "QA"), (3, "QA"), (4, "QA"), (4, "Lead"), (5, "QA")]
    rows = [
        make_record(month=f"2026-{month}", resource_type=role)
        for month, role in monthly_roles
    ]
    assert collect_sorted_rows(
        members.build_member_role_history(make_valid_records_df(spark, *rows))
    ) == [
        ("M1", 1, "QA", "Full", JAN, APR, 2),
        ("M1", 2, "Lead", "Full", APR, date(2026, 5, 1), 1),
        ("M1", 3, "QA", "Full", date(2026, 5, 1), None, 1),
    ]


def test_hours_trend_fills_missing_months_with_zero(spark):
    rows = (
        make_record(hours="6"),
        make_record(month="2026-03", hours="3"),
        make_record(month="2026-04", hours="9"),
    )
    assert collect_sorted_rows(
        members.member_hours_trend(make_valid_records_df(spark, *rows))
    ) == [
        ("M1", JAN, 6, None, 6, 6),
        ("M1", FEB, 0, -6, 3, 6),
        ("M1", MAR, 3, 3, 3, 9),
        ("M1", APR, 9, 6, 4, 18),
    ]


def test_weekly_overtime_starts_above_forty_hours_across_year_boundary(spark):
    hours_by_day = {-2: "8", 1: "12.5", 4: "20", 5: "20", 6: "20"}
    rows = [
        make_record(work_date=january_date(day), total_logged_hours=raw_hours)
        for day, raw_hours in hours_by_day.items()
    ]
    actual = collect_sorted_rows(
        members.compute_weekly_overtime(make_valid_records_df(spark, *rows))
    )
    assert actual == [("M1", date(2025, 12, 29), 40.5, 0.5, 3, 2)]


def test_billing_gap_accumulates_and_can_decrease(spark):
    rows = [
        make_record(
            project_code="A ", final_working_hour="10", client_billing_hours="8"
        ),
        make_record(month="2026-02", project_code="A", client_billing_hours="3"),
    ]
    assert collect_sorted_rows(
        projects.compute_project_billing_gap(make_valid_records_df(spark, *rows))
    ) == [
        ("A", JAN, 10, 8, 2, 2, 0.8),
        ("A", FEB, 0, 3, -3, -1, None),
    ]


def test_key_member_ties_are_broken_by_smallest_id(spark):
    entries = [
        ("M2", 1, 4),
        ("M10", 2, 1),
        ("M10", 3, 3),
        ("M3", 3, 2),
        ("M4", 3, -5),
        ("M3", 4, 1),
    ]
    rows = [
        make_record(member_id, f"2026-{month}", str(amount), project_code="A")
        for member_id, month, amount in entries
    ]
    assert collect_sorted_rows(
        projects.find_project_key_members(
            make_valid_records_df(spark, *rows, make_record())
        )
    ) == [
        ("A", JAN, 3, 10, "M10", 0.4, 100 / 36),
        ("A", APR, 1, 1, "M3", 1, 1),
    ]


def test_downtime_must_affect_at_least_two_and_half_of_members(spark):
    minutes_by_day = {
        1: [30, 30, 0, 0],
        2: [0, 45, 15],
        3: [9, 9, 0, 0, 0],
        4: [60],
        5: [6, 24],
    }
    rows = [
        make_record(
            f"M{n}",
            project_code="A",
            work_date=january_date(day),
            server_downtime_minutes=str(downtime),
        )
        for day, minutes in minutes_by_day.items()
        for n, downtime in enumerate(minutes)
    ]
    assert collect_sorted_rows(
        projects.find_downtime_incidents(make_valid_records_df(spark, *rows))
    ) == [
        ("A", january_date(1), january_date(2), 3, 2),
        ("A", january_date(5), january_date(5), 2, 0.5),
    ]


def test_project_staff_overlap_requires_same_month(spark):
    assignments = [
        ("M1", 1, "A"),
        ("M1", 1, "B"),
        ("M1", 1, "B"),
        ("M2", 1, "A"),
        ("M2", 2, "B"),
    ]
    rows = [
        make_record(member_id, f"2026-{month}", project_code=code)
        for member_id, month, code in assignments
    ]
    assert collect_sorted_rows(
        projects.compute_project_staff_overlap(make_valid_records_df(spark, *rows))
    ) == [("A", "B", 1, 1, 1 / 3)]


def test_utilization_counts_each_member_and_date_once(spark):
    rows = ("M1", "Red", "PP"), ("M1", "Blue", "P"), ("M2", "Blue", "P")
    attendance_df = make_attendance_grid(spark, *rows, columns=["member_id", "team"])
    records_df = make_valid_records_df(
        spark,
        make_record(hours="9", project_code="A"),
        make_record(hours="3"),
        make_record("M3", hours="5"),
    )
    assert collect_sorted_rows(
        utilization.compute_member_month_utilization(records_df, attendance_df)
    ) == [
        ("M1", JAN, 12, 2, 16, 0.75),
        ("M2", JAN, 0, 1, 8, 0),
        ("M3", JAN, 5, 0, 0, None),
    ]
    assert collect_sorted_rows(
        utilization.compute_team_month_utilization(records_df, attendance_df)
    ) == [
        ("", JAN, 1, 0, 5, 0, None),
        ("Blue", JAN, 2, 1, 12, 24, 0.5),
    ]
    assert collect_sorted_rows(
        utilization.allocate_office_hours_by_project(records_df, attendance_df)
    ) == [
        ("", JAN, 12, 2),
        ("A", JAN, 12, 1),
    ]


def test_uses_earliest_parseable_joining_date(spark):
    rows = ("M1", "2026-01-03", "P.P"), ("M1", "2026-02-20", ""), ("M2", "soon", "P")
    attendance_df = make_attendance_grid(
        spark, *rows, columns=["member_id", "joining_date"]
    )
    records_df = make_valid_records_df(
        spark,
        make_record(month="2025-12", work_date=date(2025, 12, 30)),
        make_record(
            month="2026-03",
            hours="6",
            total_logged_hours="8",
            work_date=january_date(3),
        ),
        make_record("M2"),
    )
    assert collect_sorted_rows(
        utilization.compute_tenure_ramp_up(records_df, attendance_df)
    ) == [("QA", 2, 1, 6, 8, 0.75)]
    early_activity = collect_sorted_rows(
        roster.activity_before_joining(records_df, attendance_df)
    )
    assert early_activity == [("M1", january_date(3), date(2025, 12, 30), 1, 1)]


def test_submission_is_on_time_through_second_day_after_work_date(spark):
    submissions = {1: "2026-01-03 23:59:59", 2: "2026-01-05 00:00", 5: "2026-01-05"}
    rows = [
        make_record(work_date=january_date(day), submitted_at=parse_utc(ts))
        for day, ts in submissions.items()
    ]
    attendance_df = make_attendance_grid(
        spark, ("M1", "Red", "PPP.."), ("M2", "Red", "P"), columns=["member_id", "team"]
    )
    compliance_df = roster.timesheet_compliance(
        make_valid_records_df(spark, *rows, *rows), attendance_df
    )
    assert collect_sorted_rows(compliance_df) == [("Red", JAN, 4, 2, 1, 0.5, 0.25)]


def test_reconciles_roster_and_report_by_member_day_and_month(spark):
    roster_rows = ("M1", "", "P."), ("M1", "", "P."), ("M2", "", "P."), ("M4", "", ".P")
    attendance_df = make_attendance_grid(
        spark, *roster_rows, columns=["member_id", "joining_date"]
    )
    jan_2_fields = {"work_date": january_date(2), "total_logged_hours": "4"}
    rows = [make_record(member_id, **jan_2_fields) for member_id in ("M1", "M3", "M4")]
    records_df = make_valid_records_df(
        spark, *rows, make_record(month="2026-03", hours="2", full_name="Eve")
    )
    assert collect_sorted_rows(
        roster.roster_report_reconciliation(records_df, attendance_df)
    ) == [
        ("M1", "multiplied", 2, 2, 3, 2, 6, 4),
        ("M2", "roster_only", 0, 1, 0, 1, 0, 0),
        ("M3", "report_only", 1, 0, 1, 0, 1, 0),
        ("M4", "matched", 1, 1, 1, 1, 1, 1),
    ]
    assert collect_sorted_rows(
        roster.daily_attendance_mismatches(records_df, attendance_df)
    ) == [
        ("M1", january_date(1), "no_record", 0, 0),
        ("M1", january_date(2), "not_present", 1, 4),
        ("M2", january_date(1), "no_record", 0, 0),
        ("M3", january_date(2), "not_on_roster", 1, 4),
    ]
    assert collect_sorted_rows(roster.month_coverage(records_df, attendance_df)) == [
        (JAN, "January - 2026", 1, 3, 3, 2, 29),
        (MAR, "March - 2026", 2, 1, 1, 0, 31),
    ]


def test_joining_date_is_ambiguous_only_if_formats_parse_to_different_dates(spark):
    raw_dates = ["3/4/2024", " 3/4/2024", "4/4/2024", "13/4/2024", "2/30/2024", None]
    normalized_df = roster.normalize_joining_dates(
        make_sheet_df(spark, ["joining_date"], *([value] for value in raw_dates))
    )
    assert collect_sorted_rows(normalized_df) == [
        ("", "", "blank", False, 1),
        ("13/4/2024", "2024-04-13", "date", False, 1),
        ("2/30/2024", "2/30/2024", "text", False, 1),
        ("3/4/2024", "2024-03-04", "date", True, 2),
        ("4/4/2024", "2024-04-04", "date", False, 1),
    ]


def test_member_ids_are_matched_by_name_and_linked_transitively(spark):
    roster_df = make_sheet_df(
        spark, ["member_id", "full_name"], ["M1", "Ada Lin"], ["M7", "Ida Lin"]
    )
    rows = make_record("m-1", full_name="Bo Ek"), make_record("M5", full_name="bo  EK")
    report_df = report_of(spark, *rows, make_record("M9", full_name="ada linn"))
    matches_df = identities.suggest_roster_matches(valid_records(report_df), roster_df)
    assert collect_sorted_rows(matches_df) == [("M9", "M1", 1, 1)]
    assert collect_sorted_rows(identities.link_member_ids(report_df, roster_df)) == [
        ("M1", "M1", 3),
        ("M5", "M1", 3),
        ("M7", "M7", 1),
        ("M9", "M9", 1),
        ("m-1", "M1", 3),
    ]


def test_reports_first_rejection_reason_and_unparseable_metrics(spark):
    rows = (
        make_record(" ", None, "2"),
        make_record(month=" "),
        make_record(month="2026-13", hours="1:30"),
    )
    report_df = report_of(
        spark, *rows, make_record("M2", "2025-1", "1:30"), make_record(hours=" ")
    )
    assert collect_sorted_rows(
        record_checks.rejected_time_records(report_df), "reason", "effective_hours"
    ) == [
        ("blank_member_id", 2),
        ("blank_month", 1),
        ("invalid_month", 0),
        ("other_year", 0),
    ]
    unparsed_cells = collect_sorted_rows(record_checks.unparsed_metric_cells(report_df))
    assert unparsed_cells == [("effective_work_hour", "1:30", 2, 2)]


def test_validation_allows_one_minute_mismatch_and_up_to_24_hours(spark):
    rows = [
        make_record(
            entry_id=1,
            hours="24",
            qa_minutes="61",
            total_logged_hours="1",
            work_date=january_date(31),
        ),
        make_record(entry_id=2, hours="24.5", qa_minutes="62", total_logged_hours="1"),
        make_record(entry_id=3, hours="-1", work_date=FEB),
    ]
    violations_df = record_checks.time_record_violations(
        make_valid_records_df(spark, *rows)
    )
    assert collect_sorted_rows(violations_df, "entry_id", "rule_name") == [
        (2, "over_24_hours"),
        (2, "total_mismatch"),
        (3, "month_mismatch"),
        (3, "negative_metric"),
    ]


def test_peer_groups_with_zero_mad_have_no_outliers(spark):
    varied_rows = [
        make_record(hours=raw_hours) for raw_hours in ("6", "7", "8", "9", "18", "n/a")
    ]
    zero_mad_rows = [
        make_record(hours=raw_hours, resource_type="Lead")
        for raw_hours in ("8", "8", "8", "99")
    ]
    outliers_df = record_checks.effective_hour_outliers(
        report_of(spark, *varied_rows, *zero_mad_rows)
    )
    actual = collect_sorted_rows(
        outliers_df,
        "resource_type",
        "effective_hours",
        "peer_median",
        "peer_mad",
        "score",
    )
    assert actual == [("QA", 18, 8, 1, pytest.approx(6.745))]


def test_report_as_of_excludes_records_and_changes_at_or_after_cutoff(spark):
    cutoff = "2026-11-15"
    report_df = report_of(
        spark,
        make_record(entry_id=1, hours="1"),
        make_record(entry_id=2, hours="2", submitted_at=parse_utc("2026-11-14")),
        make_record(entry_id=3, hours="3", submitted_at=parse_utc(cutoff)),
    )
    changes_df = changes_of(
        spark,
        make_change(1, 1, cutoff),
        make_change(2, 2, "2026-11-14", make_record(hours="5")),
    )
    snapshot_df = report_as_of(report_df, changes_df, parse_utc(cutoff))
    assert collect_sorted_rows(snapshot_df, "entry_id", "effective_work_hour") == [
        (1, "1"),
        (2, "5"),
    ]
