"""End-to-end tests for the monthly report, using two synthetic sheets and hand-computed results."""

import csv
import logging
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hourloom import cli
from hourloom.errors import ConfigurationError, DataValidationError
from hourloom.plans import monthly_report as job
from hourloom.plans import stages
from hourloom.plans.audit import audit_row_counts
from hourloom.plans.backfill import backfill_yearly_summaries
from hourloom.schema import BREAKDOWN_IDS, MINUTE_METRICS, SUMMARY_COLUMNS
from hourloom.sources.sheet_headers import from_sheet_headers, to_sheet_headers
from hourloom.sources.text_tables import overwrite_table
from tests.builders import (
    list_data_files,
    make_record,
    report_of,
    collect_rows,
    collect_sorted_rows,
    make_sheet_df,
)

DAY_COLUMNS = [
    "day_12_31_2025",
    "day_01_01_2026",
    "day_1_2_2026",
    "day_02_02_2026",
    "day_02_30_2026",
]
ROSTER = [
    [" M1 ", "3/5/2024", "a", "P", "P", "Leave", " UNAVAILABLE ", "P"],
    ["M2", "TBD", "a", "", "P", "", "0", ""],
    ["M4", "", "b", "", "P", "P", "", ""],
    ["M4", "Jan 7, 2025", "b", "", "unavailable", "\t", "P", ""],
    ["M5", "2025-06-01", "b", "P", "P", "P", "P", "P"],
    [" ", "2025-06-01", "b", "P", "P", "P", "P", "P"],
]
EXPECTED_SUMMARY = [
    ("M1", "Ada", "2024-03-05", "Annotator", "Full", "December - 2025", 0, 0, 0, 1, 8),
    (
        "M1",
        "Ada",
        "2024-03-05",
        "Annotator",
        "Full",
        "January - 2026",
        10,
        150,
        60,
        2,
        16,
    ),
    ("M2", "Bo", "TBD", "Annotator", "Full", "January - 2026", 4, 60, 0, 1, 8),
    ("M2", "Bo", "TBD", "Lead", "Full", "January - 2026", 0, 0, 0, 1, 8),
    ("M2", "Bo", "TBD", "Annotator", "Full", "February - 2026", 0, 0, 0, 1, 8),
    ("M2", "Bo", "TBD", "Lead", "Full", "February - 2026", 6, 0, 90, 1, 8),
    ("M3", "Cy", None, "QA", "", "April - 2026", -1, 100, 0, 0, 0),
    ("M4", "Di", "", "QA", "Half", "January - 2026", 5, 0, 0, 2, 16),
    ("M4", "Di", "2025-01-07", "QA", "Half", "January - 2026", 5, 0, 0, 0, 0),
    ("M4", "Di", "2025-01-07", "QA", "Half", "February - 2026", 0, 0, 0, 1, 8),
]


def make_member_attributes(name, role, allocation):
    return {"full_name": name, "resource_type": role, "resource_allocation": allocation}


@pytest.fixture(scope="module")
def attendance(spark):
    return make_sheet_df(
        spark, ["member_id", "joining_date", "team", *DAY_COLUMNS], *ROSTER
    )


@pytest.fixture(scope="module")
def report(spark):
    ada = make_member_attributes("Ada", "Annotator", "Full")
    bo = make_member_attributes("Bo", "Annotator", "Full")
    promoted_bo = make_member_attributes("Bo", "Lead", "Full")
    malformed = {
        "annotation_minutes": "1,200",
        "qa_minutes": "n/a",
        "crosscheck_minutes": "1d",
    }
    minutes = {"annotation_minutes": "120", "qa_minutes": "30", "meeting_minutes": "15"}
    return report_of(
        spark,
        make_record("M1", "2026-01", "7.5", **ada, **minutes, total_logged_hours="8"),
        make_record(
            " M1",
            " 2026-1",
            "2.5",
            **ada | {"full_name": "Ada "},
            **malformed,
            break_minutes="45",
        ),
        make_record("M2", "2026-01", "4", **bo, annotation_minutes="60"),
        make_record(
            "M2", "2026-02", "6", **promoted_bo, resource_training_minutes="90"
        ),
        make_record(
            "M3",
            "2026-04",
            "-1",
            **make_member_attributes("Cy", "QA", ""),
            qa_minutes="1e2",
        ),
        make_record("M4", "2026-01", "5", **make_member_attributes("Di", "QA", "Half")),
        make_record(
            "M10",
            "2026-01",
            "",
            **make_member_attributes("Ed", "QA", "Half"),
            total_logged_hours="9",
        ),
        *(
            make_record("M1", month, "99", **ada)
            for month in ("2025-12", "2026-01-15", "")
        ),
        make_record(" ", "2026-01", "99"),
    )


@pytest.fixture
def settings(attendance, report, tmp_path):
    paths = [
        str(tmp_path / name)
        for name in ("attendance", "report", "out/wide", "out/long")
    ]
    overwrite_table(attendance.coalesce(1), paths[0])
    overwrite_table(report.coalesce(2), paths[1])
    return job.ReportSettings(*paths)


def read_published_rows(spark, target):
    """Read the target table's rows, ordered by data file path."""
    files = sorted(list_data_files(Path(target)))
    return [
        row for file in files for row in collect_rows(spark.read.parquet(str(file)))
    ]


def test_run_publishes_sorted_tables_and_logs_row_counts(spark, settings, caplog):
    with caplog.at_level(logging.INFO, "hourloom"):
        job.run_monthly_report(spark, settings)

    assert read_published_rows(spark, settings.summary_target) == EXPECTED_SUMMARY
    hour_metrics = ["effective_work_hour", "final_working_hour", "client_billing_hours"]
    metrics = [*hour_metrics, "total_logged_hours", *MINUTE_METRICS]
    day_metrics = ["active_days", "active_days_office_hours"]
    metrics_by_month = {
        "december_2025": day_metrics,
        "january_2026": metrics + day_metrics,
        "february_2026": metrics + day_metrics,
        "april_2026": metrics,
    }
    expected_columns = [
        *BREAKDOWN_IDS,
        *(
            f"{month}_{name}"
            for month in metrics_by_month
            for name in metrics_by_month[month]
        ),
    ]
    assert spark.read.parquet(settings.breakdown_target).columns == expected_columns
    breakdown_rows = [
        dict(zip(expected_columns, row))
        for row in read_published_rows(spark, settings.breakdown_target)
    ]
    selected_columns = (
        "member_id",
        "january_2026_total_logged_hours",
        f"january_2026_{day_metrics[1]}",
    )
    assert [
        tuple(row[name] for name in selected_columns) for row in breakdown_rows
    ] == [
        *(("M1", 8, 16), ("M10", 9, None), ("M2", 0, 8), ("M2", 0, 8)),
        *(("M3", 0, None), ("M4", 0, 16), ("M4", 0, 0)),
    ]
    assert caplog.messages == [
        "Attendance sheet: 6 rows, 5 with a member",
        "Time report: 11 rows, 2 blank_key_rows, 1 bad_month_rows, 1 other_year_rows, 7 kept_rows",
        "Identity months: 6 rows",
        "Identities: 6 rows",
        f"{settings.breakdown_target} (59 columns): 7 rows",
        f"{settings.summary_target} (11 columns): 10 rows",
    ]


def test_individual_stages_match_full_pipeline(attendance, report):
    activity = stages.attendance_activity(attendance)
    metrics = stages.report_metrics(report)
    breakdown = stages.member_breakdown(metrics, activity)
    assert collect_sorted_rows(activity)[0] == ("M1", "2024-03-05", 1, 8, 2, 16, 0, 0)
    assert (metrics.count(), len(metrics.columns)) == (6, 52)
    expected_df = job.monthly_report(attendance, report).breakdown
    assert (breakdown.dtypes, collect_rows(breakdown)) == (
        expected_df.dtypes,
        collect_rows(expected_df),
    )
    assert collect_rows(stages.member_summary(breakdown)) == EXPECTED_SUMMARY
    assert from_sheet_headers(to_sheet_headers(breakdown)).columns == breakdown.columns


def test_summary_is_independent_of_row_order_and_join_strategy(
    attendance, report, configure
):
    configure({"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"})
    shuffled_dfs = (
        df.repartition(5).sortWithinPartitions(F.rand(1)) for df in (attendance, report)
    )
    assert collect_rows(job.monthly_report(*shuffled_dfs).summary) == EXPECTED_SUMMARY


def test_absence_markers_and_hours_per_day_are_configurable(attendance, report):
    breakdown, summary = job.monthly_report(
        attendance, report, 2026, ["leave"], hours_per_day=6
    )
    assert collect_rows(summary.filter("member_id = 'M1'"), "active_hour") == [(6,)] * 3
    assert breakdown.first().january_2026_active_days_office_hours == 6


def test_audit_accounts_for_every_row(attendance, report):
    assert collect_sorted_rows(audit_row_counts(attendance, report)) == [
        (11, 2, 1, 1, 7, 6, 6, 6, 5, 7, 10)
    ]
    assert collect_sorted_rows(
        audit_row_counts(attendance.limit(0), report.limit(0))
    ) == [(0,) * 11]


def test_rerun_recovers_from_failure_between_writes(spark, settings, monkeypatch):
    job.run_monthly_report(spark, settings)
    prior_year_settings = replace(settings, year=2025)

    def fail_on_summary_write(df, target, format):
        if target == settings.summary_target:
            raise InterruptedError
        overwrite_table(df, target, format)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(job, "overwrite_table", fail_on_summary_write)
        job.run_monthly_report(spark, prior_year_settings)
    assert read_published_rows(spark, settings.summary_target) == EXPECTED_SUMMARY

    for _ in range(2):
        job.run_monthly_report(spark, prior_year_settings)
        assert [
            row[5:] for row in read_published_rows(spark, settings.summary_target)
        ] == [
            ("December - 2025", 99, 0, 0, 1, 8),
            ("January - 2026", 0, 0, 0, 2, 16),
        ]
        breakdown = spark.read.parquet(settings.breakdown_target)
        assert collect_sorted_rows(breakdown, "member_id") == [("M1",)]
        assert all(
            "active_days" in name for name in breakdown.columns if "2026" in name
        )


def test_validation_failure_leaves_targets_unchanged(spark, settings, tmp_path):
    job.run_monthly_report(spark, settings)
    files_before = list_data_files(tmp_path / "out")
    with pytest.raises(DataValidationError, match="no valid time records for 1999"):
        job.run_monthly_report(spark, replace(settings, year=1999))
    assert list_data_files(tmp_path / "out") == files_before


def test_validation_error_lists_all_missing_columns(attendance, report):
    invalid_df = report.drop("qa_minutes").withColumnsRenamed(
        {"full_name": "FULL_NAME", "member_id": "member_id "}
    )
    with pytest.raises(DataValidationError, match="member_id, full_name, qa_minutes"):
        job.monthly_report(attendance, invalid_df)
    with pytest.raises(DataValidationError, match="member_id, joining_date"):
        job.monthly_report(attendance.select("team"), report)


@pytest.mark.parametrize(
    ("days", "member", "complaint"),
    [
        (["day_02_30_2026"], "M1", "no day column"),
        (["day_01_05_2026"] * 2, "M1", "repeats headers: day_01_05_2026"),
        (["day_01_05_2026"], "\t", "no roster rows with a member id"),
    ],
)
def test_rejects_invalid_roster(spark, report, days, member, complaint):
    row = [member, "", *["P"] * len(days)]
    roster = make_sheet_df(spark, list("abcd")[: len(row)], row).toDF(
        "member_id", "joining_date", *days
    )
    with pytest.raises(DataValidationError, match=complaint):
        job.monthly_report(roster, report)


@pytest.mark.parametrize(
    ("changes", "complaint"),
    [
        (
            {"report_source": " ", "summary_target": None},
            "blank: report_source, summary_target",
        ),
        ({"member_header": ""}, "blank: member_header"),
        ({"year": 26}, "four digits"),
        ({"target_format": "xls"}, "Unknown format"),
        ({"summary_target": "c/"}, "overlaps"),
        ({"breakdown_target": "."}, "overlaps"),
        ({"attendance_source": "no_such_sheet"}, "no_such_sheet does not exist"),
    ],
)
def test_rejects_invalid_settings(spark, changes, complaint):
    with pytest.raises(ConfigurationError, match=complaint):
        job.prepare_report(
            spark, replace(job.ReportSettings("a", "b", "c", "d"), **changes)
        )


@pytest.mark.parametrize(
    "months", [[], ["may_2024_total_logged_hours", "may_2024_bonus"]]
)
def test_empty_summary_preserves_columns(spark, months, tmp_path, caplog):
    breakdown = make_sheet_df(
        spark, [*BREAKDOWN_IDS, *months], ["7"] * (5 + len(months))
    )
    with caplog.at_level(logging.INFO, "hourloom"):
        job.publish(stages.member_summary(breakdown), str(tmp_path))
    summary = spark.read.parquet(str(tmp_path))
    assert (tuple(summary.columns), summary.count()) == (SUMMARY_COLUMNS, 0)
    assert "(11 columns): 0 rows" in caplog.text


def test_cli_runs_on_csv_sheet_exports(report, tmp_path):
    day_headers = ["12/31/2025", "01/01/2026", " 1/2/2026 ", "02/02/2026", "02/30/2026"]
    with open(tmp_path / "attendance", "w", newline="") as file:
        csv.writer(file).writerows(
            [["Staff No.", "Joining Date", "", *day_headers], *ROSTER]
        )
    overwrite_table(
        to_sheet_headers(report, "Staff No."), str(tmp_path / "report"), "csv"
    )
    table_names = ("attendance", "report", "breakdown", "summary")
    args = ["report", *(f"--{name}={tmp_path / name}" for name in table_names)]
    args += ["--source-format=csv", "--target-format=csv"]

    assert cli.main(args) == 2
    assert cli.main([*args, "--member-header=Staff No."]) == 0

    breakdown_rows, summary_rows = (
        list(csv.reader(min(list_data_files(tmp_path / name)).read_text().splitlines()))
        for name in table_names[2:]
    )
    assert breakdown_rows[0][5:8] == [
        "December - 2025 Active Days",
        "December - 2025 Active Days Office Hours",
        "January - 2026_Effective Work Hour",
    ]
    assert summary_rows[0][::5] == ["Staff No.", "Month", "Active Hour"]
    assert [float(row[9]) for row in summary_rows[1:]] == [
        row[9] for row in EXPECTED_SUMMARY
    ]


def test_single_year_backfill_leaves_other_partitions_unchanged(
    attendance, report, tmp_path
):
    table = backfill_yearly_summaries(attendance, report, str(tmp_path))
    summary_2026_df = table.read(["2026"]).drop("report_year")
    assert collect_rows(summary_2026_df) == EXPECTED_SUMMARY
    files_before = list_data_files(tmp_path / "report_year=2026")

    corrected_df = report.replace("99", "11")
    table = backfill_yearly_summaries(
        attendance, corrected_df, str(tmp_path), years=[2025]
    )
    assert collect_sorted_rows(table.read(["2025"]), "effective_hours") == [(0,), (11,)]
    assert list_data_files(tmp_path / "report_year=2026") == files_before


@pytest.mark.parametrize("years", [None, [2026, 2062], [2062]])
def test_backfill_clears_year_with_no_remaining_records(
    spark, attendance, tmp_path, years
):
    mistyped_df = report_of(
        spark, make_record("M9", "2062-01", "7"), make_record("M9", "2026-01", "1")
    )
    backfill_yearly_summaries(attendance, mistyped_df, str(tmp_path))
    corrected_df = mistyped_df.replace("2062-01", "2026-01")
    table = backfill_yearly_summaries(attendance, corrected_df, str(tmp_path), years)
    expected_hours = 1 if years == [2062] else 8
    assert collect_sorted_rows(table.read(), "report_year", "effective_hours") == [
        (2026, expected_hours)
    ]
