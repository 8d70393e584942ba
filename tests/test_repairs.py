"""Tests for repairing mistyped cells. All malformed values are synthetic."""

import random
from datetime import date

import pytest

from hourloom.functions.numbers import parse_number
from hourloom.quality.queries import repair_paper_records, repaired_monthly_hours
from hourloom.quality.repairs import repair_mistyped_cells, repair_report
from hourloom.schema import HOUR_MEASURES, MINUTE_METRICS, ROSTER_COLUMNS
from hourloom.sources.tables import read_report, table_path
from tests.builders import (
    parse_utc,
    make_record,
    report_of,
    collect_sorted_rows,
    make_sheet_df,
)


def run_repairs(spark, records=(), roster=()):
    return repair_mistyped_cells(
        report_of(spark, *records), make_sheet_df(spark, ROSTER_COLUMNS, *roster)
    )


def test_durations_are_converted_to_column_unit(spark):
    expected_by_text = {
        "1:30": ("1.5", "90.0"),
        "30 min": ("0.5", "30.0"),
        "2,5 Hrs": ("2.5", "150.0"),
        "1d": ("8.0", "480.0"),
        "half day": ("4.0", "240.0"),
        "7,5": ("7.5", "7.5"),
        "1,200": ("1200.0", "1200.0"),
        "1_000": ("1000.0", "1000.0"),
        "３０": ("30.0", "30.0"),
        "\xa05": ("5.0", "5.0"),
        "-": ("0.0", "0.0"),
        **dict.fromkeys(["#REF!", "n/a", "4.5.0", "50%", "NaN"], (None, None)),
    }
    valid_values = ["7.5", " 1e2 ", "", "\t", None]
    rows = [
        make_record(hours=text, qa_minutes=text)
        for text in [*expected_by_text, *valid_values]
    ]
    assert collect_sorted_rows(
        run_repairs(spark, rows), "cell_text", "column_name", "spelled_value"
    ) == [
        (text, column, value)
        for text, values in sorted(expected_by_text.items())
        for column, value in zip(("effective_work_hour", "qa_minutes"), values)
    ]


def test_corrupted_values_are_inferred_from_other_columns(spark):
    rng = random.Random(0)
    rows, expected = [], []
    for entry_id in range(300):
        minutes = {metric: rng.choice([0, 0, 5, 25, 130]) for metric in MINUTE_METRICS}
        original_values = minutes | {
            "total_logged_hours": round(sum(minutes.values()) / 60, 2)
        }
        corrupted_column = rng.choice(list(original_values))
        cells = {name: str(value) for name, value in original_values.items()} | {
            corrupted_column: "#REF!"
        }
        rows.append(make_record(entry_id=entry_id, **cells))
        expected.append(original_values[corrupted_column])
    actual = collect_sorted_rows(run_repairs(spark, rows), "entry_id", "repaired_value")
    assert [float(value) for _, value in actual] == pytest.approx(expected)


def test_basis_reports_whether_parsed_and_inferred_values_match(spark):
    rows = [
        make_record(
            entry_id=1, qa_minutes="1:30", demo_minutes="30", total_logged_hours="2"
        ),
        make_record(entry_id=2, qa_minutes="1:30", total_logged_hours="2"),
        make_record(
            entry_id=3, qa_minutes="1:30", demo_minutes="?", total_logged_hours="2"
        ),
        make_record(
            entry_id=4, qa_minutes="?", demo_minutes="500", total_logged_hours="2"
        ),
    ]
    assert collect_sorted_rows(
        run_repairs(spark, rows), "entry_id", "basis", "implied_value"
    ) == [
        (1, "confirmed", "90.0"),
        (2, "conflict", "120.0"),
        (3, "spelling", None),
        (3, "unknown", None),
        (4, "unknown", None),
    ]


def test_out_of_range_parsed_value_falls_back_to_inferred_value(spark):
    date_fields = {
        "work_date": date(2026, 1, 5),
        "submitted_at": parse_utc("2026-01-06"),
    }
    rows = [
        make_record(entry_id=1, qa_minutes="1,200", total_logged_hours="2"),
        make_record(entry_id=2, hours="1,200"),
        make_record(entry_id=3, month="Mar 2026", **date_fields),
        make_record(entry_id=4, month="Dec 2025", **date_fields),
    ]
    assert collect_sorted_rows(
        run_repairs(spark, rows), "entry_id", "basis", "repaired_value"
    ) == [
        (1, "context", "120.0"),
        (2, "unknown", None),
        (3, "context", "2026-01"),
        (4, "conflict", "2025-12"),
    ]


def test_logged_hours_limit_applies_to_effective_but_not_billed_hours(spark):
    rows = [
        make_record(entry_id=1, hours="1d", total_logged_hours="2"),
        make_record(entry_id=2, hours="1:20", total_logged_hours="1.33"),
        make_record(entry_id=3, client_billing_hours="1d", total_logged_hours="2"),
    ]
    assert collect_sorted_rows(
        run_repairs(spark, rows), "entry_id", "basis", "repaired_value"
    ) == [
        (1, "unknown", None),
        (2, "spelling", "1.33"),
        (3, "spelling", "8.0"),
    ]


def test_repaired_sample_hours_do_not_exceed_logged_total(spark, large_sample_dir):
    source_columns = {"typed": "effective_work_hour", "logged": "total_logged_hours"}
    report = read_report(spark, large_sample_dir)
    parsed_df = report.withColumns(
        {name: parse_number(column) for name, column in source_columns.items()}
    )
    repaired_df = repair_report(parsed_df.filter("typed IS NULL"))
    excess_df = repaired_df.withColumn(
        "excess", parse_number("effective_work_hour") - repaired_df.logged
    )
    assert excess_df.groupBy().max("excess").first()[0] <= 0


def test_trusted_repairs_restore_original_hours(spark, tmp_path):
    valid_record = make_record(
        hours="1.5", qa_minutes="90", demo_minutes="30", total_logged_hours="2"
    )
    corruptions = [
        {},
        {"effective_work_hour": "1:30"},
        {"report_month": "Jan 2026", "qa_minutes": "1,5 h"},
        {"report_month": "?", "work_date": date(2026, 1, 9), "demo_minutes": "#REF!"},
    ]
    conflicting_record = make_record(
        "M2", hours=None, qa_minutes="1:30", total_logged_hours="8"
    )
    rows = [
        *(valid_record | corruption for corruption in corruptions),
        conflicting_record,
        make_record(None),
        make_record(month=None),
    ]
    report_of(spark, *rows).write.parquet(table_path(str(tmp_path), "report_raw"))
    hours_df = repaired_monthly_hours(spark, str(tmp_path))
    assert collect_sorted_rows(hours_df, "member_id", "records", *HOUR_MEASURES) == [
        ("M1", 4, 6, 360, 120),
        ("M2", 1, 0, 0, 0),
    ]


def test_repairs_months_and_joining_dates(spark):
    month_variants = [
        "2026/03",
        "202603",
        "Mar 2026",
        "2026–03",
        "26-03",
        "2026-003",
        "3/2026",
    ]
    month_variants += ["2026-03-15", "15 Mar 2026"]
    rows = [make_record(month=text) for text in [*month_variants, "2026-3", " "]]
    rows += [make_record(month="2026-13", work_date=date(2026, 12, 9))]
    date_variants = [
        "3.5.2024",
        "March 5th, 2024",
        "5TH March 2024",
        "3/5/24",
        "5-mar-24",
        "45356",
    ]
    edge_cases = {
        "25.3.2024": "2024-03-25",
        "31/12/68": "2068-12-31",
        "1/1/69": "1969-01-01",
    }
    roster = [["M1", text] for text in [*date_variants, *edge_cases, "tbd"]]
    roster += [["M2", "rejoined"], [" M2", "1/2/2020"]]
    expected = (
        dict.fromkeys(month_variants, "2026-03")
        | dict.fromkeys(date_variants, "2024-03-05")
        | edge_cases
    )
    expected |= {"2026-13": "2026-12", "tbd": None, "rejoined": "2020-01-02"}
    assert (
        dict(
            collect_sorted_rows(
                run_repairs(spark, rows, roster), "cell_text", "repaired_value"
            )
        )
        == expected
    )


def test_parsed_and_inferred_values_mostly_match_on_paper_records(spark, sample_dir):
    basis_counts = dict(
        collect_sorted_rows(
            repair_paper_records(spark, sample_dir).groupBy("basis").count()
        )
    )
    assert basis_counts["confirmed"] > 4 * basis_counts["conflict"]
