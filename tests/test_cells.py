"""Tests for parsing cell values and column headers. The invalid values are synthetic."""

import math
import random
from datetime import date

import pytest

from hourloom.errors import ConfigurationError
from hourloom.functions.dates import (
    parse_month_label,
    month_label,
    parse_month,
    utc_date,
)
from hourloom.functions.headers import (
    find_day_columns,
    month_column_name,
    find_month_columns,
)
from hourloom.functions.numbers import number_or_zero, parse_number
from hourloom.functions.text import WHITESPACE, is_present, trimmed
from hourloom.operators.cleaning import (
    coerce_numeric,
    filter_year,
    normalize_dates,
    trim_columns,
)
from tests.builders import parse_utc, collect_rows, make_sheet_df, table


def evaluate(spark, expression, cells):
    df = make_sheet_df(spark, ["cell"], *([cell] for cell in cells))
    return dict(collect_rows(df.select("cell", expression.alias("value"))))


def random_texts(alphabet, count=4000):
    rng = random.Random(0)
    return {"".join(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(count)}


def test_trimming_matches_python_strip(spark):
    texts = random_texts([*WHITESPACE, *"a!~\x7f\xe9\u200b\0\U0001f600" * 3])
    assert evaluate(spark, trimmed("cell"), texts) == {
        text: text.strip() for text in texts
    }
    assert evaluate(spark, trimmed("cell"), [None]) == {None: ""}


def test_number_parsing_matches_python_float_for_ascii(spark):
    def reference_parse(text):
        if not text.isascii() or set(text) & {"_", "\x1c"} or "NaN" in text:
            return None
        try:
            return float(text)
        except ValueError:
            return None

    texts = random_texts(
        [*"0019..+-eE dfxp_,\t\x0b\x1c\xa0３", "inf", "INFINITY", "NaN"], 30_000
    )
    texts |= {"1e999", "0x1p3", "-.5E-1", " -Inf\n", "1" * 400}
    assert evaluate(spark, parse_number("cell"), texts) == {
        t: reference_parse(t) for t in texts
    }
    assert evaluate(spark, number_or_zero("cell"), texts) == {
        t: reference_parse(t) or 0 for t in texts
    }


def test_typed_columns_are_coerced_without_parsing(spark):
    typed_df = table(
        spark, "a double, b long", [(math.nan, None), (-math.inf, 3), (None, 0)]
    )
    assert collect_rows(coerce_numeric(typed_df, ["a", "b"])) == [
        (0, 0),
        (-math.inf, 3),
        (0, 0),
    ]


def test_column_names_with_dots_and_backticks_are_treated_literally(spark):
    input_df = make_sheet_df(spark, ["a.b", "c`d (e)"], [" x ", "5"])
    cleaned_df = coerce_numeric(trim_columns(input_df, ["a.b"]), ["c`d (e)"])
    assert (cleaned_df.columns, collect_rows(cleaned_df)) == (
        input_df.columns,
        [("x", 5.0)],
    )


def test_only_blank_and_unavailable_are_absent(spark):
    present = [
        "P",
        "Leave",
        "Absent",
        "0",
        "Unavailble",
        "unavailable today",
        "✓",
        " ~ ",
    ]
    absent = [None, "", "\xa0\t", "unavailable", " UNAVAILABLE\u3000"]
    expected = dict.fromkeys(present, True) | dict.fromkeys(absent, False)
    assert evaluate(spark, is_present("cell"), expected) == expected


def test_absence_markers_are_configurable(spark):
    expected = {"leave": False, " A": False, "P": True, "Unavailable": True}
    assert evaluate(spark, is_present("cell", ["Leave", "a"]), expected) == expected
    assert evaluate(spark, is_present("cell", []), ["x", " "]) == {
        "x": True,
        " ": False,
    }


def test_parses_valid_months_and_returns_null_otherwise(spark):
    expected = dict.fromkeys(["2026-01", "2026-1", "\xa02026-01\n"], date(2026, 1, 1))
    expected |= dict.fromkeys(
        ["2026-13", "2026-00", "2026-001", "0000-07", "2026-01-15", "2026"]
    )
    expected |= dict.fromkeys(["26-04", "2026 -01", "", None]) | {
        "0001-12": date(1, 12, 1)
    }
    assert evaluate(spark, parse_month("cell"), expected) == expected


def test_month_labels_round_trip_to_canonical_form(spark):
    labels = [
        "March - 2026",
        "March - 2026 Active Days",
        "MARCH - 2026_QA",
        "march_2026_bonus",
    ]
    expected = dict.fromkeys(labels, "March - 2026") | dict.fromkeys(
        ["notes", "March", "", None]
    )
    assert evaluate(spark, month_label(parse_month_label("cell")), expected) == expected


def test_normalizes_joining_dates_and_preserves_unparseable_values(spark):
    valid_dates = [
        *(
            "2024-3-5",
            "2024-03-05 9:30:00",
            "2024-03-05T23:59:59",
            "2024/3/5",
            " 3/5/2024\xa0",
        ),
        *(
            "03/05/2024 10:05:00",
            "3-5-2024",
            "MAR 5, 2024",
            "March 5, 2024",
            "5 mar 2024",
        ),
        *("5 March 2024", "5-Mar-2024", "20240305"),
    ]
    invalid_dates = [
        "TBD",
        "2025-02-30",
        "3/5/24",
        "2024-003-05",
        "0000-01-01",
        "2024-03-05 24:00:00",
    ]
    expected = dict.fromkeys(valid_dates, "2024-03-05") | {
        text: text for text in invalid_dates
    }
    expected |= {
        "13/5/2024": "2024-05-13",
        "13-5-2024": "2024-05-13",
        " tbd ": "tbd",
        None: "",
    }
    input_df = make_sheet_df(
        spark, ["cell", "date"], *([text, text] for text in expected)
    )
    assert dict(collect_rows(normalize_dates(input_df, "date"))) == expected


def test_date_formats_are_configurable(spark):
    input_df = make_sheet_df(spark, ["date"], ["5.3.24"], ["3/5/2024"])
    assert collect_rows(normalize_dates(input_df, "date", ["d.M.yy"])) == [
        ("2024-03-05",),
        ("3/5/2024",),
    ]


def test_utc_date_ignores_session_time_zone(spark):
    boundary_rows = [
        [parse_utc("2026-03-15 00:00")],
        [parse_utc("1969-12-31 23:59:59.5")],
    ]
    timestamps_df = table(spark, "at timestamp", boundary_rows)
    dates = collect_rows(timestamps_df.select(utc_date("at")))
    assert dates == [(date(2026, 3, 15),), (date(1969, 12, 31),)]


def test_rejects_two_digit_year(spark):
    with pytest.raises(ConfigurationError, match="four digits"):
        filter_year(table(spark, "month_start date", []), 26)


def test_day_columns_require_valid_dates():
    names = [
        "day_01_05_2026",
        "day_1_5_2026",
        "day_02_30_2026",
        "day_2026_06_15",
        "day_1_1_0000",
    ]
    assert find_day_columns(names) == dict.fromkeys(names[:2], date(2026, 1, 5))


def test_month_columns_ignore_case_spaces_and_hyphens():
    may = date(2024, 5, 1)
    names = [
        month_column_name(may, "active_days"),
        "MAY - 2024 Active Days",
        "may_2024",
        "notes",
    ]
    assert find_month_columns(names) == [
        (name, may, "active_days") for name in names[:2]
    ]
