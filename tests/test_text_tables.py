"""Tests for reading and writing text tables, using synthetic and deliberately malformed files."""

from datetime import date, timedelta

import pytest

from hourloom.errors import ConfigurationError, DataValidationError
from hourloom.operators.attendance import get_grid_days
from hourloom.session import overridden
from hourloom.sources.attendance_files import (
    ingest_attendance_grids,
    load_attendance_files,
)
from hourloom.sources.text_tables import FORMATS, overwrite_table, scan_text_table
from tests.builders import collect_sorted_rows, make_sheet_df
from tests.plan_metrics import collect_stage_metrics

CELLS = [" padded\t", 'say "hi", ok', "back\\slash\\", '\\"', "a\nb\r\nc\r", "\n", "#x"]
CELLS += ["08", "NaN", "メリ \U0001f600", "x" * 50_000, '""', "a", ""]


def deliver(directory, **files):
    for name, text in files.items():
        (directory / f"{name}.csv").write_bytes(text.encode())
    return str(directory)


@pytest.mark.parametrize("format", FORMATS)
def test_cells_round_trip_and_overwrite_replaces_data_and_schema(
    spark, tmp_path, format
):
    target = "sheet_under_test" if format == "table" else str(tmp_path / "sheet")
    rows = [[cell, cell] for cell in CELLS] + [["a", "b"], [None, None]]
    overwrite_table(
        make_sheet_df(spark, ["a", "b"], *rows).repartition(3), target, format
    )
    expected = sorted((a or "", b or "") for a, b in rows)
    assert collect_sorted_rows(scan_text_table(spark, target, format)) == expected

    overwrite_table(spark.range(1), target, format)
    result_df = scan_text_table(spark, target, format)
    assert (result_df.dtypes, collect_sorted_rows(result_df)) == (
        [("id", "string")],
        [("0",)],
    )


def test_overwrite_rejects_non_table_target(spark, tmp_path):
    directory = deliver(tmp_path, minutes="keep me")
    for target in (directory, f"{directory}/minutes.csv"):
        with pytest.raises(ConfigurationError, match="not a table"):
            overwrite_table(spark.range(1), target)
    assert (tmp_path / "minutes.csv").read_text() == "keep me"


def test_overwrite_replaces_partial_output_of_interrupted_write(spark, tmp_path):
    (tmp_path / "_temporary").mkdir()
    directory = deliver(tmp_path, **{"part-00000": "half a fi"})
    overwrite_table(spark.range(1), directory)
    assert collect_sorted_rows(scan_text_table(spark, directory)) == [("0",)]


@pytest.mark.parametrize(
    ("format", "files"), [("csv", {"a": ""}), ("csv", {}), ("parquet", {})]
)
def test_rejects_source_without_header(spark, tmp_path, format, files):
    with pytest.raises(DataValidationError, match="no header"):
        scan_text_table(spark, deliver(tmp_path, **files), format)


def test_warns_on_header_only_source(spark, tmp_path, caplog):
    df = scan_text_table(spark, deliver(tmp_path, a="x,y\n"), "csv")
    assert (df.columns, df.count()) == (["x", "y"], 0)
    assert "header but no rows" in caplog.text


def test_reads_csv_with_bom_crlf_and_ragged_rows(spark, tmp_path):
    df = scan_text_table(
        spark, deliver(tmp_path, a="\ufeffx,y\r\n1\r\n2,3,4\r\n"), "csv"
    )
    assert (df.columns, collect_sorted_rows(df)) == (
        ["x", "y"],
        [("1", ""), ("2", "3")],
    )


@pytest.mark.parametrize(
    "headers", [("x,y", "y,x"), ("x,y", "x,y,z"), ("x,y", "x,Y"), ("x,,y", "y,,x")]
)
def test_rejects_files_with_mismatched_headers(spark, tmp_path, headers):
    directory = deliver(
        tmp_path, a=f"{headers[0]}\n1,2\n3,4\n", b=f"{headers[1]}\n1,2\n"
    )
    with pytest.raises(DataValidationError, match="different headers"):
        scan_text_table(spark, directory, "csv")


def test_header_validation_reads_one_row_per_file(spark, tmp_path):
    files = {f"site{i}": "x,y\n" + "1,2\n" * 1000 for i in range(12)}
    directory = deliver(tmp_path, **files)
    stages = collect_stage_metrics(
        spark, lambda: scan_text_table(spark, directory, "csv")
    )
    # Inferring the column count adds one row, and the emptiness check adds at most one per file.
    assert sum(stage.inputRecords() for stage in stages) <= 2 * len(files) + 1


@pytest.mark.parametrize("stray", ["x,z", "x\n", ",\nx,y\n", "x,y,z\n" + "x,y\n" * 50])
def test_detects_single_mismatched_header_among_many_files(spark, tmp_path, stray):
    files = {f"site{i}": "x,y\n" + "1,2\n" * i for i in range(40)}
    directory = deliver(tmp_path, **files, stray=stray)
    with overridden(spark, {"spark.sql.files.maxPartitionNum": "1"}):
        with pytest.raises(DataValidationError, match="different headers.*stray.csv"):
            scan_text_table(spark, directory, "csv")
        assert spark.conf.get("spark.sql.files.maxPartitionNum") == "1"


def test_accepts_equivalent_headers_with_different_formatting(spark, tmp_path):
    files = {
        "empty": "",
        "blank": "\n\n",
        "bare": 'x,,"y\nz"',
        "late": '\n\nx,,"y\nz"\n1,2,3\n1,2,3\n',
        "quoted": '\ufeff"x","","y\nz"\n,,\nx,,"y\nz"\n',
    }
    df = scan_text_table(spark, deliver(tmp_path, **files), "csv")
    assert df.columns == ["x", "", "y\nz"]
    assert collect_sorted_rows(df) == [
        ("", "", ""),
        *[("1", "2", "3")] * 2,
        ("x", "", "y\nz"),
    ]


def test_merges_parquet_schemas_by_column_name(spark, tmp_path):
    for day in ("day_1_1_2026", "day_1_2_2026"):
        make_sheet_df(spark, [day], ["P"]).write.parquet(str(tmp_path), mode="append")
    assert collect_sorted_rows(scan_text_table(spark, str(tmp_path))) == [
        ("", "P"),
        ("P", ""),
    ]


def test_duplicate_day_header_is_rejected_instead_of_renamed(spark, tmp_path):
    directory = deliver(tmp_path, a="member_id,day_1_5_2026,day_1_5_2026\nM1,P,P\n")
    with pytest.raises(DataValidationError, match="repeats headers"):
        get_grid_days(scan_text_table(spark, directory, "csv"))


def test_each_attendance_file_is_parsed_with_its_own_header(spark, tmp_path):
    files = {
        "site 1 [jan]": (
            'member_id,joining_date,day_01_05_2026,day_1_5_2026\n"M1\n",,P,P\n ,,P,P\nM2\n'
        ),
        "february": "day_2_1_2026,day_02_30_2026,joining_date,member_id\n,P,,M1\nP,P,,M2\nP,,,M2\n",
    }
    january = date(2026, 1, 1)
    february = date(2026, 2, 1)
    assert collect_sorted_rows(
        load_attendance_files(spark, deliver(tmp_path, **files))
    ) == [
        ("M1", january, 1, 2, 16),
        ("M1", february, 1, 0, 0),
        ("M2", january, 1, 0, 0),
        ("M2", february, 2, 2, 16),
    ]


@pytest.mark.parametrize(
    ("bad", "complaint"),
    [
        ("member_id,day_1_5_2026\nM1,P\n", "missing_columns joining_date"),
        ("member_id,joining_date\nM1,\n", "no_day_columns"),
        ("member_id,joining_date,day_1_5_2026,day_1_5_2026\n", "repeated_header"),
        ("member_id,joining_date,day_1_5_2026,notes,notes\n", "repeated_header"),
        ("\n", "empty"),
    ],
)
def test_one_invalid_attendance_file_fails_entire_load(spark, tmp_path, bad, complaint):
    directory = deliver(
        tmp_path, good="member_id,joining_date,day_2_1_2026\nM1,,P\n", bad=bad
    )
    with pytest.raises(DataValidationError, match=f"bad.csv: {complaint}"):
        load_attendance_files(spark, directory)


@pytest.mark.parametrize("first_header", ["notes", '"two,\nlines"', ",,"])
def test_reads_all_day_columns_regardless_of_file_width(spark, tmp_path, first_header):
    days = [f"{date(2026, 1, 1) + timedelta(n):%m/%d/%Y}" for n in range(400)]
    padding = "," * (first_header == ",,") * 2
    wide = f"{first_header},member_id,joining_date,{','.join(days)}\n{padding},M1,{',P' * 450}\n"
    directory = deliver(
        tmp_path, wide=wide, narrow="member_id,joining_date,day_2_1_2026\nM1,,P\n"
    )
    assert (
        load_attendance_files(spark, directory).groupBy().sum("active_days").first()[0]
        == 401
    )


def test_invalid_grids_are_reported_without_blocking_valid_ones(
    spark, tmp_path, caplog
):
    (tmp_path / "in").mkdir()
    header = (
        "notes,member_id,1/5/2026, 01/05/2026,02/30/2026,2/1/2026,joining_date,notes\n"
    )
    grids = {
        "good": header + '"a\nb", M1,P,Leave,P,,3/4/2024\n' * 2 + ", ,P\n",
        "bare": header,
        "twice": "member_id,joining_date,1/5/2026,1/5/2026\nM2,,P,P\n",
    }
    targets = str(tmp_path / "activity"), str(tmp_path / "unsound")
    with caplog.at_level("INFO", "hourloom"):
        ingest_attendance_grids(spark, deliver(tmp_path / "in", **grids), *targets)
    activity_df, rejected_df = map(spark.read.parquet, targets)
    assert collect_sorted_rows(activity_df.drop("file")) == [
        *[("M1", "2024-03-04", date(2026, 1, 1), 2, 16)] * 2,
        *[("M1", "2024-03-04", date(2026, 2, 1), 0, 0)] * 2,
    ]
    [(file, reason, _)] = collect_sorted_rows(rejected_df)
    assert file.endswith("twice.csv") and reason == "repeated_header"
    for message in (
        "3 sheets with 4 rows and up to 8 columns",
        "bare.csv",
        "Built 4 rows",
    ):
        assert message in caplog.text
