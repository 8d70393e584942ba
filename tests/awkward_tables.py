"""Generate a small synthetic dataset with many ties, boundary values and malformed cells.

Values are sampled from short lists to force edge cases: equal timestamps, equal totals, duplicate
keys, gaps of exactly 30 minutes, and submissions at the exact time of a run.
"""

import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hourloom.schema import (
    BREAKDOWN_IDS,
    CHANGE_SCHEMA,
    MARK_SCHEMA,
    METRICS,
    REPORT_COLUMNS,
    REPORT_SCHEMA,
)
from tests.builders import make_arrow_table, parse_utc, make_string_table

MEMBERS = ["M0"] * 8 + [f"M{n}" for n in range(1, 13)]
MEMBERS += [" M1\t", "m1", "M-2", "??", "", "\xa0", None]
NAMES = ["Ada Lo", "ada  lo", "Ada Lu", "Zo\xeb Ka", "Zoe\u0308 Ka"]
NAMES += ["Bo\U0001f600", "Bo", " ", None]
ROLES = ["QA", "QA", "Lead", " QA\u3000", "qa", "", None]
MONTHS = [
    "2026-01",
    "2026-1",
    "2026-02",
    " 2026-02\n",
    "2026-05",
    "2026-11",
    "2026-12",
] * 3 + [
    *(
        "2025-12",
        "1926-03",
        "2026-13",
        "2026-001",
        "0000-01",
        "2026-01-15",
        "٢٠٢٦-01",
        " ",
        None,
    )
]
NUMBERS = [
    *["", None, "0", "0.0", "8", "7.50", "7.5", "30", "-7.5", "-0", "1e2", " .5 ", "6."]
    * 2,
    *(
        "1,200",
        "1d",
        "2f",
        "NaN",
        "0x1p3",
        "4.5.0",
        ".",
        "３０",
        "\xa05",
        "5\x1c",
        "\xa0",
        "1_000",
    ),
]
MARKS = ["P", "Leave", "0", " p ", "✓"]
MARKS += ["", "", "", "", None, "\xa0", " UNAVAILABLE\t", "unavailable"]
JOINING_DATE_SAMPLES = [
    *(
        "2026-01-05",
        "1/2/2026",
        "13/1/2026",
        "2-2-2026",
        " jan 7, 2025 ",
        "3-MAY-2026",
        "20251231",
    ),
    *(
        "2025-02-30",
        "0000-01-01",
        "2026-1-5 9:30:00",
        "1/2/2026 10:05:00",
        "TBD",
        "",
        None,
    ),
]

# The attendance grid skips March and the first days of February.
GRID_DATES = [
    *(date(2025, 12, 20) + timedelta(n) for n in range(43)),
    *(date(2026, 2, 20) + timedelta(n) for n in range(9)),
    *(date(2026, 4, 1) + timedelta(n) for n in range(0, 40, 3)),
]
WORK_DATES = [*GRID_DATES[9:17], date(2026, 2, 1), date(2026, 4, 1), None]
BASE_TIMESTAMPS = [
    parse_utc("2026-01-31 22:30:00"),
    parse_utc("2026-02-02 22:30:00"),
    parse_utc("2026-03-14 23:00:00"),
]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    exports, sheet_rows = _generate_exports(rng)
    tables = {
        "report_raw": make_arrow_table(
            _with_duplicates([_generate_record(rng) for _ in range(900)]), REPORT_SCHEMA
        ),
        "report_changes": make_arrow_table(
            _with_duplicates(_generate_changes(rng)), CHANGE_SCHEMA
        ),
        "attendance_marks": make_arrow_table(
            _with_duplicates(_generate_marks(rng)), MARK_SCHEMA
        ),
        "attendance_raw": _generate_roster(rng),
        "legacy_breakdown": _generate_legacy_breakdown(rng),
        "sheet_exports": pa.Table.from_pylist(exports),
        "sheet_rows": pa.Table.from_pylist(sheet_rows),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")


def _with_duplicates(rows: list) -> list:
    return rows + rows[::7] + rows[:1] * 20


def _random_timestamp(rng: random.Random):
    offset = timedelta(
        minutes=30 * rng.randrange(8), microseconds=rng.choice([0, 0, 0, 1])
    )
    return rng.choice(BASE_TIMESTAMPS) + offset


def _generate_record(rng: random.Random) -> dict:
    member = rng.choice(MEMBERS + [f"X{n}" for n in range(4)])
    return {
        "entry_id": rng.choice(
            [None, rng.randrange(300), rng.randrange(-3, 3) * 10**15]
        ),
        "report_month": rng.choice(MONTHS),
        "member_id": member,
        "full_name": (
            rng.choice(NAMES) if rng.random() < 0.03 else f"Name {member}{member}"
        ),
        "resource_type": rng.choice(ROLES),
        "resource_allocation": rng.choice(["Full", "Full", "Half ", None]),
        **{metric: rng.choice(NUMBERS) for metric in METRICS if rng.random() < 0.7},
        "work_date": rng.choice(WORK_DATES),
        "project_code": rng.choice(
            ["A", " A ", "B", "", None, f"P{rng.randrange(200)}"]
        ),
        "remarks": rng.choice(
            [None, "", ' a, "b"\n\\c\\', "#x\r\ny\r", '""', "\ufeff", "\\N"]
        ),
        "submitted_at": _random_timestamp(rng) if rng.random() < 0.6 else None,
    }


def _generate_changes(rng: random.Random) -> list[dict]:
    return [
        _generate_record(rng)
        | {
            "change_id": change_id,
            "entry_id": rng.choice([rng.randrange(280, 330), -(10**15)]),
            "op": rng.choice(["upsert", "upsert", "delete", "DELETE"]),
            "changed_at": _random_timestamp(rng),
        }
        for change_id in rng.sample(range(1000), 160)
    ]


def _generate_marks(rng: random.Random) -> list[dict]:
    return [
        {
            "mark_id": mark_id,
            "member_id": rng.choice(MEMBERS + ["X1", "X9"]),
            "work_date": rng.choice(WORK_DATES + [date(2026, 9, 9)]),
            "mark": rng.choice(MARKS),
            "marked_at": _random_timestamp(rng),
        }
        for mark_id in rng.sample(range(1000), 400)
    ]


def _generate_roster(rng: random.Random) -> pa.Table:
    day_cols = [f"day_{day:%m_%d_%Y}" for day in GRID_DATES]
    day_cols += ["day_1_5_2026", "day_02_30_2026", "day_2026_01_06"]
    rng.shuffle(day_cols)
    rows = []
    for member in rng.choices(MEMBERS[6:] + [f"R{n}" for n in range(12)], k=45):
        lead = rng.choice(MEMBERS[7:] + ["Outsider"])
        name = rng.choice(NAMES) if rng.random() < 0.2 else f"Name {member}{member}"
        keys = [
            member,
            rng.choice(JOINING_DATE_SAMPLES),
            name,
            rng.choice(["b", "A ", "", None]),
            lead,
        ]
        fill_rate = rng.choice([0, 0.1, 1])
        rows.append(
            keys
            + [rng.choice(MARKS) if rng.random() < fill_rate else "" for _ in day_cols]
        )
    rows.append(["M3", None, None, None, None, *["P"] * len(day_cols)])
    header = ["member_id", "joining_date", "full_name", "team", "lead_id", *day_cols]
    return make_string_table(header, rows + rows[::7])


def _generate_legacy_breakdown(rng: random.Random) -> pa.Table:
    metric_cols = [
        f"{month}_2024_{metric}"
        for month in ("may", "january")
        for metric in METRICS[:-3]
    ]
    metric_cols += [
        "may_2024_bonus_hours",
        "December - 2023 Active Days",
        "smarch_2024_qa_minutes",
    ]
    metric_cols += ["may_2024_active_days", "MAY_2024_active_days_office_hours"]
    rows = []
    for _ in range(40):
        record = _generate_record(rng) | {
            "joining_date": rng.choice(JOINING_DATE_SAMPLES)
        }
        metric_values = [
            rng.choice(NUMBERS) if rng.random() < 0.5 else None for _ in metric_cols
        ]
        rows.append([*(record[name] for name in BREAKDOWN_IDS), "7", *metric_values])
    return make_string_table(
        [*BREAKDOWN_IDS, "notes", *metric_cols], _with_duplicates(rows)
    )


def _generate_exports(rng: random.Random) -> tuple[list[dict], list[dict]]:
    exports, rows = [], []
    for export_id in range(120):
        kind = rng.choice(["attendance", "report"] * 5 + ["Report"])
        exports.append(
            {
                "export_id": export_id,
                "workbook_id": rng.randrange(30),
                "kind": kind,
                "exported_at": rng.choice(BASE_TIMESTAMPS),
            }
        )
        sheet_rows = _generate_exported_sheet(rng, kind)[
            : rng.choice([0, 1, 2, *[12] * 9])
        ]
        first_row_no = rng.choice([-5, 1, 40])
        rows += [
            {"export_id": export_id, "row_no": first_row_no + 2 * n, "cells": cells}
            for n, cells in enumerate(sheet_rows)
        ]
    rng.shuffle(rows)
    return exports, rows


def _generate_exported_sheet(rng: random.Random, kind: str) -> list[list]:
    day_cols = [
        "12/31/2025",
        "01/05/2026",
        "1/5/2026",
        " 1/5/2026",
        "2/30/2026",
        "2/1/2026",
        "1/1/26",
    ]
    if kind == "attendance":
        header = [
            "member_id",
            "joining_date",
            *rng.sample(day_cols, rng.choice([0, 3, 5, 7, 7])),
        ]
    else:
        header = list(REPORT_COLUMNS)
    header += rng.choice(
        [[], [], [], [None, "", ""], ["x", "x"], ["member_id"], day_cols[:1] * 2]
    )
    if rng.random() < 0.1:
        header[1] = rng.choice([header[1].upper(), f"{header[1]} "])
    rng.shuffle(header)
    rows = [header]
    for _ in range(11):
        record = _generate_record(rng) | {
            "joining_date": rng.choice(JOINING_DATE_SAMPLES)
        }
        row = [
            record.get(name) if name not in day_cols else rng.choice(MARKS)
            for name in header
        ]
        rows.append((row + ["spill"])[: rng.choice([0, 3, *[99] * 10])])
    return rows
