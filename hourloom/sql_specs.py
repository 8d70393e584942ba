"""Reference implementations of the queries in plain DuckDB SQL.

Each package has a `sql/<query>.sql` next to its code. The statements are written for clarity,
not for scale, and tests compare every query with its reference SQL. They read the input tables by
name, and may use the shared CTEs in `hourloom/sql` and the `@` macros below.
"""

import re
from pathlib import Path

from hourloom.schema import (
    HOUR_MEASURES,
    IDENTITY,
    METRICS,
    MINUTE_METRICS,
    OTHER_TIME_METRICS,
    REPORT_COLUMNS,
)

_ROOT = Path(__file__).parent
_WHITESPACE_PATTERN = r"[\x09-\x0d\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_NUMBER_PATTERN = (
    r"(?i)[\x09-\x0d ]*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)[\x09-\x0d ]*"
)

# Regex and strptime format for each supported joining date format, in order of preference.
_DATE_FORMATS = (
    (r"\d{4}-\d\d?-\d\d?", "%Y-%m-%d"),
    (r"\d{4}-\d\d?-\d\d? \d\d?:\d\d:\d\d", "%Y-%m-%d %H:%M:%S"),
    (r"\d{4}-\d\d?-\d\d?T\d\d?:\d\d:\d\d", "%Y-%m-%dT%H:%M:%S"),
    (r"\d{4}/\d\d?/\d\d?", "%Y/%m/%d"),
    (r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y"),
    (r"\d\d?/\d\d?/\d{4}", "%d/%m/%Y"),
    (r"\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d", "%m/%d/%Y %H:%M:%S"),
    (r"\d\d?-\d\d?-\d{4}", "%m-%d-%Y"),
    (r"\d\d?-\d\d?-\d{4}", "%d-%m-%Y"),
    (r"[A-Za-z]{3} \d\d?, \d{4}", "%b %d, %Y"),
    (r"[A-Za-z]+ \d\d?, \d{4}", "%B %d, %Y"),
    (r"\d\d? [A-Za-z]{3} \d{4}", "%d %b %Y"),
    (r"\d\d? [A-Za-z]+ \d{4}", "%d %B %Y"),
    (r"\d\d?-[A-Za-z]{3}-\d{4}", "%d-%b-%Y"),
    (r"\d{8}", "%Y%m%d"),
)
_DATE_PARSE_EXPRS = ", ".join(
    f"CASE WHEN regexp_full_match(<x>, '{pattern}') AND year(try_strptime(<x>, '{fmt}')) > 0"
    f" THEN try_strptime(<x>, '{fmt}')::DATE END"
    for pattern, fmt in _DATE_FORMATS
)

# `@name` or `@name(argument)` expands to this text, with the argument substituted for `<x>`.
_MACROS = {
    "identity": ", ".join(IDENTITY),
    "identity_columns": f"COLUMNS({list(IDENTITY)})",
    "hour_measures": f"COLUMNS({list(HOUR_MEASURES)})",
    "other_minutes": " + ".join(OTHER_TIME_METRICS),
    "metrics": f"COLUMNS({list(METRICS)})",
    "minutes": f"COLUMNS({list(MINUTE_METRICS)})",
    "report_columns": str(list(REPORT_COLUMNS)),
    "report_cells": ", ".join(
        f"coalesce(cells[list_position(names, '{name}')], '') AS {name}"
        for name in REPORT_COLUMNS
    ),
    "folded": "regexp_replace(lower(nfc_normalize(<x>)), ' +', ' ', 'g')",
    "date": f"coalesce({_DATE_PARSE_EXPRS})",
    "trimmed": f"regexp_replace(coalesce(<x>, ''), '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')",
    "number": f"CASE WHEN regexp_full_match(<x>, '{_NUMBER_PATTERN}') THEN try_cast(<x> AS DOUBLE) END",
    "present": "(lower(<x>) NOT IN ('', 'unavailable'))",
    "month": (
        r"CASE WHEN regexp_full_match(<x>, '\d{4}-\d\d?') AND <x> NOT LIKE '0000%'"
        " THEN try_cast(<x> || '-1' AS DATE) END"
    ),
    "label": "strftime(<x>, '%B - %Y')",
    "column_prefix": "lower(strftime(<x>, '%B_%Y'))",
}


def render_sql(sql: str) -> str:
    """Return runnable SQL by prepending the shared CTEs that `sql` uses and expanding macros."""
    shared_ctes = {
        path.stem: path.read_text() for path in sorted(_ROOT.glob("sql/*.sql"))
    }
    required_ctes: list[str] = []

    def add_dependencies(query: str) -> None:
        for name in re.findall(r"\w+", query):
            if name in shared_ctes and name not in required_ctes:
                add_dependencies(shared_ctes[name])
                required_ctes.append(name)

    add_dependencies(sql)
    # A dynamic PIVOT can only reference CTEs defined in an enclosing WITH.
    pivot_ctes = [name for name in required_ctes if name.startswith("wide_")]
    for names in (
        pivot_ctes,
        [name for name in required_ctes if name not in pivot_ctes],
    ):
        if names:
            ctes = ", ".join(
                f"{name} AS MATERIALIZED (\n{shared_ctes[name]})" for name in names
            )
            sql = f"WITH {ctes}\nSELECT * FROM (\n{sql})"
    return re.sub(r"@(\w+)(?:\(([^()]*)\))?", _expand_macro, sql)


def load_all_specs() -> dict[str, str]:
    """Return all reference SQL statements, rendered and keyed by query name."""
    paths = sorted(_ROOT.glob("*/sql/*.sql"))
    return {path.stem: render_sql(path.read_text()) for path in paths}


def _expand_macro(use: re.Match[str]) -> str:
    name, argument = use.groups("")
    if argument.startswith("@"):
        argument = _MACROS[argument[1:]]
    return _MACROS[name].replace("<x>", argument)
