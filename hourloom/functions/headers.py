"""Parse and format the column names that encode days and months in wide-format sheets."""

import re
from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

# Headers are in English regardless of the system locale.
MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

_DAY_COLUMN = re.compile(r"day_(\d\d?)_(\d\d?)_(\d{4})", re.ASCII)
_MONTH_COLUMN = re.compile(
    rf"({'|'.join(MONTH_NAMES)})_(?!0000)(\d{{4}})_(?s:(.+))", re.ASCII
)


class MonthColumn(NamedTuple):
    """A wide-format breakdown column holding one metric for one month."""

    name: str
    month: date
    metric: str


def parse_day_column(name: str) -> date | None:
    """Parse a column name like 'day_01_05_2026' (January 5), or return None if invalid."""
    match = _DAY_COLUMN.fullmatch(name)
    if not match:
        return None
    month, day, year = map(int, match.groups())
    try:
        return date(year, month, day)
    except ValueError:
        return None


def find_day_columns(names: Iterable[str]) -> dict[str, date]:
    """Map each day column in `names` to its date. Different names for one date are all kept."""
    return {name: day for name in names if (day := parse_day_column(name))}


def month_column_name(month: date, metric: str) -> str:
    """Build the breakdown header for a month and metric, such as 'january_2026_qa_minutes'."""
    return f"{MONTH_NAMES[month.month - 1]}_{month.year:04d}_{metric}"


def find_month_columns(names: Iterable[str]) -> list[MonthColumn]:
    """Return the month columns in `names`.

    Matching is case-insensitive and treats a run of spaces and hyphens as an underscore, so
    'January - 2026 Active Days' is equivalent to 'january_2026_active_days'.
    """
    month_columns = []
    for name in names:
        if match := _MONTH_COLUMN.fullmatch(re.sub("[ -]+", "_", name.lower())):
            month_name, year, metric = match.groups()
            month = date(int(year), MONTH_NAMES.index(month_name) + 1, 1)
            month_columns.append(MonthColumn(name, month, metric))
    return month_columns
