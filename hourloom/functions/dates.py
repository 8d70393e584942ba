"""Month, date and timestamp expressions, all independent of the session time zone."""

import re
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourloom.functions.text import Cell, as_column, strip

# Accepted joining date formats, tried in order: month-first takes precedence over day-first.
DATE_FORMATS = (
    "yyyy-M-d",
    "yyyy-M-d H:mm:ss",
    "yyyy-M-d'T'H:mm:ss",
    "yyyy/M/d",
    "M/d/yyyy",
    "d/M/yyyy",
    "M/d/yyyy H:mm:ss",
    "M-d-yyyy",
    "d-M-yyyy",
    "MMM d, yyyy",
    "MMMM d, yyyy",
    "d MMM yyyy",
    "d MMMM yyyy",
    "d-MMM-yyyy",
    "yyyyMMdd",
)
MONTH_LABEL_FORMAT = "MMMM - yyyy"

_MONTH_PATTERN = r"\A(?!0000)\d{4}-(?:0?[1-9]|1[0-2])\z"
_FIELD_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    "MMMM": "[A-Za-z]{3,9}",
    "MMM": "[A-Za-z]{3}",
    **dict.fromkeys(("yy", "MM", "dd", "HH", "mm", "ss"), r"\d\d"),
    **dict.fromkeys(("M", "d", "H"), r"\d\d?"),
}
_SECONDS_PER_DAY = 86_400


def parse_month(cell: Cell) -> Column:
    """Parse 'YYYY-MM' or 'YYYY-M' as the first day of the month, or null if invalid."""
    text = as_column(cell).cast("string")
    trimmed_match = F.regexp_extract(strip(text), _MONTH_PATTERN, 0)
    return (
        F.when(text.rlike(_MONTH_PATTERN), text)
        .otherwise(trimmed_match)
        .try_cast("date")
    )


def month_label(month: Cell) -> Column:
    """A month as it is published: 'January - 2026'."""
    return F.date_format(as_column(month), MONTH_LABEL_FORMAT)


def parse_month_label(cell: Cell) -> Column:
    """Parse the month prefix of a label or breakdown header, or return null if there is none.

    Accepts 'January - 2026', 'January - 2026 Active Days' and 'january_2026_qa_minutes'.
    """
    normalized = F.regexp_replace(strip(as_column(cell)), "[ -]+", "_")
    return parse_date_with_format(F.substring_index(normalized, "_", 2), "MMMM_yyyy")


def parse_date_with_format(text: Column, date_format: str) -> Column:
    """Parse `text` as a date using a Spark datetime pattern, or return null if invalid.

    Text is first validated with a regex derived from the pattern. This rejects values the parser
    would accept, such as month '001' or year 0000, and avoids a parser exception per mismatch.
    """
    regex = "".join(
        map(_token_to_regex, re.findall(r"'[^']*'|y+|M+|d+|H+|m+|s+|.", date_format))
    )
    return F.when(text.rlike(rf"\A{regex}\z"), F.try_to_date(text, date_format))


def _token_to_regex(token: str) -> str:
    if token[0].isalpha():
        return _FIELD_PATTERNS.get(token, ".*")
    return re.escape(token.strip("'"))


def parse_date(text: Cell, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse already trimmed text with the first matching format, or return null if none match."""
    text_col = as_column(text)
    return F.coalesce(
        *(parse_date_with_format(text_col, date_format) for date_format in formats)
    )


def calendar_months_between(start_date: Cell, end_date: Cell) -> Column:
    """Count the calendar months between two dates, ignoring the day of the month."""
    start = as_column(start_date)
    end = as_column(end_date)
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast(
        "long"
    )


def time_bucket(timestamp: Cell, seconds: int) -> Column:
    """Return a timestamp's bucket index, for buckets of `seconds` aligned to the Unix epoch."""
    return F.floor(F.unix_seconds(as_column(timestamp)) / seconds)


def utc_date(timestamp: Cell) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, _SECONDS_PER_DAY).cast("int"))


def date_array(dates: Iterable[date]) -> Column:
    """Build an array literal from `dates`."""
    literals = ", ".join(f"DATE '{day}'" for day in dates)
    return F.expr(f"CAST(array({literals}) AS ARRAY<DATE>)")
