"""Lenient parsers for values that the report's strict parsers reject. Used only for data repair."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourloom.functions.dates import DATE_FORMATS, parse_date
from hourloom.functions.text import strip
from hourloom.schema import HOURS_PER_DAY

# Unicode characters that input methods and autocorrect substitute for ASCII ones.
_UNICODE_LOOKALIKES = "０１２３４５６７８９．，：／－–—−"
_ASCII_REPLACEMENTS = "0123456789.,:/----"

_MINUTES_PER_UNIT = {
    "m|mins?|minutes?": 1,
    "h|hrs?|hours?": 60,
    "d|days?": 60 * HOURS_PER_DAY,
}
_LOOSE_DATE_FORMATS = ("yyyy.M.d", "M.d.yyyy", "d.M.yyyy", "MMM d yyyy", "MMMM d yyyy")
_SHORT_YEAR_FORMATS = ("M/d/yy", "d/M/yy", "d-MMM-yy")
_LOOSE_MONTH_FORMATS = (
    "yyyy-M",
    "yyyy/M",
    "yyyy.M",
    "yyyyMM",
    "M/yyyy",
    "M-yyyy",
    "MMM yyyy",
    "MMMM yyyy",
    "MMMM - yyyy",
)

# Two-digit years resolve to the 100-year range ending in this year.
_TWO_DIGIT_YEAR_CUTOFF = 2068

# Spreadsheets show unformatted dates as serial numbers: days since this epoch.
_SPREADSHEET_EPOCH = "1899-12-30"


def normalize_text(cell: Column) -> Column:
    """Trim and lowercase text, and convert lookalike digits and punctuation to ASCII."""
    return F.lower(F.translate(strip(cell), _UNICODE_LOOKALIKES, _ASCII_REPLACEMENTS))


def parse_loose_amount(text: Column, minutes_per_unit: Column) -> Column:
    """Parse `normalize_text` output like '1,200', '7,5', '1:30', '30 min', 'half day' or '-'.

    Durations are converted to the column's unit, which is `minutes_per_unit` minutes long.
    """

    def extract_number(pattern: str) -> Column:
        return F.replace(
            F.regexp_extract(text, pattern, 1), F.lit(","), F.lit(".")
        ).try_cast("double")

    has_thousands_separator = text.rlike(r"\A[+-]?[1-9]\d{0,2}([,_ ]\d{3})+(\.\d+)?\z")
    minutes = F.coalesce(
        extract_number(r"\A(\d+):[0-5]\d\z") * 60 + extract_number(r":(\d\d)\z"),
        *(
            extract_number(rf"\A(\d+(?:[.,]\d+)?) ?(?:{unit_pattern})\z") * unit_minutes
            for unit_pattern, unit_minutes in _MINUTES_PER_UNIT.items()
        ),
        F.when(text.rlike(r"\Ahalf( a)?[ -]day\z"), 30.0 * HOURS_PER_DAY),
        F.when(text == "-", 0.0),
    )
    return F.coalesce(
        F.when(
            has_thousands_separator,
            F.regexp_replace(text, "[,_ ]", "").try_cast("double"),
        ),
        extract_number(r"\A([+-]?\d+(?:[.,]\d+)?)\z"),
        minutes / minutes_per_unit,
    )


def parse_loose_month(text: Column) -> Column:
    """Parse a month from normalized text like '2026/03', '202603', 'mar 2026' or '2026-03-15'."""
    without_extra_zeros = F.regexp_replace(text, r"\A(\d{4})-0+(\d\d)\z", "$1-$2")
    month = parse_date(without_extra_zeros, _LOOSE_MONTH_FORMATS)
    return F.coalesce(
        month,
        _parse_short_year_date(text, ["yy-MM"]),
        F.trunc(parse_date(text), "month"),
    )


def parse_loose_date(text: Column) -> Column:
    """Parse normalized text like '3.5.2024', '3/5/24', 'march 5th, 2024' or serial date '45356'."""
    without_ordinals = F.regexp_replace(text, r"(?<=\d)(st|nd|rd|th)\b", "")
    serial_date = F.when(text.rlike(r"\A[2-5]\d{4}\z"), text.try_cast("int"))
    return F.coalesce(
        parse_date(without_ordinals, (*DATE_FORMATS, *_LOOSE_DATE_FORMATS)),
        _parse_short_year_date(text, _SHORT_YEAR_FORMATS),
        F.date_add(F.lit(_SPREADSHEET_EPOCH), serial_date),
    )


def _parse_short_year_date(text: Column, formats: Sequence[str]) -> Column:
    parsed = parse_date(text, formats)
    return F.add_months(
        parsed, F.when(F.year(parsed) > _TWO_DIGIT_YEAR_CUTOFF, -1200).otherwise(0)
    )
