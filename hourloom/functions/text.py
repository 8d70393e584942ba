"""Expressions for string columns."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourloom.schema import ABSENT_MARKS

# Spark's built-in trim removes only U+0020. Pasted cells also contain tabs, line breaks, no-break
# spaces and other Unicode whitespace, whose highest code point is U+3000.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

Cell = Column | str


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats its dots, spaces and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def text_array_sql(names: Iterable[str]) -> str:
    """Build SQL that combines the named columns into a string array."""
    elements = ", ".join(f"string({quoted(name)})" for name in names)
    return f"CAST(array({elements}) AS ARRAY<STRING>)"


def as_column(cell: Cell) -> Column:
    """Convert a literal column name to a Column, or return a Column unchanged."""
    return F.col(quoted(cell)) if isinstance(cell, str) else cell


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace, preserving nulls."""
    return F.btrim(text, F.lit(WHITESPACE))


def trimmed(name: str) -> Column:
    """Cast a column to string and trim whitespace, replacing null with ''."""
    text = f"string({quoted(name)})"
    # Most values start and end in visible ASCII, and checking that is much cheaper than trimming.
    is_trimmed = (
        f"{text} BETWEEN '!' AND '~'"
        f" AND substring(binary({text}), -1) BETWEEN binary('!') AND binary('~')"
    )
    return F.expr(
        f"coalesce(if({is_trimmed}, {text}, btrim({text}, '{WHITESPACE}')), '')"
    )


def is_blank(name: str) -> Column:
    """Check whether a column is null, empty or only whitespace."""
    return trimmed(name) == ""


def is_present(cell: Cell, absent_marks: Sequence[str] = ABSENT_MARKS) -> Column:
    """Check that an attendance mark is neither blank nor in `absent_marks` (case-insensitive)."""
    mark = as_column(cell)
    # A short mark that starts in visible ASCII, such as 'P', needs no trimming or case folding.
    fast_path = (
        F.octet_length(mark) < min(map(len, absent_marks), default=0)
    ) & mark.between("!", "~")
    normalized = F.lower(strip(mark))
    present = (mark != "") & (
        fast_path | ~normalized.isin("", *(m.lower() for m in absent_marks))
    )
    return F.coalesce(present, F.lit(False))


def count_present(marks: Column, absent_marks: Sequence[str] = ABSENT_MARKS) -> Column:
    """Count the days present in an array of attendance marks."""
    return F.size(F.filter(marks, lambda mark: is_present(mark, absent_marks))).cast(
        "long"
    )
