"""Column expressions for parsing and combining numbers."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourloom.functions.text import Cell, as_column, quoted

# Accepted numeric formats. A plain cast would also accept '1d', '0x1p3' and 'NaN'.
NUMBER_PATTERN = (
    r"(?i)\A\s*+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf(?:inity)?)\s*+\z"
)


def number_sql(expr: str) -> str:
    """Build SQL to parse a string as a number. Blanks and text like '1,200' or '1:30' yield null.

    This is applied to many columns, and using SQL text takes only one JVM call per column.
    """
    # Fast path: most numbers are short, unpadded and end in a digit. For these the cast accepts
    # nothing that the regex rejects, so the more expensive regex is skipped.
    fast_path_condition = (
        f"octet_length({expr}) < 5 AND {expr} > '!'"
        f" AND substring(binary({expr}), -1) BETWEEN binary('0') AND binary('9')"
    )
    return (
        f"CASE WHEN {expr} = '0' THEN 0D"
        f" WHEN {expr} != '' AND ({fast_path_condition} OR {expr} RLIKE r'{NUMBER_PATTERN}')"
        f" THEN try_cast({expr} AS DOUBLE) END"
    )


def parse_number(name: str) -> Column:
    """Parse a string column as a double, or return null if invalid."""
    return F.expr(number_sql(quoted(name)))


def number_or_zero(name: str) -> Column:
    """Parse a string column as a double for reporting, treating non-numeric values as 0."""
    # Equivalent to coalesce(number, 0). Repeating the expression makes subexpression elimination
    # evaluate it once, in its own method; 16 inlined parsers exceed the JVM's compilation limit.
    number_expr = number_sql(quoted(name))
    return F.expr(f"greatest({number_expr}, 0D) + least({number_expr}, 0D)")


def add_up(columns: Iterable[Cell]) -> Column:
    """Return the row-wise sum of `columns`."""
    return reduce(operator.add, map(as_column, columns))


def any_of(conditions: Iterable[Column]) -> Column:
    """Return the row-wise logical OR of `conditions`."""
    return reduce(operator.or_, conditions)


def clamp(cell: Cell, low: float, high: float) -> Column:
    """Clamp a number to the range from `low` to `high`, preserving nulls."""
    value = as_column(cell)
    return F.when(value < low, low).when(value > high, high).otherwise(value)
