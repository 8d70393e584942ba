"""Helpers for comparing Spark results with DuckDB results on the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return pa.table(conn.sql(sql))


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring order and float rounding error."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert _column_types(actual_table) == _column_types(expected)
    assert actual_table.num_rows == expected.num_rows
    columns = sorted(
        actual_table.column_names,
        key=lambda name: pa.types.is_floating(actual_table[name].type),
    )
    for left, right in zip(
        _sorted_rows(actual_table, columns), _sorted_rows(expected, columns)
    ):
        differences = {
            name: (a, b)
            for name, a, b in zip(columns, left, right)
            if not _values_match(a, b)
        }
        assert not differences, f"{differences} in {left[:8]}"


def _column_types(table: pa.Table) -> dict[str, str]:
    return {field.name: str(field.type).partition("[")[0] for field in table.schema}


def _sorted_rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    rows = zip(*(table[name].to_pylist() for name in columns))
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value: object) -> tuple:
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, round(value, 5))
    return (0, 0) if value is None else (1, value)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
