"""Compare query results as multisets of rows, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table | list) -> list[tuple]:
    """Return the rows as tuples, sorted by a key that tolerates floating-point rounding errors."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))

    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(map(tuple, result), key=sort_key)


def same_value(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right and type(left) is type(right)


def assert_same_rows(
    actual: DataFrame | pa.Table | list, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that the rows match in any order. If both sides have a schema, also compare column names and types."""
    actual, expected = (
        side.toArrow() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        actual_items, expected_items = (
            [(col.name, col.type) for col in side.schema] for side in (actual, expected)
        )
        assert (
            actual_items == expected_items
        ), f"columns {actual_items} instead of {expected_items}"
    actual_items = to_sorted_rows(actual)
    expected_items = to_sorted_rows(expected)
    for left, right in zip(actual_items, expected_items):
        assert len(left) == len(right) and all(
            map(same_value, left, right)
        ), f"{left} instead of {right}"
    assert len(actual_items) == len(
        expected_items
    ), f"{len(actual_items)} rows instead of {len(expected_items)}"
