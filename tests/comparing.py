"""Compare query results with what DuckDB computes from the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from neuraltable.schema import TABLES


def run_sql(folder: str, statement: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLES:
            path = Path(folder) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            conn.sql(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return conn.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: pa.Table, tolerance=1e-10
) -> None:
    """Assert that column names, types and rows match in any order, with a tolerance for doubles."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    types = _spark_types(expected)
    assert _spark_types(actual) == types
    sort_cols = sorted(types, key=lambda name: "double" in types[name])
    actual_rows, expected_rows = (
        _sorted_rows(table, sort_cols) for table in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        for name, left, right in zip(sort_cols, actual_row, expected_row):
            assert _is_close(
                left, right, tolerance
            ), f"{name}: {left!r} != {right!r} in {expected_row[:4]}"


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _spark_types(table: pa.Table) -> dict[str, str]:
    return {
        field.name: from_arrow_type(
            field.type, prefer_timestamp_ntz=True
        ).simpleString()
        for field in table.schema
    }


def _sorted_rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    def sort_key(row: tuple) -> list[str]:
        return [
            f"{value:.6e}" if isinstance(value, float) else repr(value) for value in row
        ]

    return sorted(zip(*(table[name].to_pylist() for name in columns)), key=sort_key)


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _is_close(*pair, tolerance) for pair in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance / 100
        )
    return left == right
