"""Helpers for running DuckDB SQL on Parquet tables and comparing results regardless of row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Return a query's column names and rows, registering each `<name>.parquet` in `data_dir` as view `<name>`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame to the driver as plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def is_close(actual, expected) -> bool:
    """Check equality within floating-point tolerance, recursing into lists and tuples."""
    if isinstance(expected, (list, tuple)) and isinstance(actual, (list, tuple)):
        return len(actual) == len(expected) and all(map(is_close, actual, expected))
    if isinstance(expected, float) and isinstance(actual, (int, float)):
        return (
            math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-9)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [
        value for value in row if isinstance(value, float) and not math.isnan(value)
    ]


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that both inputs contain the same rows, in any order and within floating-point tolerance."""
    collected = (
        collect_tuples(data) if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    actual, expected = (sorted(map(tuple, rows), key=_sort_key) for rows in collected)
    mismatches = [pair for pair in zip(actual, expected) if not is_close(*pair)]
    assert (len(actual), mismatches[:2]) == (len(expected), [])


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame's columns and rows match the result of a DuckDB query."""
    expected_columns, expected_rows = run_sql(sql, data_dir)
    assert df.columns == expected_columns
    assert_same_rows(df, expected_rows)
