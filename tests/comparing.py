"""Helpers for order-insensitive comparison of result rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb


def _sort_key(value):
    if isinstance(value, list | tuple):
        non_float_keys = [
            _sort_key(item) for item in value if not isinstance(item, float)
        ]
        return (
            1,
            non_float_keys,
            [round(item, 6) for item in value if isinstance(item, float)],
        )
    return (0,) if value is None else (2, type(value).__name__, value)


def same(actual, expected, tolerance: float = 1e-9) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            same(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, dict) and isinstance(expected, dict):
        return same(list(actual.items()), list(expected.items()), tolerance)
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_same_rows(
    actual: Iterable, expected: Iterable, tolerance: float = 1e-9
) -> None:
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    mismatches = [pair for pair in zip(actual, expected) if not same(*pair, tolerance)]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first (actual, expected): {mismatches[0]}"
    assert len(actual) == len(expected)


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for table in Path(folder).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {table.stem} AS FROM read_parquet('{table}{'/*.parquet' * table.is_dir()}')"
        )
    return connection


def records(connection: duckdb.DuckDBPyConnection, statement: str) -> list[dict]:
    result = connection.sql(statement)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]
