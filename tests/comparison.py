"""Comparing a query's result with the DuckDB statement of it."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """The column names and rows of a statement over the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_normalize_value(item) for item in value)
    return bytes(value) if isinstance(value, bytearray) else value


def _sort_rows(rows) -> list[tuple]:
    return sorted(
        map(_normalize_value, rows),
        key=lambda row: repr([v for v in row if not isinstance(v, float)]),
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9)
    return left == right and type(left) is type(right)


def assert_same_rows(actual, expected) -> None:
    """Compare two collections of rows, ignoring order but not repeats."""
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    if len(actual) == len(expected) and all(
        all(map(_values_match, *pair)) for pair in zip(actual, expected)
    ):
        return
    extra = list(set(actual) - set(expected))[:3]
    missing = list(set(expected) - set(actual))[:3]
    raise AssertionError(
        f"{len(actual)} rows for {len(expected)} expected\nextra: {extra}\nmissing: {missing}"
    )


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    columns, rows = run_sql(sql, data_dir)
    assert result.columns == columns
    assert_same_rows(result.collect(), rows)
