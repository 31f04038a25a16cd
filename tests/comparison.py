"""Compare Spark results with expected rows or DuckDB query results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from pitboard.sources.schemas import TABLES

DUCKDB_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def run_sql(sql: str, archive_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on an archive and return its (column, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(archive_dir, f"{name}.parquet")
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{source}'")
        schema_rows = connection.sql(f"DESCRIBE {sql}").fetchall()
        dtypes = [(c[0], DUCKDB_TYPES.get(c[1], c[1].lower())) for c in schema_rows]
        return dtypes, connection.sql(sql).fetchall()


def assert_matches_sql(actual: DataFrame, sql: str, archive_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the query result."""
    expected_dtypes, expected_rows = run_sql(sql, archive_dir)
    assert actual.dtypes == expected_dtypes
    assert_rows(actual, expected_rows)


def assert_rows(
    actual: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, comparing floats within a relative tolerance."""
    actual_rows = sorted(map(tuple, actual.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        rows_match = all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-14)
    return a == b


def _sort_key(row: tuple) -> tuple[str, list[float]]:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [value for value in row if isinstance(value, float)]
