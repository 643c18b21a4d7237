"""Assertion helpers that compare a DataFrame with expected rows or a DuckDB query result."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from clickloom.sources import shop

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def open_duckdb(data_dir: str):
    """Open a DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for table in shop.TABLES:
        path = table.path(data_dir)
        file_pattern = f"{path}/*.parquet" if Path(path).is_dir() else path
        connection.execute(
            f"CREATE VIEW {table.name} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return open_duckdb(data_dir).sql(sql).fetchall()


def _order(row: Sequence) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def assert_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    tolerance: float = 1e-9,
):
    """Assert that the rows are equal, ignoring row order and comparing floats within `tolerance`."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_order,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row} ({len(actual_rows)} rows against {len(expected_rows)})"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str):
    """Assert that `actual` has the same column names, types and rows as the DuckDB query result."""
    result = open_duckdb(data_dir).sql(sql)
    duckdb_types = (str(dtype).lower() for dtype in result.types)
    assert actual.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype))
        for name, dtype in zip(result.columns, duckdb_types)
    ]
    assert_rows(actual, result.fetchall())
