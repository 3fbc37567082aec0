"""Assertions that compare DataFrames with expected rows or DuckDB query results."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPE_NAMES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
}


def connect(data_dir: str) -> "duckdb.DuckDBPyConnection":
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
    return connection


def query(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    return connect(data_dir).execute(sql).fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for got, wanted in zip(actual_rows, expected_rows):
        assert len(got) == len(wanted) and all(
            map(_matches, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows match the SQL result, and return the row count."""
    schema = [
        (name, dtype.lower()) for name, dtype, *_ in query(data_dir, f"DESCRIBE {sql}")
    ]
    assert result.dtypes == [
        (name, _SPARK_TYPE_NAMES.get(dtype, dtype)) for name, dtype in schema
    ]
    expected = query(data_dir, sql)
    assert_same_rows(result, expected)
    return len(expected)


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        values = (
            float(f"{value:.7g}") if isinstance(value, float) else value
            for value in row
        )
        return [(value is not None, value) for value in values]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _matches(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-13)
    return got == wanted
