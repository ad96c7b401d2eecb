"""Assertions for comparing Spark results with DuckDB results and with each other."""

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from tests.odd_tables import SCHEMAS

_SPARK_TYPES = {
    "BOOLEAN": "boolean",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}

# A sum exactly halfway between two 4-decimal values can round either way, based on summation order.
_ROUNDING_TOLERANCE = 1.01e-4


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result matches the SQL query's columns, types and rows, in any row order."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [_SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types]
        assert result.dtypes == list(zip(expected.columns, types, strict=True))
        assert_rows_equal(result, expected.fetchall())


def assert_rows_equal(
    result: DataFrame, expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring order and allowing for floating-point error."""
    if isinstance(expected, DataFrame):
        expected = expected.select(*result.columns).collect()
    actual_rows = sorted(result.collect(), key=_row_sort_key)
    expected_rows = sorted(expected, key=_row_sort_key)
    assert len(actual_rows) == len(expected_rows), (
        actual_rows[:20],
        expected_rows[:20],
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)


def _row_sort_key(row: Sequence) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [round(value, 2) for value in row if isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if not (isinstance(actual, float) and isinstance(expected, float)):
        return actual == expected
    both_rounded = actual == round(actual, 4) and expected == round(expected, 4)
    return math.isclose(
        actual,
        expected,
        rel_tol=1e-9,
        abs_tol=_ROUNDING_TOLERANCE if both_rounded else 1e-9,
    )
