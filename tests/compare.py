"""Helpers for comparing Spark results with each other and with DuckDB results."""

from __future__ import annotations

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ringledger import plain_sql, schemas

ALL_TABLES = (*schemas.STORED_TABLES, *schemas.SETTINGS_TABLES, *schemas.FEEDS.values())


def connect(folder) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each exported table."""
    connection = duckdb.connect()
    for table in ALL_TABLES:
        connection.read_parquet(f"{folder}/{table.name}.parquet").create_view(
            table.name
        )
    return connection


def run_plain_sql(folder, name: str) -> pa.Table:
    """Run one of the library's plain SQL statements in DuckDB and return the result."""
    with connect(folder) as connection:
        return connection.sql(plain_sql.build_statement(name)).to_arrow_table()


def to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def to_dicts(result: DataFrame | pa.Table) -> list[dict]:
    return to_arrow_table(result).to_pylist()


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    table = to_arrow_table(result)
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(zip(*values), key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 6))
    return (1, value)


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-11, abs_tol=1e-12)
    return one == other


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, order and types match, and that rows match in any order."""
    actual, expected = to_arrow_table(actual), to_arrow_table(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = rows(actual)
    expected_rows = rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)
