"""Helpers for comparing Spark results with DuckDB reference results."""

import math
import os
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from buzzloom.definitions import load_definition
from buzzloom.schemas import INPUT_TABLES


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the input tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = f"{data_dir}/{name}.parquet"
        if os.path.exists(path):
            connection.read_parquet(
                f"{path}/*.parquet" if os.path.isdir(path) else path
            ).create_view(name)
    return connection


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named reference SQL query against the tables in `data_dir`."""
    return connect(data_dir).sql(load_definition(name)).to_arrow_table()


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps converted to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(
        *([_to_utc(value) for value in column.to_pylist()] for column in table.columns)
    )
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both results have the same schema and rows, ignoring row order."""
    assert _schema_string(actual) == _schema_string(
        expected
    ), f"{_schema_string(actual)} is not {_schema_string(expected)}"
    actual_rows = sorted_rows(actual)
    expected_rows = sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _schema_string(result: DataFrame | pa.Table) -> str:
    return (
        result.schema
        if isinstance(result, DataFrame)
        else from_arrow_schema(result.schema)
    ).simpleString()


def _to_utc(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
