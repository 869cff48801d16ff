"""Helpers for comparing a DataFrame with the result of a DuckDB query."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from meterhouse.sources.tables import TABLE_SCHEMAS
from tests.builders import sort_rows


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def assert_same_rows(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that rows match: doubles within a tolerance, decimals and all other types exactly."""
    cursor = connection.execute(sql)
    assert df.columns == [column[0] for column in cursor.description]
    column_order = sorted(
        range(len(df.columns)), key=lambda i: df.dtypes[i][1] == "double"
    )
    actual, expected = (
        sort_rows(tuple(row[index] for index in column_order) for row in result)
        for result in (df.collect(), cursor.fetchall())
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
