"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "quake_reports",
    "quake_csv_lines",
    "quake_catalog",
    "quake_bulletin",
    "places",
    "countries",
    "place_updates",
)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = f"{data_dir}/{table}.parquet"
            if os.path.exists(path):
                files = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(query).to_arrow_table()


def _sort_rows(table: pa.Table) -> list[tuple]:
    def sort_key(value):
        return value is None, (
            float(f"{value:.6e}") if isinstance(value, float) else value
        )

    column_order = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema[i].type),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [sort_key(row[i]) for i in column_order])


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return (
            math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return actual == expected


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the query result, ignoring row order and float rounding."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
