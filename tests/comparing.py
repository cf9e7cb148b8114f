"""Helpers for comparing results as multisets of rows, with a tolerance for floating-point sums."""

import math
import os
from collections.abc import Iterable
from datetime import UTC, datetime

import duckdb
from pyspark.sql import DataFrame

from viewtally.queries.statements import load_statement
from viewtally.sources.inputs import INPUT_SCHEMAS


def normalize_value(value):
    """Recursively convert structs, lists and maps to tuples, and timestamps to naive UTC."""
    if isinstance(value, dict):
        return tuple(normalize_value(item) for item in value.values())
    if isinstance(value, list | tuple):
        return tuple(normalize_value(item) for item in value)
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def collect_sorted_rows(result: DataFrame | Iterable) -> list[tuple]:
    """Collect normalized rows in a deterministic order that tolerates floating-point noise."""
    if isinstance(result, DataFrame):
        result = zip(*(column.to_pylist() for column in result.toArrow().columns))

    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return (
            exact_values,
            [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)],
            repr(row),
        )

    return sorted((normalize_value(row) for row in result), key=sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both results contain the same rows, including duplicates, in any order."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the input tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for table in INPUT_SCHEMAS:
            path = f"{data_dir}/{table}.parquet"
            if os.path.exists(path):
                file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM '{file_pattern}'"
                )
        relation = connection.sql(sql)
        return list(relation.columns), relation.fetchall()


def assert_matches_sql(
    actual_df: DataFrame, statement_name: str, data_dir: str
) -> None:
    """Assert that a DataFrame's columns and rows match the result of the named SQL statement."""
    columns, rows = run_sql(load_statement(statement_name), data_dir)
    assert actual_df.columns == columns, f"got {actual_df.columns}, expected {columns}"
    assert_same_rows(actual_df, rows)


def _values_match(one, other) -> bool:
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_values_match, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return type(one) is type(other) and one == other
