"""Helpers for comparing results regardless of row order."""

import json
import math
import os
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from stormledger.sources.tables import SCHEMAS, table_path

# Columns computed with floating-point sums or trigonometry, whose last digits vary between engines.
_APPROX_COLUMNS = {
    "total_rain",
    "mean_risk",
    "bias",
    "mean_abs_error",
    "rms_error",
    "distance_km",
}


def ordered(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as a sorted list of tuples, nulls first."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            if os.path.exists(table_path(data_dir, table)):
                conn.read_parquet(table_path(data_dir, table)).create_view(table)
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result matches the query's columns and rows, allowing for float rounding and JSON formatting."""
    columns, expected = run_sql(sql, data_dir)
    actual = ordered(result)
    assert result.columns == columns
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, ordered(expected)):
        if actual_row != expected_row:
            assert all(
                map(_values_match, columns, actual_row, expected_row)
            ), f"{actual_row} != {expected_row}"


def _values_match(column: str, actual, expected) -> bool:
    if actual == expected or actual is None or expected is None:
        return actual == expected
    if column == "daily":
        return json.loads(actual) == json.loads(expected)
    return column in _APPROX_COLUMNS and math.isclose(
        actual, expected, rel_tol=1e-11, abs_tol=1e-11
    )
