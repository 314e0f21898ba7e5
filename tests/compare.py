"""Helpers for comparing results as multisets of rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

# Columns whose last digits depend on the order of floating-point operations. All others must match exactly.
APPROX_COLUMNS = {"mean_altitude", "mean_humidity", "distance_m"}


def plain(value):
    """Normalize a value for comparison, converting collections to nested tuples and making NaNs compare equal."""
    if isinstance(value, dict):
        return tuple(map(plain, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(plain, value))
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else value + 0.0
    return bytes(value) if isinstance(value, bytearray) else value


def collect_sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    """Return normalized rows in a deterministic order."""
    return sorted(
        map(plain, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per table in the data directory."""
    connection = duckdb.connect()
    # Parquet min/max statistics exclude NaN, so they must not be used to evaluate range predicates.
    connection.execute(
        "SET disabled_optimizers = 'statistics_propagation,filter_pushdown'"
    )
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(actual: DataFrame, expected: duckdb.DuckDBPyRelation) -> None:
    assert actual.columns == expected.columns
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected.fetchall())
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        for name, actual_value, expected_value in (
            zip(actual.columns, actual_row, expected_row)
            if actual_row != expected_row
            else ()
        ):
            is_close = (
                name in APPROX_COLUMNS
                and None not in (actual_value, expected_value)
                and math.isclose(actual_value, expected_value, abs_tol=1e-6)
            )
            assert (
                actual_value == expected_value or is_close
            ), f"{name} differs: {actual_row} is not {expected_row}"
