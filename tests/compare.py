"""Compare a DataFrame with the result of a DuckDB query, ignoring row order."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each table in the dataset."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_matches(actual_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame is non-empty and matches the query's schema and rows."""
    expected = connect(data_dir).sql(query).to_arrow_table()
    assert expected.num_rows
    assert_same_table(actual_df.toArrow(), expected)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same schema and rows, within floating-point tolerance."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for got, wanted in zip(_to_sorted_rows(actual), _to_sorted_rows(expected)):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def _get_column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(column.name, column.type.id) for column in table.schema]


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*[map(_normalize_value, column.to_pylist()) for column in table.columns])
    return sorted(rows, key=_sort_key)


def _sort_key(row: tuple) -> list[str]:
    """Sort by non-float values first, so rounding errors cannot reorder rows with distinct keys."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values + [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
