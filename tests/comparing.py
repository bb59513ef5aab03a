"""Order-insensitive comparison of results against expected rows or DuckDB queries."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from helpside.sources.inputs import INPUT_TABLES


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for table_name in INPUT_TABLES:
        path = Path(data_dir, f"{table_name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM '{file_pattern}'"
        )
    return connection


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, with operator details in execution order."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def rows_of(df: DataFrame) -> list[tuple]:
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return list(zip(*columns))


def _normalize_value(value):
    if isinstance(value, datetime):
        return round(value.timestamp() * 1_000_000)
    return tuple(value) if isinstance(value, list) else value


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple):
        non_float_values = [value for value in row if not isinstance(value, float)]
        return repr(non_float_values), [
            repr(round(v, 6) + 0.0) if isinstance(v, float) else "" for v in row
        ]

    return sorted((tuple(map(_normalize_value, row)) for row in rows), key=sort_key)


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return type(actual) is type(expected) and actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple],
    expected: DataFrame | Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual, expected = (
        _sort_rows(rows_of(data) if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            _values_match(*pair, tolerance) for pair in zip(actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"found {actual_row}, wanted {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``actual`` has the columns and rows ``sql`` returns in DuckDB on ``data_dir``."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        assert (
            actual.columns == expected.columns
        ), f"found {actual.columns}, wanted {expected.columns}"
        assert_rows_equal(actual, expected.fetchall())
