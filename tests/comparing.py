"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import math
from datetime import datetime

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from ridelake.plans.equivalent_sql import expand_shared_sql
from ridelake.sources.dataset import TABLES


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the dataset's tables registered as views."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def query_duckdb(data_dir: str, query: str) -> pd.DataFrame:
    """Run a query in DuckDB after expanding any shared SQL fragments."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(expand_shared_sql(query)).df()


def column_values(result: DataFrame, column: str) -> list:
    """Return one column's values, ordered by ``sorted_rows``."""
    return [value for (value,) in sorted_rows(result.select(column))]


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, with timestamps as naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        [_normalise_value(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return sorted(zip(*columns), key=_sort_key)


def assert_rows(result: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that the result has exactly the expected rows, within floating-point tolerance."""
    actual = sorted_rows(result)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(result: DataFrame | pa.Table, query: str, data_dir: str) -> None:
    """Assert that the result has the same columns and rows as the query run in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query).to_arrow_table()
    assert result.schema.names == expected.schema.names
    assert_rows(result, sorted_rows(expected))


def _normalise_value(value: object) -> object:
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{round(value, 6) + 0.0}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
