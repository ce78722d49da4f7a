"""Compare Spark results with DuckDB results or literal rows, checking schema and data while ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from feedloom.queries.expected import build_expected_sql
from feedloom.schemas import STORED_SCHEMAS


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each stored table in ``tables_dir``."""
    connection = duckdb.connect(config={"memory_limit": "4GB", "temp_directory": ""})
    for name in STORED_SCHEMAS:
        path = Path(tables_dir, f"{name}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')"
            )
    return connection


def run_sql(tables_dir: str, sql: str) -> pa.Table:
    with connect_duckdb(tables_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def run_reference_query(tables_dir: str, name: str) -> pa.Table:
    return run_sql(tables_dir, build_expected_sql(name))


def tuples(table: DataFrame | pa.Table) -> list[tuple]:
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def _sort_key(row: tuple) -> tuple:
    non_float_key = repr([value for value in row if not isinstance(value, float)])
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-6)
    return left == right


def assert_rows_equal(actual: DataFrame | pa.Table, expected: list[tuple]) -> None:
    actual_rows = sorted(tuples(actual), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected):
        assert (
            left == right
            or len(left) == len(right)
            and all(map(_values_match, left, right))
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected
    ), f"{len(actual_rows)} rows, not {len(expected)}: {actual_rows[-1:]}, {expected[-1:]}"


def assert_tables_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert (
        from_arrow_schema(actual_table.schema).simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_rows_equal(actual_table, tuples(expected))
