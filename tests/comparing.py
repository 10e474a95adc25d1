"""Helpers that compare Spark results with expected rows or reference SQL queries."""

from collections.abc import Iterable
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

SQL_TYPES = {
    "string": "VARCHAR",
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
    "array<double>": "DOUBLE[]",
    "array<bigint>": "BIGINT[]",
}


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Return the rows as a sorted list of tuples, nulls first."""
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect and sort the rows of `df`, selecting only `columns` if given."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def run_sql(query: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run `query` in DuckDB against the Parquet tables in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection.sql(query)


def assert_same_rows(actual: Iterable[Iterable], expected: Iterable[Iterable]) -> None:
    """Assert that the rows match in any order, with a relative tolerance of 1e-9 for floats."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        if actual_row != expected_row:
            approx_values = (
                pytest.approx(v, 1e-9, 1e-12) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == tuple(
                approx_values
            ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that `result_df` has the same column names, types and rows as the query result."""
    expected = run_sql(query, data_dir)
    schema = [(name, SQL_TYPES[dtype]) for name, dtype in result_df.dtypes]
    expected_schema = list(zip(expected.columns, map(str, expected.types), strict=True))
    assert schema == expected_schema, f"{schema} is not {expected_schema}"
    assert_same_rows(result_df.collect(), expected.fetchall())
