"""Helpers for comparing a job's output with its reference SQL definition."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from matinee.definitions import definition

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "BIGINT[]": "array<bigint>",
}


def sql(statement: str, source_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a SQL statement in DuckDB against the Parquet tables in ``source_dir``."""
    connection = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection.sql(statement)


def run_sql_definition(name: str, source_dir: str) -> list[dict]:
    """Run the named SQL definition and return its rows as dictionaries."""
    relation = sql(definition(name), source_dir)
    return [dict(zip(relation.columns, row)) for row in relation.fetchall()]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    return _sort_rows(map(tuple, df.select(*(columns or df.columns)).collect()))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and allowing for floating-point error."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
                for value in expected_row
            )
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, statement: str, source_dir: str) -> int:
    """Assert that ``df`` has the same column names, types and rows as the SQL result. Return the row count."""
    relation = sql(statement, source_dir)
    types = [
        SPARK_TYPES.get(str(sql_type), str(sql_type).lower())
        for sql_type in relation.types
    ]
    assert df.dtypes == list(zip(relation.columns, types))
    expected = relation.fetchall()
    assert_same_rows(rows(df), expected)
    return len(expected)


def assert_matches_definition(df: DataFrame, name: str, source_dir: str) -> int:
    return assert_matches_sql(df, definition(name), source_dir)


def _sort_rows(tuples) -> list[tuple]:
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])
