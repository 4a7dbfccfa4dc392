"""Helpers for running SQL statements in DuckDB and comparing Spark results against them."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from clickmill.sources.schemas import TABLE_SCHEMAS
from tests.support import collect_sorted_rows


def run_statement(statement, data_dir):
    """Run the statement against the tables in `data_dir` and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            if (path := Path(data_dir) / f"{name}.parquet").exists():
                connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{path}')")
        return pa.table(connection.sql(statement))


def assert_matches_sql(df, statement, data_dir):
    """Assert that `df` has the same column names, types and rows (including duplicates) as the SQL result."""
    actual = df.toArrow()
    expected = run_statement(statement, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    assert collect_sorted_rows(actual, *exact_columns) == collect_sorted_rows(
        expected, *exact_columns
    )
    for name in float_columns:
        actual_values, expected_values = (
            [row[-1] for row in collect_sorted_rows(table, *exact_columns, name)]
            for table in (actual, expected)
        )
        assert actual_values == pytest.approx(expected_values, rel=1e-9)


def _get_column_types(table):
    return {
        field.name: "timestamp" if pa.types.is_timestamp(field.type) else field.type
        for field in table.schema
    }
