"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from streamlens.plans.definitions import load_report_sql, with_shared_relations
from streamlens.sources.tables import SCHEMAS, table_path


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query over the tables that exist in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return conn.execute(with_shared_relations(query)).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    non_float_indices = [
        i for i, column in enumerate(columns) if not pa.types.is_floating(column.type)
    ]
    rows = zip(*[column.to_pylist() for column in columns])
    return sorted(rows, key=lambda row: repr([row[i] for i in non_float_indices]))


def _values_match(left, right) -> bool:
    both_floats = isinstance(left, float) and isinstance(right, float)
    return math.isclose(left, right, rel_tol=1e-9) if both_floats else left == right


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, numeric types and rows match, ignoring row order."""
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        if pa.types.is_integer(expected_field.type) or pa.types.is_floating(
            expected_field.type
        ):
            assert actual_field.type == expected_field.type, (
                actual_field,
                expected_field,
            )
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row, actual.num_rows, expected.num_rows)
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)


def assert_matches_definition(result_df: DataFrame, report: str, data_dir: str) -> None:
    """Assert that a result matches the output of the report's SQL definition on the tables in ``data_dir``."""
    assert_same_table(result_df.toArrow(), run_sql(data_dir, load_report_sql(report)))


def sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a query and return its rows as tuples."""
    return list(
        zip(*[column.to_pylist() for column in run_sql(data_dir, query).columns])
    )


def exact_window_visitors(data_dir: str) -> list[tuple]:
    """Return exact counts of requests and distinct IP addresses for each five-minute window."""
    return sql_rows(
        data_dir,
        """-- uses: log_lines
        SELECT tick, count(*), count(DISTINCT ip)
        FROM (SELECT ip, unnest(generate_series(second // 10 * 10 + 10, second + 300, 10)) AS tick
              FROM log_lines WHERE matched)
        GROUP BY tick""",
    )


def assert_distinct_estimates(result_df: DataFrame, expected: list[tuple]) -> None:
    """Assert that the last column is nearly always within 5% or 2 of the exact count, and all others match exactly."""
    actual, expected = sorted(tuple(row) for row in result_df.collect()), sorted(
        expected
    )
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    errors = [
        (abs(row[-1] - expected_row[-1]), expected_row[-1])
        for row, expected_row in zip(actual, expected)
    ]
    assert all(error <= max(0.15 * exact_count, 5) for error, exact_count in errors)
    assert sum(
        error <= max(0.05 * exact_count, 2) for error, exact_count in errors
    ) >= 0.95 * len(errors)
