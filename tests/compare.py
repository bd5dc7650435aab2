"""Helpers for comparing Spark results with DuckDB results and with each other."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from swipehouse.catalogue import Query, get_reference_sql

TABLES = (
    "card_transactions",
    "warehouse_transactions",
    "transaction_changes",
    "staged_transactions",
    "transaction_csv_lines",
    "workflow_runs",
    "published_reports",
)


def run_duckdb_query(
    data_dir: str, sql: str, **frames: DataFrame | pa.Table
) -> pa.Table:
    """Run SQL against a snapshot's tables and any extra frames, registered under their keyword names."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(
                str(Path(data_dir, f"{table}.parquet"))
            ).create_view(table)
        for name, frame in frames.items():
            connection.register(name, as_arrow(frame))
        return connection.sql(sql).to_arrow_table()


def as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot change which rows are compared."""
    exact_key = [
        (True, 0) if value is None or isinstance(value, float) else (False, value)
        for value in row
    ]
    return exact_key, [
        (value is None, value if isinstance(value, float) else 0) for value in row
    ]


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples in a deterministic order, nulls last."""
    return sorted(
        zip(*[column.to_pylist() for column in as_arrow(result).columns], strict=True),
        key=_sort_key,
    )


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_frames_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, including duplicates and ignoring row order."""
    actual, expected = as_arrow(actual), as_arrow(expected)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        rows_of(actual), rows_of(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(result: DataFrame, query: Query, data_dir: str) -> None:
    assert_frames_equal(result, run_duckdb_query(data_dir, get_reference_sql(query)))
