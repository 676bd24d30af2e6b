"""Helpers for comparing tables, ignoring row order and floating-point rounding error."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.building import SOURCE_SCHEMAS

Table = DataFrame | pa.Table


def run_sql(source: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in a source directory."""
    with duckdb.connect() as connection:
        for name in SOURCE_SCHEMAS:
            path = Path(source, f"{name}.parquet")
            files = path / "**" / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(query).to_arrow_table()


def to_records(table: Table) -> list[dict]:
    """Return the rows as dictionaries, with timestamps normalized to naive UTC."""
    arrow = table.toArrow() if isinstance(table, DataFrame) else table
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in arrow.to_pylist()
    ]


def index_by_key(table: Table, *keys: str) -> dict:
    """Index the rows by the given key columns, asserting that the key is unique."""
    rows = to_records(table)
    by_key = {
        tuple(row[k] for k in keys) if len(keys) > 1 else row[keys[0]]: row
        for row in rows
    }
    assert len(by_key) == len(rows), f"{keys} is not unique"
    return by_key


def get_single_row(table: Table) -> dict:
    """Return the only row of a table, failing unless there is exactly one."""
    (row,) = to_records(table)
    return row


def assert_same_rows(actual: Table, expected: Table, tolerance: float = 1e-9) -> None:
    """Assert that both tables have the same columns and rows, with duplicates, in any row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in expected.schema if pa.types.is_floating(field.type)
    ]
    sort_cols = [
        name for name in expected.column_names if name not in float_cols
    ] + float_cols

    def sort_records(table: pa.Table) -> list[dict]:
        return sorted(
            to_records(table),
            key=lambda row: [(row[c] is None, row[c]) for c in sort_cols],
        )

    for actual_row, expected_row in zip(sort_records(actual), sort_records(expected)):
        mismatches = [
            c
            for c in actual_row
            if not _values_match(actual_row[c], expected_row[c], tolerance)
        ]
        assert (
            not mismatches
        ), f"{mismatches} differ:\n  got    {actual_row}\n  wanted {expected_row}"


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return type(actual) is type(expected) and actual == expected
