"""Helpers for comparing Spark results with DuckDB reference results and inline expected rows."""

from __future__ import annotations

import contextlib
import io
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallystar.queries import definitions

INPUT_TABLES = ("incident_reports", "incident_changes", "slicer_selections")


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_reference_sql(
    query_name: str, data_dir: str, **overrides: pa.Table
) -> pa.Table:
    """Run a reference SQL query in DuckDB over ``data_dir``, optionally overriding input tables."""
    with connect(data_dir) as connection:
        for table_name, table in overrides.items():
            connection.execute(f"DROP VIEW {table_name}")
            connection.register(table_name, table)
        return pa.table(connection.sql(definitions.load_sql(query_name)))


def rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    if isinstance(table, DataFrame):
        table = (table.select(*columns) if columns else table).toArrow()
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(zip(*values, strict=True), key=_sort_key)


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal schemas and rows, ignoring row order and comparing doubles with a tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected), set(
        _get_column_types(actual)
    ) ^ set(_get_column_types(expected))
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(rows(actual), rows(expected), strict=True):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``df.explain`` as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    return tuple((0, 0) if v is None else (2, 0) if _is_nan(v) else (1, v) for v in row)


def _is_nan(value) -> bool:
    return isinstance(value, float) and math.isnan(value)


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, abs_tol=1e-9) or (
            _is_nan(actual) and _is_nan(expected)
        )
    return actual == expected
