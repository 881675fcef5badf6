"""Test helpers for comparing results and inspecting query plans."""

import contextlib
import io
import math
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tallymill.plans.tables import ORDER_SYSTEM_TABLES, SCHEMAS


def rows_of(df):
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def run_sql(data_dir, sql, tables=(*SCHEMAS, *ORDER_SYSTEM_TABLES)):
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.execute(sql)
        return [description[0] for description in result.description], result.fetchall()


def read_table_rows(data_dir, table_name):
    """Read a Parquet table as a list of tuples without using Spark."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def get_query_plan(df, mode="formatted"):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def list_data_files(folder):
    """Recursively list the Spark part files in a directory, sorted by path."""
    return sorted(Path(folder).rglob("part-*"))


def _sort_rows(rows):
    rows = rows_of(rows) if isinstance(rows, DataFrame) else rows
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, (int, float)):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
