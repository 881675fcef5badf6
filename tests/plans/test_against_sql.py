"""Check each query's schema and unique key, and compare its rows with its DuckDB SQL, if any."""

import pytest

from tallymill.plans.catalog import QUERIES
from tallymill.plans.statements import has_statement, statement
from tests.plans.shapes import assert_schema_and_unique_key
from tests.support.results import assert_same_rows, rows_of, run_sql


@pytest.mark.parametrize("name", list(filter(has_statement, QUERIES)))
def test_query_matches_reference_sql(spark, data_dir, name):
    expected_columns, expected_rows = run_sql(data_dir, statement(name))
    result = QUERIES[name](spark, data_dir)
    assert result.columns == expected_columns
    rows = rows_of(result)
    assert_same_rows(rows, expected_rows)
    assert_schema_and_unique_key(name, result.dtypes, rows)


@pytest.mark.parametrize("name", [name for name in QUERIES if not has_statement(name)])
def test_query_without_reference_sql_has_expected_schema_and_key(
    spark, awkward_dir, name
):
    result = QUERIES[name](spark, awkward_dir)
    assert_schema_and_unique_key(name, result.dtypes, rows_of(result))
