"""Test the physical plan properties that determine whether a query scales."""

import re

import pytest

from tallymill.plans.catalog import QUERIES
from tallymill.plans.statements import statement
from tallymill.session import session_settings
from tests.support.results import assert_same_rows, get_query_plan, run_sql


@pytest.fixture
def plan(spark, data_root):
    """Plan queries with automatic broadcast joins disabled to simulate large tables."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield lambda name: get_query_plan(
            QUERIES[name](spark, str(data_root / "sf0.1"))
        )


def extract_operators(plan_text):
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


@pytest.mark.parametrize(
    "name", ["orders_with_region_target", "orders_above_region_avg"]
)
def test_small_lookup_uses_broadcast_join_without_shuffle(plan, name):
    operators = extract_operators(plan(name))
    assert "BroadcastHashJoin" in operators and "Exchange" not in operators


@pytest.mark.parametrize(
    "name", ["clean_table", "crosstab_to_long", "union_tagged", "csv_scan"]
)
def test_cleaning_and_reshaping_avoid_shuffles_and_python_udfs(plan, name):
    assert not re.search(
        "Exchange|Python|Arrow", " ".join(extract_operators(plan(name)))
    )


@pytest.mark.parametrize(
    "name",
    ["region_sales_share", "order_share_of_total", "best_order_in_best_category"],
)
def test_global_aggregates_avoid_windows_and_cross_joins(plan, name):
    assert not re.search(
        "Window|Cartesian|NestedLoop", " ".join(extract_operators(plan(name)))
    )


@pytest.mark.parametrize(
    "name", ["customer_sales_trend", "customer_trend_summary", "order_ranks_in_region"]
)
def test_orders_are_shuffled_once_by_slice(plan, name):
    exchanges = re.findall(
        r"^\(\d+\) Exchange\nInput (.*)\nArguments: (.*)", plan(name), re.MULTILINE
    )
    (partitioning,) = [
        arguments for columns, arguments in exchanges if "order_id" in columns
    ]
    assert "_slice" in partitioning


@pytest.mark.parametrize("name", ["customer_sales_trend", "customer_trend_summary"])
def test_lag_across_slice_boundaries_uses_single_scan(plan, name):
    assert extract_operators(plan(name)).count("Scan") == 1


@pytest.mark.parametrize(
    "name",
    ["city_sales_all_sources", "csv_scan_null_markers", "crosstab_workbook_export"],
)
def test_parsing_codegen_stays_within_jit_method_size_limit(spark, supplied_dir, name):
    with session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        code = get_query_plan(QUERIES[name](spark, supplied_dir), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) <= 8_000


def test_scans_use_predicate_pushdown_and_column_pruning(plan):
    assert "PushedFilters: [IsNull(profit), IsNotNull(sales)]" in plan(
        "orders_missing_profit"
    )
    read_schemas = set(re.findall("ReadSchema: (.*)", plan("top_customer_by_region")))
    assert read_schemas == {"struct<customer:string,region:string,sales:decimal(18,2)>"}


def test_region_filter_uses_partition_pruning(plan):
    plan_text = plan("large_orders_in_region")
    assert re.search(r"PartitionFilters: .*region#\d+ = Brelvale", plan_text)
    assert "GreaterThan(sales,1000" in plan_text


def test_largest_orders_avoids_global_sort(plan):
    operators = extract_operators(plan("largest_orders"))
    assert "TakeOrderedAndProject" in operators and "Exchange" not in operators


@pytest.mark.parametrize(
    "name",
    [
        "stream_hourly_sales",
        "regional_report",
        "sorted_order_export",
        "csv_scan_encoding",
        "split_to_columns",
        "region_partitioned_export",
    ],
)
def test_results_are_independent_of_session_settings(
    spark, awkward_dir, tight_limits, name
):
    conf_overrides = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.ansi.enabled": False,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": 3,
    }
    with session_settings(spark, conf_overrides):
        assert_same_rows(
            QUERIES[name](spark, awkward_dir), run_sql(awkward_dir, statement(name))[1]
        )
