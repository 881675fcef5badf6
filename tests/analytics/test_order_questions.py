"""Tests for order analytics, using small datasets with hand-computed expected results."""

import datetime

import pytest
from pyspark.sql import functions as F

from tallymill.analytics import margins, rankings, totals, trends, warehouse_models
from tallymill.plans.analytics import queries
from tests.support.results import assert_same_rows, rows_of, run_sql
from tests.support.samples import make_sample_orders, make_orders


@pytest.fixture
def orders(spark):
    return make_sample_orders(spark)


def make_category_orders(spark, *rows):
    """Build orders from (category, sales, profit) tuples, with IDs starting at 1."""
    return make_orders(
        spark, [(i, "Ash", "North", *row, 1) for i, row in enumerate(rows, 1)]
    )


def test_top_customer_can_differ_from_top_order_customer(orders):
    north_orders = orders.filter("region = 'North'")
    assert rows_of(rankings.top_customer_by_region(north_orders)) == [
        ("Ash", "North", 600)
    ]
    assert rows_of(rankings.top_order_by_region(north_orders)) == [
        ("North", "Birch", 450, 1)
    ]


def test_orders_above_region_avg_excludes_orders_equal_to_avg(orders):
    assert rows_of(totals.orders_above_region_avg(orders)) == [
        (3, "Birch", "North", 450, 350, 100)
    ]


def test_region_sales_share_sorts_descending_with_nulls_last(spark, orders):
    null_sales_df = make_orders(spark, [(8, "Ash", "East", "Tools", None, None, 1)])
    shares = totals.region_sales_share(orders.union(null_sales_df))
    assert [(row.region, row.sales_pct) for row in shares.collect()] == [
        ("North", 52.5),
        (None, 37.5),
        ("South", 10),
        ("", 0),
        ("East", None),
    ]


def test_sales_trend_is_flat_for_null_sales_and_omits_next_order(spark):
    amounts = [10, 20, None, 30, 30, 5]
    actual = trends.customer_sales_trend(
        make_category_orders(spark, *(("Tools", amount, 0) for amount in amounts))
    )
    expected = [(2, "UP"), (3, "FLAT"), (5, "FLAT"), (6, "DOWN")]
    assert_same_rows(actual.select("order_id", "trend"), expected)


@pytest.mark.parametrize(
    ("rows", "winners"),
    [
        pytest.param(
            [("A", 300, 100), ("A", 10_000, 3_333), ("A", 10, 3)], [1, 2], id="rounded"
        ),
        pytest.param(
            [("b", 100, 20), ("B", 100, 20)], [2], id="first of tied categories"
        ),
        pytest.param(
            [("A", 100, 90), ("A", 900, None), ("B", 100, 10)], [3], id="ratio of sums"
        ),
        pytest.param([(None, 100, 50), ("A", 100, 10)], [], id="no category"),
        pytest.param([("A", 0, 5), ("A", None, 5)], [1, 2], id="no margins"),
    ],
)
def test_selects_highest_margin_orders_in_highest_margin_category(spark, rows, winners):
    actual = margins.best_order_in_best_category(make_category_orders(spark, *rows))
    assert sorted(row.order_id for row in actual.collect()) == winners


def test_normalized_region_totals_use_most_frequent_spelling(spark):
    names = ["Sévre", "Sévre", "SEVRE", "sévre ", " Sévre", "", None, "b", "B"]
    orders = make_orders(
        spark, [(i, "Ash", name, "T", 10, 1, 1) for i, name in enumerate(names)]
    )
    unmerged_rows = [(name, 1, 1, 10) for name in (" Sévre", "", None)]
    actual = totals.normalized_region_totals(orders)
    assert_same_rows(actual, [("Sévre", 3, 4, 40), ("B", 2, 2, 20), *unmerged_rows])


def test_normalized_region_totals_match_reference_sql(spark, data_root):
    sql = """
        SELECT mode(region), greatest(count(DISTINCT region), 1), count(*), sum(sales)::DOUBLE
        FROM sales_orders GROUP BY strip_accents(lower(rtrim(region)))
    """
    data_dir = str(data_root / "sf0.01")
    assert_same_rows(
        queries.region_totals_any_spelling(spark, data_dir), run_sql(data_dir, sql)[1]
    )


def test_category_month_rollup_matches_source_orders(orders):
    with_null_date = orders.withColumn(
        "order_date", F.when(F.col("order_id") != 7, F.col("order_date"))
    )
    january = datetime.date(2024, 1, 1)
    assert_same_rows(
        warehouse_models.mart_category_month(
            warehouse_models.fct_daily_sales(with_null_date)
        ),
        [
            (january, "Tools", 3, 0, 1500, 105, 7),
            (january, "Seeds", 3, 0, 500, 110, 22),
            (None, "Tools", 1, 0, 0, 5, None),
        ],
    )
