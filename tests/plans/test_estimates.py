"""Test sketches against exact results and evaluate models on held-out data."""

import datetime
import math
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallymill.models.forecast import forecast_daily_orders
from tallymill.models.profit import fit_profit_model
from tallymill.operators.sketches import approx_distinct, approx_frequent
from tallymill.plans.estimates import queries
from tallymill.plans.estimates.queries import FORECAST_START, PROFIT_TRAINING_END
from tallymill.sources.literal import create_literal_table
from tests.support import awkward_tables
from tests.support.results import assert_same_rows, rows_of, run_sql, read_table_rows


def test_approx_distinct_customers_is_within_five_percent(spark, data_dir):
    sql = """
        SELECT region, category, count(*), count(DISTINCT customer) FROM sales_orders GROUP BY ALL
    """
    exact = {row[:3]: row[3] for row in run_sql(data_dir, sql)[1]}
    estimates = {
        row[:3]: row[3]
        for row in rows_of(queries.approx_distinct_customers(spark, data_dir))
    }
    assert estimates == pytest.approx(exact, rel=0.05)


def test_approx_distinct_is_accurate_at_high_cardinality(spark):
    (estimate,) = spark.range(2_000_000).agg(approx_distinct(F.col("id"))).first()
    assert estimate == pytest.approx(2e6, 0.03)


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    _, groups = run_sql(
        data_dir, "SELECT region, list(sales::DOUBLE) FROM sales_orders GROUP BY ALL"
    )
    sales = {
        region: [value for value in values if value is not None]
        for region, values in groups
    }
    rows = rows_of(queries.approx_sales_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in rows], [(region, len(sales[region])) for region in sales]
    )
    for region, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in (sales[region] or [None])
            assert (
                sum(value < estimate for value in sales[region])
                <= (quantile + 0.002) * count + 1
            )
            assert (
                sum(value <= estimate for value in sales[region])
                >= (quantile - 0.002) * count - 1
            )


def assert_frequencies_close(estimates, exact_counts):
    total = exact_counts.total()
    assert {
        item for item, count in exact_counts.items() if count >= 0.005 * total
    } <= set(estimates)
    assert all(exact_counts[item] >= 0.004 * total for item in estimates)
    assert all(
        abs(estimates[item] - exact_counts[item]) <= 0.001 * total for item in estimates
    )


def test_approx_frequent_customers_is_within_error_bounds(spark, data_dir):
    counts = Counter(
        row[1]
        for row in read_table_rows(data_dir, "sales_orders")
        if row[1] is not None
    )
    assert_frequencies_close(
        dict(rows_of(queries.approx_frequent_customers(spark, data_dir))), counts
    )


@pytest.mark.parametrize("partitions", [1, 300])
def test_approx_frequent_finds_heavy_hitters_in_long_tailed_data(spark, partitions):
    row_id = F.col("id")
    item = (
        F.when(row_id < 2_000, -1)
        .when(row_id < 3_599, -2)
        .when(row_id % 100 == 0, -3)
        .otherwise(row_id)
    )
    df = spark.range(400_000, numPartitions=partitions).select(item.alias("item"))
    estimates = dict(rows_of(approx_frequent(df, "item", 0.005, 0.001)))
    assert_frequencies_close(estimates, Counter(df.toArrow()["item"].to_pylist()))


def test_profit_imputation_predicts_finite_value_for_every_record_with_sales(
    spark, data_dir
):
    rows = rows_of(queries.learned_profit_fill(spark, data_dir))
    sql = "SELECT order_id, order_date, sales, if(isnan(profit), NULL, profit) FROM city_orders"
    assert_same_rows([row[:4] for row in rows], run_sql(data_dir, sql)[1])
    for _, _, sales, profit, predicted, imputed in rows:
        assert predicted is None if sales is None else math.isfinite(predicted)
        assert imputed == (predicted if profit is None else profit)


def test_profit_model_beats_constant_margin_baseline_on_held_out_data(spark, data_root):
    rows = rows_of(queries.learned_profit_fill(spark, str(data_root / "sf0.01")))
    labeled = [row[1:5] for row in rows if None not in row[1:4]]
    training = [row for row in labeled if row[0] < PROFIT_TRAINING_END]
    held_out = [row for row in labeled if row[0] >= PROFIT_TRAINING_END]
    baseline_margin = sum(row[2] for row in training) / sum(row[1] for row in training)
    error = sum(abs(profit - predicted) for _, _, profit, predicted in held_out)
    assert error <= 0.4 * sum(
        abs(profit - baseline_margin * sales) for _, sales, profit, _ in held_out
    )


def test_profit_model_recovers_known_linear_relationship(spark):
    schema = (
        "category string, sales bigint, units bigint, discount double, profit double"
    )
    training = [
        (category, 100, units, discount, 100 * (base_margin - 0.5 * discount))
        for category, base_margin in {"Tools": 0.2, "Seeds": 0.4}.items()
        for units in range(1, 60)
        for discount in (0.0, 0.1, 0.2)
    ]
    cases = {
        ("TOOLS ", 0.2): 100,
        ("Seeds", 20.0): 300,
        ("Seeds", -1.0): 350,
        ("Unseen", None): 250,
    }
    unlabeled = create_literal_table(
        spark,
        [(category, 1000, None, discount, None) for category, discount in cases],
        schema,
    )
    imputed = (
        fit_profit_model(create_literal_table(spark, training, schema))
        .fill(unlabeled)
        .collect()
    )
    actual = {(row.category, row.discount): row.filled_profit for row in imputed}
    assert actual == pytest.approx(cases, abs=1)


def test_forecast_covers_every_known_region_and_day(spark, data_dir):
    region_dates = [
        (row[2], row[6]) for row in read_table_rows(data_dir, "sales_orders") if row[6]
    ]
    order_counts = Counter(region_dates)
    days = [FORECAST_START + datetime.timedelta(step) for step in range(28)]
    regions = {region for region, day in region_dates if day < FORECAST_START}
    rows = rows_of(queries.region_order_forecast(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in rows],
        [(r, d, order_counts[r, d]) for r in regions for d in days],
    )
    assert all(0 <= row[3] < math.inf for row in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_daily_mean_baseline(spark, data_root, scale):
    days = [
        row[6] for row in read_table_rows(data_root / scale, "sales_orders") if row[6]
    ]
    daily_mean = (
        sum(day < FORECAST_START for day in days) / (FORECAST_START - min(days)).days
    )
    forecast = queries.region_order_forecast(spark, str(data_root / scale))
    daily_totals = rows_of(
        forecast.groupBy("forecast_date").sum("actual_orders", "predicted_orders")
    )
    mae = statistics.mean(
        abs(actual - predicted) for _, actual, predicted in daily_totals
    )
    assert mae <= 0.6 * statistics.mean(
        abs(actual - daily_mean) for _, actual, _ in daily_totals
    )


def test_forecast_is_robust_to_outlier_date(spark):
    recent_days = [
        FORECAST_START - datetime.timedelta(days_back) for days_back in range(1, 141)
    ]
    days = [day for day in recent_days for _ in range(5 if day.weekday() == 6 else 40)]
    rows = [("North", day) for day in [datetime.date(1923, 5, 1), *days]]
    orders = create_literal_table(spark, rows, "region string, order_date date")
    for _, day, _, predicted in rows_of(
        forecast_daily_orders(orders, FORECAST_START, 14)
    ):
        assert predicted == pytest.approx(5 if day.weekday() == 6 else 40, abs=2)


def test_forecast_training_includes_earliest_order(spark):
    recent_days = [
        FORECAST_START - datetime.timedelta(days_back) for days_back in range(1, 101)
    ] * 10
    first_order_offsets = {"North": 101, "South": 140}
    rows = [
        (region, day)
        for region, days_back in first_order_offsets.items()
        for day in [FORECAST_START - datetime.timedelta(days_back), *recent_days]
    ]
    orders = create_literal_table(spark, rows, "region string, order_date date")
    north, south = (
        row[3] for row in rows_of(forecast_daily_orders(orders, FORECAST_START, 1))
    )
    assert north != south
    assert (north, south) == pytest.approx((10, 10), abs=1)


def test_profit_model_does_not_clip_large_margins_and_is_robust_to_outlier(spark):
    schema = (
        "category string, sales bigint, units bigint, discount double, profit double"
    )
    rows = [("Rights", 100, 1, 0.0, 300.0), ("Tools", 100, 1, 0.0, 20.0)] * 2000
    df = create_literal_table(spark, [*rows, ("Tools", 100, 1, 0.0, 2e9)], schema)
    predictions = fit_profit_model(df).fill(df).select("category", "predicted_profit")
    assert dict(rows_of(predictions.distinct())) == pytest.approx(
        {"Rights": 300, "Tools": 20}, abs=0.5
    )


def test_held_out_data_does_not_leak_into_training(spark, awkward_dir, tmp_path):
    def is_training(day, cutoff):
        return day is not None and day < cutoff

    tables = awkward_tables.build_tables()
    tables["sales_orders"] = [
        r for r in tables["sales_orders"] if is_training(r[6], FORECAST_START)
    ]
    tables["city_orders"] = [
        row if is_training(row[8], PROFIT_TRAINING_END) else (*row[:7], 1e6, row[8])
        for row in tables["city_orders"]
    ]
    data_dirs = awkward_dir, awkward_tables.write(tmp_path, tables)
    assert_same_rows(
        *(
            queries.region_order_forecast(spark, path).drop("actual_orders")
            for path in data_dirs
        )
    )
    assert_same_rows(
        *(
            queries.learned_profit_fill(spark, path).select("predicted_profit")
            for path in data_dirs
        )
    )
