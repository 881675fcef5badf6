"""Approximate aggregations, model-based imputation and forecasting."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.models.forecast import forecast_daily_orders
from tallymill.models.profit import fit_profit_model
from tallymill.operators import sketches
from tallymill.plans.tables import load_orders, load_shop_records

PROFIT_TRAINING_END = datetime.date(2023, 7, 1)
FORECAST_START = datetime.date(2023, 12, 4)


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and approximate distinct customers per region and category."""
    return sketches.aggregate_sketches(
        load_orders(spark, data_dir),
        ["region", "category"],
        order_count=F.count("*"),
        approx_customers=sketches.approx_distinct(F.col("customer")),
    )


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median, p90 and p99 of order sales per region."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return sketches.approx_quantiles(
        load_orders(spark, data_dir), "region", "sales", quantiles
    )


def approx_frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers who place at least 0.5% of orders, with approximate counts."""
    orders = load_orders(spark, data_dir)
    return sketches.approx_frequent(
        orders, "customer", min_share=0.005, tolerance=0.001, count="approx_orders"
    )


def learned_profit_fill(
    spark: SparkSession,
    data_dir: str,
    training_end: datetime.date = PROFIT_TRAINING_END,
) -> DataFrame:
    """Impute missing shop profits with a model trained on records before ``training_end``."""
    records = load_shop_records(spark, data_dir)
    imputed_df = fit_profit_model(
        records.filter(F.col("order_date") < training_end)
    ).fill(records)
    profit_cols = ["profit", "predicted_profit", "filled_profit"]
    return imputed_df.select("order_id", "order_date", "sales", *profit_cols)


def region_order_forecast(
    spark: SparkSession, data_dir: str, start_date: datetime.date = FORECAST_START
) -> DataFrame:
    """Return a four-week forecast of daily orders per region, alongside the actuals."""
    return forecast_daily_orders(load_orders(spark, data_dir), start_date, days=28)
