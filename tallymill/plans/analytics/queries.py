"""Order analytics: rankings, shares, margins and trends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.analytics import margins, rankings, totals, trends
from tallymill.operators import tiers
from tallymill.operators.cleaning import cast_decimals_to_double, rename_columns
from tallymill.plans.tables import load, load_orders
from tallymill.sinks.files import write_parquet
from tallymill.sources.generated import generate_orders, generate_targets
from tallymill.storage import generate_run_path


def top_customer_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers with the highest total sales in each region, including ties."""
    return cast_decimals_to_double(
        rankings.top_customer_by_region(load_orders(spark, data_dir))
    )


def top_order_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each region's largest orders, including ties, to Parquet and return them."""
    top_orders = rankings.top_order_by_region(load_orders(spark, data_dir))
    return cast_decimals_to_double(
        write_parquet(top_orders, generate_run_path(spark, "top-orders"))
    )


def order_ranks_in_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's rank, dense rank and row number by sales within its region."""
    return cast_decimals_to_double(
        rankings.order_ranks_in_region(load_orders(spark, data_dir))
    )


def largest_orders(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The company's largest orders."""
    return cast_decimals_to_double(
        rankings.largest_orders(load_orders(spark, data_dir), k)
    )


def orders_above_region_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders whose sales exceed their region's mean, with the difference."""
    return cast_decimals_to_double(
        totals.orders_above_region_avg(load_orders(spark, data_dir))
    )


def above_average_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return size tiers per region, each the above-average subset of the previous tier."""
    tiers_df = tiers.compute_above_average_tiers(
        load_orders(spark, data_dir), "region", "sales"
    )
    column_mapping = {
        "row_count": "order_count",
        "lowest": "min_sales",
        "mean": "tier_avg",
    }
    return cast_decimals_to_double(rename_columns(tiers_df, column_mapping))


def region_sales_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's percentage of total sales, largest first."""
    return cast_decimals_to_double(
        totals.region_sales_share(load_orders(spark, data_dir))
    )


def order_share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its region's mean, the grand total and its share of that total."""
    return cast_decimals_to_double(
        totals.order_share_of_total(load_orders(spark, data_dir))
    )


def region_totals_any_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order and sales totals grouped by normalized region name."""
    return cast_decimals_to_double(
        totals.normalized_region_totals(load_orders(spark, data_dir))
    )


def customer_region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, sales and profit per customer and region."""
    return cast_decimals_to_double(
        totals.customer_region_totals(load_orders(spark, data_dir))
    )


def orders_with_region_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its region's sales target."""
    orders = load_orders(spark, data_dir).select("order_id", "region", "sales")
    targets = load(spark, data_dir, "region_targets")
    return cast_decimals_to_double(totals.with_region_target(orders, targets))


def region_target_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's total sales with its target."""
    orders = load_orders(spark, data_dir)
    targets = load(spark, data_dir, "region_targets")
    return cast_decimals_to_double(totals.region_target_attainment(orders, targets))


def generated_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate synthetic orders and join targets, as a load test the size of the orders table."""
    totals_df = (
        generate_orders(spark, load_orders(spark, data_dir).count())
        .groupBy("region", "customer")
        .agg(F.count("*").alias("order_count"), F.sum("sales").alias("total_sales"))
    )
    return cast_decimals_to_double(
        totals.with_region_target(totals_df, generate_targets(spark))
    )


def category_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's total profit as a percentage of its total sales."""
    return cast_decimals_to_double(
        margins.category_margins(load_orders(spark, data_dir))
    )


def best_order_in_best_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-margin orders in the highest-margin category."""
    return cast_decimals_to_double(
        margins.best_order_in_best_category(load_orders(spark, data_dir))
    )


def orders_missing_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that have a sales amount but a null profit, and therefore no margin."""
    is_missing_profit = F.col("profit").isNull() & F.col("sales").isNotNull()
    return cast_decimals_to_double(
        load_orders(spark, data_dir).filter(is_missing_profit).drop("profit")
    )


def customer_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each order as up, down or flat relative to the customer's previous order."""
    return cast_decimals_to_double(
        trends.customer_sales_trend(load_orders(spark, data_dir))
    )


def customer_next_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's orders in sequence, with the next order's date and amount."""
    return cast_decimals_to_double(
        trends.customer_next_order(load_orders(spark, data_dir))
    )


def customer_trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's up, down and flat order counts and longest run of increases."""
    return trends.customer_trend_summary(load_orders(spark, data_dir))


def monthly_region_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's monthly sales, share of the monthly total and trend direction."""
    return cast_decimals_to_double(
        trends.monthly_region_trend(load_orders(spark, data_dir))
    )


def city_quarter_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's Q1 and Q2 sales and quarter-over-quarter growth."""
    return trends.period_growth(
        load(spark, data_dir, "city_crosstab"), "city", "q1", "q2"
    )
