"""Order-over-order, month-over-month and quarter-over-quarter sales trends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import column
from tallymill.functions.money import DOWN, FLAT, UP, percent, trend
from tallymill.operators.matching import join_on
from tallymill.operators.sequences import (
    with_sequence_columns,
    build_sequence_slices,
    summarize_runs,
)

# Customers can order several times a day, so order_id is the tiebreaker within a date.
_CHRONOLOGICAL_ORDER = ("order_date", "order_id")


def customer_sales_trend(orders: DataFrame) -> DataFrame:
    """Label each order UP, DOWN or FLAT relative to the same customer's previous order.

    First orders, and orders whose previous order has null sales, have no trend and are excluded.
    """
    return (
        with_sequence_columns(
            orders, "customer", _CHRONOLOGICAL_ORDER, previous={"prev_sales": "sales"}
        )
        .filter(F.col("prev_sales").isNotNull())
        .select("order_id", "customer", "region", "sales", "prev_sales")
        .withColumn("trend", trend(F.col("sales"), F.col("prev_sales")))
    )


def customer_next_order(orders: DataFrame) -> DataFrame:
    """Number each customer's orders and add the date and sales of the next order."""
    lead_cols = {"next_order_date": "order_date", "next_sales": "sales"}
    numbered = with_sequence_columns(
        orders, "customer", _CHRONOLOGICAL_ORDER, number="order_no", following=lead_cols
    )
    return numbered.select(
        "order_id", "customer", "order_date", "sales", "order_no", *lead_cols
    )


def customer_trend_summary(orders: DataFrame) -> DataFrame:
    """Count each customer's UP, DOWN and FLAT orders and find the longest consecutive UP run."""
    slices = build_sequence_slices(
        orders, "customer", _CHRONOLOGICAL_ORDER, previous={"prev_sales": "sales"}
    )
    direction = trend(F.col("sales"), F.col("prev_sales"))
    count_conditions = {
        "order_count": F.lit(True),
        "up_count": direction == UP,
        "down_count": direction == DOWN,
        "flat_count": direction == FLAT,
    }
    return summarize_runs(slices, direction == UP, "longest_up_run", count_conditions)


def monthly_region_trend(orders: DataFrame) -> DataFrame:
    """Compute each region's monthly sales, share of the monthly total and month-over-month trend.

    The broadcast company totals and each window partition are bounded by the number of months.
    """
    total = F.col("total_sales")
    region_monthly = (
        orders.filter(F.col("order_date").isNotNull())
        .groupBy("region", F.trunc("order_date", "month").alias("month_start"))
        .agg(F.sum("sales").alias("total_sales"))
    )
    company_monthly = region_monthly.groupBy("month_start").agg(
        F.sum(total).alias("month_sales")
    )
    region_window = Window.partitionBy("region").orderBy("month_start")
    return (
        join_on(region_monthly, F.broadcast(company_monthly), ["month_start"])
        .select(
            *region_monthly.columns,
            percent(total, F.col("month_sales")).alias("month_share_pct"),
        )
        .withColumn("prev_sales", F.lag(total).over(region_window))
        .withColumn("trend", trend(total, F.col("prev_sales")))
    )


def period_growth(
    crosstab: DataFrame, group_col: str, earlier: str, later: str
) -> DataFrame:
    """Sum two struct columns of a crosstab by ``group_col`` and compute the percentage growth.

    Null fields count as 0, and rows with a null grouping key are excluded.
    """
    totals = [
        sum(
            F.zeroifnull(F.sum(column(period)[field]))
            for field in crosstab.schema[period].dataType.names
        ).alias(f"{period}_sales")
        for period in (earlier, later)
    ]
    earlier_sales = column(f"{earlier}_sales")
    later_sales = column(f"{later}_sales")
    return (
        crosstab.filter(column(group_col).isNotNull())
        .groupBy(column(group_col))
        .agg(*totals)
        .withColumn("growth_pct", percent(later_sales - earlier_sales, earlier_sales))
    )
