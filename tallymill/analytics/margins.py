"""Profit margins by order, category and region.

A category's margin is a ratio of sums, so it is weighted by sales. A region's ``avg_margin`` is the
unweighted mean of its orders' rounded margins. Both are percentages rounded to two decimal places.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.money import rounded_percent, rounded_quotient


def order_margin() -> Column:
    """Return an order's profit as a percentage of its sales; null if sales is 0."""
    return rounded_percent(F.col("profit"), F.col("sales"))


def category_margins(orders: DataFrame) -> DataFrame:
    """Compute total sales, total profit and profit margin per category."""
    return (
        orders.groupBy("category")
        .agg(F.sum("sales").alias("total_sales"), F.sum("profit").alias("total_profit"))
        .withColumn(
            "profit_margin",
            rounded_percent(F.col("total_profit"), F.col("total_sales")),
        )
    )


def best_order_in_best_category(orders: DataFrame) -> DataFrame:
    """Return the highest-margin orders within the highest-margin category.

    Category ties are broken by name in ascending order; all tied orders are kept. If the null
    category ranks first, there is no category to report on and the result is empty.
    """
    with_margin = orders.withColumn("profit_margin", order_margin())
    margin = F.col("profit_margin")
    category_margin = rounded_percent(F.sum("profit"), F.sum("sales"))
    top_category = (
        with_margin.groupBy("category")
        .agg(category_margin.alias("overall"), F.max(margin).alias("best"))
        .orderBy(F.desc("overall"), "category")
        .first()
    )
    category, _, max_margin = top_category or (None, None, None)
    return (
        with_margin.filter(F.col("category") == F.lit(category))
        .filter(margin.eqNullSafe(F.lit(max_margin)))
        .withColumn("profit_margin_rank", F.lit(1).cast("bigint"))
    )


def regional_summary(orders: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute order count, total sales, total profit and average margin per region.

    Any ``extra_aggs`` are computed in the same scan of the orders.
    """
    return (
        orders.withColumn("_margin", order_margin())
        .groupBy("region")
        .agg(
            F.count("*").alias("order_count"),
            F.round(F.sum("sales"), 2).alias("total_sales"),
            F.round(F.sum("profit"), 2).alias("total_profit"),
            rounded_quotient(F.sum("_margin"), F.count("_margin")).alias("avg_margin"),
            *extra_aggs,
        )
    )
