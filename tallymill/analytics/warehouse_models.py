"""Warehouse models that reports query instead of the enriched orders.

``fct_daily_sales`` and ``dim_customer`` each scan the orders once. The other models are rolled up
from the daily fact table. All share the same additive measures, which are never null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.money import rounded_percent

# The columns that uniquely identify a row in each model.
GRAINS = {
    "fct_daily_sales": ["order_date", "region", "category"],
    "dim_customer": ["customer"],
    "dim_region": ["region"],
    "mart_category_month": ["month_start", "category"],
}

_MEASURES = ("order_count", "refund_count", "total_sales", "total_profit")


def fct_daily_sales(enriched_orders: DataFrame) -> DataFrame:
    """Aggregate measures by date, region and category."""
    return enriched_orders.groupBy(GRAINS["fct_daily_sales"]).agg(*order_measures())


def dim_customer(enriched_orders: DataFrame) -> DataFrame:
    """Aggregate lifetime measures per customer."""
    return _with_margin(
        enriched_orders.groupBy("customer").agg(*_order_date_range(), *order_measures())
    )


def dim_region(daily_sales: DataFrame) -> DataFrame:
    """Roll up lifetime measures per region."""
    return _with_margin(
        daily_sales.groupBy("region").agg(*_order_date_range(), *rolled_up_measures())
    )


def mart_category_month(daily_sales: DataFrame) -> DataFrame:
    """Roll up measures by category and month; undated orders have a null month."""
    month = F.trunc("order_date", "month").alias("month_start")
    return _with_margin(
        daily_sales.groupBy(month, "category").agg(*rolled_up_measures())
    )


def order_measures() -> list[Column]:
    """Return aggregate expressions that compute the measures from orders."""
    aggs = [
        F.count("*"),
        F.count_if(F.col("sales") < 0),
        F.sum("sales"),
        F.sum("profit"),
    ]
    return [F.zeroifnull(agg).alias(name) for agg, name in zip(aggs, _MEASURES)]


def rolled_up_measures() -> list[Column]:
    """Return aggregate expressions that roll up a model's existing measures."""
    return [F.zeroifnull(F.sum(name)).alias(name) for name in _MEASURES]


def _order_date_range() -> list[Column]:
    order_date = F.col("order_date")
    return [
        F.min(order_date).alias("first_order_date"),
        F.max(order_date).alias("last_order_date"),
    ]


def _with_margin(model: DataFrame) -> DataFrame:
    margin = rounded_percent(F.col("total_profit"), F.col("total_sales"))
    return model.withColumn("margin_pct", margin)
