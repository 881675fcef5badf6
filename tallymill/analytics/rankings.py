"""Customer and order rankings by sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import ascending, descending
from tallymill.operators.ranking import (
    filter_to_group_max,
    get_group_max,
    rank_rows,
    get_top_k_rows,
)


def top_customer_by_region(orders: DataFrame) -> DataFrame:
    """Return the customers with the highest total sales in each region, keeping ties."""
    total_col = "customerwise_region_wise_total_sales"
    totals = orders.groupBy("customer", "region").agg(F.sum("sales").alias(total_col))
    return filter_to_group_max(
        totals, get_group_max(totals, "region", total_col), stored=False
    )


def top_order_by_region(
    orders: DataFrame, region_max: DataFrame | None = None
) -> DataFrame:
    """Return the orders with the highest sales in each region, keeping ties.

    To save a scan, pass ``region_max`` with the maximum ``sales`` per ``region`` as ``highest``.
    """
    if region_max is None:
        region_max = get_group_max(orders, "region", "sales")
    top_orders = filter_to_group_max(
        orders.select("region", "customer", "sales"), region_max
    )
    return top_orders.withColumn("region_rank", F.lit(1).cast("bigint"))


def order_ranks_in_region(orders: DataFrame) -> DataFrame:
    """Compute each order's rank, dense rank and row number by descending sales in its region."""
    return rank_rows(
        orders.select("order_id", "region", "sales"),
        "region",
        descending("sales"),
        "order_id",
        rank="sales_rank",
        dense_rank="sales_dense_rank",
    )


def largest_orders(orders: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` orders by sales, ranked in ``place``; break ties by lowest order id."""
    return get_top_k_rows(orders, k, [descending("sales"), ascending("order_id")])
