"""Denormalization of the order system's tables into a single sales table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.joins import lookup_join


def flatten_order_lines(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    nations: DataFrame,
    regions: DataFrame,
    parts: DataFrame,
) -> DataFrame:
    """Return one row per order line, with its customer, region, category, net sales and order date.

    A null or unmatched join key yields null lookup columns. Regions, nations, customers and orders
    are joined first, smallest to largest, so the lines go through only two joins. Each lookup table
    is broadcast if its measured size is small; otherwise its skewed keys are salted.
    """
    regions = _select_and_rename(regions, r_regionkey="region_key", r_name="region")
    nations = _select_and_rename(
        nations, n_nationkey="nation_key", n_regionkey="region_key"
    )
    customers = _select_and_rename(
        customers, c_custkey="customer_key", c_name="customer", c_nationkey="nation_key"
    )
    orders = _select_and_rename(
        orders, o_orderkey="order_id", o_orderdate="placed", o_custkey="customer_key"
    )
    parts = _select_and_rename(parts, p_partkey="part_key", p_type="category")
    net_sales = F.nanvl(
        F.col("l_extendedprice") * (1 - F.col("l_discount")), F.lit(None)
    )
    lines = lines.select("l_orderkey", "l_linenumber", "l_partkey", net_sales)
    lines = lines.toDF("order_id", "line_no", "part_key", "sales")

    nations = lookup_join(nations, regions, "region_key", stored=True).drop(
        "region_key"
    )
    customers = lookup_join(customers, nations, "nation_key").drop("nation_key")
    orders = lookup_join(orders, customers, "customer_key").drop("customer_key")
    with_parts = lookup_join(lines, parts, "part_key", stored=True)
    flat = lookup_join(with_parts, orders, "order_id", same_keys=lines)
    order_date = F.col("placed").cast("date").alias("order_date")
    return flat.select(
        "order_id", "line_no", "customer", "region", "category", "sales", order_date
    )


def _select_and_rename(df: DataFrame, **aliases: str) -> DataFrame:
    return df.select(*aliases).toDF(*aliases.values())
