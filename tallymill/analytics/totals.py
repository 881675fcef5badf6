"""Totals by region and customer, shares of company sales, and target attainment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.money import mean_of, percent, rounded_percent
from tallymill.operators.joins import (
    lookup_join,
    global_aggregate,
    with_group_aggregates,
)
from tallymill.staging import collect_or_stage


def region_totals(orders: DataFrame) -> DataFrame:
    """Compute order count and total sales per region."""
    return orders.groupBy("region").agg(
        F.count("*").alias("order_count"), F.sum("sales").alias("total_sales")
    )


def normalized_region_totals(orders: DataFrame) -> DataFrame:
    """Compute order count and total sales per region, ignoring case, accents and trailing spaces.

    This matches the collation of many databases. Each region is labeled with its most frequent
    spelling, and ``spellings`` counts its variants. Orders are pre-aggregated by exact spelling, so
    the slower collated comparison runs only on those totals.
    """
    most_frequent = F.min(F.struct(-F.col("order_count"), "region"))["region"]
    return (
        region_totals(orders)
        .groupBy(F.collate("region", "UNICODE_CI_AI_RTRIM").alias("_name"))
        .agg(
            most_frequent.alias("region"),
            F.count("*").alias("spellings"),
            F.sum("order_count").alias("order_count"),
            F.sum("total_sales").alias("total_sales"),
        )
        .drop("_name")
    )


def customer_region_totals(orders: DataFrame) -> DataFrame:
    """Compute order count, total sales and total profit per customer and region."""
    return orders.groupBy("customer", "region").agg(
        F.count("*").alias("order_count"),
        F.sum("sales").alias("total_sales"),
        F.sum("profit").alias("total_profit"),
    )


def region_sales_share(orders: DataFrame) -> DataFrame:
    """Compute each region's rounded percentage of total sales, sorted in descending order."""
    region_sales = F.col("total_sales_region_wise")
    company_sales = F.col("total_company_sales")
    regions = orders.groupBy("region").agg(
        F.sum("sales").alias("total_sales_region_wise")
    )
    return (
        regions.withColumn(
            "total_company_sales", global_aggregate(regions, F.sum(region_sales))
        )
        .withColumn("sales_pct", rounded_percent(region_sales, company_sales))
        .orderBy(F.desc("sales_pct"), "region")
    )


def order_share_of_total(orders: DataFrame) -> DataFrame:
    """Return each order with its region's average, the company total and its percentage of that."""
    region_avg = mean_of(F.sum("sales"), F.count("sales")).alias("region_avg")
    by_region = orders.groupBy("region").agg(region_avg, F.sum("sales").alias("total"))
    regions = collect_or_stage(by_region, "region-totals")
    return (
        lookup_join(
            orders,
            regions.drop("total"),
            "region",
            "inner",
            match_nulls=True,
            stored=True,
        )
        .select("order_id", "region", "sales", "region_avg")
        .withColumn(
            "total_company_sales",
            global_aggregate(regions, F.sum("total").cast("double")),
        )
        .withColumn("sales_pct", percent(F.col("sales"), F.col("total_company_sales")))
    )


def orders_above_region_avg(orders: DataFrame) -> DataFrame:
    """Return orders with sales strictly above their region's exact average, and the difference."""
    total, count = F.col("_total"), F.col("_count")
    # Multiply by the count instead of dividing to keep the comparison exact.
    scaled_diff = F.col("sales") * count.cast("decimal(19,0)") - total
    return (
        with_group_aggregates(
            orders, "region", _total=F.sum("sales"), _count=F.count("sales")
        )
        .filter(scaled_diff > 0)
        .select(
            "order_id",
            "customer",
            "region",
            "sales",
            mean_of(total, count).alias("region_avg"),
            mean_of(scaled_diff, count).alias("above_by"),
        )
    )


def with_region_target(df: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the ``target`` for each row's region, or null if the region has none."""
    return lookup_join(df, targets.select("region", "target"), "region", stored=True)


def with_attainment(totals: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each region's ``target`` and its ``total_sales`` as a percentage of that target."""
    attainment = percent(F.col("total_sales"), F.col("target"))
    return with_region_target(totals, targets).withColumn("attainment_pct", attainment)


def region_target_attainment(orders: DataFrame, targets: DataFrame) -> DataFrame:
    """Compare each region's total sales with its target."""
    attainment = with_attainment(region_totals(orders).drop("order_count"), targets)
    return attainment.withColumn("met", F.col("total_sales") >= F.col("target"))
