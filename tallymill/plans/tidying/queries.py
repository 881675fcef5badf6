"""Queries for profiling, cleaning, reshaping and aggregating tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators import cleaning, quality, reshape
from tallymill.operators.aggregate import group_aggregate
from tallymill.operators.order_statistics import trimmed_mean
from tallymill.plans.tables import load, load_orders, load_shop_records, table


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the shape, column names and stored data types of the two order tables."""
    profiles = {
        name: quality.profile_table(spark.read.parquet(table(data_dir, name).path))
        for name in ("sales_orders", "city_orders")
    }
    return reshape.union_tagged(profiles, "table_name")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in the shop records, per column and in total."""
    return quality.profile_nulls(load_shop_records(spark, data_dir))


def partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition count and skew for each candidate partition column of the orders table."""
    candidate_cols = ["region", "customer", "category"]
    return quality.profile_partitions(load_orders(spark, data_dir), candidate_cols)


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values in the shop records with 0 and drop the ``discount`` column."""
    return cleaning.clean_table(
        load_shop_records(spark, data_dir), 0, drop_col="discount"
    )


def set_null_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null out discounts outside [0, 1] and profits with zero sales in the shop records."""
    null_conditions = {
        "discount": ~F.col("discount").between(0, 1),
        "profit": F.col("sales") == 0,
    }
    records = cleaning.replace_nan_with_null(load_shop_records(spark, data_dir))
    return cleaning.set_null_where(records, null_conditions)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from the shop records."""
    return cleaning.deduplicate_rows(load_shop_records(spark, data_dir))


def union_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the database orders and shop records, tagging each row with its source table."""
    tables = {
        "sales_orders": cleaning.cast_decimals_to_double(load_orders(spark, data_dir)),
        "city_orders": cleaning.replace_nan_with_null(
            load_shop_records(spark, data_dir)
        ),
    }
    dimension_cols = [
        "source_table",
        "order_id",
        "customer",
        "city",
        "region",
        "category",
    ]
    value_cols = ["sales", "units", "discount", "profit", "order_date"]
    return reshape.union_tagged(tables, "source_table").select(
        *dimension_cols, *value_cols
    )


def flatten_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the crosstab's two header levels into single-level column names."""
    return reshape.flatten_headers(load(spark, data_dir, "city_crosstab"))


def crosstab_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the crosstab to one row per city and month, keeping null values."""
    flattened_df = flatten_headers(spark, data_dir)
    return reshape.unpivot(
        flattened_df, "city", var_name="quarter_month", value_name="sales"
    )


def crosstab_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the crosstab to one row per cell, with separate quarter and month columns."""
    crosstab = load(spark, data_dir, "city_crosstab")
    return reshape.crosstab_to_long(crosstab, "city", ["quarter", "month"], "sales")


def split_to_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each order's category into ``family`` and ``kind`` columns."""
    categories = load_orders(spark, data_dir).select("order_id", "category")
    return reshape.split_to_columns(
        categories, "category", ["family", "kind"], count="piece_count"
    )


def city_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum shop sales by city."""
    return group_aggregate(load_shop_records(spark, data_dir), "city", "sales", "sum")


def region_mean_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean shop profit by region, ignoring missing values."""
    return group_aggregate(
        load_shop_records(spark, data_dir), "region", "profit", "mean"
    )


def category_sales_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null sales values in the shop records by category."""
    return group_aggregate(
        load_shop_records(spark, data_dir), "category", "sales", "count"
    )


def named_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales min, max, exact median, stddev, variance, distinct and row counts by category."""
    agg_funcs = ["min", "max", "median", "std", "var", "nunique", "size"]
    return group_aggregate(
        load_shop_records(spark, data_dir), "category", "sales", agg_funcs
    )


def custom_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trimmed mean of sales by region, excluding the lowest and highest 10%."""
    return group_aggregate(
        load_shop_records(spark, data_dir), "region", "sales", trimmed_mean(0.1)
    )
