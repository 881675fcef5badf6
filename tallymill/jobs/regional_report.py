"""The regional report job: validate the orders, then publish a summary and the top orders."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.analytics.margins import regional_summary
from tallymill.analytics.rankings import top_order_by_region
from tallymill.errors import NullKeyError
from tallymill.functions.columns import require_columns
from tallymill.operators.quality import count_missing_per_column
from tallymill.session import run_concurrently
from tallymill.sinks.files import write_parquet
from tallymill.sources.tables import Table
from tallymill.staging import collect_or_stage
from tallymill.storage import join_path

log = logging.getLogger(__name__)

SUMMARY_FOLDER = "region_summary"
TOP_ORDERS_FOLDER = "top_orders"


@dataclass(frozen=True)
class RegionalReport:
    """Row and null counts for the source extract, plus both outputs read back from storage."""

    row_count: int
    null_counts: dict[str, int]
    summary: DataFrame
    top_orders: DataFrame


def run_regional_report(
    spark: SparkSession, source: Table, summary_table: Table, output_dir: str
) -> RegionalReport:
    """Overwrite the summary directory, the summary table and the top orders directory.

    If any order ID is null, ``NullKeyError`` is raised and nothing is published. Profiling,
    validation and the summary share one scan of the orders; a second scan fetches the top orders.
    """
    orders = source.extract(spark)
    require_columns(
        orders.columns, ["order_id", "customer", "region", "sales", "profit"]
    )
    missing_counts = F.struct(count_missing_per_column(orders))
    max_sales = F.max("sales")
    agg_df = regional_summary(
        orders, missing_counts.alias("_missing"), max_sales.alias("_highest")
    )
    region_stats = collect_or_stage(agg_df, "region-figures")

    row_count, null_counts = _profile(region_stats, orders.columns)
    log.info("extracted %d rows of %s", row_count, orders.schema.simpleString())
    log.info("nulls per column: %s", null_counts)
    if null_counts["order_id"]:
        raise NullKeyError("order_id", null_counts["order_id"], row_count)

    def publish_summary() -> DataFrame:
        ranked = region_stats.drop("_missing", "_highest").orderBy(
            F.desc("total_sales"), "region"
        )
        summary = write_parquet(ranked, join_path(output_dir, SUMMARY_FOLDER))
        summary_table.replace(summary)
        return summary

    def publish_top_orders() -> DataFrame:
        top_sales = region_stats.select("region", F.col("_highest").alias("sales"))
        top_orders = top_order_by_region(orders, top_sales)
        return write_parquet(top_orders, join_path(output_dir, TOP_ORDERS_FOLDER))

    outputs = run_concurrently(spark, [publish_summary, publish_top_orders])
    return RegionalReport(row_count, null_counts, *outputs)


def _profile(
    region_stats: DataFrame, column_names: list[str]
) -> tuple[int, dict[str, int]]:
    """Sum the order counts and per-column missing value counts across regions."""
    count_cols = [
        F.col("order_count"),
        *(F.col("_missing")[name] for name in column_names),
    ]
    row_count, *null_counts = region_stats.agg(
        *(F.zeroifnull(F.sum(col)) for col in count_cols)
    ).first()
    return row_count, dict(zip(column_names, null_counts))
