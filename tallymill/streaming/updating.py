"""Streaming jobs that incrementally update a persisted table.

Each micro-batch is aggregated and merged under its batch ID. All state lives in the table rather
than on the executors, so no watermark is needed and late-arriving files are always included.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.analytics.totals import with_attainment
from tallymill.sinks.merged_table import CombineFn, MergedTable
from tallymill.streaming.order_lines import (
    filter_valid_orders,
    get_valid_log_records,
    read_feed_log_stream,
    read_order_stream,
)
from tallymill.streaming.running import StreamRun


def run_region_progress(
    spark: SparkSession, run: StreamRun, targets: DataFrame
) -> DataFrame:
    """Maintain running totals by region from CSV files and return them with target attainment."""
    orders = filter_valid_orders(read_order_stream(spark, run))
    return with_attainment(_maintain_running_totals(orders, run, ["region"]), targets)


def run_hourly_sales(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Maintain and return feed log totals by region and event-time hour (``written_at``)."""
    orders = get_valid_log_records(read_feed_log_stream(spark, run))
    orders_with_hour = orders.withColumn(
        "hour_start", _truncate_to_hour(F.col("written_at"))
    )
    return _maintain_running_totals(orders_with_hour, run, ["hour_start", "region"])


def run_order_upsert(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Upsert feed log records by ``order_id`` and return the latest version of each order.

    ``versions`` counts an order's valid lines. Lines with a null ``order_id`` are ignored.
    """
    updates = (
        get_valid_log_records(read_feed_log_stream(spark, run))
        .filter(F.col("order_id").isNotNull())
        .select("order_id", "customer", "region", "sales", "line_id")
        .withColumn("versions", F.lit(1).cast("bigint"))
    )
    return _merge_stream_into_table(updates, run, _get_latest_orders)


def _merge_stream_into_table(
    rows: DataFrame, run: StreamRun, combine_fn: CombineFn
) -> DataFrame:
    table = MergedTable(run.output_dir, rows.schema, combine_fn)
    run.execute(rows.writeStream.foreachBatch(table.merge))
    return table.read(rows.sparkSession)


def _maintain_running_totals(
    orders: DataFrame, run: StreamRun, keys: list[str]
) -> DataFrame:
    metrics = orders.select(
        *keys,
        F.lit(1).cast("bigint").alias("order_count"),
        F.col("sales").alias("total_sales")
    )
    return _merge_stream_into_table(metrics, run, partial(_aggregate_totals, keys=keys))


def _aggregate_totals(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(keys).agg(
        *(F.sum(c).alias(c) for c in ("order_count", "total_sales"))
    )


def _get_latest_orders(rows: DataFrame) -> DataFrame:
    latest = F.max(F.struct("line_id", "customer", "region", "sales"))
    return (
        rows.groupBy("order_id")
        .agg(latest.alias("latest"), F.sum("versions").alias("versions"))
        .select("order_id", "latest.*", "versions")
    )


def _truncate_to_hour(timestamp: Column) -> Column:
    # date_trunc converts via the session time zone, which would shift timestamps in a DST gap.
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )
