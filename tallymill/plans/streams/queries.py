"""Streaming jobs that run on a replay of the archived order feed.

Most jobs receive the feed in two batches, with a restart from their checkpoint in between.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.plans.tables import load
from tallymill.session import get_core_count, count_scan_tasks
from tallymill.storage import join_path, generate_run_path
from tallymill.streaming import appending, updating
from tallymill.streaming.customer_trend import run_customer_trend
from tallymill.streaming.replay import (
    DeliveryFn,
    StreamJob,
    deliver_feed_log,
    deliver_order_files,
    replay_feed_log,
)
from tallymill.streaming.running import StreamRun


def stream_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append lines with positive sales to a CSV sink, adding a ``sales_doubled`` column."""
    feed = load(spark, data_dir, "order_feed")
    job = appending.run_order_stream
    return replay_feed_log(
        feed, deliver_order_files, job, _create_stream_run(spark), waves=1
    )


def stream_feed_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the order stream's output by region after restarts with and without new files."""
    run = _create_stream_run(spark)
    job = appending.run_order_stream
    replay_feed_log(load(spark, data_dir, "order_feed"), deliver_order_files, job, run)
    return (
        job(spark, run)
        .groupBy("region")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("sales").alias("total_sales"),
            F.sum("sales_doubled").alias("total_doubled"),
        )
    )


def stream_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the lines dropped by the order stream, with their rejection reasons."""
    return _replay_order_feed(
        spark, data_dir, deliver_feed_log, appending.run_quarantine_stream
    )


def stream_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate order lines, since POS terminals may resend lines and files."""
    # State size is bounded by the archived feed, so it needs no more partitions than the feed.
    num_partitions = max(
        count_scan_tasks(load(spark, data_dir, "order_feed")), get_core_count(spark)
    )
    job = partial(appending.run_distinct_stream, state_partitions=num_partitions)
    return _replay_order_feed(spark, data_dir, deliver_order_files, job)


def stream_region_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each region's running totals against its target."""
    job = partial(
        updating.run_region_progress, targets=load(spark, data_dir, "region_targets")
    )
    return _replay_order_feed(spark, data_dir, deliver_order_files, job)


def stream_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly totals per region by event time (POS write time), including late files."""
    return _replay_order_feed(
        spark, data_dir, deliver_feed_log, updating.run_hourly_sales
    )


def stream_order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a table of current orders, keeping the latest line for each order."""
    return _replay_order_feed(
        spark, data_dir, deliver_feed_log, updating.run_order_upsert
    )


def stream_customer_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each streamed order as up, down or flat relative to the customer's previous order."""
    return _replay_order_feed(spark, data_dir, deliver_feed_log, run_customer_trend)


def _create_stream_run(spark: SparkSession) -> StreamRun:
    base_dir = generate_run_path(spark, "stream")
    return StreamRun(
        *(join_path(base_dir, name) for name in ("input", "output", "checkpoint"))
    )


def _replay_order_feed(
    spark: SparkSession, data_dir: str, delivery_fn: DeliveryFn, job: StreamJob
) -> DataFrame:
    return replay_feed_log(
        load(spark, data_dir, "order_feed"), delivery_fn, job, _create_stream_run(spark)
    )
