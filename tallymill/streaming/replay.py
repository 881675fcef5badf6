"""Replay an archived feed log through a streaming job, for backfills and recovery testing."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.streaming.running import StreamRun

DeliveryFn = Callable[[DataFrame, str], None]
StreamJob = Callable[[SparkSession, StreamRun], DataFrame]


def deliver_order_files(feed_log: DataFrame, folder: str) -> None:
    """Append the raw lines to ``folder`` as headerless CSV files."""
    feed_log.select("raw_line").write.mode("append").text(str(folder))


def deliver_feed_log(feed_log: DataFrame, folder: str) -> None:
    """Append the feed log records to ``folder`` as Parquet files."""
    feed_log.write.mode("append").parquet(str(folder))


def replay_feed_log(
    feed_log: DataFrame,
    deliver_fn: DeliveryFn,
    job: StreamJob,
    run: StreamRun,
    waves: int = 2,
) -> DataFrame:
    """Replay the full log in arrival order as ``waves`` batches and return the job's final result.

    After each batch is written, the job resumes from its checkpoint, processes it and stops.
    """
    for batch_df in split_into_batches(feed_log, waves):
        deliver_fn(batch_df, run.input_dir)
        result = job(feed_log.sparkSession, run)
    return result


def split_into_batches(feed_log: DataFrame, waves: int) -> list[DataFrame]:
    """Split the log into contiguous ``line_id`` ranges with roughly equal row counts."""
    line_id = F.col("line_id")
    quantiles = [i / waves for i in range(1, waves)]
    bounds = (
        quantiles
        and feed_log.agg(F.percentile_approx(line_id, quantiles, 100 * waves)).first()[
            0
        ]
    )
    batches, remaining_df = [], feed_log
    for upper_bound in bounds or []:
        batches.append(remaining_df.filter(line_id <= upper_bound))
        remaining_df = feed_log.filter(line_id > upper_bound)
    return [*batches, remaining_df]
