"""Backfill jobs that process a table of daily snapshots one ``snapshot_date`` at a time."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.errors import NullKeyError
from tallymill.functions.columns import Schema
from tallymill.jobs.daily import (
    run_daily_enrichment,
    run_daily_summary,
    verify_daily_enrichment,
)
from tallymill.operators.snapshots import latest_versions
from tallymill.session import run_concurrently
from tallymill.sinks.merged_table import MergedTable
from tallymill.sinks.partitioned import dated_folder
from tallymill.sources.dumps import SNAPSHOT_DATE, DailySnapshots, split_daily_snapshots
from tallymill.sources.literal import create_literal_table
from tallymill.sources.tables import Table

log = logging.getLogger(__name__)

LOADED, BLOCKED = "loaded", "blocked"
# Tiebreaker columns for duplicate order IDs within a snapshot; the highest-sorting row is kept.
_PRECEDENCE = ("sales", "profit", "order_date", "customer", "region", "category")


def backfill_summaries(
    spark: SparkSession, snapshots: DailySnapshots, base: str
) -> list[str]:
    """Run the daily summary for each snapshot from ``split_daily_snapshots``; return the run dates.

    The runs write to separate outputs, so they execute concurrently.
    """
    runs = {day.isoformat(): orders for day, orders in snapshots.items()}
    run_concurrently(
        spark, [partial(run_daily_summary, runs[day], base, day) for day in runs]
    )
    return list(runs)


def read_summaries(
    spark: SparkSession, base: str, run_dates: list[str], schema: Schema
) -> DataFrame:
    """Read the summaries for the given dates into one DataFrame with a ``run_date`` column."""
    df = _read_runs(spark, base, run_dates, schema)
    return df.select(_folder_name(1).alias("run_date"), "*").drop("_file")


def backfill_enrichment(
    snapshots: DataFrame, target: Table, base: str, *, retries: int = 1
) -> DataFrame:
    """Run and verify the daily enrichment for every snapshot, oldest first.

    A date with null order IDs is marked blocked and writes nothing; later dates still run. Any
    other failure is retried up to ``retries`` times. Returns one row per date with its status and
    the final counts for its output directory and the target table.
    """
    spark, runs = snapshots.sparkSession, []
    for day, orders in split_daily_snapshots(snapshots).items():
        run_date = day.isoformat()
        try:
            _load_with_retries(orders, target, base, run_date, retries)
            runs.append((run_date, LOADED, 0))
        except NullKeyError as error:
            log.warning("the run of %s is blocked: %s", run_date, error)
            runs.append((run_date, BLOCKED, error.null_count))
    return _build_backfill_report(spark, runs, target, base)


def upsert_snapshots(snapshots: DataFrame, folder: str) -> DataFrame:
    """Upsert the snapshots, oldest first, into a table holding each order's latest version.

    Orders absent from later snapshots are retained. ``first_seen`` and ``last_seen`` are the first
    and last snapshot dates containing the order. Rows with a null order ID are skipped, and their
    count is logged.
    """
    spark = snapshots.sparkSession
    snapshot_date = F.col(SNAPSHOT_DATE)
    null_key_count = snapshots.filter(F.col("order_id").isNull()).count()
    level = logging.WARNING if null_key_count else logging.INFO
    log.log(level, "skipped %d rows with no order_id", null_key_count)

    versions = snapshots.filter(F.col("order_id").isNotNull()).withColumns(
        {"first_seen": snapshot_date, "last_seen": snapshot_date}
    )
    deduplicate = partial(latest_versions, key="order_id", precedence=_PRECEDENCE)
    table = MergedTable(folder, versions.drop(SNAPSHOT_DATE).schema, deduplicate)
    daily_snapshots = split_daily_snapshots(versions)
    for day, snapshot_df in daily_snapshots.items():
        table.merge(snapshot_df, day.toordinal(), compact=day == max(daily_snapshots))
    return table.read(spark)


def _load_with_retries(
    orders: DataFrame, target: Table, base: str, run_date: str, retries: int
) -> None:
    for retries_left in reversed(range(retries + 1)):
        try:
            run_daily_enrichment(orders, target, base, run_date)
            verify_daily_enrichment(orders, target, base, run_date)
            return
        except NullKeyError:
            raise
        except Exception as error:
            if not retries_left:
                raise
            log.warning("the run of %s stopped and is repeated: %s", run_date, error)


def _build_backfill_report(
    spark: SparkSession, runs: list[tuple], target: Table, base: str
) -> DataFrame:
    loaded_dates = [run_date for run_date, status, _ in runs if status == LOADED]
    folder_counts = (
        _read_runs(spark, base, loaded_dates, "run_date string")
        .groupBy("_file")
        .count()
        .groupBy(_folder_name(2).alias("run_date"))
        .agg(
            F.sum("count").alias("folder_rows"),
            F.count_distinct(_folder_name(1)).alias("region_folders"),
        )
    )
    target_df = (
        target.read(spark)
        if loaded_dates
        else create_literal_table(spark, [], "run_date string")
    )
    table_counts = target_df.groupBy("run_date").agg(F.count("*").alias("table_rows"))
    return (
        create_literal_table(
            spark, runs, "run_date string, status string, null_order_ids bigint"
        )
        .join(folder_counts, "run_date", "left")
        .join(table_counts, "run_date", "left")
        .fillna(0)
    )


def _read_runs(
    spark: SparkSession, base: str, run_dates: list[str], schema: Schema
) -> DataFrame:
    """Recursively read the run date directories, adding each row's source path as ``_file``."""
    if not run_dates:
        return create_literal_table(spark, [], schema).withColumn("_file", F.lit(""))
    paths = [dated_folder(base, run_date) for run_date in run_dates]
    df = spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
    return df.withColumn("_file", F.col("_metadata.file_path"))


def _folder_name(levels_up: int) -> Column:
    return F.split_part("_file", F.lit("/"), F.lit(-1 - levels_up))
