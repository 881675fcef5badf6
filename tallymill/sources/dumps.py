"""Split a table of daily full snapshots into one DataFrame per date."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import column
from tallymill.operators.snapshots import get_snapshot
from tallymill.staging import stage

SNAPSHOT_DATE = "snapshot_date"

DailySnapshots = dict[datetime.date, DataFrame]

# Copying a table costs about as much as scanning it this many times.
_SCANS_PER_COPY = 3


def split_daily_snapshots(
    snapshots_df: DataFrame, date_col: str = SNAPSHOT_DATE
) -> DailySnapshots:
    """Return each date's snapshot without the date column, in ascending date order.

    If the files are not clustered by date, reading each snapshot would require a full table scan.
    In that case, first stage a copy of the table partitioned by date.
    """
    dated_df = snapshots_df.filter(column(date_col).isNotNull())
    daily_stats = (
        dated_df.select(
            column(date_col).alias("day"), F.spark_partition_id().alias("split")
        )
        .groupBy("day")
        .agg(
            F.count_distinct("split").alias("splits"),
            F.max("split").alias("last_split"),
        )
        .collect()
    )
    num_partitions = 1 + max((row.last_split for row in daily_stats), default=0)
    if sum(row.splits - 1 for row in daily_stats) > _SCANS_PER_COPY * num_partitions:
        dated_df = stage(
            dated_df.hint("rebalance", column(date_col)),
            "daily-dumps",
            partition_by=date_col,
        )
    return {
        row.day: get_snapshot(dated_df, date_col, row.day)
        for row in sorted(daily_stats)
    }
