"""Operators for tables that hold one full snapshot per day."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import column, columns
from tallymill.sources.literal import create_literal_table

# Dates are compared in blocks that fit in a bigint bitmask. Bit 0 is the date before the block.
_DATES_PER_BLOCK = 61


def list_snapshot_dates(snapshots: DataFrame, date_col: str) -> list[datetime.date]:
    """Return the snapshot dates, oldest first. At most one per day, so they are safe to collect."""
    dates_df = (
        snapshots.select(column(date_col))
        .filter(column(date_col).isNotNull())
        .distinct()
    )
    return sorted(day for (day,) in dates_df.collect())


def get_snapshot(
    snapshots: DataFrame, date_col: str, day: datetime.date | None
) -> DataFrame:
    """Return one day's snapshot without the date column."""
    # Pass the date as a string because PySpark cannot create date literals before the year 1000.
    return snapshots.filter(
        column(date_col) == F.lit(day and day.isoformat()).cast("date")
    ).drop(date_col)


def diff_snapshots(snapshots: DataFrame, date_col: str, key: str) -> DataFrame:
    """Return the keys added, removed or changed in each snapshot since the previous one.

    Keys are compared by their set of distinct rows, so duplicates do not count as changes. Rows
    with a null key are ignored. Instead of joining consecutive snapshots, every distinct row is
    reduced to a bitmask of the dates on which it occurs. An unchanged row thus collapses to one
    entry per block, and a key with many rows is never collected in a single task.
    """
    dates = list_snapshot_dates(snapshots, date_col)
    blocks = [
        dates[i : i + _DATES_PER_BLOCK + 1]
        for i in range(0, len(dates) - 1, _DATES_PER_BLOCK)
    ]
    blocks_df = create_literal_table(
        snapshots.sparkSession, list(enumerate(blocks)), "_block int, _days array<date>"
    )
    date_bits_df = blocks_df.select(
        "_block", F.posexplode("_days").alias("_place", date_col)
    ).withColumn("_bit", F.expr("shiftleft(1L, _place)"))

    data_cols = [name for name in snapshots.columns if name != date_col]
    presence_mask = F.col("_occurs")
    masks_df = (
        snapshots.filter(column(key).isNotNull())
        .join(F.broadcast(date_bits_df), date_col)
        .groupBy("_block", *columns(data_cols))
        .agg(F.bit_or("_bit").alias("_occurs"))
        .groupBy("_block", column(key))
        .agg(
            F.bit_or(presence_mask).alias("_present"),
            F.bit_or(presence_mask.bitwiseXOR(F.shiftleft(presence_mask, 1))).alias(
                "_differs"
            ),
        )
    )

    bit_index = F.col("_place")
    change_kind = (
        F.when(F.bit_get("_present", bit_index - 1) == 0, "added")
        .when(F.bit_get("_present", bit_index) == 0, "removed")
        .otherwise("changed")
    )
    return (
        masks_df.join(F.broadcast(date_bits_df.filter(bit_index > 0)), "_block")
        .filter(F.bit_get("_differs", bit_index) == 1)
        .select(column(date_col), column(key), change_kind.alias("change_kind"))
    )


def latest_versions(
    versions: DataFrame, key: str, precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate to the latest row per key by ``last_seen``, with the earliest ``first_seen``.

    All other columns come from that latest row. Ties are broken by the highest ``precedence``
    values, with nulls lowest. The result can be combined with new rows and deduplicated again.
    """
    data_cols = [name for name in versions.columns if name not in (key, "first_seen")]
    row_struct = F.struct(
        columns(dict.fromkeys(["last_seen", *precedence, *data_cols]))
    )
    return (
        versions.groupBy(column(key))
        .agg(F.max(row_struct).alias("_row"), F.min("first_seen").alias("first_seen"))
        .select(column(key), "first_seen", "_row.*")
        .select(columns(versions.columns))
    )
