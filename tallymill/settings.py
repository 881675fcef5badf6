"""Size thresholds that tune physical plans without affecting results.

Each is a regular Spark setting, so it can be passed to ``spark-submit --conf`` or changed on a
running session.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tallymill.session import get_shuffle_parallelism

# Splits are hash-partitioned, so using several per task reduces skew from hash collisions.
_SPLITS_PER_TASK = 4
# Caps the broadcast metadata for skewed groups: one entry per split, regardless of table size.
_MAX_SPLITS = 50_000


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark setting with a default value."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the session's value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# A lookup table is broadcast only if its measured size is within both limits.
BROADCAST_ROWS = IntSetting("spark.tallymill.broadcast.maxRows", 50_000)
BROADCAST_BYTES = IntSetting("spark.tallymill.broadcast.maxBytes", 32 * 1024 * 1024)

# Minimum number of rows per split of a skewed group.
MIN_PIECE_ROWS = IntSetting("spark.tallymill.skew.minPieceRows", 5_000)

# Number of records per block when distributing a source file across tasks.
BLOCK_RECORDS = IntSetting("spark.tallymill.deliveries.blockRecords", 2_000)

# Maximum remaining distinct amounts for a single task to finish computing a group's size tiers.
TIER_FOLD_AMOUNTS = IntSetting("spark.tallymill.tiers.maxFoldAmounts", 50_000)


def get_split_count(spark: SparkSession, requested_splits: int | None = None) -> int:
    """Return the number of equal-sized splits per table to use when splitting skewed groups."""
    return min(
        requested_splits or _SPLITS_PER_TASK * get_shuffle_parallelism(spark),
        _MAX_SPLITS,
    )
