"""Row positions within a partition. Only safe if row order is deterministic across task retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# monotonically_increasing_id stores the row index in this many low bits and the partition ID above.
_ROW_BITS = 33


def row_number_in_partition() -> Column:
    """Return the 1-based row number within the partition, without a window function's buffering."""
    return F.monotonically_increasing_id() % 2**_ROW_BITS + 1


def row_block_id(log2_rows: int) -> Column:
    """Return a block ID shared by up to ``2 ** log2_rows`` consecutive rows of a partition."""
    return F.shiftright(F.monotonically_increasing_id(), log2_rows)
