"""Range partitioning of skewed groups into slices that are small enough for one task.

One customer or region may account for a third of a table, and a window function would process all
of it in one task. A bounded sample identifies the skewed groups and their slice boundaries. The
sample only affects partitioning: every row is kept, and no result depends on it.

For example, to number the rows of a group with boundaries at rows c and g::

    row                  a b c | d e f g | h i
    slice                0 0 0 | 1 1 1 1 | 2 2
    row number in slice  1 2 3 | 1 2 3 4 | 1 2    window function, in three tasks
    row offset           0 0 0 | 3 3 3 3 | 7 7    from the slice sizes, broadcast
    row number in group  1 2 3 | 4 5 6 7 | 8 9
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallymill.functions.columns import SortKey, column, columns, sort_order
from tallymill.operators.matching import join_on
from tallymill.settings import MIN_PIECE_ROWS, get_split_count

SLICE = "_slice"
LOWER_CUT = "_lower_cut"
UPPER_CUT = "_upper_cut"

_BOUNDARIES_COL = "_cuts"
_SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class Slices:
    """A table whose skewed groups are split into at most ``count`` slices each.

    ``rows`` is the input plus helper columns, which are null for unsplit groups. ``SLICE`` is the
    0-based slice ID within a group. The boundaries are rows of the table: ``LOWER_CUT`` is the row
    just before the slice, and ``UPPER_CUT`` is its last row, or null in a group's final slice.

    A window function is evaluated per slice and then adjusted using either the boundaries or
    summaries of the other slices. Summaries have one row per slice, so they are safe to broadcast.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[SortKey]
    count: int

    def grouping(self) -> list[Column]:
        """Return the columns that identify a slice."""
        return columns([*self.keys, SLICE])

    def within(self) -> WindowSpec:
        """Return the window over the ordered rows of one slice."""
        return Window.partitionBy(self.grouping()).orderBy(sort_order(self.order))

    def across(self) -> WindowSpec:
        """Return the window over one group's slices, for a table with one row per slice."""
        return Window.partitionBy(columns(self.keys)).orderBy(SLICE)

    def earlier(self) -> WindowSpec:
        """Return the ``across`` window with its frame limited to the preceding slices."""
        return self.across().rowsBetween(Window.unboundedPreceding, -1)

    def sum_earlier(self, value: Column) -> Column:
        """Sum a summary column over the preceding slices, returning 0 if there are none."""
        return F.zeroifnull(F.sum(value).over(self.earlier()))

    def presorted(self, df: DataFrame) -> DataFrame:
        """Presort each partition by the first non-string key, before a window over large slices.

        This uses a fast radix sort and leaves little work for the window's much slower
        multi-column sort.
        """
        keys = (
            k
            for k in self.order
            if not isinstance(df.schema[k.name].dataType, StringType)
        )
        return df.sortWithinPartitions(next(keys, self.order[0]).expression())

    def cut_rows(self) -> DataFrame:
        """Return the rows of the groups that were split."""
        return self.rows.filter(F.col(_BOUNDARIES_COL).isNotNull())

    def summarize(self, **aggregates: Column) -> DataFrame:
        """Compute the named aggregates for each slice of the groups that were split."""
        agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
        return self.cut_rows().groupBy(self.grouping()).agg(*agg_exprs)

    def with_summaries(self, df: DataFrame, summaries: DataFrame) -> DataFrame:
        """Broadcast-join each row to its slice's summary; rows of unsplit groups get nulls."""
        return join_on(df, F.broadcast(summaries), [*self.keys, SLICE], "left")


def slice_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[SortKey],
    pieces: int | None = None,
    carried: Iterable[str] = (),
) -> Slices:
    """Split groups larger than ``1 / pieces`` of the table into slices of about that size.

    Without keys the table is one group. Rows that tie on all sort keys share a slice, so end
    ``order`` with a unique column. Boundary rows contain the sort and ``carried`` columns.
    """
    spark = df.sparkSession
    sample_df, stride = _sample_rows(df, get_split_count(spark, pieces))
    boundaries_df = _select_boundary_rows(sample_df, stride, keys, order, carried)
    arrow_table = boundaries_df.toArrow()
    max_boundaries = (
        pc.max(pc.list_value_length(arrow_table[_BOUNDARIES_COL])).as_py() or 0
    )
    boundaries_df = spark.createDataFrame(arrow_table, boundaries_df.schema)
    if keys:
        joined_df = join_on(df, F.broadcast(boundaries_df), keys, "left")
    else:
        joined_df = df.withColumn(_BOUNDARIES_COL, boundaries_df.scalar())
    return Slices(
        _with_slice_id(joined_df, order, max_boundaries),
        keys,
        order,
        max_boundaries + 1,
    )


def _sample_rows(df: DataFrame, pieces: int) -> tuple[DataFrame, int]:
    """Return a bounded sample and the number of sampled rows per slice."""
    row_count = df.count()
    min_rows = MIN_PIECE_ROWS.get(df.sparkSession)
    if row_count < 2 * min_rows:
        return df.filter(F.lit(False)), 1
    rows_per_slice = max(min_rows, math.ceil(row_count / pieces))
    stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
    return df.sample(stride / rows_per_slice, seed=0), stride


def _select_boundary_rows(
    sample_df: DataFrame,
    stride: int,
    keys: Sequence[str],
    order: Sequence[SortKey],
    carried: Iterable[str],
) -> DataFrame:
    """Return each skewed group with a sorted array of its slices' upper boundary rows."""
    row_number = F.row_number().over(
        Window.partitionBy(columns(keys)).orderBy(sort_order(order))
    )
    row_struct = F.struct(
        columns(dict.fromkeys([*(key.name for key in order), *carried]))
    )
    return (
        sample_df.select(
            *columns(keys), row_number.alias("_place"), row_struct.alias("_row")
        )
        .filter(F.col("_place") % stride == 0)
        .groupBy(columns(keys))
        .agg(
            F.sort_array(F.collect_list(F.struct("_place", "_row")))["_row"].alias(
                _BOUNDARIES_COL
            )
        )
    )


def _with_slice_id(
    df: DataFrame, order: Sequence[SortKey], max_boundaries: int
) -> DataFrame:
    """Add each row's slice ID and bounds, using binary search to count the preceding boundaries.

    The search is unrolled into projections so that it stays in generated code, where the array
    is read in place rather than copied into every row.

    Each step references the previous one several times, and Spark traces a join key or filter
    through projections by alias substitution, which would take memory exponential in the number
    of steps. Passing the result through a single-row generator stops the substitution.
    """
    boundaries = F.col(_BOUNDARIES_COL)
    slice_id = F.col(SLICE)
    df = df.withColumn(SLICE, F.when(boundaries.isNotNull(), 0))
    for power in reversed(range(max_boundaries.bit_length())):
        candidate = slice_id + (1 << power)
        is_after = (candidate <= F.array_size(boundaries)) & _is_after_boundary(
            F.get(boundaries, candidate - 1), order
        )
        df = df.withColumn(SLICE, F.when(is_after, candidate).otherwise(slice_id))
    df = df.withColumn(SLICE, F.explode_outer(F.array(slice_id)))
    return df.withColumns(
        {
            LOWER_CUT: F.get(boundaries, slice_id - 1),
            UPPER_CUT: F.get(boundaries, slice_id),
        }
    )


def _is_after_boundary(boundary: Column, order: Sequence[SortKey]) -> Column:
    """Check whether the row sorts after ``boundary``, swapping operands for descending keys."""
    left = [boundary[key.name] if key.descending else column(key.name) for key in order]
    right = [
        column(key.name) if key.descending else boundary[key.name] for key in order
    ]
    return F.struct(left) > F.struct(right)
