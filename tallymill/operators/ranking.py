"""Ranking, per-group maximum and top-k operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import (
    Names,
    SortKey,
    as_names,
    ascending,
    column,
    columns,
    sort_order,
)
from tallymill.operators.joins import lookup_join
from tallymill.operators.matching import join_on
from tallymill.operators.slicing import LOWER_CUT, UPPER_CUT, Slices, slice_groups


def rank_rows(
    df: DataFrame,
    by: Names,
    value: SortKey,
    tiebreak: Names,
    *,
    rank: str = "rank",
    dense_rank: str = "dense_rank",
    number: str = "row_no",
) -> DataFrame:
    """Add ``rank``, ``dense_rank`` and ``row_number``, splitting skewed groups across tasks.

    The ranks depend only on ``value``. ``tiebreak`` must be unique within a group: it makes the
    row numbers deterministic and lets a large run of ties be spread over several tasks.
    """
    order = [value, *(ascending(name) for name in as_names(tiebreak))]
    slices = slice_groups(df, as_names(by), order)
    rank_window = Window.partitionBy(slices.grouping()).orderBy(value.expression())
    local_ranks_df = (
        slices.rows.repartition(*slices.grouping())
        .transform(slices.presorted)
        # Apply the window with the full sort order first so the rank window can reuse its sort.
        .withColumn("_number", F.row_number().over(slices.within()))
        .withColumn("_rank", F.rank().over(rank_window))
        .withColumn("_dense_rank", F.dense_rank().over(rank_window))
    )

    row_offset = F.zeroifnull("_rows_before")
    continued_rank = F.when(F.col("_rank") == 1, F.col("_continued_rank"))
    return slices.with_summaries(
        local_ranks_df, _compute_rank_offsets(slices, value)
    ).select(
        *columns(df.columns),
        F.coalesce(continued_rank, row_offset + F.col("_rank")).alias(rank),
        (F.zeroifnull("_values_before") + F.col("_dense_rank")).alias(dense_rank),
        (row_offset + F.col("_number")).alias(number),
    )


def get_group_max(df: DataFrame, by: Names, value: str) -> DataFrame:
    """Return the maximum ``value`` per group, or null if all the group's values are null."""
    return df.groupBy(columns(as_names(by))).agg(F.max(column(value)).alias(value))


def filter_to_group_max(
    df: DataFrame, max_df: DataFrame, *, stored: bool = True
) -> DataFrame:
    """Keep the rows that match their group's maximum from ``get_group_max``, including ties.

    Equivalent to filtering on rank 1 with nulls tied and ranked last, but needs no sort.

    A ``stored`` table is not shuffled. Pass False if ``df`` is the result of an aggregation: both
    sides then reuse its shuffle, and Spark picks the join strategy from their runtime sizes.
    """
    join = lookup_join if stored else join_on
    return join(df, max_df, max_df.columns, "left_semi", match_nulls=True)


def get_top_k_rows(
    df: DataFrame, k: int, order: Sequence[SortKey], position_col: str = "place"
) -> DataFrame:
    """Return the first ``k`` rows in the given sort order, numbered from 1.

    Each task keeps its local top ``k`` rows, which avoids a full sort or shuffle.
    """
    sort_cols = sort_order(order)
    row_number = F.row_number().over(Window.orderBy(sort_cols)).cast("bigint")
    return df.orderBy(sort_cols).limit(k).withColumn(position_col, row_number)


def _compute_rank_offsets(slices: Slices, value: SortKey) -> DataFrame:
    """Count the rows and distinct values that precede each slice.

    If a slice starts with the last value of the previous slice, ``_continued_rank`` is the rank
    of that value's first occurrence.
    """
    value_col = column(value.name)
    lower = F.col(LOWER_CUT)
    upper = F.col(UPPER_CUT)
    summaries = slices.summarize(
        _rows=F.count("*"),
        _values=F.count_distinct(value_col) + F.bool_or(value_col.isNull()).cast("int"),
        _shared=F.bool_or(
            lower.isNotNull() & value_col.eqNullSafe(lower[value.name])
        ).cast("int"),
        _closing_ties=F.count_if(value_col.eqNullSafe(upper[value.name])),
    ).withColumn("_rows_before", slices.sum_earlier(F.col("_rows")))

    shared = F.col("_shared")
    new_value_count = F.col("_values") - shared
    last_rank = F.col("_rows_before") + F.col("_rows") - F.col("_closing_ties") + 1
    previous_rank = F.max(F.when(new_value_count > 0, last_rank)).over(slices.earlier())
    return summaries.select(
        *slices.grouping(),
        "_rows_before",
        (slices.sum_earlier(new_value_count) - shared).alias("_values_before"),
        F.when(shared == 1, previous_rank).alias("_continued_rank"),
    )
