"""Exact per-group order statistics, such as the median and trimmed mean.

Spark's built-in ``median`` and ``percentile`` hold all of a group's distinct values in one task.
This module instead computes value counts in one scan and derives each value's rank range from a
cumulative sum over slices of the group. A regular aggregation over those ranges gives the result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import ascending, column, columns
from tallymill.operators.slicing import slice_groups
from tallymill.staging import stage


@dataclass(frozen=True)
class ValueRun:
    """A run of equal values at ranks ``first`` to ``last`` in a sorted group of ``size`` values."""

    value: Column
    first: Column
    last: Column
    size: Column

    def mean_between(self, start: Column, end: Column) -> Column:
        """Return an aggregate for the mean value at 1-based ranks ``start`` through ``end``."""
        overlap = F.least(self.last, end) - F.greatest(self.first, start) + 1
        weight = F.when(overlap > 0, overlap)
        total = F.sum(self.value * weight.cast("decimal(19,0)"))
        return total.cast("double") / F.sum(weight)


@dataclass(frozen=True)
class OrderStatistic:
    """A named aggregate over the ``ValueRun`` rows of a group."""

    name: str
    expression: Callable[[ValueRun], Column]


def median() -> OrderStatistic:
    """Build an exact median, averaging the two middle values when the count is even."""

    def compute_median(run: ValueRun) -> Column:
        return run.mean_between(
            _floor_divide(run.size + 1, 2), _floor_divide(run.size, 2) + 1
        )

    return OrderStatistic("median", compute_median)


def trimmed_mean(share: float = 0.1, name: str = "trimmed_mean") -> OrderStatistic:
    """Build a trimmed mean that excludes ``floor(share * n)`` values from each tail."""
    if not 0 <= share < 0.5:
        raise ValueError(
            f"the share to trim must be at least 0 and below 0.5, not {share}"
        )
    fraction = Fraction(share).limit_denominator(10_000)

    def compute_trimmed_mean(run: ValueRun) -> Column:
        trim_count = _floor_divide(run.size * fraction.numerator, fraction.denominator)
        return run.mean_between(trim_count + 1, run.size - trim_count)

    return OrderStatistic(name, compute_trimmed_mean)


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    statistics: Mapping[str, OrderStatistic],
) -> DataFrame:
    """Return one row per group with a column for each statistic. Null values are skipped."""
    count = F.col("_count")
    counts_df = df.groupBy(columns([*keys, value_col])).agg(
        F.count(column(value_col)).alias("_count")
    )
    slices = slice_groups(
        stage(counts_df, "value-counts"), keys, [ascending(value_col)]
    )
    offsets = slices.summarize(_count=F.sum(count)).select(
        *slices.grouping(),
        slices.sum_earlier(count).alias("_before"),
        F.sum(count).over(Window.partitionBy(columns(keys))).alias("_group_size"),
    )
    running_window = slices.within().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    slice_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    runs = slices.rows.withColumns(
        {
            "_end": F.sum(count).over(running_window),
            "_slice_size": F.sum(count).over(slice_window),
        }
    )

    last_rank = F.col("_end") + F.zeroifnull("_before")
    run = ValueRun(
        column(value_col),
        last_rank - count + 1,
        last_rank,
        F.coalesce("_group_size", "_slice_size"),
    )
    exprs = [
        statistic.expression(run).alias(name) for name, statistic in statistics.items()
    ]
    return slices.with_summaries(runs, offsets).groupBy(columns(keys)).agg(*exprs)


def _floor_divide(count: Column, divisor: int) -> Column:
    return F.call_function("div", count, F.lit(divisor))
