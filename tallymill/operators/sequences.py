"""Row numbers, lag/lead values and run lengths within ordered groups of any size."""

from collections.abc import Collection, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import Names, as_names, ascending, column, columns
from tallymill.operators.slicing import LOWER_CUT, Slices, slice_groups


def with_sequence_columns(
    df: DataFrame,
    by: Names,
    order: Names,
    *,
    number: str | None = None,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add ``lag``, ``lead`` and ``row_number`` columns, splitting skewed groups across tasks.

    Rows are sorted ascending with nulls first, and ``order`` must be unique within a group.
    ``previous`` (lag) and ``following`` (lead) map output column names to source columns.
    ``number`` names the column for the 1-based row number.

    The rows are shuffled once. ``following`` and ``number`` share one additional scan.
    """
    previous, following = previous or {}, following or {}
    slices = build_sequence_slices(df, by, order, previous=previous)
    slice_window = slices.within()
    boundaries = F.col("_edges")
    windowed_df = slices.rows.withColumns(
        {
            name: F.lead(column(source)).over(slice_window)
            for name, source in following.items()
        }
        | {"_place": F.row_number().over(slice_window)}
    )

    is_slice_end = F.col("_place") == boundaries["rows"]
    adjusted_cols = [
        F.when(is_slice_end, boundaries["next_row"][source])
        .otherwise(column(name))
        .alias(name)
        for name, source in following.items()
    ]
    if number:
        adjusted_cols.append(
            (F.col("_place") + F.zeroifnull(boundaries["rows_before"])).alias(number)
        )
    if adjusted_cols:
        windowed_df = slices.with_summaries(
            windowed_df, _compute_slice_boundaries(slices, following.values())
        )
    return windowed_df.select(*columns([*df.columns, *previous]), *adjusted_cols)


def build_sequence_slices(
    df: DataFrame, by: Names, order: Names, *, previous: Mapping[str, str] | None = None
) -> Slices:
    """Return reusable slices with the ``previous`` (lag) columns of ``with_sequence_columns``."""
    previous = previous or {}
    sort_keys = [ascending(name) for name in as_names(order)]
    slices = slice_groups(df, as_names(by), sort_keys, carried=previous.values())

    def build_lag(source: str) -> Column:
        # A slice's first row defaults to the lower boundary. F.lag only accepts a constant default.
        lag = F.call_function("lag", column(source), F.lit(1), F.col(LOWER_CUT)[source])
        return lag.over(slices.within())

    lag_cols = {name: build_lag(source) for name, source in previous.items()}
    return replace(slices, rows=slices.rows.withColumns(lag_cols))


def summarize_runs(
    slices: Slices,
    in_run: Column,
    longest_run_col: str,
    count_conditions: Mapping[str, Column],
) -> DataFrame:
    """Return the length of each group's longest run of consecutive rows that satisfy ``in_run``.

    ``count_conditions`` maps extra output columns to conditions counted in the same pass. The
    rows are not shuffled again: runs are measured per slice and then merged across slices.
    """
    row_number = F.col("_place")
    last_break = F.col("_last_break")
    running_window = slices.within().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    slice_stats_df = (
        slices.rows.withColumn("_place", F.row_number().over(slices.within()))
        .withColumn(
            "_last_break",
            F.max(F.when(~in_run.eqNullSafe(True), row_number)).over(running_window),
        )
        .groupBy(slices.grouping())
        .agg(
            F.count("*").alias("_rows"),
            F.count_if(last_break.isNull()).alias("_opening_run"),
            F.max(row_number - last_break).alias("_inner_run"),
            F.max(last_break).alias("_last_break"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
    )

    # A slice's leading run starts after the last break in the preceding slices.
    row_offset = F.col("_rows_before")
    previous_break = F.zeroifnull(F.max(row_offset + last_break).over(slices.earlier()))
    return (
        slice_stats_df.withColumn("_rows_before", slices.sum_earlier(F.col("_rows")))
        .withColumn("_joined_run", row_offset - previous_break + F.col("_opening_run"))
        .groupBy(columns(slices.keys))
        .agg(
            *(F.sum(column(name)).alias(name) for name in count_conditions),
            F.max(F.greatest("_inner_run", "_joined_run")).alias(longest_run_col),
        )
    )


def _compute_slice_boundaries(slices: Slices, lead_cols: Collection[str]) -> DataFrame:
    """Return each slice's row count, its offset, and the ``lead_cols`` of the row after it."""
    aggregates = {"_rows": F.count("*")}
    fields = [
        F.col("_rows").alias("rows"),
        slices.sum_earlier(F.col("_rows")).alias("rows_before"),
    ]
    if lead_cols:
        # Structs compare field by field, so with the sort columns first, min picks the first row.
        names = dict.fromkeys([*(key.name for key in slices.order), *lead_cols])
        aggregates["_first_row"] = F.min(F.struct(columns(names)))
        fields.append(F.lead("_first_row").over(slices.across()).alias("next_row"))
    return slices.summarize(**aggregates).select(
        *slices.grouping(), F.struct(fields).alias("_edges")
    )
