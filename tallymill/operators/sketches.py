"""Approximate aggregations that shuffle only fixed-size, mergeable sketches instead of rows."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import Names, as_names, column, columns
from tallymill.session import session_settings
from tallymill.staging import stage

# Per-partition sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 256
# This many distinct-count sketches of the default size take 32 MB.
_SKETCH_AGG_CONF = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": 4096}


def approx_distinct(value: Column, log2_buckets: int = 14) -> Column:
    """Return an aggregate that estimates the number of distinct non-null values with HyperLogLog.

    The default size has a standard error of 0.8 percent and is nearly exact for small groups.
    """
    # Hash first to support any type and to count empty strings, which the sketch would skip.
    hashed = F.when(value.isNotNull(), F.xxhash64(value))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, log2_buckets))


def aggregate_sketches(df: DataFrame, by: Names, **aggregates: Column) -> DataFrame:
    """Compute named aggregates per group, including sketch-based ones.

    Above 128 groups per task, Spark falls back to sort-based aggregation, which is several times
    slower. The result is therefore materialized eagerly under a higher fallback threshold.
    """
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    with session_settings(df.sparkSession, _SKETCH_AGG_CONF):
        return stage(
            df.groupBy(columns(as_names(by))).agg(*agg_exprs), "sketch-figures"
        )


def approx_quantiles(
    df: DataFrame,
    by: Names,
    value: str,
    quantiles: Mapping[str, float],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Return each group's ``<value>_count`` and a column for each of the named quantiles.

    Each estimate is a value from the group whose rank is off by at most ``rank_error * count``.
    """
    keys = columns(as_names(by))
    estimates = F.percentile_approx(
        column(value).cast("double"),
        list(quantiles.values()),
        math.ceil(1 / rank_error),
    )
    return (
        df.groupBy(keys)
        .agg(F.count(column(value)).alias("_count"), estimates.alias("_estimates"))
        .select(
            *keys,
            F.col("_count").alias(f"{value}_count"),
            *(
                F.get("_estimates", index).alias(name)
                for index, name in enumerate(quantiles)
            ),
        )
    )


def approx_frequent(
    df: DataFrame,
    value: str,
    min_share: float,
    tolerance: float,
    count: str = "approx_count",
) -> DataFrame:
    """Find the heavy hitters: values that occur in at least ``min_share`` of the non-null rows.

    No value with a share below ``min_share - tolerance`` is returned, and each count is off by at
    most ``tolerance`` times the row count. These bounds are guaranteed regardless of row order.
    """
    if not 0 < tolerance < min_share <= 1:
        raise ValueError("expected 0 < tolerance < min_share <= 1")
    # A frequent-items sketch with m counters is off by at most 3.5 / m of the row count.
    max_items_tracked = math.ceil(7 / tolerance)
    top_k = math.ceil(1 / (min_share - tolerance))
    merge_exprs = [
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("rows").alias("rows"),
    ]
    return (
        df.filter(column(value).isNotNull())
        .select(
            column(value).alias("item"),
            (F.spark_partition_id() % _MERGE_GROUPS).alias("part"),
        )
        .groupBy("part")
        .agg(
            F.expr(f"approx_top_k_accumulate(item, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
        # Unlike a global aggregation, a grouped one yields no row to estimate on empty input.
        .groupBy(F.col("part") >= 0)
        .agg(*merge_exprs)
        .select(F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")), "rows")
        .filter(F.col("count") >= F.col("rows") * (min_share - tolerance / 2))
        .select(F.col("item").alias(value), F.col("count").alias(count))
    )
