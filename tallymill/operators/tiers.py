"""Size tiers computed by repeatedly filtering to above-average values until none remain."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import Names, as_names, column, columns
from tallymill.functions.missing import finite, is_floating
from tallymill.functions.money import mean_of
from tallymill.operators.joins import lookup_join
from tallymill.settings import TIER_FOLD_AMOUNTS
from tallymill.staging import collect_or_stage, stage


def compute_above_average_tiers(df: DataFrame, by: Names, value: str) -> DataFrame:
    """Return each group's tiers as ``tier``, ``row_count``, ``lowest`` and ``mean``.

    Tier 1 contains all the group's values, and each later tier contains those strictly above the
    previous tier's exact mean. The table is scanned once to count each distinct amount. Tiers
    are then computed in distributed passes over those counts while any group has too many
    distinct amounts for one task, and the remaining tiers are computed in a single pass.

    Floating-point amounts are not rounded, and their means have the precision of a sum of doubles.
    """
    keys = as_names(by)
    amount = column(value)
    if is_floating(df.schema[value].dataType):
        amount = finite(amount).cast("double")
    counts_df = df.groupBy(*columns(keys), amount.alias("_amount")).agg(
        F.count("*").alias("_copies")
    )
    remaining_df = stage(counts_df.filter(F.col("_amount").isNotNull()), "tier-amounts")

    fold_limit = TIER_FOLD_AMOUNTS.get(df.sparkSession)
    tier_dfs = []
    distinct_count = F.count("*").alias("_amounts")
    while True:
        stats_df = remaining_df.groupBy(columns(keys)).agg(
            _aggregate_tier_stats().alias("_tier"), distinct_count
        )
        tier_df = collect_or_stage(stats_df, "tier")
        if tier_df.filter(F.col("_amounts") > fold_limit).isEmpty():
            break
        tier_df = tier_df.drop("_amounts")
        tier_dfs.append(tier_df.withColumn("tier", F.lit(len(tier_dfs) + 1)))
        joined_df = lookup_join(
            remaining_df, tier_df, keys, "inner", match_nulls=True, stored=True
        )
        above_mean_df = joined_df.filter(
            _is_above_mean(F.col("_amount"), F.col("_tier"))
        )
        remaining_df = stage(above_mean_df.drop("_tier"), "tier-amounts")
    tier_dfs.append(_fold_tiers(remaining_df, keys, first_tier=len(tier_dfs) + 1))

    return reduce(DataFrame.unionByName, tier_dfs).select(
        *columns(keys),
        "tier",
        F.col("_tier.rows").alias("row_count"),
        F.col("_tier.lowest").alias("lowest"),
        mean_of(F.col("_tier.total"), F.col("_tier.rows")).alias("mean"),
    )


def _aggregate_tier_stats() -> Column:
    """Return an aggregate struct of a tier's row count, total and minimum amount."""
    return F.struct(
        F.sum("_copies").alias("rows"),
        F.sum(_multiply_by_count(F.col("_amount"), F.col("_copies"))).alias("total"),
        F.min("_amount").alias("lowest"),
    )


def _fold_tiers(remaining_df: DataFrame, keys: list[str], first_tier: int) -> DataFrame:
    """Compute all remaining tiers in one fold over each group's bounded, sorted array of amounts.

    ``rest`` holds the stats of the candidate tier starting at the current amount. That tier is
    added if the amount is the first to exceed the mean of the last tier.
    """
    grouped_df = remaining_df.groupBy(columns(keys)).agg(
        _aggregate_tier_stats().alias("_rest"),
        F.sort_array(F.collect_list(F.struct("_amount", "_copies"))).alias("_amounts"),
    )
    tier_type = grouped_df.schema["_rest"].dataType

    def accumulate(acc: Column, entry: Column) -> Column:
        amount = entry["_amount"]
        count = entry["_copies"]
        rest = acc["rest"]
        last_tier = F.try_element_at(acc["tiers"], F.lit(-1))
        extended_tiers = F.array_append(acc["tiers"], rest.withField("lowest", amount))
        tiers = F.when(
            last_tier.isNull() | _is_above_mean(amount, last_tier), extended_tiers
        )
        next_rest = F.struct(
            rest["rows"] - count,
            rest["total"] - _multiply_by_count(amount, count),
            amount,
        )
        return F.struct(
            next_rest.cast(tier_type).alias("rest"),
            tiers.otherwise(acc["tiers"]).alias("tiers"),
        )

    empty_tiers = F.array().cast(f"array<{tier_type.simpleString()}>")
    initial_acc = F.struct(F.col("_rest").alias("rest"), empty_tiers.alias("tiers"))
    tier_rows = F.posexplode(
        F.aggregate("_amounts", initial_acc, accumulate)["tiers"]
    ).alias("tier", "_tier")
    return grouped_df.select(*columns(keys), tier_rows).withColumn(
        "tier", F.col("tier") + first_tier
    )


def _is_above_mean(amount: Column, tier: Column) -> Column:
    # Exclude the minimum: rounding in the sum could put it above the mean and loop forever.
    return (_multiply_by_count(amount, tier["rows"]) > tier["total"]) & (
        amount > tier["lowest"]
    )


def _multiply_by_count(amount: Column, count: Column) -> Column:
    return amount * count.cast("decimal(19,0)")
