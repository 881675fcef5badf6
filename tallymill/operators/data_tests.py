"""Data quality checks. Each returns rows of ``test_name``, ``checked`` and ``failures``."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import Names, as_names, columns
from tallymill.operators.joins import global_aggregate
from tallymill.operators.matching import join_on


def check_rows(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count the rows that violate each rule in a single pass. A null result is not a violation."""
    results = [
        F.struct(*_build_result_columns(name, F.count("*"), F.count_if(~rule)))
        for name, rule in rules.items()
    ]
    return df.agg(F.array(results).alias("results")).select(F.inline("results"))


def check_unique(df: DataFrame, key: Names) -> DataFrame:
    """Count the keys that occur more than once, treating null as a regular key value."""
    key_cols = as_names(key)
    key_counts = df.groupBy(columns(key_cols)).agg(F.count("*").alias("_copies"))
    name = "unique_" + "_".join(key_cols)
    return key_counts.agg(
        *_build_result_columns(name, F.count("*"), F.count_if(F.col("_copies") > 1))
    )


def check_foreign_key(df: DataFrame, key: Names, parent_df: DataFrame) -> DataFrame:
    """Count the distinct foreign keys that are missing from the parent table."""
    key_cols = as_names(key)
    parent_keys = (
        parent_df.select(columns(key_cols)).distinct().withColumn("_known", F.lit(True))
    )
    joined_df = join_on(
        df.select(columns(key_cols)).distinct(), parent_keys, key_cols, "left"
    )
    name = "known_" + "_".join(key_cols)
    return joined_df.agg(
        *_build_result_columns(name, F.count("*"), F.count_if(F.col("_known").isNull()))
    )


def check_totals(
    name: str,
    df: DataFrame,
    totals: Column,
    source_df: DataFrame,
    source_totals: Column,
) -> DataFrame:
    """Compare a table's aggregate with its source's, reporting one failure if they differ."""
    actual_df = df.agg(totals.alias("_totals"))
    expected = global_aggregate(source_df, source_totals).cast(
        actual_df.schema["_totals"].dataType
    )
    return actual_df.select(
        *_build_result_columns(name, F.lit(1), ~F.col("_totals").eqNullSafe(expected))
    )


def _build_result_columns(name: str, checked: Column, failures: Column) -> list[Column]:
    return [
        F.lit(name).alias("test_name"),
        checked.cast("bigint").alias("checked"),
        failures.cast("bigint").alias("failures"),
    ]
