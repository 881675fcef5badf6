"""Key salting to spread skewed keys across tasks when row order does not matter."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import columns
from tallymill.operators.matching import join_on
from tallymill.settings import MIN_PIECE_ROWS, get_split_count

SALT, PIECES = "_salt", "_pieces"


def count_group_rows(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Count ``_rows`` per key as input for ``find_skewed_keys``, with any extra aggregates."""
    return df.groupBy(columns(keys)).agg(F.count("*").alias("_rows"), *aggregates)


def find_skewed_keys(sizes: DataFrame, pieces: int | None = None) -> DataFrame:
    """Return the keys with over ``1 / pieces`` of the rows, and their salt counts in ``PIECES``.

    Fewer than ``pieces`` keys can exceed that threshold, so the result is safe to broadcast.
    """
    spark = sizes.sparkSession
    row_count = F.col("_rows")
    min_rows = F.lit(MIN_PIECE_ROWS.get(spark))
    rows_per_split = sizes.agg(F.sum(row_count)).scalar() / get_split_count(
        spark, pieces
    )
    skewed_keys_df = (
        sizes.filter(row_count > min_rows)
        .withColumn(PIECES, F.ceil(row_count / F.greatest(rows_per_split, min_rows)))
        .filter(F.col(PIECES) > 1)
        .drop("_rows")
    )
    return spark.createDataFrame(skewed_keys_df.toArrow(), skewed_keys_df.schema)


def with_salt(df: DataFrame, skewed_keys_df: DataFrame) -> DataFrame:
    """Add a ``SALT`` column that spreads each key from ``find_skewed_keys`` over its buckets.

    The salt is derived from the row's hash and input partition ID, so unlike a random salt it is
    stable across task retries. Identical rows in the same partition always get the same salt.
    """
    hashable_cols = [
        name for name, dtype in df.dtypes if not re.search(r"\b(map<|variant)", dtype)
    ]
    row_hash = F.hash(*columns(hashable_cols)).cast("long") + F.spark_partition_id()
    salt = F.when(F.col(PIECES) > 1, F.pmod(row_hash, F.col(PIECES))).otherwise(0)
    return _with_salt_count(df, skewed_keys_df).withColumn(SALT, salt).drop(PIECES)


def replicate_for_salts(df: DataFrame, skewed_keys_df: DataFrame) -> DataFrame:
    """Replicate each row once per ``SALT`` value that ``with_salt`` can assign to its key."""
    salts = F.explode(F.sequence(F.lit(0), F.col(PIECES) - 1))
    return _with_salt_count(df, skewed_keys_df).withColumn(SALT, salts).drop(PIECES)


def _with_salt_count(df: DataFrame, skewed_keys_df: DataFrame) -> DataFrame:
    keys = skewed_keys_df.drop(PIECES).columns
    joined_df = join_on(df, F.broadcast(skewed_keys_df), keys, "left")
    return joined_df.withColumn(PIECES, F.coalesce(PIECES, F.lit(1)))
