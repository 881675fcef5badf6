"""Materialize intermediate DataFrames that a job uses more than once.

No data stays cached on the executors, so results survive executor loss.
"""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import column
from tallymill.settings import BROADCAST_BYTES, BROADCAST_ROWS
from tallymill.storage import generate_run_path


def stage(df: DataFrame, label: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to the shared directory as Parquet and read it back."""
    staging_path = generate_run_path(df.sparkSession, label)
    df.write.parquet(staging_path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(staging_path)


def collect_if_small(df: DataFrame) -> DataFrame | None:
    """Return ``df`` as a local DataFrame that is safe to broadcast, or None if it is too large.

    The size check runs on an executor over at most the row limit plus one. No values reach the
    driver unless the whole DataFrame is within the limits.
    """
    spark = df.sparkSession
    max_rows = BROADCAST_ROWS.get(spark)
    max_bytes = BROADCAST_BYTES.get(spark)
    window = Window.partitionBy(F.spark_partition_id())
    size_bytes = F.sum(F.octet_length(F.struct("*").cast("string"))).over(window)
    within_limits = (F.count("*").over(window) <= max_rows) & (size_bytes <= max_bytes)
    checked_df = df.limit(max_rows + 1).coalesce(1).withColumn("_fits", within_limits)
    # Cast to nullable types: Arrow rejects a null struct with non-nullable fields.
    masked_cols = [
        F.when(F.col("_fits"), column(field.name).cast(field.dataType)).alias(
            field.name
        )
        for field in df.schema.toNullable()
    ]
    arrow_table = checked_df.select("_fits", *masked_cols).toArrow()
    if arrow_table.num_rows and not arrow_table["_fits"][0].as_py():
        return None
    return spark.createDataFrame(arrow_table.drop_columns("_fits"), df.schema)


def collect_or_stage(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once, returning a local DataFrame if it is small and a staged one otherwise.

    Use ``isLocal()`` on the result to distinguish the two.
    """
    cached_by_caller = df.storageLevel != StorageLevel.NONE
    cached_df = df if cached_by_caller else df.persist()
    try:
        local_df = collect_if_small(cached_df)
        return stage(cached_df, label) if local_df is None else local_df
    finally:
        if not cached_by_caller:
            cached_df.unpersist()
