"""Data profiling, null-key validation and load reconciliation. Each scans its input once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.errors import NullKeyError, VerificationError
from tallymill.functions.columns import (
    Names,
    as_names,
    column,
    columns,
    require_columns,
)
from tallymill.functions.missing import empty_as_null, missing_as_null

_MAX_MISMATCH_EXAMPLES = 5


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row per column: its position, name, type and the table's row and column counts."""
    column_info = [
        F.struct(
            F.lit(position).alias("column_no"),
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    return df.agg(F.count("*").alias("row_count")).select(
        F.inline(F.array(column_info)),
        "row_count",
        F.lit(len(column_info)).alias("column_count"),
    )


def count_missing_per_column(df: DataFrame) -> list[Column]:
    """Return an aggregate counting each column's null and NaN values, aliased to the column name."""
    return [
        F.count_if(missing_as_null(field).isNull()).alias(field.name)
        for field in df.schema
    ]


def count_missing_per_row(df: DataFrame) -> Column:
    """Return an expression that counts the null and NaN values in each row."""
    return sum(missing_as_null(field).isNull().cast("int") for field in df.schema)


def profile_nulls(df: DataFrame, total_col: str = "total_nulls") -> DataFrame:
    """Return one row with each column's missing value count and the overall total."""
    return df.agg(*count_missing_per_column(df)).withColumn(
        total_col, sum(columns(df.columns))
    )


def require_not_null(df: DataFrame, key: str) -> int:
    """Return the row count, or raise ``NullKeyError`` if any key is null or NaN."""
    require_columns(df.columns, [key])
    row_count, non_null_count = df.agg(
        F.count("*"), F.count(missing_as_null(df.schema[key]))
    ).first()
    if non_null_count < row_count:
        raise NullKeyError(key, row_count - non_null_count, row_count)
    return row_count


def profile_partitions(df: DataFrame, candidate_cols: Names) -> DataFrame:
    """Report the partition count and skew for each candidate partition column.

    Nulls and empty strings count as one partition because they are written to the same directory.
    """
    names = as_names(candidate_cols)
    require_columns(df.columns, names)
    values_df = df.select(
        [empty_as_null(column(name).cast("string")).alias(name) for name in names]
    )
    return (
        values_df.unpivot([], columns(names), "partition_column", "label")
        .groupBy("partition_column", "label")
        .count()
        .groupBy("partition_column")
        .agg(
            F.count("*").alias("partition_count"),
            F.min("count").alias("min_rows"),
            F.max("count").alias("max_rows"),
            (F.max("count") / F.sum("count")).alias("largest_share"),
        )
    )


def count_rows_per_partition(df: DataFrame) -> DataFrame:
    """Count the rows in each non-empty Spark partition to help diagnose skew."""
    partition_id = F.spark_partition_id().alias("partition_no")
    return (
        df.select(partition_id)
        .groupBy("partition_no")
        .agg(F.count("*").alias("row_count"))
    )


def reconcile(
    source_df: DataFrame,
    loaded_df: DataFrame,
    partition_col: str,
    key: str,
    *,
    versions: str | None = None,
) -> DataFrame:
    """Compare per-partition row and null-key counts between the source and the loaded data.

    Null and empty partition values count as one partition. If the source holds several versions of
    the table, ``versions`` names the version column, such as a snapshot date, and the loaded data
    is compared with each version.
    """
    version_cols = as_names(versions)
    partition_value = empty_as_null(column(partition_col).cast("string")).alias(
        partition_col
    )

    def count_by_partition(
        df: DataFrame, side: str, group_cols: list[str]
    ) -> DataFrame:
        return df.groupBy(*columns(group_cols), partition_value).agg(
            F.count("*").alias(f"{side}_rows"),
            F.count_if(column(key).isNull()).alias(f"{side}_null_ids"),
        )

    expected_df = count_by_partition(source_df, "source", version_cols)
    actual_df = count_by_partition(loaded_df, "loaded", [])
    if versions:
        versions_df = (
            source_df.select(column(versions)).distinct().agg(F.collect_list(versions))
        )
        actual_df = actual_df.withColumn(versions, versions_df.scalar())
        actual_df = actual_df.withColumn(versions, F.explode(column(versions)))

    metric_cols = ("source_rows", "loaded_rows", "source_null_ids", "loaded_null_ids")
    row_counts_match = F.col("source_rows") == F.col("loaded_rows")
    return (
        expected_df.unionByName(actual_df, allowMissingColumns=True)
        .groupBy(columns([*version_cols, partition_col]))
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in metric_cols))
        .withColumn(
            "ok",
            row_counts_match & (F.col("source_null_ids") == F.col("loaded_null_ids")),
        )
    )


def require_reconciled(report: DataFrame, dataset_name: str) -> None:
    """Raise ``VerificationError`` with sample rows if a ``reconcile`` report has mismatches."""
    mismatches = report.filter(~F.col("ok")).drop("ok").take(_MAX_MISMATCH_EXAMPLES)
    if mismatches:
        examples = [row.asDict() for row in mismatches]
        raise VerificationError(
            f"{dataset_name} differs from its source, for example in {examples}"
        )
