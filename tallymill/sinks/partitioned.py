"""Hive-style partitioned Parquet datasets and run-date output directories."""

import datetime
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallymill.functions.columns import (
    Schema,
    as_schema,
    column,
    columns,
    require_columns,
)
from tallymill.functions.missing import empty_as_null
from tallymill.operators.salting import (
    SALT,
    count_group_rows,
    find_skewed_keys,
    with_salt,
)
from tallymill.session import get_shuffle_parallelism
from tallymill.staging import collect_or_stage
from tallymill.storage import SUCCESS_MARKER_OPTIONS, join_path, list_dir

log = logging.getLogger(__name__)

# Present only in datasets with a partition value that cannot be used as a directory name.
_PARTITION_VALUE_COL = "_partition_value"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MAX_NAME_BYTES = 255
_MAX_LOGGED_NAMES = 20
# Characters that Spark escapes as %XX in partition directory names.
_ESCAPED_CHAR_PATTERN = r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]"""


def dated_folder(base_path: str, run_date: str) -> str:
    """Return ``<base_path>/<run_date>``.

    Only valid ``yyyy-MM-dd`` dates are accepted, since the directory is about to be overwritten.
    """
    if datetime.date.fromisoformat(run_date).isoformat() != run_date:
        raise ValueError(
            f"the run date must have the form yyyy-MM-dd, not {run_date!r}"
        )
    return join_path(base_path, run_date)


def write_partitioned(
    df: DataFrame,
    folder: str,
    key: str,
    *,
    rebalance: bool = True,
    sizes: DataFrame | None = None,
) -> list[str]:
    """Overwrite a dataset with ``<key>=<value>`` partition directories and return their names.

    Null and empty values share one partition. A value that is not a valid directory name is
    replaced with a hashed placeholder, with a warning, and the original is stored in the files.
    Only ``read_partitioned`` restores it; other readers see the placeholder.

    Rebalancing writes each rare value to one file and spreads each skewed value across several
    tasks. Without it there is no shuffle, but every task writes a file for every value it holds.
    Pass a precomputed ``count_group_rows`` result for the key as ``sizes`` to save a scan.
    """
    require_columns(df.columns, [key])
    output_df, value = df, column(key)
    if sizes is None:
        sizes = collect_or_stage(count_group_rows(df, [key]), "folder-sizes")
    if rebalance:
        skewed_keys_df = find_skewed_keys(
            sizes, pieces=get_shuffle_parallelism(df.sparkSession)
        )
        output_df = (
            with_salt(df, skewed_keys_df)
            .hint("rebalance", value, F.col(SALT))
            .drop(SALT)
        )
    if _is_string_field(df.schema[key]):
        output_df = _with_partition_labels(output_df, key, sizes, folder)

    writer = output_df.write.options(
        partitionOverwriteMode="static", **SUCCESS_MARKER_OPTIONS
    )
    writer.parquet(str(folder), mode="overwrite", partitionBy=key)
    partition_dirs = [name for name in list_dir(df.sparkSession, folder) if "=" in name]
    log.info(
        "wrote %d folders to %s, first %s",
        len(partition_dirs),
        folder,
        partition_dirs[:_MAX_LOGGED_NAMES],
    )
    return partition_dirs


def read_partitioned(
    spark: SparkSession, folder: str, key: str, schema: Schema, *, only: object = None
) -> DataFrame:
    """Read the output of ``write_partitioned``, optionally pruned to the partition value ``only``.

    The explicit schema prevents a value such as ``007`` from being inferred as a number. An empty
    string partition value is read as null unless it is requested with ``only``.
    """
    schema = as_schema(schema)
    is_string_key = _is_string_field(schema[key])
    storage_schema = StructType(
        [*schema, StructField(_PARTITION_VALUE_COL, StringType())]
    )
    df = spark.read.schema(storage_schema).parquet(str(folder))
    if only == "":
        df = df.filter(column(key).isNull() & (F.col(_PARTITION_VALUE_COL) == ""))
        return df.withColumn(key, F.col(_PARTITION_VALUE_COL)).select(
            columns(schema.names)
        )
    if only is not None:
        df = df.filter(
            column(key)
            == (_build_partition_label(key, F.lit(only)) if is_string_key else only)
        )
    if is_string_key:
        df = df.withColumn(
            key, F.coalesce(empty_as_null(F.col(_PARTITION_VALUE_COL)), column(key))
        )
    return df.select(columns(schema.names))


def _with_partition_labels(
    df: DataFrame, key: str, sizes: DataFrame, folder: str
) -> DataFrame:
    """Relabel any values a directory name cannot represent, keeping the originals in a column."""
    value = column(key)
    is_unrepresentable = _needs_placeholder(key, value) | (value == "")
    sample_labels = (
        sizes.filter(is_unrepresentable)
        .select(_build_partition_label(key, value))
        .take(_MAX_LOGGED_NAMES)
    )
    if not sample_labels:
        return df
    if placeholders := [label for (label,) in sample_labels if label]:
        log.warning(
            "%s has stand-in names for some values of %s: %s", folder, key, placeholders
        )
    return df.withColumns(
        {
            _PARTITION_VALUE_COL: F.when(is_unrepresentable, value),
            key: _build_partition_label(key, value),
        }
    )


def _is_string_field(field: StructField) -> bool:
    return isinstance(field.dataType, StringType)


def _needs_placeholder(key: str, value: Column) -> Column:
    max_value_bytes = _MAX_NAME_BYTES - len(f"{key}=".encode())
    value_bytes = F.octet_length(value)
    is_too_long = (value_bytes > max_value_bytes // 3) & (
        value_bytes + 2 * F.regexp_count(value, F.lit(_ESCAPED_CHAR_PATTERN))
        > max_value_bytes
    )
    # Spark treats names with this suffix as in-progress uploads and skips them.
    is_reserved = (value == _HIVE_DEFAULT_PARTITION) | value.endswith("._COPYING_")
    return is_too_long | is_reserved | value.contains("\x00")


def _build_partition_label(key: str, value: Column) -> Column:
    slug = F.left(F.regexp_replace(value, "[^A-Za-z0-9]+", "-"), F.lit(40))
    placeholder = F.concat(slug, F.lit("~"), F.sha2(value, 256))
    return F.when(_needs_placeholder(key, value), placeholder).otherwise(value)
