"""Parquet writers that control how rows are distributed across files.

Each writer returns a DataFrame that reads its output back. ``with_file_number`` adds each row's
file number.
"""

import heapq
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import (
    Names,
    SortKey,
    as_names,
    columns,
    require_columns,
    sort_order,
)
from tallymill.functions.positions import row_number_in_partition
from tallymill.operators.matching import join_on
from tallymill.operators.salting import PIECES, count_group_rows, find_skewed_keys
from tallymill.operators.slicing import SLICE, slice_groups
from tallymill.session import session_settings, get_shuffle_parallelism
from tallymill.sinks.files import write_parquet
from tallymill.sources.literal import create_literal_table
from tallymill.staging import stage

# A key that would fill more than 1/N of a file counts as skewed and is assigned by size.
_SPLITS_PER_FILE = 16
# Maximum number of files merged from staged parts. More would need too many parts and scans.
_MAX_MERGED_FILES = 32
_STAGING_WRITE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.files.maxRecordsPerFile": 0,
}
# Spark would otherwise run a union of single partitions as one task.
_NO_UNION_PARTITIONING_CONF = {"spark.sql.unionOutputPartitioning": "false"}


def write_even_files(df: DataFrame, folder: str, num_files: int) -> DataFrame:
    """Distribute rows round-robin into files of roughly equal size, regardless of input skew."""
    if not 0 < num_files <= _MAX_MERGED_FILES:
        return _write_file_per_partition(df.repartition(num_files), folder)
    # A task commits all its parts or none, so a retry can safely assign rows in a different order.
    round_robin_index = F.pmod(
        F.hash(F.spark_partition_id()) + row_number_in_partition(), F.lit(num_files)
    )
    return _stage_and_merge_files(
        df.withColumn("_file", round_robin_index), folder, num_files
    )


def write_clustered_files(
    df: DataFrame, folder: str, num_files: int, key: Names
) -> DataFrame:
    """Write at most ``num_files`` files, keeping all rows with the same key in one file.

    A key is never split, so the largest key determines the largest file size. If that is too much
    for one task, use ``write_partitioned``, which writes a directory of files per key.
    """
    keys = as_names(key)
    require_columns(df.columns, keys)
    hash_bucket = F.pmod(F.hash(*columns(keys)), F.lit(num_files))
    assigned_df = join_on(
        df, F.broadcast(_assign_skewed_keys(df, keys, num_files)), keys, "left"
    )
    return _write_assigned_files(
        assigned_df.withColumn("_file", F.coalesce("_file", hash_bucket)),
        folder,
        num_files,
    )


def write_compacted_files(df: DataFrame, folder: str, num_files: int) -> DataFrame:
    """Compact the input into at most ``num_files`` files without reducing read parallelism."""
    return _write_assigned_files(
        df.withColumn("_file", F.spark_partition_id() % num_files), folder, num_files
    )


def write_sorted_files(
    df: DataFrame, folder: str, order: Sequence[SortKey], row_number_col: str = "place"
) -> DataFrame:
    """Write globally sorted files, in file name order, with a 1-based ``row_number_col``.

    A single shuffle range-partitions the rows into files. Row counts per range are computed
    separately, so no task has to process all rows to number them.
    """
    slices = slice_groups(
        df, [], order, pieces=get_shuffle_parallelism(df.sparkSession)
    )
    counts_df = slices.summarize(_rows=F.count("*"))
    offsets_df = counts_df.select(
        SLICE, slices.sum_earlier(F.col("_rows")).alias("_rows_before")
    )
    file_window = Window.partitionBy("_file").orderBy(sort_order(order))
    global_row_number = F.zeroifnull("_rows_before") + F.row_number().over(file_window)
    sorted_df = (
        slices.with_summaries(slices.rows, offsets_df)
        .withColumn("_file", F.zeroifnull(SLICE))
        .repartitionById(slices.count, "_file")
        .transform(slices.presorted)
        .withColumn(row_number_col, global_row_number)
        .sortWithinPartitions("_file", *sort_order(order))
        .select(columns([*df.columns, row_number_col]))
    )
    return write_parquet(sorted_df, folder)


def with_file_number(written: DataFrame, name: str = "file_no") -> DataFrame:
    """Add each row's 1-based source file number to a DataFrame returned by a writer."""
    part_index = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("int")
    return written.withColumn(name, part_index + 1)


def _write_file_per_partition(df: DataFrame, folder: str) -> DataFrame:
    return write_parquet(df, folder, maxRecordsPerFile=0)


def _write_assigned_files(
    assigned_df: DataFrame, folder: str, num_files: int
) -> DataFrame:
    if 0 < num_files <= _MAX_MERGED_FILES:
        return _stage_and_merge_files(assigned_df, folder, num_files)
    return _write_file_per_partition(
        assigned_df.repartitionById(num_files, "_file").drop("_file"), folder
    )


def _stage_and_merge_files(
    assigned_df: DataFrame, folder: str, num_files: int
) -> DataFrame:
    """Write each row to the file given by its 0-based ``_file`` index.

    A Parquet file is written by a single task, which must read all its rows. The rows are first
    staged by file in a compressed columnar format, several times smaller than shuffle data.
    """
    with session_settings(assigned_df.sparkSession, _STAGING_WRITE_CONF):
        staged_df = stage(assigned_df, "file-parts", partition_by="_file")
    file_dfs = [
        staged_df.filter(F.col("_file") == i).drop("_file").coalesce(1)
        for i in range(num_files)
    ]
    with session_settings(assigned_df.sparkSession, _NO_UNION_PARTITIONING_CONF):
        return _write_file_per_partition(reduce(DataFrame.union, file_dfs), folder)


def _assign_skewed_keys(df: DataFrame, keys: list[str], num_files: int) -> DataFrame:
    """Assign skewed keys, largest first, to the least-loaded file to avoid hash collisions."""
    skewed_keys_df = find_skewed_keys(
        count_group_rows(df, keys), pieces=_SPLITS_PER_FILE * num_files
    )
    load_heap = [(0, file_index) for file_index in range(num_files)]
    assignments = []
    for *key, num_splits in sorted(
        skewed_keys_df.collect(), key=lambda row: -row[PIECES]
    ):
        load, file_index = load_heap[0]
        heapq.heapreplace(load_heap, (load + num_splits, file_index))
        assignments.append((*key, file_index))
    return create_literal_table(
        df.sparkSession,
        assignments,
        skewed_keys_df.drop(PIECES).schema.add("_file", "integer"),
    )
