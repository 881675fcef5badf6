"""Helpers for deliveries: tables with one file per row, in ``file_id`` and ``content`` columns.

Branches and partners send many small files, which are archived in these tables. The CSV, JSON and
workbook readers all accept this schema, so they work on both archives and folders of files.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import with_optimizer_barrier, columns
from tallymill.session import get_core_count, count_scan_tasks
from tallymill.settings import BLOCK_RECORDS
from tallymill.sinks.files import write_parquet

log = logging.getLogger(__name__)

FILE_ID, CONTENT = "file_id", "content"
RECORDS, RECORD = "_records", "_record"
# Schema inference is limited to this many distinct column names across all files.
MAX_COLUMNS = 16_384

# A row holds at most 2 GB, the input size of 16 typical scan tasks. With that many tasks per core,
# no single delivery can become a straggler that delays the stage.
_TASKS_PER_CORE = 16


@dataclass(frozen=True)
class IngestResult:
    """The ``records`` from readable files, and each rejected file's ``file_id`` and ``reason``."""

    records: DataFrame
    rejects: DataFrame

    def report_to(self, folder: str) -> DataFrame:
        """Write the list of rejected files, warn if there are any, and return the records."""
        rejected_count = write_parquet(self.rejects, folder).count()
        if rejected_count:
            log.warning(
                "%d files could not be read; they are listed in %s",
                rejected_count,
                folder,
            )
        return self.records


def read_deliveries(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Read a folder's files as deliveries, using file names as IDs. Spark skips empty files."""
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(str(path))
    )
    return files_df.select(F.substring_index("path", "/", -1).alias(FILE_ID), CONTENT)


def select_rejected_files(files_df: DataFrame, reason: Column) -> DataFrame:
    """Return the ID and rejection reason of each file whose ``reason`` is not null."""
    reasons_df = files_df.select(
        FILE_ID, with_optimizer_barrier(reason).alias("reason")
    )
    return reasons_df.filter(F.col("reason").isNotNull())


def explode_records(files_df: DataFrame, *, keep_empty: bool = False) -> DataFrame:
    """Explode each file's ``RECORDS`` array into rows with ``RECORD`` and ``record_no`` columns.

    Records are distributed in blocks so a large file can be processed in parallel. With
    ``keep_empty``, a file with no records produces one row in which both columns are null.
    """
    block_size = BLOCK_RECORDS.get(files_df.sparkSession)
    offsets = F.sequence(
        F.lit(0), F.greatest(F.array_size(RECORDS) - 1, F.lit(0)), F.lit(block_size)
    )
    blocks = F.transform(
        offsets, lambda offset: F.slice(RECORDS, offset + 1, block_size)
    )
    passthrough_cols = columns(files_df.drop(RECORDS).columns)
    blocks_df = files_df.select(
        *passthrough_cols, F.posexplode(blocks).alias("_block_no", "_block")
    )

    explode_fn = F.posexplode_outer if keep_empty else F.posexplode
    record_no = F.col("_block_no").cast("bigint") * block_size + F.col("_place") + 1
    return (
        repartition_for_parsing(blocks_df, FILE_ID, "_block_no")
        .select("*", explode_fn("_block").alias("_place", RECORD))
        .select(*passthrough_cols, record_no.alias("record_no"), RECORD)
    )


def repartition_for_parsing(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to parallelize parsing when the input has too few scan tasks.

    An input with enough partitions to keep every core busy is returned without a shuffle.
    """
    num_cores = get_core_count(df.sparkSession)
    num_tasks = count_scan_tasks(df)
    return (
        df
        if num_tasks >= _TASKS_PER_CORE * num_cores
        else df.repartition(max(num_cores, num_tasks), *keys)
    )
