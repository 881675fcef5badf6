"""A merge-on-read Parquet table that accepts numbered batches of upserts.

Rewriting a large table for every small batch would not scale, so each batch is written to its own
directory and the directories are merged on read. Once there are too many, a batch is compacted with
the latest directories. Compaction is size-tiered: a large directory is rewritten only when the
changes after it reach a comparable size. A batch only ever overwrites its own directory, so writes
are idempotent.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.functions.columns import Schema, as_schema, column, columns
from tallymill.operators.joins import lookup_join
from tallymill.sources.literal import create_literal_table
from tallymill.storage import (
    SUCCESS_MARKER_OPTIONS,
    has_success_marker,
    join_path,
    list_dir,
    get_dir_size_bytes,
)

CombineFn = Callable[[DataFrame], DataFrame]

_FULL, _CHANGES = "full", "changes"
# A directory holds a snapshot as of its batch, that batch's changes, or those since an earlier one.
_FOLDER_NAME_PATTERN = re.compile(
    rf"(\d{{12}})-(?:{_FULL}|{_CHANGES}(?:-since-(\d+))?)"
)
# Compaction includes an older directory if it is at most this multiple of the size selected so far.
_SIZE_RATIO = 2
_BUCKET_COL = "_bucket"
# Reads of up to this many keys push a bucket filter down to the scan.
_MAX_PUSHDOWN_BUCKETS = 1_000


@dataclass(frozen=True)
class MergedTable:
    """A single-writer table with one row per key.

    Attributes:
        combine: Reduces rows to one per key, preserving the columns. Must be commutative and
            associative, like sum or max.
        max_folders: The maximum number of directories that a read should have to merge.
        keys: The key columns, used for key lookups. If set, files are sorted by the key hash so
            that a lookup skips most Parquet pages.
    """

    folder: str
    schema: Schema
    combine: CombineFn
    max_folders: int = 8
    keys: Sequence[str] = ()

    def merge(self, df: DataFrame, batch_id: int, *, compact: bool = False) -> None:
        """Upsert a batch. With ``compact``, write a full snapshot of the table.

        New batches must arrive in increasing ID order, but any batch may be replayed.
        """
        spark = df.sparkSession
        latest_dir = next(self._finished(spark), None)
        if latest_dir and batch_id < _parse_batch_id(latest_dir):
            if batch_id in map(_parse_batch_id, self._finished(spark)):
                return
            raise ValueError(
                f"batch {batch_id} is older than the table in {self.folder}"
            )

        prior_dirs = self._needed(spark, before=batch_id)
        dirs_to_compact = prior_dirs if compact else self._to_absorb(spark, prior_dirs)
        suffix = (
            f"{_CHANGES}-since-{_parse_first_batch_id(dirs_to_compact[-1])}"
            if dirs_to_compact
            else _CHANGES
        )
        target_path = join_path(
            self.folder,
            f"{batch_id:012d}-{_FULL if dirs_to_compact == prior_dirs else suffix}",
        )
        merged_df = self._combined(
            self._read_folders(spark, dirs_to_compact).drop(_BUCKET_COL).unionByName(df)
        )
        if self.keys:
            merged_df = merged_df.withColumn(
                _BUCKET_COL, self._bucket()
            ).sortWithinPartitions(_BUCKET_COL)
        merged_df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            target_path, mode="overwrite"
        )

    def read(
        self,
        spark: SparkSession,
        before: int | None = None,
        *,
        keys_of: DataFrame | None = None,
    ) -> DataFrame:
        """Return the current table, or its state ``before`` the given batch.

        With ``keys_of``, only the keys present in that DataFrame are merged and returned.
        """
        dir_names = self._needed(spark, before)
        df = self._read_folders(spark, dir_names)
        if keys_of is not None and dir_names:
            df = self._narrowed(df, keys_of.select(columns(self.keys)).distinct())
        return (
            self._combined(df.drop(_BUCKET_COL))
            if len(dir_names) > 1
            else df.drop(_BUCKET_COL)
        )

    def superseded(self, spark: SparkSession) -> list[str]:
        """Return the directories no longer needed to read the table or replay its last batch."""
        committed_dirs = list(self._finished(spark))
        required_dirs = (
            committed_dirs[:1] + self._needed(spark, _parse_batch_id(committed_dirs[0]))
            if committed_dirs
            else []
        )
        return [
            join_path(self.folder, name)
            for name in reversed(committed_dirs)
            if name not in required_dirs
        ]

    def _to_absorb(self, spark: SparkSession, prior_dirs: list[str]) -> list[str]:
        """Select the most recent directories to compact with the next batch."""
        dirs_to_compact, total_bytes = [], 0
        for name in prior_dirs if len(prior_dirs) >= self.max_folders else []:
            size_bytes = get_dir_size_bytes(spark, join_path(self.folder, name))
            if dirs_to_compact and size_bytes > _SIZE_RATIO * total_bytes:
                break
            dirs_to_compact.append(name)
            total_bytes += size_bytes
        return dirs_to_compact

    def _narrowed(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        buckets = keys_df.select(self._bucket()).take(_MAX_PUSHDOWN_BUCKETS + 1)
        if len(buckets) <= _MAX_PUSHDOWN_BUCKETS:
            df = df.filter(F.col(_BUCKET_COL).isin([bucket for (bucket,) in buckets]))
        return lookup_join(df, keys_df, self.keys, "left_semi", match_nulls=True)

    def _bucket(self) -> Column:
        return F.hash(*columns(self.keys))

    def _combined(self, df: DataFrame) -> DataFrame:
        fields = as_schema(self.schema)
        return self.combine(df).select(
            [column(f.name).cast(f.dataType) for f in fields]
        )

    def _finished(self, spark: SparkSession) -> Iterator[str]:
        """Yield the names of committed directories, newest first."""
        for name in filter(
            _FOLDER_NAME_PATTERN.fullmatch, reversed(list_dir(spark, self.folder))
        ):
            if has_success_marker(spark, join_path(self.folder, name)):
                yield name

    def _needed(self, spark: SparkSession, before: int | None) -> list[str]:
        """Return the minimal set of directories that covers all batches, newest first."""
        required_dirs = []
        for name in self._finished(spark):
            if before is None or _parse_batch_id(name) < before:
                required_dirs.append(name)
                if name.endswith(_FULL):
                    break
                before = _parse_first_batch_id(name)
        return required_dirs

    def _read_folders(self, spark: SparkSession, dir_names: list[str]) -> DataFrame:
        if not dir_names:
            return create_literal_table(spark, [], self.schema)
        storage_schema = StructType([*as_schema(self.schema)]).add(
            _BUCKET_COL, "integer"
        )
        return spark.read.schema(storage_schema).parquet(
            *(join_path(self.folder, name) for name in dir_names)
        )


def _parse_first_batch_id(name: str) -> int:
    return int(_FOLDER_NAME_PATTERN.fullmatch(name)[2] or _parse_batch_id(name))


def _parse_batch_id(name: str) -> int:
    return int(_FOLDER_NAME_PATTERN.fullmatch(name)[1])
