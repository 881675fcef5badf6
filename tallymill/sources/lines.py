"""Read text files with headers as lines tagged with their ``path``, preserving input splits."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Sort keys that restore the original line order within a file.
FILE_ORDER = ("split_start", "arrival")
# The delimiter and quote are reserved Unicode noncharacters, which should not occur in text.
_RAW_LINE_OPTIONS = {"sep": "\uffff\ufdd0\ufffe", "quote": "\ufdd1"}
_NON_BLANK_PATTERN = r"[^\x00-\x20]"


@dataclass(frozen=True)
class TextFiles:
    """A text file or folder with its charset, optional line separator and preamble line count."""

    spark: SparkSession
    path: str
    charset: str
    line_end: str | None = None
    skip_rows: int = 0

    def headers(self, *, check_utf_8: bool) -> DataFrame:
        """Return each file's header ``line`` and an ``is_valid`` flag for the optional UTF-8 check.

        Without the check, only each file's first split is read. In both cases, tasks emit only a
        few lines per file. Blank lines before the header are skipped unless ``skip_rows`` is set.
        """
        lines_df = self._scan(
            F.lit(check_utf_8) | (F.col("_metadata.file_block_start") == 0)
        )
        is_invalid_utf8 = F.lit(check_utf_8) & ~F.is_valid_utf8("line")
        should_count_line = F.lit(self.skip_rows > 0) | F.col("line").rlike(
            _NON_BLANK_PATTERN
        )
        line_no = F.row_number().over(
            Window.partitionBy("path", "is_faulty").orderBy("arrival")
        )
        return (
            lines_df.withColumn("is_faulty", is_invalid_utf8)
            .filter(
                F.col("is_faulty") | ((F.col("split_start") == 0) & should_count_line)
            )
            .withColumn("line_no", line_no)
            .filter(F.col("line_no") <= self.skip_rows + 1)
            .groupBy("path")
            .agg(
                F.bool_and(~F.col("is_faulty")).alias("is_valid"),
                F.max(F.when(F.col("line_no") > self.skip_rows, F.col("line"))).alias(
                    "line"
                ),
            )
        )

    def records(self, expected_header: str) -> DataFrame:
        """Return the non-blank lines after each file's header, without a shuffle.

        Uses Spark's CSV reader, with field parsing disabled, because it can identify each file's
        first line. ``expected_header`` only avoids a header mismatch warning for every file.
        """
        reader = self.spark.read.schema(StructType().add(expected_header, "string"))
        options = {
            "encoding": self.charset,
            "lineSep": self.line_end,
            **_RAW_LINE_OPTIONS,
        }
        lines_df = reader.csv(self.path, header=True, **options)
        metadata_cols = F.col("_metadata.file_path"), F.col("_metadata.file_name")
        return lines_df.select("*", *metadata_cols).toDF("line", "path", "file_name")

    def records_in_order(self) -> DataFrame:
        """Return the lines after each file's preamble and header, with the ``FILE_ORDER`` columns.

        The read fails if the header lies beyond the file's first split. The task that reads that
        split drops the leading lines from its batches, which avoids a shuffle.
        """
        split_start = F.col("_metadata.file_block_start")
        first_splits_df = self._scan(split_start == 0)
        remaining_splits_df = self._scan(split_start > 0)
        skip_leading = partial(_skip_leading_lines, leading=self.skip_rows + 1)
        lines_df = first_splits_df.mapInArrow(
            skip_leading, first_splits_df.schema
        ).unionByName(remaining_splits_df)
        return lines_df.filter(F.col("line") != "").drop("has_more")

    def _scan(self, split_filter: Column) -> DataFrame:
        line = F.col("value")
        if self.charset != "UTF-8":
            line = F.decode(line.cast("binary"), self.charset)
        split_end = F.col("_metadata.file_block_start") + F.col(
            "_metadata.file_block_length"
        )
        return (
            self.spark.read.text(self.path, lineSep=self.line_end)
            .filter(split_filter)
            .select(
                line.alias("line"),
                F.col("_metadata.file_path").alias("path"),
                F.col("_metadata.file_name"),
                F.col("_metadata.file_block_start").alias("split_start"),
                (split_end < F.col("_metadata.file_size")).alias("has_more"),
                # Each split is read sequentially, so the order is deterministic across reruns.
                F.monotonically_increasing_id().alias("arrival"),
            )
        )


def _skip_leading_lines(
    batches: Iterator[pa.RecordBatch], leading: int
) -> Iterator[pa.RecordBatch]:
    """Drop each file's first ``leading`` lines. Relies on a task reading its files sequentially."""
    batch_slices = (
        batch.slice(start, end - start)
        for batch in batches
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["path"]).run_ends.to_pylist()]
        )
    )
    for (path, has_more), file_batches in groupby(
        batch_slices, lambda batch: (batch["path"][0], batch["has_more"][0])
    ):
        rows_to_skip = leading
        for file_batch in file_batches:
            if file_batch.num_rows > rows_to_skip:
                yield file_batch.slice(rows_to_skip)
            rows_to_skip = max(rows_to_skip - file_batch.num_rows, 0)
        if rows_to_skip and has_more.as_py():
            raise ValueError(f"fewer than {leading} lines in the first split of {path}")
