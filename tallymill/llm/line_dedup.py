"""Remove boilerplate by deduplicating lines across documents, using only SQL functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import bind
from tallymill.llm.expressions import WHITESPACE, indexes, text_or_empty
from tallymill.llm.frames import (
    ROW_KEY,
    checkpoint,
    join_skewed,
    row_key,
    with_annotations,
)

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Use two 64-bit hashes, since a single one would collide at a trillion lines.
_LINE_HASH_COLUMNS = ("hash_a", "hash_b")


def drop_common_lines(
    docs: DataFrame, min_documents: int = 3, min_chars: int = 20
) -> DataFrame:
    """Remove common lines from ``text`` and add ``n_lines`` and ``n_dropped``.

    Lines are split on ``\\n`` and compared after trimming ASCII whitespace and lowercasing A-Z.
    A line of at least ``min_chars`` characters that appears under ``min_documents`` or more ids is
    kept only in the document with the largest id, which retains all of its occurrences.

    Null or empty text counts as one empty line and is returned as an empty string. Rows that share
    an id count as one document, as do all rows with a null id, which rank lowest. No rows are
    dropped.

    Lines are shuffled as hashes and positions. The full text is shuffled only once, to join it
    with the positions to drop.
    """
    line_hashes = checkpoint(_hash_candidate_lines(docs, min_chars), "line-holders")
    common_lines = (
        line_hashes.select(*_LINE_HASH_COLUMNS, "doc_id")
        .distinct()
        .groupBy(*_LINE_HASH_COLUMNS)
        .agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        .filter(F.col("documents") >= min_documents)
    )
    drop_positions = (
        join_skewed(
            line_hashes,
            checkpoint(common_lines, "common-lines"),
            _LINE_HASH_COLUMNS,
            "documents",
        )
        .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(ROW_KEY)
        .agg(F.collect_set("position").alias("positions"))
    )
    return with_annotations(
        docs,
        drop_positions,
        lambda annotation: _reassemble_text(annotation["positions"]),
    )


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _hash_candidate_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the hashes and position of each trimmed line of at least ``min_chars`` characters."""
    keyed = docs.select(
        "doc_id", row_key().alias(ROW_KEY), _split_lines().alias("lines")
    )
    lines = keyed.select(
        "doc_id", ROW_KEY, F.posexplode_outer("lines").alias("position", "line")
    )
    trimmed = F.btrim("line", F.lit(WHITESPACE))
    hashes = F.xxhash64("line"), F.xxhash64(F.lit(1), "line")
    return (
        lines.filter(F.length(trimmed) >= min_chars)
        .withColumn("line", F.translate(trimmed, _UPPER_CASE, _UPPER_CASE.lower()))
        .withColumns(dict(zip(_LINE_HASH_COLUMNS, hashes)))
        .drop("line")
    )


def _reassemble_text(drop_positions: Column) -> Column:
    drop_positions = F.coalesce(drop_positions, F.array())

    def build_outputs(lines: Column) -> Column:
        keep_positions = F.array_except(indexes(F.size(lines)), drop_positions)
        return F.struct(
            F.array_join(F.transform(keep_positions, lambda i: lines[i]), "\n").alias(
                "text"
            ),
            F.size(lines).cast("long").alias("n_lines"),
            F.size(drop_positions).cast("long").alias("n_dropped"),
        )

    return bind(_split_lines(), build_outputs)
