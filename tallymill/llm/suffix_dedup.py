"""Exact deduplication of long substrings, using suffix sorting based on ``prefix_free`` parsing.

Suffixes with a long common prefix share the trigger that ends their first phrase. The corpus suffix
array can thus be partitioned by trigger, and Spark builds only the parts that may hold duplicates:

1. Parse the corpus. A phrase is keyed by the hashes of its ``trigger`` and its ``context``, which
   is the phrase plus as much of the following parse as its suffixes need. No text is shuffled.
2. Drop phrases whose trigger occurs once, and deduplicate the rest by the two hashes (128 bits in
   total). Little data remains: a million copies of a text sort as fast as two.
3. For each trigger with multiple contexts, fetch their bytes, then sort their suffixes and compare
   adjacent ones in one task. A trigger with too many contexts is first split using longer keys.
4. Join the matches back to every occurrence and merge them into spans.

Full texts leave the JVM only for parsing, and in small batches, because Arrow buffers and Python
workers use off-heap memory that Spark can neither track nor spill.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallymill.llm.batches import slice_by_bytes, unpack_binary, rebatch_by_key
from tallymill.llm.expressions import let, text_or_empty
from tallymill.llm.frames import (
    ROW_KEY,
    checkpoint,
    join_one_per_row,
    join_skewed,
    row_key,
    with_annotations,
)
from tallymill.llm.prefix_free import MIN_DEPTH, PrefixFreeParser, repeated_suffixes
from tallymill.session import session_settings

_CONTEXT_KEYS = ["trigger", "context"]
# A context has ``size`` bytes, ``lead`` of them before its trigger. Each row represents a run of
# overlapping ``occurrences``, the last of which starts ``extent`` bytes after the first.
_PHRASE_SCHEMA = (
    f"{ROW_KEY} struct<id: long, content: long>, trigger long, context long, "
    "start int, lead int, size int, occurrences int, extent int"
)
# The first and last offsets in a context at which a repeated substring starts.
_REPEATS_SCHEMA = "trigger long, context long, first long, last long"
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_SLICE_BYTES = 2 * 1024 * 1024
# Spark ends a batch only after a row exceeds this limit, so halving it fits most in one slice.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": _SLICE_BYTES // 2}
# Each context of a skewed trigger is split into this many narrower contexts per round.
_NARROWING_FACTOR = 14


def remove_repeated_strings(
    docs_df: DataFrame, min_bytes: int = 400, *, max_contexts: int = 20_000
) -> DataFrame:
    """Add ``spans`` (the duplicated byte ranges) and ``kept`` (the remaining bytes).

    A byte of the UTF-8 text is removed if it is in a substring of ``min_bytes`` that also occurs
    elsewhere in the corpus, including same-document and overlapping matches. All occurrences are
    removed, and substrings never cross documents. Spans are maximal, sorted and end-exclusive.
    ``kept`` is binary, since a span may end inside a character.

    Null, empty and short texts have no spans. Duplicate rows count as separate occurrences.
    ``max_contexts`` limits how many contexts a task sorts at once and does not affect the result.
    """
    if min_bytes < MIN_DEPTH or max_contexts < 1:
        raise ValueError(
            f"min_bytes must be at least {MIN_DEPTH}, and max_contexts positive"
        )
    text = text_or_empty().cast("binary")
    texts_df = docs_df.select(row_key().alias(ROW_KEY), text.alias("text"))
    with session_settings(docs_df.sparkSession, _SMALL_BATCH_CONF):
        spans_df = checkpoint(
            _find_repeated_spans(texts_df, min_bytes, max_contexts), "spans"
        )
    return with_annotations(
        docs_df, spans_df, lambda annotation: _remove_spans(text, annotation["spans"])
    )


def _find_repeated_spans(
    texts_df: DataFrame, min_bytes: int, max_contexts: int
) -> DataFrame:
    """Return the duplicated ``spans`` for each ``ROW_KEY`` that has any."""
    phrases_df = _find_candidate_phrases(texts_df, PrefixFreeParser(min_bytes))
    contexts_df = _deduplicate_contexts(phrases_df)

    # If a repeated trigger has only one context, all of that context's suffixes are duplicates.
    single_variant_df = contexts_df.filter(F.col("variants") == 1).select(
        *_CONTEXT_KEYS,
        F.lit(0).alias("first"),
        (F.col("size") - min_bytes).alias("last"),
        "copies",
    )
    multi_variant_df = _fetch_context_bytes(
        contexts_df.filter(F.col("variants") > 1), texts_df
    )
    matches_df = _find_repeats(
        multi_variant_df, min_bytes, PrefixFreeParser(min_bytes).max_gap, max_contexts
    )
    repeats_df = single_variant_df.unionByName(
        matches_df.join(
            multi_variant_df.select(*_CONTEXT_KEYS, "copies"), _CONTEXT_KEYS
        )
    )

    start = F.col("start") + F.col("first")
    end = F.col("start") + F.col("extent") + F.col("last") + min_bytes
    return (
        join_skewed(
            phrases_df,
            checkpoint(repeats_df, "repeated-suffixes"),
            _CONTEXT_KEYS,
            "copies",
        )
        .groupBy(ROW_KEY)
        .agg(
            F.collect_set(F.struct(start.alias("start"), end.alias("end"))).alias(
                "covered"
            )
        )
        .select(ROW_KEY, _merge_ranges(F.col("covered")).alias("spans"))
    )


def _find_candidate_phrases(texts_df: DataFrame, parser: PrefixFreeParser) -> DataFrame:
    phrases_df = checkpoint(
        texts_df.mapInArrow(partial(_parse, parser=parser), _PHRASE_SCHEMA), "parse"
    )
    counts_df = phrases_df.groupBy("trigger").agg(F.sum("occurrences").alias("count"))
    repeated_df = checkpoint(counts_df.filter(F.col("count") > 1), "triggers")
    return checkpoint(
        join_skewed(phrases_df, repeated_df, ["trigger"], "count").drop("count"),
        "phrases",
    )


def _deduplicate_contexts(phrases_df: DataFrame) -> DataFrame:
    """Return one row per context with its ``copies``, a location and its trigger's ``variants``."""
    location = F.min(F.struct(ROW_KEY, "start", "lead", "size")).alias("place")
    contexts_df = phrases_df.groupBy(_CONTEXT_KEYS).agg(
        F.sum("occurrences").alias("copies"), location
    )
    return _with_variant_counts(contexts_df.select(*_CONTEXT_KEYS, "copies", "place.*"))


def _with_variant_counts(contexts_df: DataFrame) -> DataFrame:
    contexts_df = checkpoint(contexts_df, "contexts")
    counts_df = contexts_df.groupBy("trigger").agg(F.count("*").alias("variants"))
    return checkpoint(
        join_skewed(contexts_df, counts_df, ["trigger"], "variants"), "variants"
    )


def _fetch_context_bytes(contexts_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Fetch each context's ``bytes`` from its source document."""
    fields = [*_CONTEXT_KEYS, "copies", "lead", "variants", "start", "size"]
    doc_contexts_df = contexts_df.groupBy(ROW_KEY).agg(
        F.collect_list(F.struct(fields)).alias("wanted")
    )

    def extract_bytes(text: Column) -> Column:
        return F.transform(
            "wanted",
            lambda ctx: ctx.withField(
                "bytes", F.substring(text, ctx.start + 1, ctx.size)
            ),
        )

    context_bytes_df = join_one_per_row(doc_contexts_df, texts_df).select(
        F.inline(let(F.col("text"), extract_bytes))
    )
    return checkpoint(context_bytes_df.drop("start", "size"), "spelled")


def _find_repeats(
    contexts_df: DataFrame, depth: int, width: int, max_contexts: int
) -> DataFrame:
    """Return the start offsets of repeated substrings in contexts of up to ``width`` suffixes."""
    is_skewed = (F.col("variants") > max_contexts) & F.lit(width > 1)
    repeats_df = (
        contexts_df.filter(~is_skewed)
        .repartition("trigger")
        .sortWithinPartitions("trigger")
        .mapInArrow(partial(_sort_suffixes, depth=depth), _REPEATS_SCHEMA)
    )
    if contexts_df.filter(is_skewed).isEmpty():
        return repeats_df

    width = -(-width // _NARROWING_FACTOR)
    parts_df = checkpoint(
        _split_contexts(contexts_df.filter(is_skewed), depth, width), "narrowed"
    )
    distinct_df = _with_variant_counts(
        parts_df.groupBy(*_CONTEXT_KEYS, "lead", "bytes").agg(
            F.sum("copies").alias("copies")
        )
    )
    part_repeats_df = _find_repeats(distinct_df, depth, width, max_contexts)
    counts_df = (
        parts_df.groupBy(_CONTEXT_KEYS).count().join(part_repeats_df, _CONTEXT_KEYS)
    )
    skewed_repeats_df = (
        join_skewed(
            parts_df, checkpoint(counts_df, "narrowed-repeats"), _CONTEXT_KEYS, "count"
        )
        .groupBy("whole")
        .agg(
            F.min(F.col("shift") + F.col("first")).alias("first"),
            F.max(F.col("shift") + F.col("last")).alias("last"),
        )
    )
    return repeats_df.unionByName(skewed_repeats_df.select("whole.*", "first", "last"))


def _split_contexts(contexts_df: DataFrame, depth: int, width: int) -> DataFrame:
    """Split contexts into parts of ``width`` suffixes, keyed by the bytes those suffixes share.

    This longer key replaces the trigger. It is more selective, and parts within a common substring
    become identical; at width 1, each key has exactly one distinct part.
    """
    anchor = F.col("anchor")
    shift = F.col("shift")
    key_length = depth - width + 1
    part = F.substring("bytes", shift + 1, anchor - shift + depth)
    return (
        contexts_df.withColumn(
            "anchor", F.explode(F.sequence("lead", F.lit(0), F.lit(-width)))
        )
        .filter(anchor + key_length <= F.length("bytes"))
        .withColumn("shift", F.greatest(anchor - width + 1, F.lit(0)))
        .select(
            F.struct(_CONTEXT_KEYS).alias("whole"),
            shift,
            F.xxhash64(F.substring("bytes", anchor + 1, key_length)).alias("trigger"),
            F.xxhash64(part, anchor - shift).alias("context"),
            "copies",
            (anchor - shift).alias("lead"),
            part.alias("bytes"),
        )
    )


def _parse(
    batches: Iterator[pa.RecordBatch], parser: PrefixFreeParser
) -> Iterator[pa.RecordBatch]:
    def hash_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        digests = map(xxh3_64_intdigest, _iter_byte_slices(data, starts, ends))
        return np.fromiter(digests, np.uint64, len(starts)).view(np.int64)

    for batch in slice_by_bytes(batches, "text", _SLICE_BYTES):
        data, offsets = unpack_binary(batch["text"], np.uint8)
        doc_indices, starts, triggers = parser.phrases(data, offsets)
        ends = np.minimum(triggers + parser.depth, offsets[doc_indices + 1])
        context_hashes = hash_ranges(starts, ends)
        first, last, occurrences = _find_overlapping_runs(
            context_hashes, doc_indices, starts, ends
        )
        location_columns = {
            "start": (starts - offsets[doc_indices])[first],
            "lead": (triggers - starts)[first],
            "size": (ends - starts)[first],
            "occurrences": occurrences,
            "extent": starts[last] - starts[first],
        }
        yield pa.record_batch(
            {
                ROW_KEY: batch[ROW_KEY].take(doc_indices[first]),
                "trigger": hash_ranges(
                    triggers[first], triggers[first] + parser.trigger_bytes
                ),
                "context": context_hashes[first],
                **{
                    name: values.astype(np.int32)
                    for name, values in location_columns.items()
                },
            }
        )


def _find_overlapping_runs(
    context_hashes: np.ndarray,
    doc_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first phrase, last phrase and length of each run of overlapping equal contexts.

    A periodic text can have a phrase at every byte, but it has only a few such runs.
    """
    order = context_hashes.argsort(kind="stable")
    prev, curr = order[:-1], order[1:]
    is_run_start = np.ones(len(order), bool)
    is_run_start[1:] = (context_hashes[prev] != context_hashes[curr]) | (
        doc_indices[prev] != doc_indices[curr]
    )
    is_run_start[1:] |= starts[curr] > ends[prev]
    bounds = np.append(np.flatnonzero(is_run_start), len(order))
    text_order = order[is_run_start].argsort()
    run_starts = bounds[:-1][text_order]
    run_ends = bounds[1:][text_order]
    return order[run_starts], order[run_ends - 1], run_ends - run_starts


def _iter_byte_slices(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[memoryview]:
    return map(
        memoryview(data).__getitem__, map(slice, memoryview(starts), memoryview(ends))
    )


def _sort_suffixes(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    for shard in rebatch_by_key(batches, "trigger"):
        data, offsets = unpack_binary(shard["bytes"].combine_chunks(), np.uint8)
        leads, triggers, copies = (
            shard[name].to_numpy() for name in ("lead", "trigger", "copies")
        )
        is_repeated = repeated_suffixes(data, offsets, leads, triggers, copies, depth)
        max_distances = is_repeated.shape[1] - 1 - is_repeated[:, ::-1].argmax(axis=1)
        yield pa.record_batch(
            {
                "trigger": triggers,
                "context": shard["context"].to_numpy(),
                "first": leads - max_distances,
                "last": leads - is_repeated.argmax(axis=1),
            }
        ).filter(is_repeated.any(axis=1))


def _merge_ranges(ranges: Column) -> Column:
    """Merge overlapping or adjacent ranges into sorted, maximal spans.

    Sorting starts and ends independently preserves coverage and eliminates nested ranges.
    """

    def merge(sorted_ranges: Column) -> Column:
        first_ranges = F.filter(
            sorted_ranges,
            lambda x, i: (i == 0) | (x.start > F.get(sorted_ranges, i - 1).end),
        )
        last_ranges = F.filter(
            sorted_ranges,
            lambda x, i: (i == F.size(sorted_ranges) - 1)
            | (x.end < F.get(sorted_ranges, i + 1).start),
        )
        return F.arrays_zip(first_ranges.start, last_ranges.end).cast(_SPANS_TYPE)

    sorted_ranges = F.arrays_zip(F.sort_array(ranges.start), F.sort_array(ranges.end))
    return let(sorted_ranges.cast(_SPANS_TYPE), merge)


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return a struct of ``spans`` (empty if null) and the binary text with those spans removed."""

    def concat_gaps(full_text: Column) -> Column:
        starts = F.array_prepend(spans.end, 0)
        ends = F.array_append(spans.start, F.length(full_text))
        # Hex-encode the gaps: array_join only accepts strings, and a gap may not be valid UTF-8.
        gaps = F.zip_with(
            starts,
            ends,
            lambda start, end: F.hex(F.substring(full_text, start + 1, end - start)),
        )
        return F.unhex(F.array_join(gaps, ""))

    return F.struct(
        F.coalesce(spans, F.array().cast(_SPANS_TYPE)).alias("spans"),
        F.when(spans.isNull(), text).otherwise(let(text, concat_gaps)).alias("kept"),
    )
