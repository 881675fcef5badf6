"""Near-duplicate document detection using SimHash and bit-sliced comparison.

1. Hash each text to a 64-bit fingerprint and deduplicate the fingerprints.
2. Split the bits into more bands than the maximum Hamming distance, so that two close fingerprints
   match exactly on some combination of bands. Bucketing by every combination misses no close pair.
3. Compare within buckets using ``bit_slices``. A large bucket is split into parts, and each pair of
   parts forms its own tile. A tile emits only a spanning forest rather than all of its edges.
4. Merge the edges into connected components using ``components``.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallymill.llm.batches import run_boundaries, rebatch_by_key
from tallymill.llm.bit_slices import BITS, unpack_bits, find_hamming_pairs
from tallymill.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    star_edges,
    union_sets,
)
from tallymill.llm.expressions import indexes, text_or_empty
from tallymill.llm.frames import ROW_KEY, checkpoint, join_skewed, repeat_rows, row_key

_HASH_SEED = 42
# Long texts are processed in chunks of about 1 MB that end on word boundaries.
_TEXT_CHUNK_PATTERN = re.compile(rb".{1,1048576}\S*", re.DOTALL)
# More bands give smaller buckets but more fan-out; this caps the buckets per fingerprint.
_MAX_BAND_COMBINATIONS = 128


def compute_simhash(text: bytes, shingle_words: int = 4) -> int:
    """Return the SimHash of UTF-8 text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles,
    including duplicates. Words are split on ASCII whitespace and A-Z is lowercased. A text with too
    few words is a single shingle, and a text with no words has fingerprint zero.
    """
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    for shingles in _iter_shingle_batches(text, shingle_words):
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )
        bit_counts += unpack_bits(hashes).sum(axis=0, dtype=np.int32)
        num_shingles += len(hashes)
    return int(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little").view(np.int64)[0]
    )


def near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    part_size: int = 2048,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest id in the connected component, and is null only if all its ids
    are. Null and empty texts have fingerprint zero and are matched like any other. ``part_size`` is
    the number of fingerprints per part of a large bucket and does not affect the result.
    """
    fingerprints_df = _compute_fingerprints(docs_df, shingle_words)
    members_df, representatives_df = _cluster_fingerprints(
        fingerprints_df, max_distance, part_size
    )
    labels_df = checkpoint(
        join_skewed(members_df, representatives_df, ["root"], "members"),
        "simhash-labels",
    )
    return join_skewed(fingerprints_df, labels_df, ["fingerprint"], "documents").select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    part_size: int = 2048,
) -> DataFrame:
    """Keep only the row with the smallest id from each of the ``near_duplicate_groups``."""
    fingerprints_df = _compute_fingerprints(docs_df, shingle_words)
    _, representatives_df = _cluster_fingerprints(
        fingerprints_df, max_distance, part_size
    )
    selected_df = representatives_df.select(
        F.col("leader")[ROW_KEY].alias(ROW_KEY), F.lit(1).alias("copies")
    )
    return repeat_rows(docs_df, row_key(), selected_df, fingerprints_df)


def build_fingerprint_edges(
    distinct_df: DataFrame, max_distance: int, part_size: int = 2048
) -> DataFrame:
    """Return ``fingerprint`` edges that give the same connected components as all close pairs."""
    masks = build_band_masks(max_distance, distinct_df.count() / part_size)
    fingerprint, num_parts, own_part, other_part = map(
        F.col, ("fingerprint", "parts", "own", "other")
    )
    bucket_keys = [
        F.xxhash64(F.lit(mask), fingerprint.bitwiseAND(mask)) for mask in masks
    ]
    bucketed_df = distinct_df.select(
        fingerprint, F.explode(F.array(*bucket_keys)).alias("bucket")
    )
    bucket_sizes_df = checkpoint(
        bucketed_df.groupBy("bucket").count().filter("count > 1"), "simhash-buckets"
    )
    return (
        join_skewed(bucketed_df, bucket_sizes_df, ["bucket"], "count")
        .withColumn("parts", F.ceil(F.col("count") / part_size))
        .withColumn("own", F.pmod(F.xxhash64(fingerprint), num_parts))
        .withColumn("other", F.explode(indexes(num_parts)))
        .filter((num_parts == 1) | (own_part != other_part))
        .select(
            fingerprint,
            F.xxhash64("bucket", F.sort_array(F.array(own_part, other_part))).alias(
                "tile"
            ),
        )
        .repartition("tile")
        .sortWithinPartitions("tile", "fingerprint")
        .mapInArrow(partial(_find_tile_edges, radius=max_distance), EDGE_SCHEMA)
    )


def build_band_masks(max_distance: int, target_buckets: float) -> list[int]:
    """Return signed bit masks such that two close fingerprints are equal under at least one."""
    if not 0 <= max_distance < BITS:
        raise ValueError(
            f"max_distance must be from 0 to {BITS - 1}, not {max_distance}"
        )
    num_bands = max_distance + 1
    while (
        2 ** (BITS * (num_bands - max_distance) / num_bands) < target_buckets
        and comb(num_bands + 1, max_distance) <= _MAX_BAND_COMBINATIONS
    ):
        num_bands += 1
    band_bits = [
        sum(1 << bit for bit in range(band, BITS, num_bands))
        for band in range(num_bands)
    ]
    masks = [
        sum(combination)
        for combination in combinations(band_bits, num_bands - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _iter_shingle_batches(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    words, has_full_shingle = [], False
    for chunk in _TEXT_CHUNK_PATTERN.finditer(text):
        words = (
            words[max(len(words) - shingle_words + 1, 0) :] + chunk[0].lower().split()
        )
        has_full_shingle |= len(words) >= shingle_words
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
    if words and not has_full_shingle:
        yield iter([b" ".join(words)])


def _compute_fingerprints(docs_df: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprint = simhash_udf(text_or_empty().cast("binary")).alias("fingerprint")
    return checkpoint(
        docs_df.select("doc_id", row_key().alias(ROW_KEY), fingerprint), "fingerprints"
    )


def _cluster_fingerprints(
    fingerprints_df: DataFrame, max_distance: int, part_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each distinct fingerprint's ``root`` and each root's representative (``leader``)."""
    sort_key = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", ROW_KEY)
    distinct_df = checkpoint(
        fingerprints_df.groupBy("fingerprint").agg(
            F.count("*").alias("documents"), F.min(sort_key).alias("senior")
        ),
        "distinct-fingerprints",
    )
    roots_df = connected_components(
        build_fingerprint_edges(distinct_df, max_distance, part_size)
    )
    members_df = checkpoint(
        distinct_df.join(
            roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        ).withColumn("root", F.coalesce("root", "fingerprint")),
        "simhash-members",
    )
    representatives_df = members_df.groupBy("root").agg(
        F.count("*").alias("members"), F.min("senior").alias("leader")
    )
    return members_df.drop("senior"), representatives_df


def _find_tile_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for tiles in rebatch_by_key(batches, "tile"):
        fingerprints = tiles["fingerprint"].to_numpy()
        bounds = run_boundaries(tiles["tile"].to_numpy())
        tile_ends = bounds[1:].repeat(np.diff(bounds))
        roots = np.arange(len(fingerprints))
        for left, right in find_hamming_pairs(
            fingerprints.view(np.uint64), tile_ends, radius
        ):
            roots = union_sets(roots, left, right)
        yield star_edges(fingerprints, roots)
