"""Pack documents into training sequences of related text using lexical retrieval.

1. The corpus is tokenized once and checkpointed, and global document frequencies are computed.
2. A seed document starts a window and queries every shard of a BM25 index. The top unused hits
   across the corpus fill the window, and any overflow seeds another one. Seeds are queried in
   batches and assigned hits sequentially; a seed whose hits were all taken is retried. Packed
   documents are pruned from the index.
3. Once the remaining documents fit into one shard, a single task packs them in the same way.

The search is exhaustive, so its cost is quadratic in the corpus size. Tokens stay on the
executors; the driver holds only a few numbers per document and the terms of one batch.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import (
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    slice_by_bytes,
    unpack_binary,
)
from tallymill.llm.bm25 import IndexShard, compute_idf, build_postings
from tallymill.llm.expressions import text_or_empty
from tallymill.llm.frames import checkpoint
from tallymill.llm.retrieval import CorpusIndex
from tallymill.llm.tokenizing import Encoder, default_tokenizer_file, read_tokenizer
from tallymill.storage import generate_run_path

ID_TYPE = np.dtype("<u4")

_TOKENIZED_SCHEMA = (
    "doc_id long, row_id long, ids binary, doc_tokens long, "
    "tally array<struct<term: long, holders: long>>"
)
_PIECE_SCHEMA = (
    "doc_id long, row_id long, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)
# A run is a contiguous range of a document's tokens and its offset in a batch's concatenated windows.
_RUN_COLUMNS = ("row_id", "start", "length", "batch", "place")
# Flush runs to shared storage once this many are buffered.
_HELD_RUNS = 2**16
# Chunk sizes in bytes for tokenizing text and for splitting token ids into pieces.
_SLICE_BYTES = 12 * 1024 * 1024
_CUT_BYTES = 2 * 1024 * 1024
# Hits that a batch of seeds fetches per pending document, and the (min, max) total per batch.
_HITS_PER_DOCUMENT = 32
_BATCH_HITS = (2**21, 2**23)
# Minimum number of hits requested per seed.
_LEAST_DEPTH = 512
# Bit offset of the batch number within a sequence id; the final shard is batch 0.
_SEQUENCE_BITS = 32


def pack_documents(
    docs: DataFrame,
    window: int = 1024,
    *,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    shard_tokens: int = 2**20,
    query_terms: int | None = None,
) -> DataFrame:
    """Tokenize documents and split them into pieces that fill sequences of ``window`` tokens.

    Each document is encoded as its token ids followed by ``end_id``; null or empty text yields only
    ``end_id``. Every token belongs to exactly one piece, and at most one sequence is short. A seed's
    query uses all of its terms, or the top ``query_terms`` by weight if set. Every unused document
    in the corpus is a candidate; ties go to the smaller id. Overflow remaining at the end is packed
    together. ``shard_tokens`` is the maximum number of tokens packed by a single task.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the document's
    ``doc_tokens``, ``sequence_id`` (unique, not consecutive), ``offset`` within the sequence, and
    ``ids`` as little-endian 32-bit integers. Duplicate rows are all packed, with distinct ``row_id``
    values; rows with the same ``doc_id`` share a window only when no other candidate remains.
    """
    spec = read_tokenizer(tokenizer_file or default_tokenizer_file())
    sizes = [size for size in (window, shard_tokens, query_terms) if size is not None]
    if min(sizes) < 1 or not 0 <= end_id < spec["size"]:
        raise ValueError(
            "sizes must be positive, and end_id must be an id of the tokenizer"
        )
    spark = docs.sparkSession
    sc = spark.sparkContext
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.monotonically_increasing_id().alias("row_id"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    tokenize = partial(_tokenize, spec=sc.broadcast(spec), end_id=end_id)
    tokenized_df = checkpoint(texts.mapInArrow(tokenize, _TOKENIZED_SCHEMA), "tokens")

    idf_weights, mean_length, total_tokens = _corpus_statistics(
        tokenized_df, spec["size"]
    )
    idf = sc.broadcast(idf_weights)
    token_dtype = Encoder(**spec).dtype

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("row_id", "ascending")])
        ids, offsets = unpack_binary(shard["ids"].combine_chunks(), token_dtype)
        index = IndexShard(ids, offsets, idf.value, mean_length)
        doc_keys = (
            shard["doc_id"]
            .combine_chunks()
            .dictionary_encode("encode")
            .indices.to_numpy()
        )
        lengths = np.diff(offsets) - shard["start"].to_numpy()
        order = retrieval_order(index, lengths, doc_keys, window, query_terms)
        runs = shard.append_column("length", [lengths]).take(order)
        runs = runs.append_column("place", [lengths_to_offsets(lengths[order])[:-1]])
        return _split_into_pieces(runs, token_dtype, window)

    def pack_in_single_task(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("batch", F.lit(0))
            .groupBy("batch")
            .applyInArrow(pack_shard, _PIECE_SCHEMA)
        )

    def split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in slice_by_bytes(batches, "ids", _CUT_BYTES):
            yield from _split_into_pieces(
                pa.table(runs), token_dtype, window
            ).to_batches()

    tokenized_df = tokenized_df.drop("tally")
    if total_tokens <= shard_tokens:
        return pack_in_single_task(tokenized_df.withColumn("start", F.lit(0)))

    doc_metadata = tokenized_df.drop("ids").toArrow()
    doc_metadata = doc_metadata.sort_by(
        [("doc_id", "ascending"), ("row_id", "ascending")]
    )
    row_ids = doc_metadata["row_id"].to_numpy()
    doc_keys = (
        doc_metadata["doc_id"]
        .combine_chunks()
        .dictionary_encode("encode")
        .indices.to_numpy()
    )
    corpus_index = CorpusIndex(tokenized_df, row_ids, token_dtype, idf, mean_length)
    state = _PackingState(doc_metadata["doc_tokens"].to_numpy(), doc_keys, window)

    def find_neighbours(
        seeds: np.ndarray, allowed: np.ndarray, depth: int
    ) -> list[np.ndarray]:
        corpus_index.shrink_to(state.left > 0)
        return corpus_index.neighbours(seeds, allowed, depth, query_terms)

    runs_path = generate_run_path(spark, "runs")
    for runs in state.fill(find_neighbours, shard_tokens):
        runs_table = pa.table([row_ids[runs[:, 0]], *runs.T[1:]], names=_RUN_COLUMNS)
        spark.createDataFrame(runs_table).write.parquet(runs_path, mode="append")

    pending = np.flatnonzero(state.left)
    final_shard = pa.table(
        {"row_id": row_ids[pending], "start": (state.lengths - state.left)[pending]}
    )
    pieces = tokenized_df.join(spark.read.parquet(runs_path), "row_id").mapInArrow(
        split_runs, _PIECE_SCHEMA
    )
    return pieces.union(
        pack_in_single_task(
            tokenized_df.join(spark.createDataFrame(final_shard), "row_id")
        )
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into training rows: ``sequence_id``, ``n_tokens``, ``offsets`` and ``ids``.

    ``offsets`` holds the start of each piece, for attention masks. A short sequence is padded to
    ``window`` unless its length is a power of two, which is treated as a separate batch shape.
    """
    length = F.col("n_tokens")
    sorted_pieces = F.col("pieces")
    sequence_tokens = F.aggregate(
        sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = (
        F.when(F.bit_count(length) == 1, length).otherwise(window).cast("int")
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        )
        .select(
            "sequence_id",
            length,
            sorted_pieces["offset"].alias("offsets"),
            F.rpad(sequence_tokens, padded_length * ID_TYPE.itemsize, padding).alias(
                "ids"
            ),
        )
    )


def retrieval_order(
    index: IndexShard,
    lengths: np.ndarray,
    names: np.ndarray,
    window: int,
    query_terms: int | None,
) -> list[int]:
    """Return a shard's document indices in the order they are packed into consecutive windows.

    ``names`` holds sorted document keys; rows of the same document share a key.
    """
    duplicate_slices = list(
        map(slice, names.searchsorted(names), names.searchsorted(names, "right"))
    )
    lengths, used_penalty = lengths.tolist(), np.zeros(len(lengths))
    order = []
    window_offset = 0
    scores = used_penalty.copy()
    for _ in lengths:
        doc_idx = int(scores.argmax())
        order.append(doc_idx)
        used_penalty[doc_idx] = scores[doc_idx] = -np.inf
        starts_window = window_offset == 0 or window_offset + lengths[doc_idx] > window
        window_offset = (window_offset + lengths[doc_idx]) % window
        if starts_window:
            scores = (
                index.search(index.telling_terms(doc_idx, query_terms)) + used_penalty
            )
        scores[duplicate_slices[doc_idx]] = used_penalty[duplicate_slices[doc_idx]] - 1
    return order


class _PackingState:
    """Tracks each document's remaining token count (``left``) as windows are filled."""

    def __init__(self, lengths: np.ndarray, names: np.ndarray, window: int):
        self.lengths, self.left = lengths, lengths.copy()
        self._names, self._window = names, window
        self._unused = np.ones(len(lengths), bool)

    def fill(
        self, neighbours: Callable[..., list], shard_tokens: int
    ) -> Iterator[np.ndarray]:
        """Yield ``_RUN_COLUMNS`` rows, keyed by document index, until the rest fits into one shard."""
        run_buffer, depth = [], _LEAST_DEPTH
        for batch_id in count(1):
            pending = np.flatnonzero(self.left)
            is_done = self.lengths[pending].sum() <= shard_tokens
            if is_done or sum(map(len, run_buffer)) >= _HELD_RUNS:
                yield np.concatenate(run_buffer)
                run_buffer = []
            if is_done:
                return
            if self.left[self._unused].sum() < self._window:
                self._unused[pending] = True
            hit_budget = int(np.clip(_HITS_PER_DOCUMENT * len(pending), *_BATCH_HITS))
            batch_size = max(min(hit_budget // depth, len(pending) // 4), 1)
            seeds = pending[self._unused[pending].argsort(kind="stable")[:batch_size]]
            hits_per_seed = neighbours(seeds, self._unused, depth)
            num_unused = int(self._unused.sum())
            is_last_window = self.left.sum() < self._window

            runs, batch_offset, num_deferred = [], 0, 0
            for seed, hits in zip(seeds.tolist(), hits_per_seed):
                if not self.left[seed]:
                    continue
                assignments, capacity = self._choose(
                    seed, hits, len(hits) == num_unused
                )
                if capacity and not is_last_window:
                    # Commit only the windows that the seed fills on its own; defer the remainder.
                    assignments = [
                        (seed, self.left[seed] // self._window * self._window)
                    ]
                    num_deferred += 1
                for doc_idx, length in assignments:
                    if length:
                        start = self.lengths[doc_idx] - self.left[doc_idx]
                        runs.append((doc_idx, start, length, batch_id, batch_offset))
                        self.left[doc_idx] -= length
                        self._unused[doc_idx] = False
                        batch_offset += length
            run_buffer.append(np.array(runs, np.int64).reshape(-1, len(_RUN_COLUMNS)))
            if (
                num_deferred > batch_size / 2
                and min(map(len, hits_per_seed)) < num_unused
            ):
                depth *= 2
            elif num_deferred < batch_size / 16:
                depth = max(depth // 2, _LEAST_DEPTH)

    def _choose(
        self, seed: int, hits: np.ndarray, is_exhaustive: bool
    ) -> tuple[list, int]:
        """Return (document, token count) pairs for a seed's windows, and the remaining capacity."""
        assignments = [(seed, self.left[seed])]
        capacity = -self.left[seed] % self._window
        candidates = self._candidates(seed, hits, is_exhaustive)
        while capacity and (doc_idx := next(candidates, None)) is not None:
            length = self.left[doc_idx]
            overflow = max(length - capacity, 0) % self._window
            assignments.append((doc_idx, length - overflow))
            capacity = max(capacity - length, 0)
        return assignments, capacity

    def _candidates(
        self, seed: int, hits: np.ndarray, is_exhaustive: bool
    ) -> Iterator[int]:
        """Yield unused hits; duplicate document ids come last, and only if ``hits`` is exhaustive."""
        seen_keys, duplicates = {self._names[seed]}, []
        for doc_idx in hits[self._unused[hits] & (hits != seed)]:
            if self._names[doc_idx] in seen_keys:
                duplicates.append(doc_idx)
            else:
                seen_keys.add(self._names[doc_idx])
                yield doc_idx
        if is_exhaustive:
            yield from duplicates


def _tokenize(
    batches: Iterator[pa.RecordBatch], spec: Broadcast, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents, storing each slice's document frequencies in its first row's ``tally``."""
    encoder = Encoder(**spec.value)
    for batch in slice_by_bytes(batches, "text", _SLICE_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        doc_freqs = np.bincount(build_postings(ids, offsets)[0])
        terms = np.flatnonzero(doc_freqs)
        term_stats = pa.StructArray.from_arrays(
            [terms, doc_freqs[terms]], ["term", "holders"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "row_id": batch["row_id"],
                "ids": pack_binary(ids, offsets),
                "doc_tokens": np.diff(offsets),
                "tally": pa.ListArray.from_arrays(
                    [0] + [len(terms)] * batch.num_rows, term_stats
                ),
            }
        )


def _corpus_statistics(
    tokenized_df: DataFrame, vocab_size: int
) -> tuple[np.ndarray, float, int]:
    """Return IDF weights, mean document length and total tokens; collects at most one row per term."""
    num_docs, total_tokens = tokenized_df.agg(F.count("*"), F.sum("doc_tokens")).first()
    term_stats = (
        tokenized_df.select(F.inline("tally"))
        .groupBy("term")
        .agg(F.sum("holders"))
        .toArrow()
    )
    doc_freqs = np.zeros(vocab_size)
    doc_freqs[term_stats[0].to_numpy()] = term_stats[1].to_numpy()
    return (
        compute_idf(doc_freqs, num_docs),
        total_tokens / num_docs if total_tokens else 1.0,
        total_tokens or 0,
    )


def _split_into_pieces(runs: pa.Table, token_dtype: np.dtype, window: int) -> pa.Table:
    ids, offsets = unpack_binary(runs["ids"].combine_chunks(), token_dtype)
    start, length, batch_id, batch_offset = (
        runs[name].to_numpy().astype(np.int64) for name in _RUN_COLUMNS[1:]
    )
    ids = ids[concat_ranges(offsets[:-1] + start, length)]
    piece_counts = (batch_offset + length - 1) // window - batch_offset // window + 1
    run_idx = np.arange(len(runs)).repeat(piece_counts)
    window_idx = concat_ranges(batch_offset // window, piece_counts)
    piece_starts = np.maximum(window_idx * window, batch_offset[run_idx])
    piece_lengths = (
        np.minimum((window_idx + 1) * window, (batch_offset + length)[run_idx])
        - piece_starts
    )
    return pa.table(
        {
            "doc_id": runs["doc_id"].take(run_idx),
            "row_id": runs["row_id"].take(run_idx),
            "start": piece_starts + (start - batch_offset)[run_idx],
            "length": piece_lengths,
            "doc_tokens": runs["doc_tokens"].take(run_idx),
            "sequence_id": (batch_id[run_idx] << _SEQUENCE_BITS) + window_idx,
            "offset": piece_starts % window,
            "ids": pack_binary(ids.astype(ID_TYPE), lengths_to_offsets(piece_lengths)),
        }
    )
