"""A materialized BM25 index over a corpus, where every query is sent to every shard."""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import (
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    slice_by_bytes,
    unpack_binary,
)
from tallymill.llm.bm25 import (
    QueryBatch,
    Scorer,
    WeightedTerms,
    top_terms,
    weighted_postings,
)
from tallymill.llm.frames import SHUFFLE_CLEANUP_CONF, checkpoint
from tallymill.session import (
    get_core_count,
    count_scan_tasks,
    session_settings,
    get_shuffle_parallelism,
)

_POSTINGS_SCHEMA = "document long, terms binary, weights binary"
_HITS = "query long, hits binary"
_RANKED = "query long, documents binary"
# Per-slice limits: bytes of ids or weights processed, and documents scored, at a time.
_SLICE_BYTES, _SLICE_ROWS = 2**22, 500
# Maximum number of queries scored together, regardless of the query batch size.
_QUERIES_PER_SLICE = 3000
# Approximate size in bytes of the postings a task searches as one shard.
_SHARD_BYTES = 2**25
# Documents are partitioned in runs of this many rows, which usually colocates duplicate rows.
_ROUND_ROBIN_ROWS = 16
# An index with at least this many documents is compacted once it can shrink by this factor.
_SHRINK_ROWS, _SHRINK_FACTOR = 2**13, 3
# Disable file splitting and packing so that search tasks get an equal number of files.
_NO_FILE_SPLIT_CONF = {
    f"spark.sql.files.{key}": 2**40 for key in ("maxPartitionBytes", "openCostInBytes")
}
# Below this fraction of duplicates in a slice, copying scores costs more than recomputing them.
_DUPLICATE_FRACTION = 1 / 16
# Extra hits per query that a task keeps beyond its even share.
_EXTRA_HITS = 16
# A slice ends before it includes this many query-document pairs that score bounds could prune.
_WASTED_PAIRS = 2**15
# Queries are pruned again each time the number of searched documents grows by this factor.
_PRUNING_STEP = 8
# A hit packs the score bits above the bitwise-inverted document number, so better hits are larger.
_NUMBER_BITS, _NUMBER_MASK = 32, 2**32 - 1


class CorpusIndex:
    """BM25 term weights for a table's ``ids``. Documents are numbered in ``row_ids`` order."""

    def __init__(
        self,
        tokenized_df: DataFrame,
        row_ids: np.ndarray,
        id_type: np.dtype,
        idf: Broadcast,
        mean_length: float,
    ):
        self._spark = tokenized_df.sparkSession
        self._id_type = id_type
        self._vocabulary = len(idf.value)
        row_id_lookup = self._spark.sparkContext.broadcast(
            (np.sort(row_ids), row_ids.argsort())
        )

        def build_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sorted_row_ids, doc_numbers = row_id_lookup.value
            for batch in slice_by_bytes(batches, "ids", _SLICE_BYTES):
                ids, offsets = unpack_binary(batch["ids"], id_type)
                terms, doc_indices, weights = weighted_postings(
                    ids, offsets, idf.value, mean_length
                )
                order = doc_indices.astype(np.min_scalar_type(batch.num_rows)).argsort(
                    kind="stable"
                )
                doc_offsets = lengths_to_offsets(
                    np.bincount(doc_indices, minlength=batch.num_rows)
                )
                yield pa.record_batch(
                    {
                        "document": doc_numbers[
                            sorted_row_ids.searchsorted(batch["row_id"].to_numpy())
                        ],
                        "terms": pack_binary(terms.astype(id_type)[order], doc_offsets),
                        "weights": pack_binary(
                            weights.astype(np.float32)[order], doc_offsets
                        ),
                    }
                )

        postings_df = tokenized_df.select("row_id", "ids").mapInArrow(
            build_postings, _POSTINGS_SCHEMA
        )
        cores = get_core_count(self._spark)
        partition_key = F.floor(F.col("document") / _ROUND_ROBIN_ROWS)
        partitioned_df = postings_df.repartition(
            get_shuffle_parallelism(self._spark) // cores * cores, partition_key
        )
        self._store(partitioned_df, len(row_ids))

    def shrink_to(self, keep_mask: np.ndarray) -> None:
        """Release documents outside ``keep_mask``; later searches must not seed or allow them.

        Every search scans the whole index, so it is compacted once only a small fraction is needed.
        """
        count = np.count_nonzero(keep_mask)
        if self._stored >= max(count * _SHRINK_FACTOR, _SHRINK_ROWS):
            with session_settings(self._spark, _NO_FILE_SPLIT_CONF):
                self._store(
                    self._postings.filter(_is_set(keep_mask, F.col("document"))), count
                )

    def neighbours(
        self,
        seeds: np.ndarray,
        allowed_mask: np.ndarray,
        depth: int,
        query_terms: int | None,
    ) -> list[np.ndarray]:
        """Return the top-ranked documents in ``allowed_mask`` for each seed, best first.

        Each list is a prefix of the exact ranking. It has ``depth`` documents, or fewer if the hits
        are heavily skewed towards one task; a greater depth then extends the list.
        """
        id_by_terms: dict[bytes, int] = {}
        term_arrays = self._queries(seeds, query_terms)
        query_ids = [
            id_by_terms.setdefault(terms.tobytes(), len(id_by_terms))
            for terms in term_arrays
        ]
        term_arrays = [np.frombuffer(terms, self._id_type) for terms in id_by_terms]
        queries = QueryBatch(term_arrays, self._vocabulary)
        request = self._spark.sparkContext.broadcast(
            (queries, np.packbits(allowed_mask))
        )
        hits_per_task = min(depth // self._tasks + _EXTRA_HITS, depth)
        search = partial(
            _search, request=request, id_type=self._id_type, depth=hits_per_task
        )
        with session_settings(self._spark, SHUFFLE_CLEANUP_CONF | _NO_FILE_SPLIT_CONF):
            results = (
                self._postings.mapInArrow(search, _HITS)
                .repartition(self._tasks, "query")
                .groupBy("query")
                .agg(F.collect_list("hits").alias("parts"))
                .mapInArrow(
                    partial(_merge_hits, depth=depth, share=hits_per_task), _RANKED
                )
                .toArrow()
            )
        request.destroy()
        rankings = [np.empty(0, np.uint32)] * len(id_by_terms)
        for query_id, documents in zip(
            results["query"].to_pylist(), results["documents"]
        ):
            rankings[query_id] = np.frombuffer(documents.as_buffer(), np.uint32)
        return [rankings[query_id] for query_id in query_ids]

    def _store(self, postings_df: DataFrame, count: int) -> None:
        self._postings = checkpoint(postings_df, "postings").coalesce(
            get_core_count(self._spark)
        )
        with session_settings(self._spark, _NO_FILE_SPLIT_CONF):
            self._stored, self._tasks = count, count_scan_tasks(self._postings)

    def _queries(self, seeds: np.ndarray, count: int | None) -> list[np.ndarray]:
        seed_table = pa.table({"document": seeds, "query": np.arange(len(seeds))})
        rows = self._postings.join(
            F.broadcast(self._spark.createDataFrame(seed_table)), "document"
        )
        if count is None:
            packed_terms = (
                rows.drop("weights").toArrow().sort_by("query")["terms"].to_pylist()
            )
            return [np.frombuffer(terms, self._id_type) for terms in packed_terms]
        rows = rows.toArrow().sort_by("query")
        return [
            top_terms(
                np.frombuffer(terms, self._id_type),
                np.frombuffer(weights, np.float32),
                count,
            )
            for terms, weights in zip(
                rows["terms"].to_pylist(), rows["weights"].to_pylist()
            )
        ]


class _TopHits:
    """The running top ``depth`` hits per query. Scores below the lowest of them are discarded."""

    def __init__(self, num_queries: int, depth: int):
        self._depth = depth
        self._full = depth + depth // 2
        self._hits = np.full((num_queries, self._full + _SLICE_ROWS), -1, np.int64)
        self._counts = np.zeros(num_queries, np.int64)
        self.floors = np.zeros(num_queries, np.float32)

    def add(
        self, query_ids: np.ndarray, documents: np.ndarray, scores: np.ndarray
    ) -> None:
        """Add hits from a document-by-query score matrix of at most ``_SLICE_ROWS`` rows."""
        if len(documents) > self._full and not self.floors[query_ids].any():
            self.floors[query_ids] = np.partition(scores.T, -self._depth)[
                :, -self._depth
            ]
        flat_indices = np.flatnonzero(scores >= self.floors[query_ids])
        rows = flat_indices // len(query_ids)
        cols = flat_indices - rows * len(query_ids)
        hits = (
            scores.view(np.int32).reshape(-1)[flat_indices].astype(np.int64)
            << _NUMBER_BITS
        )
        hits |= (~documents & _NUMBER_MASK)[rows]
        counts = np.bincount(cols, minlength=len(query_ids))
        write_indices = concat_ranges(
            query_ids * self._hits.shape[1] + self._counts[query_ids], counts
        )
        query_order = cols.astype(np.min_scalar_type(len(query_ids))).argsort(
            kind="stable"
        )
        self._hits.reshape(-1)[write_indices] = hits[query_order]
        self._counts[query_ids] += counts
        self._trim(np.flatnonzero(self._counts > self._full))

    def result(self) -> np.ndarray:
        """Return one unsorted row of hits per query."""
        self._trim(np.flatnonzero(self._counts > self._depth))
        return self._hits[:, : self._counts.min()]

    def _trim(self, query_ids: np.ndarray) -> None:
        max_count = self._counts[query_ids].max(initial=self._depth)
        hits = self._hits[query_ids, :max_count]
        hits.partition(max_count - self._depth)
        self._hits[query_ids, : self._depth] = hits[:, -self._depth :]
        self._hits[query_ids, self._depth : max_count] = -1
        self.floors.view(np.int32)[query_ids] = hits[:, -self._depth] >> _NUMBER_BITS
        self._counts[query_ids] = self._depth


def _is_set(mask: np.ndarray, number: Column) -> Column:
    """Return ``mask[number]`` as a column, using a bitmap literal."""
    bitmap = F.lit(np.packbits(mask, bitorder="little").tobytes())
    byte = F.substring(bitmap, F.shiftright(number, 3) + 1, 1)
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), number % 8) == 1


def _search(
    batches: Iterator[pa.RecordBatch], request: Broadcast, id_type: np.dtype, depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top hits across all shards of a task."""
    queries, packed_mask = request.value
    top_hits = _TopHits(len(queries.order), depth)
    for shard in _iter_shards(
        batches, np.unpackbits(packed_mask).view(bool), queries, id_type
    ):
        # Search a query's own family first: most top hits are there, which helps prune the rest.
        for in_family, (family, documents) in product((True, False), shard.items()):
            if len(query_ids := queries.members(family, in_family)):
                for block in _score_candidates(
                    queries, query_ids, top_hits.floors, family, documents, id_type
                ):
                    top_hits.add(*block)
    if (hit_matrix := top_hits.result()).size:
        hits = pack_binary(
            hit_matrix.ravel(), np.arange(len(hit_matrix) + 1) * hit_matrix.shape[1]
        )
        yield pa.record_batch({"query": np.arange(len(hit_matrix)), "hits": hits})


def _iter_shards(
    batches: Iterator[pa.RecordBatch],
    allowed_mask: np.ndarray,
    queries: QueryBatch,
    id_type: np.dtype,
) -> Iterator[dict[int, pa.RecordBatch]]:
    """Yield the allowed documents grouped by family, in shards of about ``_SHARD_BYTES``.

    Advancing the iterator clears the previous shard and releases its memory to the OS.
    """
    filtered_batches = (
        batch.filter(allowed_mask[batch["document"].to_numpy()]) for batch in batches
    )
    slices = slice_by_bytes(filtered_batches, "weights", _SLICE_BYTES)
    while True:
        batches_by_family, shard_bytes = defaultdict(list), 0
        while shard_bytes < _SHARD_BYTES and (batch := next(slices, None)) is not None:
            families = queries.families_of(*unpack_binary(batch["terms"], id_type))
            for family in np.unique(families):
                batches_by_family[family].append(batch.filter(families == family))
            shard_bytes += batch.nbytes
        if not batches_by_family:
            return
        shard = {
            family: pa.concat_batches(batches_by_family.pop(family))
            for family in sorted(batches_by_family)
        }
        pa.default_memory_pool().release_unused()
        yield shard
        shard.clear()
        pa.default_memory_pool().release_unused()


def _score_candidates(
    queries: QueryBatch,
    query_ids: np.ndarray,
    thresholds: np.ndarray,
    family: int,
    documents: pa.RecordBatch,
    id_type: np.dtype,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query ids, documents and scores for all pairs whose upper bound meets the threshold.

    Documents are scored in descending order of their bounds. The caller raises ``thresholds`` in
    place as it consumes the results, which prunes more of the remaining pairs.
    """
    query_bounds, doc_bounds = queries.bounds(
        family, query_ids, _unpack_weighted_terms(documents, id_type)
    )
    doc_order = (-doc_bounds).argsort(kind="stable")
    start, end = 0, _SLICE_ROWS
    while start < len(doc_order):
        rows = doc_order[start:end]
        required_bounds = thresholds[query_ids] - query_bounds
        query_order = required_bounds.argsort(kind="stable")
        candidate_counts = required_bounds[query_order].searchsorted(
            doc_bounds[rows], "right"
        )
        for offset in range(0, candidate_counts[0], _QUERIES_PER_SLICE):
            counts = (candidate_counts - offset).clip(0, _QUERIES_PER_SLICE)
            candidate_queries = query_ids[query_order[offset : offset + counts[0]]]
            scorer = queries.scorer(family, candidate_queries)
            for row_slice in _balanced_slices(counts):
                doc_batch = documents.take(rows[row_slice])
                num_queries = counts[row_slice.start]
                scores = _score_deduplicated(scorer, doc_batch, id_type, num_queries)
                yield candidate_queries[:num_queries], doc_batch[
                    "document"
                ].to_numpy(), scores
        start, end = end, end * _PRUNING_STEP


def _balanced_slices(candidate_counts: np.ndarray) -> Iterator[slice]:
    """Split documents, sorted by descending candidate query count, into slices of similar count."""
    start, end = 0, np.count_nonzero(candidate_counts)
    while start < end:
        wasted_pairs = (
            candidate_counts[start] - candidate_counts[start:end][:_SLICE_ROWS]
        ).cumsum()
        size = wasted_pairs.searchsorted(_WASTED_PAIRS)
        yield slice(start, start + size)
        start += size


def _score_deduplicated(
    scorer: Scorer, documents: pa.RecordBatch, id_type: np.dtype, first: int
) -> np.ndarray:
    """Return one row of scores per document, reusing scores for consecutive duplicates."""
    terms = documents["terms"]
    weights = documents["weights"]
    is_duplicate = pc.and_(
        pc.equal(terms[1:], terms[:-1]), pc.equal(weights[1:], weights[:-1])
    )
    if is_duplicate.true_count <= _DUPLICATE_FRACTION * len(is_duplicate):
        return scorer.scores(*_unpack_weighted_terms(documents, id_type), first=first)
    is_run_start = np.append(True, ~is_duplicate.to_numpy(zero_copy_only=False))
    scores = scorer.scores(
        *_unpack_weighted_terms(documents.filter(is_run_start), id_type), first=first
    )
    return scores.take(is_run_start.cumsum() - 1, axis=0)


def _unpack_weighted_terms(
    postings: pa.RecordBatch, id_type: np.dtype
) -> WeightedTerms:
    terms, offsets = unpack_binary(postings["terms"], id_type)
    return terms, unpack_binary(postings["weights"], np.float32)[0], offsets


def _merge_hits(
    batches: Iterator[pa.RecordBatch], depth: int, share: int
) -> Iterator[pa.RecordBatch]:
    """Rank each query's hits, stopping where a task capped at ``share`` may have dropped some."""
    for batch in batches:
        task_hits = batch["parts"]
        hits, offsets = unpack_binary(task_hits.flatten(), np.int64)
        cutoffs = np.minimum.reduceat(hits, offsets[:-1]) * (np.diff(offsets) == share)
        rankings = []
        for start, end in pairwise(
            lengths_to_offsets(task_hits.value_lengths().to_numpy())
        ):
            query_hits = hits[offsets[start] : offsets[end]]
            top_hits = np.sort(query_hits[query_hits >= cutoffs[start:end].max()])[
                ::-1
            ][:depth]
            rankings.append((~top_hits & _NUMBER_MASK).astype(np.uint32).tobytes())
        yield pa.record_batch(
            {"query": batch["query"], "documents": pa.array(rankings, pa.binary())}
        )
