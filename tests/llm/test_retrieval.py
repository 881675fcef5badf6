from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm import retrieval
from tallymill.llm.batches import lengths_to_offsets, pack_binary, unpack_binary
from tallymill.llm.bm25 import (
    IndexShard,
    QueryBatch,
    Scorer,
    compute_idf,
    build_postings,
)
from tallymill.llm.retrieval import CorpusIndex

VOCAB_SIZE = 5_000


def make_trilingual_documents(count):
    """Generate synthetic documents from language-specific, shared and rare token IDs."""
    rng = np.random.default_rng(0)
    documents = []
    for doc_id in range(count):
        language_terms = rng.integers(10, 110, 80) + 100 * (doc_id % 3)
        shared_terms = rng.integers(0, 10, 5)
        rare_terms = rng.integers(10, VOCAB_SIZE, 5)
        documents.append(
            np.concatenate([language_terms, shared_terms, rare_terms]).astype(np.uint16)
        )
    return documents


def build_indexes(spark, documents):
    ids = np.concatenate(documents)
    offsets = lengths_to_offsets([len(doc) for doc in documents])
    doc_freqs = np.bincount(build_postings(ids, offsets)[0], minlength=VOCAB_SIZE)
    idf = compute_idf(doc_freqs, len(documents))
    avg_doc_length = len(ids) / len(documents)
    rows = [(doc_id, doc.tobytes()) for doc_id, doc in enumerate(documents)]
    docs_df = spark.createDataFrame(rows, "row_id long, ids binary").coalesce(2)
    broadcast_idf = spark.sparkContext.broadcast(idf)
    corpus_index = CorpusIndex(
        docs_df, np.arange(len(rows)), ids.dtype, broadcast_idf, avg_doc_length
    )
    return corpus_index, IndexShard(ids, offsets, idf, avg_doc_length)


def test_clusters_by_language_and_each_scorer_counts_all_terms():
    documents = [np.unique(doc) for doc in make_trilingual_documents(300)]
    terms = np.concatenate(documents)
    offsets = lengths_to_offsets([len(doc) for doc in documents])
    batch = QueryBatch(documents, VOCAB_SIZE)
    clusters = batch.families_of(terms, offsets).tolist()
    assert sorted(clusters[:3]) == [0, 1, 2] and clusters == clusters[:3] * 100

    term_sets = [set(doc.tolist()) for doc in documents]
    expected = [
        [len(doc_terms & term_sets[query]) for query in batch.order]
        for doc_terms in term_sets
    ]
    for cluster in range(3):
        scores = batch.scorer(cluster).scores(
            terms, np.ones(len(terms), np.float32), offsets
        )
        assert scores.tolist() == expected


@pytest.mark.parametrize("depth", [1, 20, 2_000])
def test_neighbours_match_brute_force(spark, depth):
    documents = make_trilingual_documents(900)
    corpus_index, reference_index = build_indexes(spark, documents)
    seeds = np.arange(0, 900, 2)
    allowed = np.arange(900) % 7 > 0
    for seed, hits in zip(
        seeds, corpus_index.neighbours(seeds, allowed, depth, None), strict=True
    ):
        scores = reference_index.search(np.unique(documents[seed]))
        assert allowed[hits].all() and len(set(hits)) == len(hits)
        np.testing.assert_allclose(
            scores[hits], np.sort(scores[allowed])[::-1][:depth], rtol=1e-5
        )


def test_pruned_index_keeps_only_required_documents_and_stays_exact(spark, monkeypatch):
    monkeypatch.setattr(retrieval, "_SHRINK_ROWS", 1)
    documents = make_trilingual_documents(900)
    corpus_index, reference_index = build_indexes(spark, documents)
    required = np.arange(900) % 7 == 3
    allowed = np.arange(900) % 14 == 3
    corpus_index.shrink_to(required)
    seeds = np.flatnonzero(required)
    assert (
        sorted(row.document for row in corpus_index._postings.collect())
        == seeds.tolist()
    )
    for seed, hits in zip(
        seeds, corpus_index.neighbours(seeds, allowed, 10, None), strict=True
    ):
        scores = reference_index.search(np.unique(documents[seed]))
        assert allowed[hits].all()
        np.testing.assert_allclose(
            scores[hits], np.sort(scores[allowed])[::-1][:10], rtol=1e-5
        )


def with_integer_weights(documents):
    """Return (terms, weights, offsets), using integer weights for exact sums and frequent ties."""
    terms = np.concatenate(documents)
    offsets = lengths_to_offsets([len(doc) for doc in documents])
    return (
        terms,
        np.random.default_rng(1).integers(1, 4, len(terms)).astype(np.float32),
        offsets,
    )


def with_edge_case_documents(documents):
    """Add bilingual, single-term and duplicate documents; return each document's distinct terms."""
    bilingual = [np.concatenate(documents[n : n + 2]) for n in range(30)]
    single_term = [doc[-1:] for doc in documents[:30]] + [
        doc[:1] for doc in documents[:30]
    ]
    return [
        np.unique(doc)
        for doc in documents + bilingual + single_term + documents[:1] * 30
    ]


@pytest.mark.parametrize("inside", [True, False])
def test_scores_do_not_exceed_upper_bounds(inside):
    documents = with_edge_case_documents(make_trilingual_documents(300))
    batch = QueryBatch(documents, VOCAB_SIZE)
    weighted_docs = with_integer_weights(documents)
    for cluster in range(3):
        queries = batch.members(cluster, inside)
        query_bounds, doc_bounds = batch.bounds(cluster, queries, weighted_docs)
        scores = batch.scorer(cluster, queries).scores(*weighted_docs)
        assert (scores <= doc_bounds[:, None] + query_bounds).all()


@pytest.mark.parametrize("shard_bytes", [2**18, 2**24])
def test_prunes_low_scoring_pairs_without_losing_hits(monkeypatch, shard_bytes):
    documents = with_edge_case_documents(make_trilingual_documents(3_000))
    (terms, weights, offsets), doc_ids = with_integer_weights(documents), np.arange(
        len(documents)
    )
    columns = {
        "terms": pack_binary(terms, offsets),
        "weights": pack_binary(weights, offsets),
    }
    batches = (
        pa.table({"document": doc_ids, **columns}).take(doc_ids[::-1]).to_batches(700)
    )
    pair_counts = []
    original_scores = Scorer.scores
    queries = documents[::7]

    def scores_spy(*args, **kwargs):
        pair_counts.append((scores := original_scores(*args, **kwargs)).size)
        return scores

    monkeypatch.setattr(Scorer, "scores", scores_spy)
    monkeypatch.setattr(retrieval, "_SLICE_ROWS", 50)
    monkeypatch.setattr(retrieval, "_SHARD_BYTES", shard_bytes, raising=False)
    request = SimpleNamespace(
        value=(QueryBatch(queries, VOCAB_SIZE), np.packbits(doc_ids >= 0))
    )
    (result,) = retrieval._search(iter(batches), request, terms.dtype, 10)
    hits, _ = unpack_binary(result.sort_by("query")["hits"], np.int64)

    term_doc_matrix = np.zeros((VOCAB_SIZE, len(documents)), np.int8)
    term_doc_matrix[terms, doc_ids.repeat(np.diff(offsets))] = weights
    expected = [
        (-term_doc_matrix[query].sum(axis=0)).argsort(kind="stable")[:10]
        for query in queries
    ]
    assert np.array_equal(np.sort(~hits.reshape(-1, 10)) % 2**32, expected)
    assert sum(pair_counts) < 0.5 * len(queries) * len(documents)


def count_scored_pairs(monkeypatch, documents, queries):
    """Search with unit term weights, verify the top 10 hits and return the scored pair count."""
    terms = np.concatenate(documents)
    offsets = lengths_to_offsets([len(doc) for doc in documents])
    weights = np.ones(len(terms), np.float32)
    doc_ids = np.arange(len(documents))
    columns = {
        "terms": pack_binary(terms, offsets),
        "weights": pack_binary(weights, offsets),
    }
    batch = pa.record_batch({"document": doc_ids, **columns})
    pair_counts, original_scores = [], Scorer.scores

    def scores_spy(*args, **kwargs):
        pair_counts.append((scores := original_scores(*args, **kwargs)).size)
        return scores

    monkeypatch.setattr(Scorer, "scores", scores_spy)
    monkeypatch.setattr(retrieval, "_SLICE_ROWS", 60)
    request = SimpleNamespace(
        value=(QueryBatch(queries, VOCAB_SIZE), np.packbits(doc_ids >= 0))
    )
    (result,) = retrieval._search(iter([batch]), request, terms.dtype, 10)
    hits, _ = unpack_binary(result.sort_by("query")["hits"], np.int64)

    overlaps = [
        np.add.reduceat(weights * np.isin(terms, query), offsets[:-1])
        for query in queries
    ]
    expected = [(-overlap).argsort(kind="stable")[:10] for overlap in overlaps]
    assert np.array_equal(np.sort(~hits.reshape(-1, 10)) % 2**32, expected)
    return sum(pair_counts)


def make_monolingual_documents(sizes):
    """Generate synthetic documents of distinct token IDs from a shared 100-token vocabulary."""
    rng = np.random.default_rng(0)
    return [np.sort(rng.permutation(100)[:size]).astype(np.uint16) for size in sizes]


def test_initial_hits_prune_low_scoring_documents_in_same_language_and_shard(
    monkeypatch,
):
    documents = make_monolingual_documents([20] * 940 + [90] * 60)
    assert count_scored_pairs(monkeypatch, documents, documents[-20:]) == 60 * 20


def test_duplicate_documents_are_scored_once_and_all_returned(monkeypatch):
    distinct_docs = make_monolingual_documents([90] * 100)
    documents = [doc for doc in distinct_docs for _ in range(3)]
    assert count_scored_pairs(monkeypatch, documents, distinct_docs[:20]) == 100 * 20


def test_merge_truncates_ranking_where_task_results_may_be_incomplete():
    def encode_hits(*scores):
        """Encode hits as bytes, using each score as its document ID."""
        return np.array(
            [score << 32 | ~score % 2**32 for score in scores], np.int64
        ).tobytes()

    task_hits = [
        [encode_hits(9, 7, 8), encode_hits(10, 2, 1)],
        [encode_hits(9, 7), encode_hits(10, 1)],
        [encode_hits(9), encode_hits(3, 1, 2)],
    ]
    (merged,) = retrieval._merge_hits(
        [pa.record_batch({"query": [0, 1, 2], "parts": task_hits})], 6, 3
    )
    rankings = [
        np.frombuffer(packed, np.uint32).tolist()
        for packed in merged["documents"].to_pylist()
    ]
    assert rankings == [[10, 9, 8, 7], [10, 9, 7, 1], [9, 3, 2, 1]]


def test_per_task_hit_limit_returns_exact_ranking_prefix(spark):
    documents = make_trilingual_documents(900)
    corpus_index, reference_index = build_indexes(spark, documents)
    seeds = np.arange(300) // 3
    allowed = np.arange(900) % 7 > 0
    for seed, hits in zip(
        seeds, corpus_index.neighbours(seeds, allowed, 200, None), strict=True
    ):
        scores = reference_index.search(np.unique(documents[seed]))
        assert allowed[hits].all() and 50 <= len(set(hits)) == len(hits) <= 200
        top_scores = np.sort(scores[allowed])[::-1][: len(hits)]
        np.testing.assert_allclose(scores[hits], top_scores, rtol=1e-5)
