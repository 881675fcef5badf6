"""A single shard of a BM25 inverted index, using token ids as terms."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from numpy.typing import ArrayLike

from tallymill.llm.batches import (
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    run_boundaries,
    unpack_binary,
)

# Standard BM25 parameters for term frequency saturation and length normalisation.
_K1, _B = 1.2, 0.75
# Matrix multiplication is faster than posting lists for terms that match in more than this
# fraction of (query, document) pairs. The matrix holds at most _DENSE_TERMS terms.
_DENSE_SHARE, _DENSE_TERMS = 1 / 256, 2048
# Maximum query clusters, k-means iterations, and the cosine similarity above which centroids merge.
_FAMILIES = 32
_FAMILY_PASSES = 4
_SAME_FAMILY = 0.8
# Maximum queries sampled to fit the clusters, and terms sampled to assign a text to a cluster.
_FITTED_QUERIES, _PROBED_TERMS = 3000, 64
# Approximate number of (query, posting) pairs accumulated at a time for sparse terms.
_PAIRS = 2**15
# Score bounds are valid for all documents, but are tightened on this many leading documents.
_FITTED_DOCUMENTS = 500
# Safety factor on the score bounds, large enough to cover rounding error in float32 sums.
_MARGIN = 1.01

# Documents in CSR layout: each document's distinct terms, their weights, and document offsets.
WeightedTerms = tuple[np.ndarray, np.ndarray, np.ndarray]


def build_postings(
    ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the term, document and term frequency of every posting, sorted by term."""
    n_docs = len(offsets) - 1
    doc_bits = n_docs.bit_length()
    key_type = np.uint32 if 8 * ids.itemsize + doc_bits <= 32 else np.uint64
    keys = ids.astype(key_type) << doc_bits
    keys |= np.arange(n_docs, dtype=key_type).repeat(np.diff(offsets))
    keys.sort()
    bounds = run_boundaries(keys)
    keys = keys[bounds[:-1]].astype(np.int64)
    return keys >> doc_bits, keys & ((1 << doc_bits) - 1), np.diff(bounds)


def compute_idf(doc_freqs: np.ndarray, n_docs: int) -> np.ndarray:
    """Return the inverse document frequency of each term."""
    return np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))


def weighted_postings(
    ids: np.ndarray, offsets: np.ndarray, idf: np.ndarray, mean_length: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the output of ``build_postings`` with BM25 weights in place of term frequencies."""
    terms, doc_ids, term_freqs = build_postings(ids, offsets)
    saturation = _K1 * (1 - _B + _B * np.diff(offsets) / mean_length)
    return (
        terms,
        doc_ids,
        idf[terms] * (_K1 + 1) * term_freqs / (term_freqs + saturation[doc_ids]),
    )


def top_terms(terms: np.ndarray, weights: np.ndarray, k: int | None) -> np.ndarray:
    """Return the top ``k`` terms by weight, or all terms if ``k`` is None."""
    if k is None or len(terms) <= k:
        return terms
    return terms[weights.argpartition(-k)[-k:]]


class IndexShard:
    """Posting lists for a subset of documents, weighted using corpus-wide statistics."""

    def __init__(
        self, ids: np.ndarray, offsets: np.ndarray, idf: np.ndarray, mean_length: float
    ):
        terms, self._documents, self._weights = weighted_postings(
            ids, offsets, idf, mean_length
        )
        self._list_lengths = np.bincount(terms, minlength=len(idf))
        self._list_starts = lengths_to_offsets(self._list_lengths)
        self._size = len(offsets) - 1

        # Build a forward index, skipping terms that cannot match another document in the shard.
        shared = np.flatnonzero(self._list_lengths[terms] > 1)
        doc_ids = self._documents[shared].astype(np.min_scalar_type(self._size))
        by_doc = shared[doc_ids.argsort(kind="stable")]
        self._own_terms, self._own_weights = terms[by_doc], self._weights[by_doc]
        self._own_starts = lengths_to_offsets(
            np.bincount(doc_ids, minlength=self._size)
        ).tolist()

    def telling_terms(self, doc_id: int, k: int | None) -> np.ndarray:
        """Return the top ``k`` terms (all if None) a document shares with others in the shard."""
        doc_slice = slice(self._own_starts[doc_id], self._own_starts[doc_id + 1])
        return top_terms(self._own_terms[doc_slice], self._own_weights[doc_slice], k)

    def search(self, terms: np.ndarray) -> np.ndarray:
        """Return the BM25 score of every document in the shard for a query of distinct terms."""
        hits = concat_ranges(self._list_starts[terms], self._list_lengths[terms])
        scores = np.bincount(self._documents[hits], self._weights[hits], self._size)
        return scores.astype(float, copy=False)


class QueryBatch:
    """A batch of queries, each with distinct terms, scored together against successive shards.

    Texts are clustered by vocabulary into families, such as languages; ``order`` sorts the queries
    by cluster. Scores and bounds are valid for any document, so clustering only affects speed.
    """

    def __init__(self, queries: Sequence[np.ndarray], vocab_size: int):
        sample = queries[:: len(queries) // _FITTED_QUERIES + 1]
        terms = np.concatenate(sample)
        query_ids = np.arange(len(sample)).repeat([*map(len, sample)])
        labels = _families(terms, query_ids, len(sample))
        cluster_sizes = np.bincount(labels)
        freqs = np.bincount(
            labels[query_ids] * vocab_size + terms,
            None,
            len(cluster_sizes) * vocab_size,
        )
        self._shares = (freqs.reshape(-1, vocab_size) / cluster_sizes[:, None]).astype(
            np.float32
        )

        self._terms = np.concatenate(queries)
        self._offsets = lengths_to_offsets([*map(len, queries)])
        self._families = self.families_of(self._terms, self._offsets)
        self.order = self._families.argsort(kind="stable")

    def families_of(self, terms: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the nearest cluster for each document. Documents must have at least one term."""
        positions = (
            np.diff(offsets)[:, None] * np.arange(_PROBED_TERMS) // _PROBED_TERMS
        )
        sampled = terms.take(offsets[:-1, None] + positions).astype(np.intp)
        similarities = [
            centroid.take(sampled).sum(axis=1)
            for centroid in _l2_normalize(self._shares)
        ]
        return np.argmax(similarities, axis=0)

    def members(self, cluster: int, in_cluster: bool) -> np.ndarray:
        """Return the ids of the queries in a cluster, or outside it if ``in_cluster`` is false."""
        return self.order[(self._families[self.order] == cluster) == in_cluster]

    def bounds(
        self, cluster: int, query_ids: np.ndarray, documents: WeightedTerms
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-query and per-document values whose sum is an upper bound on a pair's score.

        Each weight is split at a per-term threshold. The part below counts towards each query that
        contains the term, and the excess towards the document. The rarer a term is in the queries
        relative to the cluster, the higher its threshold, so both values are small across languages.
        """
        terms, weights, offsets = documents
        doc_freqs = self._shares[cluster]
        query_freqs = self._shares_of(query_ids)
        thresholds = np.zeros_like(doc_freqs)
        sample = slice(offsets[: _FITTED_DOCUMENTS + 1][-1])
        np.maximum.at(thresholds, terms[sample], weights[sample])
        thresholds *= 1 - np.divide(
            query_freqs,
            2 * doc_freqs,
            np.ones_like(doc_freqs),
            where=query_freqs < doc_freqs,
        )
        if not thresholds.any():
            doc_bounds = np.add.reduceat(weights, offsets[:-1])
            return np.zeros(len(query_ids), np.float32), doc_bounds * _MARGIN
        query_terms, query_offsets = self._terms_of(query_ids)
        query_bounds = np.add.reduceat(thresholds[query_terms], query_offsets[:-1])
        excess = weights - thresholds[terms]
        doc_bounds = np.add.reduceat(np.maximum(excess, 0, out=excess), offsets[:-1])
        return query_bounds * _MARGIN, doc_bounds * _MARGIN

    def scorer(self, cluster: int, query_ids: np.ndarray | None = None) -> "Scorer":
        """Build a scorer optimised for one cluster, for the given queries or all in ``order``."""
        query_ids = self.order if query_ids is None else query_ids
        match_rates = self._shares[cluster] * self._shares_of(query_ids)
        common_terms = np.flatnonzero(match_rates > _DENSE_SHARE)
        dense_terms = top_terms(common_terms, match_rates[common_terms], _DENSE_TERMS)
        return Scorer(*self._terms_of(query_ids), dense_terms, len(match_rates))

    def _terms_of(self, query_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        selected = pack_binary(self._terms, self._offsets).take(query_ids)
        return unpack_binary(selected, self._terms.dtype)

    def _shares_of(self, query_ids: np.ndarray) -> np.ndarray:
        """Estimate the fraction of the given queries containing each term, from their clusters."""
        weights = np.bincount(
            self._families[query_ids], minlength=len(self._shares)
        ) / len(query_ids)
        return weights.astype(np.float32) @ self._shares


class Scorer:
    """BM25 scorer that stores queries' ``dense_terms`` in a matrix and the rest in posting lists."""

    def __init__(
        self,
        terms: np.ndarray,
        offsets: np.ndarray,
        dense_terms: np.ndarray,
        vocab_size: int,
    ):
        n_queries = len(offsets) - 1
        n_columns = len(dense_terms) + 1
        # Sparse terms all map to a dummy last column, which does not contribute to the score.
        self._columns = np.full(vocab_size, len(dense_terms), np.uint16)
        self._columns[dense_terms] = np.arange(len(dense_terms))
        self._asked = np.zeros((n_queries, n_columns), np.float32)
        sparse_idx = self._spread(self._asked, terms, np.float32(1), offsets)
        self._asked[:, -1] = 0

        self._listed = terms.take(sparse_idx)
        self._listed_starts = sparse_idx.searchsorted(offsets)
        by_term = self._listed.astype(np.min_scalar_type(vocab_size)).argsort(
            kind="stable"
        )
        query_ids = np.arange(n_queries, dtype=np.min_scalar_type(n_queries))
        self._askers = query_ids.repeat(np.diff(self._listed_starts)).take(by_term)
        self._list_lengths = np.bincount(self._listed, minlength=vocab_size)
        self._counted = n_queries
        self._list_starts = lengths_to_offsets(self._list_lengths)

    def scores(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        first: int | None = None,
    ) -> np.ndarray:
        """Return a row of BM25 scores per document; ``first`` limits it to the first N queries."""
        n_docs = len(offsets) - 1
        query_matrix = self._asked[:first]
        doc_matrix = np.zeros((n_docs, query_matrix.shape[1]), np.float32)
        sparse_idx = self._spread(doc_matrix, terms, weights, offsets)
        scores = doc_matrix @ query_matrix.T

        terms = terms.take(sparse_idx)
        weights = weights.take(sparse_idx)
        row_offsets = (np.arange(n_docs) * len(query_matrix)).repeat(
            np.diff(sparse_idx.searchsorted(offsets))
        )
        starts = self._list_starts.take(terms)
        lengths = self._lengths_for(len(query_matrix)).take(terms)
        for start, end in pairwise(
            run_boundaries(lengths_to_offsets(lengths)[:-1] // _PAIRS)
        ):
            counts = lengths[start:end]
            flat_idx = row_offsets[start:end].repeat(counts)
            flat_idx += self._askers.take(concat_ranges(starts[start:end], counts))
            np.add.at(scores.reshape(-1), flat_idx, weights[start:end].repeat(counts))
        return scores

    def _spread(
        self,
        matrix: np.ndarray,
        terms: np.ndarray,
        values: ArrayLike,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Scatter each row's values into its term columns; return the indexes of sparse terms."""
        columns = self._columns.take(terms)
        flat_idx = np.arange(0, matrix.size, matrix.shape[1]).repeat(np.diff(offsets))
        flat_idx += columns
        matrix.reshape(-1)[flat_idx] = values
        return np.flatnonzero(columns == matrix.shape[1] - 1)

    def _lengths_for(self, first: int) -> np.ndarray:
        """Return each term's posting list length, counting only query ids below ``first``."""
        if first != self._counted:
            sparse_terms = self._listed[: self._listed_starts[first]]
            self._list_lengths = np.bincount(sparse_terms, minlength=len(self._columns))
            self._counted = first
        return self._list_lengths


def _families(terms: np.ndarray, query_ids: np.ndarray, n_queries: int) -> np.ndarray:
    """Cluster queries by spherical k-means on the most frequent terms; return contiguous labels."""
    query_freqs = np.bincount(terms)
    common_terms = top_terms(
        np.arange(len(query_freqs)), query_freqs, _DENSE_TERMS // 2
    )
    columns = np.full(len(query_freqs), len(common_terms))
    columns[common_terms] = np.arange(len(common_terms))
    query_matrix = np.zeros((n_queries, len(common_terms) + 1), np.float32)
    query_matrix[query_ids, columns[terms]] = 1

    labels = (
        query_matrix @ _l2_normalize(query_matrix[:: n_queries // _FAMILIES + 1]).T
    ).argmax(axis=1)
    for _ in range(_FAMILY_PASSES):
        sizes = np.bincount(labels)
        large_clusters = (-sizes).argsort(kind="stable")[
            : (sizes > n_queries / _FAMILIES / 2).sum()
        ]
        centroids = _l2_normalize(
            (labels == large_clusters[:, None]).astype(np.float32) @ query_matrix
        )
        is_duplicate = np.triu(centroids @ centroids.T > _SAME_FAMILY, 1).any(axis=0)
        labels = (query_matrix @ centroids[~is_duplicate].T).argmax(axis=1)
    return np.unique(labels, return_inverse=True)[1]


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
