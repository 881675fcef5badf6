import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tallymill.llm.bit_slices import find_hamming_pairs
from tallymill.llm.components import connected_components
from tallymill.llm.simhash import (
    build_band_masks,
    drop_near_duplicates,
    compute_simhash,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    make_corpus,
    sort_rows,
    make_edge_case_rows,
    make_random_text,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def find_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def make_clustered_fingerprints(count):
    rng = random.Random(count)
    centres = [rng.getrandbits(64) for _ in range(5)]
    bit_flips = (rng.sample(range(64), rng.randint(0, 5)) for _ in range(count))
    fingerprints = [
        rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in bit_flips
    ]
    return np.array(fingerprints, np.uint64)


@pytest.mark.parametrize("words", [0, 1, 3, 4, 5, 200_000])
def test_fingerprint_matches_reference(words):
    text = make_random_text(words, words).title()
    assert compute_simhash(text.encode()) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8])
def test_bit_sliced_hamming_pairs_match_brute_force(radius):
    fingerprints = make_clustered_fingerprints(300)
    ends = np.repeat([1, 64, 129, 300], [1, 63, 65, 171])
    actual = [
        pair
        for batch in find_hamming_pairs(fingerprints, ends, radius)
        for pair in zip(*batch)
    ]
    assert sorted(actual) == [
        (i, j)
        for i in range(300)
        for j in range(i + 1, ends[i])
        if int(fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize("wanted_buckets", [1, 10**5, 10**12])
def test_four_bit_flips_leave_at_least_one_band_unchanged(wanted_buckets):
    masks = build_band_masks(4, wanted_buckets)
    rng = random.Random(0)
    for _ in range(500):
        flipped = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped == 0 for mask in masks)


def test_tiling_large_buckets_preserves_connected_components(spark):
    fingerprints = np.unique(make_clustered_fingerprints(200)).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    edges = build_fingerprint_edges(fingerprints_df, 4, part_size=6).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 4)
    )


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(-200, 200), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, n) for n in range(1000, 1300)),
        (7000, 7000),
    ]
    edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), ["one", "other"]))
    expected = dict.fromkeys(chain, -200) | dict.fromkeys(
        [*range(1000, 1300), 1500], 1000
    )
    assert dict(connected_components(edges_df).collect()) == expected


@pytest.fixture(scope="module")
def rows():
    near_duplicates = [
        (10 * n + k, f"{make_random_text(n, 600)} {make_random_text(k, k)}")
        for n in range(6)
        for k in range(10)
    ]
    return [
        *near_duplicates,
        *((n, "Copied TEXT") for n in range(100, 200)),
        *make_edge_case_rows(),
    ]


@pytest.fixture(scope="module")
def expected(rows):
    return brute_force_clusters(rows)


def brute_force_clusters(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = reference_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 4)
    )

    def get_min_doc_id(fingerprint):
        ids = (
            n
            for n, other in doc_fingerprints
            if other in components[fingerprint] and n is not None
        )
        return min(ids, default=None)

    return [
        (doc_id, fingerprint, get_min_doc_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    ]


def test_clusters_match_brute_force(spark, rows, expected):
    actual = near_duplicate_groups(make_corpus(spark, rows)).collect()
    assert sort_rows(
        (n, fingerprint % 2**64, cluster_id) for n, fingerprint, cluster_id in actual
    ) == sort_rows(expected)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 20


def test_deduplication_keeps_one_row_per_cluster(spark, rows, expected):
    docs_df = make_corpus(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    representatives = {row for row in expected if row[0] == row[2]}
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == sort_rows(
        row[:1] for row in representatives
    )


def test_empty_table(spark):
    assert near_duplicate_groups(make_corpus(spark, [])).collect() == []
