import math
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallymill.llm import packing
from tallymill.llm.batches import lengths_to_offsets
from tallymill.llm.bm25 import IndexShard, compute_idf
from tallymill.llm.packing import (
    ID_TYPE,
    assemble_sequences,
    pack_documents,
    retrieval_order,
)
from tallymill.llm.tokenizing import Encoder, default_tokenizer_file, read_tokenizer
from tests.llm.corpora import (
    make_corpus,
    sort_rows,
    make_edge_case_rows,
    get_physical_plan,
    make_random_text,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003'’sa1.é日",
    "  ",
    "'ll",
    "<|endoftext|>",
    "x" * 300,
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_file())


@pytest.fixture(scope="module")
def encoder():
    return Encoder(**read_tokenizer(default_tokenizer_file()))


def assert_same_ids(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_distinct_word_encoding_matches_tokenizer(encoder, tokenizer, texts):
    assert_same_ids(encoder, tokenizer, texts)


def test_common_character_splitting_matches_tokenizer(encoder, tokenizer):
    characters = map(chr, [*range(0x500), *range(0x2000, 0x2030)])
    assert_same_ids(
        encoder, tokenizer, [f"a{c}'s 1{c}1 {c}{c}.{c}\n\n{c}" for c in characters]
    )


def test_whitespace_splitting_matches_tokenizer(encoder, tokenizer):
    runs = [
        "".join(run)
        for size in range(5)
        for run in product(" \n\x0b\x85\xa0", repeat=size)
    ]
    affixes = ["", "a", "à", "."]
    assert_same_ids(
        encoder, tokenizer, list(map("".join, product(affixes, runs, affixes)))
    )


def test_plain_words_are_encoded_as_single_segment(encoder, tokenizer, monkeypatch):
    original_encode = encoder._fast.encode_to_numpy
    segment_counts = []

    def encode_spy(text, **kwargs):
        segment_counts.append(text.count("\uffff") + 1)
        return original_encode(text, **kwargs)

    monkeypatch.setattr(encoder._fast, "encode_to_numpy", encode_spy)
    assert_same_ids(encoder, tokenizer, [make_random_text(0, 1000)])
    assert segment_counts == [1]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert_same_ids(
        Encoder(**read_tokenizer(path)), Tokenizer.from_file(path), ["Two  Words", ""]
    )


def build_index_shard(documents, vocab_size):
    doc_freqs = np.bincount(
        [term for terms in documents for term in set(terms)], None, vocab_size
    )
    lengths = np.array([len(terms) for terms in documents])
    idf = compute_idf(doc_freqs, len(documents))
    ids = np.concatenate(documents).astype(np.uint16)
    return IndexShard(ids, lengths_to_offsets(lengths), idf, lengths.mean()), lengths


def test_index_scores_match_reference_bm25():
    rng = random.Random(0)
    documents = [rng.choices(range(30), k=rng.randint(1, 40)) for _ in range(25)]
    index, lengths = build_index_shard(documents, 30)

    def bm25_score(terms, term):
        doc_freq = sum(term in doc for doc in documents)
        tf = terms.count(term)
        idf = math.log(1 + (25 - doc_freq + 0.5) / (doc_freq + 0.5))
        return idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(terms) / lengths.mean()))

    expected = [
        sum(bm25_score(terms, term) for term in (3, 7, 20)) for terms in documents
    ]
    assert index.search(np.array([3, 7, 20])) == pytest.approx(expected)


def test_duplicate_documents_are_assigned_to_different_windows():
    index, lengths = build_index_shard([[1, 2], [1, 2], [3, 4], [3, 4]], 5)
    assert retrieval_order(index, lengths, np.array([0, 0, 1, 1]), 4, 8) == [0, 2, 1, 3]


def test_packs_each_token_exactly_once_and_fills_sequences(spark, tokenizer):
    rows = (
        [(n, make_random_text(n, 7 * n)) for n in range(60)]
        + [(7, "same row")] * 200
        + make_edge_case_rows()
    )
    chunks = pack_documents(make_corpus(spark, rows), 128, shard_tokens=5000).collect()
    documents = defaultdict(list)
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        ids = documents[chunk.doc_id, chunk.doc_tokens, chunk.row_id]
        assert (chunk.start, 4 * chunk.length) == (len(ids), len(chunk.ids))
        ids += np.frombuffer(chunk.ids, ID_TYPE).tolist()
        sequences[chunk.sequence_id].append((chunk.offset, chunk.length))

    encoded = [(n, [*tokenizer.encode(text or "").ids, 0]) for n, text in rows]
    expected = [(n, len(ids), ids) for n, ids in encoded]
    assert sort_rows((*key[:2], ids) for key, ids in documents.items()) == sort_rows(
        expected
    )
    underfilled_by_shard = Counter()
    for sequence_id, spans in sequences.items():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 128
        underfilled_by_shard[sequence_id >> 32] += sum(lengths) < 128
    assert len(underfilled_by_shard) > 3 and max(underfilled_by_shard.values()) == 1


def test_windows_group_documents_by_topic(spark):
    rng = random.Random(0)
    topics = [make_random_text(topic, 12).split() for topic in range(8)]
    rows = [(n, " ".join(rng.choices(topics[n % 8], k=10))) for n in range(400)]
    topics_by_sequence = defaultdict(set)
    chunks_df = pack_documents(make_corpus(spark, rows), 128)
    assert get_physical_plan(chunks_df).count(" Exchange") == 1
    for chunk in chunks_df.collect():
        topics_by_sequence[chunk.sequence_id].add(chunk.doc_id % 8)
    assert (
        np.mean([len(topic_ids) == 1 for topic_ids in topics_by_sequence.values()])
        > 0.9
    )


def build_windows(chunks):
    windows = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        windows[chunk.sequence_id].append(chunk)
    return windows


@pytest.mark.parametrize("depth", [2, 512])
def test_seeds_retrieve_top_unused_documents_across_shards(
    spark, tokenizer, monkeypatch, depth
):
    monkeypatch.setattr("tallymill.llm.packing._LEAST_DEPTH", depth, raising=False)
    rng = random.Random(0)
    words = make_random_text(0, 150).split()
    rows = [(n, " ".join(rng.choices(words, k=rng.randint(2, 6)))) for n in range(120)]
    documents = [[*tokenizer.encode(text).ids, 0] for _, text in rows]
    index, _ = build_index_shard(documents, tokenizer.get_vocab_size())
    windows = build_windows(
        pack_documents(make_corpus(spark, rows), 64, shard_tokens=600).collect()
    )

    unused_ids, num_checked = set(range(120)), 0
    for seed, *neighbours in (
        chunks for sequence_id, chunks in windows.items() if sequence_id >> 32
    ):
        unused_ids.discard(seed.doc_id)
        scores = index.search(np.unique(documents[seed.doc_id]))
        for chunk in (chunk for chunk in neighbours if chunk.start == 0):
            assert scores[chunk.doc_id] == pytest.approx(
                scores[list(unused_ids)].max(), rel=1e-5
            )
            unused_ids.remove(chunk.doc_id)
            num_checked += 1
    assert num_checked > 50


@pytest.mark.parametrize("shard_tokens", [400, 2**20])
def test_seed_query_includes_low_weight_terms(spark, tokenizer, shard_tokens):
    words = [f" {word[1:]}" for word in sorted(tokenizer.get_vocab()) if word[0] == "Ġ"]
    words = [word for word in words if word.isascii() and word[1:].isalpha()][:1000]
    words = [word for word in words if len(tokenizer.encode(word).ids) == 1]
    high_weight_text = "".join(words[:32])
    low_weight_text = "".join(words[32:182])
    rows = [
        (0, high_weight_text * 4 + low_weight_text),
        (1, high_weight_text),
        (2, low_weight_text),
    ]
    chunks = pack_documents(
        make_corpus(spark, rows), 300, shard_tokens=shard_tokens
    ).collect()
    assert [0, 2] in [
        [chunk.doc_id for chunk in window] for window in build_windows(chunks).values()
    ]


def test_duplicates_exceeding_shard_size_still_fill_windows(spark):
    chunks = pack_documents(
        make_corpus(spark, [(1, "a b")] * 9), 8, shard_tokens=1
    ).collect()
    token_counts = [
        sum(chunk.length for chunk in window)
        for window in build_windows(chunks).values()
    ]
    assert token_counts == [8, 8, 8, 3]


def test_large_corpus_batches_queries_and_yields_layout_incrementally():
    num_docs, batch_sizes = 300_000, []

    def fake_neighbours(seeds, allowed, depth):
        batch_sizes.append(len(seeds))
        return list(np.flatnonzero(allowed)[::-1][: len(seeds), None])

    state = packing._PackingState(np.full(num_docs, 4), np.arange(num_docs), 8)
    parts = list(state.fill(fake_neighbours, 2**16))
    assert max(batch_sizes) == 16_384 and len(batch_sizes) < 20
    assert 1 < len(parts) < 10 and max(map(len, parts)) < 100_000
    assert np.array_equal(
        np.sort(np.concatenate(parts)[:, 0]), np.flatnonzero(state.left == 0)
    )


def test_storing_layout_incrementally_preserves_output(spark, monkeypatch):
    docs_df = make_corpus(spark, [(n, make_random_text(n, 10)) for n in range(16)])
    expected = pack_documents(docs_df, 64, shard_tokens=300).collect()
    monkeypatch.setattr(packing, "_HELD_RUNS", 1)
    assert len({chunk.sequence_id >> 32 for chunk in expected}) > 2
    assert sorted(pack_documents(docs_df, 64, shard_tokens=300).collect()) == sorted(
        expected
    )


def test_index_pruning_scans_fewer_documents_and_preserves_output(spark, monkeypatch):
    docs_df = make_corpus(
        spark, [(n, make_random_text(n, 5 + n % 11)) for n in range(30)]
    )
    expected = pack_documents(docs_df, 64, shard_tokens=1).collect()
    original_neighbours = packing.CorpusIndex.neighbours
    index_sizes = []

    def neighbours_spy(index, *args, **kwargs):
        index_sizes.append(index._postings.count())
        return original_neighbours(index, *args, **kwargs)

    monkeypatch.setattr(packing.CorpusIndex, "neighbours", neighbours_spy)
    monkeypatch.setattr("tallymill.llm.retrieval._SHRINK_ROWS", 1, raising=False)
    assert sorted(pack_documents(docs_df, 64, shard_tokens=1).collect()) == sorted(
        expected
    )
    distinct_sizes = list(dict.fromkeys(index_sizes))
    assert distinct_sizes[0] == 30 and len(distinct_sizes) > 2
    assert all(
        3 * current <= previous for previous, current in pairwise(distinct_sizes)
    )


@pytest.mark.parametrize(("text", "padding"), [("a b", 5), ("a b c", 0)])
def test_sequences_are_padded_unless_length_is_power_of_two(
    spark, tokenizer, text, padding
):
    chunks_df = pack_documents(make_corpus(spark, [(1, text)]), 8)
    (sequence,) = assemble_sequences(chunks_df, 8, pad_id=300).collect()
    expected = [*tokenizer.encode(text).ids, 0, *[300] * padding]
    assert np.frombuffer(sequence.ids, ID_TYPE).tolist() == expected


def test_empty_table(spark):
    assert pack_documents(make_corpus(spark, [])).collect() == []
