import random
import re
from collections import Counter

import numpy as np
import pytest

from tallymill.llm import suffix_dedup
from tallymill.llm.prefix_free import PrefixFreeParser
from tallymill.llm.suffix_dedup import remove_repeated_strings
from tests.llm.corpora import (
    assert_no_python_udfs,
    make_corpus,
    sort_rows,
    make_edge_case_rows,
    make_random_text,
)


def brute_force_dedup(rows, size):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(text[i : i + size] for _, text in texts for i in range(len(text)))
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - size + 1):
            if counts[text[i : i + size]] > 1:
                removal_mask[i : i + size] = b"\1" * size
        spans = [run.span() for run in re.finditer(b"\1+", removal_mask)]
        yield doc_id, spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def assert_equals_brute_force(spark, rows, size, **kwargs):
    result = remove_repeated_strings(make_corpus(spark, rows), size, **kwargs).collect()
    actual = [
        (row.doc_id, list(map(tuple, row.spans)), bytes(row.kept)) for row in result
    ]
    assert sort_rows(actual) == sort_rows(brute_force_dedup(rows, size))


@pytest.mark.parametrize(
    "text", [make_random_text(0, 30_000), "a" * 3000, "abcdefg" * 900], ids=len
)
def test_triggers_are_content_defined_and_respect_max_gap(text):
    parser = PrefixFreeParser(400)
    data = np.frombuffer(text.encode(), np.uint8)
    triggers = parser.triggers(data)
    assert np.diff(triggers, prepend=-1).max() <= parser.max_gap
    assert np.array_equal(parser.triggers(data[777:]) + 777, triggers[triggers >= 777])


def test_injected_duplicates_and_edge_cases_match_brute_force(spark):
    rng = random.Random(0)
    passage = make_random_text("passage", 400)
    rows = [(1000 + n, "x" * n) for n in (399, 400)] + [
        (1, "y" * 401),
        (2, "abc" * 500),
    ]
    for size in (399, 400, 401):
        shared = "".join(rng.choices("abcdefgh ", k=size))
        rows += [
            (size, f"{make_random_text(size, 70)}<{shared}>"),
            (-size, f"{shared}]{make_random_text(-size, 70)}"),
        ]
    for n in range(10, 50):
        start = rng.randrange(len(passage))
        substring = passage[start : start + rng.randint(300, 700)]
        rows.append(
            (n, make_random_text(n, n) + substring + make_random_text(n + 100, n % 7))
        )
    assert_equals_brute_force(spark, rows + make_edge_case_rows(), 400)


@pytest.mark.parametrize("size", [16, 25])
def test_overlapping_repeats_in_binary_alphabet_match_brute_force(spark, size):
    rng = random.Random(size)
    rows = [(n, "".join(rng.choices("a\0", [5, 1], k=5 * n))) for n in range(60)]
    assert_equals_brute_force(spark, rows, size)


def test_splitting_passage_exceeding_max_contexts_preserves_results(spark):
    rng = random.Random(1)
    passage = make_random_text("hot", 90)

    def make_context():
        return "".join(rng.choices("ab", k=rng.randint(0, 12)))

    rows = [
        (n, make_context() + passage[n % 7 * 9 : 370 + 2 * n] + make_context())
        for n in range(100)
    ]
    assert_equals_brute_force(spark, rows + rows[:3], 400, max_contexts=3)


def test_deduplicates_long_periodic_texts_with_dense_triggers(spark):
    rows = [(1, f"<{'a' * 3_000_000}>"), (2, f"({'spam ' * 400_000})")]
    result_df = (
        remove_repeated_strings(make_corpus(spark, rows))
        .orderBy("doc_id")
        .select("spans", "kept")
    )
    assert [(spans, bytes(retained)) for spans, retained in result_df.collect()] == [
        ([(1, 3_000_001)], b"<>"),
        ([(1, 2_000_001)], b"()"),
    ]


def test_arrow_batches_sent_to_python_are_size_limited(spark, monkeypatch):
    original_parse = suffix_dedup._parse

    def parse_with_size_check(batches, parser):
        for batch in batches:
            if batch.nbytes > 2**21:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield from original_parse([batch], parser)

    monkeypatch.setattr(suffix_dedup, "_parse", parse_with_size_check)
    text = make_random_text("copied", 15_000)
    result_df = remove_repeated_strings(
        make_corpus(spark, [(n, text) for n in range(60)], 1)
    )
    assert_no_python_udfs(result_df)
    actual = [
        (row.spans, bytes(row.kept))
        for row in result_df.select("spans", "kept").collect()
    ]
    assert actual == [([(0, len(text.encode()))], b"")] * 60


def test_handles_many_spans_ending_inside_multibyte_characters(spark):
    rng = random.Random(2)
    cjk_strings = [
        "".join(map(chr, rng.sample(range(0x4E00, 0x5E00), 4))) for _ in range(3000)
    ]
    assert_equals_brute_force(spark, [(1, "the same few words".join(cjk_strings))], 16)


def test_empty_table(spark):
    assert remove_repeated_strings(make_corpus(spark, [])).collect() == []
