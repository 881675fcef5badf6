"""Validate corpus queries on the supplied tables against SQL, brute-force results and labels."""

import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallymill.llm import queries
from tallymill.llm.packing import ID_TYPE
from tallymill.llm.tokenizing import default_tokenizer_file
from tests.llm import test_neighbours, test_simhash, test_suffix_dedup
from tests.llm.corpora import split_words
from tests.support.results import assert_same_rows, rows_of, run_sql, read_table_rows


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    return {row[0]: row[1] or "" for row in read_table_rows(folder, "documents")}


def check_columns_and_collect(df, expected_schema):
    assert ", ".join(map(" ".join, df.dtypes)) == expected_schema
    return rows_of(df)


def test_simhash_groups(spark, folder, texts):
    schema = "doc_id bigint, fingerprint string, component_id bigint"
    actual = check_columns_and_collect(queries.simhash_groups(spark, folder), schema)
    expected = test_simhash.brute_force_clusters(texts.items())
    assert_same_rows(
        actual,
        [
            (n, f"{fingerprint:016x}", cluster_id)
            for n, fingerprint, cluster_id in expected
        ],
    )


def test_hilbert_neighbours(spark, folder):
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    actual = check_columns_and_collect(
        queries.hilbert_neighbours(spark, folder), schema
    )
    vectors = [row[:2] for row in read_table_rows(folder, "embeddings")]
    assert test_neighbours.recall(actual, vectors, 100) >= 0.9


def test_retrieval_packing(spark, folder, texts):
    columns = "doc_id start length ids_crc32 doc_tokens sequence_id offset".split()
    schema = ", ".join(f"{name} bigint" for name in columns)
    actual = check_columns_and_collect(queries.retrieval_packing(spark, folder), schema)
    encodings = Tokenizer.from_file(default_tokenizer_file()).encode_batch(
        list(texts.values())
    )
    ids = {
        n: np.array([*encoding.ids, 0], ID_TYPE)
        for n, encoding in zip(texts, encodings)
    }
    for doc_id, start, length, checksum, doc_tokens, _, _ in actual:
        assert checksum == zlib.crc32(ids[doc_id][start : start + length])
        assert doc_tokens == len(ids[doc_id])
    total_tokens = sum(map(len, ids.values()))
    assert (
        sum(row[2] for row in actual)
        == total_tokens
        > 0.995 * 1024 * len({row[5] for row in actual})
    )


def test_balanced_mix(spark, folder, texts):
    actual = queries.balanced_mix(spark, folder).collect()
    word_counts = {doc_id: len(split_words(text)) for doc_id, text in texts.items()}
    assert {row.doc_id: row.size for row in actual} == word_counts
    targets = {row.source: row.target for row in actual}
    sampled_by_source = Counter()
    for row in actual:
        assert row.taken <= 3 * row.size
        sampled_by_source[row.source] += row.taken
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in actual))
    assert dict(sampled_by_source) == pytest.approx(targets, rel=0.05)


def test_repeated_string_removal(spark, supplied_dir):
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    actual = check_columns_and_collect(
        queries.repeated_string_removal(spark, supplied_dir), schema
    )
    rows = [row[:2] for row in read_table_rows(supplied_dir, "documents")]
    expected = []
    for doc_id, spans, retained in test_suffix_dedup.brute_force_dedup(rows, 400):
        num_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(retained) + num_removed,
                num_removed,
                len(spans),
                sha256(retained).hexdigest(),
            )
        )
    assert_same_rows(actual, expected)


def test_quality_verdicts(spark, folder):
    columns, expected = run_sql(
        folder, queries.statement("text_measures"), ["documents"]
    )
    result_df = queries.quality_verdicts(spark, folder)
    assert result_df.columns == [*columns, "kept"]
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    assert_same_rows([row[:-1] for row in rows_by_id.values()], expected)
    assert not any(row.kept and row.base_failed for row in rows_by_id.values())

    labelled = [
        (rows_by_id[doc_id], label)
        for doc_id, label, _ in read_table_rows(folder, "labels")
    ]
    confusion_matrix = Counter(
        (label, row.kept) for row, label in labelled if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_licence_scan(spark, folder, texts):
    markers = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General Public License",
        "MIT": "MIT License",
        "proprietary": "All rights reserved",
    }
    expected = {
        n: ",".join(name for name in markers if markers[name] in text)
        for n, text in texts.items()
    }
    assert {
        row[0]: row[1] for row in queries.licence_scan(spark, folder).collect()
    } == expected


def test_line_dedup(spark, folder):
    schema = "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string"
    actual = check_columns_and_collect(queries.line_dedup(spark, folder), schema)
    assert_same_rows(
        actual, run_sql(folder, queries.statement("line_dedup"), ["documents"])[1]
    )
