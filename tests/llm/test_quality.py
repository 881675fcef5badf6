import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tallymill.llm.quality import (
    REPEATED_PHRASES,
    TOO_SHORT,
    Rule,
    RuleProfile,
    keep_good_documents,
    profile_rules,
    apply_quality_rules,
)
from tests.llm.corpora import (
    assert_no_python_udfs,
    make_corpus,
    sort_rows,
    make_edge_case_rows,
    get_physical_plan,
    make_random_text,
    split_words,
)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_python_reference(spark):
    rng, fragments = random.Random(1), [
        "a ",
        "b ",
        "a\n",
        "ab\t",
        "\n",
        "#< ",
        "😀\r\n",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(150)
    ] + make_edge_case_rows()
    result_df = apply_quality_rules(make_corpus(spark, rows), report=METRIC_COLUMNS)
    expected = [(doc_id, *reference_metrics(text)) for doc_id, text in rows]
    assert sort_rows(
        result_df.select("doc_id", *METRIC_COLUMNS).collect()
    ) == sort_rows(expected)
    assert_no_python_udfs(result_df)
    assert "Exchange" not in get_physical_plan(result_df)


def test_reports_rejecting_rule_and_keeps_clean_text(spark):
    # Synthetic texts, deliberately corrupted to trigger each rule.
    texts = {
        None: make_random_text(0, 10),
        "too_short": make_random_text(1, 9),
        "repeated_phrases": f"{make_random_text(2, 20)} " * 2,
        "symbol_heavy": make_random_text(3, 40).replace(" ", "## "),
        "repeated_lines": "\n".join(
            random.Random(4).choices(make_random_text(4, 9).split(), k=24)
        ),
        "few_letters": " ".join(map(str, range(100, 140))),
        "garbled": make_random_text(5, 40).replace(" ", "\N{REPLACEMENT CHARACTER} "),
        "odd_word_length": " ".join(
            make_random_text(n, 9).replace(" ", "") for n in range(12)
        ),
    }
    docs_df = make_corpus(spark, list(enumerate(texts.values())))
    actual = (
        apply_quality_rules(docs_df)
        .orderBy("doc_id")
        .select("rejected_by", "kept")
        .collect()
    )
    assert list(map(tuple, actual)) == [
        (rule_name, rule_name is None) for rule_name in texts
    ]


def test_filtering_returns_rows_unchanged(spark):
    docs_df = make_corpus(spark, make_edge_case_rows())
    expected = [row for row in docs_df.collect() if len(split_words(row.text)) >= 10]
    assert sort_rows(keep_good_documents(docs_df).collect()) == sort_rows(expected)


def test_rule_ordering_ignores_rows_rejected_by_earlier_rules():
    profile = RuleProfile(
        {"slow": 1000, "twin": 11, "cheap": 10, "idle": 5},
        {frozenset({"cheap", "twin"}): 30, frozenset({"slow"}): 50, frozenset(): 20},
    )
    assert profile.best_order() == ["cheap", "slow", "idle", "twin"]


def test_profiling_measures_rule_cost_and_selectivity(spark):
    docs_df = make_corpus(
        spark,
        [
            (1, "short"),
            (2, f"{make_random_text(1, 20_000)} " * 2),
            (3, make_random_text(2, 30)),
        ],
    )
    profile = profile_rules(docs_df, [REPEATED_PHRASES, TOO_SHORT])
    failed_rules = [(), ("too_short",), ("repeated_phrases",)]
    assert profile.outcomes == dict.fromkeys(map(frozenset, failed_rules), 1)
    assert profile.best_order() == ["too_short", "repeated_phrases"]


def test_rule_evaluation_short_circuits_after_rejection(spark):
    raising_rule = Rule(
        "trap",
        lambda doc: F.when(doc["n_words"] < 10, F.raise_error("seen")).isNotNull(),
    )
    docs_df = make_corpus(spark, [(1, "short"), (2, make_random_text(2, 30))])
    filtered_df = keep_good_documents(docs_df, [TOO_SHORT, raising_rule], sample_rows=0)
    assert [row.doc_id for row in filtered_df.collect()] == [2]


def test_empty_table(spark):
    assert apply_quality_rules(make_corpus(spark, [])).collect() == []
