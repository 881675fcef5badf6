import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymill.llm import cube
from tallymill.llm.mixing import apply_mix, cyclic_weights, fixed_weights, plan_mix
from tests.llm.corpora import make_corpus, sort_rows, make_edge_case_rows, split_words


def test_flight_phase_preserves_count_and_size_totals():
    rng = np.random.default_rng(0)
    sizes = rng.integers(0, 9, 3000).astype(float) ** 3
    probs = rng.random(3000)
    flight_probs = cube.run_flight_phase(probs, sizes, rng, leave=2)
    assert len(cube.fractional_indexes(flight_probs)) <= 2
    assert (flight_probs.sum(), flight_probs @ sizes) == pytest.approx(
        (probs.sum(), probs @ sizes)
    )


def test_samples_match_inclusion_probabilities_and_are_balanced():
    rng = np.random.default_rng(1)
    sizes = rng.integers(20, 400, 24).astype(float)
    probs = np.linspace(0.1, 0.9, 24)
    flight_results = (
        cube.run_flight_phase(probs, sizes, rng, leave=8) for _ in range(600)
    )
    samples = np.array(
        [
            cube.run_landing_phase(flight_probs, sizes, rng)
            for flight_probs in flight_results
        ]
    )
    assert set(samples.ravel()) == {0, 1}
    assert np.abs(samples.mean(axis=0) - probs).max() < 0.08
    assert np.abs(samples @ sizes - probs @ sizes).max() <= sizes.max() / 2


def test_landing_approximates_target_for_small_skewed_population():
    sizes = np.array([30.0, 70, 110, 160, 230, 310, 420, 560, 900])
    probs = np.full(9, 0.36)
    for seed in range(10):
        sample = cube.run_landing_with_retries(
            probs, sizes, np.random.default_rng(seed), tokens=5
        )
        assert sample @ sizes == pytest.approx(probs @ sizes, rel=0.03)


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": 10, "a": 100, "é": 590, None: 300}
    docs = make_corpus(
        spark, [(n, "w " * size, name) for n, (name, size) in enumerate(sizes.items())]
    )
    plan = plan_mix(docs, cyclic_weights((5, 2, 1)), share=1.3)
    # With weights 5, 2, 1, 5, "B" hits its cap first, then "a"; the other 970 words are split 1:5.
    expected = {"B": 30, "a": 300, "é": 970 / 6, None: 5 * 970 / 6}
    assert {row.source: row.target for row in plan.collect()} == pytest.approx(expected)


def test_multi_block_source_meets_size_and_count_targets_deterministically(spark):
    rng = random.Random(0)
    rows = [
        (n, "w " * rng.randint(0, 80), "hot" if n % 4 else "rare") for n in range(2400)
    ]
    first_plan, second_plan = (
        plan_mix(
            docs, fixed_weights({"hot": 1, "rare": 1.5}), block_documents=256
        ).collect()
        for docs in (
            make_corpus(spark, rows),
            make_corpus(spark, rows[::-1], partitions=5),
        )
    )
    assert sort_rows(first_plan) == sort_rows(second_plan)
    for source in ("hot", "rare"):
        source_rows = [row for row in first_plan if row.source == source]
        rate = source_rows[0].target / source_rows[0].source_size
        assert {row.copies for row in source_rows} == {int(rate), int(rate) + 1}
        assert abs(sum(row.taken for row in source_rows) - source_rows[0].target) <= 40
        assert (
            abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) <= 2
        )


def test_edge_case_rows_are_planned_and_replicated(spark):
    rows = [(*row, "a" if row[0] == 903 else None) for row in make_edge_case_rows()]
    rows += [(1, None, "wordless"), (2, "not asked for", "unnamed")]
    docs = make_corpus(spark, rows)
    plan = plan_mix(docs, fixed_weights({"a": 1, None: 1, "wordless": 1}))
    plan_rows = plan.collect()
    assert Counter(row[:2] for row in plan_rows) == Counter(
        (n, len(split_words(t))) for n, t, _ in rows
    )
    copies = {None: 3, "a": 1, "wordless": 0, "unnamed": 0}
    assert all(row.taken == copies[row.source] * row.size for row in plan_rows)
    expected = [row for row in docs.collect() for _ in range(copies[row.source])]
    assert sort_rows(apply_mix(docs, plan).collect()) == sort_rows(expected)


def test_many_duplicate_rows_are_sampled_proportionally_and_spread_across_partitions(
    spark,
):
    rows = [(None, "same four small words", "a")] * 20_000 + [(1, "w " * 20_000, "b")]
    plan = plan_mix(make_corpus(spark, rows), fixed_weights({"a": 3, "b": 2}))
    plan_rows = (
        plan.filter("source = 'a'").select("copies", F.spark_partition_id()).collect()
    )
    assert Counter(copies for copies, _ in plan_rows) == {1: 15_000, 0: 5_000}
    assert max(Counter(partition_id for _, partition_id in plan_rows).values()) < 10_000


def test_empty_table(spark):
    assert plan_mix(make_corpus(spark, []), cyclic_weights((5, 2, 1))).collect() == []
