import math
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallymill.llm.hilbert import hilbert_keys
from tallymill.llm.neighbours import CurveSearchConfig, nearest_neighbours


def search(spark, rows, query_stride, k=10, **settings):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = dict.fromkeys(
        ["score", "rank", "vector", "point", "position"], F.lit("extra")
    )
    vectors = spark.createDataFrame(table).coalesce(2).withColumns(extra_columns)
    neighbours = nearest_neighbours(
        vectors, F.col("vec_id") % query_stride == 0, k, CurveSearchConfig(**settings)
    )
    return sorted(map(tuple, neighbours.collect()))


def brute_force_knn(rows, query_stride, k=10):
    for query_id, query in sorted(rows):
        if query_id % query_stride == 0:
            nearest = sorted(
                (math.dist(query, vector), n) for n, vector in rows if n != query_id
            )
            for rank, (score, vec_id) in enumerate(nearest[:k], 1):
                yield query_id, rank, vec_id, pytest.approx(score, rel=1e-12)


def recall(neighbours, rows, query_stride):
    ground_truth = {(row[0], row[2]) for row in brute_force_knn(rows, query_stride)}
    return len(ground_truth & {(row[0], row[2]) for row in neighbours}) / len(
        ground_truth
    )


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    ordered_cells = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert len(set(keys)) == len(cells)
    assert (np.abs(np.diff(ordered_cells, axis=0)).sum(axis=1) == 1).all()


def test_small_window_gives_high_recall_on_clustered_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(100, 32)).repeat(20, 0) + rng.normal(0, 0.1, (2000, 32))
    rows = list(enumerate(rng.permutation(vectors).tolist()))
    assert recall(search(spark, rows, 20, window=15, block_points=150), rows, 20) > 0.95


def test_tuned_window_meets_target_recall_on_unseen_gaussian_queries(spark):
    rows = list(enumerate(np.random.default_rng(1).normal(size=(1500, 48)).tolist()))
    neighbours = search(spark, rows, 10, fit_queries=30, block_points=256)
    assert recall(neighbours, rows, 10) >= 0.9
    distances = [math.dist(rows[row[0]][1], rows[row[2]][1]) for row in neighbours]
    assert [row[3] for row in neighbours] == pytest.approx(distances, rel=1e-12)


def test_more_curves_improve_recall_and_block_size_does_not_change_results(spark):
    rows = list(enumerate(np.random.default_rng(2).normal(size=(600, 24)).tolist()))
    one_curve, three_curves = (
        search(spark, rows, 10, curves=curves, window=20) for curves in (1, 3)
    )
    assert [row[:2] for row in one_curve] == [row[:2] for row in three_curves]
    assert all(
        refined[3] <= baseline[3] for baseline, refined in zip(one_curve, three_curves)
    )
    assert recall(three_curves, rows, 10) > recall(one_curve, rows, 10)
    assert search(spark, rows, 10, curves=3, window=20, block_points=9) == three_curves


def test_ties_and_duplicate_vectors_are_ordered_by_id(spark):
    grid = [[1e6 + x, 1e6 + y] for x, y in product(range(6), repeat=2)]
    rows = list(enumerate(grid + [grid[14]] * 300))
    assert search(spark, rows, 5, recall=1.0, block_points=7) == list(
        brute_force_knn(rows, 5)
    )


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [4.0, 4.0]),
        (1, [4.0, 4.0]),
        (2, [3.0]),
        (None, [1.0, 1.0]),
    ]
    valid_rows = [(0, [1.0, 0.0]), (1, [4.0, 4.0]), (2, [3.0, 0.0])]
    assert search(spark, rows + list(enumerate(invalid_vectors, 3)), 1) == list(
        brute_force_knn(valid_rows, 1)
    )


@pytest.mark.parametrize("kind", ["float", "double", "int", "decimal(9, 2)"])
def test_supports_any_numeric_element_type(spark, kind):
    df = spark.sql(
        "VALUES (0, array(1, 1)), (1, array(-2, 5)), (2, array(1, NULL)) t(vec_id, v)"
    )
    vectors = df.withColumn("embedding", F.col("v").cast(f"array<{kind}>"))
    neighbours = nearest_neighbours(
        vectors, F.lit(True), search=CurveSearchConfig(curves=1)
    )
    assert sorted(map(tuple, neighbours.collect())) == [(0, 1, 1, 5.0), (1, 1, 0, 5.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_result_is_empty_without_queries_or_candidates(spark, rows):
    assert search(spark, rows, 100) == []
