"""Approximate nearest neighbour search using several shifted ``hilbert`` curves.

1. Identical vectors are deduplicated into one point, and each point gets a sort key per curve.
2. Each curve is sorted by range partitioning, which assigns every point a position on it.
3. A query is compared with the points within a window of its position on a curve. The curve is split
   into blocks, and a task holds one block in memory while streaming the queries that overlap it.
4. The candidates are merged with those from earlier curves and ranked by exact distance.

Curves are searched sequentially, so only one shuffled copy of the vectors is on disk at a time, and
each query carries a distance bound that prunes new candidates.

The required window size depends on the data: small for clustered vectors, but much of the table for
uniform high-dimensional ones. It is therefore tuned by brute-force search on a sample of queries.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.batches import pack_binary, run_boundaries
from tallymill.llm.frames import checkpoint, join_skewed, with_position
from tallymill.llm.hilbert import Curve
from tallymill.llm.vectors import VectorBlock, VectorLayout, pack_vector, value_type
from tallymill.session import get_core_count, get_shuffle_parallelism

log = logging.getLogger(__name__)

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_CANDIDATE_SCHEMA = "asker long, point long, score double, first_id long"
# Maximum number of vector elements per block.
_BLOCK_VALUES = 2**23
# Blocks are not shrunk below this size just to increase parallelism.
_SMALL_BLOCK = 4096


@dataclass(frozen=True)
class CurveSearchConfig:
    """Configuration for the nearest neighbour search.

    The curves are scaled on ``fit_rows`` sampled points. ``window`` is the number of positions to
    search on either side; it defaults to the smallest that reaches ``recall`` on ``fit_queries``
    sampled queries. ``block_points`` limits memory per task and does not affect the result.
    """

    curves: int = 8
    axes: int = 16
    window: int | None = None
    recall: float = 0.97
    fit_rows: int = 4096
    fit_queries: int = 256
    block_points: int = 65_536
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    search: CurveSearchConfig = CurveSearchConfig(),
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each row matching ``is_query``, excluding the row itself.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns ``query_id``, a 1-based ``rank``, ``vec_id``
    and ``score``, the Euclidean distance in double precision; ties go to the smaller id. A query
    returns all other rows if there are at most ``k``.

    Rows are ignored if their id is null or their vector is null, empty, all zeros, or contains a null
    or non-finite value. Duplicate rows count once. Shorter vectors are zero-padded. The result is
    empty if there are no valid rows or queries.
    """
    if min(k, search.curves) < 1 or not 0 < search.recall <= 1:
        raise ValueError(
            "k and curves must be positive, and recall above 0 and at most 1"
        )
    valid_df = _filter_valid_vectors(vectors, is_query)
    digests = checkpoint(valid_df.drop("vector"), "vector-digests")
    dtype = value_type(valid_df.schema["vector"].dataType)
    points = checkpoint(_deduplicate_vectors(valid_df, digests, dtype, k), "points")
    stats = points.agg(F.count("*"), F.max("dimensions"), F.max("asks"))
    num_points, dimensions, has_queries = stats.first()
    if not has_queries:
        return vectors.sparkSession.createDataFrame([], _RESULT_SCHEMA)

    layout = VectorLayout(dtype, dimensions)
    indexed_df = checkpoint(
        _with_positions(points, num_points, layout, search), "placed-points"
    )
    window = search.window or _fit_window(indexed_df, layout, k + 1, search)
    points_per_core = max(
        math.ceil(num_points / get_core_count(vectors.sparkSession)), _SMALL_BLOCK
    )
    block_points = min(
        search.block_points, math.ceil(_BLOCK_VALUES / dimensions), points_per_core
    )
    scan = _WindowScan(num_points, layout, block_points, max(window, k), k + 1)
    candidates = None
    for curve_idx in range(search.curves):
        candidates = checkpoint(
            scan.improve(candidates, indexed_df, curve_idx), "finds"
        )

    sorted_neighbours = F.sort_array(F.collect_list(F.struct("score", "vec_id")))
    top_neighbours = (
        join_skewed(candidates, _with_demand(points, candidates), ["point"], "demand")
        .select("asker", "score", F.explode("ids").alias("vec_id"))
        .groupBy("asker")
        .agg(F.slice(sorted_neighbours, 1, k + 1).alias("best"))
        .join(points.select(F.col("point").alias("asker"), "digest", "copies"), "asker")
    )
    queries = (
        digests.filter("asks")
        .select(F.col("vec_id").alias("query_id"), "digest")
        .distinct()
    )
    excluding_self = F.filter(
        "best", lambda neighbour: neighbour["vec_id"] != F.col("query_id")
    )
    return (
        join_skewed(
            queries, checkpoint(top_neighbours, "answers"), ["digest"], "copies"
        )
        .select(
            "query_id",
            F.posexplode(F.slice(excluding_self, 1, k)).alias("place", "found"),
        )
        .select(
            "query_id",
            (F.col("place") + 1).alias("rank"),
            "found.vec_id",
            "found.score",
        )
    )


def _filter_valid_vectors(vectors: DataFrame, is_query: Column) -> DataFrame:
    vector = F.col("embedding")
    max_abs = F.greatest(
        -F.array_min(vector).cast("double"), F.array_max(vector).cast("double")
    )
    # This also rejects null elements: array_contains returns null if there is a null and no match.
    no_nan_or_null = ~F.array_contains(vector, math.nan)
    is_valid = (
        F.col("vec_id").isNotNull()
        & no_nan_or_null
        & (max_abs > 0)
        & (max_abs < math.inf)
    )
    return vectors.filter(is_valid).select(
        F.col("vec_id").cast("long"),
        vector.alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
        F.struct(F.xxhash64(vector), F.xxhash64(F.lit(1), vector)).alias("digest"),
    )


def _deduplicate_vectors(
    valid_df: DataFrame, digests: DataFrame, dtype: np.dtype, k: int
) -> DataFrame:
    """Deduplicate vectors, keeping the ``k + 1`` lowest ids of each; the rest always lose the tie."""
    id_rank = F.dense_rank().over(Window.partitionBy("digest").orderBy("vec_id"))
    lowest_ids = valid_df.withColumn("nth", id_rank).filter(F.col("nth") <= k + 1)
    deduped_df = lowest_ids.groupBy("digest").agg(
        F.sort_array(F.collect_set("vec_id")).alias("ids"),
        F.first("vector").alias("vector"),
    )
    counts = digests.groupBy("digest").agg(
        F.count("*").alias("copies"), F.max("asks").alias("asks")
    )
    sorted_df = deduped_df.join(counts, "digest").sortWithinPartitions("digest")
    return sorted_df.withColumn("point", F.monotonically_increasing_id()).withColumns(
        {"dimensions": F.size("vector"), "vector": pack_vector(F.col("vector"), dtype)}
    )


def _with_demand(points: DataFrame, candidates: DataFrame) -> DataFrame:
    match_counts = candidates.groupBy("point").agg(F.count("*").alias("demand"))
    return points.select("point", "ids").join(match_counts, "point")


def _sample(points: DataFrame, size: int) -> pa.RecordBatch:
    return (
        points.orderBy("digest").limit(size).toArrow().combine_chunks().to_batches()[0]
    )


def _with_positions(
    points: DataFrame, num_points: int, layout: VectorLayout, search: CurveSearchConfig
) -> DataFrame:
    """Add a ``positions`` array with each point's position on every curve."""
    sample = layout.matrix(_sample(points, search.fit_rows)["vector"])
    rng = np.random.default_rng(search.seed)
    curves = [Curve.fit(sample, search.axes, rng) for _ in range(search.curves)]

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = layout.matrix(batch["vector"])
            id_columns = batch.select(["point", "digest"])
            for curve_idx, curve in enumerate(curves):
                keys = curve.keys(matrix)
                binary_keys = pack_binary(
                    keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1]
                )
                curve_batch = id_columns.append_column(
                    "curve", pa.array(np.full(len(keys), curve_idx))
                )
                yield curve_batch.append_column("key", binary_keys)

    schema = (
        points.select("point", "digest")
        .schema.add("curve", "long")
        .add("key", "binary")
    )
    keyed_df = points.select("point", "digest", "vector").mapInArrow(
        compute_keys, schema
    )
    # Rows are sorted by curve first, so sorting a point's global positions puts them in curve order.
    ranked_df = with_position(keyed_df, "curve", "key", "digest", keep=["point"])
    positions = F.transform(
        F.sort_array(F.collect_list("position")), lambda pos: pos % num_points
    )
    base_df = points.withColumn("first_id", F.col("ids")[0]).drop(
        "ids", "copies", "dimensions"
    )
    return base_df.join(
        ranked_df.groupBy("point").agg(positions.alias("positions")), "point"
    )


def _fit_window(
    indexed_df: DataFrame, layout: VectorLayout, top_k: int, search: CurveSearchConfig
) -> int:
    """Estimate the window size needed to reach the target recall on a sample of queries."""
    query_batch = _sample(indexed_df.filter("asks"), search.fit_queries)
    queries = layout.matrix(query_batch["vector"])

    def get_positions(points: pa.RecordBatch) -> np.ndarray:
        return points["positions"].flatten().to_numpy().reshape(-1, search.curves)

    def brute_force_knn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = np.tile([0, batch.num_rows], (len(queries), 1))
            radii = np.full(len(queries), np.inf)
            query_idx, point_idx, scores = VectorBlock(batch, layout).nearest(
                queries, spans, radii, top_k
            )
            gaps = np.abs(
                get_positions(query_batch)[query_idx] - get_positions(batch)[point_idx]
            ).min(axis=1)
            yield _build_candidate_batch(
                query_batch, query_idx, batch, point_idx, scores
            ).append_column("gap", pa.array(gaps))

    ground_truth = _top_candidates(
        indexed_df.mapInArrow(brute_force_knn, f"{_CANDIDATE_SCHEMA}, gap long"), top_k
    )
    gaps = (
        ground_truth.filter(F.col("asker") != F.col("point"))
        .toArrow()["gap"]
        .to_numpy()
    )
    if not len(gaps):
        return top_k
    window = int(np.quantile(gaps, search.recall, method="higher"))
    log.info(
        "a window of %d reaches recall %s on %d queries",
        window,
        search.recall,
        len(queries),
    )
    return window


@dataclass(frozen=True)
class _WindowScan:
    """Searches ``count`` points for the ``wanted`` nearest within ``window`` positions of a query."""

    count: int
    layout: VectorLayout
    block_points: int
    window: int
    wanted: int

    def improve(
        self, candidates: DataFrame | None, indexed_df: DataFrame, curve_idx: int
    ) -> DataFrame:
        """Search one curve, merge the matches with ``candidates`` and keep the nearest per query."""
        position = F.col("positions")[curve_idx].alias("position")
        curve_points = indexed_df.select(
            "point", "first_id", "vector", "asks", position
        )
        block_rows = curve_points.withColumns(
            {"block": self._block_at(0), "visits": F.lit(False)}
        )
        num_blocks = math.ceil(self.count / self.block_points)
        matches = (
            block_rows.unionByName(
                self._visitors(curve_points, candidates), allowMissingColumns=True
            )
            .repartitionById(
                min(num_blocks, get_shuffle_parallelism(indexed_df.sparkSession)),
                "block",
            )
            .sortWithinPartitions("block", "visits", "position")
            .mapInArrow(self._scan, _CANDIDATE_SCHEMA)
        )
        return _top_candidates(
            matches if candidates is None else matches.unionByName(candidates),
            self.wanted,
        )

    def _block_at(self, offset: int) -> Column:
        position = F.least(
            F.greatest(F.col("position") + offset, F.lit(0)), F.lit(self.count - 1)
        )
        return F.floor(position / self.block_points).cast("int")

    def _visitors(
        self, curve_points: DataFrame, candidates: DataFrame | None
    ) -> DataFrame:
        """Replicate each query to every block in its window, with its current search ``radius``."""
        queries = curve_points.filter("asks")
        radius = F.lit(math.inf)
        if candidates is not None:
            kth_distance = F.when(F.count("*") == self.wanted, F.max("score")).alias(
                "radius"
            )
            radii = candidates.groupBy(F.col("asker").alias("point")).agg(kth_distance)
            queries = queries.join(radii, "point", "left")
            radius = F.coalesce("radius", radius)
        block_ids = F.sequence(
            self._block_at(-self.window), self._block_at(self.window)
        )
        probes = queries.withColumns({"radius": radius, "visits": F.lit(True)})
        return probes.withColumn("block", F.explode(block_ids))

    def _scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_batches, block = [], None
        for batch in batches:
            run_keys = 2 * batch["block"].to_numpy().astype(np.int64) + np.asarray(
                batch["visits"]
            )
            for start, end in pairwise(run_boundaries(run_keys)):
                run = batch.slice(start, end - start)
                offsets = (
                    run["position"].to_numpy()
                    - run["block"][0].as_py() * self.block_points
                )
                if not run["visits"][0].as_py():
                    block_batches = [*block_batches, run] if offsets[0] else [run]
                    block = None
                    continue
                block = block or VectorBlock(
                    pa.concat_batches(block_batches), self.layout
                )
                spans = np.maximum(
                    offsets[:, None] + [-self.window, self.window + 1], 0
                )
                queries = self.layout.matrix(run["vector"])
                radii = run["radius"].to_numpy()
                query_idx, point_idx, scores = block.nearest(
                    queries, spans, radii, self.wanted
                )
                yield _build_candidate_batch(
                    run, query_idx, block.points, point_idx, scores
                )


def _build_candidate_batch(
    query_batch: pa.RecordBatch,
    query_idx: np.ndarray,
    points: pa.RecordBatch,
    point_idx: np.ndarray,
    scores: np.ndarray,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "asker": query_batch["point"].take(query_idx),
            "point": points["point"].take(point_idx),
            "score": scores,
            "first_id": points["first_id"].take(point_idx),
        }
    )


def _top_candidates(candidates: DataFrame, top_k: int) -> DataFrame:
    rank = F.dense_rank().over(
        Window.partitionBy("asker").orderBy("score", "first_id", "point")
    )
    return (
        candidates.withColumn("nth", rank)
        .filter(F.col("nth") <= top_k)
        .drop("nth")
        .distinct()
    )
