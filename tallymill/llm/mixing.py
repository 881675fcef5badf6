"""Mix corpus sources to target weights using balanced sampling (the cube method).

A source sampled at a rate of 1.4 contributes every document once, plus a second copy with
probability 0.4. Independent draws would miss the target by a random amount; the ``cube`` method
balances the sample so that each source's word and document totals match their expected values.

The flight phase runs on bounded-size blocks of each source. Undecided units are pooled into fewer
blocks for the next round, until one small block per source remains for the landing phase.
Duplicate rows form a single sampling unit, so they cannot skew block sizes.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm import cube
from tallymill.llm.expressions import WORD, constant, text_or_empty
from tallymill.llm.frames import (
    ROW_KEY,
    checkpoint,
    expand_rows,
    repeat_rows,
    row_key,
    with_position,
)
from tallymill.operators.joins import lookup_join

# Takes one row per ``source``, with its ``source_size`` and ``documents``, and adds ``weight``.
WeightFunction = Callable[[DataFrame], DataFrame]

# A non-final block passes 1/N of its nominal document count on to the next round.
_POOLING_FACTOR = 16
# Retry the landing phase if it misses a source's target by more than this fraction.
_TARGET_TOLERANCE = 0.005


def fixed_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Assign weights by source name. Unlisted sources get a weight of 0."""
    by_name = {
        source: weight for source, weight in weights.items() if source is not None
    }
    named_weight = F.coalesce(
        constant(by_name, "map<string,double>")[F.col("source")], F.lit(0.0)
    )
    weight = F.when(F.col("source").isNull(), weights.get(None, 0.0)).otherwise(
        named_weight
    )
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to the sources, ordered by name with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight_index = (F.col("position") % len(weights)).cast("int")
        ranked = with_position(sources, F.asc_nulls_last("source"))
        return ranked.withColumn(
            "weight", constant(list(weights), "array<double>")[weight_index]
        )

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    *,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    block_documents: int = 2048,
) -> DataFrame:
    """Compute how many ``copies`` of each row to include in the mix.

    A document's ``size`` is its word count, or 0 for null text. The mix contains ``share`` of all
    words, allocated to sources by weight; null is treated as a regular source. Each source is
    capped at ``max_repeats`` times its size, and any shortfall is redistributed by weight.

    Returns ``doc_id``, ``size``, ``source_size``, the source's ``target``, ``taken`` (words,
    including repeats), ``copies``, ``source`` and the row key. Documents are never split, so a
    source misses its target by at most half a document. Copies are divided evenly among duplicate
    rows. The result is deterministic for the same rows and settings, regardless of partitioning.
    """
    if block_documents < 2 * _POOLING_FACTOR:
        raise ValueError(f"block_documents must be at least {2 * _POOLING_FACTOR}")
    size = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("size")
    doc_sizes = docs.select("doc_id", "source", row_key("source").alias(ROW_KEY), size)
    distinct_docs = checkpoint(doc_sizes.groupBy(doc_sizes.columns).count(), "sizes")
    row_count = F.col("count")
    sources = distinct_docs.groupBy("source").agg(
        F.sum(row_count * F.col("size")).alias("source_size"),
        F.sum(row_count).alias("documents"),
    )
    targets = source_targets(
        weight_fn(checkpoint(sources, "source-sizes")), share, max_repeats
    )
    sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    units = lookup_join(distinct_docs, targets, "source", match_nulls=True).withColumns(
        {
            "copies": row_count * F.least(sampling_rate, F.lit(float(max_repeats))),
            "blocks": F.ceil(F.col("documents") / block_documents),
        }
    )
    copies = F.floor((F.col("copies") + F.col("nth")) / row_count)
    return expand_rows(
        _sample_copies(units, seed, block_documents // _POOLING_FACTOR), "count"
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        copies.alias("copies"),
        "source",
        ROW_KEY,
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, according to the copy counts from ``plan_mix``."""
    copy_counts = plan.groupBy(ROW_KEY).agg(F.sum("copies").alias("copies"))
    return repeat_rows(docs, row_key("source"), copy_counts, plan)


def source_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add each source's ``target``: its weight times a common scale factor, up to its cap.

    Uses water-filling: the scale increases until uncapped sources cover the shortfall of capped
    ones. Sources without a positive weight get a target of 0.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * float(max_repeats)
    scale = 0.0
    while True:
        is_capped = weight * scale > cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_scale = (
            (share * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale or math.isclose(next_scale, scale, rel_tol=1e-14):
            break
        scale = next_scale
    target = F.least(weight * scale, cap).alias("target")
    return sources.select("source", "source_size", "documents", target)


def _sample_copies(units: DataFrame, seed: int, max_undecided: int) -> DataFrame:
    """Round each sampling unit's expected ``copies`` to an integer using the cube method."""

    def sample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("lot", "ascending"), ("copies", "ascending")])
        rng = np.random.default_rng(block["lot"][0].as_py() % 2**64)
        base_copies, probabilities = np.divmod(block["copies"].to_numpy(), 1)
        sizes = block["size"].to_numpy().astype(float)
        probabilities = cube.run_flight_phase(probabilities, sizes, rng, max_undecided)
        if block["blocks"][0].as_py() == 1:
            tolerance = _TARGET_TOLERANCE * block["target"][0].as_py()
            probabilities = cube.run_landing_with_retries(
                probabilities, sizes, rng, tolerance
            )
        index = block.schema.get_field_index("copies")
        return block.set_column(
            index, block.field(index), pa.array(base_copies + probabilities)
        )

    is_decided = F.col("copies") == F.floor("copies")
    decided_dfs = []
    for iteration in count():
        hashed = units.withColumn(
            "lot", F.xxhash64(ROW_KEY, F.lit(seed), F.lit(iteration))
        )
        bucketed = hashed.withColumn("block", F.pmod("lot", "blocks"))
        sampled = bucketed.groupBy("source", "block").applyInArrow(
            sample_block, bucketed.schema
        )
        sampled = checkpoint(sampled, "cube-flight")
        decided_dfs.append(sampled.filter(is_decided))
        units = sampled.filter(~is_decided).withColumn(
            "blocks", F.ceil(F.col("blocks") / _POOLING_FACTOR)
        )
        if units.isEmpty():
            return reduce(DataFrame.unionByName, decided_dfs)
