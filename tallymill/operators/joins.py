"""Skew-aware joins that enrich rows with lookup columns or the table's own aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import Names, as_names, columns, require_columns
from tallymill.operators.matching import join_on
from tallymill.operators.salting import (
    SALT,
    count_group_rows,
    find_skewed_keys,
    replicate_for_salts,
    with_salt,
)
from tallymill.staging import collect_if_small, collect_or_stage

_JOIN_TYPES = ("left", "inner", "left_semi", "left_anti")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Names,
    how: str = "left",
    *,
    match_nulls: bool = False,
    stored: bool = False,
    same_keys: DataFrame | None = None,
) -> DataFrame:
    """Join a large fact table to a lookup of any size, avoiding skew from hot keys.

    If the lookup's measured size is small, it is broadcast to avoid shuffling ``facts``. Otherwise
    both sides are shuffled and the skewed keys in ``facts`` are salted. The lookup is materialized
    once, unless ``stored`` marks it as already persisted and cheap to re-read. If ``facts`` is
    expensive to compute, pass a cheaper table with the same keys as ``same_keys`` to detect skew.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"unknown join kind {how!r}; choose from {_JOIN_TYPES}")
    keys = as_names(on)
    require_columns(facts.columns, keys)
    require_columns(lookup.columns, keys)

    if stored:
        local_lookup = collect_if_small(lookup)
    else:
        lookup = collect_or_stage(lookup, "lookup")
        local_lookup = lookup if lookup.isLocal() else None
    if local_lookup is not None:
        return join_on(
            facts, F.broadcast(local_lookup), keys, how, match_nulls=match_nulls
        )
    skewed_keys = find_skewed_keys(
        count_group_rows(facts if same_keys is None else same_keys, keys)
    )
    salted_df = with_salt(facts, skewed_keys)
    replicated_df = replicate_for_salts(lookup, skewed_keys)
    return join_on(
        salted_df, replicated_df, [*keys, SALT], how, match_nulls=match_nulls
    ).drop(SALT)


def with_group_aggregates(df: DataFrame, by: Names, **aggs: Column) -> DataFrame:
    """Add group-level aggregates to every row, treating null as a regular group key.

    Equivalent to ``aggregate OVER (PARTITION BY ...)`` without moving a whole group to one task.
    """
    keys = as_names(by)
    exprs = [agg.alias(name) for name, agg in aggs.items()]
    return lookup_join(
        df, df.groupBy(columns(keys)).agg(*exprs), keys, "inner", match_nulls=True
    )


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all of ``df`` as a scalar subquery.

    Equivalent to ``aggregate OVER ()`` without moving the whole table to one task.
    """
    return df.agg(aggregate).scalar()
