"""Configurable group-by aggregation.

Follows pandas conventions: rows with a missing key are dropped, missing values are skipped, an
empty sum is 0, and the result is sorted by group key.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegralType, NumericType, StructField

from tallymill.functions.columns import (
    Names,
    as_names,
    column,
    columns,
    require_columns,
)
from tallymill.functions.missing import missing_as_null
from tallymill.operators.joins import with_group_aggregates
from tallymill.operators.matching import join_on
from tallymill.operators.order_statistics import (
    OrderStatistic,
    median,
    order_statistics,
)

_VALUE = "_value"
_ROUGH_PRODUCT = "_rough_product"


@dataclass(frozen=True)
class Aggregate:
    """A named function that builds a Spark aggregate expression from the value column."""

    name: str
    expression: Callable[[Column], Column]


AggregateSpec = str | Aggregate | OrderStatistic | Callable[[Column], Column]

_BUILT_IN_AGGREGATES = {
    aggregate.name: aggregate
    for aggregate in (
        Aggregate("sum", lambda value: F.zeroifnull(F.sum(value))),
        Aggregate("mean", lambda value: F.avg(value.cast("double"))),
        Aggregate("count", F.count),
        Aggregate("size", lambda value: F.count("*")),
        Aggregate("nunique", F.count_distinct),
        Aggregate("min", F.min),
        Aggregate("max", F.max),
        Aggregate("std", F.stddev_samp),
        Aggregate("var", F.var_samp),
        Aggregate("prod", lambda value: F.coalesce(F.product(value), F.lit(1))),
        median(),
    )
}
AGGREGATE_NAMES = tuple(_BUILT_IN_AGGREGATES)
_NUMERIC_AGGREGATES = ("sum", "mean", "std", "var", "prod", "median")


def group_aggregate(
    df: DataFrame,
    group_col: Names,
    value_col: str,
    agg_func: AggregateSpec | Sequence[AggregateSpec] = "sum",
    *,
    drop_null_keys: bool = True,
) -> DataFrame:
    """Aggregate one column by group, into columns named ``<aggregate>_<value_col>``.

    ``agg_func`` accepts a name from ``AGGREGATE_NAMES``, a function that maps a column to an
    aggregate expression, an ``Aggregate``, an ``OrderStatistic`` such as ``trimmed_mean()``, or a
    list of these. For integers, ``prod`` returns an exact decimal, or null if it exceeds 38 digits.
    """
    keys = as_names(group_col)
    require_columns(df.columns, [*keys, value_col])
    specs = agg_func if isinstance(agg_func, (list, tuple)) else [agg_func]
    if not keys or not specs:
        raise ValueError("at least one group column and one aggregate are needed")
    aggs = {
        f"{aggregate.name}_{value_col}": aggregate
        for aggregate in map(_resolve_aggregate, specs)
    }
    if len(aggs) < len(specs):
        raise ValueError(f"two aggregates would have the same name among {list(aggs)}")

    values_df = df.select(
        *(missing_as_null(df.schema[key]).alias(key) for key in keys),
        _value(df.schema[value_col], specs).alias(_VALUE),
    )
    if drop_null_keys:
        for key in keys:
            values_df = values_df.where(column(key).isNotNull())
    if "prod" in specs and isinstance(values_df.schema[_VALUE].dataType, IntegralType):
        values_df = with_group_aggregates(
            values_df, keys, **{_ROUGH_PRODUCT: F.product(_VALUE)}
        )
        aggs[f"prod_{value_col}"] = Aggregate("prod", _exact_product)
    return (
        _compute_aggregates(values_df, keys, aggs)
        .select(columns([*keys, *aggs]))
        .orderBy(columns(keys))
    )


def _resolve_aggregate(spec: AggregateSpec) -> Aggregate | OrderStatistic:
    if isinstance(spec, (Aggregate, OrderStatistic)):
        return spec
    if callable(spec):
        name = getattr(spec, "__name__", "")
        return Aggregate(name if name.isidentifier() else "custom", spec)
    if spec not in _BUILT_IN_AGGREGATES:
        raise ValueError(f"unknown aggregate {spec!r}; choose from {AGGREGATE_NAMES}")
    return _BUILT_IN_AGGREGATES[spec]


def _value(field: StructField, specs: Sequence[AggregateSpec]) -> Column:
    """Return the value column. Numeric aggregates cast booleans and reject other non-numeric types."""
    value = missing_as_null(field)
    numeric_specs = [spec for spec in specs if spec in _NUMERIC_AGGREGATES]
    if not numeric_specs or isinstance(field.dataType, NumericType):
        return value
    if isinstance(field.dataType, BooleanType):
        return value.cast("int")
    raise ValueError(
        f"{numeric_specs[0]} needs numbers, but got {field.simpleString()}"
    )


def _exact_product(value: Column) -> Column:
    """Compute an exact integer product as a decimal, or null on overflow.

    Factors are collected only if the approximate product fits, which limits them to 127 per group.
    """
    decimal_type = "decimal(38,0)"
    approx_product = F.col(_ROUGH_PRODUCT)
    in_range = F.abs(approx_product).between(1, 1e38)
    factors = F.collect_list(
        F.when(in_range & ~value.between(-1, 1), F.abs(value.cast(decimal_type)))
    )
    sign = F.max(F.when(in_range, F.signum(approx_product))).cast(decimal_type)
    trivial = (
        F.when(F.count(value) == 0, 1).when(F.bool_or(value == 0), 0).cast(decimal_type)
    )
    return F.coalesce(trivial, F.aggregate(factors, sign, F.try_multiply))


def _compute_aggregates(
    df: DataFrame, keys: list[str], aggs: dict[str, Aggregate | OrderStatistic]
) -> DataFrame:
    statistics = {
        name: agg for name, agg in aggs.items() if isinstance(agg, OrderStatistic)
    }
    exprs = [
        agg.expression(F.col(_VALUE)).alias(name)
        for name, agg in aggs.items()
        if name not in statistics
    ]
    if not statistics:
        return df.groupBy(columns(keys)).agg(*exprs)
    stats_df = order_statistics(df, keys, _VALUE, statistics)
    return (
        join_on(df.groupBy(columns(keys)).agg(*exprs), stats_df, keys)
        if exprs
        else stats_df
    )
