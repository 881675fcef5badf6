import math
import statistics
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tallymill.errors import UnknownColumnError
from tallymill.operators.aggregate import AGGREGATE_NAMES, Aggregate, group_aggregate
from tallymill.operators.order_statistics import trimmed_mean
from tallymill.operators.tiers import compute_above_average_tiers
from tallymill.sources.literal import create_literal_table
from tests.support.results import assert_same_rows, rows_of
from tests.support.samples import make_skewed_rows


@pytest.fixture
def measurements(spark):
    rows = [
        ("b", 4.0),
        ("b", 1.0),
        ("b", 1.0),
        ("b", math.nan),
        ("b", 2.5),
        ("a", None),
        ("", -3.0),
    ]
    return create_literal_table(spark, [*rows, (None, 9.0)], "key string, value double")


def group_values_by_key(df):
    groups = defaultdict(list)
    for _, key, value in rows_of(df):
        groups[key] += [] if value is None else [value]
    return {key: sorted(values) for key, values in groups.items()}


def test_builtin_aggregates_match_pandas(measurements):
    expected = (
        measurements.toPandas().groupby("key")["value"].agg(list(AGGREGATE_NAMES))
    )
    result_df = group_aggregate(measurements, "key", "value", AGGREGATE_NAMES)
    assert result_df.columns == ["key", *(f"{name}_value" for name in AGGREGATE_NAMES)]
    assert [row[0] for row in rows_of(result_df)] == ["", "a", "b"]
    assert_same_rows(
        result_df,
        list(expected.astype(object).where(expected.notna(), None).itertuples()),
    )


def test_keeps_null_key_group_when_requested(measurements):
    result_df = group_aggregate(
        measurements, "key", "value", ["sum", "median"], drop_null_keys=False
    )
    assert rows_of(result_df)[0] == (None, 9.0, 9.0)


def test_supports_custom_aggregates(measurements):
    def spread(value):
        return F.max(value) - F.min(value)

    custom_aggregates = [
        spread,
        lambda value: F.sum(value * value),
        Aggregate("losses", lambda v: F.count_if(v < 0)),
    ]
    result_df = group_aggregate(measurements, "key", "value", custom_aggregates)
    assert result_df.columns == ["key", "spread_value", "custom_value", "losses_value"]
    assert rows_of(result_df) == [
        ("", 0, 9, 1),
        ("a", None, None, 0),
        ("b", 3, 24.25, 0),
    ]


def test_unknown_aggregate_or_column_raises(measurements):
    with pytest.raises(ValueError, match="unknown aggregate 'mode'"):
        group_aggregate(measurements, "key", "value", "mode")
    with pytest.raises(UnknownColumnError, match="price"):
        group_aggregate(measurements, "key", "price")


def test_supports_dots_in_column_names(spark):
    df = create_literal_table(
        spark, [("x", 1), ("x", 4)], "`shop.name` string, `net.sales` bigint"
    )
    result_df = group_aggregate(df, "shop.name", "net.sales", ["sum", "median"])
    assert rows_of(result_df) == [("x", 5, 2.5)]


def test_order_statistics_are_exact_across_slices(spark, tight_limits):
    def compute_expected(values):
        if not values:
            return None, None, None
        trimmed = [
            values[trim : len(values) - trim]
            for trim in (len(values) // 10, len(values) // 4)
        ]
        return statistics.median(values), *map(statistics.mean, trimmed)

    df = make_skewed_rows(spark)
    aggregates = ["median", trimmed_mean(0.1), trimmed_mean(0.25, name="midmean")]
    result_df = group_aggregate(df, "key", "value", aggregates, drop_null_keys=False)
    assert_same_rows(
        result_df,
        [
            (key, *compute_expected(values))
            for key, values in group_values_by_key(df).items()
        ],
    )


@pytest.mark.parametrize("value_type", ["bigint", "double", "decimal(18,2)"])
def test_tiers_match_iterative_above_average_filter(spark, value_type):
    df, expected = make_skewed_rows(spark), []
    for key, values in group_values_by_key(df).items():
        tier = 1
        while values:
            mean = Fraction(sum(values), len(values))
            expected.append((key, tier, len(values), values[0], float(mean)))
            tier, values = tier + 1, [value for value in values if value > mean]
    typed_df = df.withColumn("value", F.col("value").cast(value_type))
    assert_same_rows(compute_above_average_tiers(typed_df, "key", "value"), expected)


def test_sum_accepts_booleans_and_rejects_strings(spark):
    rows = [("x", True), ("x", True), ("x", False), ("x", None)]
    df = create_literal_table(spark, rows, "key string, active boolean")
    assert rows_of(group_aggregate(df, "key", "active", ["sum", "count"])) == [
        ("x", 2, 3)
    ]
    with pytest.raises(ValueError, match="sum needs numbers"):
        group_aggregate(df, "active", "key")


def test_tiers_preserve_precision_of_small_values(spark):
    df = create_literal_table(
        spark, [("a", 1e-7), ("a", 2e-7), ("a", 4e-7)], "key string, value double"
    )
    expected = [("a", 1, 3, 1e-7, 7e-7 / 3), ("a", 2, 1, 4e-7, 4e-7)]
    assert_same_rows(compute_above_average_tiers(df, "key", "value"), expected)


def test_integer_product_is_exact(spark):
    factors = {"odd": [-1, *[3] * 39], "zero": [0, *[2**62] * 40], "huge": [2**62] * 3}
    factors["none"] = [None]
    rows = [(key, value) for key, values in factors.items() for value in values]
    result_df = group_aggregate(
        create_literal_table(spark, rows, "key string, n bigint"), "key", "n", "prod"
    )
    assert dict(rows_of(result_df)) == {
        "odd": -(3**39),
        "zero": 0,
        "huge": None,
        "none": 1,
    }
