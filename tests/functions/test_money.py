import math
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallymill.functions.money import percent, rounded_percent, rounded_quotient, trend
from tallymill.sources.literal import create_literal_table
from tests.support.results import rows_of

CENTS = st.integers(-(10**18) + 1, 10**18 - 1) | st.integers(-2_000, 2_000)
# Pairs whose percentage is exactly on a rounding tie, or one cent away from it.
NEAR_ROUNDING_TIES = st.builds(
    lambda basis_points, scale, offset: (
        (2 * basis_points + 1) * scale + offset,
        20_000 * scale,
    ),
    st.integers(-9_999, 9_999),
    st.integers(1, 10**13),
    st.integers(-1, 1),
)


def reference_percent(numerator, denominator):
    if not denominator:
        return None
    basis_points = Fraction(numerator) / Fraction(denominator) * 10_000
    magnitude = math.floor(abs(basis_points) + Fraction(1, 2))
    return Decimal(magnitude if basis_points > 0 else -magnitude).scaleb(-2)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(CENTS, CENTS) | NEAR_ROUNDING_TIES, min_size=60))
def test_rounded_percent_is_exact(spark, pairs):
    amounts = [[Decimal(cents).scaleb(-2) for cents in pair] for pair in pairs]
    df = create_literal_table(spark, amounts, "part decimal(28,2), whole decimal(28,2)")
    for numerator, denominator, actual in rows_of(
        df.select("*", rounded_percent(df.part, df.whole))
    ):
        assert actual == reference_percent(numerator, denominator)


def test_doubles_round_by_decimal_representation(spark):
    df = create_literal_table(
        spark, [(1.005, 1), (-2.675, 1), (1.0, 8)], "part double, whole bigint"
    )
    actual = [
        str(value)
        for (value,) in rows_of(df.select(rounded_quotient(df.part, df.whole)))
    ]
    assert actual == ["1.01", "-2.68", "0.13"]


def test_undefined_quotients_are_null(spark):
    rows = [(1.0, 0.0), (0.0, 0.0), (None, 1.0), (1.0, None)]
    df = create_literal_table(spark, rows, "part double, whole double")
    quotients = df.select(
        percent(df.part, df.whole), rounded_percent(df.part, df.whole)
    )
    assert set(rows_of(quotients)) == {(None, None)}


def test_rounded_percent_is_null_for_non_finite_amounts(spark):
    df = create_literal_table(
        spark, [(math.nan, 1.0), (math.inf, 1.0)], "part double, whole double"
    )
    assert rows_of(df.select(rounded_percent(df.part, df.whole))) == [(None,), (None,)]


def test_trend_is_flat_for_null_current_and_null_for_null_previous(spark):
    df = create_literal_table(
        spark, [(2, 1), (1, 2), (1, 1), (None, 1), (1, None)], "now int, before int"
    )
    actual = [
        value for (value,) in rows_of(df.select(trend(F.col("now"), F.col("before"))))
    ]
    assert actual == ["UP", "DOWN", "FLAT", "FLAT", None]
