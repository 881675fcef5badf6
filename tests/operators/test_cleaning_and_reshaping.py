import datetime
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallymill.errors import UnknownColumnError
from tallymill.operators import cleaning, reshape
from tallymill.sources.literal import create_literal_table
from tests.support.results import assert_same_rows, rows_of

DAY = datetime.date(2024, 1, 1)


@pytest.fixture
def gaps(spark):
    schema = "text string, whole bigint, real double, money decimal(9,2), flag boolean, day date"
    return create_literal_table(
        spark, [(None, None, math.nan, None, None, None)], schema
    )


@pytest.mark.parametrize(
    ("fill_value", "expected"),
    [
        (0, ("0", 0, 0.0, Decimal(0), None, None)),
        (0.5, ("0.5", 0.5, 0.5, Decimal("0.5"), None, None)),
        ("unknown", ("unknown", None, None, None, None, None)),
        (False, ("False", None, None, None, False, None)),
        ({"day": DAY, "real": -1}, (None, None, -1.0, None, None, DAY)),
    ],
)
def test_fill_value_applies_only_to_compatible_columns(gaps, fill_value, expected):
    assert rows_of(
        cleaning.replace_nan_with_null(cleaning.fill_missing(gaps, fill_value))
    ) == [expected]


def test_filling_with_zero_preserves_dtypes(gaps):
    assert cleaning.fill_missing(gaps).dtypes == gaps.dtypes


def test_clean_table_drops_one_or_more_columns(gaps):
    assert "day" not in cleaning.clean_table(gaps, drop_col="day").columns
    assert cleaning.clean_table(gaps, drop_col=gaps.columns[1:]).columns == ["text"]


@pytest.mark.parametrize(
    "operation",
    [
        lambda df: cleaning.clean_table(df, drop_col=["day", "absent"]),
        lambda df: cleaning.fill_missing(df, {"absent": 0}),
        lambda df: cleaning.rename_columns(df, {"absent": "other"}),
        lambda df: cleaning.set_null_where(df, {"absent": F.lit(True)}),
        lambda df: reshape.unpivot(df, "absent"),
        lambda df: reshape.split_to_columns(df, "absent", ["first"]),
    ],
)
def test_unknown_column_raises(gaps, operation):
    with pytest.raises(UnknownColumnError, match="absent"):
        operation(gaps)


def test_rename_columns_can_swap_names(spark):
    df = cleaning.rename_columns(
        create_literal_table(spark, [(1, 2)], "a int, b int"), {"a": "b", "b": "a"}
    )
    assert df.first().asDict() == {"b": 1, "a": 2}


def test_set_null_where_evaluates_conditions_on_original_row(spark):
    df = create_literal_table(spark, [(0, 1), (None, 2), (3, 4)], "a int, b int")
    result_df = cleaning.set_null_where(
        df, {"a": F.col("a") == 0, "b": F.col("a") == 0}
    )
    assert rows_of(result_df) == [(None, None), (None, 2), (3, 4)]


def test_flatten_headers_handles_nested_structs(spark):
    df = create_literal_table(
        spark, [(((1,), 2),), (None,)], "y struct<q1: struct<jan: int>, total: int>"
    )
    flat_df = reshape.flatten_headers(df)
    assert (flat_df.columns, rows_of(flat_df)) == (
        ["y_q1_jan", "y_total"],
        [(1, 2), (None, None)],
    )


def test_flatten_headers_rejects_duplicate_column_names(spark):
    with pytest.raises(ValueError, match="not unique"):
        reshape.flatten_headers(
            create_literal_table(spark, [], "a_b int, a struct<b: int>")
        )


def test_crosstab_to_long_supports_underscores_in_header_levels(spark):
    df = create_literal_table(
        spark, [("x", (1, None))], "shop_id string, h_1 struct<week_1: int, b: int>"
    )
    long_df = reshape.crosstab_to_long(df, "shop_id", ["half", "week"], "sales")
    assert rows_of(long_df) == [("x", 1, "h_1", "week_1"), ("x", None, "h_1", "b")]


def test_union_matches_columns_by_name_and_widens_to_string(spark):
    tables = {
        "numbered": create_literal_table(spark, [(1, 2)], "id bigint, sales int"),
        "named": create_literal_table(
            spark, [(0.5, "A1", True)], "sales double, id string, flag boolean"
        ),
    }
    expected = [("numbered", "1", 2.0, None), ("named", "A1", 0.5, True)]
    assert_same_rows(reshape.union_tagged(tables, "source"), expected)
