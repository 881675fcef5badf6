import csv
import datetime
import io
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
)

from tallymill.functions.csv_lines import split_csv_line
from tallymill.functions.parsing import null_tokens_as_null, parse_as
from tallymill.functions.text import decode_text, split_literal
from tallymill.sources.literal import create_literal_table
from tests.support.results import rows_of

FAST_HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate_expression(spark, expression, values, value_type="string"):
    df = create_literal_table(spark, {"value": values}, f"value {value_type}")
    return [result for (result,) in rows_of(df.select(expression))]


@FAST_HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.text('a ,"\\é', max_size=5), min_size=1, max_size=6), min_size=50
    )
)
def test_csv_lines_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    lines = buffer.getvalue().splitlines()
    assert evaluate_expression(spark, split_csv_line(F.col("value")), lines) == records


def test_split_csv_line_handles_very_long_quoted_field(spark):
    line = '"' + 'a""' * 100_000 + '",b'
    assert evaluate_expression(spark, split_csv_line(F.col("value")), [line]) == [
        ['a"' * 100_000, "b"]
    ]


@FAST_HYPOTHESIS_SETTINGS
@given(
    st.lists(st.binary(max_size=4) | st.text(max_size=3).map(str.encode), min_size=50)
)
def test_decode_text_matches_python(spark, contents):
    def try_decode(content, encoding):
        try:
            return content.decode(encoding)
        except UnicodeDecodeError:
            return None

    for encoding in ("UTF-8", "Latin-1"):
        actual = evaluate_expression(
            spark, decode_text(F.col("value"), F.lit(encoding)), contents, "binary"
        )
        assert actual == [try_decode(content, encoding) for content in contents]


@pytest.mark.parametrize("separator", [".", "|", "\\", " - ", "[]"])
def test_separators_are_treated_as_literals(spark, separator):
    texts = ["", "a", f"a{separator}{separator}b{separator}"]
    actual = evaluate_expression(spark, split_literal(F.col("value"), separator), texts)
    assert actual == [text.split(separator) for text in texts]


@pytest.mark.parametrize(
    ("data_type", "fitting", "unfitting"),
    [
        (
            IntegerType(),
            {"+7": 7, "-007": -7},
            ["1.0", " 1", "1\n", "1e3", "2147483648", "1,250"],
        ),
        (
            DoubleType(),
            {"1.25e3": 1250, ".5": 0.5, "5.": 5},
            ["1d", "NaN", "inf", "1e999", ".", "15%"],
        ),
        (DecimalType(5, 2), {"1.5": Decimal("1.5")}, ["1000", "x"]),
        (BooleanType(), {"True": True, "false": False}, ["yes", "1", "t"]),
        (
            DateType(),
            {"2024-02-29": datetime.date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "2024", "2024-02-29 10:00", "0000-01-01"],
        ),
    ],
)
def test_parse_as_accepts_only_strict_formats(spark, data_type, fitting, unfitting):
    actual = evaluate_expression(
        spark, parse_as(F.col("value"), data_type), [*fitting, *unfitting]
    )
    assert actual == [*fitting.values(), *[None] * len(unfitting)]


def test_null_tokens_match_whole_fields_case_sensitively(spark):
    non_null_values = ["Missing", "--", "-12", "na", " NA"]
    cleaned = null_tokens_as_null(F.col("value"), ["missing", "-"])
    actual = evaluate_expression(
        spark, cleaned, [*non_null_values, "missing", "-", "NA", ""]
    )
    assert actual == [*non_null_values, None, None, None, None]
