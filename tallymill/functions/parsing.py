"""Strict parsing of strings into typed values.

Spark's casts trim whitespace and accept formats such as ``1.5d`` or ``2023-1``. These functions
accept only the standard format of each type and return null for anything else.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from tallymill.functions.missing import finite, is_floating

# The strings that pandas treats as NA by default.
DEFAULT_NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The inferred type of a column with no non-null values.
EMPTY_TYPE = "empty"

_TYPE_PATTERNS = (
    (IntegralType, r"[+-]?[0-9]+"),
    (FractionalType, r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"),
    (DateType, r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"),
    (BooleanType, r"(?i:true|false)"),
)


def null_tokens_as_null(text: Column, extra_tokens: Iterable[str] = ()) -> Column:
    """Replace strings that exactly match a default null token or ``extra_tokens`` with null."""
    return F.when(~text.isin(*DEFAULT_NULL_TOKENS, *extra_tokens), text)


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string as ``data_type``, returning null if it is not valid for that type."""
    if isinstance(data_type, StringType):
        return text
    value = text.try_cast(data_type)
    if is_floating(data_type):
        value = finite(value)
    return F.when(_matches_type_pattern(text, data_type), value)


def is_whole_number(text: Column) -> Column:
    """Check whether a number such as ``1.50e1`` is integral, using its digits to avoid rounding."""
    mantissa = F.regexp_extract(text, "^[^eE]*", 0)
    exponent = F.zeroifnull(F.regexp_extract(text, "[eE](.*)", 1).try_cast("double"))
    digits = F.regexp_replace(mantissa, "[^0-9]", "")
    significant_digits = F.rtrim(digits, F.lit("0"))
    trailing_zeros = F.length(digits) - F.length(significant_digits)
    scale = F.length(F.regexp_extract(mantissa, r"\.([0-9]*)", 1)) - trailing_zeros
    return (significant_digits == "") | (scale <= exponent)


def inferred_type(text: Column, candidates: Sequence[DataType]) -> Column:
    """Return an aggregate that names the first candidate type matching all non-null values.

    The result is ``"string"`` if none matches and ``"empty"`` if there are no non-null values.
    """
    type_name = F.when(F.count(text) == 0, EMPTY_TYPE)
    for candidate in candidates:
        is_valid = _matches_type_pattern(text, candidate)
        if not is_floating(candidate):
            is_valid &= text.try_cast(candidate).isNotNull()
        type_name = type_name.when(
            F.bool_and(text.isNull() | is_valid), candidate.simpleString()
        )
    return type_name.otherwise("string")


def inferred_schema(type_names: Mapping[str, str]) -> StructType:
    """Build a schema from the inferred type of each column.

    All-null columns default to double so that they can still be filled with a number and summed.
    """
    return StructType(
        [
            StructField(
                name, DoubleType() if dtype == EMPTY_TYPE else DataType.fromDDL(dtype)
            )
            for name, dtype in type_names.items()
        ]
    )


def _matches_type_pattern(text: Column, data_type: DataType) -> Column:
    for base_type, pattern in _TYPE_PATTERNS:
        if isinstance(data_type, base_type):
            return text.rlike(rf"\A{pattern}\z")
    return F.lit(True)
