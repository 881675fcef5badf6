"""Strict JSON parsing.

On its own, ``from_json`` ignores trailing content after the first value and coerces an object to a
single-element array. These functions reject both cases. Input they cannot parse falls back to
``json_repair``.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tallymill.functions.columns import bind
from tallymill.functions.parsing import is_whole_number

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Matches a field value that has an exponent or exceeds the maximum decimal precision.
_INEXACT_NUMBER = r":\s*+-?(?:[0-9.]{38}|[0-9.]++[eE])"


def may_be_rounded(text: Column) -> Column:
    """Check whether a JSON string may contain a number that loses precision when parsed."""
    return text.rlike(_INEXACT_NUMBER)


def to_variant_schema(schema: StructType) -> StructType:
    """Return the schema with every field as a variant, to be cast later by ``json_value``."""
    return StructType([StructField(name, VariantType()) for name in schema.names])


def json_records(text: Column, record: DataType) -> Column:
    """Parse a JSON array of objects and nulls; return null for any other input."""
    return _parse_single_value(text, ArrayType(record))


def json_envelope(
    text: Column, record: DataType, data: str, others: Sequence[str]
) -> Column:
    """Parse a JSON object into a struct with array field ``data`` and string fields ``others``."""
    other_fields = [StructField(name, StringType()) for name in others]
    return _parse_single_value(
        text, StructType([StructField(data, ArrayType(record)), *other_fields])
    )


def json_kind(value: Column) -> Column:
    """Return a variant's type (bigint, double, boolean, string, struct, array), or null if null."""
    type_name = F.lower(F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0))
    normalized = F.when(type_name == "object", "struct").when(
        type_name == "decimal", "double"
    )
    return normalized.when(type_name != "void", type_name)


def json_value(value: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type``, returning null on a type mismatch."""
    variant_type = F.schema_of_variant(value)
    converted = value.try_cast(data_type)
    if isinstance(data_type, (BooleanType, StringType)):
        return F.when(variant_type == data_type.simpleString().upper(), converted)
    is_number = ~variant_type.isin("STRING", "BOOLEAN")
    if isinstance(data_type, IntegralType):
        is_integral = (variant_type == "BIGINT") | bind(
            value.cast("string"), is_whole_number
        )
        return F.when(is_number & is_integral, converted)
    return (
        F.when(is_number, converted)
        if isinstance(data_type, NumericType)
        else converted
    )


def _parse_single_value(text: Column, data_type: DataType) -> Column:
    """Parse exactly one JSON value of ``data_type``; return null for any other input."""
    # The parser only reaches the trailing sentinel if the input is complete. The sentinel is a
    # hash of the input, so the input cannot spoof it.
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit('{"values":['), text, F.lit('],"seal":'), sentinel, F.lit("}")
    )
    wrapper_schema = (
        StructType().add("values", ArrayType(data_type)).add("seal", "long")
    )
    wrapper_schema = wrapper_schema.add("_fault", "string")

    def extract_value(parsed: Column) -> Column:
        is_valid = (parsed["seal"] == sentinel) & parsed["_fault"].isNull()
        return F.when(
            is_valid & (F.array_size(parsed["values"]) == 1), F.get(parsed["values"], 0)
        )

    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_fault"}
    return bind(F.from_json(wrapped, wrapper_schema, options), extract_value)
