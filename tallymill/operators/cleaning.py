"""Data cleaning operators. All except ``deduplicate_rows`` are simple projections."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    NumericType,
    StringType,
    StructField,
)

from tallymill.functions.columns import (
    Names,
    as_names,
    column,
    columns,
    require_columns,
)
from tallymill.functions.missing import missing_as_null

FillValue = int | float | Decimal | str | bool | Mapping[str, object]


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null so that missing values have a single representation."""
    return df.select([missing_as_null(field).alias(field.name) for field in df.schema])


def fill_missing(df: DataFrame, fill_value: FillValue = 0) -> DataFrame:
    """Fill null and NaN values.

    A number fills numeric columns, widening their type if needed, and a boolean fills boolean
    columns. Any scalar also fills string columns with its string representation. Other types, such
    as dates, are filled only by a mapping from column name to value.
    """
    if isinstance(fill_value, Mapping):
        require_columns(df.columns, fill_value)
        fills = fill_value
    else:
        fills = {
            field.name: fill_value
            for field in df.schema
            if _is_fill_compatible(fill_value, field.dataType)
        }
    return df.withColumns(
        {
            name: _fill_column(df.schema[name], fill)
            for name, fill in fills.items()
            if fill is not None
        }
    )


def drop_columns(df: DataFrame, names: Names | None) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, this raises if a column does not exist."""
    cols_to_drop = as_names(names)
    require_columns(df.columns, cols_to_drop)
    return df.select(columns(name for name in df.columns if name not in cols_to_drop))


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, allowing swaps. Raises if a column does not exist."""
    require_columns(df.columns, new_names)
    return df.toDF(*(new_names.get(name, name) for name in df.columns))


def clean_table(
    df: DataFrame, fill_value: FillValue = 0, drop_col: Names | None = None
) -> DataFrame:
    """Fill missing values, then drop the columns in ``drop_col``."""
    return drop_columns(fill_missing(df, fill_value), drop_col)


def set_null_where(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Set each named column to null where its condition, evaluated on the original row, is true."""
    require_columns(df.columns, conditions)
    return df.withColumns(
        {
            name: F.when(cond, None).otherwise(column(name))
            for name, cond in conditions.items()
        }
    )


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Remove duplicate rows, comparing all columns and treating NaN as null."""
    return replace_nan_with_null(df).distinct()


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Apply only after all exact arithmetic is done."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: column(name).cast("double") for name in decimal_cols})


def _is_fill_compatible(value: object, data_type: DataType) -> bool:
    if isinstance(data_type, StringType):
        return True
    if isinstance(value, bool):
        return isinstance(data_type, BooleanType)
    return isinstance(value, (int, float, Decimal)) and isinstance(
        data_type, NumericType
    )


def _fill_column(field: StructField, value: object) -> Column:
    if isinstance(field.dataType, StringType):
        value = str(value)
    elif isinstance(field.dataType, DecimalType):
        value = Decimal(str(value))
    return F.coalesce(missing_as_null(field), F.lit(value))
