"""Missing value handling. Null counts as missing in any column, as does NaN in float columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StructField

from tallymill.functions.columns import column


def is_floating(data_type: DataType) -> bool:
    """Check whether the type is floating-point and can therefore hold NaN and infinities."""
    return isinstance(data_type, (DoubleType, FloatType))


def missing_as_null(field: StructField) -> Column:
    """Return the field's column with missing values normalized to null."""
    value = column(field.name)
    return F.when(~F.isnan(value), value) if is_floating(field.dataType) else value


def finite(value: Column) -> Column:
    """Replace NaN and infinities in a floating-point column with null."""
    # Spark orders NaN above infinity.
    return F.when(F.abs(value) < float("inf"), value)


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))
