"""Shuffle-free reshaping operators: flatten, unpivot, split and union."""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from tallymill.functions.columns import (
    Names,
    as_names,
    column,
    columns,
    require_columns,
)
from tallymill.functions.text import split_literal


def flatten_headers(df: DataFrame, separator: str = "_") -> DataFrame:
    """Recursively flatten struct columns, so that ``q1.jan`` becomes ``q1_jan``."""

    def flatten(
        value: Column, name: str, data_type: DataType
    ) -> Iterator[tuple[str, Column]]:
        if not isinstance(data_type, StructType):
            yield name, value
            return
        for field in data_type:
            yield from flatten(
                value[field.name], name + separator + field.name, field.dataType
            )

    flat_cols = [
        leaf
        for root in df.schema
        for leaf in flatten(column(root.name), root.name, root.dataType)
    ]
    if len(dict(flat_cols)) < len(flat_cols):
        raise ValueError(
            f"the flattened names are not unique: {[name for name, _ in flat_cols]}"
        )
    return df.select([value.alias(name) for name, value in flat_cols])


def unpivot(
    df: DataFrame,
    id_vars: Names,
    value_vars: Names | None = None,
    var_name: str = "variable",
    value_name: str = "value",
) -> DataFrame:
    """Unpivot columns into rows, keeping nulls. Defaults to all columns except ``id_vars``."""
    id_cols = as_names(id_vars)
    value_cols = as_names(value_vars) or [
        name for name in df.columns if name not in id_cols
    ]
    require_columns(df.columns, [*id_cols, *value_cols])
    return df.unpivot(columns(id_cols), columns(value_cols), var_name, value_name)


def split_to_columns(
    df: DataFrame,
    source_col: str,
    output_cols: Sequence[str],
    separator: str = "_",
    *,
    count: str | None = None,
) -> DataFrame:
    """Split a string column into ``output_cols`` and drop it. Missing parts are null.

    Extra parts are discarded. ``count`` names a column for the number of parts, to detect this.
    """
    require_columns(df.columns, [source_col])
    parts = split_literal(column(source_col), separator)
    new_cols = [
        F.get(parts, index).alias(name) for index, name in enumerate(output_cols)
    ]
    if count:
        new_cols.append(F.array_size(parts).alias(count))
    return df.select(
        *columns(name for name in df.columns if name != source_col), *new_cols
    )


def crosstab_to_long(
    df: DataFrame, id_vars: Names, levels: Sequence[str], value_name: str
) -> DataFrame:
    """Unpivot a table with nested headers to one row per cell, with a column per header level."""
    # Headers never contain this control character, so those with underscores split correctly.
    separator = "\x1f"
    long_df = unpivot(
        flatten_headers(df, separator), id_vars, None, "_header", value_name
    )
    return split_to_columns(long_df, "_header", levels, separator)


def union_tagged(tables: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union tables, with each row's source table name in the first column, ``tag_col``.

    Columns are matched by name, and missing columns are filled with null. A column that is a
    string in any table is cast to string in all of them.
    """
    fields = [field for table in tables.values() for field in table.schema]
    string_cols = {
        field.name for field in fields if isinstance(field.dataType, StringType)
    }

    def align_type(name: str) -> Column:
        return column(name).cast("string") if name in string_cols else column(name)

    tagged_dfs = [
        table.select(F.lit(label).alias(tag_col), *map(align_type, table.columns))
        for label, table in tables.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )
