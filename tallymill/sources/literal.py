"""Create small DataFrames from in-memory data, such as lookup tables and run logs."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallymill.functions.columns import Schema, as_schema


def create_literal_table(
    spark: SparkSession,
    data: Sequence[Sequence] | Mapping[str, Sequence],
    schema: Schema,
) -> DataFrame:
    """Create a DataFrame from rows or from a mapping of column names to values.

    Converting via Arrow embeds the rows in the query plan, so Spark has size statistics for join
    planning and does not need Python workers to read them.
    """
    schema = as_schema(schema)
    if not isinstance(data, Mapping):
        data = {name: [row[i] for row in data] for i, name in enumerate(schema.names)}
    return spark.createDataFrame(pa.table(dict(data), to_arrow_schema(schema)), schema)
