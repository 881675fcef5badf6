"""Aggregation and reconciliation of records delivered by branches and partners."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import Schema, as_schema, columns
from tallymill.operators.reshape import union_tagged
from tallymill.sources.deliveries import FILE_ID
from tallymill.sources.workbooks import Workbooks


def city_sales_by_source(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count records and sum sales by source and city, excluding null or empty cities."""
    records = {name: df.select("city", "sales") for name, df in sources.items()}
    return (
        union_tagged(records, "source_table")
        .filter(F.col("city") != "")
        .groupBy("source_table", "city")
        .agg(
            F.count("*").alias("record_count"),
            F.zeroifnull(F.sum("sales")).alias("sum_sales"),
        )
    )


def reconcile_sheets(
    workbooks: Workbooks, schema: Schema, sheets: Sequence[str]
) -> DataFrame:
    """Compare two sheets in each workbook that contains both, ignoring row order.

    For each sheet, returns the row count ``<sheet>_rows`` and the unmatched row count
    ``only_in_<sheet>``. Rows match one-to-one, so extra duplicates count as differences.
    """
    first, second = sheets
    data_columns = as_schema(schema).names
    has_both = F.array_contains("tabs", first) & F.array_contains("tabs", second)
    # One marker row per workbook retains workbooks with empty sheets without requiring a join.
    markers = workbooks.tabs().filter(has_both).select(FILE_ID)
    row_counts = (
        workbooks.ingest(schema)
        .records.filter(F.col("sheet").isin(first, second))
        .unionByName(markers, allowMissingColumns=True)
        .groupBy(FILE_ID, *columns(data_columns))
        .agg(
            F.count_if(F.col("sheet") == first).alias("_first"),
            F.count_if(F.col("sheet") == second).alias("_second"),
            F.bool_or(F.col("sheet").isNull()).alias("_marked"),
        )
    )
    count_diff = F.col("_first") - F.col("_second")
    return (
        row_counts.groupBy(FILE_ID)
        .agg(
            F.sum("_first").alias(f"{first.lower()}_rows"),
            F.sum("_second").alias(f"{second.lower()}_rows"),
            F.sum(F.greatest(count_diff, F.lit(0))).alias(f"only_in_{first.lower()}"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias(f"only_in_{second.lower()}"),
            F.bool_or("_marked").alias("_marked"),
        )
        .filter("_marked")
        .drop("_marked")
    )
