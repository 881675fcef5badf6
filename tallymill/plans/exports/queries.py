"""Export queries for files, workbooks and databases. Each reads back and returns its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tallymill.analytics.cities import (
    city_month_crosstab,
    city_totals,
    daily_city_totals,
)
from tallymill.functions.calendar import QUARTERS
from tallymill.functions.columns import ascending, descending
from tallymill.functions.missing import empty_as_null
from tallymill.jobs.publishing import convert_formats
from tallymill.operators.cleaning import cast_decimals_to_double
from tallymill.operators.reshape import crosstab_to_long, union_tagged
from tallymill.plans.tables import (
    CITY_SALES_SCHEMA,
    OUTLET_RECORD_SCHEMA,
    load,
    load_deliveries,
    load_orders,
    load_shop_records,
)
from tallymill.sinks import layout
from tallymill.sinks.files import (
    write_csv,
    write_json,
    write_json_arrays,
    write_json_envelopes,
)
from tallymill.sinks.partitioned import read_partitioned, write_partitioned
from tallymill.sinks.workbooks import write_workbooks
from tallymill.sources.databases import Database
from tallymill.sources.json_files import ingest_json_arrays
from tallymill.storage import generate_run_path


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export orders as CSV with a header, preserving quotes, line breaks and whitespace."""
    orders = load_orders(spark, data_dir)
    return cast_decimals_to_double(
        write_csv(orders, generate_run_path(spark, "orders-csv"))
    )


def json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export shop records as strictly valid JSON Lines."""
    return write_json(
        load_shop_records(spark, data_dir), generate_run_path(spark, "records-json")
    )


def json_array_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export shop records as one JSON array per file, for readers without JSON Lines support."""
    records = load_shop_records(spark, data_dir)
    return write_json_arrays(records, generate_run_path(spark, "record-arrays"))


def json_envelope_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export city totals as one ``{status, data}`` JSON document per region and day."""
    keys = ["region", "order_date"]
    totals = daily_city_totals(load_shop_records(spark, data_dir))
    return (
        write_json_envelopes(totals, generate_run_path(spark, "envelopes"), keys)
        .select(*keys, "status", F.posexplode("data").alias("place", "record"))
        .select(
            *keys,
            "status",
            (F.col("place") + 1).cast("bigint").alias("record_no"),
            "record.*"
        )
    )


def city_sales_format_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert outlet records to CSV, JSON, workbooks and Parquet."""
    files = load_deliveries(spark, data_dir, "city_json_files")
    records = ingest_json_arrays(files, OUTLET_RECORD_SCHEMA).records.withColumns(
        {name: empty_as_null(F.col(name)) for name in ("city", "region")}
    )
    return union_tagged(
        convert_formats(records, generate_run_path(spark, "formats")), "file_format"
    )


def workbook_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one workbook per region, with city totals on the Sales and Backup sheets."""
    totals = city_totals(load_shop_records(spark, data_dir))
    output_dir = generate_run_path(spark, "region-workbooks")
    workbooks = write_workbooks(
        {"Sales": totals, "Backup": totals}, output_dir, "region", order="city"
    )
    records = workbooks.with_keys(workbooks.open().ingest(CITY_SALES_SCHEMA).records)
    return records.select("region", "sheet", "row_no", "city", "sales")


def crosstab_workbook_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one workbook per region and year, with city sales pivoted by quarter and month."""
    keys = ["region", "sales_year"]
    crosstab = city_month_crosstab(load_shop_records(spark, data_dir))
    output_dir = generate_run_path(spark, "crosstab-workbooks")
    workbooks = write_workbooks({"Quarterly": crosstab}, output_dir, keys, order="city")
    # Read all sheets, since cities beyond the row limit overflow into additional sheets.
    wide_df = (
        workbooks.open().ingest_crosstab(None, "city", QUARTERS, LongType()).records
    )
    long_df = crosstab_to_long(
        wide_df, ["file_id", "city"], ["quarter", "month"], "sales"
    )
    non_null_df = workbooks.with_keys(long_df.filter(F.col("sales").isNotNull()))
    return non_null_df.select(*keys, "city", "quarter", "month", "sales")


def database_table_copy(
    spark: SparkSession, data_dir: str, name: str = "orders_copy"
) -> DataFrame:
    """Write orders to a database table and read them back over parallel connections.

    Uses the database configured on the session, falling back to an embedded database.
    """
    database = Database.configured(spark) or Database.embedded(spark)
    target = database.table(name, split_column="order_id")
    target.replace(load_orders(spark, data_dir))
    return cast_decimals_to_double(target.read(spark))


def region_partitioned_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export orders as Parquet partitioned by region."""
    orders = load_orders(spark, data_dir)
    output_dir = generate_run_path(spark, "orders-by-region")
    write_partitioned(orders, output_dir, "region")
    return cast_decimals_to_double(
        read_partitioned(spark, output_dir, "region", orders.schema)
    )


def large_orders_in_region(
    spark: SparkSession, data_dir: str, region: str = "Brelvale", threshold: int = 1000
) -> DataFrame:
    """Return a region's orders with sales above ``threshold``, reading only its partition."""
    orders = load_orders(spark, data_dir)
    output_dir = generate_run_path(spark, "orders-by-region")
    write_partitioned(orders, output_dir, "region")
    value = F.col("sales")
    cost = F.col("sales") - F.col("profit")
    return cast_decimals_to_double(
        read_partitioned(spark, output_dir, "region", orders.schema, only=region)
        .filter(value > threshold)
        .select("order_id", "customer", value.alias("order_value"), cost.alias("cost"))
    )


def sorted_order_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export orders globally sorted by region, then by sales descending."""
    sort_keys = [ascending("region"), descending("sales"), ascending("order_id")]
    output_dir = generate_run_path(spark, "sorted-orders")
    output_df = layout.write_sorted_files(
        load_orders(spark, data_dir), output_dir, sort_keys
    )
    return cast_decimals_to_double(
        output_df.select("order_id", "region", "sales", "place")
    )


def even_file_export(
    spark: SparkSession, data_dir: str, num_files: int = 4
) -> DataFrame:
    """Export orders to files of roughly equal size."""
    output_dir = generate_run_path(spark, "even-orders")
    output_df = layout.write_even_files(
        load_orders(spark, data_dir), output_dir, num_files
    )
    numbered_df = layout.with_file_number(output_df)
    return cast_decimals_to_double(
        numbered_df.select("order_id", "customer", "sales", "file_no")
    )


def region_clustered_export(
    spark: SparkSession, data_dir: str, num_files: int = 4
) -> DataFrame:
    """Export orders clustered so that no region spans files, and return a summary by region."""
    output_dir = generate_run_path(spark, "clustered-orders")
    output_df = layout.write_clustered_files(
        load_orders(spark, data_dir), output_dir, num_files, "region"
    )
    return cast_decimals_to_double(
        layout.with_file_number(output_df)
        .groupBy("region")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("sales").alias("total_sales"),
            F.count_distinct("file_no").alias("file_count"),
            F.min("file_no").alias("file_no"),
        )
    )


def compact_small_files(
    spark: SparkSession, data_dir: str, num_files: int = 2
) -> DataFrame:
    """Compact the order feed into a few large files."""
    output_dir = generate_run_path(spark, "compacted-feed")
    output_df = layout.write_compacted_files(
        load(spark, data_dir, "order_feed"), output_dir, num_files
    )
    return layout.with_file_number(output_df).select(
        "line_id", "file_id", "raw_line", "file_no"
    )
