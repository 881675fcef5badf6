"""Schemas and loaders for the wholesaler's tables and source files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import as_schema
from tallymill.sources.csv_deliveries import CsvDeliveries
from tallymill.sources.deliveries import CONTENT, FILE_ID
from tallymill.sources.tables import ParquetTable
from tallymill.storage import join_path, generate_run_path

ORDER_SCHEMA = (
    "order_id bigint, customer string, region string, category string, "
    "sales decimal(18,2), profit decimal(18,2), order_date date"
)
SHOP_RECORD_SCHEMA = (
    "order_id string, city string, region string, category string, "
    "sales bigint, units bigint, discount double, profit double, order_date date"
)
OUTLET_RECORD_SCHEMA = "city string, sales bigint, region string, active boolean"
CITY_SALES_SCHEMA = "city string, sales bigint"

SCHEMAS = {
    "sales_orders": ORDER_SCHEMA,
    "order_snapshots": f"snapshot_date date, {ORDER_SCHEMA}",
    "region_targets": "region string, target double",
    "city_orders": SHOP_RECORD_SCHEMA,
    "city_crosstab": (
        "city string, q1 struct<jan: bigint, feb: bigint, mar: bigint>, "
        "q2 struct<apr: bigint, may: bigint, jun: bigint>"
    ),
    "order_feed": "line_id bigint, file_id bigint, written_at timestamp_ntz, raw_line string",
    "sales_csv_files": "file_id bigint, file_text string",
    "legacy_csv_files": (
        "file_id bigint, declared_encoding string, skip_rows int, file_bytes binary"
    ),
    "order_csv_files": "file_id bigint, file_text string",
    "city_json_files": "file_id bigint, file_text string",
    "api_responses": "response_id bigint, body string",
    "sales_workbooks": "file_id bigint, file_bytes binary",
    "quarterly_workbooks": "file_id bigint, file_bytes binary",
}

# Order system tables, whose schemas are read from their Parquet files.
ORDER_SYSTEM_TABLES = ("lineitem", "orders", "customer", "nation", "region", "part")

# Landed files are already decoded and share a header and line ending, so they need no validation.
LANDED_FILE_OPTIONS = {"in_schema_order": True, "line_end": "\n"}


def table(data_dir: str, name: str) -> ParquetTable:
    """Return the table at ``<data_dir>/<name>.parquet``."""
    return ParquetTable(join_path(data_dir, f"{name}.parquet"), SCHEMAS.get(name))


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the named table as a DataFrame."""
    return table(data_dir, name).read(spark)


def load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales database's orders."""
    return load(spark, data_dir, "sales_orders")


def load_shop_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the shop sales records."""
    return load(spark, data_dir, "city_orders")


def load_deliveries(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table of raw files, renaming its first and last columns to ``FILE_ID`` and ``CONTENT``."""
    files = load(spark, data_dir, name)
    return files.toDF(FILE_ID, *files.columns[1:-1], CONTENT)


def load_branch_exports(spark: SparkSession, data_dir: str) -> CsvDeliveries:
    """Load the legacy branch CSV files with their declared encodings and preamble lengths."""
    files = load_deliveries(spark, data_dir, "legacy_csv_files")
    return CsvDeliveries(files, F.col("declared_encoding"), F.col("skip_rows"))


def load_sales_files(spark: SparkSession, data_dir: str) -> CsvDeliveries:
    """Load the archived shop CSV files."""
    return CsvDeliveries(load_deliveries(spark, data_dir, "sales_csv_files"))


def load_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the depot order exports, which may contain multiline records."""
    return load_deliveries(spark, data_dir, "order_csv_files")


def land_sales_files(
    spark: SparkSession, data_dir: str, *, tagged: bool = False
) -> str:
    """Write the archived shop files to a new landing directory for jobs that read CSV from a path.

    Returns the directory path, which should be read with ``LANDED_FILE_OPTIONS``.
    """
    landing_dir = generate_run_path(spark, "sales-files")
    header = as_schema(SHOP_RECORD_SCHEMA).names
    load_sales_files(spark, data_dir).write_bundles(landing_dir, header, tagged=tagged)
    return landing_dir
