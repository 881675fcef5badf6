"""Order line schemas, parsing and validation for both streaming and batch DataFrames.

A line is headerless CSV with an order ID, customer, region and amount. Lines arrive either as raw
POS files or as a feed log: Parquet files that record each line's arrival.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.functions.columns import with_optimizer_barrier
from tallymill.functions.csv_lines import split_csv_line
from tallymill.functions.missing import empty_as_null
from tallymill.functions.parsing import parse_as
from tallymill.streaming.running import StreamRun

LINE_SCHEMA = (
    StructType()
    .add("order_id", "integer")
    .add("customer", "string")
    .add("region", "string")
    .add("sales", "double")
)
# The same field names as they appear in a POS file header.
POS_HEADER = ("Order_Id", "Customer", "region", "sales")

FEED_LOG_SCHEMA = (
    "line_id bigint, file_id bigint, written_at timestamp_ntz, raw_line string"
)


def read_order_stream(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Stream parsed order lines from the CSV files in the input directory.

    Empty, missing and unparsable fields become null; extra fields are ignored. Spark's CSV reader
    is avoided because a line with too many fields would fail the query on every restart.
    """
    lines = run.reader(spark).text(str(run.input_dir), lineSep="\n").toDF("raw_line")
    return _parse_fields(_with_text_fields(lines)).select(LINE_SCHEMA.names)


def read_feed_log_stream(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Stream records from the feed log files in the input directory."""
    return run.reader(spark).schema(FEED_LOG_SCHEMA).parquet(str(run.input_dir))


def filter_valid_orders(orders: DataFrame) -> DataFrame:
    """Keep lines with a positive amount, which also drops header rows and malformed lines."""
    return orders.filter(F.col("sales") > 0)


def get_valid_log_records(feed_log: DataFrame) -> DataFrame:
    """Return the valid feed log records with their parsed fields added."""
    return filter_valid_orders(_parse_fields(_with_text_fields(feed_log)))


def get_rejected_log_records(feed_log: DataFrame) -> DataFrame:
    """Return exactly the feed log records that fail validation, each with its ``reason``."""
    line = _strip_carriage_return()
    amount = _parse_field("sales")
    reason = (
        F.when(line == "", "empty")
        .when(line == ",".join(POS_HEADER), "header")
        .when(F.col("sales").isNull(), "no_amount")
        .when(amount.isNull(), "bad_amount")
        .when(amount <= 0, "not_positive")
    )
    flagged_df = _with_text_fields(feed_log).withColumn("reason", reason)
    return flagged_df.select("line_id", "file_id", "raw_line", "reason").dropna(
        subset="reason"
    )


def with_doubled_sales(orders: DataFrame) -> DataFrame:
    """Select the four order line fields and add ``sales_doubled``."""
    return orders.select(
        *LINE_SCHEMA.names, (2 * F.col("sales")).alias("sales_doubled")
    )


def _strip_carriage_return() -> Column:
    """Return ``raw_line`` without trailing carriage returns from CRLF line endings."""
    return F.rtrim("raw_line", F.lit("\r"))


def _with_text_fields(lines: DataFrame) -> DataFrame:
    fields = with_optimizer_barrier(split_csv_line(_strip_carriage_return()))
    columns = {
        name: empty_as_null(F.get("_fields", i))
        for i, name in enumerate(LINE_SCHEMA.names)
    }
    return lines.withColumn("_fields", fields).withColumns(columns).drop("_fields")


def _parse_field(name: str) -> Column:
    return parse_as(F.col(name), LINE_SCHEMA[name].dataType)


def _parse_fields(df: DataFrame) -> DataFrame:
    return df.withColumns({name: _parse_field(name) for name in LINE_SCHEMA.names})
