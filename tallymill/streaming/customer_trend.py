"""Streaming job that compares each order with the same customer's previous order.

Per-key stateful operators would send all of a high-volume customer's lines to one task. To avoid
that skew, each micro-batch is sequenced as a DataFrame, and each customer's latest sale is
persisted in a state table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.money import trend
from tallymill.operators.matching import join_on
from tallymill.operators.sequences import with_sequence_columns
from tallymill.sinks.merged_table import MergedTable
from tallymill.storage import join_path, make_dirs
from tallymill.streaming.order_lines import get_valid_log_records, read_feed_log_stream
from tallymill.streaming.running import StreamRun

TRENDS_FOLDER = "trends"
LAST_SALES_FOLDER = "last_sales"

_TREND_SCHEMA = (
    "line_id bigint, customer string, sales double, prev_sales double, trend string"
)


def run_customer_trend(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Append UP, DOWN or FLAT for each valid line after a customer's first; return all trends.

    Feed log files must arrive in ``line_id`` order.
    """
    lines = get_valid_log_records(read_feed_log_stream(spark, run)).select(
        "line_id", "customer", "sales"
    )
    last_sales_dir = join_path(run.output_dir, LAST_SALES_FOLDER)
    state_table = MergedTable(
        last_sales_dir, lines.schema, _get_latest_sales, keys=["customer"]
    )
    trends_dir = join_path(run.output_dir, TRENDS_FOLDER)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Idempotent: a retried batch reads the same prior state and overwrites both its outputs.
        batch_df.persist()
        try:
            state_df = state_table.read(
                batch_df.sparkSession, before=batch_id, keys_of=batch_df
            )
            batch_dir = join_path(trends_dir, f"batch={batch_id}")
            _compute_trends(batch_df, state_df).write.parquet(
                batch_dir, mode="overwrite"
            )
            state_table.merge(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    make_dirs(spark, trends_dir)
    run.execute(lines.writeStream.foreachBatch(process_batch))
    return spark.read.schema(_TREND_SCHEMA).parquet(trends_dir).drop("batch")


def _compute_trends(batch_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Compare each sale with the previous one, using state for a customer's first in the batch."""
    first_lines = batch_df.groupBy("customer").agg(
        F.min("line_id").alias("line_id"), F.min_by("sales", "line_id").alias("sales")
    )
    previous_sales = state_df.select("customer", F.col("sales").alias("prev_sales"))
    return (
        with_sequence_columns(
            batch_df, "customer", "line_id", previous={"prev_sales": "sales"}
        )
        .filter(F.col("prev_sales").isNotNull())
        .unionByName(join_on(first_lines, previous_sales, ["customer"]))
        .withColumn("trend", trend(F.col("sales"), F.col("prev_sales")))
    )


def _get_latest_sales(lines: DataFrame) -> DataFrame:
    return lines.groupBy("customer").agg(
        F.max("line_id").alias("line_id"), F.max_by("sales", "line_id").alias("sales")
    )
