"""Streaming jobs that append order lines to file sinks."""

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallymill.functions.csv_lines import CSV_DIALECT
from tallymill.storage import join_path
from tallymill.streaming.order_lines import (
    POS_HEADER,
    filter_valid_orders,
    get_valid_log_records,
    get_rejected_log_records,
    read_feed_log_stream,
    read_order_stream,
    with_doubled_sales,
)
from tallymill.streaming.running import StreamRun, use_rocksdb_state_store

ACCEPTED_FOLDER = "accepted"
QUARANTINE_FOLDER = "quarantine"

# Number of Arrow batches a task buffers at a time for deduplication.
_DEDUP_BUFFER_BATCHES = 32


def run_order_stream(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Append valid lines from new CSV files to the CSV output, adding ``sales_doubled``.

    Returns the full contents of the output directory.
    """
    orders = with_doubled_sales(filter_valid_orders(read_order_stream(spark, run)))
    run.execute(_build_csv_writer(orders, run.output_dir))
    return spark.read.options(**CSV_DIALECT).csv(
        str(run.output_dir), orders.schema, lineSep="\n"
    )


def run_quarantine_stream(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Split a feed log into ``accepted`` CSV output and a ``quarantine`` of rejected lines.

    Returns all quarantined records.
    """
    feed_log = read_feed_log_stream(spark, run)
    orders = with_doubled_sales(get_valid_log_records(feed_log))
    rejects = get_rejected_log_records(feed_log)
    quarantine_dir = join_path(run.output_dir, QUARANTINE_FOLDER)
    run.execute_together(
        {
            ACCEPTED_FOLDER: _build_csv_writer(
                orders, join_path(run.output_dir, ACCEPTED_FOLDER)
            ),
            QUARANTINE_FOLDER: rejects.writeStream.format("parquet").option(
                "path", quarantine_dir
            ),
        }
    )
    return spark.read.schema(rejects.schema).parquet(quarantine_dir)


def run_distinct_stream(
    spark: SparkSession, run: StreamRun, state_partitions: int | None = None
) -> DataFrame:
    """Deduplicate valid lines from new CSV files and append them to the Parquet output.

    POS terminals resend files days later, so the state never expires. Returns the full output.
    """
    lines = filter_valid_orders(read_order_stream(spark, run))
    orders = lines.mapInArrow(_deduplicate_batches, lines.schema).dropDuplicates()
    with use_rocksdb_state_store(spark, state_partitions):
        run.execute(
            orders.writeStream.format("parquet").option("path", str(run.output_dir))
        )
    return spark.read.schema(orders.schema).parquet(str(run.output_dir))


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate map-side, since a streaming shuffle would send every copy to the same task."""
    while buffer := list(islice(batches, _DEDUP_BUFFER_BATCHES)):
        table = pa.Table.from_batches(buffer)
        yield from table.group_by(table.column_names, use_threads=False).aggregate(
            []
        ).to_batches()


def _build_csv_writer(orders: DataFrame, folder: str) -> DataStreamWriter:
    writer = orders.toDF(*POS_HEADER, "sales_doubled").writeStream
    return writer.format("csv").options(path=str(folder), **CSV_DIALECT)
