"""Daily summary and enrichment jobs.

Each run processes a full snapshot of the orders table. The run date labels the output and never
filters the input. A run overwrites only the directory for its own date.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.analytics.margins import order_margin
from tallymill.analytics.totals import region_totals
from tallymill.errors import NullKeyError, VerificationError
from tallymill.functions.columns import require_columns
from tallymill.operators.quality import (
    count_missing_per_column,
    reconcile,
    require_reconciled,
)
from tallymill.operators.reshape import union_tagged
from tallymill.operators.salting import count_group_rows
from tallymill.session import run_concurrently
from tallymill.sinks.files import write_parquet
from tallymill.sinks.partitioned import (
    dated_folder,
    read_partitioned,
    write_partitioned,
)
from tallymill.sources.tables import Table
from tallymill.staging import collect_or_stage
from tallymill.storage import has_success_marker

log = logging.getLogger(__name__)

DEFAULT_RUN_DATE = "2024-01-01"


def daily_summary(orders: DataFrame) -> DataFrame:
    """Return the order count and total sales per region, with sales rounded to the cent."""
    return region_totals(orders).withColumn("total_sales", F.round("total_sales", 2))


def run_daily_summary(
    orders: DataFrame, base: str, run_date: str = DEFAULT_RUN_DATE
) -> DataFrame:
    """Write the ``daily_summary`` to ``<base>/<run_date>`` and read it back."""
    return write_parquet(daily_summary(orders), dated_folder(base, run_date))


def enrich_orders(orders: DataFrame, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Add ``margin_pct`` and the string column ``run_date`` to every order."""
    margin = order_margin().cast("double")
    return orders.withColumns({"margin_pct": margin, "run_date": F.lit(run_date)})


def run_daily_enrichment(
    orders: DataFrame, target: Table, base: str, run_date: str = DEFAULT_RUN_DATE
) -> int:
    """Write the enriched orders to ``<base>/<run_date>/region=...`` and to the target table.

    Returns the order count. If any order ID is null, ``NullKeyError`` is raised and nothing is
    written. The two outputs are written concurrently; rerun the job if either fails.
    ``orders`` is scanned three times, so it should come from ``Table.extract``.
    """
    output_dir = dated_folder(base, run_date)
    require_columns(orders.columns, ["order_id", "region"])
    null_aggs = count_missing_per_column(orders.select("order_id"))
    counts = collect_or_stage(
        count_group_rows(orders, ["region"], *null_aggs), "region-sizes"
    )
    row_count, null_key_count = counts.agg(
        F.zeroifnull(F.sum("_rows")), F.sum("order_id")
    ).first()
    if null_key_count:
        raise NullKeyError("order_id", null_key_count, row_count)
    log.info("extracted %d rows for %s", row_count, run_date)
    enriched = enrich_orders(orders, run_date)
    write_by_region = partial(
        write_partitioned, enriched, output_dir, "region", sizes=counts.drop("order_id")
    )
    run_concurrently(
        orders.sparkSession, [write_by_region, partial(target.replace, enriched)]
    )
    return row_count


def verify_daily_enrichment(
    orders: DataFrame, target: Table, base: str, run_date: str = DEFAULT_RUN_DATE
) -> None:
    """Reconcile both outputs against ``orders``; raise ``VerificationError`` if either fails."""
    spark = orders.sparkSession
    schema = orders.select("order_id", "region").schema
    output_dir = dated_folder(base, run_date)
    if not has_success_marker(spark, output_dir):
        raise VerificationError(
            f"{output_dir} is missing or was not written to the end"
        )
    outputs = {
        "folder": read_partitioned(spark, output_dir, "region", schema),
        "table": target.read(spark).filter(F.col("run_date") == run_date),
    }
    reports = {
        name: reconcile(orders, df, "region", "order_id")
        for name, df in outputs.items()
    }
    require_reconciled(union_tagged(reports, "output"), f"the load of {run_date}")
