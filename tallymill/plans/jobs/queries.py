"""End-to-end report jobs and daily batch jobs."""

import logging
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.analytics.order_lines import flatten_order_lines
from tallymill.errors import StageError
from tallymill.functions.columns import as_schema
from tallymill.jobs import backfill, daily, sales_report
from tallymill.jobs.ledgered_intake import IncrementalIngestion
from tallymill.jobs.publishing import validate_and_publish
from tallymill.jobs.regional_report import run_regional_report
from tallymill.jobs.sales_report import ReportConfig
from tallymill.jobs.warehouse import run_warehouse
from tallymill.operators import snapshots
from tallymill.operators.cleaning import cast_decimals_to_double
from tallymill.operators.quality import reconcile
from tallymill.plans.tables import (
    LANDED_FILE_OPTIONS,
    ORDER_SCHEMA,
    ORDER_SYSTEM_TABLES,
    SHOP_RECORD_SCHEMA,
    land_sales_files,
    load,
    load_order_files,
    load_orders,
    load_sales_files,
    table,
)
from tallymill.session import run_concurrently
from tallymill.sinks.files import write_parquet
from tallymill.sinks.partitioned import read_partitioned, write_partitioned
from tallymill.sources.csv_files import NUMBER_TYPES
from tallymill.sources.deliveries import FILE_ID
from tallymill.sources.dumps import SNAPSHOT_DATE, split_daily_snapshots
from tallymill.sources.literal import create_literal_table
from tallymill.sources.tables import ParquetTable, Table
from tallymill.storage import join_path, generate_run_path

log = logging.getLogger(__name__)

_INFERRED_REPORT_SCHEMA = (
    "value_col string, region string, value_type string, total double"
)


def config_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales by region from the sales files and save the report as CSV and Parquet."""
    return sales_report.run_sales_report(
        spark, _build_region_sales_config(spark, data_dir)
    )


def inferred_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales and profit by region using schema inference, and report the inferred types."""
    files = load_sales_files(spark, data_dir)
    landing_dir = generate_run_path(spark, "sales-files")
    files.write_bundles(landing_dir, files.column_names())
    read_options = {"line_end": "\n", "inferable": NUMBER_TYPES}

    def run_report(value_col: str) -> DataFrame:
        output_dir = generate_run_path(spark, f"{value_col}-report")
        config = ReportConfig(
            landing_dir,
            "region",
            value_col,
            output_dir=output_dir,
            reading=read_options,
        )
        try:
            report = sales_report.run_sales_report(spark, config)
        except StageError as error:
            # Empty input, a missing column or a string column produces an empty report.
            if error.stage == "save" or not isinstance(error.__cause__, ValueError):
                raise
            log.warning("there is no report on %s: %s", value_col, error)
            return create_literal_table(spark, [], _INFERRED_REPORT_SCHEMA)
        total_col, value_type = report.dtypes[-1]
        output_cols = (
            F.lit(value_col),
            "region",
            F.lit(value_type),
            F.col(total_col).cast("double"),
        )
        return report.select(*output_cols).toDF(
            *as_schema(_INFERRED_REPORT_SCHEMA).names
        )

    sales, profit = run_concurrently(
        spark, [partial(run_report, name) for name in ("sales", "profit")]
    )
    return sales.union(profit)


def csv_clean_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean profit by region from the sales files, treating missing profit as 0."""
    return sales_report.aggregate_csv(
        spark,
        land_sales_files(spark, data_dir),
        group_col="region",
        value_col="profit",
        agg_func="mean",
        drop_col="discount",
        schema=SHOP_RECORD_SCHEMA,
        **LANDED_FILE_OPTIONS,
    )


def report_stage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sales report and count rows, columns and missing values after each stage."""
    config = replace(_build_region_sales_config(spark, data_dir), drop_col="discount")
    return sales_report.run_with_metrics(spark, config)


def report_batch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one valid and four invalid report configs, and return the stage where each stops."""
    base_config = _build_region_sales_config(spark, data_dir)
    configs = {
        "base": base_config,
        "missing_file": replace(
            base_config, filepath=join_path(base_config.filepath, "nonexistent.csv")
        ),
        "unknown_drop_col": replace(base_config, drop_col="nonexistent"),
        "unknown_value_col": replace(base_config, value_col="nonexistent"),
        "unknown_agg_func": replace(base_config, agg_func="nonexistent"),
    }
    return sales_report.run_report_batch(spark, configs)


def incremental_order_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest depot order files in two incremental runs and return each file's ledger status."""
    files = load_order_files(spark, data_dir)
    ingestion = IncrementalIngestion(
        generate_run_path(spark, "order-intake"), ORDER_SCHEMA
    )
    (median_file_id,) = files.agg(F.percentile_approx(FILE_ID, 0.5)).first()
    ingestion.run(files.filter(F.col(FILE_ID) <= median_file_id))
    ingestion.run(files)
    loaded_sales = F.sum("sales").cast("double").alias("loaded_sales")
    return ingestion.statement(spark, loaded_sales)


def flat_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write order lines denormalized with their order, customer, region and product."""
    denormalized_df = flatten_order_lines(
        *(load(spark, data_dir, name) for name in ORDER_SYSTEM_TABLES)
    )
    return write_parquet(denormalized_df, generate_run_path(spark, "flat-order-lines"))


def regional_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate orders, publish each region's summary and top orders, and return the summary."""
    output_dir = generate_run_path(spark, "regional-report")
    summary_table = ParquetTable(join_path(output_dir, "tables", "region_summary"))
    report = run_regional_report(
        spark, table(data_dir, "sales_orders"), summary_table, output_dir
    )
    return cast_decimals_to_double(report.summary)


def daily_region_summary(
    spark: SparkSession, data_dir: str, run_date: str = daily.DEFAULT_RUN_DATE
) -> DataFrame:
    """Write each region's order count and sales to the run date's output directory."""
    base_dir = generate_run_path(spark, "daily-summary")
    return cast_decimals_to_double(
        daily.run_daily_summary(load_orders(spark, data_dir), base_dir, run_date)
    )


def daily_order_enrichment(
    spark: SparkSession, data_dir: str, run_date: str = daily.DEFAULT_RUN_DATE
) -> DataFrame:
    """Validate orders, add margin and run date, and publish them as files and as a table."""
    return cast_decimals_to_double(_run_order_enrichment(spark, data_dir, run_date))


def downstream_models_and_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the enriched orders, build the warehouse models on them and run the data tests."""
    enriched_df = _run_order_enrichment(spark, data_dir, daily.DEFAULT_RUN_DATE)
    return run_warehouse(enriched_df, generate_run_path(spark, "warehouse"))


def scheduled_summary_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a summary per daily snapshot, rerun the earliest date, and read all dates back."""
    orders = _load_snapshots(spark, data_dir)
    base_dir = generate_run_path(spark, "daily-summaries")
    snapshots_by_date = split_daily_snapshots(orders)
    schema = daily.daily_summary(orders).schema
    run_dates = backfill.backfill_summaries(spark, snapshots_by_date, base_dir)
    backfill.backfill_summaries(
        spark, dict(islice(snapshots_by_date.items(), 1)), base_dir
    )
    return cast_decimals_to_double(
        backfill.read_summaries(spark, base_dir, run_dates, schema)
    )


def scheduled_enrichment_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich and verify each daily snapshot, recovering from a simulated failure between writes."""
    base_dir = generate_run_path(spark, "daily-enrichments")
    target = _FailOnceTable(ParquetTable(join_path(base_dir, "orders_enriched")))
    return backfill.backfill_enrichment(
        _load_snapshots(spark, data_dir), target, base_dir, retries=1
    )


def verify_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the earliest snapshot partitioned by region and reconcile it against every snapshot."""
    snapshots_df = _load_snapshots(spark, data_dir)
    output_dir = generate_run_path(spark, "first-load")
    earliest_date = min(
        snapshots.list_snapshot_dates(snapshots_df, SNAPSHOT_DATE), default=None
    )
    first_snapshot = snapshots.get_snapshot(snapshots_df, SNAPSHOT_DATE, earliest_date)
    write_partitioned(first_snapshot, output_dir, "region")
    loaded_df = read_partitioned(spark, output_dir, "region", first_snapshot.schema)
    return reconcile(
        snapshots_df, loaded_df, "region", "order_id", versions=SNAPSHOT_DATE
    )


def not_null_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each order table only if it passes a not-null check on ``order_id``."""
    names = ("sales_orders", "order_snapshots", "city_orders")
    tables = {name: load(spark, data_dir, name) for name in names}
    return validate_and_publish(
        spark, tables, "order_id", generate_run_path(spark, "gated-tables")
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders added, removed or changed in each daily snapshot."""
    return snapshots.diff_snapshots(
        _load_snapshots(spark, data_dir), SNAPSHOT_DATE, "order_id"
    )


def snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily snapshots into a table holding the latest version of each order."""
    output_dir = generate_run_path(spark, "latest-orders")
    return cast_decimals_to_double(
        backfill.upsert_snapshots(_load_snapshots(spark, data_dir), output_dir)
    )


@dataclass
class _FailOnceTable(Table):
    """Table wrapper that injects a failure on the first write to test the daily job's recovery."""

    table: Table
    interrupted: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark)

    def replace(self, df: DataFrame) -> None:
        if not self.interrupted:
            self.interrupted = True
            raise InterruptedError(
                "recovery drill: stopped before the table was replaced"
            )
        self.table.replace(df)


def _build_region_sales_config(spark: SparkSession, data_dir: str) -> ReportConfig:
    # The report does no date operations, so dates stay strings and are null-filled as strings.
    schema = SHOP_RECORD_SCHEMA.replace("order_date date", "order_date string")
    return ReportConfig(
        filepath=land_sales_files(spark, data_dir),
        group_col="region",
        value_col="sales",
        output_dir=generate_run_path(spark, "sales-report"),
        reading={"schema": schema, **LANDED_FILE_OPTIONS},
    )


def _run_order_enrichment(
    spark: SparkSession, data_dir: str, run_date: str
) -> DataFrame:
    base_dir = generate_run_path(spark, "daily-enrichment")
    orders = table(data_dir, "sales_orders").extract(spark)
    target = ParquetTable(join_path(base_dir, "orders_enriched"))
    daily.run_daily_enrichment(orders, target, base_dir, run_date)
    return target.read(spark)


def _load_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "order_snapshots")
