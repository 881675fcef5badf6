"""Command-line interface for running jobs from a shell or scheduler.

A command exits with status 1 if input validation or output verification fails.
"""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tallymill.errors import StageError, VerificationError
from tallymill.jobs import backfill, daily, intake, sales_report, warehouse
from tallymill.jobs.ledgered_intake import IncrementalIngestion
from tallymill.jobs.regional_report import run_regional_report
from tallymill.plans.catalog import QUERIES
from tallymill.session import build_session
from tallymill.sinks.files import write_parquet
from tallymill.sources.databases import URL_SETTING, Database
from tallymill.sources.tables import CatalogTable, ParquetTable, Table
from tallymill.streaming import appending, updating
from tallymill.streaming.customer_trend import run_customer_trend
from tallymill.streaming.running import StreamRun

log = logging.getLogger("tallymill")

_TABLE_HELP = (
    "a Parquet path, catalog:NAME, or db:NAME[:SPLIT_COLUMN] in the --jdbc-url database"
)
_STREAMS = {
    "orders": appending.run_order_stream,
    "distinct": appending.run_distinct_stream,
    "quarantine": appending.run_quarantine_stream,
    "region-progress": updating.run_region_progress,
    "hourly": updating.run_hourly_sales,
    "upsert": updating.run_order_upsert,
    "customer-trend": run_customer_trend,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        print(
            "\n".join(
                f"{name}: {query.__doc__}" for name, query in sorted(QUERIES.items())
            )
        )
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark_conf = {URL_SETTING: args.jdbc_url} if args.jdbc_url else {}
    spark = build_session(f"tallymill {args.command}", args.master, spark_conf)
    try:
        args.run(spark, args)
    except (ValueError, AnalysisException, StageError, VerificationError) as error:
        log.error("%s", error)
        return 1
    return 0


def _run_ingestion(spark: SparkSession, args: Namespace) -> None:
    """Ingest a directory of files into a table and list unreadable files as rejects."""
    target = _resolve_table(spark, args.target)
    intake.run_ingestion(
        spark, args.form, args.input, args.schema, target, args.rejects, **args.options
    ).show()


def _load_exports(spark: SparkSession, args: Namespace) -> None:
    """Ingest new CSV files from an archive (file_id, content) into OUTPUT's table and ledger."""
    ingestion = IncrementalIngestion(args.output, args.schema)
    ingestion.run(_resolve_table(spark, args.source).extract(spark))
    ingestion.ledger(spark).groupBy("status").count().show()


def _run_sales_report(spark: SparkSession, args: Namespace) -> None:
    """Read, clean and aggregate CSV files, and save the report as CSV and Parquet."""
    run = (
        sales_report.run_with_metrics if args.metrics else sales_report.run_sales_report
    )
    run(spark, json.loads(Path(args.config).read_text(encoding="utf-8"))).show()


def _run_regional_report(spark: SparkSession, args: Namespace) -> None:
    """Validate the orders and publish each region's summary and top orders."""
    source = _resolve_table(spark, args.source)
    target = _resolve_table(spark, args.target)
    run_regional_report(spark, source, target, args.output).summary.show()


def _run_daily_summary(spark: SparkSession, args: Namespace) -> None:
    """Write each region's order count and sales to OUTPUT/RUN_DATE."""
    orders = _resolve_table(spark, args.source).read(spark)
    daily.run_daily_summary(orders, args.output, args.run_date).show()


def _run_daily_enrichment(spark: SparkSession, args: Namespace) -> None:
    """Publish the orders with margins to OUTPUT/RUN_DATE and to a table, and verify both."""
    orders = _resolve_table(spark, args.source).extract(spark)
    target = _resolve_table(spark, args.target)
    daily.run_daily_enrichment(orders, target, args.output, args.run_date)
    daily.verify_daily_enrichment(orders, target, args.output, args.run_date)


def _verify_load(spark: SparkSession, args: Namespace) -> None:
    """Verify that the output of a previous daily enrichment still matches its source."""
    orders = _resolve_table(spark, args.source).extract(spark)
    target = _resolve_table(spark, args.target)
    daily.verify_daily_enrichment(orders, target, args.output, args.run_date)


def _run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the daily enrichment for every snapshot_date in a table of daily snapshots."""
    snapshots = _resolve_table(spark, args.source).extract(spark)
    target = _resolve_table(spark, args.target)
    backfill.backfill_enrichment(snapshots, target, args.output).orderBy(
        "run_date"
    ).show()


def _run_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Build the warehouse models from the enriched orders and run their data tests."""
    enriched_orders = _resolve_table(spark, args.source).extract(spark)
    warehouse.require_tests_passed(
        warehouse.run_warehouse(enriched_orders, args.output)
    )


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on files arriving in the input directory."""
    job = _STREAMS[args.job]
    if job is updating.run_region_progress:
        if not args.targets:
            raise ValueError("region-progress needs --targets")
        job = partial(job, targets=_resolve_table(spark, args.targets).read(spark))
    run_config = StreamRun(
        args.input, args.output, args.checkpoint, args.seconds, args.max_files
    )
    job(spark, run_config).show()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of the wholesaler's tables."""
    result = QUERIES[args.name](spark, args.data_dir)
    (write_parquet(result, args.output) if args.output else result).show()


def _resolve_table(spark: SparkSession, location: str) -> Table:
    scheme, _, name = location.partition(":")
    if scheme == "catalog":
        return CatalogTable(name)
    if scheme != "db":
        return ParquetTable(location)
    database = Database.configured(spark)
    if database is None:
        raise ValueError(f"{location} needs --jdbc-url or the setting {URL_SETTING}")
    return database.table(*name.split(":", 1))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallymill", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; by default that of spark-submit"
    )
    parser.add_argument("--jdbc-url", help="the database of db: tables")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, run: Callable[[SparkSession, Namespace], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        return subparser

    def add_table_command(
        name: str, run: Callable, *flags: str, with_run_date: bool = False
    ) -> ArgumentParser:
        subparser = add_command(name, run)
        for flag in flags:
            subparser.add_argument(flag, required=True, help=_TABLE_HELP)
        subparser.add_argument(
            "--output", required=True, help="the folder of the job's files"
        )
        if with_run_date:
            subparser.add_argument(
                "--run-date", default=daily.DEFAULT_RUN_DATE, help="as yyyy-MM-dd"
            )
        return subparser

    ingest = add_command("intake", _run_ingestion)
    ingest.add_argument("form", choices=intake.FORMATS)
    ingest.add_argument("--input", required=True, help="the folder of the files")
    ingest.add_argument(
        "--schema", required=True, help="such as 'city string, sales bigint'"
    )
    ingest.add_argument("--target", required=True, help=_TABLE_HELP)
    ingest.add_argument(
        "--rejects", required=True, help="the folder that lists unreadable files"
    )
    ingest.add_argument(
        "--options", type=json.loads, default={}, help="for the reader, as JSON"
    )

    exports = add_table_command("load-exports", _load_exports, "--source")
    exports.add_argument(
        "--schema", required=True, help="the columns of the files' records"
    )

    report = add_command("sales-report", _run_sales_report)
    report.add_argument("config", help="a JSON file with the settings of ReportConfig")
    report.add_argument(
        "--metrics", action="store_true", help="also measure every stage"
    )

    add_table_command("regional-report", _run_regional_report, "--source", "--target")
    add_table_command(
        "daily-summary", _run_daily_summary, "--source", with_run_date=True
    )
    add_table_command(
        "daily-enrichment",
        _run_daily_enrichment,
        "--source",
        "--target",
        with_run_date=True,
    )
    add_table_command(
        "verify-load", _verify_load, "--source", "--target", with_run_date=True
    )
    add_table_command("backfill", _run_backfill, "--source", "--target")
    add_table_command("warehouse", _run_warehouse, "--source")

    stream = add_command("stream", _run_stream)
    stream.add_argument("job", choices=_STREAMS)
    for dir_option in ("input", "output", "checkpoint"):
        stream.add_argument(
            f"--{dir_option}", required=True, help=f"the {dir_option} folder"
        )
    stream.add_argument(
        "--seconds", type=float, help="watch this long instead of catching up once"
    )
    stream.add_argument(
        "--max-files", type=int, help="the most files to take in one batch"
    )
    stream.add_argument("--targets", help=f"for region-progress: {_TABLE_HELP}")

    subparsers.add_parser("queries", help="List the ready-made queries.")
    query = add_command("query", _query)
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="as listed by 'queries'"
    )
    query.add_argument("--data-dir", required=True, help="the folder of the tables")
    query.add_argument("--output", help="a Parquet folder for the whole result")
    return parser
