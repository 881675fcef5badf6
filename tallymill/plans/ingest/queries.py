"""Ingestion queries for CSV, JSON and workbook source files.

Unreadable files never fail ingestion. A warning reports their count and the directory where
they are listed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType

from tallymill.analytics.deliveries import city_sales_by_source, reconcile_sheets
from tallymill.functions.calendar import QUARTERS
from tallymill.functions.columns import as_schema
from tallymill.operators.cleaning import cast_decimals_to_double
from tallymill.operators.reshape import crosstab_to_long, union_tagged
from tallymill.plans.tables import (
    CITY_SALES_SCHEMA,
    LANDED_FILE_OPTIONS,
    ORDER_SCHEMA,
    OUTLET_RECORD_SCHEMA,
    SHOP_RECORD_SCHEMA,
    land_sales_files,
    load_branch_exports,
    load_deliveries,
    load_order_files,
    load_sales_files,
)
from tallymill.session import session_settings
from tallymill.sinks.files import write_parquet
from tallymill.sources.csv_deliveries import ingest_csv_exports
from tallymill.sources.csv_files import read_csv
from tallymill.sources.deliveries import FILE_ID, IngestResult
from tallymill.sources.json_files import (
    infer_json_arrays,
    ingest_envelopes,
    ingest_json_arrays,
)
from tallymill.sources.workbooks import Sheet, Workbooks, ingest_workbooks
from tallymill.storage import generate_run_path

# Strings that represent null in the legacy branch systems.
BRANCH_NULL_MARKERS = ("NA", "N/A", "missing", "-")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed records from a directory of sales files, tagged with their source file ID."""
    landing_dir = land_sales_files(spark, data_dir, tagged=True)
    return read_csv(
        spark,
        landing_dir,
        f"{FILE_ID} bigint, {SHOP_RECORD_SCHEMA}",
        **LANDED_FILE_OPTIONS,
    )


def csv_scan_columns(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ("city", "sales")
) -> DataFrame:
    """Read the selected columns from a directory of sales files."""
    landing_dir = land_sales_files(spark, data_dir)
    return read_csv(
        spark, landing_dir, SHOP_RECORD_SCHEMA, columns=columns, **LANDED_FILE_OPTIONS
    )


def csv_scan_head(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Preview the first ``n`` records of each sales file."""
    return load_sales_files(spark, data_dir).ingest(SHOP_RECORD_SCHEMA, head=n).records


def csv_scan_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each branch export's declared encoding and count records and non-ASCII characters."""
    return load_branch_exports(spark, data_dir).decoding_report()


def csv_scan_skip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read branch export records as raw strings, skipping each file's preamble."""
    return load_branch_exports(spark, data_dir).raw_fields(
        as_schema(SHOP_RECORD_SCHEMA).names
    )


def csv_scan_null_markers(
    spark: SparkSession,
    data_dir: str,
    null_markers: Sequence[str] = BRANCH_NULL_MARKERS,
) -> DataFrame:
    """Read typed records from the branch exports, parsing ``null_markers`` as null."""
    result = load_branch_exports(spark, data_dir).ingest(
        SHOP_RECORD_SCHEMA, null_markers=null_markers
    )
    return _report_rejects(result).drop("record_no")


def csv_scan_multiline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read orders from the depot exports, allowing line breaks in quoted fields."""
    result = ingest_csv_exports(load_order_files(spark, data_dir), ORDER_SCHEMA)
    return cast_decimals_to_double(_report_rejects(result))


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per branch export, showing where invalid values force a string type."""
    return load_branch_exports(spark, data_dir).column_types()


def json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read outlet records from the JSON files."""
    return _report_rejects(_ingest_json_files(spark, data_dir))


def json_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON files with schema inference and return the inferred columns and types."""
    result = infer_json_arrays(load_deliveries(spark, data_dir, "city_json_files"))
    records = _report_rejects(result)
    # Field names may differ only by case, and an empty schema cannot be written.
    if records.columns:
        with session_settings(spark, {"spark.sql.caseSensitive": True}):
            write_parquet(records, generate_run_path(spark, "outlet-records"))
    return result.column_types


def api_envelope_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract records from the API responses, each with its response status."""
    return _report_rejects(_ingest_api_responses(spark, data_dir)).withColumnRenamed(
        FILE_ID, "response_id"
    )


def workbook_all_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all sheets of the sales workbooks, tagging each row with its file and sheet."""
    files = load_deliveries(spark, data_dir, "sales_workbooks")
    return _report_rejects(ingest_workbooks(files, OUTLET_RECORD_SCHEMA, sheet=None))


def workbook_scan_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a sheet from each sales workbook, selecting once by name and once by index."""
    selectors = {"name": "Sales", "position": 0}
    workbooks = _open_workbooks(
        spark, data_dir, "sales_workbooks", *selectors.values()
    ).staged()
    results = {
        method: workbooks.ingest(OUTLET_RECORD_SCHEMA, sheet)
        for method, sheet in selectors.items()
    }
    records = union_tagged(
        {method: result.records for method, result in results.items()}, "chosen_by"
    )
    # A file with no first sheet also lacks the named sheet, so these rejects cover both selectors.
    return _report_rejects(IngestResult(records.drop("sheet"), results["name"].rejects))


def workbook_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell types and inferred data type of each column in the sales workbooks."""
    return _open_workbooks(spark, data_dir, "sales_workbooks").column_types()


def quarterly_workbooks_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot Q1 and Q2 of the crosstab workbooks to one row per city and month."""
    half_year = {quarter: QUARTERS[quarter] for quarter in ("Q1", "Q2")}
    workbooks = _open_workbooks(
        spark, data_dir, "quarterly_workbooks", "Quarterly"
    ).staged()
    crosstab = _report_rejects(
        workbooks.ingest_crosstab("Quarterly", "city", half_year, LongType())
    )
    return crosstab_to_long(crosstab, [FILE_ID, "city"], ["quarter", "month"], "sales")


def crosstab_header_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every crosstab cell with the quarter and month headers found in its workbook."""
    workbooks = _open_workbooks(
        spark, data_dir, "quarterly_workbooks", "Quarterly"
    ).staged()
    cells = _report_rejects(workbooks.discover_crosstab("Quarterly", LongType()))
    return cells.toDF(
        FILE_ID, "row_no", "column_no", "city", "quarter", "month", "sales"
    )


def workbook_backup_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each sales workbook's Backup sheet against its Sales sheet."""
    sheets = ("Sales", "Backup")
    workbooks = _open_workbooks(spark, data_dir, "sales_workbooks", *sheets).staged()
    return reconcile_sheets(workbooks, OUTLET_RECORD_SCHEMA, sheets)


def city_sales_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by source and city across the CSV, JSON, API and workbook inputs."""
    workbooks = _open_workbooks(spark, data_dir, "sales_workbooks", "Sales")
    results = {
        "sales_csv_files": load_sales_files(spark, data_dir).ingest(CITY_SALES_SCHEMA),
        "city_json_files": _ingest_json_files(spark, data_dir, CITY_SALES_SCHEMA),
        "api_responses": _ingest_api_responses(spark, data_dir),
        "sales_workbooks": workbooks.ingest(CITY_SALES_SCHEMA, "Sales"),
    }
    return city_sales_by_source(
        {name: result.records for name, result in results.items()}
    )


def unreadable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unreadable source files that need to be resent, with their rejection reasons."""
    rejects = {
        "legacy_csv_files": load_branch_exports(spark, data_dir).rejects(),
        "city_json_files": _ingest_json_files(spark, data_dir).rejects,
        "api_responses": _ingest_api_responses(spark, data_dir).rejects,
    }
    for name, sheet in {
        "sales_workbooks": "Sales",
        "quarterly_workbooks": "Quarterly",
    }.items():
        rejects[name] = _open_workbooks(spark, data_dir, name, sheet).rejects(sheet)
    return union_tagged(rejects, "source_table")


def _ingest_json_files(
    spark: SparkSession, data_dir: str, schema: str = OUTLET_RECORD_SCHEMA
) -> IngestResult:
    return ingest_json_arrays(
        load_deliveries(spark, data_dir, "city_json_files"), schema
    )


def _ingest_api_responses(spark: SparkSession, data_dir: str) -> IngestResult:
    return ingest_envelopes(
        load_deliveries(spark, data_dir, "api_responses"), CITY_SALES_SCHEMA
    )


def _open_workbooks(
    spark: SparkSession, data_dir: str, name: str, *sheets: Sheet
) -> Workbooks:
    return Workbooks.open(load_deliveries(spark, data_dir, name), sheets or None)


def _report_rejects(result: IngestResult) -> DataFrame:
    return result.report_to(
        generate_run_path(result.records.sparkSession, "rejected-files")
    )
