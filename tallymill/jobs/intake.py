"""Ingestion job that loads a directory of source files into a table and reports rejected files."""

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.columns import Schema
from tallymill.sources.csv_deliveries import ingest_csv
from tallymill.sources.deliveries import FILE_ID, IngestResult, read_deliveries
from tallymill.sources.json_files import ingest_envelopes, ingest_json_arrays
from tallymill.sources.literal import create_literal_table
from tallymill.sources.tables import ParquetTable, Table
from tallymill.sources.workbooks import ingest_workbooks
from tallymill.storage import list_dir, validate_no_input_overwrite

# Maps each input format to its file extension and reader.
FORMATS: dict[str, tuple[str, Callable[..., IngestResult]]] = {
    "csv": (".csv", ingest_csv),
    "json": (".json", ingest_json_arrays),
    "envelope": (".json", ingest_envelopes),
    "xlsx": (".xlsx", ingest_workbooks),
}


def run_ingestion(
    spark: SparkSession,
    form: str,
    folder: str,
    schema: Schema,
    target: Table,
    rejects_dir: str,
    **options: object,
) -> DataFrame:
    """Overwrite the target with the records from all readable files and read it back.

    Every other entry in ``folder`` is reported in ``rejects_dir`` with a reason: the reader's own,
    ``empty``, or ``unexpected`` for hidden files, subdirectories and files without the format's
    extension (case-insensitive). ``options`` are passed to the reader selected by ``form``.
    """
    if form not in FORMATS:
        raise ValueError(f"unknown form {form!r}; choose from {list(FORMATS)}")
    extension, reader = FORMATS[form]
    extension_glob = "".join(f"[{char}{char.upper()}]" for char in extension)
    source_files = read_deliveries(spark, folder, f"*{extension_glob}")
    validate_no_input_overwrite(rejects_dir, source_files)
    if isinstance(target, ParquetTable):
        validate_no_input_overwrite(target.path, source_files)
    result = reader(source_files, schema, **options)
    rejects = result.rejects.union(_list_skipped_files(source_files, folder))
    target.replace(IngestResult(result.records, rejects).report_to(rejects_dir))
    return target.read(spark)


def _list_skipped_files(source_files: DataFrame, folder: str) -> DataFrame:
    """List directory entries missing from ``source_files``. Spark lists but skips empty files."""
    spark = source_files.sparkSession
    input_names = {
        unquote(path.rpartition("/")[2]) for path in source_files.inputFiles()
    }
    entries = [
        (name, "empty" if name in input_names else "unexpected")
        for name in list_dir(spark, folder)
    ]
    entries_df = create_literal_table(
        spark, entries, f"{FILE_ID} string, reason string"
    )
    return entries_df.join(source_files.select(FILE_ID), FILE_ID, "left_anti")
