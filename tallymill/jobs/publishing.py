"""Jobs that publish tables after a not-null key check and export them in multiple file formats."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallymill.errors import NullKeyError
from tallymill.operators.quality import require_not_null
from tallymill.session import run_concurrently
from tallymill.sinks.files import write_csv, write_json, write_parquet, write_to_all
from tallymill.sinks.workbooks import write_workbook_parts
from tallymill.sources.literal import create_literal_table
from tallymill.storage import join_path

log = logging.getLogger(__name__)

_OUTCOME_SCHEMA = "table_name string, row_count bigint, null_keys bigint, passed boolean, rows_written bigint"


def validate_and_publish(
    spark: SparkSession, tables: Mapping[str, DataFrame], key: str, output_dir: str
) -> DataFrame:
    """Write each table with no null keys to ``<output_dir>/<name>``; return every table's status.

    Validation is all-or-nothing per table, and a table that fails it does not block the others.
    """

    def publish(name: str) -> tuple:
        try:
            row_count = require_not_null(tables[name], key)
        except NullKeyError as error:
            log.warning("%s is not published: %s", name, error)
            return name, error.row_count, error.null_count, False, 0
        written_df = write_parquet(tables[name], join_path(output_dir, name))
        return name, row_count, 0, True, written_df.count()

    results = run_concurrently(spark, [partial(publish, name) for name in tables])
    return create_literal_table(spark, results, _OUTCOME_SCHEMA)


def convert_formats(
    df: DataFrame, output_dir: str, sheet: str = "Sales"
) -> dict[str, DataFrame]:
    """Write a DataFrame as ``csv``, ``json``, ``xlsx`` and ``parquet``, and read each back.

    CSV and Excel do not distinguish empty strings from nulls; both are read back as null.
    """
    writers = {
        "csv": write_csv,
        "json": write_json,
        "xlsx": partial(write_workbook_parts, sheet=sheet),
        "parquet": write_parquet,
    }
    paths = {fmt: join_path(output_dir, fmt) for fmt in writers}
    sinks = [partial(writer, folder=paths[fmt]) for fmt, writer in writers.items()]
    return dict(zip(writers, write_to_all(df, sinks)))
