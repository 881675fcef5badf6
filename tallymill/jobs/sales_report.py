"""The configurable report job: read CSV files, clean them, aggregate by group and save."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.errors import StageError
from tallymill.functions.columns import Names, as_names, columns
from tallymill.operators.aggregate import AggregateSpec, group_aggregate
from tallymill.operators.cleaning import FillValue, clean_table
from tallymill.operators.quality import count_missing_per_row
from tallymill.sinks.files import write_csv, write_parquet
from tallymill.sources.csv_files import read_csv
from tallymill.sources.literal import create_literal_table
from tallymill.storage import join_path

log = logging.getLogger(__name__)

CSV_REPORT = "sales_report.csv"
PARQUET_REPORT = "sales_report.parquet"
METRICS = "stage_metrics.parquet"


@dataclass(frozen=True)
class ReportConfig:
    """Configuration for a single report.

    Attributes:
        filepath: Path to a CSV file or a directory of CSV files.
        group_col: The column or columns to group by.
        value_col: The column to aggregate.
        agg_func: The aggregate function; see ``group_aggregate``.
        fill_value: Replacement for missing values. It is applied before grouping, so filled values
            count toward means, and records with a null grouping key fall into the group ``"0"``.
        drop_col: Columns to drop after filling.
        output_dir: Output directory for the reports; created if it does not exist.
        reading: Extra arguments for ``read_csv``, such as ``encoding`` or ``schema``. Passing a
            schema avoids the schema inference scan.
    """

    filepath: str
    group_col: Names
    value_col: str
    agg_func: AggregateSpec | Sequence[AggregateSpec] = "sum"
    fill_value: FillValue = 0
    drop_col: Names | None = None
    output_dir: str = "output/"
    reading: Mapping[str, object] = field(default_factory=dict)


Config = ReportConfig | Mapping[str, object]


def aggregate_csv(
    spark: SparkSession,
    filepath: str,
    group_col: Names,
    value_col: str,
    agg_func: AggregateSpec = "sum",
    fill_value: FillValue = 0,
    drop_col: Names | None = None,
    **reading: object,
) -> DataFrame:
    """Read, clean and aggregate in one call, without saving; see ``ReportConfig``."""
    config_args = filepath, group_col, value_col, agg_func, fill_value, drop_col
    return _build_report(spark, ReportConfig(*config_args, reading=reading))


def run_sales_report(spark: SparkSession, config: Config) -> DataFrame:
    """Save the report as CSV and Parquet and read it back.

    Fails fast with a ``StageError`` that identifies the failing stage.
    """
    config = _as_config(config)
    return _save(_build_report(spark, config), config)


def run_with_metrics(spark: SparkSession, config: Config) -> DataFrame:
    """Save the report, then save and return row, column and missing value counts for each stage.

    The metrics require one extra scan of the files. Accumulators on the running job would be
    cheaper, but they double-count when lost tasks are retried.
    """
    config = _as_config(config)
    raw_df = _read(spark, config)
    report = _save(_transform(_clean(raw_df, config), config), config)
    transform_metrics = _compute_stage_metrics(
        report, transform=(len(report.columns), count_missing_per_row(report))
    )
    with _stage_context("save"):
        metrics = _compute_cleaning_metrics(raw_df, config).union(transform_metrics)
        return write_parquet(metrics, join_path(config.output_dir, METRICS))


def run_report_batch(spark: SparkSession, configs: Mapping[str, Config]) -> DataFrame:
    """Run several named reports, continuing on failure, and return one status row per report."""
    results = []
    for name, config in configs.items():
        try:
            results.append((name, None, run_sales_report(spark, config).count(), None))
        except StageError as error:
            log.error("report %s stopped: %s", name, error)
            results.append((name, error.stage, None, str(error)))
    schema = "run_name string, failed_stage string, result_rows bigint, message string"
    return create_literal_table(spark, results, schema)


@contextmanager
def _stage_context(stage_name: str) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        # Evaluation is lazy, so a read error may not surface until a later stage runs.
        failed_stage = "read" if "FAILED_READ_FILE" in str(error) else stage_name
        raise StageError(failed_stage, str(error)) from error


def _as_config(config: Config) -> ReportConfig:
    with _stage_context("configure"):
        return config if isinstance(config, ReportConfig) else ReportConfig(**config)


def _build_report(spark: SparkSession, config: ReportConfig) -> DataFrame:
    return _transform(_clean(_read(spark, config), config), config)


@_stage_context("read")
def _read(spark: SparkSession, config: ReportConfig) -> DataFrame:
    return read_csv(spark, config.filepath, **config.reading)


@_stage_context("clean")
def _clean(raw_df: DataFrame, config: ReportConfig) -> DataFrame:
    return clean_table(raw_df, config.fill_value, config.drop_col)


@_stage_context("transform")
def _transform(cleaned_df: DataFrame, config: ReportConfig) -> DataFrame:
    return group_aggregate(
        cleaned_df, config.group_col, config.value_col, config.agg_func
    )


@_stage_context("save")
def _save(report: DataFrame, config: ReportConfig) -> DataFrame:
    """Write the Parquet report and copy it to CSV, so that the input is aggregated only once."""
    written_df = write_parquet(report, join_path(config.output_dir, PARQUET_REPORT))
    sorted_df = written_df.orderBy(columns(as_names(config.group_col)))
    write_csv(sorted_df, join_path(config.output_dir, CSV_REPORT))
    log.info("saved %s and %s in %s", CSV_REPORT, PARQUET_REPORT, config.output_dir)
    return sorted_df


def _compute_cleaning_metrics(raw_df: DataFrame, config: ReportConfig) -> DataFrame:
    """Compute pre- and post-cleaning metrics, tracking raw missing counts in a helper column."""
    cleaned_df = _clean(
        raw_df.withColumn("_gaps", count_missing_per_row(raw_df)), config
    )
    output_df = cleaned_df.drop("_gaps")
    return _compute_stage_metrics(
        cleaned_df,
        read=(len(raw_df.columns), F.col("_gaps")),
        clean=(len(output_df.columns), count_missing_per_row(output_df)),
    )


def _compute_stage_metrics(df: DataFrame, **stages: tuple[int, Column]) -> DataFrame:
    """Compute metrics for stages with the same rows, given (column count, missing per row)."""
    metric_structs = [
        F.struct(
            F.lit(stage_name).alias("stage"),
            F.count("*").alias("row_count"),
            F.lit(column_count).cast("bigint").alias("column_count"),
            F.zeroifnull(F.sum(missing_count.cast("bigint"))).alias("null_cells"),
        )
        for stage_name, (column_count, missing_count) in stages.items()
    ]
    return df.agg(F.array(metric_structs).alias("shapes")).select(F.inline("shapes"))
