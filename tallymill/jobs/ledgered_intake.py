"""Incremental ingestion of CSV exports into one table, with a ledger of processed files."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.functions.columns import Schema, as_schema
from tallymill.operators.joins import lookup_join
from tallymill.sinks.files import write_parquet
from tallymill.sources.csv_deliveries import ingest_csv_exports
from tallymill.sources.deliveries import CONTENT, FILE_ID
from tallymill.sources.literal import create_literal_table
from tallymill.staging import stage
from tallymill.storage import (
    SUCCESS_MARKER_OPTIONS,
    has_success_marker,
    join_path,
    list_dir,
)

LOADED, RESENT = "loaded", "resent"
RECORDS_FOLDER = "records"
LEDGER_FOLDER = "ledger"

_LEDGER_SCHEMA = f"{FILE_ID} bigint, status string, first_file_id bigint, digest string"


@dataclass(frozen=True)
class IncrementalIngestion:
    """A directory holding a records table and its ledger. Supports one writer at a time.

    Each run writes its records and then its ledger entries to directories named by run ID. Records
    are committed only once the ledger write completes, and the next run reuses the ID of a failed
    one. A run can therefore fail at any point, or be rerun, without data loss or duplicates.
    """

    folder: str
    schema: Schema

    def run(self, source_files: DataFrame) -> None:
        """Ingest files not yet in the ledger. File IDs are integers that increase in arrival order.

        A file's status is ``loaded``, ``resent`` if it duplicates an earlier file's content, or the
        rejection reason if it cannot be read.
        """
        spark = source_files.sparkSession
        ledger = self.ledger(spark)
        run_id = f"{len(self._finished_runs(spark)):012d}"
        unprocessed = lookup_join(
            source_files, ledger.select(FILE_ID), FILE_ID, "left_anti", stored=True
        )
        new_files = stage(unprocessed, "new-deliveries")
        if new_files.isEmpty():
            return
        entries = stage(self._entries(new_files, ledger), "ledger-entries")
        accepted_ids = entries.filter(F.col("status") == LOADED).select(FILE_ID)
        accepted_files = lookup_join(
            new_files, accepted_ids, FILE_ID, "left_semi", stored=True
        )
        records = ingest_csv_exports(accepted_files, self.schema).records.drop(
            "record_no"
        )
        write_parquet(records, join_path(self.folder, RECORDS_FOLDER, run_id))
        write_parquet(
            entries,
            join_path(self.folder, LEDGER_FOLDER, run_id),
            **SUCCESS_MARKER_OPTIONS,
        )

    def ledger(self, spark: SparkSession) -> DataFrame:
        """Return every file's ``status``, ``digest`` and, if it is resent, ``first_file_id``."""
        return self._read(spark, LEDGER_FOLDER, _LEDGER_SCHEMA)

    def records(self, spark: SparkSession) -> DataFrame:
        """Return the records of all loaded files, each with its ``file_id``."""
        records_schema = StructType(
            [as_schema(_LEDGER_SCHEMA)[FILE_ID], *as_schema(self.schema)]
        )
        return self._read(spark, RECORDS_FOLDER, records_schema)

    def statement(self, spark: SparkSession, *agg_exprs: Column) -> DataFrame:
        """Return the ledger with each file's ``loaded_rows`` and ``agg_exprs`` over its records."""
        loaded_rows = F.count("*").alias("loaded_rows")
        file_stats = self.records(spark).groupBy(FILE_ID).agg(loaded_rows, *agg_exprs)
        ledger = self.ledger(spark).drop("digest")
        return ledger.join(file_stats, FILE_ID, "left").fillna({"loaded_rows": 0})

    def _entries(self, new_files: DataFrame, ledger: DataFrame) -> DataFrame:
        digests = new_files.select(FILE_ID, F.sha2(CONTENT, 256).alias("digest"))
        min_file_id = F.min(FILE_ID).alias("earliest")
        first_ids = (
            digests.union(ledger.select(digests.columns))
            .groupBy("digest")
            .agg(min_file_id)
        )
        is_duplicate = F.col("reason").isNull() & (F.col("earliest") < F.col(FILE_ID))
        return (
            lookup_join(digests, first_ids, "digest")
            .join(ingest_csv_exports(new_files, self.schema).rejects, FILE_ID, "left")
            .select(
                FILE_ID,
                F.coalesce("reason", F.when(is_duplicate, RESENT), F.lit(LOADED)).alias(
                    "status"
                ),
                F.when(is_duplicate, F.col("earliest")).alias("first_file_id"),
                "digest",
            )
        )

    def _finished_runs(self, spark: SparkSession) -> list[str]:
        ledger_dir = join_path(self.folder, LEDGER_FOLDER)
        run_ids = list_dir(spark, ledger_dir)
        return [
            run_id
            for run_id in run_ids
            if has_success_marker(spark, join_path(ledger_dir, run_id))
        ]

    def _read(self, spark: SparkSession, part: str, schema: Schema) -> DataFrame:
        paths = [
            join_path(self.folder, part, run_id)
            for run_id in self._finished_runs(spark)
        ]
        if not paths:
            return create_literal_table(spark, [], schema)
        return spark.read.schema(schema).parquet(*paths)
