"""Source and target tables for ETL jobs. See ``databases`` for JDBC tables."""

import posixpath
import time
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.columns import Schema
from tallymill.sinks.files import write_parquet
from tallymill.storage import (
    exists,
    join_path,
    list_dir,
    rename,
    validate_no_input_overwrite,
)

_INCOMING, _RETIRED = "incoming", "retired"


class Table(Protocol):
    """A table that supports full reads and overwrites."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as a DataFrame."""

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, creating the table if it does not exist."""

    def extract(self, spark: SparkSession) -> DataFrame:
        """Return the table as a DataFrame suitable for repeated reads within a job."""
        return self.read(spark)


@dataclass(frozen=True)
class ParquetTable(Table):
    """A Parquet file or folder. Providing ``schema`` skips schema inference.

    New data is staged in a sibling ``_<name>.versions`` folder and swapped in with two renames once
    the write completes. A failed write leaves the table unchanged. Previous versions remain in
    that folder, so configure a retention policy for it.
    """

    path: str
    schema: Schema | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.load(self._current(spark), "parquet", self.schema)

    def replace(self, df: DataFrame) -> None:
        validate_no_input_overwrite(self.path, df)
        spark = df.sparkSession
        version_dir = join_path(self._versions(), f"{time.time_ns():020d}")
        write_parquet(df, join_path(version_dir, _INCOMING))
        if exists(spark, self.path):
            rename(spark, self.path, join_path(version_dir, _RETIRED))
        rename(spark, join_path(version_dir, _INCOMING), self.path)

    def _versions(self) -> str:
        parent, name = posixpath.split(str(self.path).rstrip("/"))
        return join_path(parent, f"_{name}.versions")

    def _current(self, spark: SparkSession) -> str:
        """Return the table path, or the previous version's path if a swap was interrupted."""
        if not exists(spark, self.path):
            for version in reversed(list_dir(spark, self._versions())):
                version_dir = join_path(self._versions(), version)
                if list_dir(spark, version_dir) == [_INCOMING, _RETIRED]:
                    return join_path(version_dir, _RETIRED)
        return str(self.path)


@dataclass(frozen=True)
class CatalogTable(Table):
    """A table registered in the Spark session catalog."""

    name: str

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.name)

    def replace(self, df: DataFrame) -> None:
        df.write.saveAsTable(self.name, mode="overwrite")
