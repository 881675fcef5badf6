"""Read and overwrite relational database tables over JDBC."""

import math
import os
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession

from tallymill.errors import VerificationError
from tallymill.sources.tables import Table
from tallymill.staging import stage
from tallymill.storage import get_qualified_uri, make_dirs, generate_run_path

URL_SETTING = "spark.tallymill.jdbc.url"
# Credentials come from the environment, which keeps them out of command lines and event logs.
CREDENTIAL_VARIABLES = {
    "user": "TALLYMILL_JDBC_USER",
    "password": "TALLYMILL_JDBC_PASSWORD",
}

_LOAD_ATTEMPTS = 3
_HISTOGRAM_BUCKETS = 256


@dataclass(frozen=True)
class Database:
    """A JDBC URL with its connection properties and Spark JDBC options."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def at(cls, url: str) -> "Database":
        """Return the database for a JDBC URL, using credentials from environment variables."""
        credentials = {
            key: os.environ.get(env_var)
            for key, env_var in CREDENTIAL_VARIABLES.items()
        }
        return cls(
            url, {key: value for key, value in credentials.items() if value is not None}
        )

    @classmethod
    def configured(cls, spark: SparkSession) -> "Database | None":
        """Return the database configured in ``spark.tallymill.jdbc.url``, or None if unset."""
        url = spark.conf.get(URL_SETTING, None)
        return cls.at(url) if url else None

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an empty Derby database embedded in the Spark JVM, for experiments and tests."""
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                f"executors cannot reach an embedded database; set {URL_SETTING}"
            )
        db_dir = generate_run_path(spark, "database")
        make_dirs(spark, db_dir)
        path = unquote(urlparse(get_qualified_uri(spark, db_dir)).path)
        spark._jvm.System.setProperty("derby.stream.error.file", f"{path}/derby.log")
        return cls(f"jdbc:derby:{path}/data;create=true")

    def table(
        self, name: str, split_column: str | None = None, connections: int = 8
    ) -> "JdbcTable":
        """Return a ``JdbcTable`` for the named table in this database."""
        return JdbcTable(self.url, name, self.properties, split_column, connections)


class _KeyRange(NamedTuple):
    low: int
    high: int
    rows: int


@dataclass(frozen=True)
class JdbcTable(Table):
    """A relational database table accessed over JDBC.

    Attributes:
        properties: Connection properties and Spark JDBC options, such as user and password.
        split_column: An integer column, ideally indexed, used to range-partition the table for
            parallel reads. If omitted, the table is read over a single connection.
        connections: The maximum number of concurrent connections.
    """

    url: str = field(repr=False)
    name: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    split_column: str | None = None
    connections: int = 8

    def read(self, spark: SparkSession) -> DataFrame:
        predicates = self._balanced_ranges(spark) if self.split_column else None
        return spark.read.jdbc(
            self.url, self.name, predicates=predicates, properties=self._options()
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table, retrying if the loaded row count does not match the input.

        Tasks commit independently, so retrying a task that failed after commit inserts duplicates.
        """
        expected_count = df.count()
        options = {**self._options(), "numPartitions": str(self.connections)}
        for _ in range(_LOAD_ATTEMPTS):
            df.write.jdbc(self.url, self.name, "overwrite", options)
            ((loaded_count,),) = self._query(
                df.sparkSession, f"SELECT COUNT(*) AS n FROM {self.name}"
            )
            if loaded_count == expected_count:
                return
        raise VerificationError(
            f"{self.name} holds {loaded_count} rows instead of {expected_count}"
        )

    def extract(self, spark: SparkSession) -> DataFrame:
        """Stage the table in shared storage so the database is read only once."""
        return stage(self.read(spark), "extract")

    def _options(self) -> dict[str, str]:
        options = {"fetchsize": "10000", "batchsize": "10000"}
        if self.url.startswith("jdbc:derby:"):
            # Spark stores strings in Derby as CLOBs, which Derby cannot compare.
            options["pushDownPredicate"] = "false"
        if self.url.startswith("jdbc:mysql:"):
            # Without these options, MySQL buffers entire result sets and sends batches row by row.
            options.update(useCursorFetch="true", rewriteBatchedStatements="true")
        return {**options, **self.properties}

    def _query(self, spark: SparkSession, sql: str) -> list:
        return spark.read.jdbc(
            self.url, f"({sql}) answer", properties=self._options()
        ).collect()

    def _key(self) -> str:
        quote = "`" if self.url.startswith(("jdbc:mysql:", "jdbc:mariadb:")) else '"'
        return quote + self.split_column.replace(quote, quote * 2) + quote

    def _balanced_ranges(self, spark: SparkSession) -> list[str] | None:
        """Return disjoint partition predicates that cover the table with similar row counts.

        Equal-width ranges produce skewed partitions when IDs have large gaps. Instead, build a
        histogram of the keys in the database and subdivide buckets that contain too many rows.
        """
        key = self._key()
        aggregates_sql = f"MIN({key}) AS low, MAX({key}) AS high, COUNT({key}) AS n"
        pending_ranges = self._key_ranges(
            spark, f"SELECT {aggregates_sql} FROM {self.name}"
        )
        rows_per_partition = math.ceil(
            sum(key_range.rows for key_range in pending_ranges) / self.connections
        )

        boundaries, cumulative_rows = [], 0
        while pending_ranges:
            key_range = pending_ranges.pop(0)
            if (
                key_range.rows > rows_per_partition / 4
                and key_range.low < key_range.high
            ):
                bucket_width = (
                    key_range.high - key_range.low
                ) // _HISTOGRAM_BUCKETS + 1
                buckets_sql = (
                    f"SELECT {key}, {key} - MOD({key}, {bucket_width}) AS bucket FROM {self.name} "
                    f"WHERE {key} BETWEEN {key_range.low} AND {key_range.high}"
                )
                histogram_sql = f"SELECT {aggregates_sql} FROM ({buckets_sql}) bucketed GROUP BY bucket"
                pending_ranges = self._key_ranges(spark, histogram_sql) + pending_ranges
                continue
            if cumulative_rows >= rows_per_partition * (len(boundaries) + 1):
                boundaries.append(key_range.low)
            cumulative_rows += key_range.rows

        if not boundaries:
            return None
        inner_predicates = [
            f"{key} >= {low} AND {key} < {high}"
            for low, high in zip(boundaries, boundaries[1:])
        ]
        return [
            f"{key} < {boundaries[0]} OR {key} IS NULL",
            *inner_predicates,
            f"{key} >= {boundaries[-1]}",
        ]

    def _key_ranges(self, spark: SparkSession, sql: str) -> list[_KeyRange]:
        return sorted(
            _KeyRange(*map(int, row)) for row in self._query(spark, sql) if row[-1]
        )
