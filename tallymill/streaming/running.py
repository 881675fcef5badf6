"""Shared configuration and bounded query execution for streaming jobs."""

import time
from collections.abc import Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tallymill.session import session_settings, get_shuffle_parallelism
from tallymill.storage import join_path, make_dirs

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamRun:
    """One run of a streaming job. Later runs with the same directories resume from its checkpoint.

    Attributes:
        input_dir: Directory monitored for new files; created if missing.
        output_dir: Directory for the job's output.
        checkpoint_dir: Checkpoint location that tracks the job's progress.
        seconds: How long to run; an interrupted micro-batch is reprocessed by the next run.
            By default, a run processes all available data and then stops.
        max_files_per_batch: Maximum number of files per micro-batch, processed oldest first.
    """

    input_dir: str
    output_dir: str
    checkpoint_dir: str
    seconds: float | None = None
    max_files_per_batch: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader configured for the input directory."""
        make_dirs(spark, self.input_dir)
        # By default, Spark ignores new files with a timestamp over a week older than the latest.
        reader = spark.readStream.option("maxFileAge", "36500d")
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader

    def execute(self, writer: DataStreamWriter) -> None:
        """Run a query from the checkpoint and stop it, propagating any query errors."""
        self._execute({str(self.checkpoint_dir): writer})

    def execute_together(self, writers: Mapping[str, DataStreamWriter]) -> None:
        """Run named queries concurrently, each with its own checkpoint."""
        self._execute(
            {join_path(self.checkpoint_dir, name): w for name, w in writers.items()}
        )

    def _execute(self, writers: Mapping[str, DataStreamWriter]) -> None:
        queries = []
        try:
            for checkpoint, writer in writers.items():
                query_writer = (
                    writer.trigger(availableNow=True)
                    if self.seconds is None
                    else writer
                )
                queries.append(query_writer.start(checkpointLocation=checkpoint))
            start_time = time.monotonic()
            for query in queries:
                if self.seconds is None:
                    query.awaitTermination()
                else:
                    query.awaitTermination(
                        max(start_time + self.seconds - time.monotonic(), 0.01)
                    )
        finally:
            for query in queries:
                query.stop()


def use_rocksdb_state_store(
    spark: SparkSession, num_partitions: int | None = None
) -> AbstractContextManager:
    """Use the off-heap RocksDB state store for queries started inside the ``with`` block.

    ``num_partitions`` defaults to the shuffle parallelism and is fixed by a query's first run.
    """
    conf = {
        "spark.sql.shuffle.partitions": num_partitions or get_shuffle_parallelism(spark)
    }
    return session_settings(spark, _ROCKSDB_STATE_CONFIG | conf)
