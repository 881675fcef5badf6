"""Test that retrying a task after a partial failure does not drop or duplicate rows."""

import os

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallymill.operators.joins import with_group_aggregates
from tallymill.operators.sequences import with_sequence_columns
from tallymill.session import session_settings
from tallymill.sinks import layout, workbooks
from tallymill.sinks.partitioned import read_partitioned, write_partitioned
from tallymill.sources.databases import Database
from tests.support.results import assert_same_rows
from tests.support.samples import make_skewed_rows


@pytest.fixture
def rows(spark, tight_limits):
    return make_skewed_rows(spark)


@pytest.fixture
def unreliable(spark, rows):
    """Wrap ``rows`` so that each task's first attempt fails after emitting two batches."""

    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 2 and TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("lost on purpose")
            yield batch

    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        yield rows.mapInArrow(fail_first_attempt, rows.schema)


def test_sequence_columns_are_correct_after_task_retry(rows, unreliable):
    window = Window.partitionBy("key").orderBy("id")
    actual_df = with_sequence_columns(
        unreliable, "key", "id", number="n", previous={"before": "value"}
    )
    expected_df = rows.select(
        "*", F.lag("value").over(window), F.row_number().over(window)
    )
    assert_same_rows(actual_df, expected_df)


def test_salted_join_is_correct_after_task_retry(rows, unreliable):
    expected_df = rows.select("*", F.sum("value").over(Window.partitionBy("key")))
    assert_same_rows(
        with_group_aggregates(unreliable, "key", total=F.sum("value")), expected_df
    )


def test_parquet_writes_are_correct_after_task_retry(spark, rows, unreliable, tmp_path):
    assert_same_rows(layout.write_even_files(unreliable, tmp_path / "even", 3), rows)
    write_partitioned(unreliable, tmp_path / "by_key", "key")
    assert_same_rows(
        read_partitioned(spark, tmp_path / "by_key", "key", rows.schema), rows
    )


def test_database_load_is_correct_after_task_retry(spark, rows, unreliable):
    table = Database.embedded(spark).table("retried", "id")
    table.replace(unreliable)
    assert_same_rows(table.read(spark), rows)


def test_workbook_writes_recover_from_worker_crash(rows, tmp_path, monkeypatch):
    original_write_workbook = workbooks.write_workbook

    def crash_on_first_attempt(stream, *args):
        if TaskContext.get().attemptNumber() == 0:
            stream.write(b"half a workbook")
            os._exit(1)
        return original_write_workbook(stream, *args)

    monkeypatch.setattr(workbooks, "write_workbook", crash_on_first_attempt)
    write_result = workbooks.write_workbooks({"Rows": rows}, tmp_path, "key")
    assert (
        len(list((tmp_path / "xlsx").iterdir()))
        == rows.select("key").distinct().count()
    )
    actual_df = write_result.with_keys(
        write_result.open().ingest("id bigint, value bigint").records
    )
    assert_same_rows(actual_df.select(rows.columns), rows)
