from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallymill.session import session_settings
from tallymill.sinks.merged_table import MergedTable
from tallymill.sources.literal import create_literal_table
from tests.support.results import assert_same_rows, get_query_plan

SCHEMA = "key string, total bigint"


def added_up(rows):
    return rows.groupBy("key").agg(F.sum("total").alias("total"))


@pytest.fixture
def table(tmp_path):
    return MergedTable(str(tmp_path), SCHEMA, added_up, max_folders=3)


def make_batch(spark, batch_id):
    return create_literal_table(
        spark, [(None, 1), (None, 1), (f"key {batch_id}", batch_id)], SCHEMA
    )


def expected_state_after(num_batches):
    return [
        (None, 2 * num_batches),
        *((f"key {batch_id}", batch_id) for batch_id in range(num_batches)),
    ]


def test_merge_is_idempotent(spark, table, tmp_path):
    assert table.read(spark).isEmpty()
    for batch_id in (0, 0, 1, 2, 3, 3, 1, 4):
        table.merge(make_batch(spark, batch_id), batch_id)
    assert_same_rows(table.read(spark), expected_state_after(5))
    assert_same_rows(table.read(spark, before=3), expected_state_after(3))
    folder_types = [folder.name.split("-")[1] for folder in sorted(tmp_path.iterdir())]
    assert folder_types == ["full", "changes", "changes", "full", "changes"]


def test_small_batches_do_not_rewrite_large_table(spark, table, tmp_path):
    table.merge(spark.range(200_000).selectExpr("string(id) AS key", "1L AS total"), 0)
    for batch_id in range(1, 21):
        table.merge(make_batch(spark, batch_id), batch_id)
    base_dir, *delta_dirs = sorted(tmp_path.iterdir())
    assert max(pq.read_table(delta_dir).num_rows for delta_dir in delta_dirs) <= 21

    superseded = table.superseded(spark)
    assert len(superseded) >= 17 and str(base_dir) not in superseded
    current_df = table.read(spark)
    assert not [
        file
        for file in current_df.inputFiles()
        for path in superseded
        if f"{path}/" in file
    ]
    assert current_df.agg(F.count("*"), F.sum("total")).first() == (
        200_021,
        200_000 + 40 + 210,
    )


def test_key_lookup_combines_only_requested_keys(spark, tmp_path):
    table = MergedTable(str(tmp_path), SCHEMA, added_up, keys=["key"])
    for batch_id in range(3):
        table.merge(make_batch(spark, batch_id), batch_id)
    row_counts = []
    spy_table = replace(
        table, combine=lambda rows: row_counts.append(rows.count()) or added_up(rows)
    )
    result_df = spy_table.read(spark, keys_of=make_batch(spark, 1))
    assert_same_rows(result_df, [(None, 6), ("key 1", 1)])
    assert row_counts == [4] and "In(_bucket" in get_query_plan(result_df)


def test_failed_merge_is_not_visible_and_can_be_retried(spark, table):
    table.merge(make_batch(spark, 0), 0)
    failing_table = MergedTable(
        table.folder,
        SCHEMA,
        lambda rows: rows.repartition(1).filter("1 / (total - 1) > 0"),
    )
    with pytest.raises(PySparkException):
        failing_table.merge(
            spark.range(3).select(
                F.lit("lost").alias("key"), F.col("id").alias("total")
            ),
            1,
        )
    assert_same_rows(table.read(spark), expected_state_after(1))
    table.merge(make_batch(spark, 1), 1)
    assert_same_rows(table.read(spark), expected_state_after(2))


def test_merge_commits_when_success_markers_are_disabled(spark, table):
    with session_settings(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
    ):
        table.merge(make_batch(spark, 0), 0)
    assert_same_rows(table.read(spark), expected_state_after(1))


def test_merge_rejects_out_of_order_batch(spark, table):
    table.merge(make_batch(spark, 5), 5)
    with pytest.raises(ValueError, match="older than the table"):
        table.merge(make_batch(spark, 4), 4)
