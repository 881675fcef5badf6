from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tallymill import settings
from tallymill.session import run_concurrently, session_settings
from tallymill.staging import collect_if_small, collect_or_stage, stage
from tallymill.storage import generate_run_path, get_shared_dir


def make_mock_session(master, checkpoint_dir=None):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    sc = spark.sparkContext
    get_checkpoint_dir = spark.sparkContext.getCheckpointDir
    sc.master, get_checkpoint_dir.return_value = master, None
    sc.setCheckpointDir = lambda path: get_checkpoint_dir.configure_mock(
        return_value=path
    )
    return spark


def test_run_paths_are_unique_under_configured_dir():
    spark = make_mock_session("yarn", "hdfs://names/shared/")
    run_paths = {generate_run_path(spark, "report") for _ in range(2)}
    assert len(run_paths) == 2
    assert all(
        path.startswith("hdfs://names/shared/tallymill/report-") for path in run_paths
    )


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_mock_session("yarn"))


def test_local_mode_creates_and_reuses_temp_dir():
    spark = make_mock_session("local[2]")
    assert Path(get_shared_dir(spark)).is_dir() and get_shared_dir(
        spark
    ) == get_shared_dir(spark)


def test_staged_table_is_read_from_shared_dir(spark):
    staged_df = stage(spark.range(10), "numbers")
    assert staged_df.count() == 10
    assert all("/tallymill/numbers-" in file for file in staged_df.inputFiles())


def test_collects_only_tables_within_row_and_byte_limits(spark):
    limits = {settings.BROADCAST_ROWS.key: 10, settings.BROADCAST_BYTES.key: 1_000}
    with session_settings(spark, limits):
        assert collect_if_small(spark.range(10)).count() == 10
        assert collect_if_small(spark.range(11)) is None
        assert (
            collect_if_small(spark.range(11).select(F.struct("id").alias("nested")))
            is None
        )
        assert (
            collect_if_small(spark.range(2).withColumn("text", F.lit("x" * 600)))
            is None
        )
        collected_df, staged_df = (
            collect_or_stage(spark.range(row_count), "numbers")
            for row_count in (10, 11)
        )
    assert (collected_df.count(), collected_df.inputFiles()) == (10, [])
    assert staged_df.count() == 11 and staged_df.inputFiles()


def test_size_check_does_not_collect_oversized_rows(spark, monkeypatch):
    wide_df = spark.range(20).withColumn("text", F.repeat(F.lit("x"), 100_000))
    collected_tables = []
    original_to_arrow = type(wide_df).toArrow

    def to_arrow_spy(df):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(type(wide_df), "toArrow", to_arrow_spy)
    with session_settings(spark, {settings.BROADCAST_BYTES.key: 1_000}):
        assert collect_if_small(wide_df) is None
    assert sum(table.nbytes for table in collected_tables) < 1_000


def test_settings_are_restored_after_an_error(spark):
    with pytest.raises(KeyError):
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": 2, "spark.tallymill.trial": 1}
        ):
            assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
            raise KeyError
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.tallymill.trial", None) is None


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(
        spark, [spark.range(row_count).count for row_count in (3, 1, 2)]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
