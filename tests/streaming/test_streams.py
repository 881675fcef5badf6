import datetime
import threading
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from tallymill.sinks.merged_table import MergedTable
from tallymill.sources.literal import create_literal_table
from tallymill.streaming import appending, updating
from tallymill.streaming.customer_trend import run_customer_trend
from tallymill.streaming.order_lines import (
    FEED_LOG_SCHEMA,
    get_valid_log_records,
    get_rejected_log_records,
)
from tallymill.streaming.replay import (
    deliver_feed_log,
    deliver_order_files,
    replay_feed_log,
    split_into_batches,
)
from tallymill.streaming.running import StreamRun
from tests.support.results import assert_same_rows, list_data_files

LINES = [
    "1,Ash,N,10",
    "2,Ash,N,30",
    "junk",
    "1,Ash,S,20",
    "3,,N,5",
    "4,,N,-5",
    "3,,N,5",
]
NOON = datetime.datetime(2024, 1, 1, 12)


def run_region_progress(spark, run):
    targets_df = create_literal_table(
        spark, [("N", 200.0)], "region string, target double"
    )
    progress_df = updating.run_region_progress(spark, run, targets_df)
    return progress_df.select("region", "order_count", "total_sales", "target")


def get_delivery_fn(job):
    return deliver_order_files if job is run_region_progress else deliver_feed_log


EXPECTED_RESULTS = {
    run_region_progress: [("N", 4, 50, 200), ("S", 1, 20, None)],
    updating.run_order_upsert: [
        (1, "Ash", "S", 20, 3, 2),
        (2, "Ash", "N", 30, 1, 1),
        (3, None, "N", 5, 6, 2),
    ],
    updating.run_hourly_sales: [(NOON, "N", 4, 50), (NOON, "S", 1, 20)],
    run_customer_trend: [
        (1, "Ash", 30, 10, "UP"),
        (3, "Ash", 20, 30, "DOWN"),
        (6, None, 5, 5, "FLAT"),
    ],
}


@pytest.fixture
def folders(tmp_path):
    (tmp_path / "in").mkdir()
    return [str(tmp_path / name) for name in ("in", "out", "checkpoint")]


@pytest.fixture
def feed_log(spark):
    rows = [
        (i, 1, NOON + datetime.timedelta(minutes=i), line)
        for i, line in enumerate(LINES)
    ]
    return create_literal_table(spark, rows, FEED_LOG_SCHEMA)


def test_restart_reads_only_new_files(spark, folders, tmp_path):
    run = StreamRun(*folders, max_files_per_batch=1)
    assert appending.run_order_stream(spark, run).isEmpty()
    (tmp_path / "in/a.csv").write_text(
        'Order_Id,Customer,region,sales\n1,"Ash, Ltd ",N,2.5\n'
    )
    appending.run_order_stream(spark, run)
    (output_file,) = list_data_files(tmp_path / "out")
    header = "Order_Id,Customer,region,sales,sales_doubled\n"
    assert output_file.read_text() == header + '1,"Ash, Ltd ",N,2.5,5.0\n'

    (tmp_path / "in/b.csv").write_bytes(b"x,Birch,S,1\r\n2,Birch,S,0\r\n")
    (tmp_path / "in/c.csv").write_bytes(b"x,Birch,S,1")
    for _ in range(2):
        output_df = appending.run_order_stream(spark, run)
        assert_same_rows(
            output_df,
            [(1, "Ash, Ltd ", "N", 2.5, 5), *[(None, "Birch", "S", 1, 2)] * 2],
        )


def test_malformed_lines_do_not_stop_the_stream(spark, folders, tmp_path):
    # The first two lines are intentionally malformed.
    lines = b"," * 50_000, b'\x00\xff,"open', b'2,"Ash\rLtd",N,4'
    (tmp_path / "in/till.csv").write_bytes(b"\n".join(lines))
    output_df = appending.run_order_stream(spark, StreamRun(*folders))
    assert_same_rows(output_df, [(2, "Ash\rLtd", "N", 4, 8)])


def test_timed_run_processes_file_arriving_mid_run(spark, folders, tmp_path):
    def add_input_file():
        (tmp_path / "late.csv").write_text("1,Ash,N,1\n")
        (tmp_path / "late.csv").rename(tmp_path / "in/late.csv")

    threading.Timer(1.5, add_input_file).start()
    start_time = time.monotonic()
    output_df = appending.run_order_stream(spark, StreamRun(*folders, seconds=8))
    assert time.monotonic() - start_time >= 8
    assert (output_df.count(), spark.streams.active) == (1, [])


def test_deduplicates_across_restarts(spark, folders, tmp_path):
    for name, lines in {
        "a": "1,,N,1250\n1,,N,1250\n",
        "b": "1,,N,1.25e3\n1,,N,1251\n",
    }.items():
        (tmp_path / "in" / name).write_text(lines)
        output_df = appending.run_distinct_stream(spark, StreamRun(*folders))
    assert_same_rows(output_df, [(1, None, "N", 1250), (1, None, "N", 1251)])


def test_hot_key_is_deduplicated_per_task_before_state_store(
    spark, folders, tmp_path, monkeypatch
):
    progress, original_stop = [], StreamingQuery.stop

    def capture_progress_and_stop(query):
        progress.extend(query.recentProgress)
        original_stop(query)

    monkeypatch.setattr(StreamingQuery, "stop", capture_progress_and_stop)
    lines = [f"{n % 3 and n},Ash,N,5\n" for n in range(30_000)]
    (tmp_path / "in/till.csv").write_text("".join(lines))
    assert appending.run_distinct_stream(spark, StreamRun(*folders)).count() == len(
        set(lines)
    )
    assert progress[0].stateOperators[0].customMetrics["numDroppedDuplicateRows"] == 0


def test_every_line_is_accepted_or_quarantined(spark, folders, feed_log):
    run = StreamRun(*folders)
    rejected_df = replay_feed_log(
        feed_log, deliver_feed_log, appending.run_quarantine_stream, run, waves=3
    )
    assert_same_rows(
        rejected_df.select("line_id", "reason"), [(2, "no_amount"), (5, "not_positive")]
    )
    assert (
        spark.read.csv(f"{run.output_dir}/accepted", header=True).count()
        == len(LINES) - 2
    )


def test_feed_log_treats_trailing_carriage_return_as_line_ending(spark):
    rows = [(1, 1, NOON, "1,A,N,10\r"), (2, 1, NOON, "\r")]
    feed_log = create_literal_table(spark, rows, FEED_LOG_SCHEMA)
    assert_same_rows(
        get_valid_log_records(feed_log).select("line_id", "sales"), [(1, 10)]
    )
    assert_same_rows(get_rejected_log_records(feed_log), [(2, 1, "\r", "empty")])


@pytest.mark.parametrize("job", EXPECTED_RESULTS)
@pytest.mark.parametrize("waves", [1, 4])
def test_results_are_independent_of_batch_boundaries(folders, feed_log, job, waves):
    assert_same_rows(
        replay_feed_log(
            feed_log, get_delivery_fn(job), job, StreamRun(*folders), waves
        ),
        EXPECTED_RESULTS[job],
    )


@pytest.mark.parametrize("job", EXPECTED_RESULTS)
def test_batch_written_but_not_checkpointed_is_applied_exactly_once(
    spark, folders, feed_log, job, monkeypatch
):
    run, (first_batch, second_batch) = StreamRun(*folders), split_into_batches(
        feed_log, 2
    )
    get_delivery_fn(job)(first_batch, run.input_dir)
    job(spark, run)
    get_delivery_fn(job)(second_batch, run.input_dir)
    original_merge = MergedTable.merge

    def merge_and_crash(self, df, batch_id):
        original_merge(self, df, batch_id)
        raise ConnectionError("lost just before the checkpoint")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(MergedTable, "merge", merge_and_crash)
        job(spark, run)
    assert_same_rows(job(spark, run), EXPECTED_RESULTS[job])
