import csv
import json
import math

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallymill.functions.columns import ascending, descending
from tallymill.session import session_settings
from tallymill.sinks import layout
from tallymill.sinks.files import (
    write_csv,
    write_json,
    write_json_arrays,
    write_json_envelopes,
    write_to_all,
)
from tallymill.sinks.partitioned import (
    dated_folder,
    read_partitioned,
    write_partitioned,
)
from tallymill.sources.literal import create_literal_table
from tests.support.awkward_tables import NAMES
from tests.support.results import (
    assert_same_rows,
    list_data_files,
    get_query_plan,
    rows_of,
)
from tests.support.samples import make_sample_orders, make_skewed_rows


def test_write_csv_produces_standard_csv(spark, tmp_path):
    rows = [(name, index, name) for index, name in enumerate(NAMES)]
    written_df = write_csv(
        create_literal_table(spark, rows, "a string, n int, b string"), tmp_path
    )
    assert_same_rows(written_df, [(a or None, n, b or None) for a, n, b in rows])
    records = []
    for file in list_data_files(tmp_path):
        with file.open(newline="", encoding="utf-8") as handle:
            header, *data_rows = csv.reader(handle, strict=True)
        assert header == ["a", "n", "b"]
        records += data_rows
    assert_same_rows(records, [(a or "", str(n), b or "") for a, n, b in rows])


def test_write_json_converts_non_finite_values_to_null(spark, tmp_path):
    write_json(
        create_literal_table(spark, {"x": [math.nan, -math.inf, 1.5]}, "x double"),
        tmp_path,
    )
    lines = [
        line
        for file in list_data_files(tmp_path)
        for line in file.read_text().splitlines()
    ]
    assert sorted(lines) == ['{"x":1.5}', '{"x":null}', '{"x":null}']


def test_json_array_files_are_valid_json_and_respect_max_records(spark, tmp_path):
    written_df = write_json_arrays(
        spark.range(20_000, numPartitions=1), tmp_path, max_records=15_000
    )
    assert written_df.count() == 20_000
    arrays = [json.loads(file.read_text()) for file in list_data_files(tmp_path)]
    assert sorted(map(len, arrays)) == [5_000, 15_000]
    assert sorted(record["id"] for array in arrays for record in array) == list(
        range(20_000)
    )


def test_json_envelope_contains_sorted_group_records(spark, tmp_path):
    df = create_literal_table(
        spark, [("N", "b", 1), ("N", "B", 2)], "region string, city string, sales int"
    )
    write_json_envelopes(df, tmp_path, "region")
    document = json.loads(
        "".join(file.read_text() for file in list_data_files(tmp_path))
    )
    data = [{"city": "B", "sales": 2}, {"city": "b", "sales": 1}]
    assert document == {"region": "N", "status": "success", "data": data}


def test_writes_one_json_envelope_per_line_without_collect_list(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(F, "collect_list")
    df = spark.range(3_000).selectExpr("concat('}', id % 3) AS region", "id")
    write_json_envelopes(df, tmp_path, "region")
    lines = [
        line
        for file in list_data_files(tmp_path)
        for line in file.read_text().splitlines()
    ]
    assert sorted(map(json.loads, lines), key=str) == [
        {
            "region": f"}}{n}",
            "status": "success",
            "data": [{"id": i} for i in range(n, 3_000, 3)],
        }
        for n in range(3)
    ]


def test_compaction_preserves_scan_parallelism(spark, tmp_path):
    def add_partition_id(batches):
        for batch in batches:
            yield batch.append_column(
                "task", [TaskContext.get().partitionId()] * batch.num_rows
            )

    scanned_df = spark.range(0, 60, 1, 6).mapInArrow(
        add_partition_id, "id long, task long"
    )
    written_df = layout.write_compacted_files(scanned_df, tmp_path, 2)
    assert_same_rows(written_df, [(n, n // 10) for n in range(60)])
    assert len(list_data_files(tmp_path)) == 2


def test_json_envelope_converts_nan_to_null(spark, tmp_path):
    df = create_literal_table(spark, [("N", math.nan)], "region string, sales double")
    envelopes_df = write_json_envelopes(df, tmp_path, "region")
    assert rows_of(envelopes_df.select("data.sales")) == [([None],)]


def test_all_writers_receive_the_same_rows(spark):
    nondeterministic_df = spark.range(20).select(
        F.java_method(F.lit("java.util.UUID"), F.lit("randomUUID"))
    )
    assert_same_rows(
        *write_to_all(nondeterministic_df.toDF("token"), [rows_of, rows_of])
    )


def test_stale_partitions_are_removed_even_in_dynamic_overwrite_mode(spark, tmp_path):
    orders_df = make_sample_orders(spark)
    write_partitioned(
        orders_df.withColumn("region", F.lit("Stale")), tmp_path, "region"
    )
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        partition_dirs = write_partitioned(orders_df, tmp_path, "region")
    assert partition_dirs == [
        "region=North",
        "region=South",
        "region=__HIVE_DEFAULT_PARTITION__",
    ]
    assert len(list_data_files(tmp_path)) == 3


def test_path_safe_partition_values_add_no_extra_column(spark, tmp_path):
    orders_df = make_sample_orders(spark).filter("region IS DISTINCT FROM ''")
    write_partitioned(orders_df, tmp_path, "region")
    assert sorted(spark.read.parquet(str(tmp_path)).columns) == sorted(
        orders_df.columns
    )


@pytest.mark.parametrize("rebalance", [True, False])
def test_arbitrary_string_partition_values_round_trip(spark, tmp_path, rebalance):
    values = [name for name in [*NAMES, "x" * 1999, "a\x00b", "a._COPYING_"] if name]
    df = create_literal_table(spark, list(enumerate(values)), "n int, key string")
    assert len(write_partitioned(df, tmp_path, "key", rebalance=rebalance)) == len(
        values
    )
    assert_same_rows(read_partitioned(spark, tmp_path, "key", df.schema), df)
    for value in ("007", "x" * 1999):
        partition_df = read_partitioned(spark, tmp_path, "key", df.schema, only=value)
        assert rows_of(partition_df) == [(values.index(value), value)]


def test_empty_string_shares_null_partition_but_is_filterable(spark, tmp_path):
    df = create_literal_table(
        spark, [(1, ""), (2, None), (3, "North")], "n int, key string"
    )
    assert len(write_partitioned(df, tmp_path, "key")) == 2
    assert rows_of(read_partitioned(spark, tmp_path, "key", df.schema, only="")) == [
        (1, "")
    ]
    full_df = read_partitioned(spark, tmp_path, "key", df.schema)
    assert_same_rows(full_df, [(1, None), (2, None), (3, "North")])


def test_surrogate_partition_names_are_logged(spark, tmp_path, caplog):
    df = create_literal_table(spark, [(1, "x" * 300)], "n int, key string")
    (partition_dir,) = write_partitioned(df, tmp_path, "key")
    assert (
        partition_dir.removeprefix("key=") in caplog.text and "stand-in" in caplog.text
    )


def test_date_partition_values_round_trip(spark, tmp_path):
    orders_df = make_sample_orders(spark)
    write_partitioned(orders_df, tmp_path, "order_date")
    assert_same_rows(
        read_partitioned(spark, tmp_path, "order_date", orders_df.schema), orders_df
    )


def test_reading_missing_dataset_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_partitioned(spark, tmp_path / "absent", "key", "n int, key string")


@pytest.mark.parametrize(
    "run_date", ["", "..", "2024-1-1", "20240101", "2024-02-30", "2024-01-01/.."]
)
def test_dated_folder_requires_valid_iso_date(run_date):
    assert (
        dated_folder("s3a://bucket/out/", "2024-02-29") == "s3a://bucket/out/2024-02-29"
    )
    with pytest.raises(ValueError):
        dated_folder("out", run_date)


def test_sorted_files_are_globally_ordered_by_file_name(spark, tmp_path, tight_limits):
    df = make_skewed_rows(spark)
    sort_keys = [descending("key"), ascending("value"), descending("id")]
    layout.write_sorted_files(df, tmp_path, sort_keys)
    rows_by_file = [
        pq.read_table(file).to_pylist() for file in list_data_files(tmp_path)
    ]
    expected = rows_of(df.orderBy([key.expression() for key in sort_keys]))
    assert max(map(len, rows_by_file)) < len(expected) / 3
    actual = [tuple(row.values()) for file_rows in rows_by_file for row in file_rows]
    assert actual == [
        (*row, row_number) for row_number, row in enumerate(expected, start=1)
    ]


def test_writes_sorted_files_with_default_shuffle_partitions(
    spark, tmp_path, tight_limits
):
    df = spark.range(2_000).selectExpr("id", "string(id % 3) AS key", "id % 7 AS value")
    sort_keys = [ascending("key"), descending("value"), ascending("id")]
    with session_settings(spark, {"spark.sql.shuffle.partitions": 200}):
        written_df = layout.write_sorted_files(df, tmp_path, sort_keys)
    expected = sorted(range(2_000), key=lambda n: (n % 3, -(n % 7), n))
    assert_same_rows(
        written_df.select("place", "id"), list(enumerate(expected, start=1))
    )
    assert len(list_data_files(tmp_path)) == 200


def test_clustering_writes_each_hot_key_to_its_own_file(spark, tmp_path):
    df = spark.range(200_000).select((F.col("id") % 4).alias("key"))
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": 1_000}):
        layout.write_clustered_files(df, tmp_path, 4, "key")
    keys = [
        pq.read_table(file)["key"].unique().to_pylist()
        for file in list_data_files(tmp_path)
    ]
    assert sorted(keys) == [[0], [1], [2], [3]]


@pytest.fixture
def writer_plans(monkeypatch):
    """Capture the query plans of the layout module's final Parquet writes."""
    plans, write_parquet = [], layout.write_parquet

    def capture_plan_and_write(df, folder, **options):
        plans.append(get_query_plan(df))
        return write_parquet(df, folder, **options)

    monkeypatch.setattr(layout, "write_parquet", capture_plan_and_write)
    return plans


@pytest.mark.parametrize("tasks", [1, 7])
def test_final_write_of_few_even_files_has_no_shuffle(
    spark, tmp_path, writer_plans, tasks
):
    df = spark.range(0, 1_000, 1, tasks).selectExpr("id DIV 900 AS mostly_equal")
    assert_same_rows(layout.write_even_files(df, tmp_path, 4), df)
    row_counts = [pq.read_metadata(file).num_rows for file in list_data_files(tmp_path)]
    assert row_counts == pytest.approx([250] * 4, abs=tasks - 1)
    assert "Exchange" not in writer_plans[0]


def test_distributes_rows_evenly_across_many_files(spark, tmp_path):
    df = spark.range(0, 400, 1, 1)
    assert_same_rows(layout.write_even_files(df, tmp_path, 40), df)
    assert [pq.read_metadata(file).num_rows for file in list_data_files(tmp_path)] == [
        10
    ] * 40


@pytest.mark.parametrize("keys", [0, 1, 2, 30])
def test_final_clustered_write_keeps_file_numbers_without_shuffle(
    spark, tmp_path, writer_plans, keys
):
    df = spark.range(10 * keys).selectExpr("id", "id DIV 10 AS key")
    written_df = layout.with_file_number(
        layout.write_clustered_files(df, tmp_path, 4, "key")
    )
    assert_same_rows(written_df, df.selectExpr("*", "pmod(hash(key), 4) + 1"))
    assert "Exchange" not in writer_plans[0]


def test_final_write_of_compacted_files_has_no_shuffle(spark, tmp_path, writer_plans):
    written_df = layout.write_compacted_files(spark.range(0, 60, 1, 6), tmp_path, 2)
    assert_same_rows(
        layout.with_file_number(written_df), [(n, n // 10 % 2 + 1) for n in range(60)]
    )
    assert "Exchange" not in writer_plans[0]
