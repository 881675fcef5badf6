import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from tallymill.errors import EncodingError, UnknownColumnError
from tallymill.session import get_core_count, count_scan_tasks, session_settings
from tallymill.sinks.files import write_csv
from tallymill.sources.csv_deliveries import CsvDeliveries, ingest_csv_exports
from tallymill.sources.csv_files import read_csv
from tallymill.sources.deliveries import read_deliveries
from tallymill.sources.literal import create_literal_table
from tests.support.awkward_tables import NAMES
from tests.support.results import (
    assert_same_rows,
    list_data_files,
    get_query_plan,
    rows_of,
)

SCHEMA = "city string, sales bigint"


@pytest.fixture
def folder(tmp_path):
    def write_files(**contents):
        for name, content in contents.items():
            data = content.encode() if isinstance(content, str) else content
            (tmp_path / f"{name}.csv").write_bytes(data)
        return str(tmp_path)

    return write_files


def test_infers_types_across_files_ignoring_null_markers(spark, folder):
    header = "whole,real,flag,day,mixed,unit.price\n"
    path = folder(
        a=f"\ufeff{header}1,2,True,2024-01-01,3,\n", b=f"{header}NA,.5,false,,x,N/A\n"
    )
    df = read_csv(spark, path)
    # The last column is all null and is inferred as numeric so it can be filled and summed.
    expected_types = ["bigint", "double", "boolean", "string", "string", "double"]
    assert [dtype for _, dtype in df.dtypes] == expected_types
    assert df.columns == header.strip().split(",")
    assert_same_rows(
        df,
        [(1, 2.0, True, "2024-01-01", "3", None), (None, 0.5, False, None, "x", None)],
    )


def test_header_detection_skips_empty_files(spark, folder):
    assert rows_of(read_csv(spark, folder(a="", b="city,sales\nOak,1"))) == [("Oak", 1)]


def test_special_characters_are_preserved(spark, folder):
    cities = ["\x00a", "b\uffffc", "\\d\\", "#e"]
    path = folder(a="city,sales\n" + "".join(f"{city},1\n" for city in cities))
    assert rows_of(read_csv(spark, path)) == [(city, 1) for city in cities]


def test_columns_and_null_markers_are_configurable(spark, folder):
    path = folder(a="city,sales,day\n-,1,2024-01-02\nOak ,x,missing\n")
    df = read_csv(
        spark, path, f"{SCHEMA}, day date", columns=["day", "city"], null_markers=["-"]
    )
    assert rows_of(df) == [(datetime.date(2024, 1, 2), None), (None, "Oak ")]


def test_missing_path_or_unknown_column_raises(spark, folder):
    path = folder(a="city,sales\n")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_csv(spark, f"{path}/absent", SCHEMA)
    with pytest.raises(UnknownColumnError, match="price"):
        read_csv(spark, path, columns=["price"])


@pytest.mark.parametrize("head", [None, 1])
def test_file_with_no_matching_columns_raises(spark, folder, head):
    path = folder(a="city,sales\nOak,1\n", b="Sales,City\n2,Elm\n")
    with pytest.raises(ValueError, match="b.csv"):
        read_csv(spark, path, SCHEMA, head=head).collect()


@pytest.mark.parametrize("head", [None, 9])
def test_readers_agree_on_extra_fields_reordered_columns_and_unbalanced_quotes(
    spark, folder, tmp_path_factory, head
):
    # The lines are intentionally malformed.
    path = folder(
        a=f'id,city,sales\nA1,Oak,1{"," * 25_000}\n"A2,Elm,2\n"A3,"Ash, East",3\nA"4,Fir",4\n',
        b='\ufeffsales,"city"\r\n5,"Yew ""Y"""\r\nsales,"city"\r\n',
        c="city\nBay,6",
    )
    expected = [("Oak", 1), ("Elm", 2), ("Ash, East", 3), ('Fir"', 4), ('Yew "Y"', 5)]
    expected += [("city", None), ("Bay", None)]
    assert_same_rows(read_csv(spark, path, SCHEMA, head=head), expected)

    deliveries = CsvDeliveries(read_deliveries(spark, path))
    bundle_dir = tmp_path_factory.mktemp("b")
    assert_same_rows(
        deliveries.ingest(SCHEMA, head=head).records.select("city", "sales"), expected
    )
    deliveries.write_bundles(bundle_dir, ["id", "city", "sales"])
    assert_same_rows(read_csv(spark, bundle_dir, SCHEMA), expected)


def test_files_with_different_headers_are_split_without_shuffle(spark, folder):
    path = folder(
        a="city,sales\n" + "".join(f"a{n},{n}\n" for n in range(300)),
        b="sales,note,city\n" + "".join(f"{n},x,b{n}\n" for n in range(300)),
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        df = read_csv(spark, path)
        assert count_scan_tasks(df) > 8
        assert "Exchange hashpartitioning" not in get_query_plan(df, "simple")
        expected = [
            row for n in range(300) for row in [(f"a{n}", n, None), (f"b{n}", n, "x")]
        ]
        assert_same_rows(df, expected)


def test_ingest_rejects_file_with_no_matching_columns(spark, folder):
    result = CsvDeliveries(
        read_deliveries(spark, folder(a="City,Sales\nOak,1\n"))
    ).ingest(SCHEMA)
    assert (rows_of(result.records), rows_of(result.rejects)) == (
        [],
        [("a.csv", "unknown_header")],
    )


def test_csv_export_round_trips(spark, tmp_path):
    names = [*NAMES, '"\n' * 50_000] + ["Oak"] * 30_000
    rows = [(name or None, index) for index, name in enumerate(names)]
    write_csv(create_literal_table(spark, rows, SCHEMA).coalesce(1), tmp_path)
    df = ingest_csv_exports(read_deliveries(spark, tmp_path), SCHEMA).records
    assert_same_rows(df.select("city", "sales"), rows)


@pytest.mark.parametrize("head", [None, 1])
def test_latin_1_requires_explicit_encoding(spark, folder, head):
    path = folder(a="city,sales\nSão Tomé,1\n".encode("latin-1"))
    assert rows_of(read_csv(spark, path, encoding="Latin-1", head=head)) == [
        ("São Tomé", 1)
    ]
    with pytest.raises(EncodingError, match="a.csv"):
        read_csv(spark, path, head=head)


def test_skip_rows_and_head_apply_per_file_across_splits(spark, folder):
    records = {
        name: [(f"{name}, {index}", index) for index in range(400)] for name in "abc"
    }
    lines = {
        name: [f'"{city}",{sales}\n' for city, sales in rows]
        for name, rows in records.items()
    }
    path = folder(
        **{name: "Title,1\n\ncity,sales\n\n" + "".join(lines[name]) for name in lines}
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        full_df = read_csv(spark, path, skip_rows=2)
        assert_same_rows(full_df, [row for rows in records.values() for row in rows])
        head_df = read_csv(
            spark, path, SCHEMA, skip_rows=2, head=150, file_column="file"
        )
        assert_same_rows(
            head_df, [(f"{n}.csv", *row) for n in records for row in records[n][:150]]
        )


def test_skips_preambles_across_arrow_batches_without_shuffle(spark, folder):
    preamble = "Oak,1\n\nOak,1\ncity,sales\n"
    path = folder(
        a=f"{preamble}Oak,1\nElm,2\n", b=preamble, c="Ash,9\n", d=f"{preamble}Fir,3"
    )
    single_task_small_batch_conf = {
        "spark.sql.files.minPartitionNum": 1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 3,
    }
    with session_settings(spark, single_task_small_batch_conf):
        df = read_csv(spark, path, SCHEMA, skip_rows=3)
        assert_same_rows(df, [("Oak", 1), ("Elm", 2), ("Fir", 3)])
        assert "Exchange" not in get_query_plan(df)


def test_skip_rows_tolerates_invalid_bytes_when_encoding_check_is_disabled(
    spark, folder
):
    path = folder(a=b"Caf\xe9\ncity,sales\nK\xf6ln,1\n")
    df = read_csv(
        spark, path, SCHEMA, columns=["sales"], skip_rows=1, check_encoding=False
    )
    assert rows_of(df) == [(1,)]


def test_preamble_exceeding_first_split_raises(spark, folder):
    path = folder(a="a long line of the preamble\n" * 20 + "city,sales\nOak,1\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 100}):
        with pytest.raises(PySparkException, match="first split"):
            read_csv(spark, path, SCHEMA, skip_rows=20).collect()


def test_ingest_resolves_columns_from_each_file_header(spark, folder):
    path = folder(
        a="city,sales\nOak,1\n", b='note,"sales",city\nx,2,Elm\n', c="city\nAsh,3\n"
    )
    df = CsvDeliveries(read_deliveries(spark, path)).ingest(SCHEMA).records
    assert_same_rows(
        df, [("a.csv", 1, "Oak", 1), ("b.csv", 1, "Elm", 2), ("c.csv", 1, "Ash", None)]
    )


def test_rejected_files_are_reported_and_logged(
    spark, folder, tmp_path_factory, caplog
):
    # The second file is intentionally corrupt.
    path = folder(good="city,sales\nOak,1\n", bad=b"city,sales\nElm,2\n\xff")
    rejects_dir = str(tmp_path_factory.mktemp("rejects"))
    df = (
        CsvDeliveries(read_deliveries(spark, path))
        .ingest(SCHEMA)
        .report_to(rejects_dir)
    )
    assert rows_of(df) == [("good.csv", 1, "Oak", 1)]
    assert rows_of(spark.read.parquet(rejects_dir)) == [("bad.csv", "encoding")]
    assert rejects_dir in caplog.text


def test_quoted_line_breaks_require_multiline(spark, folder):
    path = folder(a='city,sales\r\n"Oak\nEnd",1\r\nElm,NA\r\n')
    assert rows_of(read_csv(spark, path, multiline=True)) == [
        ("Oak\nEnd", 1),
        ("Elm", None),
    ]
    with pytest.raises(ValueError, match="one record per line"):
        read_csv(spark, path, multiline=True, head=1)


def test_bundles_contain_all_records_with_one_header_per_file(spark, tmp_path):
    cities = {
        f'shop "{shop}", north': [f"{shop}, {n}" for n in range(shop)]
        for shop in range(20)
    }
    file_contents = [
        (
            name,
            "Export\r\ncity,sales\r\n"
            + "".join(f'"{city}",7\r\n\r\n' for city in shop_cities),
        )
        for name, shop_cities in cities.items()
    ]
    files_df = create_literal_table(
        spark, file_contents, "file_id string, content string"
    ).repartition(3)
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": 5}):
        CsvDeliveries(files_df, skip_rows=1).write_bundles(
            tmp_path, ["city", "sales"], tagged=True
        )
    assert len(list_data_files(tmp_path)) == 3
    expected = [
        (name, city, 7) for name, shop_cities in cities.items() for city in shop_cities
    ]
    assert_same_rows(read_csv(spark, tmp_path), expected)


def test_bundling_file_with_no_matching_columns_raises(spark, tmp_path):
    files_df = create_literal_table(
        spark, [(12, "Sales,City\n2,Elm\n")], "file_id int, content string"
    )
    with pytest.raises((Py4JJavaError, PySparkException), match="in file 12"):
        CsvDeliveries(files_df).write_bundles(tmp_path, ["city", "sales"])


@pytest.mark.parametrize("tasks_per_core", [1, 16])
def test_ingest_repartitions_only_inputs_with_few_partitions(
    spark, tight_limits, tasks_per_core
):
    num_tasks = tasks_per_core * get_core_count(spark)
    content = F.lit("city,sales\n" + "Oak,1\n" * 10)
    files_df = (
        spark.range(5, numPartitions=num_tasks)
        .select("id", content)
        .toDF("file_id", "content")
    )
    df = CsvDeliveries(files_df).ingest(SCHEMA).records
    assert ("Exchange" in get_query_plan(df)) == (tasks_per_core == 1)
    assert_same_rows(
        df, [(file_id, n, "Oak", 1) for file_id in range(5) for n in range(1, 11)]
    )
