import datetime
import math
import zipfile
from decimal import Decimal
from xml.dom import minidom

import pytest

from tallymill.sinks.workbooks import write_workbook_parts, write_workbooks
from tallymill.sources.literal import create_literal_table
from tests.support.awkward_tables import NAMES
from tests.support.plain_xlsx import read_workbook
from tests.support.results import assert_same_rows

TOTALS_SCHEMA = "region string, city string, sales bigint"


def list_workbook_files(folder):
    return sorted((folder / "xlsx").iterdir())


def test_writes_one_workbook_per_group_with_all_sheets(spark, tmp_path):
    totals_df = create_literal_table(
        spark, [("N", "b", 1), ("N", "a", None), ("S", "c", 3)], TOTALS_SCHEMA
    )
    notes_df = create_literal_table(
        spark, [("S", "c", True)], "region string, city string, open boolean"
    )
    write_workbooks({"Notes": notes_df, "Sales": totals_df}, tmp_path, "region", "city")
    north, south = (
        read_workbook(file.read_bytes()) for file in list_workbook_files(tmp_path)
    )
    assert list(north.items()) == [
        ("Notes", {1: {"A": "city", "B": "open"}}),
        (
            "Sales",
            {1: {"A": "city", "B": "sales"}, 2: {"A": "a"}, 3: {"A": "b", "B": 1}},
        ),
    ]
    assert south["Notes"][2] == {"A": "c", "B": True}


def test_rerun_overwrites_output_with_one_file_per_group(spark, tmp_path):
    write_workbooks(
        {"Sales": create_literal_table(spark, [("Gone", "a", 1)], TOTALS_SCHEMA)},
        tmp_path,
        "region",
    )
    totals_df = create_literal_table(
        spark, [(name, name, 1) for name in NAMES], TOTALS_SCHEMA
    )
    for _ in range(2):
        export = write_workbooks({"Sales": totals_df}, tmp_path, "region")
        assert len(list_workbook_files(tmp_path)) == len(NAMES)
    written_df = export.with_keys(export.open().ingest("city string").records)
    assert_same_rows(
        written_df.select("region", "city"), [(name, name or None) for name in NAMES]
    )


def test_struct_columns_become_merged_headers(spark, tmp_path):
    schema = "year int, city string, Q1 struct<Jan: int, Feb: int>, Q2 struct<Apr: int>"
    write_workbooks(
        {"Q": create_literal_table(spark, [(2024, "a", (1, None), (3,))], schema)},
        tmp_path,
        "year",
    )
    (file,) = list_workbook_files(tmp_path)
    assert read_workbook(file.read_bytes())["Q"] == {
        1: {"B": "Q1", "D": "Q2"},
        2: {"A": "city", "B": "Jan", "C": "Feb", "D": "Apr"},
        3: {"A": "a", "B": 1, "D": 3},
    }
    with zipfile.ZipFile(file) as archive:
        parts = {
            name: minidom.parseString(archive.read(name)) for name in archive.namelist()
        }
    merged_cells = parts["xl/worksheets/sheet1.xml"].getElementsByTagName("mergeCell")
    declared_parts = parts["[Content_Types].xml"].getElementsByTagName("Override")
    assert [cell.getAttribute("ref") for cell in merged_cells] == ["B1:C1"]
    assert all(
        part.getAttribute("PartName").lstrip("/") in parts for part in declared_parts
    )


@pytest.mark.parametrize(
    ("count", "tabs"), [(6, ["S", "S (2)"]), (7, ["S", "S (2)", "S (3)"])]
)
def test_rows_over_limit_overflow_to_additional_sheets(
    spark, tmp_path, caplog, count, tabs
):
    totals_df = create_literal_table(
        spark, [("N", f"city {n}", n) for n in range(count)], TOTALS_SCHEMA
    )
    export = write_workbooks(
        {"S": totals_df}, tmp_path, "region", "sales", max_sheet_rows=4
    )
    assert list(read_workbook(list_workbook_files(tmp_path)[0].read_bytes())) == tabs
    assert export.manifest.first()["tabs"] == tabs
    assert "1 workbooks" in caplog.text
    assert_same_rows(
        export.open().values("city string, sales bigint"), totals_df.drop("region")
    )


def test_large_partition_is_split_into_multiple_workbooks(spark, tmp_path):
    written_df = write_workbook_parts(
        spark.range(70_000, numPartitions=1), tmp_path, "Numbers"
    )
    assert len(list_workbook_files(tmp_path)) == 2
    assert_same_rows(written_df, [(n,) for n in range(70_000)])


def test_round_trip_preserves_data_types(spark, tmp_path):
    schema = "part int, whole bigint, real double, money decimal(18,2), day date, flag boolean"
    row = (
        1,
        2**63 - 1,
        1e-7,
        Decimal("9999999999999999.99"),
        datetime.date(2024, 2, 29),
        False,
    )
    df = create_literal_table(spark, [row, (1, 0, math.nan, None, None, None)], schema)
    export = write_workbooks({"S": df}, tmp_path / "with space", "part")
    written_df = export.open().values(df.drop("part").schema)
    assert_same_rows(written_df, [row[1:], (0, None, None, None, None)])


def test_invalid_sheet_name_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="not a valid sheet name"):
        write_workbooks(
            {"a/b": create_literal_table(spark, [], TOTALS_SCHEMA)}, tmp_path, "region"
        )
