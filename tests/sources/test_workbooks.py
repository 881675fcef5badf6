import datetime
import random
from decimal import Decimal

import pytest
from pyspark.sql.types import LongType

from tallymill.sources.deliveries import read_deliveries
from tallymill.sources.literal import create_literal_table
from tallymill.sources.workbooks import Workbooks, ingest_workbooks
from tallymill.sources.xlsx_cells import CORRUPT_WORKBOOK_ERRORS, read_sheets
from tests.support.plain_xlsx import make_workbook
from tests.support.results import assert_same_rows, rows_of


def open_workbooks(spark, *contents, sheets=None):
    files_df = create_literal_table(
        spark, list(enumerate(contents)), "file_id int, content binary"
    )
    return Workbooks.open(files_df, sheets)


def read_all_rows(content):
    return [(name, list(rows)) for name, rows in read_sheets(content, lambda *_: True)]


def test_selects_sheet_by_name_or_index(spark):
    two_sheet_workbook = make_workbook(
        {"First": [["n"], [1]], "Second": [["n"], [], [2]]}
    )
    workbooks = open_workbooks(
        spark, two_sheet_workbook, make_workbook({"second": [["n"], [3]]})
    )
    for sheet in ("Second", 1):
        result = workbooks.ingest("n bigint", sheet)
        assert rows_of(result.records) == [(0, "Second", 3, 2)]
        assert rows_of(result.rejects) == [(1, "no_sheet")]


def test_cells_incompatible_with_column_type_become_null(spark):
    cells = ["2024-01-15", 45306, 1.5, 2e3, True]
    sheet = [["text", "whole", "real", "flag", "day"], *([cell] * 5 for cell in cells)]
    schema = "text string, whole bigint, real double, flag boolean, day date"
    assert rows_of(
        open_workbooks(spark, make_workbook({"Data": sheet})).values(schema)
    ) == [
        ("2024-01-15", None, None, None, datetime.date(2024, 1, 15)),
        (None, 45306, 45306.0, None, datetime.date(2024, 1, 15)),
        (None, None, 1.5, None, datetime.date(1899, 12, 31)),
        (None, 2000, 2000.0, None, datetime.date(1905, 6, 22)),
        (None, None, None, True, None),
    ]


def test_infers_merged_schema_across_files(spark, tmp_path):
    sheets = {
        "a": [["city", "units", "price", "note"], ["Oak", 1, 2]],
        "b": [
            ["city", "price", "units", None, "open"],
            [None, 0.5, 3.0, "unnamed", True],
        ],
    }
    for name, sheet in sheets.items():
        (tmp_path / f"{name}.xlsx").write_bytes(
            make_workbook({name: sheet, "Other": [["n"], [1]]})
        )
    result = ingest_workbooks(read_deliveries(spark, tmp_path))
    df = result.records.drop("file_id", "sheet", "row_no")
    assert df.schema.simpleString() == (
        "struct<city:string,price:double,units:bigint,note:double,open:boolean>"
    )
    assert_same_rows(df, [("Oak", 2.0, 1, None, None), (None, 0.5, 3, None, True)])


def test_infers_columns_from_header_only_sheet(spark):
    workbooks = open_workbooks(spark, make_workbook({"Data": [["city", "sales"]]}))
    assert workbooks.infer_schema().names == ["city", "sales"]


def test_mixed_type_column_requires_explicit_schema(spark):
    workbooks = open_workbooks(
        spark, make_workbook({"Data": [["sales"], [1], ["n/a"], [2.5]]})
    )
    assert rows_of(workbooks.column_types()) == [(1, "sales", "mixed", 1, 2, 0)]
    with pytest.raises(ValueError, match="sales.*declare a schema"):
        workbooks.infer_schema()


def test_header_applies_to_every_block_of_large_sheet(spark):
    content = make_workbook({"Data": [["skip", "n"], *([0, n] for n in range(2_500))]})
    assert_same_rows(
        open_workbooks(spark, content).values("n bigint"), [(n,) for n in range(2_500)]
    )


def test_workbook_exceeding_buffer_is_ingested_atomically(spark, monkeypatch):
    monkeypatch.setattr("tallymill.sources.workbooks._HELD_BLOCKS", 2)
    sheet = [["n"], *([n] for n in range(3_500))]
    # The last sheet of the second workbook is intentionally corrupt.
    contents = make_workbook({"Data": sheet}), make_workbook(
        {"Data": sheet, "Broken": "<row>"}
    )
    result = open_workbooks(spark, *contents).ingest("n bigint")
    assert_same_rows(result.records, [(0, "Data", n + 2, n) for n in range(3_500)])
    assert rows_of(result.rejects) == [(1, "workbook")]


def test_parses_rich_text_blank_formula_and_error_cells():
    rows_xml = (
        '<row><c t="inlineStr"><is><r><t>Ol</t></r><r><t>d_x000D_</t></r>'
        "<rPh><t>x</t></rPh></is></c>"
        '<c s="1"/><c t="str"><f>A1</f><v>Old</v></c></row>'
        '<row r="5"><c r="AA5"><f>1+1</f><v>2</v></c></row>'
        '<row><c t="e"><v>#DIV/0!</v></c></row>'
    )
    ((_, actual),) = read_all_rows(make_workbook({"Data": rows_xml}))
    assert actual == [
        (1, "t t", ["Old\r", None, "Old"]),
        (5, " " * 26 + "n", [None] * 26 + ["2"]),
        (6, " ", ["#DIV/0!"]),
    ]


@pytest.mark.parametrize("sheets", [None, ["Good"]])
def test_rejects_workbook_with_any_corrupt_sheet(spark, sheets):
    # The second sheet is intentionally corrupt.
    workbooks = open_workbooks(
        spark, make_workbook({"Good": [["n"], [1]], "Broken": "<row>"}), sheets=sheets
    )
    result = workbooks.ingest("n bigint", "Good")
    assert (rows_of(result.records), rows_of(result.rejects)) == ([], [(0, "workbook")])


def test_random_corruption_is_detected_or_leaves_rows_unchanged():
    content = make_workbook({"Data": [["city"], ["Oak"]]})
    rng = random.Random(5)
    expected = read_all_rows(content)
    for _ in range(3_000):
        corrupted = bytearray(content)
        corrupted[rng.randrange(len(content))] = rng.randrange(256)
        try:
            actual = read_all_rows(bytes(corrupted))
        except CORRUPT_WORKBOOK_ERRORS:
            continue
        assert actual == expected


def test_values_with_tiny_fractional_part_are_not_parsed_as_integers(spark):
    content = make_workbook(
        {"S": [["n"], [1e-30], [Decimal("5.0000000000000000001")], [1.5e16]]}
    )
    files_df = create_literal_table(
        spark, [(1, content)], "file_id int, content binary"
    )
    assert_same_rows(
        Workbooks.open(files_df).values("n bigint"), [(None,), (None,), (15 * 10**15,)]
    )


def test_crosstab_header_discovery_starts_at_second_column(spark):
    rows = [
        ["Report", None, "Q3"],
        ["City", "Old", "Jul", None, "Jul"],
        ["Oak", 1, 2, 3],
    ]
    files_df = create_literal_table(
        spark, [(1, make_workbook({"S": rows}))], "file_id int, content binary"
    )
    cells_df = Workbooks.open(files_df).discover_crosstab("S", LongType()).records
    assert_same_rows(
        cells_df.drop("file_id", "row_no"),
        [
            (2, "Oak", None, "Old", 1),
            (3, "Oak", "Q3", "Jul", 2),
            (5, "Oak", "Q3", "Jul", None),
        ],
    )
