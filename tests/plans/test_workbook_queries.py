"""Test the workbook queries against a pure Python reference reader."""

import json
from collections import Counter, defaultdict

from tallymill.plans.ingest import queries
from tallymill.plans.statements import statement
from tests.support.plain_xlsx import read_workbook
from tests.support.results import assert_same_rows, run_sql, read_table_rows

HALF_YEAR_HEADERS = [
    ("Q1", "Jan"),
    ("Q1", "Feb"),
    ("Q1", "Mar"),
    ("Q2", "Apr"),
    ("Q2", "May"),
    ("Q2", "Jun"),
]


def workbooks(data_dir, table="sales_workbooks"):
    return {
        file_id: read_workbook(content)
        for file_id, content in read_table_rows(data_dir, table)
    }


def whole_number(cell):
    return int(cell) if type(cell) in (int, float) and cell == int(cell) else None


def parse_outlet_rows(sheet):
    """Return (row_no, city, sales, region, active) for each data row of a sheet."""
    rows = []
    for row_no, cells in sheet.items():
        row_dict = {
            name: cells.get(letter) for letter, name in sheet.get(1, {}).items()
        }
        city, sales, region, active = map(
            row_dict.get, ("city", "sales", "region", "active")
        )
        rows.append(
            (
                row_no,
                city,
                whole_number(sales),
                region,
                active if type(active) is bool else None,
            )
        )
    return [row for row in rows if row[0] > 1]


def iter_sheets(data_dir):
    for file_id, sheets in workbooks(data_dir).items():
        for sheet_idx, (name, sheet) in enumerate((sheets or {}).items()):
            yield file_id, sheet_idx, name, parse_outlet_rows(sheet)


def test_reads_all_sheets(spark, data_dir):
    expected = [
        (file_id, name, *row)
        for file_id, _, name, rows in iter_sheets(data_dir)
        for row in rows
    ]
    assert_same_rows(queries.workbook_all_sheets(spark, data_dir), expected)


def test_selects_sheet_by_name_and_by_position(spark, data_dir):
    expected = [
        (selector, file_id, *row)
        for file_id, sheet_idx, name, rows in iter_sheets(data_dir)
        for selector, is_selected in {
            "name": name == "Sales",
            "position": sheet_idx == 0,
        }.items()
        for row in rows
        if is_selected
    ]
    assert_same_rows(queries.workbook_scan_sheet(spark, data_dir), expected)


def test_header_discovery_finds_all_periods(spark, data_dir):
    expected = []
    for file_id, sheets in workbooks(data_dir, "quarterly_workbooks").items():
        sheet = (sheets or {}).get("Quarterly", {})
        for letter, month in sheet.get(2, {}).items():
            quarters = [
                text
                for start, text in sheet.get(1, {}).items()
                if "B" <= start <= letter
            ]
            quarter = quarters[-1] if quarters else None
            column_no = ord(letter) - ord("A") + 1
            for row_no, row in sheet.items():
                cells = row.get("A"), quarter, month, whole_number(row.get(letter))
                if row_no > 2 and column_no > 1:
                    expected.append((file_id, row_no, column_no, *cells))
    assert_same_rows(queries.crosstab_header_discovery(spark, data_dir), expected)


def test_infers_column_types(spark, data_dir):
    column_values = defaultdict(list)
    positions = defaultdict(list)
    for sheets in filter(None, workbooks(data_dir).values()):
        for sheet in sheets.values():
            for letter, name in sheet.pop(1, {}).items():
                column_values[name] += [
                    row[letter] for row in sheet.values() if letter in row
                ]
                positions[name].append(ord(letter) - ord("A") + 1)

    expected = []
    for name, values in column_values.items():
        py_types = Counter(map(type, values))
        numeric_type = "double" if None in map(whole_number, values) else "bigint"
        counts = {
            "string": py_types[str],
            numeric_type: py_types[int] + py_types[float],
            "boolean": py_types[bool],
        }
        inferred_type = next(
            (dtype for dtype in counts if counts[dtype] == len(values)), "mixed"
        )
        expected.append(
            (
                min(positions[name]),
                name,
                inferred_type if values else "empty",
                *counts.values(),
            )
        )
    assert_same_rows(queries.workbook_column_types(spark, data_dir), expected)


def test_backup_reconciliation(spark, data_dir):
    expected = []
    for file_id, sheets in workbooks(data_dir).items():
        if sheets and {"Sales", "Backup"} <= set(sheets):
            sales, backup = (
                Counter(r[1:] for r in parse_outlet_rows(sheets[n]))
                for n in ("Sales", "Backup")
            )
            multisets = sales, backup, sales - backup, backup - sales
            expected.append((file_id, *(multiset.total() for multiset in multisets)))
    assert_same_rows(queries.workbook_backup_reconcile(spark, data_dir), expected)


def test_unpivots_quarterly_crosstabs(spark, data_dir):
    expected = []
    for file_id, sheets in workbooks(data_dir, "quarterly_workbooks").items():
        sheet = (sheets or {}).get("Quarterly", {})
        quarters, column_by_header = sheet.get(1, {}), {}
        for letter, month in sheet.get(2, {}).items():
            column_by_header[
                quarters[max(start for start in quarters if start <= letter)], month
            ] = letter
        expected += [
            (
                file_id,
                cells.get("A"),
                whole_number(cells.get(column_by_header.get(header))),
                *header,
            )
            for row_no, cells in sheet.items()
            for header in HALF_YEAR_HEADERS
            if row_no > 2
        ]
    assert_same_rows(queries.quarterly_workbooks_to_long(spark, data_dir), expected)


def test_aggregates_city_sales_from_all_sources(spark, data_dir):
    query_by_source = {
        "sales_csv_files": "csv_scan",
        "city_json_files": "json_scan",
        "api_responses": "api_envelope_ingest",
    }
    rows_by_source = {
        source: run_sql(data_dir, f"SELECT city, sales FROM ({statement(name)})")[1]
        for source, name in query_by_source.items()
    }
    rows_by_source["sales_workbooks"] = [
        row[1:3]
        for _, _, name, rows in iter_sheets(data_dir)
        for row in rows
        if name == "Sales"
    ]
    counts, sums = Counter(), Counter()
    for source, rows in rows_by_source.items():
        for city, sales in rows:
            counts[source, city] += 1
            sums[source, city] += sales or 0
    expected = [(*key, counts[key], sums[key]) for key in counts if key[1]]
    assert_same_rows(queries.city_sales_all_sources(spark, data_dir), expected)


def test_reports_unreadable_files(spark, data_dir):
    def try_parse(parse, *args):
        try:
            return parse(*args)
        except ValueError:
            return None

    expected = [
        ("legacy_csv_files", file_id, "encoding")
        for file_id, encoding, _, content in read_table_rows(
            data_dir, "legacy_csv_files"
        )
        if encoding.lower() not in ("utf-8", "latin-1")
        or try_parse(content.decode, encoding) is None
    ]
    for table, expected_type in {
        "city_json_files": list,
        "api_responses": dict,
    }.items():
        parsed = {
            file_id: try_parse(json.loads, text)
            for file_id, text in read_table_rows(data_dir, table)
        }
        expected += [
            (table, file_id, "json")
            for file_id in parsed
            if type(parsed[file_id]) is not expected_type
        ]
    for table, sheet_name in {
        "sales_workbooks": "Sales",
        "quarterly_workbooks": "Quarterly",
    }.items():
        for file_id, sheets in workbooks(data_dir, table).items():
            if sheets is None or sheet_name not in sheets:
                expected.append(
                    (table, file_id, "workbook" if sheets is None else "no_sheet")
                )
    assert_same_rows(queries.unreadable_files(spark, data_dir), expected)
