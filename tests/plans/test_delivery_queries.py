"""Test the multi-line CSV and schemaless JSON queries against pure Python reference parsers."""

import csv
import datetime
import io
import json
import re
from collections import defaultdict
from decimal import Decimal

from tallymill.plans.catalog import QUERIES
from tests.plans.shapes import assert_schema_and_unique_key
from tests.support.results import assert_same_rows, rows_of, read_table_rows

EOF_SENTINEL = "\0end of file"
MONEY_FORMAT = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", Decimal
ORDER_COLUMNS = {
    "order_id": (r"[+-]?[0-9]{1,18}", int),
    **dict.fromkeys(["customer", "region", "category"], (r"(?s).+", str)),
    "sales": MONEY_FORMAT,
    "profit": MONEY_FORMAT,
    "order_date": (r"\d{4}-\d\d-\d\d", datetime.date.fromisoformat),
}
JSON_TYPE_NAMES = {
    int: "bigint",
    float: "double",
    bool: "boolean",
    dict: "struct",
    list: "array",
}


def parse_field(text, pattern, convert):
    try:
        return convert(text) if re.fullmatch(pattern, text) else None
    except ValueError:
        return None


def read_orders(text):
    """Parse CSV text into a list of orders, or return the reason the file is rejected."""
    lines = io.StringIO(text.removeprefix("\ufeff") + "\n" + EOF_SENTINEL, newline="\n")
    *records, last_record = filter(None, csv.reader(lines))
    if last_record != [EOF_SENTINEL]:
        return "cut_short"
    if not records:
        return "empty"
    if ORDER_COLUMNS.keys().isdisjoint(records[0]):
        return "unknown_header"
    row_dicts = (
        dict(reversed(list(zip(records[0], record)))) for record in records[1:]
    )
    return [
        [
            parse_field(fields.get(name, ""), *rule)
            for name, rule in ORDER_COLUMNS.items()
        ]
        for fields in row_dicts
    ]


def assert_result(spark, data_dir, query_name, expected):
    result = QUERIES[query_name](spark, data_dir)
    rows = rows_of(result)
    assert_same_rows(rows, expected)
    assert_schema_and_unique_key(query_name, result.dtypes, rows)


def test_csv_scan_parses_multiline_records(spark, data_dir):
    expected = [
        (
            file_id,
            record_no,
            *(float(cell) if type(cell) is Decimal else cell for cell in order),
        )
        for file_id, text in read_table_rows(data_dir, "order_csv_files")
        if isinstance(orders := read_orders(text), list)
        for record_no, order in enumerate(orders, start=1)
    ]
    assert_result(spark, data_dir, "csv_scan_multiline", expected)


def test_incremental_ingestion_reports_status_per_file(spark, data_dir):
    first_id_by_content, expected = {}, []
    for file_id, text in sorted(read_table_rows(data_dir, "order_csv_files")):
        orders = read_orders(text)
        if isinstance(orders, str):
            expected.append((file_id, orders, None, 0, None))
        elif first_id_by_content.setdefault(text, file_id) != file_id:
            expected.append((file_id, "resent", first_id_by_content[text], 0, None))
        else:
            sales = [order[4] for order in orders if order[4] is not None]
            total = float(sum(sales)) if sales else None
            expected.append((file_id, "loaded", None, len(orders), total))
    assert_result(spark, data_dir, "incremental_order_intake", expected)


def test_infers_json_column_types(spark, data_dir):
    records = []
    for _, text in read_table_rows(data_dir, "city_json_files"):
        try:
            elements = json.loads(text)
        except ValueError:
            continue
        if type(elements) is list:
            records += [element for element in elements if type(element) is dict]
    field_types = defaultdict(list)
    for name, value in (field for record in records for field in record.items()):
        field_types[name] += (
            [] if value is None else [JSON_TYPE_NAMES.get(type(value), "string")]
        )

    def infer_type(distinct_types):
        if len(distinct_types) < 2:
            return min(distinct_types, default="empty")
        return "double" if distinct_types == {"bigint", "double"} else "string"

    expected = [
        (name, infer_type(set(types)), len(types), len(records) - len(types))
        for name, types in field_types.items()
    ]
    assert_result(spark, data_dir, "json_infer_types", expected)
