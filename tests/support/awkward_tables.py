"""Small synthetic versions of the wholesaler's tables, designed to cover edge cases.

Corrupt files and malformed lines are intentional. The data is skewed: one customer and one region
account for over a third of the orders.
"""

import datetime
import json
import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.plain_xlsx import make_workbook

# Names that fit on a single line in every file format.
SINGLE_LINE_NAMES = [
    *(
        None,
        "",
        " ",
        "Brelvale",
        "brelvale",
        "Brelvale ",
        " Brelvale",
        "NA",
        "null",
        "-",
        "0",
    ),
    *(
        "007",
        "a,b",
        'say "hi"',
        '"',
        '""',
        ",",
        "back\\slash\\",
        "a/b",
        "a & <b>",
        "100%",
        "a=b",
    ),
    *("a+b", "#1", "..", "Café", "Cafe\u0301", "東京", "\U0001f600", "￥", "_"),
    *(
        "Home_Garden_Tools",
        "Clearance_",
        "__HIVE_DEFAULT_PARTITION__",
        "x" * 2000,
        "é/" * 60,
    ),
]
NAMES = [
    *SINGLE_LINE_NAMES,
    "two\nlines",
    "cr\rhere",
    "crlf\r\n",
    "\x01\x1f",
    "_x0041_",
    "\ufeffmark",
]
AMOUNTS = [
    None,
    "0",
    "0.01",
    "-0.01",
    "2.01",
    "200",
    "200",
    "-200",
    "800",
    "1000",
    "1000.01",
]
NUMBER_FIELDS = [
    *(
        "12",
        "-3",
        "+7",
        "007",
        "0",
        "1.5",
        "2.0",
        ".5",
        "5.",
        "1e3",
        "1.25E+3",
        "1e999",
    ),
    *(" 4", "4 "),
    *(
        "1,250",
        "15%",
        "1d",
        "0x10",
        "inf",
        "Infinity",
        "NaN",
        "N/A",
        "missing",
        "-",
        "--",
        "",
    ),
    *("3000000000", "9223372036854775808", "٣"),
]
DATE_FIELDS = [
    "2023-01-31",
    "2024-02-29",
    "2023-02-30",
    "2023-1-5",
    "2023",
    "2023-01-31 ",
    "NA",
    "",
]
SHOP_HEADER = "order_id,city,region,category,sales,units,discount,profit,order_date"
OUTLET_HEADER = ["city", "sales", "region", "active"]
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep"]

_ID = pa.int64()
_TEXT = pa.string()
_MONEY = pa.decimal128(18, 2)
_ORDER_FIELDS = dict(
    order_id=_ID,
    customer=_TEXT,
    region=_TEXT,
    category=_TEXT,
    sales=_MONEY,
    profit=_MONEY,
)
_ORDER_FIELDS["order_date"] = pa.date32()
ARROW_SCHEMAS = {
    "sales_orders": _ORDER_FIELDS,
    "order_snapshots": dict(snapshot_date=pa.date32(), **_ORDER_FIELDS),
    "region_targets": dict(region=_TEXT, target=pa.float64()),
    "city_orders": {
        **dict.fromkeys(["order_id", "city", "region", "category"], _TEXT),
        **dict(sales=_ID, units=_ID, discount=pa.float64(), profit=pa.float64()),
        "order_date": pa.date32(),
    },
    "city_crosstab": dict(
        city=_TEXT,
        q1=pa.struct(dict.fromkeys(["jan", "feb", "mar"], _ID)),
        q2=pa.struct(dict.fromkeys(["apr", "may", "jun"], _ID)),
    ),
    "order_feed": dict(
        line_id=_ID, file_id=_ID, written_at=pa.timestamp("us"), raw_line=_TEXT
    ),
    "sales_csv_files": dict(file_id=_ID, file_text=_TEXT),
    "legacy_csv_files": dict(
        file_id=_ID,
        declared_encoding=_TEXT,
        skip_rows=pa.int32(),
        file_bytes=pa.binary(),
    ),
    "city_json_files": dict(file_id=_ID, file_text=_TEXT),
    "api_responses": dict(response_id=_ID, body=_TEXT),
    "sales_workbooks": dict(file_id=_ID, file_bytes=pa.binary()),
    "quarterly_workbooks": dict(file_id=_ID, file_bytes=pa.binary()),
    "order_csv_files": dict(file_id=_ID, file_text=_TEXT),
    "lineitem": {
        **dict(l_orderkey=_ID, l_partkey=_ID, l_linenumber=pa.int32()),
        **dict(l_extendedprice=pa.float64(), l_discount=pa.float64()),
    },
    "orders": dict(o_orderkey=_ID, o_custkey=_ID, o_orderdate=pa.timestamp("us")),
    "customer": dict(c_custkey=_ID, c_name=_TEXT, c_nationkey=pa.int32()),
    "nation": dict(n_nationkey=pa.int32(), n_regionkey=pa.int32()),
    "region": dict(r_regionkey=pa.int32(), r_name=_TEXT),
    "part": dict(p_partkey=_ID, p_type=_TEXT),
}


def write(folder, tables):
    """Write a ``{table name: rows}`` mapping as Parquet files and return the directory path."""
    for name, rows in tables.items():
        schema = pa.schema(ARROW_SCHEMAS[name])
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def build_tables(seed=7):
    """Generate the rows for every table, keyed by table name."""
    rng = random.Random(seed)
    order_ids = [-5, 0, 2**62, *rng.sample(range(10**10, 10**10 + 5000), 400)]
    return {
        "sales_orders": [_make_order(rng, order_id) for order_id in order_ids]
        + _make_tied_orders(),
        "order_snapshots": _make_snapshots(rng),
        "region_targets": [
            ("Brelvale", 5000.0),
            ("a/b", 0.0),
            ("007", None),
            ("Nowhere", 1.0),
        ],
        "city_orders": _with_duplicates(
            [_make_shop_record(rng) for _ in range(300)] + [(None,) * 9]
        ),
        "city_crosstab": _with_duplicates([_make_crosstab_row(rng) for _ in range(60)]),
        "order_feed": _make_feed_log(rng),
        "sales_csv_files": _with_file_ids(_make_sales_files(rng)),
        "legacy_csv_files": [
            (file_id, *file) for file_id, file in enumerate(_make_branch_exports(rng))
        ],
        "city_json_files": _with_file_ids(_make_json_arrays(rng)),
        "api_responses": _with_file_ids(_make_json_envelopes(rng)),
        "sales_workbooks": _with_file_ids(_make_sales_workbooks(rng)),
        "quarterly_workbooks": _with_file_ids(_make_quarterly_workbooks(rng)),
        "order_csv_files": _with_file_ids(_make_order_exports(rng)),
        **_make_tpch_tables(rng),
    }


def _with_file_ids(files):
    return list(enumerate(files, start=-1))


def _with_duplicates(rows):
    return rows + rows[-len(rows) // 5 :]


def _random_name(rng, hot_key, names=NAMES):
    return hot_key if rng.random() < 0.4 else rng.choice(names)


def _random_amount(rng):
    if rng.random() < 0.5:
        return Decimal(rng.randint(-5_000, 300_000)) / 100
    text = rng.choice(AMOUNTS)
    return text and Decimal(text)


def _random_date(rng):
    day = datetime.date(2022, 11, 1) + datetime.timedelta(rng.randint(0, 425))
    return rng.choice([None, datetime.date(2023, 3, 1), day, day, day])


def _make_order(rng, order_id):
    names = (
        _random_name(rng, None),
        _random_name(rng, "Brelvale"),
        _random_name(rng, "Toys"),
    )
    return order_id, *names, _random_amount(rng), _random_amount(rng), _random_date(rng)


def _make_tied_orders():
    """Build orders with null sales in one region, and tied sales and rounding-tie margins in another."""
    sales_by_region = {"Unpriced": None, "Level": Decimal(200)}
    profits = [
        Decimal("2.01"),
        Decimal("-2.01"),
        Decimal("90000.01"),
        Decimal("90000.01"),
    ]
    cases = [
        (region, sales, profit)
        for region, sales in sales_by_region.items()
        for profit in profits
    ]
    return [
        (order_id, f"buyer {order_id}", region, region, sales, profit, None)
        for order_id, (region, sales, profit) in enumerate(cases, start=1)
    ]


def _make_snapshots(rng):
    rows, current_orders = [], [
        _make_order(rng, rng.choice([7, order_id])) for order_id in range(30)
    ]
    for day in (1, 2, 4, 9):
        snapshot_date = datetime.date(2024, 1, day)
        null_key_orders = [_make_order(rng, None)] * 2 if day in (2, 9) else []
        rows += [
            (snapshot_date, *order)
            for order in current_orders
            + null_key_orders
            + rng.sample(current_orders, 3)
        ]
        current_orders = rng.sample(current_orders, 25) + [
            _make_order(rng, rng.randint(0, 40)) for _ in range(6)
        ]
    return rows


def _make_shop_record(rng):
    return (
        rng.choice([None, "", f"S{rng.randint(1, 99)}"]),
        *(_random_name(rng, hot_key) for hot_key in ("Port", "Brelvale", "Toys")),
        rng.choice(
            [None, 0, 100, 100, 2**33, rng.randint(-50, 900), rng.randint(-50, 900)]
        ),
        rng.choice([None, -1, 0, 1, 12]),
        rng.choice([None, float("nan"), float("inf"), -1.0, 0.0, 0.1, 0.25, 1.0, 15.0]),
        rng.choice([None, float("nan"), 0.0, rng.randint(-900, 9000) / 100]),
        _random_date(rng),
    )


def _make_crosstab_row(rng):
    def make_quarter():
        cells = tuple(rng.choice([None, 0, -4, 90, 2**34]) for _ in range(3))
        return rng.choice([None, cells, cells])

    return _random_name(rng, "Port"), make_quarter(), make_quarter()


def _make_csv_line(rng, fields):
    """Build a CSV line, sometimes with missing fields, an extra field or unnecessary quoting."""

    def quote_field(field):
        should_quote = any(char in field for char in '",\r\n') or rng.random() < 0.1
        return '"' + field.replace('"', '""') + '"' if should_quote else field

    field_count = rng.choice([*[len(fields)] * 8, 2, len(fields) - 1, len(fields) + 1])
    return ",".join(
        quote_field(field or "") for field in [*fields, "extra"][:field_count]
    )


def _make_csv_text(rng, record_count, names=SINGLE_LINE_NAMES):
    lines = [SHOP_HEADER]
    for _ in range(record_count):
        text_fields = [_random_name(rng, "Brelvale", names) for _ in range(4)]
        fields = [
            *text_fields,
            *rng.choices(NUMBER_FIELDS, k=4),
            rng.choice(DATE_FIELDS),
        ]
        lines += [_make_csv_line(rng, fields), *rng.choice([[], [], [], [""]])]
    line_ending = rng.choice(["\n", "\r\n"])
    return line_ending.join(lines) + rng.choice([line_ending, ""])


def _make_sales_files(rng):
    files = [_make_csv_text(rng, record_count) for record_count in (0, 1, 4, 9, 90)]
    malformed_csv = "\n".join(
        [SHOP_HEADER, " ", "#1", 'S1,"cr\rhere",cr\rthere,Toys,5', SHOP_HEADER]
    )
    return [*files, files[2], "\ufeff" + files[3], malformed_csv, SHOP_HEADER, ""]


def _make_order_exports(rng):
    def make_export(record_count, header=tuple(_ORDER_FIELDS), line_ending="\n"):
        def make_record():
            names = [*NAMES, 'x\n1,"y",z\r\n\norder_id']
            fields = {
                "order_id": rng.choice(
                    ["7", "-1", "T-4471", "1.0", "9223372036854775808", ""]
                ),
                "sales": rng.choice(
                    ["12.50", "-0.01", "3", "1,250.00", "tbd", " 4", "NaN", ""]
                ),
                "profit": rng.choice(["2.5", ""]),
                "order_date": rng.choice(DATE_FIELDS),
            }
            return _make_csv_line(
                rng, [fields.get(name, rng.choice(names)) for name in header]
            )

        lines = [
            ",".join(header),
            *(
                make_record() + rng.choice(["", "", line_ending])
                for _ in range(record_count)
            ),
        ]
        return line_ending.join(_with_duplicates(lines)) + rng.choice([line_ending, ""])

    complete = make_export(40)
    truncated = make_export(2) + '\n7,"Ash ""x""\n'
    reordered = make_export(
        20, ["note", "sales", "customer", "order_id", "customer"], "\r\n"
    )
    unescaped_quotes = (
        'order_id,customer,region\n1,6" pipe,"N,"ext"ra\n""\n \n2,a\\,"\\"\n'
    )
    return [
        *(
            complete,
            "\ufeff\n\r\n" + reordered,
            truncated,
            "",
            "\ufeff\r\n",
            "Sales,City\n1,2",
            '"Sales',
        ),
        *("sales", unescaped_quotes, complete, truncated, "", "sales", complete),
    ]


def _make_tpch_tables(rng):
    def random_key(key_count):
        return rng.choice(
            [None, 99, 1, 1, rng.randrange(key_count), rng.randrange(key_count)]
        )

    amounts = [None, float("nan"), 0.0, 0.25, 12.5]
    end_of_day = datetime.datetime(2024, 3, 9, 23, 59)
    line_items = [
        (random_key(20) or 0, random_key(6), random_key(7), *rng.choices(amounts, k=2))
        for _ in range(100)
    ]
    return {
        "lineitem": _with_duplicates(line_items),
        "orders": [
            (order_key, random_key(8), rng.choice([None, end_of_day, end_of_day]))
            for order_key in range(20)
        ],
        "customer": [
            (customer_key, rng.choice(NAMES), random_key(4))
            for customer_key in range(8)
        ],
        "nation": [(0, 0), (1, 1), (2, None), (3, 99), (None, 1)],
        "region": [(0, "North"), (1, "South"), (None, "Nowhere")],
        "part": [(part_key, rng.choice(NAMES)) for part_key in range(6)],
    }


def _make_branch_exports(rng):
    latin1_names = [name for name in SINGLE_LINE_NAMES if max(name or " ") < "Ā"]
    text = _make_csv_text(rng, 30, latin1_names).replace("٣", "ÿ")
    preamble = "Export été\n\nrun,night,desk,4,0,0,0.0,0.0,2022-01-01\r\n"
    return [
        ("Latin-1", 3, (preamble + text).encode("latin-1")),
        ("UTF-8", 3, (preamble + text).encode()),
        ("utf-8", 3, (preamble + text).encode("latin-1")),
        ("utf-8", 0, ("\ufeff" + _make_csv_text(rng, 40)).encode()),
        ("utf-8", 0, f"{SHOP_HEADER}\n1,,x,NA,-5,+6,1e3,2,\n2,,y,,7,8,.5,3.5".encode()),
        ("utf-8", 0, SHOP_HEADER.encode()),
        ("utf-8", 0, SHOP_HEADER.encode() + b"\n\xed\xa0\x80"),
        ("utf-8", 4, b"too\nshort"),
        ("latin-1", 0, b""),
        ("cp1252", 0, SHOP_HEADER.encode()),
    ]


def _make_json_records(rng, record_count):
    def make_record():
        fields = {
            "city": _random_name(rng, "Port"),
            "sales": rng.choice(
                [None, 5, -5, 2**40, 2**63, 7.0, 7.5, "8", True, [1], {"a": 1}]
            ),
            "region": _random_name(rng, "Brelvale"),
            "active": rng.choice([None, True, False, "true", 1]),
            "audit": {"city": "elsewhere", "data": [{"sales": 1}]},
        }
        return dict(rng.sample(list(fields.items()), rng.randint(3, 5)))

    return _with_duplicates([make_record() for _ in range(record_count)])


def _make_json_arrays(rng):
    valid_json = json.dumps(_make_json_records(rng, 60), indent=2)
    mixed_type_json = json.dumps(
        [{"city": "Port", "sales": 1}, None, 5, [{"sales": 2}], {}, "text"]
    )
    return [
        *(
            valid_json,
            json.dumps(_make_json_records(rng, 20), ensure_ascii=False),
            mixed_type_json,
            " [ ] \n",
        ),
        *(
            valid_json[:-1],
            valid_json[:200],
            valid_json + " x",
            valid_json + valid_json,
            "",
            "null",
            '{"city": "Port"}',
        ),
        *("[{'city': 'Port'}]", '[{"city": "Port", "sales": 012}]'),
    ]


def _make_json_envelopes(rng):
    valid_json = json.dumps(
        {
            "data": _make_json_records(rng, 40),
            "page": {"status": 1},
            "status": "partial",
        }
    )
    edge_cases = [
        {"data": _make_json_records(rng, 5)},
        {"status": "", "data": [None, {"city": "Port"}]},
        *(
            {"status": "error", "data": data}
            for data in (None, [], {"city": "Port"}, 3)
        ),
        {},
        [{"status": "success", "data": [{"city": "Port"}]}],
    ]
    return [
        valid_json,
        valid_json,
        valid_json[:-1],
        valid_json + "}",
        "<html></html>",
        "",
        *map(json.dumps, edge_cases),
    ]


def _make_sales_workbooks(rng):
    def make_sheet(row_count, header=OUTLET_HEADER):
        def make_row():
            cells = {
                "city": _random_name(
                    rng, "Port", [*SINGLE_LINE_NAMES, "two\nlines", "cr\r"]
                ),
                "sales": rng.choice([None, 5, -5, 2**40, 7.0, 7.5, "8", True]),
                "region": _random_name(rng, "Brelvale", SINGLE_LINE_NAMES),
                "active": rng.choice([None, True, False, "TRUE", 1]),
            }
            return rng.choice([[], *[[cells.get(name, "note") for name in header]] * 9])

        return [header, *_with_duplicates([make_row() for _ in range(row_count)])]

    sales_rows = make_sheet(30)
    valid_workbook = make_workbook(
        {"Sales": sales_rows, "Backup": sales_rows[:-4] + sales_rows[5:8]}
    )
    return [
        valid_workbook,
        make_workbook(
            {"Backup": sales_rows, "Sales": sales_rows, "Notes": make_sheet(3)},
            shared=False,
        ),
        make_workbook(
            {
                "Sales": make_sheet(8, ["note", "active", "sales", "city"]),
                "Backup": make_sheet(0),
            }
        ),
        make_workbook({"Sales": make_sheet(0), "Backup": []}),
        make_workbook({"sales": make_sheet(4)}),
        *(valid_workbook[: len(valid_workbook) // 2], b"", b"city,sales"),
    ]


def _make_quarterly_workbooks(rng):
    def make_sheet(*quarters):
        months = [month for q in quarters for month in MONTHS[3 * q - 3 : 3 * q]]
        cell_values = [None, 0, -4, 90, 2**34, 1.5, "n/a"]
        rows = [
            [rng.choice(SINGLE_LINE_NAMES), *rng.choices(cell_values, k=len(months))]
            for _ in range(8)
        ]
        quarter_header = [
            None,
            *(cell for q in quarters for cell in (f"Q{q}", None, None)),
        ]
        return [
            quarter_header,
            [None, *months],
            *rng.choice([[], [[]]]),
            *rows,
            [],
            ["Port"],
            rows[0],
        ]

    valid_workbook = make_workbook({"Quarterly": make_sheet(1, 2)})
    return [
        valid_workbook,
        make_workbook(
            {"Cover": [["Report"]], "Quarterly": make_sheet(3, 2, 1)}, shared=False
        ),
        make_workbook({"Quarterly": make_sheet(2)}),
        make_workbook({"Quarterly": []}),
        make_workbook({"quarterly": make_sheet(1, 2)}),
        valid_workbook[:-30],
    ]


def _make_feed_log(rng):
    def make_line():
        order_id = rng.choice(
            ["1", "1", str(rng.randint(2, 40)), rng.choice(NUMBER_FIELDS)]
        )
        names = _random_name(rng, None, SINGLE_LINE_NAMES), _random_name(
            rng, "Brelvale", SINGLE_LINE_NAMES
        )
        amount = rng.choice(
            ["1250", str(rng.randint(1, 900) / 4), rng.choice(NUMBER_FIELDS)]
        )
        return _make_csv_line(rng, [order_id, *names, amount])

    lines = _with_duplicates([make_line() for _ in range(250)])
    lines += [
        "",
        " ",
        ",,,",
        "Order_Id,Customer,region,sales",
        "9,A,B,1250",
        "9,A,B,1.25e3",
    ]
    rng.shuffle(lines)
    # Span the DST transition, when clocks in much of North America skip from 02:00 to 03:00.
    dst_start_date = datetime.datetime(2024, 3, 10)
    timestamps = [
        dst_start_date + datetime.timedelta(seconds=rng.uniform(-9_000, 15_000))
        for _ in lines
    ]
    return [
        (100 + 3 * i, i // 10, timestamps[i // 10], line)
        for i, line in enumerate(lines)
    ]
