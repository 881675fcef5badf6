import datetime
import random

import pytest
from pyspark.sql import functions as F

from tallymill.errors import NullKeyError, VerificationError
from tallymill.operators import data_tests, quality
from tallymill.operators.snapshots import diff_snapshots
from tallymill.sources.literal import create_literal_table
from tests.support.results import assert_same_rows, rows_of
from tests.support.samples import make_sample_orders


def test_require_not_null_rejects_nulls_but_allows_empty_and_duplicate_keys(spark):
    df = create_literal_table(spark, {"key": ["", "a", "a", None, None]}, "key string")
    assert quality.require_not_null(df.dropna(), "key") == 3
    with pytest.raises(NullKeyError, match="key is null in 2 of 5 rows"):
        quality.require_not_null(df, "key")


def test_reconcile_detects_missing_rows_null_keys_and_unexpected_partitions(spark):
    schema = "region string, id int"
    source = create_literal_table(
        spark, [("", 1), (None, 2), ("lost", 3), ("keyless", 4)], schema
    )
    loaded = create_literal_table(
        spark, [(None, 1), (None, 2), ("keyless", None), ("foreign", 5)], schema
    )
    report = quality.reconcile(source, loaded, "region", "id")
    assert_same_rows(
        report,
        [
            (None, 2, 2, 0, 0, True),
            ("lost", 1, 0, 0, 0, False),
            ("keyless", 1, 1, 0, 1, False),
            ("foreign", 0, 1, 0, 0, False),
        ],
    )
    with pytest.raises(VerificationError, match="the load differs"):
        quality.require_reconciled(report, "the load")


def test_count_rows_per_partition_reflects_partitioning(spark):
    df = spark.range(100, numPartitions=4)
    assert_same_rows(
        quality.count_rows_per_partition(df),
        [(partition_id, 25) for partition_id in range(4)],
    )
    assert_same_rows(
        quality.count_rows_per_partition(df.coalesce(2)), [(0, 50), (1, 50)]
    )


def test_data_tests_report_failure_counts(spark):
    orders = make_sample_orders(spark)
    north_orders = orders.filter("region = 'North'")
    total_sales = F.sum("sales")
    results = [
        data_tests.check_rows(orders, {"profitable": F.col("profit") > 0}),
        data_tests.check_unique(orders, ["customer", "region"]),
        data_tests.check_foreign_key(orders, "region", north_orders),
        data_tests.check_totals("whole", orders, total_sales, orders, total_sales),
        data_tests.check_totals("part", north_orders, total_sales, orders, total_sales),
    ]
    assert [rows_of(result)[0] for result in results] == [
        ("profitable", 7, 1),
        ("unique_customer_region", 6, 1),
        ("known_region", 4, 3),
        ("whole", 1, 0),
        ("part", 1, 1),
    ]


def test_diff_snapshots_detects_changes_across_many_snapshots(spark):
    rng = random.Random(3)
    days = [
        datetime.date(2023, 1, 1) + datetime.timedelta(2 * step) for step in range(130)
    ]
    text_choices = [(), ("a",), ("a",), ("a", "a"), (None,), ("a", "b")]
    history = {
        day: {0: ("kept",)} | {key: rng.choice(text_choices) for key in (1, 2)}
        for day in days
    }
    expected = [
        (
            day,
            key,
            (
                "added"
                if not history[prev_day][key]
                else "changed" if texts else "removed"
            ),
        )
        for prev_day, day in zip(days, days[1:])
        for key, texts in history[day].items()
        if set(texts) != set(history[prev_day][key])
    ]
    rows = [
        (day, key, text)
        for day in days
        for key, texts in history[day].items()
        for text in texts
    ]
    snapshots = create_literal_table(spark, rows, "day date, id int, text string")
    assert_same_rows(diff_snapshots(snapshots, "day", "id"), expected)
    assert diff_snapshots(
        snapshots.filter(F.col("day") == days[0]), "day", "id"
    ).isEmpty()
