"""Test the invariants of queries whose exact output is not fully specified."""

from collections import Counter

from tallymill.plans.exports import queries as exports
from tallymill.plans.jobs import queries as jobs
from tallymill.plans.statements import statement
from tests.support.results import assert_same_rows, rows_of, run_sql


def test_even_file_export_writes_each_order_once_to_balanced_files(spark, data_dir):
    rows = rows_of(exports.even_file_export(spark, data_dir))
    _, orders = run_sql(
        data_dir, "SELECT order_id, customer, sales::DOUBLE FROM sales_orders"
    )
    assert_same_rows([row[:3] for row in rows], orders)
    row_counts = Counter(row[3] for row in rows)
    assert all(
        abs(row_counts[file_no] - len(rows) / 4) <= len(rows) / 100
        for file_no in (1, 2, 3, 4)
    )


def test_clustered_export_writes_each_region_to_one_file(spark, data_dir):
    rows = rows_of(exports.region_clustered_export(spark, data_dir))
    _, regions = run_sql(data_dir, statement("daily_region_summary"))
    assert_same_rows([row[:4] for row in rows], [(*region, 1) for region in regions])
    assert {row[4] for row in rows} <= {1, 2, 3, 4}


def test_compaction_preserves_all_lines(spark, data_dir):
    rows = rows_of(exports.compact_small_files(spark, data_dir))
    _, lines = run_sql(data_dir, "SELECT line_id, file_id, raw_line FROM order_feed")
    assert_same_rows([row[:3] for row in rows], lines)
    assert {row[3] for row in rows} <= {1, 2}


def test_misconfigured_reports_fail_at_expected_stage(spark, data_dir):
    _, regions = run_sql(data_dir, statement("config_sales_report"))
    outcomes = rows_of(jobs.report_batch_outcomes(spark, data_dir))
    assert [(*row[:3], bool(row[3])) for row in outcomes] == [
        ("base", None, len(regions), False),
        ("missing_file", "read", None, True),
        ("unknown_drop_col", "clean", None, True),
        ("unknown_value_col", "transform", None, True),
        ("unknown_agg_func", "transform", None, True),
    ]


def test_warehouse_passes_error_severity_tests_and_counts_null_regions(spark, data_dir):
    results = jobs.downstream_models_and_tests(spark, data_dir).collect()
    assert all(test.passed for test in results if test.severity == "error")
    _, [expected] = run_sql(
        data_dir, "SELECT count(*), count(*) - count(region) FROM sales_orders"
    )
    (region_test,) = (test for test in results if test.test_name == "region_present")
    assert (region_test.checked, region_test.failures) == expected
