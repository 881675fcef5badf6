"""The job that builds the warehouse models from the enriched orders and runs their data tests."""

import logging
from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.analytics.warehouse_models import (
    GRAINS,
    dim_customer,
    dim_region,
    fct_daily_sales,
    mart_category_month,
    order_measures,
    rolled_up_measures,
)
from tallymill.errors import VerificationError
from tallymill.operators.data_tests import (
    check_foreign_key,
    check_rows,
    check_totals,
    check_unique,
)
from tallymill.operators.reshape import union_tagged
from tallymill.session import run_concurrently
from tallymill.sinks.files import write_parquet
from tallymill.storage import join_path

log = logging.getLogger(__name__)

ERROR, WARNING = "error", "warning"
TEST_RESULTS = "test_results"


def run_warehouse(enriched: DataFrame, output_dir: str) -> DataFrame:
    """Build and test the models, then write and return one result row per test.

    Tests with severity ``error`` validate keys and totals. Tests with severity ``warning`` count
    data quality issues in the source that downstream reports must tolerate.
    """
    results = check_models(enriched, build_models(enriched, output_dir))
    return write_parquet(results.hint("rebalance"), join_path(output_dir, TEST_RESULTS))


def build_models(enriched: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Overwrite ``<output_dir>/<model>`` for every model and read the models back."""
    models = _build_from(enriched, output_dir, fct_daily_sales, dim_customer)
    daily_sales = models["fct_daily_sales"]
    return models | _build_from(
        daily_sales, output_dir, dim_region, mart_category_month
    )


def check_models(enriched: DataFrame, models: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``model``, ``test_name``, ``severity``, ``checked``, ``failures`` and ``passed``."""
    tests = {
        name: _model_tests(model, GRAINS[name], enriched)
        for name, model in models.items()
    }
    tests["fct_daily_sales"].append(
        check_foreign_key(models["fct_daily_sales"], "region", models["dim_region"])
    )
    expectations = _order_expectations()
    tests["orders_enriched"] = [
        check_rows(enriched, _order_requirements() | expectations),
        check_unique(enriched, "order_id"),
        check_foreign_key(enriched, "customer", models["dim_customer"]),
    ]

    results = {
        model: reduce(DataFrame.union, test_dfs) for model, test_dfs in tests.items()
    }
    severity = F.when(F.col("test_name").isin(*expectations), WARNING).otherwise(ERROR)
    return (
        union_tagged(results, "model")
        .select("model", "test_name", severity.alias("severity"), "checked", "failures")
        .withColumn("passed", F.col("failures") == 0)
    )


def require_tests_passed(results: DataFrame) -> None:
    """Log the failed tests, and raise ``VerificationError`` if any has severity ``error``."""
    errors = []
    for test in results.filter(~F.col("passed")).collect():
        log.warning("%s.%s fails %d times", test.model, test.test_name, test.failures)
        if test.severity == ERROR:
            errors.append(f"{test.model}.{test.test_name}")
    if errors:
        raise VerificationError(f"data tests failed: {', '.join(sorted(errors))}")


def _build_from(
    source: DataFrame, output_dir: str, *models: Callable[[DataFrame], DataFrame]
) -> dict[str, DataFrame]:
    write_tasks = {
        model.__name__: partial(
            write_parquet, model(source), join_path(output_dir, model.__name__)
        )
        for model in models
    }
    return dict(
        zip(write_tasks, run_concurrently(source.sparkSession, write_tasks.values()))
    )


def _model_tests(
    model: DataFrame, grain: list[str], enriched: DataFrame
) -> list[DataFrame]:
    model_totals = F.struct(rolled_up_measures())
    order_totals = F.struct(order_measures())
    return [
        check_unique(model, grain),
        check_totals(
            "totals_match_orders", model, model_totals, enriched, order_totals
        ),
    ]


def _order_requirements() -> dict[str, Column]:
    has_margin = ((F.col("sales") != 0) & F.col("profit").isNotNull()).eqNullSafe(True)
    return {
        "order_id_present": F.col("order_id").isNotNull(),
        "run_date_present": F.col("run_date").isNotNull(),
        "margin_where_defined": F.col("margin_pct").isNotNull() == has_margin,
    }


def _order_expectations() -> dict[str, Column]:
    not_null_cols = ("customer", "region", "sales", "order_date")
    return {
        **{f"{name}_present": F.col(name).isNotNull() for name in not_null_cols},
        "ordered_by_run_date": F.col("order_date")
        <= F.col("run_date").try_cast("date"),
        "margin_within_100_pct": F.abs("margin_pct") <= 100,
    }
