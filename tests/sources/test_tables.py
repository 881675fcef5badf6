import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from tallymill.operators.quality import count_rows_per_partition
from tallymill.session import session_settings
from tallymill.sources.databases import CREDENTIAL_VARIABLES, URL_SETTING, Database
from tallymill.sources.generated import generate_orders
from tallymill.sources.literal import create_literal_table
from tallymill.sources.tables import CatalogTable, ParquetTable
from tallymill.storage import rename
from tests.support.results import assert_same_rows, rows_of
from tests.support.samples import make_sample_orders


@pytest.fixture(scope="module")
def database(spark):
    return Database.embedded(spark)


@pytest.fixture(params=["parquet", "catalog", "database"])
def table(request, database, tmp_path):
    return {
        "parquet": ParquetTable(tmp_path / "orders"),
        "catalog": CatalogTable("replaced_orders"),
        "database": database.table("replaced_orders", "order_id"),
    }[request.param]


def test_replace_overwrites_schema_and_rows(spark, table):
    orders_df = make_sample_orders(spark)
    table.replace(spark.range(3))
    table.replace(orders_df)
    assert table.read(spark).dtypes == orders_df.dtypes
    assert_same_rows(table.extract(spark), orders_df)
    assert table.read(spark).filter("region = 'North'").count() == 3


def test_replace_rejects_input_read_from_target_table(spark, tmp_path):
    table, sibling_table = (
        ParquetTable(tmp_path / name) for name in ("café orders", "café")
    )
    table.replace(make_sample_orders(spark))
    with pytest.raises(ValueError, match="rows that are read from it"):
        table.replace(table.read(spark).filter("sales > 100"))
    sibling_table.replace(table.read(spark))
    assert_same_rows(sibling_table.read(spark), make_sample_orders(spark))


def test_failed_write_preserves_existing_table(spark, tmp_path):
    table = ParquetTable(tmp_path / "orders")
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(spark.range(0, 100, 1, 4).selectExpr("1 / (id - 60) AS id"))
    assert_same_rows(spark.read.parquet(str(table.path)), [(0,), (1,), (2,)])


def test_swap_failure_between_renames_preserves_existing_table(
    spark, tmp_path, monkeypatch
):
    table = ParquetTable(tmp_path / "orders")
    table.replace(spark.range(1))

    def fail_on_final_rename(spark, source, target):
        if target == table.path:
            raise ConnectionError("lost on purpose")
        rename(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr("tallymill.sources.tables.rename", fail_on_final_rename)
        table.replace(spark.range(5, 6))
    assert rows_of(table.read(spark)) == [(0,)]
    table.replace(spark.range(7, 8))
    assert rows_of(table.read(spark)) == [(7,)]


def test_jdbc_read_partitions_are_balanced_despite_id_gaps(spark, database):
    ids = [-(2**63), None, *range(-500, 500), *range(10**12, 10**12 + 3_000), 2**63 - 1]
    table = database.table("gaps", "id", connections=4)
    table.replace(create_literal_table(spark, {"id": ids}, "id bigint"))
    df = table.read(spark)
    assert_same_rows(df, [(value,) for value in ids])
    assert all(
        750 <= count <= 1_250 for _, count in rows_of(count_rows_per_partition(df))
    )


def test_jdbc_load_is_retried_after_duplicate_inserts(spark, database, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    modes_by_attempt = [["overwrite", "append"], ["overwrite"]]

    def simulate_task_retry(self, url, name, mode, properties):
        for write_mode in modes_by_attempt.pop(0):
            original_jdbc(self, url, name, write_mode, properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", simulate_task_retry)
    table = database.table("loaded_twice")
    table.replace(spark.range(5))
    assert table.read(spark).count() == 5


def test_credentials_are_read_from_environment_and_omitted_from_repr(
    spark, monkeypatch
):
    # The URL and password are dummy test values.
    monkeypatch.setenv(CREDENTIAL_VARIABLES["password"], "not-a-real-password")
    assert Database.configured(spark) is None
    with session_settings(spark, {URL_SETTING: "jdbc:mysql://db.invalid/sales"}):
        database = Database.configured(spark)
    assert database.properties["password"] == "not-a-real-password"
    assert "not-a-real" not in repr(database) + repr(database.table("orders"))


def test_generated_orders_have_known_totals(spark):
    totals_df = (
        generate_orders(spark, 10_000).groupBy("region", "customer").agg(F.sum("sales"))
    )
    assert_same_rows(
        totals_df,
        [
            ("North", "customer_0", 1_250_500_000),
            ("South", "customer_1", 1_249_750_000),
            ("East", "customer_2", 1_250_000_000),
            ("West", "customer_3", 1_250_250_000),
        ],
    )
