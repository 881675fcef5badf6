"""Generate deterministic order data of any size for load tests with known expected results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.sources.literal import create_literal_table

# Sales targets for the load-test regions, listed in round-robin assignment order.
LOAD_TEST_TARGETS = {
    "North": 50000.0,
    "South": 70000.0,
    "East": 40000.0,
    "West": 60000.0,
}


def generate_orders(
    spark: SparkSession,
    num_orders: int,
    regions: Sequence[str] = tuple(LOAD_TEST_TARGETS),
) -> DataFrame:
    """Generate orders with IDs from 1 to ``num_orders`` on the executors.

    Regions are assigned round-robin, with one customer each. Order ``i`` has sales of ``100 * i``.
    """
    order_id = F.col("id")
    region_index = F.pmod(order_id, F.lit(len(regions))).cast("int")
    return spark.range(1, num_orders + 1).select(
        order_id.alias("order_id"),
        F.concat(F.lit("customer_"), region_index).alias("customer"),
        F.lit(list(regions))[region_index].alias("region"),
        (order_id * 100).cast("decimal(18,2)").alias("sales"),
    )


def generate_targets(spark: SparkSession) -> DataFrame:
    """Return the sales targets for the default regions of ``generate_orders``."""
    return create_literal_table(
        spark, list(LOAD_TEST_TARGETS.items()), "region string, target double"
    )
