import pytest

from tallymill.session import session_settings


@pytest.fixture(scope="package")
def spark(spark):
    """Disable auto-broadcast and partition coalescing in the shared session to mimic large tables."""
    settings = {
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 100,
    }
    with session_settings(spark, settings):
        yield spark
