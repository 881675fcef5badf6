import os
from pathlib import Path

import pytest

from tallymill import settings
from tallymill.session import build_session, session_settings
from tests.support import awkward_tables

pytest.register_assert_rewrite("tests.support.results")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tallymill-tests",
        # Retry failed tasks, as on a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Spark would otherwise keep the plans of the whole test run in memory.
            "spark.sql.ui.retainedExecutions": "10",
            # Every query runs on several datasets; cache generated code to avoid recompiling it.
            "spark.sql.codegen.cache.maxEntries": "5000",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def supplied_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.build_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    empty_tables = dict.fromkeys(awkward_tables.ARROW_SCHEMAS, [])
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), empty_tables)


@pytest.fixture
def tight_limits(spark):
    """Lower the size thresholds so small inputs trigger slicing, salting and extra passes."""
    limits = {
        settings.MIN_PIECE_ROWS.key: 2,
        settings.BROADCAST_ROWS.key: 1,
        settings.BLOCK_RECORDS.key: 3,
        settings.TIER_FOLD_AMOUNTS.key: 4,
    }
    with session_settings(spark, limits):
        yield


@pytest.fixture(params=["supplied", "awkward", "empty"])
def data_dir(request):
    """Return each dataset directory; the edge-case dataset runs under ``tight_limits``."""
    if request.param == "awkward":
        request.getfixturevalue("tight_limits")
    return request.getfixturevalue(f"{request.param}_dir")
