import os
from pathlib import Path

import pytest

from lakeladder.plans.environment import Environment
from lakeladder.session import build_session
from tests.odd_snapshot import write_edge_case_snapshot

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "managed"),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session configuration for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Simulate large-table plans by disabling auto-broadcast and shuffle partition coalescing."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture
def env(spark):
    return Environment.scratch(spark)


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_snapshot(tmp_path_factory):
    return write_edge_case_snapshot(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["sample", "odd"])
def snapshot(request, data_root, odd_snapshot, configure):
    """Provide sample data, then edge cases with auto-broadcast off and a non-UTC time zone."""
    if request.param == "sample":
        return str(data_root / "sf0.01")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.session.timeZone", "America/Los_Angeles")
    return odd_snapshot
