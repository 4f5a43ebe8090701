"""Shared pytest fixtures for the Spark session, its configuration and test data."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from flightmarts.session import build_session
from tests.awkward import build_edge_case_tables
from tests.support import SMALL_PARTITION_SETTINGS, write_raw_file


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session in a time zone with DST. Results must not depend on the time zone."""
    settings = {
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override session settings for one test."""
    overridden_keys = []

    def set_conf(key: str, value: object) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture(params=["whole groups", "sliced groups"])
def any_group_size(
    request: pytest.FixtureRequest, setting: Callable[[str, object], None]
) -> None:
    """Run a test with default settings, then with all but the smallest groups partitioned."""
    if request.param == "sliced groups":
        for key, value in SMALL_PARTITION_SETTINGS.items():
            setting(key, value)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the edge-case raw tables to a temporary directory and return its path."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, table in build_edge_case_tables().items():
        write_raw_file(data_dir, name, table)
    return str(data_dir)
