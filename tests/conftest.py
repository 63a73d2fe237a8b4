"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from tests.support import awkward
from tests.support.tables import write_dataset
from touchledger.runtime import build_session, generate_unique_name
from touchledger.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*,2]",
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a time zone with daylight saving to expose time zone dependencies.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("touchledger tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(
        spark, str(tmp_path / "warehouse"), generate_unique_name("test") + "_"
    )


@pytest.fixture(scope="session")
def samples():
    """Return the directory containing the sample shop dataset at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_shop(samples):
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def medium_shop(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_shop(samples):
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["medium_shop", "awkward_shop"])
def shop(request):
    """Parametrize a test over a realistic dataset and an edge-case dataset."""
    return request.getfixturevalue(request.param)
