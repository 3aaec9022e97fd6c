"""Shared fixtures: the Spark session, test archives and an empty warehouse."""

import os
from pathlib import Path

import pytest

from tarmac.operators.lookup import BROADCAST_LIMIT_SETTING
from tarmac.session import build_session
from tarmac.storage.warehouse import Warehouse
from tests.support.archives import generate_messy_tables, write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_archive(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def messy_archive(tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("messy"), generate_messy_tables())


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def archive(request):
    """Return the archive selected by indirect parametrization: sample, messy or empty."""
    return request.getfixturevalue(f"{request.param}_archive")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcast joins to simulate cluster-scale tables that are too large to broadcast."""
    settings = {
        BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
