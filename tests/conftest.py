"""Fixtures shared by all tests."""

import os

import pytest

from tests.awkward import generate_edge_case_tables
from tests.rows import write_tables
from viewtally.plans.ordered import HOT_KEY_ROWS_SETTING
from viewtally.session import build_session
from viewtally.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("viewtally-tests", "local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_dir():
    """Return the path to the smallest sample dataset."""
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Return the path to a sample dataset large enough for model training."""
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Return the path to a sample dataset with enough held-out rows to measure rare errors."""
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write tables with ties, nulls, duplicates and boundary values, and return their directory."""
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def hot_keys(spark):
    """Force large-scale plans on small inputs: treat nearly every key as hot and disable auto-broadcast."""
    settings = {
        HOT_KEY_ROWS_SETTING: "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
