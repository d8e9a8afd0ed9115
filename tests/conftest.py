"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tests.support import odd_rows
from tests.support.data import write_input_tables
from tickerloom.operators.series import BLOCK_ROWS_SETTING
from tickerloom.session import build_session
from tickerloom.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "3g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.ui.explainMode": "simple",
        # The test data spans a DST transition in this zone, exposing session time zone dependence.
        "spark.sql.session.timeZone": "Europe/Paris",
    }
    session = build_session("tickerloom-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("odd"), **odd_rows.generate_inputs()
    )


@pytest.fixture
def tiny_blocks(spark):
    """Lower the block size so any group with more than a few rows is treated as skewed."""
    spark.conf.set(BLOCK_ROWS_SETTING, "7")
    yield
    spark.conf.unset(BLOCK_ROWS_SETTING)


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins so Spark plans joins as it would for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(params=["sample", "odd"])
def data_dir(request):
    """Parametrize over the sample data and the edge-case data, splitting the latter's hot keys."""
    if request.param == "odd":
        request.getfixturevalue("tiny_blocks")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
