"""Shared SparkSession and dataset fixtures."""

import logging
import os
from pathlib import Path

import pytest

from fallow import Warehouse
from fallow.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.small_site import AUDIT, EXPORT, SAFELIST
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession in a time zone far from UTC with DST, to expose time-zone-dependent results."""
    session = build_session(
        local_cores=os.cpu_count(),
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def output(spark):
    """Return an isolated output schema for the test."""
    return Warehouse.trial(spark)


@pytest.fixture
def reports(caplog):
    """Capture job logs at INFO level and above."""
    caplog.set_level(logging.INFO, logger="fallow")
    return caplog


@pytest.fixture(scope="session")
def samples():
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_tables(samples):
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def small_tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("small")
    return write_tables(
        data_dir, audit_log=AUDIT, user_export=EXPORT, safelist=SAFELIST
    )
