"""Shared Spark session and dataset fixtures. TEST_DATA_DIR points to the directory of sample exports."""

import os
from pathlib import Path

import pytest

from reelwise.session import build_session
from reelwise.storage.database import Database
from tests import awkward
from tests.support import write_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # The tests run thousands of small, similar plans, so cache and share the generated code.
            "spark.sql.codegen.cache.maxEntries": "4000",
            "spark.sql.artifact.isolation.enabled": "false",
            # Results must not depend on the time zone, so use one that is far from UTC and observes DST.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def sample(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the exports sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_sample():
    return sample("sf0.001")


@pytest.fixture(scope="session")
def medium_sample():
    return sample("sf0.01")


@pytest.fixture(scope="session")
def awkward_export(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("awkward"), **awkward.TABLES)


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def database(spark):
    return Database.scratch(spark)
