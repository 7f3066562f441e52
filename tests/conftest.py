"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from ringledger.runtime import build_session
from tests.builders import export_tables
from tests.messy import MessyDataGenerator


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "ringledger-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with DST to catch any expression that converts wall-clock times.
            "spark.sql.session.timeZone": "America/Toronto",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    """Path to the sample tables for twenty centres."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    """Path to small tables with nulls, duplicates, boundary timestamps and malformed responses."""
    return export_tables(
        tmp_path_factory.mktemp("messy"), **MessyDataGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return export_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["messy", "sample"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)
