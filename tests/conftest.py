from __future__ import annotations

import os
from pathlib import Path

import pytest

from georollup.session import build_session
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import LOW_THRESHOLD_SETTINGS, settings, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir, tmp_path_factory) -> str:
    """Write the smallest sample tables plus edge-case rows and return their directory."""
    return write_tables(
        tmp_path_factory.mktemp("sample"), base=data_dir / "sf0.001", **EDGE_CASE_ROWS
    )


@pytest.fixture
def tight_limits(spark):
    with settings(spark, LOW_THRESHOLD_SETTINGS):
        yield


@pytest.fixture(params=["default_limits", "tight_limits"])
def any_limits(request):
    if request.param == "tight_limits":
        request.getfixturevalue("tight_limits")
