"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest

from tests.awkward_warehouse import EdgeCaseWarehouse
from tests.support import settings
from vaultweave import build_session, tuning


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    """Create the shared SparkSession. Its time zone observes daylight saving time, which must not affect results."""
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write a small warehouse with key collisions, timestamp ties and missing data, and return its directory."""
    data_dir = str(tmp_path_factory.mktemp("awkward"))
    EdgeCaseWarehouse(seed=1).write(data_dir)
    return data_dir


@pytest.fixture(params=["whole keys", "sliced keys"])
def either_key_plan(request):
    """Run a test twice: with default settings, and with every key that has more than 12 rows treated as a hot key."""
    with settings(
        {tuning.ROWS_PER_TASK.setting: 12} if request.param == "sliced keys" else {}
    ):
        yield
