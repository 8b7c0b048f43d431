"""Shared fixtures for a local Spark session, the sample lakes and per-test lakes."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from stratokeep.session import build_session, changed_settings
from stratokeep.sources.lake import Lake
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # Compression would hide row duplication in the shuffle size metrics.
        "spark.shuffle.compress": "false",
        "spark.ui.showConsoleProgress": "false",
        # Use a half-hour UTC offset with DST to catch results that depend on the time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("stratokeep tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """The folder that holds the sample lakes sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample lakes", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def make_lake(spark, tmp_path_factory):
    """Build a lake from lists of dicts; omitted columns are null and omitted tables are empty."""

    def build_lake(**tables: list[dict]) -> Lake:
        lake_dir = tmp_path_factory.mktemp("lake")
        write_tables(lake_dir, tables)
        return Lake(spark, str(lake_dir))

    return build_lake


@pytest.fixture
def output(tmp_path) -> str:
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "output")


@pytest.fixture
def settings(spark):
    """Override Spark session settings for the duration of a test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(changed_settings(spark, overrides))
