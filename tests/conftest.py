from __future__ import annotations

import os
from pathlib import Path

import pytest

from tickloom.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Neither UTC nor the exchange time zone, to expose code that depends on this setting.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample datasets sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def folder(tmp_path) -> str:
    """Return a temporary output directory for the job under test."""
    return str(tmp_path / "datasets")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session configs for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    set_conf(original_conf)
