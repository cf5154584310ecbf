from __future__ import annotations

import pyarrow.parquet as pq
import pytest


@pytest.fixture(autouse=True)
def few_partitions(settings):
    settings({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture(scope="session")
def sample(samples) -> str:
    """Return the directory of a 1,000-document sample corpus."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def sample_rows(sample):
    """Return a function that reads a sample table as a list of dicts."""
    return lambda table_name: pq.read_table(
        f"{sample}/{table_name}.parquet"
    ).to_pylist()
