"""Temporary storage for a computation's intermediate tables that survives executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tickloom.session import changed_settings, get_shared_dir
from tickloom.sources.folders import HadoopDirectory

# Upstream shuffle files are no longer needed once a table has been written.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class ScratchDirectory:
    """A dedicated temporary directory under the shared directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._numbers = count()

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as Parquet and read it back.

        Unlike a checkpoint, this allows column pruning and gives Spark accurate size statistics.
        """
        path = f"{self.path}/table-{next(self._numbers)}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[ScratchDirectory]:
    """Yield a new `ScratchDirectory` and delete it on exit.

    Materialize any result that is needed after the context exits.
    """
    shared_dir = HadoopDirectory(spark, get_shared_dir(spark))
    name = f"tickloom-{uuid.uuid4().hex}"
    try:
        with changed_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
            yield ScratchDirectory(spark, shared_dir.create(name))
    finally:
        shared_dir.discard_if_own(name)
