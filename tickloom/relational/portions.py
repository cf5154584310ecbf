"""Repartitioning that scales the number of partitions with the size of the data.

By default, Spark never creates more tasks than `spark.sql.shuffle.partitions`, and coalesces them
by compressed size. Market data takes ten to twenty times that size once it is sorted or
grouped, so memory use per task would grow with the market.
"""

from __future__ import annotations

import math
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame

from tickloom.sources.folders import HadoopDirectory

# Target number of rows per task, and the session setting that overrides it.
ROWS_PER_TASK = 500_000
ROWS_PER_TASK_SETTING = "spark.tickloom.rowsPerTask"

# Approximate size of a bar or a tick in a well-compressed file.
FILE_BYTES_PER_ROW = 8

# For a table with more files than this, the total size is extrapolated from a sample.
MAX_SAMPLED_FILES = 64

BUCKETED_FILE_PATTERN = re.compile(r"_\d{5}\.c\d{3}[^/]*$")


def estimate_row_count(df: DataFrame) -> int:
    """Estimate the row count of `df`'s input files from their sizes, without opening them.

    Bucketed files are excluded so that a bucketed table keeps its existing partitioning.
    """
    input_files = [] if df.isStreaming else df.inputFiles()
    files = sorted(
        path for path in input_files if not BUCKETED_FILE_PATTERN.search(path)
    )
    if not files:
        return 0
    sampled_files = files[:: math.ceil(len(files) / MAX_SAMPLED_FILES)]
    sampled_bytes = sum(
        HadoopDirectory(df.sparkSession, unquote(path)).size() for path in sampled_files
    )
    return sampled_bytes * len(files) // len(sampled_files) // FILE_BYTES_PER_ROW


def spread(
    df: DataFrame, *keys: str, size: int | None = None, ranged: bool = False
) -> DataFrame:
    """Hash- or range-partition by `keys` into partitions of bounded size.

    `size` is the approximate row count, by default from `estimate_row_count`; it does not affect
    results. Data that fits in one wave of tasks uses the session's default number of partitions.
    """
    spark = df.sparkSession
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK)))
    num_tasks = math.ceil(
        (estimate_row_count(df) if size is None else size) / rows_per_task
    )
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    repartition = df.repartitionByRange if ranged else df.repartition
    return (
        repartition(*keys)
        if num_tasks <= parallelism
        else repartition(math.ceil(num_tasks / parallelism) * parallelism, *keys)
    )
