"""Nightly ingestion of all datasets. A failing task does not stop the others."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Literal

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from tickloom.functions.clock import trading_date
from tickloom.news.articles import with_fetch_date
from tickloom.operators.quality import compare_schema
from tickloom.sources.datasets import OverwritableDataset, overwrite_dataset
from tickloom.sources.folders import HadoopDirectory
from tickloom.sources.tables import SCHEMAS, table_path

log = logging.getLogger(__name__)

CATALOG_SCHEMA = pa.schema(
    {
        "dataset": pa.string(),
        "status": pa.string(),
        "rows_read": pa.int64(),
        "rows_stored": pa.int64(),
        "error": pa.string(),
    }
)


def _with_trading_date(rows: DataFrame) -> DataFrame:
    return rows.withColumn("trading_date", trading_date("time"))


@dataclass(frozen=True)
class IngestTask:
    """Configuration for ingesting a raw table into a dataset with one row per key.

    `keep` is the deduplication strategy: the "last" or "first" row to arrive, or "any" when
    duplicates are identical. Partitioning is time-based, so a nightly run rewrites only the dates
    or periods present in its input.
    """

    table: str
    keys: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    keep: Literal["last", "first", "any"] = "last"
    prepare: Callable[[DataFrame], DataFrame] | None = None


TASKS = {
    "reference": IngestTask("listing", ("symbol",), keep="any"),
    "ohlcv": IngestTask(
        "bar_fetches",
        ("source", "symbol", "trading_date"),
        ("trading_date",),
        prepare=_with_trading_date,
    ),
    "trades": IngestTask(
        "ticks", ("id",), ("trading_date",), keep="any", prepare=_with_trading_date
    ),
    "trading_stats": IngestTask(
        "flows", ("symbol", "flow_type", "trading_date"), ("trading_date",)
    ),
    "financial": IngestTask(
        "statements", ("symbol", "report", "period", "line_no"), ("period",)
    ),
    "news": IngestTask(
        "articles", ("url",), ("fetch_month",), "first", with_fetch_date
    ),
}


class TaskLog:
    """Append-only log of task starts and outcomes, stored as one numbered JSON file per entry."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = HadoopDirectory(spark, path)

    def record(self, dataset: str, status: str, **details) -> None:
        """Append a log entry for `dataset`."""
        entry_number = len(self._folder.find(f"{dataset}/*.json")) + 1
        entry = json.dumps({"dataset": dataset, "status": status, **details})
        self._folder.write_text(f"{dataset}/{entry_number:09d}.json", entry)

    def latest(self, dataset: str) -> dict | None:
        """Return the latest entry for `dataset`, or None if its task has never started."""
        entry_paths = self._folder.find(f"{dataset}/*.json")
        return (
            json.loads(self._folder.read_text(entry_paths[-1])) if entry_paths else None
        )


def _load(
    spark: SparkSession, task: IngestTask, data_dir: str, path: str
) -> dict[str, int]:
    raw_df = spark.read.parquet(table_path(data_dir, task.table))
    schema_diff = compare_schema(raw_df, SCHEMAS[task.table])
    if schema_diff.breaking:
        raise ValueError(f"{task.table} breaks its declared schema: {schema_diff}")
    if schema_diff.extra:
        log.warning(
            "leaving out the undeclared columns %s of %s", schema_diff.extra, task.table
        )
    df = raw_df.select(StructType.fromDDL(SCHEMAS[task.table]).names)
    df = task.prepare(df) if task.prepare else df
    store = OverwritableDataset(spark, path, df.schema, task.partition_by, gather=True)
    if task.keep == "any":
        store.merge(df.dropDuplicates(list(task.keys)), task.keys)
    elif task.keep == "first":
        store.keep_first(df, *task.keys)
    else:
        store.merge(df, task.keys, [desc("seq")])
    return {"rows_read": raw_df.count(), "rows_stored": store.read().count()}


def sync_all(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    datasets: Sequence[str] = tuple(TASKS),
    retry: bool = False,
) -> DataFrame:
    """Load the selected datasets concurrently, then write and return the catalog of all tasks.

    With `retry`, tasks whose last run succeeded are skipped. A task's status is "ok", "failed"
    (with details in `error`), or "unfinished" if its run was interrupted.
    """
    tasks = {name: TASKS[name] for name in datasets}
    task_log = TaskLog(spark, f"{folder}/log")
    pending = [
        n
        for n in tasks
        if not (retry and (task_log.latest(n) or {}).get("status") == "ok")
    ]
    for name in pending:
        task_log.record(name, "unfinished")

    @inheritable_thread_target(spark)
    def run_task(name: str) -> None:
        try:
            counts = _load(spark, tasks[name], data_dir, f"{folder}/{name}")
        except Exception as error:
            log.exception("loading %s failed", name)
            task_log.record(name, "failed", error=str(error))
        else:
            task_log.record(name, "ok", **counts)

    with ThreadPoolExecutor(len(TASKS)) as pool:
        list(pool.map(run_task, pending))
    entries = pa.Table.from_pylist(
        list(filter(None, map(task_log.latest, TASKS))), CATALOG_SCHEMA
    )
    return overwrite_dataset(
        spark.createDataFrame(entries).coalesce(1), f"{folder}/catalog"
    )
