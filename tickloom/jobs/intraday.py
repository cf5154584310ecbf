"""Jobs that store intraday trades and closing price boards."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tickloom.functions.clock import trading_date
from tickloom.operators.market import price_board
from tickloom.operators.providers import PROVIDERS, ProviderConfig, standardize_trades
from tickloom.operators.quality import first_failed_check
from tickloom.operators.ticks import SESSION_KEY, find_session_gaps
from tickloom.relational.combine import full_outer_join_all, union_sources
from tickloom.session import materialize
from tickloom.sources.datasets import (
    PartitionedDataset,
    OverwritableDataset,
    collect_partitions,
    overwrite_dataset,
)
from tickloom.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

REPORT_SCHEMA = """
    symbol string, trading_date date, rows_read bigint, repeats bigint, rejected bigint,
    stored bigint, volume bigint, first_time timestamp, last_time timestamp, gaps bigint,
    max_gap_seconds double"""


def tick_archive(spark: SparkSession, folder: str) -> PartitionedDataset:
    """Return the dataset of trades written by `sync_ticks`."""
    schema = f"{SCHEMAS['ticks']}, trading_date date"
    return PartitionedDataset(
        spark, f"{folder}/ticks", schema, ["trading_date"], ["symbol"], gather=True
    )


def sync_ticks(ticks: DataFrame, folder: str, gap_seconds: float = 60) -> DataFrame:
    """Store deduplicated valid trades by trading date, and return a report per symbol and day.

    Session metrics cover all batches so far, so a late-arriving tick is counted and closes the gap
    it left. `repeats` counts duplicates within one batch; replaying a batch adds nothing.
    Gaps never block a write. The raw ticks are read and deduplicated only once.
    """
    spark = ticks.sparkSession
    reject_conditions = {
        "price not positive": expr("(price > 0) IS NOT TRUE"),
        "volume not positive": expr("(volume > 0) IS NOT TRUE"),
    }
    deduplicated = materialize(
        ticks.groupBy(ticks.columns)
        .agg(count("*").alias("copies"))
        .withColumns(
            {
                "trading_date": trading_date("time"),
                "reason": first_failed_check(reject_conditions),
            }
        )
    )
    partitions = collect_partitions(deduplicated, ["trading_date"])

    def insert_and_read(
        dataset: PartitionedDataset, df: DataFrame, *extra_keys: str
    ) -> DataFrame:
        dataset.add_missing(df, ["id", *extra_keys], partitions)
        return dataset.read(partitions)

    def update_audit_log(name: str, df: DataFrame, *extra_keys: str) -> DataFrame:
        dataset = PartitionedDataset(
            spark, f"{folder}/{name}", df.schema, ["trading_date"], gather=True
        )
        return insert_and_read(dataset, df, *extra_keys)

    rejected = update_audit_log(
        "quarantine", deduplicated.filter("reason IS NOT NULL").drop("copies")
    )
    duplicates = deduplicated.filter("copies > 1").select("id", *SESSION_KEY, "copies")
    duplicate_counts = (
        update_audit_log("repeats", duplicates, "copies")
        .groupBy(*SESSION_KEY, "id")
        .max("copies")
    )
    stored = insert_and_read(
        tick_archive(spark, folder), deduplicated.filter("reason IS NULL")
    )
    metric_dfs = [
        find_session_gaps(stored, gap_seconds).withColumnRenamed("trades", "stored"),
        rejected.groupBy(*SESSION_KEY).agg(count("*").alias("rejected")),
        duplicate_counts.groupBy(*SESSION_KEY).agg(
            F.sum(col("max(copies)") - 1).alias("repeats")
        ),
    ]
    session_metrics = (
        full_outer_join_all(metric_dfs, SESSION_KEY)
        .fillna(0, ["repeats", "rejected", "stored", "volume", "gaps"])
        .withColumn("rows_read", expr("repeats + rejected + stored"))
    )
    report = OverwritableDataset(
        spark, f"{folder}/report", REPORT_SCHEMA, ["trading_date"], gather=True
    )
    report.replace(session_metrics, partitions)
    if sessions_with_gaps := report.read(partitions).filter("gaps > 0").count():
        log.warning(
            "%d sessions have gaps of over %g s between trades",
            sessions_with_gaps,
            gap_seconds,
        )
    return report.read()


def standardize_raw_trades(
    raw_trades: Mapping[str, DataFrame],
    folder: str,
    providers: Mapping[str, ProviderConfig] = PROVIDERS,
) -> DataFrame:
    """Standardize raw trades from multiple providers into one `trades` table, and return it.

    Rows that fail conversion are written to `rejected/<provider>`.
    """
    trades = {}
    for name, raw_df in raw_trades.items():
        trades[name], rejected = standardize_trades(raw_df, providers[name])
        overwrite_dataset(rejected, f"{folder}/rejected/{name}")
    combined = union_sources(trades)
    reordered = combined.select("source", *combined.drop("source").columns)
    return overwrite_dataset(
        reordered, f"{folder}/trades", partition_by=["source"], direct=True
    )


def write_price_boards(
    ticks: DataFrame, bars: DataFrame, listing: DataFrame, folder: str
) -> DataFrame:
    """Write the closing price board for each date in `ticks`, and return all stored boards."""
    board = price_board(ticks, bars, listing)
    store = OverwritableDataset(
        ticks.sparkSession, f"{folder}/boards", board.schema, ["trading_date"]
    )
    store.replace_partitions(board)
    return store.read()
