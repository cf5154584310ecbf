"""Jobs that incrementally update the daily price store and migrate it between file formats."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, year

from tickloom.conventions import BAR_FIELDS, BAR_KEY
from tickloom.operators import incremental
from tickloom.operators.quality import null_values
from tickloom.operators.universe import with_instrument_type
from tickloom.relational.combine import except_symbols
from tickloom.relational.keys import upsert
from tickloom.session import materialize
from tickloom.sources.datasets import (
    PartitionSpec,
    OverwritableDataset,
    append_deduplicated,
    collect_partitions,
    overwrite_dataset,
)
from tickloom.sources.files import read_csv, write_files
from tickloom.sources.folders import HadoopDirectory
from tickloom.sources.tables import OHLCV_SCHEMA, SCHEMAS

log = logging.getLogger(__name__)

# Value of the `origin` or `source` column for the bars that a store was seeded with.
STORED_ORIGIN = "stored"
DAILY_INTERVAL = "1D"


def _with_year(bars: DataFrame, **literals: str) -> DataFrame:
    literal_cols = {name: lit(value) for name, value in literals.items()}
    return bars.withColumns({"year": year("time"), **literal_cols})


def bar_store(spark: SparkSession, path: str) -> OverwritableDataset:
    """Return a Parquet bar store partitioned by year, so a refresh rewrites only affected years."""
    return OverwritableDataset(
        spark, path, f"{SCHEMAS['bars']}, origin string, year int", ["year"], BAR_KEY
    )


def csv_panel(spark: SparkSession, path: str) -> OverwritableDataset:
    """Return a CSV bar store for spreadsheets, sorted by symbol and date and always fully rewritten."""
    return OverwritableDataset(
        spark, path, SCHEMAS["bars"], sort_by=BAR_KEY, file_format="csv"
    )


def seed_store(store: OverwritableDataset, history: DataFrame) -> None:
    """Initialize a bar store from historical prices if it does not exist yet."""
    if not store.exists():
        store.replace(_with_year(history, origin=STORED_ORIGIN))


def refresh_bars(
    store: OverwritableDataset,
    fetches: DataFrame,
    source: str = incremental.DEFAULT_SOURCE,
    per_symbol: bool = False,
) -> None:
    """Upsert one source's recent bars; see `incremental.filter_to_refresh_window` for the cutoff."""
    fetched_bars = incremental.normalize_fetched_bars(
        fetches.filter(col("source") == source)
    )
    latest_partition = sorted(
        store.partitions(), key=lambda partition: int(partition.get("year", 0))
    )[-1:]
    stored_bars = store.read(None if per_symbol else latest_partition)
    updates = incremental.filter_to_refresh_window(
        fetched_bars, stored_bars, per_symbol=per_symbol
    )
    store.merge(materialize(_with_year(updates, origin="fetched")), BAR_KEY)


def price_store(spark: SparkSession, base_dir: str) -> OverwritableDataset:
    """Return the store maintained by `sync_daily_prices`."""
    schema = f"""symbol string, time date, instrument string, source string, {OHLCV_SCHEMA},
        interval string, year int"""
    return OverwritableDataset(
        spark, f"{base_dir}/prices", schema, ["interval", "instrument", "year"], BAR_KEY
    )


def sync_daily_prices(
    fetches: DataFrame,
    listing: DataFrame,
    output_dir: str,
    history: DataFrame | None = None,
    source_priority: Sequence[str] = incremental.SOURCE_PRIORITY,
) -> DataFrame:
    """Upsert each symbol's valid bars from its highest-priority provider and return all stored prices.

    A new store is seeded with `history`. Also writes the rejected bars (`quarantine`), the symbols
    that need a full `reload`, the symbols that no provider returned (`unserved`), and a `catalog`.
    """
    fetched_bars = materialize(
        _with_year(
            incremental.validate_fetched_bars(fetches, source_priority),
            interval=DAILY_INTERVAL,
        )
    )
    append_deduplicated(
        fetched_bars.filter("reason IS NOT NULL"), f"{output_dir}/quarantine"
    )
    overwrite_dataset(except_symbols(listing, fetched_bars), f"{output_dir}/unserved")

    store = price_store(fetches.sparkSession, output_dir)
    if history is None or store.exists():
        partitions = collect_partitions(
            fetched_bars, ["interval", "year"]
        ) + _find_mislabelled_partitions(store, listing)
        stored_bars = store.read(partitions).drop("instrument")
    else:
        partitions = None
        stored_bars = _with_year(history, interval=DAILY_INTERVAL, source=STORED_ORIGIN)
    # Record restatements (once per symbol and fetch) before the upsert overwrites the old values.
    latest_fetches = fetched_bars.groupBy("symbol").agg(F.max("seq").alias("seq"))
    overlapping_bars = incremental.filter_overlapping_bars(stored_bars, fetches)
    restated_symbols = incremental.detect_restated_symbols(
        fetched_bars, overlapping_bars
    ).filter("needs_reload")
    append_deduplicated(
        restated_symbols.join(latest_fetches, "symbol"), f"{output_dir}/reload"
    )
    # Assign instrument types after the upsert so a reclassified symbol is moved, not duplicated.
    merged_bars = upsert(stored_bars, fetched_bars.filter("reason IS NULL"), BAR_KEY)
    store.replace(with_instrument_type(merged_bars, listing), partitions)

    prices = store.read()
    overwrite_dataset(
        _summarize_date_ranges(prices, store.partition_by), f"{output_dir}/catalog"
    )
    return prices.drop("interval", "year")


def _find_mislabelled_partitions(
    store: OverwritableDataset, listing: DataFrame
) -> list[PartitionSpec]:
    """Return the partitions containing symbols whose instrument type changed since they were stored."""
    stored_types = store.read().selectExpr(
        "symbol", "instrument AS stored_as", "interval", "year"
    )
    reclassified = with_instrument_type(stored_types.distinct(), listing).filter(
        "instrument != stored_as"
    )
    return collect_partitions(reclassified, ["interval", "year"])


def _summarize_date_ranges(
    bars: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    return bars.groupBy(*group_cols).agg(
        count("*").alias("row_count"),
        count_distinct("symbol").alias("symbols"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        *extra_aggs,
    )


@dataclass(frozen=True)
class MigrationResult:
    """Result of a migration. The catalog's totals allow reconciling the new store with the source."""

    store: OverwritableDataset
    catalog: DataFrame
    bytes_before: int
    bytes_after: int


def export_csv(bars: DataFrame, path: str) -> None:
    """Write bars, such as those of a migrated store, as unpartitioned CSV files."""
    write_files(bars.select(*BAR_KEY, *BAR_FIELDS), path, "csv")


def migrate_to_parquet(
    csv_path: str, listing: DataFrame, output_dir: str
) -> MigrationResult:
    """Convert CSV bars to Parquet partitioned by instrument and year, leaving the CSV unchanged."""
    spark = listing.sparkSession
    bars = with_instrument_type(
        _with_year(read_csv(spark, csv_path, SCHEMAS["bars"])), listing
    )
    store = OverwritableDataset(
        spark, f"{output_dir}/prices", bars.schema, ["instrument", "year"], BAR_KEY
    )
    store.replace(bars)
    catalog = _summarize_date_ranges(
        store.read(),
        store.partition_by,
        null_values().alias("null_values"),
        F.sum("close").alias("close_sum"),
        F.sum("volume").alias("volume_sum"),
    )
    bytes_before = HadoopDirectory(spark, csv_path).size()
    bytes_after = store.size()
    log.info(
        "migrated %s from %d bytes of CSV to %d bytes of Parquet",
        csv_path,
        bytes_before,
        bytes_after,
    )
    return MigrationResult(
        store,
        overwrite_dataset(catalog, f"{output_dir}/catalog"),
        bytes_before,
        bytes_after,
    )
