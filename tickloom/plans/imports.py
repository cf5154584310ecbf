"""Plans for jobs that read additional input files from a `source` path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import intraday, prices, reloads
from tickloom.operators.providers import PROVIDERS
from tickloom.session import resolve_work_dir
from tickloom.sources.files import convert_format, read_files
from tickloom.sources.folders import HadoopDirectory
from tickloom.sources.tables import SCHEMAS, read_table, read_tables


def migrate_csv_store(
    spark: SparkSession, data_dir: str, source: str, folder: str = ""
) -> DataFrame:
    """Migrate the flat CSV bars at `source` to partitioned Parquet, and return the catalog."""
    listing = read_table(spark, data_dir, "listing")
    return prices.migrate_to_parquet(
        source, listing, resolve_work_dir(spark, folder)
    ).catalog


def export_csv_store(
    spark: SparkSession, data_dir: str, source: str, folder: str = ""
) -> DataFrame:
    """Convert the Parquet price store at `source` back to flat CSV, and return its bars."""
    csv_path = f"{resolve_work_dir(spark, folder)}/flat"
    convert_format(spark, source, csv_path, SCHEMAS["bars"], to="csv")
    return read_files(spark, csv_path, SCHEMAS["bars"], "csv")


def reload_histories(
    spark: SparkSession, data_dir: str, source: str, folder: str = ""
) -> DataFrame:
    """Reload restated symbols from the Parquet bars at `source`, and return the full store."""
    bars, fetches = read_tables(spark, data_dir, "bars", "bar_fetches")
    histories = read_files(spark, source, SCHEMAS["bars"], "parquet")
    return reloads.reload_restated(
        fetches, lambda *_: histories, resolve_work_dir(spark, folder), bars
    )


def standardize_providers(
    spark: SparkSession, data_dir: str, source: str, folder: str = ""
) -> DataFrame:
    """Normalize each provider's trades under `source` to one schema, then store and return them."""
    available_providers = filter(HadoopDirectory(spark, source).has, PROVIDERS)
    raw_trades = {
        name: spark.read.parquet(f"{source}/{name}") for name in available_providers
    }
    if not raw_trades:
        raise FileNotFoundError(
            f"{source} has a folder for none of {', '.join(PROVIDERS)}"
        )
    return intraday.standardize_raw_trades(raw_trades, resolve_work_dir(spark, folder))
