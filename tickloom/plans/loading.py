"""Plans for jobs that load raw data into stores and return the stored rows or a report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import companies, intraday, nightly, prices, quotes
from tickloom.operators import rankings
from tickloom.operators.universe import category_stats, stocks
from tickloom.session import resolve_work_dir
from tickloom.sources.tables import read_table, read_tables


def bar_store_refresh(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Upsert the last week's fetched bars into the bar store, and return the full store."""
    bars, fetches = read_tables(spark, data_dir, "bars", "bar_fetches")
    store = prices.bar_store(spark, f"{resolve_work_dir(spark, folder)}/bars")
    prices.seed_store(store, bars)
    prices.refresh_bars(store, fetches)
    return store.read().drop("year")


def ohlcv_daily_sync(spark: SparkSession, data_dir: str, folder: str = "") -> DataFrame:
    """Merge each symbol's validated bars from its preferred provider, and return the full store."""
    bars, fetches, listing = read_tables(
        spark, data_dir, "bars", "bar_fetches", "listing"
    )
    return prices.sync_daily_prices(
        fetches, listing, resolve_work_dir(spark, folder), history=bars
    )


def quotes_schema_guard(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Validate each JSON price load and return its status: accept, warn or quarantine."""
    responses = read_table(spark, data_dir, "replies")
    return quotes.validate_quote_loads(responses, resolve_work_dir(spark, folder))


def custom_quotes_enrich(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Convert each symbol's latest valid JSON price load into bars with indicators."""
    return quotes.enrich_quotes(
        read_table(spark, data_dir, "replies"), resolve_work_dir(spark, folder)
    )


def ticker_json_export(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Write each symbol's full history as one JSON payload, and return the payloads."""
    return quotes.export_payloads(
        read_table(spark, data_dir, "bars"), resolve_work_dir(spark, folder)
    )


def nightly_sync_all(spark: SparkSession, data_dir: str, folder: str = "") -> DataFrame:
    """Load all datasets, and return the status and row counts of each."""
    return nightly.sync_all(spark, data_dir, resolve_work_dir(spark, folder)).drop(
        "error"
    )


def reference_sync(spark: SparkSession, data_dir: str, folder: str = "") -> DataFrame:
    """Store the instrument lists and basket members, and return a summary by category."""
    listing = read_table(spark, data_dir, "listing")
    return category_stats(
        companies.sync_instruments(listing, resolve_work_dir(spark, folder))
    )


def financial_statements_sync(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Merge new and restated line items into the store, and return their current versions."""
    statements = read_table(spark, data_dir, "statements")
    return companies.sync_statements(statements, resolve_work_dir(spark, folder))


def trading_stats_sync(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Store and return daily investor flows, with net flow and share of daily volume."""
    flows, bars = read_tables(spark, data_dir, "flows", "bars")
    return companies.sync_trading_stats(flows, bars, resolve_work_dir(spark, folder))


def event_calendar_sync(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Store and return dividends, meetings and insider trades parsed from calendar responses."""
    return companies.sync_events(
        read_table(spark, data_dir, "replies"), resolve_work_dir(spark, folder)
    )


def intraday_ticks_sync(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Deduplicate and store valid trades, and return counts and gaps per session."""
    return intraday.sync_ticks(
        read_table(spark, data_dir, "ticks"), resolve_work_dir(spark, folder)
    )


def price_board_eod(spark: SparkSession, data_dir: str, folder: str = "") -> DataFrame:
    """Store and return end-of-day price boards with prices, change and totals per symbol."""
    ticks, bars, listing = read_tables(spark, data_dir, "ticks", "bars", "listing")
    return intraday.write_price_boards(
        ticks, bars, listing, resolve_work_dir(spark, folder)
    )


def liquid_universe(spark: SparkSession, data_dir: str, folder: str = "") -> DataFrame:
    """Save and return the "liquid" watchlist: the 300 most traded stocks of the last 50 days."""
    bars, listing = read_tables(spark, data_dir, "bars", "listing")
    liquid_stocks = rankings.liquid_universe(bars, stocks(listing))
    return companies.save_watchlist(
        liquid_stocks, resolve_work_dir(spark, folder), "liquid"
    )
