"""Common lookup queries on the raw tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tickloom.conventions import BAR_KEY, INDEX_SYMBOL, MAIN_EXCHANGE, REPORT_START
from tickloom.functions.numeric import is_true
from tickloom.functions.text import equals_ignore_case
from tickloom.news import timeline
from tickloom.operators import scans
from tickloom.operators.bars import latest_date, lookback
from tickloom.operators.series import VALUATION_GROUPS
from tickloom.operators.universe import instruments, search_symbols, stocks
from tickloom.relational.combine import (
    full_outer_join_all,
    filter_by_symbols,
    union_sources,
)
from tickloom.sources.replies import get_latest_events
from tickloom.sources.tables import read_table, read_tables


def price_history(
    spark: SparkSession,
    data_dir: str,
    symbols: scans.NameFilter = None,
    start: date = REPORT_START,
    end: date = date(2023, 9, 27),
    intervals: Sequence[str] = ("1D", "1W", "1M"),
) -> DataFrame:
    """Return bars in a date range per interval, by default for the index and main exchange."""
    bars, listing = read_tables(spark, data_dir, "bars", "listing")
    if symbols is None:
        main_exchange_symbols = (
            stocks(listing)
            .filter(equals_ignore_case("exchange", MAIN_EXCHANGE))
            .select("symbol")
        )
        symbols = main_exchange_symbols.union(spark.range(1).select(lit(INDEX_SYMBOL)))
    bars_by_interval = {
        interval: scans.history(bars, symbols, start, end, interval)
        for interval in intervals
    }
    return union_sources(bars_by_interval, "bar_interval").select(
        "bar_interval", *bars.columns
    )


def basket_lookback(
    spark: SparkSession,
    data_dir: str,
    basket: str = "TOP100",
    lengths: Sequence[str] = ("6W", "3M", "100b"),
    condition: str = "close > 50 AND volume > 1000000",
) -> DataFrame:
    """Return basket members' bars for each lookback window, flagging rows matching `condition`."""
    bars, listing = read_tables(spark, data_dir, "bars", "listing")
    member_bars = filter_by_symbols(bars, instruments(listing, basket=basket))
    return lookback(member_bars, lengths, latest_date(bars)).select(
        "lookback",
        *BAR_KEY,
        "close",
        "volume",
        is_true(expr(condition)).alias("matched"),
    )


def symbol_search(
    spark: SparkSession, data_dir: str, keyword: str = "gold"
) -> DataFrame:
    """Return the first ten instruments whose symbol or names contain `keyword`."""
    return search_symbols(read_table(spark, data_dir, "listing"), keyword)


def odd_lot_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid trades smaller than a board lot."""
    return scans.trades(read_table(spark, data_dir, "ticks"), kind="odd_lot")


def block_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated block (negotiated) trades from the feed."""
    return scans.block_trades(read_table(spark, data_dir, "feed_events"))


def company_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's current shareholders, subsidiaries and affiliates."""
    holdings = read_table(spark, data_dir, "holdings")
    kinds = ("shareholders", "subsidiaries", "affiliates")
    return union_sources(
        {kind: scans.company_records(holdings, kind) for kind in kinds}, "kind"
    )


def company_timeline(
    spark: SparkSession,
    data_dir: str,
    symbols: scans.NameFilter = None,
    kinds: scans.NameFilter = None,
) -> DataFrame:
    """Combine each listed company's profile, news, dividends, meetings and insider trades."""
    listing, articles, responses = read_tables(
        spark, data_dir, "listing", "articles", "replies"
    )
    return timeline.company_timeline(
        listing, articles, get_latest_events(responses), symbols, kinds
    )


def annual_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return top-level line items of annual statements as last restated, with English labels."""
    lines = scans.statements(
        read_table(spark, data_dir, "statements"), period="year", lang="en"
    )
    return scans.select_items(lines, level=1)


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last value per month of each economic, commodity, valuation and fund series."""
    return scans.series(read_table(spark, data_dir, "series"), period="M")


def valuation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each basket's P/E and P/B history, full outer joined on basket and date."""
    series = read_table(spark, data_dir, "series")
    join_keys = ["name", "report_time"]
    ratios = [
        scans.series(series, groups=[group]).selectExpr(*join_keys, f"value AS {group}")
        for group in VALUATION_GROUPS
    ]
    return full_outer_join_all(ratios, join_keys)
