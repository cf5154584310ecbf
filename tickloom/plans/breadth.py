"""Market breadth queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.text import coalesce_unknown
from tickloom.jobs.breadth import build_weekly_breadth
from tickloom.operators.bars import index_level
from tickloom.operators.breadth import (
    join_index_close,
    unpivot_by_ma_length,
    daily_breadth,
    index_correlation,
)
from tickloom.operators.universe import filter_eligible_stocks, stocks
from tickloom.relational.combine import filter_by_symbols
from tickloom.session import resolve_work_dir
from tickloom.sources.tables import read_tables


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily share of main-exchange stocks above their moving averages, with the index close."""
    listing, bars = read_tables(spark, data_dir, "listing", "bars")
    breadth = daily_breadth(filter_by_symbols(bars, filter_eligible_stocks(listing)))
    return join_index_close(breadth, index_level(bars))


def breadth_weekly_build(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Refresh the price panel with the latest fetches, then write and return market breadth."""
    listing, bars, fetches = read_tables(
        spark, data_dir, "listing", "bars", "bar_fetches"
    )
    return build_weekly_breadth(listing, bars, fetches, resolve_work_dir(spark, folder))


def sector_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily breadth per sector across all exchanges to identify the leading sectors."""
    listing, bars = read_tables(spark, data_dir, "listing", "bars")
    sectors = stocks(listing).select(
        "symbol", coalesce_unknown("sector").alias("sector")
    )
    breadth = daily_breadth(bars.join(sectors, "symbol"), by=["sector"])
    return unpivot_by_ma_length(breadth, ["time", "sector"])


def breadth_index_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each breadth series and the index, per year."""
    return index_correlation(market_breadth(spark, data_dir))
