"""Query plans for per-symbol returns, risk and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, month

from tickloom.conventions import INDEX_SYMBOL
from tickloom.functions.text import coalesce_unknown
from tickloom.operators import distributions, peers, performance
from tickloom.operators.bars import (
    daily_returns,
    index_level,
    latest_date,
    filter_priced_bars,
)
from tickloom.operators.correlations import correlation_matrix
from tickloom.operators.universe import basket_members, stocks
from tickloom.session import materialize
from tickloom.sources.tables import read_table, read_tables


def equity_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns, the buy-and-hold equity curve and its drawdown."""
    return performance.equity_curve(
        filter_priced_bars(read_table(spark, data_dir, "bars"))
    )


def period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and yearly returns, both compounded and from first to last close."""
    return performance.period_returns(
        filter_priced_bars(read_table(spark, data_dir, "bars"))
    )


def monthly_return_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each symbol's monthly returns into a year-by-month table."""
    return performance.return_grid(
        filter_priced_bars(read_table(spark, data_dir, "bars"))
    )


def rolling_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling volatility, Sharpe ratio and excess return over the index."""
    bars = read_table(spark, data_dir, "bars")
    return performance.rolling_risk(filter_priced_bars(bars), index_level(bars))


def benchmark_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the beta, alpha and correlation of each symbol's daily returns against the index."""
    returns = daily_returns(read_table(spark, data_dir, "bars"))
    is_index = col("symbol") == INDEX_SYMBOL
    return performance.regress_on_benchmark(
        returns.filter(~is_index), returns.filter(is_index)
    )


def trailing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's 52-week range and returns from one month to since inception."""
    bars = read_table(spark, data_dir, "bars")
    return performance.trailing_summary(filter_priced_bars(bars), latest_date(bars))


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each symbol's daily returns with 50 equal-width bins."""
    returns = daily_returns(read_table(spark, data_dir, "bars"))
    bins = distributions.histogram(
        returns, "daily_return", edges=("return_from", "return_to")
    )
    return bins.withColumnRenamed("count", "days")


def return_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of monthly stock returns by sector and calendar month."""
    bars, listing = read_tables(spark, data_dir, "bars", "listing")
    sectors = stocks(listing).select(
        "symbol", coalesce_unknown("sector").alias("sector")
    )
    returns = performance.monthly_returns(filter_priced_bars(bars)).join(
        sectors, "symbol"
    )
    sector_returns = returns.select(
        "sector", month("month_start").alias("month"), "monthly_return"
    )
    stats = distributions.box_stats(
        materialize(sector_returns), "monthly_return", ["sector", "month"]
    )
    return stats.withColumnsRenamed({"minimum": "min_return", "maximum": "max_return"})


def growth_percentile_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-sectional percentiles of growth since the first close, at each time step."""
    growth_paths = performance.growth_paths(
        filter_priced_bars(read_table(spark, data_dir, "bars"))
    )
    return distributions.percentile_bands(growth_paths)


def basket_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of daily returns within each index basket."""
    bars, listing = read_tables(spark, data_dir, "bars", "listing")
    return correlation_matrix(bars, basket_members(listing))


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stock's five most correlated peers across the market over the last year."""
    bars, listing = read_tables(spark, data_dir, "bars", "listing")
    return peers.find_correlated_peers(bars, stocks(listing))
