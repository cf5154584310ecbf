"""Query plans for intraday trade ticks and users' order fills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.conventions import BAR_KEY
from tickloom.functions.clock import trading_date
from tickloom.indicators import momentum, volume, with_indicators
from tickloom.operators import executions, ticks
from tickloom.operators.trailing import trailing_stats
from tickloom.sources.tables import read_table


def _read_valid_trades(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    return ticks.deduplicate_valid_trades(
        read_table(spark, data_dir, "ticks"), *extra_cols
    )


def resample_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample trades into price bars at each interval from one minute to one day."""
    return ticks.resample(_read_valid_trades(spark, data_dir))


def intraday_indicators(
    spark: SparkSession, data_dir: str, interval: str = "5m"
) -> DataFrame:
    """Return closes at `interval` with a running session VWAP and an RSI that spans sessions."""
    bars = ticks.resample(_read_valid_trades(spark, data_dir), [interval]).withColumns(
        {"time": col("bar_start"), "trading_date": trading_date("bar_start")}
    )
    session_vwap = volume.vwap("D", day="trading_date")
    return with_indicators(bars, session_vwap, momentum.rsi(), keep=[*BAR_KEY, "close"])


def session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trading statistics per symbol for each session and each market phase within it."""
    return ticks.session_stats(_read_valid_trades(spark, data_dir, "match_type"))


def volume_at_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate buy, sell and other volume by session and traded price."""
    return ticks.volume_at_price(_read_valid_trades(spark, data_dir, "match_type"))


def aggregate_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each symbol's similar trades and paginate them, newest first, 100 per page."""
    return ticks.paginate_tape(
        ticks.aggregate_trades(_read_valid_trades(spark, data_dir, "match_type"))
    )


def trailing_tick_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 24-hour price and volume statistics per symbol and trade timestamp."""
    return trailing_stats(_read_valid_trades(spark, data_dir))


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate trade-size quantiles and distinct price counts, per symbol and market-wide."""
    return ticks.trade_size_sketch(_read_valid_trades(spark, data_dir))


def fill_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each account's buy and sell fills into round trips, with holding time and P&L."""
    return executions.match_round_trips(read_table(spark, data_dir, "fills"))


def fill_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fill's slippage against its session VWAP."""
    return executions.slippage(
        read_table(spark, data_dir, "fills"), _read_valid_trades(spark, data_dir)
    )
