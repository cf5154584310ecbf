"""Technical indicator families, computed with default settings on each symbol's complete bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.conventions import BAR_KEY
from tickloom.indicators import momentum, statistics, trend, volatility, volume
from tickloom.indicators.core import Indicator, with_indicators
from tickloom.operators import levels
from tickloom.operators.bars import filter_complete_bars
from tickloom.sources.tables import read_table


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_complete_bars(read_table(spark, data_dir, "bars"))


def _compute_indicators(
    spark: SparkSession, data_dir: str, indicators: list[Indicator]
) -> DataFrame:
    return with_indicators(_bars(spark, data_dir), *indicators, keep=BAR_KEY)


def moving_average_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the SMA, WMA, HMA, ALMA and VWMA moving averages and the linear regression line."""
    indicators = [
        trend.sma(),
        trend.wma(),
        trend.hma(),
        trend.alma(),
        trend.vwma(),
        trend.linreg(),
    ]
    return _compute_indicators(spark, data_dir, indicators)


def ema_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute EMA, SMMA, MACD, PVO, and the true strength, force and mass indices."""
    averages = [trend.ema(), trend.smma()]
    oscillators = [
        momentum.macd(),
        volume.pvo(),
        momentum.tsi(),
        volume.efi(),
        volatility.massi(),
    ]
    return _compute_indicators(spark, data_dir, averages + oscillators)


def adx_directional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute true range, ATR, directional movement and ADX."""
    indicators = [volatility.true_range(), volatility.atr(), trend.dm(), trend.adx()]
    return _compute_indicators(spark, data_dir, indicators)


def price_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Ichimoku lines, midprice, Donchian channel and Aroon from rolling highs and lows."""
    indicators = [
        trend.ichimoku(),
        statistics.midprice(),
        volatility.donchian(),
        trend.aroon(),
    ]
    return _compute_indicators(spark, data_dir, indicators)


def parabolic_sar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Parabolic SAR level, acceleration factor and trend direction."""
    return _compute_indicators(spark, data_dir, [trend.psar()])


def supertrend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Supertrend line, its upper and lower bands, and its direction."""
    return _compute_indicators(spark, data_dir, [trend.supertrend()])


def anchored_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical prices and VWAP anchored to the start of the day, week and month."""
    anchors = {"vwap_day": "D", "vwap_week": "W", "vwap_month": "M"}
    vwaps = [
        volume.vwap(anchor).pick(**{name: "vwap"}) for name, anchor in anchors.items()
    ]
    typical_prices = [statistics.hl2(), statistics.hlc3(), statistics.ohlc4()]
    return _compute_indicators(spark, data_dir, typical_prices + vwaps)


def pivot_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, weekly and monthly pivot, resistance and support levels."""
    return levels.pivot_points(_bars(spark, data_dir))


def volume_profile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's up, down and total volume in ten equal-width price bins."""
    return levels.volume_profile(_bars(spark, data_dir))


def rsi_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RSI, SMA-based RSI, the Chande momentum oscillator and stochastic RSI."""
    indicators = [
        momentum.rsi(),
        momentum.rsi_simple(),
        momentum.cmo(),
        momentum.stochrsi(),
    ]
    return _compute_indicators(spark, data_dir, indicators)


def range_oscillators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stochastic oscillator, Williams %R, CCI and the ultimate oscillator."""
    indicators = [momentum.stoch(), momentum.willr(), momentum.cci(), momentum.uo()]
    return _compute_indicators(spark, data_dir, indicators)


def momentum_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC, momentum, awesome oscillator, KST, center of gravity and direction flags."""
    rates = [
        momentum.roc(),
        momentum.mom(),
        momentum.ao(),
        momentum.kst(),
        momentum.cg(),
    ]
    return _compute_indicators(
        spark, data_dir, [*rates, statistics.increasing(), statistics.decreasing()]
    )


def fisher_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Fisher transform of the range-normalized price, and its signal line."""
    return _compute_indicators(spark, data_dir, [momentum.fisher()])


def bollinger_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands, standard and mean absolute deviation, variance and ulcer index."""
    dispersion = [
        volatility.stdev(),
        statistics.variance(),
        statistics.mad(),
        volatility.ui(),
    ]
    return _compute_indicators(spark, data_dir, [volatility.bbands(), *dispersion])


def keltner_squeeze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Keltner channel, and volatility squeezes at three widths with their momentum."""
    return _compute_indicators(
        spark, data_dir, [volatility.kc(), volatility.squeeze_pro()]
    )


def volume_flow_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute OBV, accumulation/distribution, CMF, MFI, ease of movement and NVI."""
    indicators = [
        volume.obv(),
        volume.ad(),
        volume.cmf(),
        volume.mfi(),
        volume.eom(),
        volume.nvi(),
    ]
    return _compute_indicators(spark, data_dir, indicators)
