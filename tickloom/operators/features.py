"""Latest technical features and strength scores per stock, used as input to stock screens."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    try_divide,
    when,
    zeroifnull,
)

from tickloom.conventions import BAR_KEY, INDEX_SYMBOL
from tickloom.functions.numeric import (
    exceeds,
    percent_change,
    percent_of,
    round_six_decimals,
)
from tickloom.functions.rolling import Rolling
from tickloom.indicators import momentum, trend
from tickloom.indicators.core import Indicator, latest_indicators, windowed
from tickloom.operators.bars import (
    filter_complete_bars,
    forward_fill_index,
    index_level,
    latest_date,
    filter_priced_bars,
)
from tickloom.operators.signals import TRENDING_ADX
from tickloom.operators.universe import stocks
from tickloom.relational.combine import filter_by_symbols
from tickloom.relational.ordered import percentile_rank, with_rank_counts
from tickloom.session import materialize

EMA_LENGTHS = (20, 50, 200)

# Weight of each trailing return in the momentum score, keyed by lookback in calendar days.
MOMENTUM_WEIGHTS = {90: 0.4, 180: 0.2, 270: 0.2, 365: 0.2}

# Weight of each strength score component. Every component ranges from 0 to 100.
STRENGTH_WEIGHTS = {"momentum_rank": 0.5, "trend_score": 0.3, "rsi": 0.2}


@windowed
def _lagged_close(w: Rolling, days: int):
    """Return the close as of `days` calendar days before the symbol's last bar."""
    within_cutoff = f"time <= date_sub({w.overall('max(time)')}, {days})"
    return {
        f"close_{days}d": w.overall(f"last(IF({within_cutoff}, close, NULL), true)")
    }


@windowed
def _recent_activity(w: Rolling, length: int):
    """Compute liquidity and price range over the last `length` bars, or null with fewer bars."""
    bar_count = w.overall("count(*)")

    def agg_recent(agg_func: str, expr: str) -> str:
        is_recent = (
            f"{bar_count} >= {length} AND {w.row_number()} > {bar_count} - {length}"
        )
        return w.overall(f"{agg_func}(IF({is_recent}, {expr}, NULL))")

    return {
        "adtv": agg_recent("avg", "close * volume"),
        "avg_volume": agg_recent("avg", "volume"),
        "change_pct": f"100 * {w.growth('close')}",
        "volume_breakout": f"100 * (try_divide(volume, {agg_recent('avg', 'volume')}) - 1)",
        "fluctuation": f"100 * ({agg_recent('max', 'close')} / {agg_recent('min', 'close')} - 1)",
    }


def _ema_indicators() -> list[Indicator]:
    return [trend.ema(length).pick(**{f"ema{length}": "ema"}) for length in EMA_LENGTHS]


def screen_features(
    bars: DataFrame, listing: DataFrame, index_symbol: str = INDEX_SYMBOL
) -> DataFrame:
    """Compute liquidity, 3-month relative strength and trend at each stock's latest valid bar."""
    valid_bars = filter_priced_bars(bars, "volume").filter("volume IS NOT NULL")
    latest = latest_indicators(
        filter_by_symbols(valid_bars, stocks(listing)),
        _recent_activity(30),
        _lagged_close(90),
        *_ema_indicators(),
        momentum.macd().pick("macd"),
        momentum.rsi(),
        keep=[*BAR_KEY, "close"],
    )
    latest = materialize(
        latest.withColumn("return_3m", percent_change("close", "close_90d"))
    )
    # The index has one row per calendar day, so it is small enough to broadcast.
    index = forward_fill_index(index_level(valid_bars, index_symbol), latest_date(bars))
    lagged_index = index.selectExpr(
        "date_add(time, 90) AS time", "index_close AS index_base"
    )
    return (
        with_rank_counts(latest, round_six_decimals("return_3m"))
        .join(broadcast(index), "time", "left")
        .join(broadcast(lagged_index), "time", "left")
        .select(
            *BAR_KEY,
            "close",
            "adtv",
            "volume_breakout",
            "fluctuation",
            "return_3m",
            (col("return_3m") - percent_change("index_close", "index_base")).alias(
                "vs_index"
            ),
            percent_of("lower", col("ranked") - 1).alias("rs"),
            percent_change("close", "ema20").alias("price_ema20"),
            percent_change("ema20", "ema50").alias("ema20_ema50"),
            percent_change("ema50", "ema200").alias("ema50_ema200"),
            "macd",
            "rsi",
            "change_pct",
            "avg_volume",
        )
    )


def _weighted_mean(pairs: Sequence[tuple[Column, float]]) -> Column:
    """Return the weighted mean of (value, weight) pairs, ignoring null values."""
    weight_sum = sum(value.isNotNull().cast("int") * weight for value, weight in pairs)
    return try_divide(
        sum(zeroifnull(value) * weight for value, weight in pairs), weight_sum
    )


def strength_scores(bars: DataFrame, listing: DataFrame) -> DataFrame:
    """Compute a `strength` score from 0 to 100 and a `trend` label for every listed stock.

    Strength is a weighted mean of three components: the percentile rank of the weighted trailing
    return, the share of trend checks passed (close > EMA 20, EMA 20 > EMA 50, EMA 50 > EMA 200),
    and RSI. Components without enough history are excluded. A trend is strong when all three
    checks agree and ADX confirms it, and UNKNOWN when there are too few bars for any check.
    """
    symbols = stocks(listing).select("symbol")
    latest = latest_indicators(
        filter_by_symbols(filter_complete_bars(bars).filter("close > 0"), symbols),
        *(_lagged_close(days) for days in MOMENTUM_WEIGHTS),
        *_ema_indicators(),
        momentum.rsi(),
        trend.adx().pick("adx"),
        momentum.ao(),
        keep=[*BAR_KEY, "close"],
    )
    returns = [
        (percent_change("close", f"close_{d}d"), w) for d, w in MOMENTUM_WEIGHTS.items()
    ]
    trend_cols = ["close", *(f"ema{length}" for length in EMA_LENGTHS)]
    trend_checks = [
        when(exceeds(fast, slow), 100)
        .when(exceeds(slow, fast), 0)
        .when(isnotnull(slow), 50)
        for fast, slow in zip(trend_cols, trend_cols[1:])
    ]
    components = {
        "momentum": round_six_decimals(_weighted_mean(returns)),
        "trend_score": _weighted_mean([(check, 1) for check in trend_checks]),
    }
    scored = materialize(latest.withColumns(components))
    ranked = percentile_rank(scored, "momentum", name="momentum_rank")
    score = col("trend_score")
    is_confirmed = isnotnull(trend_cols[-1]) & exceeds("adx", TRENDING_ADX)
    trend_label = (
        when(is_confirmed & (score == 100), "STRONG_UPTREND")
        .when(is_confirmed & (score == 0), "STRONG_DOWNTREND")
        .when(score > 50, "UPTREND")
        .when(score < 50, "DOWNTREND")
        .when(score == 50, "SIDEWAYS")
        .otherwise("UNKNOWN")
    )
    strength = _weighted_mean(
        [(col(name), weight) for name, weight in STRENGTH_WEIGHTS.items()]
    )
    ao_trend = when(exceeds("ao", 0), "ABOVE_ZERO").when(exceeds(0, "ao"), "BELOW_ZERO")
    return symbols.join(ranked, "symbol", "left").select(
        *BAR_KEY,
        "close",
        strength.alias("strength"),
        trend_label.alias("trend"),
        "momentum",
        "momentum_rank",
        "trend_score",
        "rsi",
        "adx",
        ao_trend.alias("ao_trend"),
    )
