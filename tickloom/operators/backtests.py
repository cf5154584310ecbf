"""Backtests of trading strategies on each symbol's historical bars."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, inline, month, year

from tickloom.conventions import BAR_KEY, WILDCARD, TIE_TOLERANCE
from tickloom.functions.numeric import round_six_decimals
from tickloom.functions.rolling import Rolling
from tickloom.indicators import momentum, volatility
from tickloom.indicators.core import recursive, with_indicators
from tickloom.indicators.histories import Histories
from tickloom.operators.signals import OVERSOLD
from tickloom.relational.keys import first_per_key, top_n

SmaPair = tuple[int, int]

# Default grid of (short, long) moving average lengths to search.
SMA_PAIRS = tuple(product((5, 10, 15, 20, 25), (50, 100, 150, 200)))
PAIR_KEY = ("short_length", "long_length")

PNL_PCT_EXPR = "100 * (exit_price - entry_price) / entry_price AS pnl_pct"


def crossover_trades(bars: DataFrame, short: int = 20, long: int = 50) -> DataFrame:
    """Return the closed trades of a moving average crossover strategy, filled at the close.

    Only a strict crossover, with no tie in between, is a signal. A tie can therefore lead to two
    consecutive buy signals, in which case the later one is the entry.
    """
    w = Rolling()
    spread_sign = f"signum({w.exact_lead('close', short, long)})"
    crossovers = w.select(bars, {"jump": w.change(spread_sign)}).filter("abs(jump) = 2")
    w = Rolling()
    trade_cols = {
        "entry_date": w.lag("time"),
        "exit_date": "time",
        "entry_price": w.lag("close"),
        "exit_price": "close",
    }
    paired = w.select(
        crossovers, {**trade_cols, "closed": f"jump < 0 AND {w.lag('jump')} > 0"}
    )
    return paired.filter("closed").selectExpr("symbol", *trade_cols, PNL_PCT_EXPR)


@recursive(
    "high, low, close",
    "entry_date date, entry_price, exit_price, stopped boolean, closed boolean",
    whole_history=True,
)
def _bracket_exits(h: Histories, stop_multiple: float, target_multiple: float):
    high, low, close = h["high"], h["low"], h["close"]
    atr = volatility.atr().on(h)["atr"]
    stop = close - stop_multiple * atr
    target = close + target_multiple * atr
    oversold = OVERSOLD - momentum.rsi().on(h)["rsi"] > TIE_TOLERANCE
    # Entry row index of the position open after each bar, or -1 if there is none.
    open_entry = np.full(len(h), -1)
    stopped = np.zeros(len(h), bool)
    closed = np.zeros(len(h), bool)
    for idx in h.steps(1):
        entry = open_entry[idx - 1]
        in_position = entry >= 0
        stopped[idx] = in_position & (low[idx] - stop[entry] <= TIE_TOLERANCE)
        closed[idx] = stopped[idx] | (
            in_position & (target[entry] - high[idx] <= TIE_TOLERANCE)
        )
        open_entry[idx] = np.where(
            closed[idx], -1, np.where(~in_position & oversold[idx], idx, entry)
        )
    entry = np.maximum(np.roll(open_entry, 1), 0)
    return {
        "entry_date": h.table["time"].to_numpy()[entry],
        "entry_price": close[entry],
        "exit_price": np.where(stopped, stop[entry], target[entry]),
        "stopped": stopped,
        "closed": closed,
    }


def bracket_trades(
    bars: DataFrame, stop: float = 2.0, target: float = 3.0
) -> DataFrame:
    """Return the closed trades from buying oversold closes, with exits set in ATR multiples.

    A bar that hits both the stop-loss and the take-profit conservatively counts as stopped out.
    """
    exits = with_indicators(
        bars, _bracket_exits(stop, target), keep=BAR_KEY, only="closed"
    )
    return exits.selectExpr(
        "symbol",
        "entry_date",
        "time AS exit_date",
        "entry_price",
        "exit_price",
        PNL_PCT_EXPR,
        "IF(stopped, 'SL', 'TP') AS exit_reason",
    )


def trade_stats(trades: DataFrame) -> DataFrame:
    """Compute win rate and percentage P&L per symbol, and across all trades under `*`."""
    return (
        trades.rollup("symbol")
        .agg(
            count("*").alias("trades"),
            expr("100 * count_if(pnl_pct > 0) / count(*)").alias("win_rate"),
            avg("pnl_pct").alias("avg_pnl"),
            expr("avg(pnl_pct) FILTER (WHERE pnl_pct > 0)").alias("avg_win"),
            expr("avg(pnl_pct) FILTER (WHERE pnl_pct < 0)").alias("avg_loss"),
            F.sum("pnl_pct").alias("total_pnl"),
        )
        .fillna(WILDCARD, "symbol")
    )


def _compute_positions(bars: DataFrame, pairs: Sequence[SmaPair]) -> DataFrame:
    """Compute each bar's log return and, per SMA pair, the position before and after the bar.

    Pairs are columns rather than rows, so each average is computed once and no bar is duplicated.
    """
    w = Rolling()
    columns = {"log_return": f"ln(close / {w.lag('close')})"}
    for index, (short, long) in enumerate(pairs):
        in_position = f"(({w.exact_lead('close', short, long)} > 0) <=> true)"
        columns |= {
            f"after{index}": w.named(in_position),
            f"before{index}": w.lag(in_position),
        }
    return w.select(bars, columns, BAR_KEY)


def _score_pairs(
    bars: DataFrame, pairs: Sequence[SmaPair], **periods: Column
) -> DataFrame:
    """Compute `crossovers` and compounded percent `total_return` per symbol, pair and period."""
    scores = ", ".join(
        f"""struct(
            {short} AS short_length, {long} AS long_length,
            count_if(before{index} != after{index}) AS crossovers,
            100 * expm1(sum(IF(before{index}, log_return, 0))) AS total_return)"""
        for index, (short, long) in enumerate(pairs)
    )
    return (
        _compute_positions(bars, pairs)
        .groupBy("symbol", *(period.alias(name) for name, period in periods.items()))
        .agg(expr(f"array({scores}) AS scores"))
        .select("symbol", *periods, inline("scores"))
    )


def _ranking_order(score_col: str) -> list[Column | str]:
    return [round_six_decimals(score_col).desc(), *PAIR_KEY]


def sma_grid_search(bars: DataFrame, pairs: Sequence[SmaPair] = SMA_PAIRS) -> DataFrame:
    """Rank pairs per symbol by the return from holding while the short SMA is above the long."""
    ranked = top_n(
        _score_pairs(bars, pairs),
        _ranking_order("total_return"),
        len(pairs),
        ["symbol"],
    )
    return ranked.selectExpr(
        "symbol",
        *PAIR_KEY,
        "rank",
        "crossovers",
        "total_return",
        "coalesce(try_divide(total_return, crossovers), 0) AS return_per_trade",
    )


def walk_forward(
    bars: DataFrame, pairs: Sequence[SmaPair] = SMA_PAIRS, train_months: int = 8
) -> DataFrame:
    """Per symbol and year, select the best pair on the first `train_months` and test on the rest."""
    yearly_returns = (
        _score_pairs(
            bars, pairs, year=year("time"), training=month("time") <= train_months
        )
        .groupBy("symbol", "year", *PAIR_KEY)
        .agg(
            expr("max(total_return) FILTER (WHERE training) AS train_return"),
            expr("max(total_return) FILTER (WHERE NOT training) AS test_return"),
        )
        .filter("train_return IS NOT NULL AND test_return IS NOT NULL")
    )
    return first_per_key(
        yearly_returns, ["symbol", "year"], _ranking_order("train_return")
    )
