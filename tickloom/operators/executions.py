"""Realized P&L and execution quality from users' trade logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct, when

from tickloom.functions.clock import trading_date
from tickloom.functions.text import equals_ignore_case
from tickloom.relational.combine import prepare_for_skew_join
from tickloom.relational.ordered import with_lag


def _with_direction(fills: DataFrame) -> DataFrame:
    direction = when(equals_ignore_case("side", "buy"), 1).when(
        equals_ignore_case("side", "sell"), -1
    )
    return fills.withColumns(
        {"direction": direction, "trading_date": trading_date("time")}
    )


def filter_valid_fills(fills: DataFrame) -> DataFrame:
    """Keep buys (`direction` 1) and sells (-1) with positive price and quantity; add their date."""
    return _with_direction(fills).filter(
        "price > 0 AND quantity > 0 AND direction IS NOT NULL"
    )


def match_round_trips(fills: DataFrame) -> DataFrame:
    """Match each sell to the immediately preceding buy in the same account and symbol.

    A market maker's account can heavily skew the data, so long histories are split across tasks.
    """
    paired = with_lag(
        filter_valid_fills(fills).drop("side"),
        "entry",
        struct("fill_id", "direction", "price", "quantity", "trading_date"),
        keys=["account_id", "symbol"],
        order=["time", "fill_id"],
    )
    return paired.filter("direction < 0 AND entry.direction > 0").selectExpr(
        "fill_id AS exit_fill_id",
        "entry.fill_id AS entry_fill_id",
        "account_id",
        "symbol",
        "least(quantity, entry.quantity) AS quantity",
        "datediff(trading_date, entry.trading_date) AS holding_days",
        "least(quantity, entry.quantity) * (price - entry.price) AS pnl",
        "100 * (price / entry.price - 1) AS pnl_pct",
    )


def slippage(fills: DataFrame, trades: DataFrame) -> DataFrame:
    """Compute each fill's slippage against its session VWAP; positive means a worse price."""
    session_vwaps = trades.groupBy(
        "symbol", trading_date("time").alias("trading_date")
    ).agg(expr("sum(price * volume) / sum(volume)").alias("session_vwap"))
    return (
        _with_direction(fills)
        .join(prepare_for_skew_join(session_vwaps), ["symbol", "trading_date"], "left")
        .withColumn("slippage", expr("direction * (price - session_vwap)"))
        .selectExpr(
            "fill_id",
            "account_id",
            "symbol",
            "trading_date",
            "session_vwap",
            "slippage",
            "10000 * slippage / session_vwap AS slippage_bps",
            "slippage * quantity AS slippage_cost",
        )
    )
