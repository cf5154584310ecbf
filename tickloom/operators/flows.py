"""Daily trading flows: foreign and proprietary trading, negotiated deals and order statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, trunc, when

from tickloom.functions.numeric import percent_of, total
from tickloom.relational.keys import latest_per_key

FLOW_KEY = ("symbol", "flow_type", "trading_date")


def get_latest_flows(flows: DataFrame, *flow_types: str) -> DataFrame:
    """Return the latest revision of each daily flow, optionally filtered to `flow_types`."""
    filtered = flows.filter(col("flow_type").isin(*flow_types)) if flow_types else flows
    return latest_per_key(filtered, FLOW_KEY)


def _filter_bars_to_flow_period(bars: DataFrame, flows: DataFrame) -> DataFrame:
    """Keep bars from the first month in `flows` onward, so the scan can skip older data."""
    first_month = flows.agg(trunc(F.min("trading_date"), "month")).scalar()
    return bars.filter(col("time") >= first_month)


def with_net_flow(flows: DataFrame, bars: DataFrame) -> DataFrame:
    """Add net volume and value, and buy and sell volume as percentages of daily matched volume."""
    volumes = _filter_bars_to_flow_period(bars, flows).filter("volume > 0")
    volumes = volumes.selectExpr("symbol", "time AS trading_date", "volume")
    metrics = {
        "net_vol": expr("buy_vol - sell_vol"),
        "net_val": expr("buy_val - sell_val"),
        "buy_share_pct": percent_of("buy_vol", "volume"),
        "sell_share_pct": percent_of("sell_vol", "volume"),
    }
    with_volume = flows.join(volumes, ["symbol", "trading_date"], "left")
    return with_volume.withColumns(metrics).drop("volume")


def period_summary(flows: DataFrame, bars: DataFrame) -> DataFrame:
    """Aggregate matched, negotiated and net foreign volume and order sizes by stock and month."""
    deal, foreign, orders = (
        col("flow_type") == name for name in ("deal", "foreign", "orders")
    )
    monthly_flows = (
        get_latest_flows(flows)
        .groupBy("symbol", trunc("trading_date", "month").alias("month_start"))
        .agg(
            total("buy_vol", deal).alias("total_deal_volume"),
            avg(when(deal, col("buy_vol"))).alias("average_deal_volume"),
            (total("buy_vol", foreign) - total("sell_vol", foreign)).alias(
                "foreign_net_volume"
            ),
            total("buy_orders", orders).alias("buy_orders"),
            total("sell_orders", orders).alias("sell_orders"),
            total("buy_vol", orders).alias("bid"),
            total("sell_vol", orders).alias("offered"),
        )
    )
    matched_volumes = (
        _filter_bars_to_flow_period(bars, flows)
        .groupBy("symbol", trunc("time", "month").alias("month_start"))
        .agg(
            F.sum("volume").alias("matched"),
            avg("volume").alias("average_match_volume"),
        )
    )
    return monthly_flows.join(
        matched_volumes, ["symbol", "month_start"], "left"
    ).selectExpr(
        "symbol",
        "month_start",
        "coalesce(matched, 0) AS total_match_volume",
        "total_deal_volume",
        "foreign_net_volume",
        "buy_orders",
        "sell_orders",
        "average_match_volume",
        "average_deal_volume",
        "try_divide(bid, buy_orders) AS avg_buy_order_volume",
        "try_divide(offered, sell_orders) AS avg_sell_order_volume",
    )
