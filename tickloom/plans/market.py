"""Query plans for daily market summaries, rankings and economic series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickloom.operators import flows, market, rankings, series
from tickloom.operators.bars import (
    filter_complete_bars,
    bars_since_with_previous,
    filter_priced_bars,
    roll_up,
)
from tickloom.operators.universe import basket_members, stocks
from tickloom.relational.combine import filter_by_symbols
from tickloom.sources.tables import read_table, read_tables


def _read_stock_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.stock_changes(*read_tables(spark, data_dir, "bars", "listing"))


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample complete daily bars into weekly and monthly bars."""
    return roll_up(
        filter_complete_bars(read_table(spark, data_dir, "bars")),
        {"1W": "W", "1M": "M"},
    )


def advance_decline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute advancers, decliners, totals and price change dispersion per day and exchange."""
    return market.advance_decline(_read_stock_changes(spark, data_dir))


def exchange_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate symbols traded, volume, value and mean price change per session and exchange."""
    price_board = market.price_board(
        *read_tables(spark, data_dir, "ticks", "bars", "listing")
    )
    return market.exchange_totals(price_board)


def trading_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize matched, negotiated, foreign and order activity per stock and month."""
    return flows.period_summary(*read_tables(spark, data_dir, "flows", "bars"))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers, losers and most traded stocks per day and exchange."""
    return rankings.top_movers(_read_stock_changes(spark, data_dir))


def basket_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize advancers, decliners, turnover and top-ten rankings per index basket and day."""
    bars, listing = read_tables(spark, data_dir, "bars", "listing")
    return rankings.basket_summary(bars, basket_members(listing))


def top_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten matched and negotiated volumes relative to their 20-day mean."""
    bars, flows_df, listing = read_tables(spark, data_dir, "bars", "flows", "listing")
    return rankings.top_spikes(filter_by_symbols(bars, stocks(listing)), flows_df)


def foreign_flow_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's largest foreign net buys and sells, flagging any top movers."""
    flows_df, bars, listing = read_tables(spark, data_dir, "flows", "bars", "listing")
    start_date = flows_df.agg(F.min("trading_date")).scalar()
    changes = market.stock_changes(
        bars_since_with_previous(filter_priced_bars(bars, "volume"), start_date),
        listing,
    )
    return rankings.with_mover_flags(rankings.top_net_flow(flows_df), changes)


def derivative_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily futures basis, and the intrinsic value and break-even of call warrants."""
    return market.derivative_metrics(*read_tables(spark, data_dir, "bars", "listing"))


def valuation_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each basket as cheap, fair or expensive relative to its own P/E and P/B history."""
    is_valuation = col("group_name").isin(*series.VALUATION_GROUPS)
    observations = series.get_latest_revisions(
        read_table(spark, data_dir, "series").filter(is_valuation)
    )
    return series.valuation_regime(observations)


def macro_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest value of each economic, rate and commodity series with its history."""
    is_macro = ~col("group_name").isin(series.NAV_GROUP, *series.VALUATION_GROUPS)
    observations = series.get_latest_revisions(
        read_table(spark, data_dir, "series").filter(is_macro)
    )
    return series.latest_vs_trend(observations)


def inflation_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the latest value of each CPI series as high, moderate or low."""
    observations = series.get_latest_revisions(
        read_table(spark, data_dir, "series").filter("group_name = 'cpi'")
    )
    return series.latest_levels(observations, series.INFLATION_LEVELS, "low").drop(
        "group_name"
    )
