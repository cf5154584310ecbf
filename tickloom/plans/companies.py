"""Query plans for fundamentals, stock screening, funds and ownership."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.numeric import is_true, round_six_decimals
from tickloom.jobs.companies import write_period_tables
from tickloom.operators import (
    features,
    forecast,
    fundamentals,
    funds,
    ownership,
    screener,
)
from tickloom.operators.bars import latest_date
from tickloom.operators.performance import trailing_summary
from tickloom.relational.combine import union_sources, join_metrics
from tickloom.session import materialize, resolve_work_dir
from tickloom.sources.tables import read_table, read_tables

STANDARD_SCREENS = {
    "value": [
        {"name": "exchange", "conditionOptions": [{"value": "HOSE"}]},
        {"name": "roe", "conditionOptions": [{"from": 15, "to": 100}]},
        {"name": "pe", "conditionOptions": [{"from": 0, "to": 10}]},
    ],
    "pe_band": [{"name": "pe", "conditionOptions": [{"from": 15, "to": 25}]}],
}
STOCKS_PER_SCREEN = 2000

# Large, profitable and liquid stocks that are neither oversold nor overbought.
MARKET_SCREEN = (
    {"name": "rsi", "conditionOptions": [{"from": 30, "to": 70}]},
    {"name": "avg_volume", "conditionOptions": [{"from": 100_000, "to": 2_000_000}]},
    {"name": "roe", "conditionOptions": [{"from": 15, "to": 50}]},
    {"name": "market_cap", "conditionOptions": [{"from": 500_000}]},
)


def _read_latest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return fundamentals.get_latest_lines(read_table(spark, data_dir, "statements"))


def _read_latest_stakes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ownership.get_latest_stakes(read_table(spark, data_dir, "holdings"))


def statement_item_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a snake_case ID from each line item's label, numbering any collisions."""
    lines_with_ids = fundamentals.with_line_ids(_read_latest_lines(spark, data_dir))
    return lines_with_ids.select(*fundamentals.LINE_KEY, "levels", "base_id", "line_id")


def financial_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's last four quarters in a fixed schema, with sector-specific items."""
    return fundamentals.scorecard(
        _read_latest_lines(spark, data_dir), read_table(spark, data_dir, "listing")
    )


def statement_period_table(
    spark: SparkSession,
    data_dir: str,
    folder: str = "",
    aliases: Mapping[str, str] = fundamentals.STANDARD_ITEMS,
) -> DataFrame:
    """Write standard line items pivoted by period, and return their quarterly values by year."""
    statements = read_table(spark, data_dir, "statements")
    items = write_period_tables(statements, resolve_work_dir(spark, folder), aliases)
    return fundamentals.pivot_quarters_by_year(items).withColumnRenamed(
        "item_id", "standard_id"
    )


def statement_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarter-over-quarter and year-over-year growth for each top-level line item."""
    return fundamentals.period_growth(_read_latest_lines(spark, data_dir))


def financial_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing profitability, per-share and leverage ratios per company and quarter."""
    listing = read_table(spark, data_dir, "listing")
    return fundamentals.financial_ratios(_read_latest_lines(spark, data_dir), listing)


def daily_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's daily market cap, P/E and P/B from point-in-time fundamentals."""
    bars, listing = read_tables(spark, data_dir, "bars", "listing")
    return fundamentals.daily_valuation(
        bars, _read_latest_lines(spark, data_dir), listing
    )


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest quarter's revenue from prior quarters and compare it with actuals."""
    return forecast.revenue_forecast(_read_latest_lines(spark, data_dir))


def screen_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's latest liquidity, relative strength and trend metrics."""
    metrics = features.screen_features(*read_tables(spark, data_dir, "bars", "listing"))
    return metrics.drop("change_pct", "avg_volume")


def stock_strength_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's composite strength score (0-100) and label, e.g. STRONG_UPTREND."""
    return features.strength_scores(*read_tables(spark, data_dir, "bars", "listing"))


def stock_screener(
    spark: SparkSession,
    data_dir: str,
    screens: Mapping[str, Sequence[screener.Criterion]] = STANDARD_SCREENS,
) -> DataFrame:
    """Return the stocks matching each price and ratio screen, plus the day's top ten `losers`."""
    bars, listing = read_tables(spark, data_dir, "bars", "listing")
    metrics = materialize(
        screener.price_with_ratios(bars, _read_latest_lines(spark, data_dir), listing)
    )
    matches = {
        name: screener.screen(metrics, criteria, STOCKS_PER_SCREEN)
        for name, criteria in screens.items()
    }
    change_pct = round_six_decimals("change_pct")
    losers = metrics.filter(change_pct < 0).orderBy(change_pct, "symbol").limit(10)
    matches["losers"] = join_metrics(losers.select("symbol"), metrics)
    all_matches = union_sources(matches, "screen")
    return all_matches.select("screen", "symbol", "close", "change_pct", "pe", "roe")


def market_screener(
    spark: SparkSession,
    data_dir: str,
    criteria: Sequence[screener.Criterion] = MARKET_SCREEN,
) -> DataFrame:
    """Compute 29 general, price, technical and financial metrics, flagging matching stocks."""
    bars, listing = read_tables(spark, data_dir, "bars", "listing")
    metrics = screener.compute_screener_metrics(
        bars, _read_latest_lines(spark, data_dir), listing
    )
    return metrics.withColumn(
        "matched", is_true(screener.build_criteria_filter(criteria))
    )


def fund_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten funds by one-year return minus a fee penalty."""
    series, listing = read_tables(spark, data_dir, "series", "listing")
    return funds.select_top_funds(funds.nav_to_bars(series), listing)


def fund_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's trailing NAV returns, from one month to since inception."""
    navs = funds.nav_to_bars(read_table(spark, data_dir, "series"))
    return trailing_summary(navs, latest_date(navs)).withColumnRenamed(
        "last_close", "nav"
    )


def fund_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's allocation by industry and asset type, and its top ten holdings."""
    return funds.asset_allocation(
        _read_latest_stakes(spark, data_dir), read_table(spark, data_dir, "listing")
    )


def ownership_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each company's holder concentration, stake sizes and foreign ownership room."""
    stakes = _read_latest_stakes(spark, data_dir)
    listing = read_table(spark, data_dir, "listing")
    bands = ownership.with_foreign_room(ownership.ownership_bands(stakes), listing)
    return bands.join(ownership.holder_concentration(stakes), "symbol").select(
        "symbol",
        "holders",
        "total_pct",
        "top10_pct",
        "shares_above_5",
        "shares_1_to_5",
        "shares_below_1",
        "foreign_shares",
        "foreign_pct",
        "foreign_room",
    )


def ultimate_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each subsidiary's ultimate parent and that parent's effective stake."""
    return ownership.resolve_ultimate_parents(
        ownership.parent_links(_read_latest_stakes(spark, data_dir))
    )
