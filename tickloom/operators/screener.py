"""Stock screener that applies named criteria to one row of metrics per stock."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, lit, min_by, when

from tickloom.functions.numeric import round_six_decimals
from tickloom.indicators import momentum, trend
from tickloom.indicators.core import latest_indicators
from tickloom.operators import features, fundamentals
from tickloom.operators.bars import filter_complete_bars, filter_priced_bars
from tickloom.operators.fundamentals import valuation_inputs, safe_ratio_sql
from tickloom.operators.universe import exchange_code, stocks
from tickloom.relational.combine import filter_by_symbols, pivot_to_wide
from tickloom.relational.keys import latest_per_key, page, top_n
from tickloom.session import materialize

Criterion = Mapping[str, Any]

# Metric columns of `compute_screener_metrics` by category. `CATEGORICAL_CRITERIA` are filtered
# by value, the others by range.
CRITERIA = {
    "general": ("exchange", "sector", "market_cap", "close"),
    "price and volume": (
        "change_pct",
        "adtv",
        "avg_volume",
        "volume_breakout",
        "return_3m",
        "vs_index",
        "fluctuation",
    ),
    "technical": (
        "strength",
        "rs",
        "rsi",
        "price_ema20",
        "ema20_ema50",
        "ema50_ema200",
        "macd",
        "macd_hist",
        "adx",
        "trend",
        "ao_trend",
    ),
    "financial": (
        "pe",
        "pb",
        "roe",
        "profit_growth",
        "revenue_growth",
        "net_margin",
        "gross_margin",
    ),
}
CATEGORICAL_CRITERIA = ("exchange", "sector", "trend", "ao_trend")


def list_criteria() -> list[dict[str, str]]:
    """Return the `name`, `category` and `filter` type of every supported screening criterion."""
    return [
        {
            "name": name,
            "category": category,
            "filter": "value" if name in CATEGORICAL_CRITERIA else "range",
        }
        for category, names in CRITERIA.items()
        for name in names
    ]


def build_criteria_filter(criteria: Sequence[Criterion]) -> Column:
    """Build a predicate that combines criteria with AND and each criterion's options with OR.

        [{"name": "exchange", "conditionOptions": [{"value": "HOSE"}, {"value": "HNX"}]},
         {"name": "pe", "conditionOptions": [{"from": 0, "to": 10}]}]

    Ranges are inclusive, are compared at six decimal places, and may omit one bound.
    """

    def build_option_filter(name: str, option: Mapping[str, Any]) -> Column:
        if "value" in option:
            return col(name) == option["value"]
        if "from" not in option and "to" not in option:
            raise ValueError(
                f"an option of {name!r} has neither a value nor a range: {option}"
            )
        infinity = float("inf")
        return round_six_decimals(name).between(
            option.get("from", -infinity), option.get("to", infinity)
        )

    def build_criterion_filter(criterion: Criterion) -> Column:
        option_filters = (
            build_option_filter(criterion["name"], o)
            for o in criterion["conditionOptions"]
        )
        return reduce(or_, option_filters, lit(False))

    return reduce(and_, map(build_criterion_filter, criteria), lit(True))


def screen(
    metrics: DataFrame,
    criteria: Sequence[Criterion],
    limit: int | None = None,
    page_number: int = 1,
) -> DataFrame:
    """Return the stocks that match the criteria, paginated by symbol if `limit` is set."""
    matches = metrics.filter(build_criteria_filter(criteria))
    return matches if limit is None else page(matches, ["symbol"], limit, page_number)


def compute_screener_metrics(
    bars: DataFrame, lines: DataFrame, listing: DataFrame
) -> DataFrame:
    """Return one row per traded stock with the latest value of each `CRITERIA` metric, or null."""
    listed_stocks = stocks(listing)
    lines = materialize(filter_by_symbols(lines, listed_stocks).drop("item", "item_en"))
    ao = round_six_decimals("ao")
    oscillators = latest_indicators(
        filter_by_symbols(filter_complete_bars(bars), listed_stocks),
        momentum.macd().pick("macd_hist"),
        trend.adx().pick("adx"),
        momentum.ao(),
        keep=["symbol"],
    ).withColumn("ao_trend", when(ao > 0, "ABOVE_ZERO").when(ao < 0, "BELOW_ZERO"))
    latest_closes = latest_per_key(filter_priced_bars(bars), ["symbol"], by=["time"])
    growth_columns = {"revenue": "revenue_growth", "net_profit": "profit_growth"}
    filing_key = ["symbol", "period"]
    item_growth = fundamentals.period_growth(
        lines.filter(col("item_id").isin(*growth_columns))
    )
    yoy_growth = pivot_to_wide(
        item_growth, filing_key, "item_id", list(growth_columns), "yoy_pct"
    )
    ratios = latest_per_key(
        fundamentals.financial_ratios(lines, listing), ["symbol"], ["period"]
    )
    metric_tables = (
        listed_stocks.select("symbol", exchange_code().alias("exchange"), "sector"),
        oscillators,
        features.strength_scores(bars, listing).select("symbol", "strength", "trend"),
        fundamentals.daily_valuation(latest_closes, lines, listing).drop(
            "time", "period"
        ),
        ratios.join(yoy_growth.withColumnsRenamed(growth_columns), filing_key, "left"),
    )
    metrics = features.screen_features(bars, listing)
    for table in metric_tables:
        metrics = metrics.join(table, "symbol", "left")
    return metrics.select(
        "symbol", "time", *(criterion["name"] for criterion in list_criteria())
    )


def price_with_ratios(
    bars: DataFrame, lines: DataFrame, listing: DataFrame
) -> DataFrame:
    """Return each stock's latest close and percent change with its latest quarter's ratios."""
    exchange = exchange_code().alias("exchange")
    listed_stocks = stocks(listing).select("symbol", exchange, "listed_shares")
    last_two_bars = top_n(
        filter_by_symbols(filter_priced_bars(bars), listed_stocks),
        [desc("time")],
        2,
        ["symbol"],
    )
    prices = last_two_bars.groupBy("symbol").agg(
        min_by("close", "rank").alias("close"),
        expr("max(close) FILTER (WHERE rank = 2)").alias("previous_close"),
    )
    latest_quarter = latest_per_key(
        valuation_inputs(lines), ["symbol"], by=["quarter_index"]
    )
    market_cap_sql = "close * listed_shares / 1000"
    return (
        prices.join(listed_stocks, "symbol")
        .join(latest_quarter, "symbol", "left")
        .selectExpr(
            "symbol",
            "exchange",
            "close",
            "100 * (close / previous_close - 1) AS change_pct",
            f"{safe_ratio_sql(market_cap_sql, 'ttm_net_profit')} AS pe",
            f"{safe_ratio_sql(market_cap_sql, 'equity')} AS pb",
            f"{safe_ratio_sql('100 * ttm_net_profit', 'equity')} AS roe",
        )
    )
