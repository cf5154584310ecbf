"""Daily market-wide views: the price board, advance/decline statistics and derivative metrics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, date_add, greatest, max_by

from tickloom.functions.clock import trading_date
from tickloom.functions.numeric import (
    compare_percent_change,
    percent_of,
    positive_or_null,
    total,
)
from tickloom.functions.rolling import Rolling
from tickloom.functions.text import coalesce_unknown
from tickloom.operators.bars import filter_priced_bars
from tickloom.operators.ticks import (
    SESSION_KEY,
    build_candles,
    deduplicate_valid_trades,
)
from tickloom.operators.universe import exchange_code, stocks, with_listing
from tickloom.relational.combine import as_of_join
from tickloom.relational.portions import spread

# Daily percent change buckets, with an exclusive lower bound and an inclusive upper bound.
CHANGE_BUCKETS = {
    "strong_fall": (-10, -2),
    "slight_fall": (-2, 0),
    "slight_rise": (0, 2),
    "strong_rise": (2, 10),
}


def with_price_changes(priced_bars: DataFrame) -> DataFrame:
    """Add each bar's `previous_close` and the `change_pct` relative to it."""
    w = Rolling()
    columns = {
        "previous_close": w.lag("close"),
        "change_pct": f"100 * {w.growth('close')}",
    }
    return w.select(priced_bars, columns)


def stock_changes(bars: DataFrame, listing: DataFrame) -> DataFrame:
    """Return priced stock bars with their exchange and daily price changes."""
    exchanges = stocks(listing).select(
        "symbol", coalesce_unknown(exchange_code()).alias("exchange")
    )
    return with_price_changes(
        spread(filter_priced_bars(bars, "volume"), "symbol").join(exchanges, "symbol")
    )


def _compare_change_to(percent: float) -> Column:
    """Compare the daily change to `percent` exactly: positive above, zero equal, negative below."""
    return compare_percent_change("close", "previous_close", percent)


def advance_decline(
    changes: DataFrame,
    by: str = "exchange",
    buckets: Mapping[str, tuple[float, float]] = CHANGE_BUCKETS,
) -> DataFrame:
    """Aggregate advances, declines, trading totals and change bucket counts per date and `by`."""
    volume = positive_or_null("volume")
    return changes.groupBy("time", by).agg(
        count("*").alias("stocks"),
        count_if(_compare_change_to(0) > 0).alias("advances"),
        count_if(_compare_change_to(0) < 0).alias("declines"),
        count_if(_compare_change_to(0) == 0).alias("unchanged"),
        total(volume).alias("total_volume"),
        total(col("close") * volume).alias("total_value"),
        avg("change_pct").alias("mean_change_pct"),
        *(
            count_if(
                (_compare_change_to(low) > 0) & (_compare_change_to(high) <= 0)
            ).alias(name)
            for name, (low, high) in buckets.items()
        ),
    )


def price_board(ticks: DataFrame, bars: DataFrame, listing: DataFrame) -> DataFrame:
    """Summarize each symbol's session and compare it with the last stored close before that day."""
    sessions = build_candles(
        deduplicate_valid_trades(ticks),
        ["symbol", trading_date("time").alias("trading_date")],
    )
    # Only the latest close before the first session is needed, so partial aggregation reduces
    # the earlier history to one row per symbol before the shuffle.
    first_session = ticks.agg(trading_date(F.min("time"))).scalar()
    reference_prices = (
        filter_priced_bars(bars)
        .withColumn("trading_date", greatest(date_add("time", 1), first_session))
        .groupBy(*SESSION_KEY)
        .agg(max_by("close", "time").alias("reference_price"))
    )
    board = as_of_join(sessions, reference_prices, "trading_date")
    change = col("close") - col("reference_price")
    return with_listing(board, listing, exchange_code().alias("exchange")).select(
        *SESSION_KEY,
        "exchange",
        "reference_price",
        *(
            col(name).alias(f"{name}_price")
            for name in ("open", "high", "low", "close")
        ),
        change.alias("price_change"),
        percent_of(change, "reference_price").alias("percent_change"),
        col("volume").alias("volume_accumulated"),
        col("traded_value").alias("total_value"),
    )


def exchange_totals(board: DataFrame) -> DataFrame:
    """Aggregate a price board by trading date and exchange."""
    return board.groupBy(
        "trading_date", coalesce_unknown("exchange").alias("exchange")
    ).agg(
        count("*").alias("symbols"),
        F.sum("volume_accumulated").alias("total_volume"),
        F.sum("total_value").alias("total_value"),
        avg("percent_change").alias("mean_change_pct"),
    )


def derivative_metrics(bars: DataFrame, listing: DataFrame) -> DataFrame:
    """Compute daily basis for futures, and intrinsic value and break-even for call warrants."""
    contracts = listing.selectExpr(
        "symbol",
        "underlying_symbol",
        "maturity_date",
        "exercise_price",
        "lower(type) AS instrument",
        "IF(lower(type) = 'warrant' AND exercise_ratio > 0, exercise_ratio, NULL) AS ratio",
    ).filter("instrument IN ('future', 'warrant')")
    underlyings = (
        filter_priced_bars(bars)
        .toDF("underlying_symbol", "time", "underlying_close")
        .join(
            contracts.select("underlying_symbol").distinct(),
            "underlying_symbol",
            "left_semi",
        )
    )
    payoff = (
        "IF(underlying_close < exercise_price, 0, underlying_close - exercise_price)"
    )
    return (
        filter_priced_bars(bars)
        .join(contracts, "symbol")
        .join(underlyings, ["underlying_symbol", "time"], "left")
        .selectExpr(
            "symbol",
            "time",
            "instrument",
            "underlying_symbol",
            "datediff(maturity_date, time) AS days_to_maturity",
            "close",
            "underlying_close",
            "IF(instrument = 'future', close - underlying_close, NULL) AS basis",
            f"{payoff} / ratio AS intrinsic_value",
            "exercise_price + close * ratio AS break_even",
        )
    )
