"""Bars and statistics computed from tick-level matched trades.

The data is skewed: one symbol can account for a third of all ticks, so no window here is
partitioned by symbol alone. Ticks are either aggregated before the shuffle, or split into
equal-sized range partitions whose partial aggregates are then merged.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from datetime import date, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    hll_sketch_agg,
    lag,
    lit,
    lower,
    max_by,
    min_by,
    percentile_approx,
    pmod,
    struct,
    unix_micros,
    weekday,
    when,
    xxhash64,
)

from tickloom.conventions import BAR_FIELDS, BOARD_LOT, WILDCARD, UTC_OFFSET_SECONDS
from tickloom.functions.clock import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    second_of_day,
    seconds_after_midnight,
    span_start,
    trading_date,
)
from tickloom.functions.numeric import total
from tickloom.functions.text import equals_ignore_case, coalesce_unknown
from tickloom.relational.ordered import (
    with_range_partition_id,
    with_group_total,
    with_row_numbers,
)
from tickloom.relational.portions import spread, estimate_row_count

VALID_TICK_CONDITION = "price > 0 AND volume > 0"
TRADE_COLUMNS = ("id", "symbol", "time", "price", "volume")
SESSION_KEY = ("symbol", "trading_date")
SPAN_KEY = ("symbol", "span_start")
TRADE_ORDER = ("time", "id")
BAR_INTERVALS = ("1m", "5m", "15m", "30m", "1H", "4h", "1D")
INTERVAL_ALIASES = {"minute": "1m", "hour": "1H", "day": "1D"}

# Local end time of each market phase; anything after the last one is "settling".
PHASE_ENDS = {
    "preparing": time(9, 0),
    "morning": time(11, 30),
    "lunch": time(13, 0),
    "afternoon": time(15, 0),
}
LUNCH_BREAK = (PHASE_ENDS["morning"], PHASE_ENDS["lunch"])


def deduplicate_valid_trades(ticks: DataFrame, *extra_cols: str) -> DataFrame:
    """Return distinct trades with a positive price and volume, including `extra_cols`.

    Duplicates are exact copies, and partitioning by trade ID keeps the shuffle balanced. They are
    too rare to justify map-side deduplication, which would hold a task's entire input in memory.
    """
    return spread(
        ticks.filter(VALID_TICK_CONDITION).select(*TRADE_COLUMNS, *extra_cols), "id"
    ).distinct()


def span_close_candidates(ticks: DataFrame, seconds: int) -> DataFrame:
    """Return valid ticks as candidates for the `close` of their time bucket.

    Duplicates cannot change which trade is last, so deduplication is unnecessary.
    """
    bucket_start = span_start("time", seconds).alias("span_start")
    close = col("price").alias("close")
    return ticks.filter(VALID_TICK_CONDITION).select(
        "symbol", bucket_start, *TRADE_ORDER, close
    )


def trade_side() -> Column:
    """Return the aggressor side: "buy", "sell" or "unknown" (for example, in an auction)."""
    side = lower("match_type")
    return coalesce_unknown(when(side.isin("buy", "sell"), side))


def build_candles(
    trades: DataFrame, keys: Sequence[Column | str], **sum_exprs: Column
) -> DataFrame:
    """Aggregate trades into one OHLCV candle per key; each of `sum_exprs` adds a summed column."""
    sort_key = struct("time", "id")
    return trades.groupBy(*keys).agg(
        min_by("price", sort_key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        max_by("price", sort_key).alias("close"),
        count("*").alias("trades"),
        F.sum("volume").alias("volume"),
        F.expr("sum(price * volume)").alias("traded_value"),
        F.max("volume").alias("max_volume"),
        F.max("time").alias("last_time"),
        *(total(expr).alias(name) for name, expr in sum_exprs.items()),
    )


def merge_candles(
    candles: DataFrame, keys: Sequence[Column | str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge non-overlapping candles from `build_candles` into longer ones."""
    return candles.groupBy(*keys).agg(
        min_by("open", "last_time").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", "last_time").alias("close"),
        *(F.sum(name).alias(name) for name in ("trades", "volume", "traded_value")),
        F.max("max_volume").alias("max_volume"),
        F.max("last_time").alias("last_time"),
        *(F.sum(name).alias(name) for name in sum_cols),
    )


def interval_seconds(interval: str) -> int:
    """Convert an interval such as "5m", "1H" or "1D" to seconds. It must evenly divide a day."""
    match = re.fullmatch(
        r"([1-9]\d*)?([mHhDd])", INTERVAL_ALIASES.get(interval, interval)
    )
    if match:
        seconds = (
            int(match[1] or 1) * {"m": MINUTE, "h": HOUR, "d": DAY}[match[2].lower()]
        )
        if DAY % seconds == 0:
            return seconds
    raise ValueError(
        f"{interval!r} does not divide a day; roll up daily bars for longer periods"
    )


def resample(trades: DataFrame, intervals: Sequence[str] = BAR_INTERVALS) -> DataFrame:
    """Build price bars at each interval, scanning trades once and rolling up from minute bars."""
    stack_args = ", ".join(f"'{name}', {interval_seconds(name)}" for name in intervals)
    keys = ("symbol", "minute")
    estimated_rows = estimate_row_count(trades)
    bucketed_trades = trades.withColumn("minute", span_start("time", MINUTE))
    minute_bars = build_candles(
        spread(bucketed_trades, *keys, size=estimated_rows), keys
    )
    # A session has at most 1,440 minute bars. Repartition by session before replicating them for
    # each interval, so that the copies are not shuffled.
    replicated_bars = (
        spread(
            minute_bars.withColumn("trading_date", trading_date("minute")),
            *SESSION_KEY,
            size=estimated_rows,
        )
        .selectExpr(
            "*", f"stack({len(intervals)}, {stack_args}) AS (bar_interval, seconds)"
        )
        .withColumn("bar_start", span_start("minute", col("seconds")))
    )
    bars = merge_candles(replicated_bars, [*SESSION_KEY, "bar_interval", "bar_start"])
    return bars.select("symbol", "bar_interval", "bar_start", *BAR_FIELDS)


def market_phase(
    timestamp: Column | str,
    phase_ends: Mapping[str, time] = PHASE_ENDS,
    holidays: Sequence[date] = (),
) -> Column:
    """Return the market phase at a timestamp, or "closed" on weekends and holidays."""
    day = trading_date(timestamp)
    second = second_of_day(timestamp)
    phase = when((weekday(day) >= 5) | day.isin(*holidays), "closed")
    for name, end in phase_ends.items():
        phase = phase.when(second < seconds_after_midnight(end), name)
    return phase.otherwise("settling")


def session_stats(
    trades: DataFrame,
    phase_ends: Mapping[str, time] = PHASE_ENDS,
    holidays: Sequence[date] = (),
) -> DataFrame:
    """Compute prices, activity and buy share per symbol, day and phase; phase "all" is the full day."""
    sum_exprs = {
        "odd_lot_trades": when(col("volume") < BOARD_LOT, 1),
        "buy_volume": when(equals_ignore_case("match_type", "buy"), col("volume")),
    }
    keys = [*SESSION_KEY, "phase"]
    trades_with_phase = trades.withColumns(
        {
            "trading_date": trading_date("time"),
            "phase": market_phase("time", phase_ends, holidays),
        }
    )
    rollup_phases = explode(array("phase", lit("all")))
    phase_candles = build_candles(trades_with_phase, keys, **sum_exprs).withColumn(
        "phase", rollup_phases
    )
    return merge_candles(phase_candles, keys, list(sum_exprs)).selectExpr(
        *keys,
        "open",
        "high",
        "low",
        "close",
        "trades",
        "volume",
        "odd_lot_trades",
        "traded_value",
        "traded_value / volume AS vwap",
        "volume / trades AS mean_size",
        "buy_volume / volume AS buy_share",
    )


def volume_at_price(trades: DataFrame) -> DataFrame:
    """Compute volume by side per session and price, with each price's share of session volume."""
    side = col("side")
    price_levels = (
        trades.withColumn("side", trade_side())
        .groupBy("symbol", trading_date("time").alias("trading_date"), "price")
        .agg(
            total("volume", side == "buy").alias("buy_volume"),
            total("volume", side == "sell").alias("sell_volume"),
            total("volume", ~side.isin("buy", "sell")).alias("undefined_volume"),
        )
        .withColumn(
            "total_volume", F.expr("buy_volume + sell_volume + undefined_volume")
        )
    )
    with_session_volume = with_group_total(
        price_levels, "session_volume", col("total_volume"), SESSION_KEY
    )
    share_sql = "total_volume / session_volume AS session_share"
    return with_session_volume.selectExpr(*price_levels.columns, share_sql)


def aggregate_trades(trades: DataFrame) -> DataFrame:
    """Aggregate trades by symbol, time, price and side."""
    return trades.groupBy("symbol", "time", "price", trade_side().alias("side")).agg(
        count("*").alias("trades"),
        F.sum("volume").alias("volume"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )


def paginate_tape(aggregated_trades: DataFrame, page_size: int = 100) -> DataFrame:
    """Add row and page numbers to each symbol's aggregated trades, newest first."""
    numbered = with_row_numbers(
        aggregated_trades, "position", ["symbol"], [desc("time"), desc("last_id")]
    )
    page_sql = f"(position - 1) DIV {page_size} + 1 AS page"
    return numbered.selectExpr(
        "symbol", "position", page_sql, *aggregated_trades.drop("symbol").columns
    )


def find_session_gaps(
    trades: DataFrame,
    threshold_seconds: float = 60,
    trading_break: tuple[time, time] = LUNCH_BREAK,
) -> DataFrame:
    """Summarize gaps between trades that suggest missing data, per symbol and day.

    Gap durations exclude any time within the `trading_break`.
    """
    break_start, break_end = (
        seconds_after_midnight(bound) * MICROS_PER_SECOND for bound in trading_break
    )
    local_micros = unix_micros("time") + UTC_OFFSET_SECONDS * MICROS_PER_SECOND
    sum_aggs = [F.sum(name).alias(name) for name in ("trades", "volume")]
    timestamp_totals = (
        trades.withColumn("trades", lit(1)).groupBy("symbol", "time").agg(*sum_aggs)
    )
    with_trading_time = (
        with_range_partition_id(timestamp_totals, "span", ["symbol", "time"])
        .select(
            "*",
            trading_date("time").alias("trading_date"),
            pmod(local_micros, DAY * MICROS_PER_SECOND).alias("clock"),
        )
        .withColumn(
            "clock",
            F.expr(f"least(clock, {break_start}) + greatest(clock - {break_end}, 0)"),
        )
    )
    exceeds_threshold = col("gap") > threshold_seconds * MICROS_PER_SECOND

    range_partition_window = Window.partitionBy(*SESSION_KEY, "span").orderBy("clock")
    partition_stats = (
        with_trading_time.withColumn(
            "gap", col("clock") - lag("clock").over(range_partition_window)
        )
        .groupBy(*SESSION_KEY, "span")
        .agg(
            *sum_aggs,
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.min("clock").alias("first_clock"),
            F.max("clock").alias("last_clock"),
            count_if(exceeds_threshold).alias("inner_gaps"),
            F.max("gap").alias("widest_inner"),
        )
    )
    session_window = Window.partitionBy(*SESSION_KEY).orderBy("span")
    max_gap_seconds = F.max(greatest("gap", "widest_inner", lit(0))) / MICROS_PER_SECOND
    return (
        partition_stats.withColumn(
            "gap", col("first_clock") - lag("last_clock").over(session_window)
        )
        .groupBy(*SESSION_KEY)
        .agg(
            *sum_aggs,
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            (F.sum("inner_gaps") + count_if(exceeds_threshold)).alias("gaps"),
            when(F.sum("trades") > 1, max_gap_seconds).alias("max_gap_seconds"),
        )
    )


def trade_size_sketch(
    trades: DataFrame, accuracy: int = 1000, precision: int = 13
) -> DataFrame:
    """Estimate trade size quantiles and distinct price counts per symbol, and overall under `*`.

    Both use mergeable sketches of bounded size. The relative rank error of a quantile is at most
    1/`accuracy`; the relative error of a distinct count is typically 1.04/sqrt(2**precision).
    """
    return (
        trades.withColumn("symbol", explode(array("symbol", lit(WILDCARD))))
        .groupBy("symbol")
        .agg(
            count("*").alias("trades"),
            percentile_approx("volume", [0.5, 0.9, 0.99], accuracy).alias("sizes"),
            hll_sketch_agg(xxhash64("price"), precision).alias("prices"),
        )
        .selectExpr(
            "symbol",
            "trades",
            "sizes[0] AS p50",
            "sizes[1] AS p90",
            "sizes[2] AS p99",
            "hll_sketch_estimate(prices) AS distinct_prices",
        )
    )
