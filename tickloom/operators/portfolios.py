"""Daily equity curves and positions for strategies and trading accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    lead,
    lit,
    max_by,
    product,
    rint,
    row_number,
    sequence,
    struct,
    try_divide,
)

from tickloom.conventions import BAR_KEY, WILDCARD, INDEX_SYMBOL
from tickloom.functions.numeric import positive_or_null, total
from tickloom.functions.rolling import Rolling
from tickloom.operators.bars import (
    forward_fill_index,
    index_level,
    latest_date,
    filter_priced_bars,
)
from tickloom.operators.executions import filter_valid_fills
from tickloom.relational.combine import prepare_for_skew_join
from tickloom.relational.ordered import with_group_total, with_row_numbers
from tickloom.relational.portions import spread, estimate_row_count
from tickloom.session import materialize

POSITION_KEY = ("account_id", "symbol")


def strategy_equity(
    bars: DataFrame,
    short: int = 20,
    long: int = 50,
    initial: float = 100_000.0,
    index_symbol: str = INDEX_SYMBOL,
) -> DataFrame:
    """Compute each symbol's moving-average crossover equity curve, with the index as benchmark.

    A symbol is held while its short average is above its long average, and signals take effect on
    the next bar. The symbol `*` is an equal-weight portfolio of all symbols, rebalanced daily.
    """
    priced_bars = filter_priced_bars(bars)
    w = Rolling()
    exposure = f"IF({w.lag(w.exact_lead('close', short, long))} > 0, 1D, 0D)"
    columns = {
        "exposure": exposure,
        "daily_return": f"IF({exposure} = 1, {w.growth('close')}, 0D)",
    }
    symbol_returns = w.select(
        priced_bars.filter(col("symbol") != index_symbol), columns, BAR_KEY
    )
    portfolio_returns = symbol_returns.groupBy(
        lit(WILDCARD).alias("symbol"), "time"
    ).agg(*(avg(name).alias(name) for name in columns))

    def compound_returns(df: DataFrame) -> DataFrame:
        window = _cumulative_window("symbol")
        equity = initial * product(1 + col("daily_return")).over(window)
        with_equity = df.withColumns(
            {"equity": equity, "start": first("time").over(window)}
        )
        return with_equity.withColumn(
            "drawdown", try_divide("equity", F.max("equity").over(window)) - 1
        )

    curves = compound_returns(symbol_returns).unionByName(
        compound_returns(portfolio_returns)
    )
    index = forward_fill_index(
        index_level(priced_bars, index_symbol), latest_date(bars)
    )
    return _with_benchmark(curves, index, initial)


def account_equity(
    fills: DataFrame,
    bars: DataFrame,
    initial: float = 1_000_000.0,
    index_symbol: str = INDEX_SYMBOL,
) -> DataFrame:
    """Compute each account's end-of-day cash, position values, equity and drawdown since inception.

    Positions are marked at the symbol's latest close, or at the account's latest fill price if there
    is no close yet. Fills are aggregated per day first, so every window has at most one row per date.
    """
    trades = materialize(_aggregate_fills(fills, col("trading_date").alias("time")))
    dates = bars.select("time").union(trades.select("time")).distinct()
    calendar = materialize(
        dates.withColumn("slot", row_number().over(Window.orderBy("time")))
    )
    last_slot, last_date = calendar.agg(count("*"), F.max("time")).first()
    # Safe to broadcast: one row per date.
    calendar = broadcast(calendar)
    trades = trades.join(calendar, "time")
    # A few fills explode into a row for every later day, so size partitions by position-days.
    position_ages = trades.groupBy(*POSITION_KEY).agg(
        (last_slot + 1 - F.min("slot")).alias("days")
    )
    position_days = position_ages.agg(total("days")).first()[0]
    estimated_rows = position_days + estimate_row_count(bars)

    def slots_until_next_row(*keys: str) -> Column:
        window = Window.partitionBy(*keys).orderBy("time")
        return sequence("slot", lead("slot", 1, last_slot + 1).over(window) - 1)

    closes = (
        spread(filter_priced_bars(bars), "symbol")
        .join(trades.select("symbol").distinct(), "symbol")
        .join(calendar, "time")
        .withColumn("slots", slots_until_next_row("symbol"))
        .select("symbol", "close", explode("slots").alias("slot"))
    )
    position_columns = {
        "held": F.sum("quantity").over(_cumulative_window(*POSITION_KEY)),
        "slots": slots_until_next_row(*POSITION_KEY),
    }
    positions = (
        trades.withColumns(position_columns)
        .filter("held != 0")
        .select(*POSITION_KEY, "held", "fill_price", explode("slots").alias("slot"))
    )
    market_values = (
        spread(positions, "symbol", "slot", size=estimated_rows)
        .join(
            spread(closes, "symbol", "slot", size=estimated_rows),
            ["symbol", "slot"],
            "left",
        )
        .selectExpr("account_id", "slot", "held * coalesce(close, fill_price) AS value")
    )
    first_slots = trades.groupBy("account_id").agg(F.min("slot").alias("slot"))
    date_spine = first_slots.withColumn(
        "slot", explode(sequence("slot", lit(last_slot)))
    )
    account_window = _cumulative_window("account_id")
    value = col("value")
    entries = market_values.unionByName(
        trades.select("account_id", "slot", "proceeds"), allowMissingColumns=True
    ).unionByName(date_spine, allowMissingColumns=True)
    daily_totals = (
        spread(entries, "account_id", "slot", size=position_days)
        .groupBy("account_id", "slot")
        .agg(
            total("proceeds").alias("proceeds"),
            total(value, value > 0).alias("long_value"),
            total(value, value < 0).alias("short_value"),
        )
    )
    curves = (
        spread(daily_totals, "account_id", size=position_days)
        .join(calendar, "slot")
        .select(
            "account_id",
            "time",
            (initial + F.sum("proceeds").over(account_window)).alias("cash"),
            "long_value",
            "short_value",
            first("time").over(account_window).alias("start"),
        )
        .withColumn("equity", expr("cash + long_value + short_value"))
        .withColumn(
            "exposure", expr("long_value - short_value") / positive_or_null("equity")
        )
        .withColumn(
            "peak", greatest(F.max("equity").over(account_window), lit(initial))
        )
        .withColumn("drawdown", expr("try_divide(equity, peak) - 1"))
        .drop("peak")
    )
    index = forward_fill_index(
        index_level(filter_priced_bars(bars), index_symbol), lit(last_date)
    )
    return _with_benchmark(curves, index, initial)


def account_positions(fills: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each account's open and closed positions, ranked by absolute market value and by P&L.

    Amounts are compared at four decimals, with ties broken by symbol. Ranking is distributed across
    tasks to handle skewed accounts such as market makers.
    """
    closes = (
        filter_priced_bars(bars)
        .groupBy("symbol")
        .agg(max_by("close", "time").alias("close"))
    )
    positions = (
        _aggregate_fills(fills)
        .join(prepare_for_skew_join(closes), "symbol", "left")
        .withColumn("last_price", coalesce("close", "fill_price"))
        .withColumn("market_value", expr("quantity * last_price"))
        .withColumn("pnl", expr("market_value + proceeds"))
        .select(*POSITION_KEY, "quantity", "last_price", "market_value", "pnl")
    )
    output_columns = positions.columns
    abs_value = F.abs("market_value")
    rank_metrics = {"value_rank": abs_value, "pnl_rank": col("pnl")}
    for name, metric in rank_metrics.items():
        order = [rint(metric * 1e4).desc(), "symbol"]
        positions = with_row_numbers(positions, name, ["account_id"], order)
    return with_group_total(positions, "gross", abs_value, ["account_id"]).select(
        *output_columns,
        try_divide(abs_value, "gross").alias("weight"),
        *(col(name).cast("int") for name in rank_metrics),
    )


def _cumulative_window(*keys: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("time")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _aggregate_fills(fills: DataFrame, *extra_keys: Column) -> DataFrame:
    """Aggregate fills into net `quantity`, net `proceeds` and latest `fill_price` per position."""
    valid_fills = (
        filter_valid_fills(fills)
        .withColumn("order", struct("time", "fill_id"))
        .drop("time")
    )
    return valid_fills.groupBy(*POSITION_KEY, *extra_keys).agg(
        expr("sum(direction * quantity) AS quantity"),
        expr("sum(-direction * quantity * price) AS proceeds"),
        max_by("price", "order").alias("fill_price"),
    )


def _with_benchmark(curves: DataFrame, index: DataFrame, initial: float) -> DataFrame:
    """Replace `start` with `benchmark`, the value of `initial` invested in the index on that date."""
    # Safe to broadcast: one row per calendar day.
    current_levels = index.toDF("time", "level")
    base_levels = index.toDF("start", "base")
    joined = curves.join(broadcast(current_levels), "time", "left").join(
        broadcast(base_levels), "start", "left"
    )
    benchmark = initial * col("level") / col("base")
    return joined.select(*curves.drop("start").columns, benchmark.alias("benchmark"))
