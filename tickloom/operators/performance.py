"""Buy-and-hold return and risk metrics per symbol. Input bars must have a positive close."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    count,
    date_sub,
    expr,
    lit,
    lower,
    max_by,
    min_by,
    monthname,
    regr_intercept,
    regr_slope,
    trunc,
    when,
    year,
)

from tickloom.conventions import BAR_KEY, SESSIONS_PER_YEAR
from tickloom.functions.numeric import correlation, percent_change, has_variation
from tickloom.functions.rolling import Rolling, double
from tickloom.relational.combine import pivot_to_wide

MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
TRAILING_MONTHS = (1, 3, 6, 12, 24, 36)

# A standard deviation of returns below this is rounding noise, so the Sharpe ratio is null.
MIN_DEVIATION = 1e-9


def equity_curve(bars: DataFrame, initial: float = 1.0) -> DataFrame:
    """Compute buy-and-hold equity from the first close, and drawdown from the running peak.

    Compounded returns reduce to a ratio of closes, which avoids accumulating rounding error.
    """
    w = Rolling()
    daily_return = w.growth("close")
    peak = w.running("max(close)")
    drawdown = f"(close - {peak}) / {peak}"
    return_sum = f"coalesce({w.running(f'sum({daily_return})')}, 0)"
    columns = {
        "price_change": w.change("close"),
        "daily_return": daily_return,
        "equity": f"{double(initial)} * close / {w.running('first(close)')}",
        "additive_equity": f"{double(initial)} * (1 + {return_sum})",
        "drawdown": drawdown,
        "max_drawdown": w.running(f"min({drawdown})"),
    }
    return w.select(bars, columns, BAR_KEY)


def growth_paths(bars: DataFrame) -> DataFrame:
    """Return each close divided by the symbol's first close (`value`), with a zero-based `step`."""
    w = Rolling()
    columns = {
        "step": f"{w.row_number()} - 1",
        "value": f"close / {w.running('first(close)')}",
    }
    return w.select(bars, columns, ["symbol"])


def period_returns(
    bars: DataFrame, periods: Sequence[str] = ("month", "year")
) -> DataFrame:
    """Compute fractional returns per calendar period.

    `compounded` is measured from the previous period's last close, so consecutive periods can be
    chained; `first_to_last` uses only closes within the period.
    """
    stack_args = ", ".join(f"'{period}', trunc(time, '{period}')" for period in periods)
    period_closes = (
        bars.selectExpr(
            "*", f"stack({len(periods)}, {stack_args}) AS (period, period_start)"
        )
        .groupBy("symbol", "period", "period_start")
        .agg(
            count("*").alias("sessions"),
            min_by("close", "time").alias("first_close"),
            max_by("close", "time").alias("last_close"),
        )
    )
    w = Rolling(("symbol", "period"), "period_start")
    columns = {
        "compounded": f"last_close / coalesce({w.lag('last_close')}, first_close) - 1",
        "first_to_last": "last_close / first_close - 1",
    }
    return w.select(
        period_closes, columns, ["symbol", "period", "period_start", "sessions"]
    )


def return_grid(bars: DataFrame) -> DataFrame:
    """Pivot compounded monthly returns for a heat map: one row per year, one column per month."""
    monthly = period_returns(bars, ["month"]).withColumns(
        {"year": year("period_start"), "month": lower(monthname("period_start"))}
    )
    return pivot_to_wide(monthly, ["symbol", "year"], "month", MONTHS, "compounded")


def monthly_returns(bars: DataFrame) -> DataFrame:
    """Compute returns between the last closes of consecutive months, where both exist."""
    monthly_closes = bars.groupBy(
        "symbol", trunc("time", "month").alias("month_start")
    ).agg(max_by("close", "time").alias("close"))
    w = Rolling(order="month_start")
    is_consecutive = f"add_months({w.lag('month_start')}, 1) = month_start"
    columns = {"monthly_return": f"IF({is_consecutive}, {w.growth('close')}, NULL)"}
    return w.select(monthly_closes, columns, ["symbol", "month_start"]).dropna(
        subset="monthly_return"
    )


def rolling_risk(
    bars: DataFrame,
    index: DataFrame,
    volatility_window: int = 30,
    window: int = SESSIONS_PER_YEAR,
    risk_free_rate: float = 0.0,
) -> DataFrame:
    """Compute rolling annualized volatility, Sharpe ratio and excess return over the index.

    The Sharpe ratio and excess return cover `window` bars. `risk_free_rate` is an annual rate
    given as a fraction. The index has one row per date, so it is broadcast.
    """
    w = Rolling()
    daily_return = w.growth("close")
    annualization = double(math.sqrt(SESSIONS_PER_YEAR))
    risk_premium = f"({w.mean(daily_return, window)} - {double(risk_free_rate / SESSIONS_PER_YEAR)})"
    stddev = w.named(w.deviation(daily_return, window))
    columns = {
        "volatility": f"{w.deviation(daily_return, volatility_window)} * {annualization}",
        "sharpe": f"IF({stddev} >= {double(MIN_DEVIATION)}, {risk_premium} / {stddev} * {annualization}, NULL)",
        "multiple": f"close / {w.lag('close', window)}",
        "base_time": w.lag("time", window),
    }
    index_levels = index.filter("index_close > 0").select("time", "index_close")
    return (
        w.select(bars, columns, BAR_KEY)
        .join(broadcast(index_levels), "time", "left")
        .join(
            broadcast(index_levels.toDF("base_time", "index_base")), "base_time", "left"
        )
        .withColumn("excess_return", expr("multiple - index_close / index_base"))
        .select(*BAR_KEY, "volatility", "sharpe", "excess_return")
    )


def regress_on_benchmark(returns: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Regress each symbol's daily returns on a single benchmark's, using their common dates."""
    market_returns = benchmark.selectExpr("time", "daily_return AS market")
    return (
        returns.join(broadcast(market_returns), "time")
        .groupBy("symbol")
        .agg(
            count("*").alias("observations"),
            when(has_variation("market"), regr_slope("daily_return", "market")).alias(
                "beta"
            ),
            when(
                has_variation("market"), regr_intercept("daily_return", "market")
            ).alias("alpha"),
            correlation("daily_return", "market").alias("correlation"),
        )
        .filter("observations >= 2")
    )


def close_as_of(cutoff_date: Column) -> Column:
    """Return an aggregate expression for the latest close on or before `cutoff_date`."""
    return max_by("close", when(col("time") <= cutoff_date, col("time")))


def trailing_summary(
    bars: DataFrame, as_of: Column | date, months: Sequence[int] = TRAILING_MONTHS
) -> DataFrame:
    """Compute the 52-week range and trailing percent returns at `as_of` in one pass with no sort.

    The return over the longest lookback is also annualized.
    """
    as_of_col = col("as_of")
    recent_close = when(col("time") > date_sub(as_of_col, 52 * 7), col("close"))
    price_stats = (
        bars.withColumn("as_of", lit(as_of))
        .filter("time <= as_of")
        .groupBy("symbol")
        .agg(
            F.max("time").alias("last_time"),
            max_by("close", "time").alias("last_close"),
            F.max(recent_close).alias("high_52w"),
            F.min(recent_close).alias("low_52w"),
            min_by("close", "time").alias("first_close"),
            *(close_as_of(add_months(as_of_col, -n)).alias(f"base{n}") for n in months),
        )
    )
    max_months = max(months)
    annualized_return = expr(
        f"100 * (pow(last_close / base{max_months}, 12 / {max_months}) - 1)"
    )
    return price_stats.select(
        "symbol",
        "last_time",
        "last_close",
        "high_52w",
        "low_52w",
        *(
            percent_change("last_close", f"base{n}").alias(f"return_{n}m")
            for n in months
        ),
        annualized_return.alias(f"return_{max_months}m_annualized"),
        percent_change("last_close", "first_close").alias("return_inception"),
    )
