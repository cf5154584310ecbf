"""Test signals, performance metrics and ratios against small, hand-computed examples."""

from math import sqrt

import pytest
from pytest import approx

from tests.builders import (
    at,
    make_bar,
    day,
    frame,
    history,
    append_table_file,
    collect_rows,
    stock,
    table,
    make_tick,
    collect_values,
)
from tickloom.operators import (
    backtests,
    executions,
    fundamentals,
    market,
    performance,
    portfolios,
    rankings,
    scans,
    screener,
)
from tickloom.operators.bars import index_level
from tickloom.operators.breadth import daily_breadth
from tickloom.plans.companies import market_screener


@pytest.fixture
def bars_of(spark):
    """Return a factory that builds one symbol's daily bars from its closing prices."""
    return lambda closes, first=0: table(spark, "bars", history("AAA", closes, first))


def get_flagged_days(df, condition: str) -> list[int]:
    return [
        (time - day(0)).days for time in collect_values(df.filter(condition), "time")
    ]


def make_fills(spark, *fills):
    """Build one account's fills from (day, symbol, side, price, quantity) tuples."""
    rows = [
        dict(zip(("symbol", "side", "price", "quantity"), values))
        | {"fill_id": fill_id, "account_id": 1, "time": at("06:00", day_offset)}
        for fill_id, (day_offset, *values) in enumerate(fills)
    ]
    return table(spark, "fills", rows)


def make_quarterly_reports(symbol: str) -> list[dict]:
    """Build five quarters with revenue rising from 100,000 to 500,000 at a 10% net margin."""
    periods = ["2021-Q3", "2021-Q4", "2022-Q1", "2022-Q2", "2022-Q3"]
    return [
        {
            "symbol": symbol,
            "report": "all",
            "period": period,
            "line_no": line_no,
            "levels": 1,
        }
        | {"item_id": item, "value": value * 1000.0, "public_date": day(n - 9)}
        for n, period in enumerate(periods, 1)
        for line_no, (item, value) in enumerate(
            [("revenue", 100 * n), ("gross_profit", 40 * n), ("net_profit", 10 * n)]
            + [("equity", 700), ("total_assets", 1400), ("liabilities", 350)]
        )
    ]


def test_grid_search_ranks_sma_pairs_and_walk_forward_evaluates_the_best(bars_of):
    pairs = [(1, 2), (1, 3), (1, 9)]
    grid = collect_rows(
        backtests.sma_grid_search(bars_of([1, 2, 4, 4, 2]), pairs).drop("symbol")
    )
    assert grid == [
        approx((1, 2, 1, 2, 100, 50)),
        approx((1, 3, 3, 2, -50, -25)),
        (1, 9, 2, 0, 0, 0),
    ]
    walk_forward_df = backtests.walk_forward(
        bars_of([1, 2, 4, 4, 2, 3, 4.5], first=25), pairs, train_months=1
    )
    assert collect_rows(walk_forward_df) == [
        ("AAA", 2023, 1, 2, approx(100), approx(50))
    ]


def test_monthly_compounded_and_first_to_last_returns(bars_of):
    monthly_returns = performance.period_returns(
        bars_of([10, 20, 30, 15], first=28), ["month"]
    )
    assert collect_rows(
        monthly_returns, "period_start", "compounded", "first_to_last"
    ) == [
        (day(-1), 1, 1),
        (day(30), -0.25, -0.5),
    ]


def test_rolling_risk(spark, bars_of):
    index = index_level(table(spark, "bars", history("MKTINDEX", [10, 10, 11, 11, 0])))
    risk = performance.rolling_risk(bars_of([100, 110, 99, 99, 99]), index, 2, 2)
    assert collect_values(risk, "volatility", "time") == approx(
        [None, None, sqrt(5.04), sqrt(1.26), 0]
    )
    assert collect_values(risk, "sharpe", "time") == approx(
        [None, None, 0, -sqrt(126), None]
    )
    assert collect_values(risk, "excess_return", "time") == approx(
        [None, None, -0.11, -0.2, None]
    )


def test_beta_is_two_for_doubled_returns_and_null_for_constant_benchmark(spark):
    market_returns = frame(
        spark, time=map(day, range(3)), daily_return=[0.1, 0.1, -0.1]
    )
    stock_returns = [0.21, 0.21, -0.19, 0.3, 0.4]
    returns = frame(
        spark,
        symbol="AAABB",
        time=map(day, [0, 1, 2, 0, 1]),
        daily_return=stock_returns,
    )
    assert collect_rows(performance.regress_on_benchmark(returns, market_returns)) == [
        ("A", 3, approx(2), approx(0.01), approx(1)),
        ("B", 2, None, None, None),
    ]


def test_financial_ratios_require_four_quarters_and_positive_denominator(spark):
    listing = table(
        spark, "listing", [stock("A", listed_shares=10**7), stock("B", listed_shares=0)]
    )
    statements = table(
        spark, "statements", make_quarterly_reports("A") + make_quarterly_reports("B")
    )
    ratios = {
        row[:2]: row[2:]
        for row in collect_rows(fundamentals.financial_ratios(statements, listing))
    }
    assert ratios["A", "2022-Q3"] == (1_400_000, 140_000, 14, 70, 20, 10, 10, 40, 0.5)
    assert ratios["B", "2022-Q1"] == (*[None] * 8, 0.5)


def test_screener_combines_rsi_volume_market_cap_and_roe(spark, tmp_path):
    oscillating = [100, 101] * 20
    rising = range(62, 102)
    stocks = {
        "FITS": (oscillating, 100_000, 10**7),
        "OVERBOUGHT": (rising, 100_000, 10**7),
        "SMALL": (oscillating, 100_000, 10**6),
        "THIN": (oscillating, 99_999, 10**7),
        "UNREPORTED": (oscillating, 100_000, 10**7),
    }
    bars = [
        row | {"volume": v}
        for s, (closes, v, _) in stocks.items()
        for row in history(s, closes)
    ]
    append_table_file(tmp_path, "bars", bars)
    append_table_file(
        tmp_path,
        "listing",
        [stock(s, listed_shares=shares) for s, (*_, shares) in stocks.items()],
    )
    append_table_file(
        tmp_path,
        "statements",
        [
            line
            for symbol in list(stocks)[:-1]
            for line in make_quarterly_reports(symbol)
        ],
    )
    actual = {
        row.symbol: row.asDict()
        for row in market_screener(spark, str(tmp_path)).collect()
    }
    assert {symbol: row["matched"] for symbol, row in actual.items()} == {
        s: s == "FITS" for s in stocks
    }
    expected = {
        "exchange": "HOSE",
        "market_cap": 1_010_000,
        "change_pct": 1,
        "avg_volume": 100_000,
        "rsi": 100,
        "adx": 100,
        "macd": 7,
        "macd_hist": 0,
        "ao_trend": "ABOVE_ZERO",
        "pe": 1010 / 140,
        "pb": 1010 / 700,
        "roe": 20,
        "revenue_growth": 400,
        "profit_growth": 400,
        "gross_margin": 40,
    }
    assert {name: actual["OVERBOUGHT"][name] for name in expected} == approx(expected)
    criteria = screener.list_criteria()
    assert [criterion["name"] for criterion in criteria] == list(actual["FITS"])[2:-1]
    assert len(criteria) == 29


def test_round_trips_and_slippage(spark):
    fill_specs = [
        (0, "SELL", 9, 5),
        (0, "BUY", 11, 5),
        (1, "buy", 10, 4),
        (3, "SELL", 12, 6),
    ]
    fills = make_fills(
        spark, *((day_offset, "AAA", *rest) for day_offset, *rest in fill_specs)
    )
    assert collect_rows(executions.match_round_trips(fills)) == [
        (3, 2, 1, "AAA", 4, 2, 8, approx(20))
    ]
    trades = table(
        spark,
        "ticks",
        [make_tick(1, at("09:00"), 7), make_tick(2, at("10:00"), 11, 300)],
    )
    slippage_rows = collect_rows(
        executions.slippage(fills, trades), "fill_id", "slippage_bps", "slippage_cost"
    )
    assert slippage_rows == [
        (0, 1000, 5),
        (1, 1000, 5),
        (2, None, None),
        (3, None, None),
    ]


def test_basis_intrinsic_value_and_break_even(spark):
    terms = {
        "underlying_symbol": "AAA",
        "exercise_price": 20.0,
        "maturity_date": day(9),
    }
    contracts = {"F": ("future", None), "W": ("warrant", 4.0), "Z": ("warrant", 0.0)}
    listing = [
        stock(s, type=kind, exercise_ratio=r, **terms)
        for s, (kind, r) in contracts.items()
    ]
    bars = (
        history("AAA", [28, 18])
        + history("F", [30])
        + history("W", [3, 1])
        + history("Z", [3])
    )
    metrics = market.derivative_metrics(
        table(spark, "bars", bars), table(spark, "listing", listing)
    )
    assert collect_rows(
        metrics, "symbol", "days_to_maturity", "basis", "intrinsic_value", "break_even"
    ) == [
        ("F", 9, 2, None, None),
        ("W", 8, None, 0, 24),
        ("W", 9, None, 2, 32),
        ("Z", 9, None, None, None),
    ]


def test_strategy_trades_on_next_bar_and_portfolio_averages_returns(spark):
    bars = (
        history("A", [1, 2, 4, 2, 8])
        + history("B", [5] * 5)
        + history("MKTINDEX", [10, None, 12])
    )
    curves = portfolios.strategy_equity(
        table(spark, "bars", bars), short=1, long=2, initial=100
    )
    symbol_curve = curves.filter("symbol = 'A'")
    portfolio_curve = curves.filter("symbol = '*'")
    assert collect_rows(symbol_curve.drop("symbol")) == [
        (day(0), 0, 0, 100, 0, 100),
        (day(1), 0, 0, 100, 0, 100),
        (day(2), 1, 1, 200, 0, 120),
        (day(3), 1, -0.5, 100, -0.5, 120),
        (day(4), 0, 0, 100, -0.5, 120),
    ]
    assert collect_values(portfolio_curve, "equity", "time") == [
        100,
        100,
        150,
        112.5,
        112.5,
    ]


def test_daily_account_equity_and_positions(spark):
    bars = history("AAA", [11, None, 5]) + history("MKTINDEX", [40, 50, 55], first=-1)
    trades = [
        (0, "AAA", "BUY", 10, 10),
        (1, "NEW", "sell", 4, 5),
        (1, "AAA", "HOLD", 1, 1),
    ]
    inputs = make_fills(spark, *trades, (4, "AAA", "SELL", 6, 10)), table(
        spark, "bars", bars
    )
    assert collect_rows(
        portfolios.account_equity(*inputs, initial=1000.0).drop("account_id")
    ) == [
        (day(0), 900, 110, 0, 1010, 110 / 1010, 0, 1000),
        (day(1), 920, 110, -20, 1010, 130 / 1010, 0, 1100),
        (day(2), 920, 50, -20, 950, 70 / 950, 950 / 1010 - 1, 1100),
        (day(4), 980, 0, -20, 960, 20 / 960, 960 / 1010 - 1, 1100),
    ]
    assert collect_rows(portfolios.account_positions(*inputs)) == [
        (1, "AAA", 0, 5, 0, -40, 0, 2, 2),
        (1, "NEW", -5, 4, -20, 0, 1, 1, 1),
    ]


def test_weekly_bars_ignore_nulls_and_out_of_range_dates(bars_of):
    weekly_bars = scans.history(
        bars_of([9, None, 2, 3, None, 9]), ["AAA"], day(1), day(4), "1W"
    )
    assert collect_rows(weekly_bars) == [("AAA", day(0), 2, 3, 2, 3, 400)]


def test_basket_summary_breaks_ties_by_symbol(spark):
    bars = (
        history("B", [1, 2])
        + history("A", [3, 6])
        + history("C", [5, 5])
        + history("D", [9, 1])
    )
    members = frame(spark, basket="XXX", symbol="ABC")
    assert collect_rows(
        rankings.basket_summary(table(spark, "bars", bars), members, limit=2)
    ) == [
        ("X", day(0), 3, 0, 0, 0, 900, [], [], ["C", "A"]),
        ("X", day(1), 3, 2, 0, 1, 1300, ["A", "B"], [], ["A", "C"]),
    ]


@pytest.mark.parametrize("huge", [1e11, 1e13, 1e300])
def test_outlier_close_does_not_overflow_or_affect_later_ties(spark, bars_of, huge):
    bars = bars_of([10.06, 10.05, huge, huge, 10.05, 10.05, 10.050001])
    assert collect_values(daily_breadth(bars, [2]), "gt_ma2", "time") == [
        0,
        0,
        1,
        0,
        0,
        0,
        1,
    ]
    listing = table(spark, "listing", [stock("AAA"), stock("BBB")])
    move_counts = market.advance_decline(market.stock_changes(bars, listing))
    assert (
        get_flagged_days(move_counts, "advances = 1"),
        get_flagged_days(move_counts, "unchanged = 1"),
    ) == ([2, 6], [3, 5])
    trades = backtests.crossover_trades(bars_of([2, 1, huge, 1]), short=1, long=2)
    assert collect_rows(trades, "entry_price", "exit_price") == [(huge, 1)]
    assert collect_values(
        backtests.sma_grid_search(bars, [(1, 2), (25, 200)]), "crossovers"
    ) == [0, 3]
    two_symbol_bars = table(
        spark, "bars", [make_bar("AAA", day(0), 5), make_bar("BBB", day(0), huge)]
    )
    liquidity_ranks = collect_rows(
        rankings.liquid_universe(two_symbol_bars, listing),
        "rank",
        "symbol",
        "mean_value",
    )
    assert liquidity_ranks == [(1, "BBB", 100 * huge), (2, "AAA", 500)]
