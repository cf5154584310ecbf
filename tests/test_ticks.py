from datetime import UTC, datetime, time, timedelta

import numpy as np
import pytest

from tests.awkward import EdgeCaseMarket
from tests.builders import (
    at,
    day,
    frame,
    collect_rows,
    table,
    make_tick,
    collect_values,
)
from tickloom.operators import ticks
from tickloom.operators.trailing import SPAN_ROWS, trailing_stats


@pytest.mark.parametrize(
    ("seconds", "span", "span_rows"),
    [(60, 60, 999), (120, 60, 999), (600, 30, 999), (3600, 1800, 3)],
)
def test_trailing_stats_match_brute_force_scan(spark, seconds, span, span_rows):
    trades = ticks.deduplicate_valid_trades(
        table(spark, "ticks", EdgeCaseMarket(6).ticks())
    )
    trade_rows = collect_rows(trades, "symbol", "time", "id", "price", "volume")
    actual = collect_rows(trailing_stats(trades, seconds, span, span_rows))
    assert [row[:2] for row in actual] == sorted({row[:2] for row in trade_rows})
    for symbol, end, *metrics in actual:
        start = end - timedelta(seconds=seconds)
        window = [
            trade[3:]
            for trade in trade_rows
            if trade[0] == symbol and start < trade[1] <= end
        ]
        price, volume = np.transpose(window)
        expected_prices = [
            price[0],
            price.max(),
            price.min(),
            price[-1],
            price @ volume / volume.sum(),
        ]
        assert metrics == pytest.approx([*expected_prices, len(price), volume.sum()])


@pytest.mark.parametrize("span_rows", [SPAN_ROWS, 400])
def test_trailing_windows_are_complete_across_span_boundaries(spark, span_rows):
    # Trades on both sides of every span boundary, covering 70 windows around the Unix epoch.
    boundaries = [
        datetime.fromtimestamp(second, UTC) for second in range(-2100, 2100, 20)
    ]
    timestamps = [
        boundary - timedelta(microseconds=offset)
        for boundary in boundaries
        for offset in (1, 0)
    ]
    trades = table(
        spark, "ticks", [make_tick(n, ts, n + 1, 1) for n, ts in enumerate(timestamps)]
    )
    actual = collect_rows(
        trailing_stats(trades, 60, 20, span_rows), "time", "open", "high", "trades"
    )
    assert actual == [
        (ts, max(n - 4, 1), n + 1, min(n + 1, 6)) for n, ts in enumerate(timestamps)
    ]


@pytest.mark.parametrize("span_rows", [SPAN_ROWS, 1])
def test_trailing_stats_ignore_duplicate_and_invalid_ticks(spark, span_rows):
    invalid_ticks = [
        make_tick(4, None, 50),
        make_tick(5, at("09:00"), 50) | {"symbol": None},
        make_tick(6, at("10:00"), None),
        make_tick(7, at("10:00"), 50, None),
        make_tick(8, at("10:00"), 50, 0),
    ]
    valid_ticks = [
        make_tick(2, at("09:00"), 12),
        make_tick(1, at("09:00"), 10),
        make_tick(3, at("11:00"), 14),
    ]

    def compute_stats(rows):
        trades = ticks.deduplicate_valid_trades(table(spark, "ticks", rows))
        return collect_rows(trailing_stats(trades, span_rows=span_rows))

    assert compute_stats(invalid_ticks) == compute_stats([]) == []
    assert compute_stats(invalid_ticks + valid_ticks * 2) == [
        ("AAA", at("09:00"), 10, 12, 10, 12, 11, 2, 200),
        ("AAA", at("11:00"), 10, 14, 10, 14, 12, 3, 300),
    ]


def test_trailing_stats_reject_span_that_does_not_divide_window(spark):
    with pytest.raises(ValueError, match="does not divide"):
        trailing_stats(table(spark, "ticks"), 90, 60)


def test_interval_seconds_accepts_aliases():
    assert {ticks.interval_seconds(text) for text in ("1H", "h", "hour", "60m")} == {
        3600
    }


@pytest.mark.parametrize("interval", ["7m", "1M", "2D", "0m", "soon"])
def test_interval_seconds_rejects_intervals_that_do_not_divide_a_day(interval):
    with pytest.raises(ValueError, match="does not divide a day"):
        ticks.interval_seconds(interval)


def test_market_phase_uses_trading_hours_and_holidays(spark):
    times_df = frame(
        spark, time=[at("09:59:59"), at("10:00"), at("09:00", 1), at("09:00", 5)]
    )
    phase = ticks.market_phase("time", {"open": time(10)}, holidays=[day(1)])
    phases = collect_values(times_df.withColumn("phase", phase), "phase", "time")
    assert phases == ["open", "settling", "closed", "closed"]


@pytest.mark.parametrize("one_range", ["true", "false"])
def test_session_gaps_exclude_lunch_break(spark, settings, one_range):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": one_range})
    trade_times = ["11:29:40", "12:00", "13:00:50", "13:01:51"]
    trades = table(
        spark,
        "ticks",
        [make_tick(n, at(trade_time), 10) for n, trade_time in enumerate(trade_times)],
    )
    assert collect_rows(ticks.find_session_gaps(trades), "gaps", "max_gap_seconds") == [
        (1, 61)
    ]


def test_sketch_quantiles_and_distinct_counts_are_within_error_bounds(spark):
    rng = np.random.default_rng(0)
    symbols = np.array(["HOT"] * 60_000 + ["MID"] * 700 + ["ONE"])
    volumes = rng.lognormal(7, 2, len(symbols)).astype(int) + 1
    prices = rng.integers(1, 40_000, len(symbols)) / 100
    trades = frame(
        spark, symbol=symbols.tolist(), volume=volumes, price=prices
    ).repartition(9)
    actual = collect_rows(ticks.trade_size_sketch(trades))
    assert [row[0] for row in actual] == ["*", "HOT", "MID", "ONE"]
    for symbol, count, *sizes, distinct_prices in actual:
        mask = (symbols == symbol) | (symbol == "*")
        assert count == mask.sum()
        assert distinct_prices == pytest.approx(len(set(prices[mask])), rel=0.05)
        for quantile, size in zip((0.5, 0.9, 0.99), sizes):
            assert size in volumes[mask]
            assert (volumes[mask] < size).sum() <= (quantile + 0.002) * count + 1
            assert (volumes[mask] <= size).sum() >= (quantile - 0.002) * count - 1
