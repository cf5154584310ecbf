"""Test indicators with non-default parameters on small, hand-verifiable bar datasets."""

from math import atanh, exp, sqrt

import pytest

from tests.builders import (
    at,
    make_bar,
    day,
    history,
    collect_rows,
    table,
    collect_values,
)
from tickloom.conventions import BAR_FIELDS
from tickloom.indicators import (
    recursive,
    with_indicators,
)
from tickloom.operators import backtests, levels
from tickloom.operators.ticks import resample

CLOSES = [1, 2, 4, 4, 3]


# OHLCV rows covering an upward jump, two zero-volume days, and a wide-range decline.
WEEK_BARS = [
    (2, 3, 1, 2, 10),
    (2, 5, 3, 4, 30),
    (4, 4, 4, 4, 0),
    (4, 4, 4, 4, 0),
    (4, 6, 1, 2, 20),
]
DECAY_FACTOR = exp(-0.5)
FISHER_TERMS = [atanh(x) for x in (0.33, 0.2211, 0.148137, -0.23074821)]


@pytest.fixture(scope="module")
def week(spark):
    rows = [
        make_bar("AAA", day(n), **dict(zip(BAR_FIELDS, values)))
        for n, values in enumerate(WEEK_BARS)
    ]
    return table(spark, "bars", rows)


def test_pivot_points_and_volume_profile_match_hand_computed_values(week):
    pivots_by_day = {
        row[2]: row[3:] for row in collect_rows(levels.pivot_points(week, ["D"]))
    }
    assert pivots_by_day[day(0)] == (None,) * 7
    assert (pivots_by_day[day(2)], pivots_by_day[day(3)]) == (
        (4, 5, 6, 7, 3, 2, 1),
        (4,) * 7,
    )
    profile_df = levels.volume_profile(week, 2).drop("symbol", "bin")
    assert collect_rows(profile_df) == [(2, 3, 0, 20, 30), (3, 4, 30, 0, 30)]


def test_supports_user_defined_recursive_indicator(spark):
    @recursive("close", "streak int")
    def rising_streak(chunk):
        is_rising = chunk["close"] > chunk.lag(chunk["close"])
        return {"streak": chunk.accumulate(is_rising, is_rising)}

    result = with_indicators(
        table(spark, "bars", history("AAA", CLOSES)), rising_streak()
    )
    assert collect_values(result, "streak", "time") == [0, 1, 2, 0, 0]


def test_crossover_through_equal_averages_does_not_trigger_trade(spark):
    bars = history("CLEAN", [3, 2, 4, 3]) + history("TIED", [3, 2, 2, 4, 3])
    trades = backtests.crossover_trades(table(spark, "bars", bars), short=1, long=2)
    assert collect_rows(trades) == [("CLEAN", day(2), day(3), 4, 3, -25)]


def test_stop_loss_takes_precedence_when_bar_hits_stop_and_target(spark):
    falling_bars = history("AAA", range(100, 85, -1))
    volatile_bars = [
        make_bar("AAA", day(offset), 80, high=500, low=1) for offset in (15, 16)
    ]
    trades = backtests.bracket_trades(
        table(spark, "bars", falling_bars + volatile_bars)
    )
    columns = ("entry_date", "exit_date", "exit_price", "exit_reason")
    assert collect_rows(trades, *columns) == [
        (day(14), day(15), pytest.approx(84), "SL")
    ]
