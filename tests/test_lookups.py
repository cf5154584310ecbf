import pytest

from tests.builders import (
    at,
    day,
    frame,
    history,
    collect_rows,
    stock,
    table,
    make_tick,
    collect_values,
)
from tickloom.operators import fundamentals, scans, screener, universe
from tickloom.operators.bars import lookback, lookback_days
from tickloom.operators.series import level_label


def test_history_and_trade_filters_use_inclusive_bounds(spark):
    bars = table(spark, "bars", history("AAA", [1, 2, 3, 4]) + history("BBB", [5, 6]))
    assert collect_values(
        scans.history(bars, ["AAA", "ZZZ"], day(1), day(2)), "close"
    ) == [2, 3]
    assert scans.history(bars, []).isEmpty()
    ticks = [
        make_tick(1, at("09:00"), 1, 99),
        make_tick(2, at("09:01"), 1),
        make_tick(3, at("09:02"), 1),
    ]
    trades = scans.trades(
        table(spark, "ticks", ticks * 2), ["AAA"], at("09:01"), "board_lot"
    )
    assert collect_values(trades, "id") == [2]


@pytest.mark.parametrize(
    ("length", "days"),
    [(150, 150), ("10D", 10), ("3W", 21), ("6W", 45), ("1Q", 90), ("2Y", 730)],
)
def test_converts_lookback_length_to_days(length, days):
    assert lookback_days(length) == days


def test_lookback_respects_end_date_and_rejects_invalid_length(spark):
    bars = table(spark, "bars", history("AAA", [1, 2, 3, 4]))
    recent_df = lookback(bars, [1, "1b"], end=day(2))
    assert collect_rows(recent_df, "lookback", "close") == [
        ("1", 2),
        ("1", 3),
        ("1b", 3),
    ]
    with pytest.raises(ValueError, match="lookback"):
        lookback(bars, ["a while"])


def test_filters_instruments_and_treats_search_wildcards_as_literals(spark):
    rows = [
        stock("AAA", organ_name="100% Gold"),
        stock("BBB", type="Bond ", industry="Banks"),
    ]
    listing = table(spark, "listing", rows)
    assert collect_values(
        universe.instruments(listing, "bond", "hose", "banks"), "symbol"
    ) == ["BBB"]
    assert collect_values(universe.search_symbols(listing, "% GOLD"), "symbol") == [
        "AAA"
    ]
    assert universe.search_symbols(listing, "A_A").isEmpty()


@pytest.fixture
def lines(spark):
    rows = [
        {
            "symbol": "AAA",
            "report": "income_statement",
            "period": period,
            "line_no": line_no,
        }
        | {
            "levels": line_no,
            "item": "Doanh thu",
            "item_en": label,
            "value": 10.0 * line_no,
        }
        for period in ("2022", "2022-Q4", "2023-Q1")
        for line_no, label in ((1, "Sales"), (2, "Other sales"))
    ]
    return table(spark, "statements", rows)


def test_selects_statements_by_period_language_and_item(lines):
    latest_df = scans.statements(lines, ["income_statement"], limit=1, lang="local")
    assert collect_rows(latest_df, "period", "item") == [("2023-Q1", "Doanh thu")] * 2
    annual_df = scans.statements(lines, period="year")
    assert collect_values(scans.select_items(annual_df, level=1), "value") == [10]
    assert collect_values(scans.select_items(annual_df, pattern="^OTHER"), "value") == [
        20
    ]


def test_scorecard_sums_labels_mapped_to_same_item(spark, lines):
    mapped_df = fundamentals.map_item_ids(
        lines, {"Sales": "revenue", "Other sales": "revenue"}
    )
    scorecard_df = fundamentals.scorecard(
        mapped_df, table(spark, "listing"), quarters=1
    )
    assert collect_rows(scorecard_df, "period", "revenue", "equity") == [
        ("2023-Q1", 30, None)
    ]


def test_screen_combines_criteria_with_and_and_options_with_or(spark):
    stocks = frame(
        spark, symbol="ABCDE", market="xxxyx", pe=[5.0, 10.0000001, 15.0, 5.0, None]
    )
    criteria = [
        {"name": "market", "conditionOptions": [{"type": "value", "value": "x"}]},
        {"name": "pe", "conditionOptions": [{"to": 5}, {"from": 9, "to": 10}]},
    ]
    assert collect_values(screener.screen(stocks, criteria, limit=None), "symbol") == [
        "A",
        "B",
    ]
    assert collect_values(screener.screen(stocks, [], limit=1), "symbol") == ["A"]
    with pytest.raises(ValueError, match="neither"):
        screener.screen(stocks, [{"name": "pe", "conditionOptions": [{"min": 1}]}])


def test_level_label_uses_highest_exceeded_threshold(spark):
    label = level_label("cpi", {"medium": 3, "high": 5}, otherwise="low")
    labelled_df = frame(spark, cpi=[3.0, 5.0, 5.1, None]).withColumn("label", label)
    assert collect_values(labelled_df, "label", "cpi") == [
        "low",
        "medium",
        "high",
        None,
    ]
