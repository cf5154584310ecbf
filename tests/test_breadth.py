from pathlib import Path

import pytest

from tests.builders import (
    day,
    make_bar_fetch,
    frame,
    history,
    collect_rows,
    stock,
    stopped_at_write,
    table,
)
from tickloom.jobs.breadth import REPORTS, build_weekly_breadth
from tickloom.jobs.prices import bar_store, csv_panel
from tickloom.operators.bars import index_level
from tickloom.operators.breadth import (
    join_index_close,
    daily_breadth,
    with_moving_averages,
)
from tickloom.operators.universe import filter_eligible_stocks


def test_only_three_letter_stocks_on_main_exchange_are_eligible(spark):
    listing = [
        stock("AAA", exchange="hose", type="STOCK"),
        *(stock(symbol) for symbol in ("ĐÊM", "AB1", "ABCD", "ABC\n")),
        stock("BBB", exchange=None),
        stock("CCC", exchange="HOSE "),
        stock("DDD", type="fund"),
    ]
    assert collect_rows(filter_eligible_stocks(table(spark, "listing", listing))) == [
        ("AAA",),
        ("ĐÊM",),
    ]


def test_filters_by_symbol_only_when_exchange_and_type_columns_are_missing(spark):
    assert collect_rows(filter_eligible_stocks(frame(spark, symbol=["AAA", "A1"]))) == [
        ("AAA",)
    ]


def test_moving_average_is_null_when_window_contains_null_close(spark):
    bars = table(spark, "bars", history("AAA", [1, 2, 3, None, 5, 6, 4]))
    rows = collect_rows(with_moving_averages(bars, [3]), "time", "ma3", "above_ma3")
    assert [row[1] for row in rows] == [None, None, 2, None, None, None, 5]
    assert [row[2] for row in rows] == [False, False, True, False, False, False, False]


def test_constant_price_is_never_above_moving_average(spark):
    flat_bars = [
        row
        for cents in range(1000, 1100)
        for row in history(str(cents), [cents / 100] * 10)
    ]
    breadth = daily_breadth(table(spark, "bars", flat_bars), [10])
    assert collect_rows(breadth)[-1] == (day(9), 100, 100, 0, 0.0)


def test_breadth_percentage_excludes_stocks_without_moving_average(spark):
    bars = (
        history("UP", [1, 2]) + history("DOWN", [2, 1]) + history("NEW", [5], first=1)
    )
    breadth = daily_breadth(table(spark, "bars", bars), [2])
    assert collect_rows(breadth) == [(day(0), 2, 0, 0, 0.0), (day(1), 3, 2, 1, 50.0)]


def test_dates_are_filtered_after_averaging_and_require_index_bar(spark):
    breadth = daily_breadth(table(spark, "bars", history("AAA", [1, 2, 3, 4])), [3])
    index = index_level(table(spark, "bars", history("MKTINDEX", [7, 8, None])))
    assert collect_rows(join_index_close(breadth, index, day(2))) == [
        (day(2), None, 1, 1, 1, 100.0)
    ]


@pytest.fixture
def inputs(spark):
    symbols = ("AAA", "GONE", "BBB", "MKTINDEX")
    listing = [stock("AAA"), stock("BBB", type="etf"), stock("MKTINDEX", type="index")]
    return {
        "listing": table(spark, "listing", listing),
        "history": table(
            spark, "bars", [row for s in symbols for row in history(s, range(1, 12))]
        ),
        "fetches": table(
            spark,
            "bar_fetches",
            [make_bar_fetch(symbol, 11, 0.5) for symbol in symbols],
        ),
    }


def test_weekly_build_writes_sorted_panel_and_three_reports(spark, inputs, folder):
    breadth = build_weekly_breadth(**inputs, folder=folder)
    last_days = collect_rows(
        breadth, "time", "index_close", "total_stocks", "pct_ma10"
    )[-2:]
    assert last_days == [(day(10), 11, 2, 100), (day(11), 0.5, 1, 0)]

    files = [
        path.read_text().splitlines()
        for path in sorted(Path(folder, "panel").glob("*.csv"))
    ]
    assert {lines[0] for lines in files} == {"symbol,time,open,high,low,close,volume"}
    records = [line for lines in files for line in lines[1:]]
    assert len(records) == 23 and records == sorted(records)
    for name, window_sizes in REPORTS.items():
        report = spark.read.csv(
            f"{folder}/reports/{name}", header=True, inferSchema=True
        )
        assert report.columns == [
            "time",
            "index_close",
            *(f"pct_ma{n}" for n in window_sizes),
        ]
        assert collect_rows(report) == collect_rows(breadth, *report.columns)


@pytest.mark.parametrize("write", [1, 2, 4])
def test_rerun_completes_interrupted_weekly_build(spark, inputs, folder, write):
    reference_panel = bar_store(spark, f"{folder}/other/panel")
    expected = collect_rows(
        build_weekly_breadth(**inputs, folder=f"{folder}/other", panel=reference_panel)
    )
    with stopped_at_write(write):
        build_weekly_breadth(**inputs, folder=folder)
    assert collect_rows(build_weekly_breadth(**inputs, folder=folder)) == expected
    assert csv_panel(spark, f"{folder}/panel").read().count() == 23


def test_skips_reports_when_eligible_stocks_or_index_are_missing(spark, inputs, folder):
    build_weekly_breadth(
        **inputs | {"listing": table(spark, "listing")}, folder=f"{folder}/a"
    )
    inputs_without_index = {
        name: df.filter("symbol != 'MKTINDEX'") for name, df in inputs.items()
    }
    build_weekly_breadth(**inputs_without_index, folder=f"{folder}/b")
    assert not list(Path(folder).glob("*/reports"))
