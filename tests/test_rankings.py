"""Check thresholds and tie-breaking in reports that return only a few rows."""

import pytest

from tests.builders import (
    make_bar,
    day,
    history,
    collect_rows,
    stock,
    table,
    collect_values,
)
from tickloom.operators import funds, rankings
from tickloom.operators.ownership import get_latest_stakes, resolve_ultimate_parents


def test_fund_thresholds_are_strict_and_ties_break_by_symbol(spark):
    navs_and_fees = {
        "B": (1.30, 1.0),
        "A": (1.25, 0.0),
        "BEST": (1.40, 1.4),
        "EXACTLY20": (1.2000000001, 0.0),
        "DEAR": (2.0, 1.5),
        "NOFEE": (2.0, None),
    }
    navs = [make_bar(symbol, day(0), 1.0) for symbol in navs_and_fees]
    navs += [
        make_bar(symbol, day(365), nav) for symbol, (nav, _) in navs_and_fees.items()
    ]
    listing = [
        stock(s, type="Fund", management_fee=fee)
        for s, (_, fee) in navs_and_fees.items()
    ]
    top_funds = funds.select_top_funds(
        table(spark, "bars", navs), table(spark, "listing", listing)
    )
    assert collect_values(top_funds, "symbol", "rank") == ["BEST", "A", "B"]


def test_equal_liquidity_ties_despite_floating_point_error(spark):
    bars = table(
        spark, "bars", history("B", [0.07, 0.28]) + history("A", [0.175, 0.175])
    )
    assert collect_values(rankings.liquid_universe(bars, bars), "symbol", "rank") == [
        "A",
        "B",
    ]


def test_fund_allocation_respects_as_of_date(spark):
    holder_fields = {"holder": "FUND", "holder_type": "fund"}
    reports = [
        holder_fields
        | {"symbol": symbol, "update_at": day(offset), "net_asset_percent": percent}
        for symbol, offset, percent in [("A", 9, 0.0), ("A", 0, 30.0), ("B", 0, 10.0)]
    ]
    for as_of, weights in [(day(5), [0.75, 0.25]), (None, [1.0])]:
        stakes = get_latest_stakes(table(spark, "holdings", reports), as_of)
        holdings = funds.asset_allocation(stakes, table(spark, "listing")).filter(
            "breakdown = 'holding'"
        )
        assert collect_values(holdings, "weight", "rank") == weights


def test_resolves_ultimate_parent_of_thousand_level_chain(spark):
    edges = spark.range(1000).selectExpr(
        "string(id) AS symbol", "string(id + 1) AS parent", "99.9D AS stake"
    )
    deepest = resolve_ultimate_parents(edges).filter("symbol = '0'")
    assert collect_rows(deepest) == [
        ("0", "1", "1000", 1000, pytest.approx(100 * 0.999**1000), False)
    ]
