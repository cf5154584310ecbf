"""Check rolling-window indicator primitives against row-by-row reference implementations."""

import math
import statistics
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import frame, collect_values
from tickloom.functions.rolling import Rolling
from tickloom.indicators.histories import Histories, iter_history_chunks

prices = st.lists(st.none() | st.floats(-1e3, 1e3), min_size=1, max_size=40)
markets = st.lists(prices, min_size=1, max_size=5)


def concat_histories(market: list[list]) -> pa.Table:
    symbols = [f"S{i}" for i, closes in enumerate(market) for _ in closes]
    return pa.table(
        {"symbol": symbols, "close": pa.array(sum(market, []), pa.float64())}
    )


def trailing(values: list, length: int, agg_fn) -> list:
    windows = (values[max(end - length, 0) : end] for end in range(1, len(values) + 1))
    return [agg_fn(w) if len(w) == length and None not in w else None for w in windows]


def reference_ewma(values: list, length: int, alpha: float) -> list:
    seen, average, results = [], None, []
    for value in values:
        if value is not None:
            seen.append(value)
            if len(seen) == length:
                average = sum(seen) / length
            elif len(seen) > length:
                average += alpha * (value - average)
        results.append(None if value is None else average)
    return results


@pytest.mark.parametrize("length", [1, 2, 5, 16, 23, 70])
def test_block_windows_match_naive_windows(spark, length):
    values = [None if i == 90 else Random(i).randrange(50) for i in range(200)]
    w = Rolling()
    reference_fns = {
        w.total("x", length): sum,
        w.whole_total("x", length): sum,
        w.variance("x", length, ddof=0): statistics.pvariance,
        w.weighted_total("x", range(length)): lambda v: sum(
            i * x for i, x in enumerate(v)
        ),
        w.mean_distance("x", length): lambda v: sum(abs(x - sum(v) / length) for x in v)
        / length,
    }
    df = frame(spark, symbol=["A"] * 200, time=range(200), x=values)
    result = w.select(df, {f"m{n}": sql for n, sql in enumerate(reference_fns)})
    actual = result.toArrow().sort_by("time").to_pydict()
    for n, reference_fn in enumerate(reference_fns.values()):
        assert actual[f"m{n}"] == pytest.approx(trailing(values, length, reference_fn))


def test_no_precision_loss_after_large_value_leaves_window(spark):
    w = Rolling()
    df = frame(spark, symbol=["A"] * 22, time=range(22), x=[1e18] + [10.05] * 21)
    result = w.select(df, {"mean": w.mean("x", 21), "spread": w.deviation("x", 21)})
    assert collect_values(result, "mean", "time")[-1] == pytest.approx(10.05, abs=1e-13)
    assert collect_values(result, "spread", "time")[-1] == 0


def test_zero_length_window_raises():
    with pytest.raises(ValueError, match="at least one row"):
        Rolling().mean("x", 0)


@settings(deadline=None, database=None)
@given(markets, st.integers(1, 9))
def test_vectorized_windows_match_per_symbol_reference(market, length):
    h = Histories(concat_histories(market))
    cases = [
        (
            h.ema(h["close"], length),
            lambda closes: reference_ewma(closes, length, 2 / (length + 1)),
        ),
        (
            h.rma(h["close"], length),
            lambda closes: reference_ewma(closes, length, 1 / length),
        ),
        (
            h.trailing(np.maximum, h["close"], length),
            lambda closes: trailing(closes, length, max),
        ),
    ]
    for actual, reference_fn in cases:
        expected = [
            math.nan if v is None else v
            for closes in market
            for v in reference_fn(closes)
        ]
        np.testing.assert_allclose(actual, expected, atol=1e-9)


@settings(deadline=None, database=None)
@given(markets, st.integers(1, 30), st.integers(1, 30))
def test_chunks_preserve_rows_keep_symbols_intact_and_have_bounded_size(
    market, batch_rows, chunk_rows
):
    arrow_table = concat_histories(market)
    chunks = list(
        iter_history_chunks(
            iter(arrow_table.to_batches(batch_rows)), chunk_rows, whole=True
        )
    )
    assert pa.concat_tables(chunk.table for chunk in chunks).equals(arrow_table)
    assert [n for chunk in chunks for n in chunk.lengths] == [
        len(closes) for closes in market
    ]
    assert max(map(len, chunks)) <= chunk_rows + batch_rows + max(map(len, market))
