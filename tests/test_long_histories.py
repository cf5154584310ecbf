"""Test that recursive indicators resume across chunks when a history exceeds the chunk size."""

import numpy as np
import pyarrow as pa
import pytest
from tickloom.indicators.histories import iter_history_chunks

HISTORY_LENGTHS = [1, 130, 2, 17, 90, 18]


@pytest.fixture(scope="module")
def market() -> pa.Table:
    rng = np.random.default_rng(0)
    num_rows = sum(HISTORY_LENGTHS)
    price_changes = rng.normal(size=num_rows).round(1)
    price_changes[1:25] = price_changes[60:80] = 0
    close = 100 + price_changes.cumsum()
    abs_changes = abs(price_changes)
    columns = {
        "close": close,
        "high": close + abs_changes,
        "low": close - abs_changes / 2,
    }
    symbols = np.repeat(list("ABCDEF"), HISTORY_LENGTHS)
    return pa.table(
        {"symbol": symbols, "volume": rng.integers(0, 50, num_rows), **columns}
    )


def test_non_resumable_operations_raise_even_on_short_histories(market):
    (chunk,) = iter_history_chunks(iter(market.to_batches()))
    with pytest.raises(ValueError, match="whole_history"):
        chunk.quantiles(chunk["close"], 0.5)
    with pytest.raises(ValueError, match="whole_history"):
        next(chunk.steps(1))
