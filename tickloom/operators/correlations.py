"""Correlation matrices of daily returns within baskets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_date

from tickloom.operators.bars import daily_returns
from tickloom.operators.tiles import (
    to_return_matrix,
    compare_in_tiles,
    collect_return_lists,
)
from tickloom.relational.combine import filter_by_symbols

PAIR_SCHEMA = "basket string, symbol_a string, symbol_b string, observations bigint, correlation double"

# Full histories can span decades, so keep the number of symbols per task small.
TILE_SYMBOLS = 256

# Below this ratio of centered to raw sum of squares, cancellation loses too much precision.
CONDITIONING_THRESHOLD = 1e-4


def _stable_correlation(x: np.ndarray, y: np.ndarray) -> float:
    both_present = ~np.isnan(x + y)
    x, y = x[both_present], y[both_present]
    return np.corrcoef(x, y)[0, 1] if np.ptp(x) and np.ptp(y) else np.nan


def _correlate_tiles(left: pa.Table, right: pa.Table) -> pa.Table:
    days = np.union1d(
        *(pc.list_flatten(side["slots"]).to_numpy() for side in (left, right))
    )
    x = to_return_matrix(left, days, np.nan)
    y = to_return_matrix(right, days, np.nan)
    has_x = 1.0 - np.isnan(x)
    has_y = 1.0 - np.isnan(y)
    x0, y0 = np.nan_to_num(x), np.nan_to_num(y)
    overlap_counts = has_x @ has_y.T
    is_ordered_pair = np.less.outer(
        left["symbol"].to_numpy(), right["symbol"].to_numpy()
    )
    a, b = np.nonzero(is_ordered_pair & (overlap_counts >= 2))

    # Multiplying by the other side's non-null mask restricts each sum to the pair's common dates.
    n = overlap_counts[a, b]
    sum_x, sum_y, sum_xx, sum_yy, sum_xy = (
        (lhs @ rhs.T)[a, b]
        for lhs, rhs in (
            (x0, has_y),
            (has_x, y0),
            (x0**2, has_y),
            (has_x, y0**2),
            (x0, y0),
        )
    )
    ss_x = sum_xx - sum_x**2 / n
    ss_y = sum_yy - sum_y**2 / n
    is_stable = (ss_x > CONDITIONING_THRESHOLD * sum_xx) & (
        ss_y > CONDITIONING_THRESHOLD * sum_yy
    )
    correlation = (sum_xy - sum_x * sum_y / n) / np.sqrt(
        np.where(is_stable, ss_x * ss_y, 1)
    )
    for pair in np.flatnonzero(~is_stable):
        correlation[pair] = _stable_correlation(x[a[pair]], y[b[pair]])
    return pa.table(
        {
            "basket": left["basket"].take(a),
            "symbol_a": left["symbol"].take(a),
            "symbol_b": right["symbol"].take(b),
            "observations": n.astype(np.int64),
            "correlation": pa.array(correlation.clip(-1, 1), from_pandas=True),
        }
    )


def correlation_matrix(
    bars: DataFrame, members: DataFrame, tile: int = TILE_SYMBOLS
) -> DataFrame:
    """Compute pairwise Pearson correlations within each basket, over each pair's common dates.

    `members` has `basket` and `symbol` columns. The output is inherently quadratic in the basket
    size; for the whole market, use `peers.find_correlated_peers`.
    """
    returns = daily_returns(filter_by_symbols(bars, members)).withColumn(
        "slot", unix_date("time")
    )
    histories = collect_return_lists(returns)
    return compare_in_tiles(
        members, members, "basket", _correlate_tiles, PAIR_SCHEMA, tile, histories
    )
