"""Test ML models and approximate algorithms against held-out data or brute-force results."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.builders import (
    article,
    at,
    frame,
    history,
    collect_rows,
    stock,
    table,
    collect_values,
)
from tickloom.jobs import news
from tickloom.operators.correlations import correlation_matrix
from tickloom.operators.features import strength_scores
from tickloom.operators.forecast import revenue_forecast
from tickloom.operators.fundamentals import get_latest_lines
from tickloom.operators.peers import PeerSearchConfig, find_correlated_peers
from tickloom.plans import performance
from tickloom.session import materialize
from tickloom.sources.tables import read_table


def test_classifier_beats_majority_class_baseline_on_held_out_articles(
    spark, samples, folder
):
    articles = read_table(spark, str(samples / "sf0.1"), "articles")
    labelled_df = news.train_and_label(articles, folder).where("category IS NOT NULL")
    label_pairs = collect_rows(labelled_df, "category", "predicted_category")
    baseline_accuracy = max(
        Counter(actual for actual, _ in label_pairs).values()
    ) / len(label_pairs)
    assert (
        np.mean([actual == predicted for actual, predicted in label_pairs])
        > baseline_accuracy + 0.2
    )


def test_training_excludes_recent_labels_and_saves_reusable_model(spark, folder):
    old_fetch = {"fetched_at": at("12:00", -8)}
    rows = [
        article("1", "gold price", category="metals", **old_fetch),
        article("2", "loan rate", category="banks", **old_fetch),
        article("3", None, category="banks", **old_fetch),
        article("4", "never seen", **old_fetch),
        *(article(f"recent {n}", "Gold", category="wrong") for n in range(3)),
    ]
    labelled_df = news.train_and_label(table(spark, "articles", rows), folder)
    assert collect_values(labelled_df, "predicted_category", "url")[0] == "banks"
    assert "wrong" not in collect_values(labelled_df, "predicted_category")
    new_articles = table(spark, "articles", [article("new", "GOLD price")])
    assert collect_rows(news.label_with_saved_model(new_articles, folder)) == [
        ("new", "metals")
    ]


def test_predicted_category_is_null_without_training_data(spark, folder):
    articles = table(spark, "articles", [article("1", "gold", category="metals")])
    assert collect_rows(news.train_and_label(articles, folder)) == [
        ("1", "metals", None)
    ]


def test_revenue_forecast_beats_naive_baseline_without_target_leakage(spark, samples):
    lines = get_latest_lines(read_table(spark, str(samples / "sf0.1"), "statements"))
    forecast = revenue_forecast(lines)
    columns = ("actual_revenue", "previous_revenue", "predicted_revenue")
    actual, previous, predicted = np.log(
        collect_rows(forecast.where("actual_revenue > 0"), *columns)
    ).T
    assert np.abs(predicted - actual).mean() < 0.8 * np.abs(previous - actual).mean()

    masked_value = when(col("period") != forecast.first().period, col("value"))
    masked_forecast = revenue_forecast(
        lines.withColumn("value", masked_value).repartition(3)
    )
    assert collect_values(masked_forecast, "predicted_revenue") == collect_values(
        forecast, "predicted_revenue"
    )


def test_forecast_falls_back_to_previous_revenue_without_training_data(spark):
    base_line = {"symbol": "AAA", "item_id": "revenue"}
    rows = [
        base_line | {"period": "2022-Q4", "value": 5.0},
        base_line | {"period": "2023-Q1"},
    ]
    assert collect_rows(revenue_forecast(table(spark, "statements", rows))) == [
        ("AAA", "2023-Q1", 5, None, 5)
    ]


def test_strength_scores_rank_rising_flat_and_falling_stocks(spark):
    steps = np.arange(260)
    closes = {
        "UP": 10 * 1.01**steps,
        "FLAT": [10] * 260,
        "DOWN": 10 * 0.99**steps,
        "NEW": [10],
    }
    bars = table(
        spark,
        "bars",
        [row for s, values in closes.items() for row in history(s, values)],
    )
    listing = table(spark, "listing", [stock(symbol) for symbol in (*closes, "IDLE")])
    assert collect_rows(
        strength_scores(bars, listing), "strength", "symbol", "trend"
    ) == [
        (pytest.approx(100 / 6), "DOWN", "STRONG_DOWNTREND"),
        (pytest.approx((100 / 3 + 15) / 0.8), "FLAT", "SIDEWAYS"),
        (pytest.approx(100), "UP", "STRONG_UPTREND"),
        (None, "IDLE", "UNKNOWN"),
        (None, "NEW", "UNKNOWN"),
    ]


def make_bars_from_returns(spark, returns: np.ndarray):
    closes = np.cumprod(np.c_[np.full(len(returns), 50.0), 1 + returns], axis=1)
    rows = [
        row
        for i, price_path in enumerate(closes)
        for row in history(f"{i:04d}", price_path)
    ]
    return table(spark, "bars", rows + history("FLAT", [5] * 30) + history("LONE", [5]))


@pytest.mark.parametrize("clustering", [0.0, 2.0])
def test_peers_are_near_optimal_for_clustered_and_unclustered_returns(
    spark, clustering
):
    rng = np.random.default_rng(0)
    factor_returns = rng.normal(size=(25, 60))[rng.integers(25, size=900)]
    returns = (clustering * factor_returns + rng.normal(size=(900, 60))) / 100
    returns[600:] = returns[0]
    bars = make_bars_from_returns(spark, returns)
    peers_df = find_correlated_peers(
        bars, bars, PeerSearchConfig(sessions=60, cell_size=20, tile=100)
    )
    assert_peers_near_optimal(peers_df, [f"{i:04d}" for i in range(900)], returns)


def assert_peers_near_optimal(
    peers_df, symbols: list[str], returns: np.ndarray
) -> None:
    rows = collect_rows(peers_df)
    symbol_index = {symbol: i for i, symbol in enumerate(symbols)}
    exact_corr = np.corrcoef(returns)
    np.fill_diagonal(exact_corr, -np.inf)
    top_scores = -np.sort(-exact_corr, axis=1)[:, :5]
    assert [row[:2] for row in rows] == [
        (symbol, rank) for symbol in symbols for rank in range(1, 6)
    ]
    assert len({(row[0], row[2]) for row in rows}) == len(rows)
    scores = np.array([row[3] for row in rows])
    assert np.allclose(
        scores, [exact_corr[symbol_index[row[0]], symbol_index[row[2]]] for row in rows]
    )
    assert np.all(scores >= top_scores.ravel() - 0.05)


def test_peers_are_near_optimal_for_five_thousand_stocks(spark):
    rng = np.random.default_rng(3)
    factor_returns = rng.normal(size=(40, 60))[rng.integers(40, size=5000)]
    returns = (
        factor_returns * rng.uniform(0, 2, (5000, 1)) + rng.normal(size=(5000, 60))
    ) / 100
    bars = make_bars_from_returns(spark, returns)
    peers_df = find_correlated_peers(bars, bars, PeerSearchConfig(sessions=60))
    assert_peers_near_optimal(peers_df, [f"{i:04d}" for i in range(5000)], returns)


def test_peer_search_does_not_materialize_vectors_per_probed_cell(spark, monkeypatch):
    returns = np.random.default_rng(4).normal(size=(300, 60)) / 100
    bars = make_bars_from_returns(spark, returns)
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr("tickloom.operators.peers.materialize", materialize_spy)
    peers_df = find_correlated_peers(
        bars, bars, PeerSearchConfig(sessions=60, cell_size=10, tile=16)
    )
    assert max(df.count() for df in materialized_dfs if "vector" in df.columns) == len(
        returns
    )
    assert_peers_near_optimal(peers_df, [f"{i:04d}" for i in range(300)], returns)


def test_peers_are_near_optimal_on_sample_data(spark, samples):
    bars, listing = (
        pd.read_parquet(samples / f"sf0.1/{n}.parquet") for n in ("bars", "listing")
    )
    stock_symbols = listing.symbol[listing.type.str.lower() == "stock"]
    valid_bars = bars[(bars.close > 0) & bars.symbol.isin(stock_symbols)].sort_values(
        "time"
    )
    bars_with_returns = valid_bars.assign(
        r=valid_bars.groupby("symbol").close.pct_change()
    )
    returns = bars_with_returns.pivot(index="symbol", columns="time", values="r")
    returns = returns.reindex(columns=sorted(set(bars.time))[-252:]).fillna(0)
    returns = returns[returns.nunique(axis=1) > 1]
    peers_df = performance.correlated_peers(spark, str(samples / "sf0.1"))
    assert_peers_near_optimal(peers_df, list(returns.index), returns.to_numpy())


def test_small_universe_returns_all_other_stocks_as_peers(spark):
    bars = make_bars_from_returns(
        spark, np.random.default_rng(1).normal(size=(3, 40)) / 100
    )
    assert collect_values(find_correlated_peers(bars, bars), "rank") == [
        1,
        1,
        1,
        2,
        2,
        2,
    ]


def test_tiled_correlation_matrix_contains_each_pair_once(spark):
    rng = np.random.default_rng(2)
    bars = make_bars_from_returns(spark, rng.normal(size=(14, 40)) / 100).where(
        "hash(symbol, time) % 4 != 0"
    )
    closes = pd.DataFrame(
        collect_rows(bars, "symbol", "time", "close"), columns=["s", "t", "c"]
    )
    returns = (
        closes.assign(r=closes.groupby("s").c.pct_change())
        .pivot(index="t", columns="s")
        .r
    )
    expected = returns.drop(columns="LONE").corr().replace(np.nan, None)
    members = frame(spark, basket=["all"] * 16, symbol=returns.columns)
    matrix = correlation_matrix(bars, members, tile=3)
    actual = collect_rows(matrix, "symbol_a", "symbol_b", "correlation")
    assert actual == [
        (a, b, pytest.approx(expected[a][b]))
        for a in expected
        for b in expected
        if a < b
    ]
