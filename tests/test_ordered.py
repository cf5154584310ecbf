"""Check that skew-resistant calculations match the same calculation over the whole group."""

from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, floor

from tests.builders import day, frame, collect_rows, collect_values
from tickloom.relational import combine, keys, ordered


def test_running_total_lag_and_row_number_span_buckets(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    positions = sorted(Random(0).sample(range(400), 120))
    df = frame(spark, key=["hot"] * 120 + ["lone"], place=[*positions, 7])
    position = col("place")
    result = ordered.with_running_total(
        df, "total", position, ["key"], [position], floor(position / 5)
    )
    result = ordered.with_lag(result, "previous", position, ["key"], [position])
    result = ordered.with_row_numbers(result, "number", ["key"], [position])
    hot_key_rows = zip(
        ["hot"] * 120,
        positions,
        accumulate(positions),
        [None, *positions],
        range(1, 121),
    )
    assert collect_rows(result) == [*hot_key_rows, ("lone", 7, 7, None, 1)]


def test_percentile_rank_averages_ties(spark):
    df = frame(
        spark, key=[*"aaaaa", "b"], value=[-1e300, 20.0, 20.0, 20.001, None, 5.0]
    )
    ranked = ordered.percentile_rank(df, "value", ["key"])
    assert [row[2] for row in collect_rows(ranked)] == [25, 62.5, 62.5, 100, None, 100]


@pytest.mark.parametrize("accuracy", [20, 200, ordered.SKETCH_ACCURACY])
def test_quantiles_are_exact_at_any_sketch_accuracy(spark, accuracy):
    rng = np.random.default_rng(accuracy)
    groups = {
        "constant": np.full(500, 2.5),
        "few": np.array([1.0, 4.0]),
        "single": np.array([-3.0]),
        "skewed": rng.lognormal(0, 3, 9000),
        "threshold": rng.normal(size=2 * accuracy + 1),
        "tied": rng.integers(0, 4, 3000).astype(float),
    }
    names = [name for name, values in groups.items() for _ in values]
    df = frame(
        spark, key=[*names, "few"], value=[*np.concatenate(list(groups.values())), None]
    )
    fractions = {"least": 0.0, "low": 0.05, "near": 0.06, "middle": 0.5, "most": 1.0}
    result = ordered.exact_quantiles(
        df.repartition(7), "value", ["key"], fractions, accuracy
    )
    for actual, values in zip(collect_rows(result), groups.values(), strict=True):
        expected = (len(values), *np.quantile(values, list(fractions.values())))
        assert actual[1:] == pytest.approx(expected, rel=1e-12)


def test_top_n_per_key_above_window_group_limit_threshold(spark):
    df = spark.range(5000).withColumn("key", col("id") < 10)
    top = keys.top_n(df, [desc("id")], 1500, ["key"])
    assert collect_values(top, "id") == [*range(10), *range(3500, 5000)]


def test_page_numbers_are_one_based(spark):
    assert collect_values(
        keys.page(spark.range(7), [desc("id")], 3, number=2), "id"
    ) == [1, 2, 3]
    with pytest.raises(ValueError, match="from 1"):
        keys.page(spark.range(7), ["id"], 3, number=0)


def test_upsert_replaces_whole_rows_and_respects_precedence_order(spark):
    existing = frame(spark, key=[1, 2, 3], seq=[5, 5, 5], value=["old"] * 3)
    updates = frame(spark, key=[2, 3, 4], seq=[4, 5, 6], value=["stale", None, "new"])
    default, by_seq = (
        keys.upsert(existing, updates, ["key"], order) for order in ([], [desc("seq")])
    )
    assert collect_values(default, "value", "key") == ["old", "stale", None, "new"]
    assert collect_values(by_seq, "value", "key") == ["old", "old", None, "new"]


def test_as_of_join_matches_latest_record_even_if_value_is_null(spark):
    left = frame(spark, symbol="AAAAB", time=map(day, range(5)))
    right = frame(spark, symbol="AA", time=[day(1), day(3)], value=[7, None])
    joined = combine.as_of_join(left, right, "time")
    assert collect_values(joined, "value", "time") == [None, 7, 7, None, None]


def test_set_operations_and_joins_on_symbols(spark):
    left = frame(spark, symbol="AABC", rank=[1, 2, 3, 4])
    right = frame(spark, symbol="ACCD")
    assert collect_values(combine.except_symbols(left, right), "symbol") == ["B"]
    assert collect_values(combine.filter_by_symbols(left, right), "rank") == [1, 2, 4]
    assert collect_values(combine.anti_join(left, right, "symbol"), "rank") == [3]
    metrics = frame(spark, ticker="BZ", pe=[9, 8])
    assert collect_rows(combine.join_metrics(left, metrics, metrics_key="ticker")) == [
        ("B", 3, 9)
    ]
    assert collect_rows(combine.union_sources({"x": left, "y": right}))[-1] == (
        "D",
        None,
        "y",
    )


def test_full_outer_join_and_unpivot_pivot_round_trip(spark):
    yearly_dfs = [
        frame(spark, item="ab", y2022=[1.0, 2.0]),
        frame(spark, item="bc", y2023=[3.0, 4.0]),
    ]
    wide = combine.full_outer_join_all(yearly_dfs, ["item"])
    assert collect_rows(wide) == [("a", 1, None), ("b", 2, 3), ("c", None, 4)]
    long = combine.unpivot_to_long(wide, ["item"])
    assert collect_rows(long)[:2] == [("a", "y2022", 1), ("a", "y2023", None)]
    assert collect_rows(
        combine.pivot_to_wide(long, ["item"], "period", ["y2022", "y2023"])
    ) == collect_rows(wide)
