"""Check the physical plan properties that determine whether a query scales on a large cluster."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql.functions import col, expr

from tests.builders import frame
from tickloom.jobs.intraday import sync_ticks
from tickloom.operators import ticks
from tickloom.operators.trailing import trailing_stats
from tickloom.plans import breadth, intraday, lookups, market, news
from tickloom.relational.combine import broadcast_if_small
from tickloom.relational.keys import latest_per_key
from tickloom.relational.ordered import with_group_total
from tickloom.sources.tables import read_table


@pytest.fixture
def data_dir(samples) -> str:
    return str(samples / "sf0.001")


def get_query_plan(df) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def get_shuffle_keys(plan: str) -> list[list[str]]:
    exchanges = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    return [re.findall(r"(\w+)#", keys) for keys in exchanges]


def test_breadth_reads_three_columns_shuffles_twice_and_stays_in_jvm(spark, data_dir):
    plan = get_query_plan(breadth.market_breadth(spark, data_dir))
    assert get_shuffle_keys(plan) == [["time"], ["symbol"]]
    assert "ReadSchema: struct<symbol:string,time:date,close:double>" in plan
    assert not re.search("Arrow|Python|SinglePartition|NestedLoop|Cartesian", plan)


@pytest.mark.parametrize(
    "query",
    [intraday.aggregate_trades, intraday.trailing_tick_stats, intraday.resample_ticks],
)
def test_ticks_are_aggregated_before_any_shuffle_by_symbol(spark, data_dir, query):
    lines = get_query_plan(query(spark, data_dir)).splitlines()
    for line, *inputs in zip(lines, lines[1:], lines[2:]):
        if get_shuffle_keys(line) in ([["symbol"]], [["symbol", "trading_date"]]):
            assert "Aggregate" in "".join(inputs)


def test_trailing_windows_are_assembled_after_one_shuffle(spark, data_dir):
    post_shuffle_plan = get_query_plan(
        intraday.trailing_tick_stats(spark, data_dir)
    ).split("Exchange")[0]
    assert all(
        step in post_shuffle_plan
        for step in ("partial_max_by", "Generate", "RangeFrame")
    )
    assert "Join" not in post_shuffle_plan


@pytest.mark.parametrize("job", ["pages", "trailing", "sync"])
def test_ticks_are_scanned_once(spark, data_dir, folder, job):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    raw_ticks = read_table(spark, data_dir, "ticks")
    instrumented_ticks = raw_ticks.mapInArrow(count_rows, raw_ticks.schema)
    trades = ticks.deduplicate_valid_trades(instrumented_ticks, "match_type")
    jobs = {
        "pages": lambda: ticks.paginate_tape(ticks.aggregate_trades(trades)),
        "trailing": lambda: trailing_stats(trades),
        "sync": lambda: sync_ticks(instrumented_ticks, folder),
    }
    assert len(jobs[job]().toArrow())
    assert rows_read.value == raw_ticks.count()


def test_feeds_are_parsed_once_in_jvm(spark, data_dir):
    plan = get_query_plan(news.news_backfill_queue(spark, data_dir))
    assert plan.count("from_xml") == 1 and not re.search("Arrow|Python", plan)


def test_price_history_pushes_down_symbol_and_date_filters(spark, data_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "500"})
    plan = get_query_plan(
        lookups.price_history(spark, data_dir, ["AAA", "BBB"], intervals=["1W"])
    )
    pushed_filters = re.search(r"PushedFilters: \[(.*)\], ReadSchema", plan)[1]
    assert all(
        predicate in pushed_filters
        for predicate in ("GreaterThanOrEqual(time", "LessThanOrEqual(", "In(symbol")
    )


def test_flow_leaders_limit_old_bars_to_one_per_symbol_before_shuffle(spark, data_dir):
    plan = get_query_plan(market.foreign_flow_leaders(spark, data_dir))
    assert re.search(r"WindowGroupLimit \[symbol#\d+\], \[time#\d+ DESC.*Partial", plan)


def test_latest_per_key_partially_deduplicates_before_shuffle(spark, data_dir):
    plan = get_query_plan(
        latest_per_key(read_table(spark, data_dir, "articles"), ["url"])
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_group_total_uses_skew_join_for_hot_key(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 50_000, 1, 8).withColumn("key", expr("IF(id % 4 = 0, id, -1)"))
    result = with_group_total(df, "total", col("id"), ["key"])
    assert len(result.toArrow()) == 50_000
    assert "skew=true" in get_query_plan(result)


def test_broadcast_if_small_respects_max_rows(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    summary = frame(spark, id=[1, 2, 3])
    for max_rows, expected in ((3, True), (2, False)):
        joined = spark.range(9).join(broadcast_if_small(summary, max_rows), "id")
        assert ("Broadcast" in get_query_plan(joined)) == expected
