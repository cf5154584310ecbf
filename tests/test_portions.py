"""Check that rows per task and the number of shuffles do not grow with data volume."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.builders import (
    at,
    list_data_files,
    append_table_file,
    collect_rows,
    table,
    make_tick,
)
from tests.comparison import assert_matches_definition
from tests.test_plans import get_query_plan, get_shuffle_keys
from tickloom.jobs.intraday import standardize_raw_trades
from tickloom.operators import trailing
from tickloom.operators.market import stock_changes
from tickloom.plans import indicators, intraday, market, streams
from tickloom.relational.portions import ROWS_PER_TASK_SETTING
from tickloom.session import changed_settings, materialize
from tickloom.sources import datasets
from tickloom.sources.tables import read_table, read_tables, table_path
from tickloom.streaming.tape import PriceBoard, VolumeSpikes

MAX_ROWS_PER_TASK = 2000


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    """Write synthetic market data that needs more tasks than the session has shuffle partitions."""
    symbol_expr = "string(id % 800) AS symbol"
    price_expr = "10 + pmod(hash(id), 9973) / 100"
    volume_expr = "pmod(xxhash64(id), 9973) + 1"
    time_expr = "timestamp_seconds(1672624800 + id * 3) AS time"
    tables = {
        "listing": spark.range(800).selectExpr(symbol_expr, "id", "'stock' AS type"),
        "bars": spark.range(48_000).selectExpr(
            symbol_expr,
            "date_add(DATE '2023-01-02', int(id DIV 800)) AS time",
            *(f"{price_expr} AS {name}" for name in ("open", "high", "low", "close")),
            f"{volume_expr} AS volume",
        ),
        "ticks": spark.range(48_000).selectExpr(
            "id",
            symbol_expr,
            time_expr,
            f"{price_expr} AS price",
            f"{volume_expr} AS volume",
        ),
        "fills": spark.range(800).selectExpr(
            "id AS fill_id",
            "id AS account_id",
            symbol_expr,
            time_expr,
            "'BUY' AS side",
            f"{price_expr} AS price",
            f"{volume_expr} AS quantity",
        ),
    }
    folder = str(tmp_path_factory.mktemp("portions") / "wide market")
    with changed_settings(
        spark, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
    ):
        for name, df in tables.items():
            full_schema_df = table(spark, name).unionByName(
                df, allowMissingColumns=True
            )
            full_schema_df.write.parquet(table_path(folder, name))
    return folder


@pytest.fixture(autouse=True)
def small_portions(spark):
    with changed_settings(spark, {ROWS_PER_TASK_SETTING: str(MAX_ROWS_PER_TASK)}):
        yield


def get_max_partition_rows(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_pivot_levels_have_bounded_partition_size(spark, data_dir):
    result = materialize(indicators.pivot_levels(spark, data_dir))
    assert get_max_partition_rows(result) < 2 * MAX_ROWS_PER_TASK
    assert_matches_definition(result, "pivot_levels", data_dir)


def get_shuffle_keys_before_write(
    spark, live_table, journal, monkeypatch
) -> list[list[str]]:
    plans, original_record = [], journal.record

    def spy_record(rows, touched):
        plans.append(get_query_plan(rows))
        original_record(rows, touched)

    monkeypatch.setattr(journal, "record", spy_record)
    live_table.update(
        live_table.prepare(table(spark, "ticks", [make_tick(1, at("09:00"), 10)] * 2)),
        0,
    )
    return get_shuffle_keys(*plans)


def test_sliding_windows_shuffle_cells_once(spark, folder, monkeypatch):
    spikes = VolumeSpikes(spark, folder)
    assert get_shuffle_keys_before_write(
        spark, spikes, spikes.windows, monkeypatch
    ) == [["symbol"]]


def test_resampled_ticks_have_bounded_partition_size(spark, data_dir):
    result = materialize(intraday.resample_ticks(spark, data_dir))
    assert (
        get_max_partition_rows(result.filter("bar_interval = '1m'"))
        < 2 * MAX_ROWS_PER_TASK
    )
    assert_matches_definition(result, "resample_ticks", data_dir)


def test_trailing_windows_sort_compact_rows_in_bounded_partitions(
    spark, data_dir, monkeypatch
):
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(trailing, "materialize", spy_materialize)
    result = materialize(intraday.trailing_tick_stats(spark, data_dir))
    assert (
        materialized_dfs[0]
        .filter("trades = 1 AND coalesce(open, high, low, value) IS NOT NULL")
        .isEmpty()
    )
    assert get_max_partition_rows(result) < 2 * MAX_ROWS_PER_TASK
    assert_matches_definition(result, "trailing_tick_stats", data_dir)


@pytest.mark.parametrize("seconds_apart", [0.05, 3600])
def test_single_symbol_is_split_across_partitions_regardless_of_time_range(
    spark, settings, seconds_apart
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    time_expr = f"timestamp_seconds(1672624800 + id * {seconds_apart}) AS time"
    trades = spark.range(48_000).selectExpr(
        "id", "'AAA' AS symbol", time_expr, "10D AS price", "100L AS volume"
    )
    result = materialize(
        trailing.trailing_stats(trades, span_rows=5 * MAX_ROWS_PER_TASK)
    )
    assert result.count() == 48_000
    assert get_max_partition_rows(result) < 48_000 / 3


def test_top_movers_are_ranked_in_bounded_partitions(spark, data_dir):
    changes = stock_changes(*read_tables(spark, data_dir, "bars", "listing"))
    assert get_max_partition_rows(materialize(changes)) < 2 * MAX_ROWS_PER_TASK
    assert_matches_definition(
        market.top_movers(spark, data_dir), "top_movers", data_dir
    )


def test_price_board_deduplicates_and_aggregates_cells_in_one_shuffle(
    spark, folder, monkeypatch
):
    board = PriceBoard(spark, folder)
    shuffle_keys = get_shuffle_keys_before_write(spark, board, board.cells, monkeypatch)
    assert shuffle_keys == [["symbol", "cell_start"]]
    assert board.read().first().trades == 1


def test_anchored_vwap_has_bounded_partition_size(spark, data_dir):
    result = materialize(indicators.anchored_vwap(spark, data_dir))
    assert get_max_partition_rows(result) < 2 * MAX_ROWS_PER_TASK
    assert_matches_definition(result, "anchored_vwap", data_dir)


def test_standardized_trades_are_written_without_sort(spark, folder, monkeypatch):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    writes = []
    original_save = DataFrameWriter.save

    def spy_save(writer, *args):
        writes.append((get_query_plan(writer._df), int(spark.conf.get(conf_key))))
        original_save(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "save", spy_save)
    ticks = table(
        spark, "ticks", [make_tick(1, at("09:00"), 10), make_tick(2, at("09:01"), 11)]
    )
    raw_by_provider = {
        "VCI": ticks,
        "MAS": ticks.drop("id").withColumnRenamed("symbol", "ticker"),
    }
    trades = standardize_raw_trades(raw_by_provider, folder)
    plan, max_writers = writes[-1]
    # Spark inserts its own sort unless it can keep one file writer open per provider.
    assert "Sort" not in plan and max_writers > len(raw_by_provider)
    assert spark.conf.get(conf_key) == "0"
    assert collect_rows(trades, "source", "id") == [
        ("MAS", None),
        ("MAS", None),
        ("VCI", 1),
        ("VCI", 2),
    ]


def test_high_volume_hour_is_written_to_bounded_size_files(spark, folder):
    ticks = table(
        spark,
        "ticks",
        [make_tick(n, at("09:00"), 10) for n in range(12 * MAX_ROWS_PER_TASK)],
    )
    board = PriceBoard(spark, folder)
    board.update(board.prepare(ticks), 0)
    row_counts = [
        pq.read_metadata(path).num_rows for path in list_data_files(f"{folder}/tape")
    ]
    assert (
        MAX_ROWS_PER_TASK / 4
        < min(row_counts)
        <= max(row_counts)
        < 2 * MAX_ROWS_PER_TASK
    )
    assert board.read().first().trades == sum(row_counts) == 12 * MAX_ROWS_PER_TASK


def get_board_plan(spark, folder, monkeypatch) -> str:
    """Return the plan that builds the board from cells after a batch updates one of two sessions."""
    board, plans = PriceBoard(spark, folder), []
    ticks = [
        make_tick(1, at("09:00"), 10),
        make_tick(2, at("09:00"), 20) | {"symbol": "BBB"},
    ]
    board.update(board.prepare(table(spark, "ticks", ticks)), 0)

    def fake_record(rows, touched):
        plans.append(get_query_plan(rows))
        assert collect_rows(rows, "symbol", "last_price", "trades") == [("AAA", 12, 3)]

    monkeypatch.setattr(board.board, "record", fake_record)
    next_batch = [
        ticks[0],
        make_tick(3, at("09:01"), 11),
        make_tick(4, at("10:00"), 12),
    ]
    board.update(board.prepare(table(spark, "ticks", next_batch)), 1)
    return plans[0]


def test_large_batch_merges_cells_in_one_shuffle(spark, folder, monkeypatch, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(datasets, "MAX_BROADCAST_ROWS", 0)
    post_scan_plan = get_board_plan(spark, folder, monkeypatch).partition("FileScan")[0]
    assert get_shuffle_keys(post_scan_plan) == [["symbol", "trading_date"]]


def test_small_batch_shuffles_only_cells_of_affected_sessions(
    spark, folder, monkeypatch
):
    plan = get_board_plan(spark, folder, monkeypatch)
    post_join_plan = plan[: plan.index("BroadcastHashJoin")]
    assert get_shuffle_keys(post_join_plan) == [["symbol", "trading_date"]]


def test_tick_backlog_is_scanned_in_small_partitions(
    spark, tmp_path, monkeypatch, settings
):
    # Count each file as 16 MB; estimated file size is then the only thing that splits the scan.
    settings({"spark.sql.files.openCostInBytes": "16m"})
    for tick_id in range(3):
        append_table_file(tmp_path, "ticks", [make_tick(tick_id, at("09:00"), 10)])
    max_partition_rows = []
    monkeypatch.setattr(
        PriceBoard,
        "update",
        lambda board, batch, _: max_partition_rows.append(
            get_max_partition_rows(batch)
        ),
    )
    with changed_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        streams.stream_price_board(spark, str(tmp_path))
        assert max_partition_rows == [1]
        assert get_max_partition_rows(read_table(spark, str(tmp_path), "ticks")) == 3
