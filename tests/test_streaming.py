"""Check that live table results do not depend on batching, arrival order or restarts."""

import json
from datetime import timedelta
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.awkward import EdgeCaseMarket
from tests.builders import (
    article,
    at,
    list_data_files,
    append_table_file,
    collect_rows,
    stock,
    stopped_at_write,
    table,
    make_tick,
    collect_values,
)
from tests.comparison import assert_matches_definition
from tests.test_plans import get_query_plan
from tickloom.plans import streams
from tickloom.sources.datasets import PartitionedDataset
from tickloom.sources.tables import stream_table
from tickloom.streaming import feed
from tickloom.streaming.alerts import IndicatorAlerts, MacdCrossoverRule, RsiZoneRule
from tickloom.streaming.tape import PriceBoard, VolumeSpikes

# Stream name -> (source table, number of a batch's last write, where a failure is injected).
STREAMS = {
    "stream_trades_standardize": ("feed_events", 1),
    "stream_order_book": ("feed_events", 1),
    "stream_market_totals": ("feed_events", 2),
    "stream_market_snapshots": ("feed_events", 1),
    "stream_asset_turnover": ("feed_events", 2),
    "stream_price_board": ("ticks", 3),
    "stream_volume_spikes": ("ticks", 3),
    "stream_rsi_alerts": ("ticks", 2),
    "stream_macd_alerts": ("ticks", 2),
    "stream_live_breadth": ("ticks", 2),
    "stream_news_dedup": ("articles", 2),
    "stream_news_trends": ("articles", 3),
}


def get_shuffled_rows(table_name: str) -> list[dict]:
    rows = [
        {"seq": seq, **row}
        for seq, row in enumerate(getattr(EdgeCaseMarket(5), table_name)())
    ]
    return Random(0).sample(rows, len(rows))


def message(kind: str, symbol: str, **fields) -> dict:
    payload = json.dumps(
        {"timestamp": "2023-01-02 09:15:00", "symbol": symbol, **fields}
    )
    return {"received_at": at("09:15"), "event_type": kind, "payload": payload}


@pytest.mark.parametrize("name", STREAMS)
def test_result_is_unaffected_by_late_rows_restarts_and_mid_batch_failure(
    spark, tmp_path, folder, name
):
    source, last_write = STREAMS[name]
    query = getattr(streams, name)
    rows = get_shuffled_rows(source)
    for static_table in ("listing", "bars"):
        append_table_file(tmp_path, static_table, get_shuffled_rows(static_table))
    append_table_file(tmp_path, source, rows[45:])
    query(spark, str(tmp_path), folder)
    append_table_file(tmp_path, source, rows[3:45])
    with stopped_at_write(last_write):
        query(spark, str(tmp_path), folder)
    append_table_file(tmp_path, source, rows[:3])
    result = query(spark, str(tmp_path), folder)
    assert not result.isEmpty()
    assert_matches_definition(result, name, tmp_path)


@pytest.mark.parametrize(
    ("name", "rule"),
    [("stream_rsi_alerts", RsiZoneRule()), ("stream_macd_alerts", MacdCrossoverRule())],
)
def test_alerts_resume_from_saved_state_even_during_warm_up(
    spark, tmp_path, folder, settings, name, rule
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng, price = Random(1), 50.0
    for day_offset, minutes in enumerate([1, 9, 19, 150]):
        ticks = []
        for minute in range(minutes):
            price += rng.choice([-1, 0, 1]) + (0.6 if minute % 60 < 30 else -0.6)
            time = at("09:00", day_offset) + timedelta(minutes=minute)
            ticks.append(make_tick(day_offset * 1000 + minute, time, price))
        append_table_file(tmp_path, "ticks", ticks)
    stream = stream_table(spark, str(tmp_path), "ticks", files_per_batch=1)
    alerts = IndicatorAlerts(spark, folder, rule).catch_up(stream)
    assert alerts.count() > 3
    assert_matches_definition(alerts, name, tmp_path)


def test_late_tick_can_retract_alert(spark, folder):
    alerts = IndicatorAlerts(spark, folder, RsiZoneRule(length=1))
    rising_ticks = [make_tick(1, at("09:00"), 10), make_tick(2, at("09:00", 1), 11)]
    alerts.update(alerts.prepare(table(spark, "ticks", rising_ticks)), 0)
    assert collect_values(alerts.read(), "alert") == ["OVERBOUGHT"]
    alerts.update(
        alerts.prepare(table(spark, "ticks", [make_tick(3, at("09:00:30"), 11)])), 1
    )
    assert alerts.read().isEmpty()


def test_symbol_state_resumes_after_days_without_trades(spark, folder):
    alerts = IndicatorAlerts(spark, folder, RsiZoneRule(length=2))
    batches = [
        [make_tick(1, at("09:00"), 10), make_tick(2, at("09:01"), 14)],
        *([make_tick(3 + n, at("09:00", n), 5) | {"symbol": "BBB"}] for n in (3, 1, 2)),
        [make_tick(9, at("09:00", 4), 13)],
    ]
    for batch_id, ticks in enumerate(batches):
        alerts.update(alerts.prepare(table(spark, "ticks", ticks)), batch_id)
    assert collect_rows(alerts.read(), "minute_start", "rsi") == [(at("09:00", 4), 80)]


def process_batches(spark, live_table, *batches, first_id: int = 0) -> None:
    for batch_id, ticks in enumerate(batches, first_id):
        live_table.update(live_table.prepare(table(spark, "ticks", ticks)), batch_id)


def test_new_windows_do_not_reread_cells_and_only_spikes_are_stored(
    spark, folder, monkeypatch
):
    spikes = VolumeSpikes(spark, folder, factor=1.5)
    input_files = []
    original_record = spikes.windows.record

    def spy_record(rows, touched):
        input_files.extend(rows.inputFiles())
        original_record(rows, touched)

    monkeypatch.setattr(spikes.windows, "record", spy_record)
    baseline_ticks = [
        make_tick(n, at("10:00") + timedelta(minutes=n), 10) for n in range(2, 60)
    ]
    process_batches(
        spark,
        spikes,
        [
            make_tick(0, at("09:00"), 10, 900),
            make_tick(1, at("09:20"), 10),
            *baseline_ticks,
        ],
    )
    assert not input_files
    assert spikes.windows.store.read().count() == 1
    assert collect_rows(spikes.read()) == [("AAA", at("09:00"), 2, 1000, 900, 1.8)]


@pytest.mark.parametrize("write", [2, 3])
def test_late_ticks_raise_and_retract_spikes_despite_mid_batch_failure(
    spark, folder, write
):
    spikes = VolumeSpikes(spark, folder, factor=1.5)
    initial = [
        make_tick(1, at("09:50"), 10, 900),
        make_tick(2, at("10:10"), 10),
        make_tick(3, at("14:00"), 10),
    ]
    late = [
        make_tick(4, at("13:40"), 10, 1),
        *(make_tick(n, at("10:11"), 10, 900) for n in (5, 6)),
    ]
    for batch_id, (ticks, expected_start) in enumerate(
        [(initial, "09:50"), (late, "13:40")]
    ):
        with stopped_at_write(write):
            process_batches(spark, spikes, ticks, first_id=batch_id)
        process_batches(spark, spikes, ticks, first_id=batch_id)
        assert collect_values(spikes.read(), "window_start") == [at(expected_start)]


def test_spikes_can_be_read_with_different_factor_than_written(spark, folder):
    ticks = [make_tick(1, at("09:00"), 10, 900), make_tick(2, at("09:20"), 10)]
    process_batches(spark, VolumeSpikes(spark, folder), ticks)
    assert VolumeSpikes(spark, folder, factor=6).read().isEmpty()
    low_factor_spikes = VolumeSpikes(spark, folder, factor=1.5)
    assert collect_rows(low_factor_spikes.read()) == [
        ("AAA", at("09:00"), 2, 1000, 900, 1.8)
    ]


def test_spikes_ignore_empty_batches_and_duplicate_or_invalid_ticks(spark, folder):
    spikes = VolumeSpikes(spark, folder, factor=1.5)
    invalid = [
        make_tick(3, at("09:00"), None),
        make_tick(4, at("09:00"), 10, None),
        make_tick(5, at("09:00"), 10, 0),
    ]
    process_batches(spark, spikes, invalid)
    assert spikes.read().isEmpty()
    ticks = [make_tick(1, at("09:00"), 10, 900), make_tick(2, at("09:20"), 10)]
    null_symbol_ticks = [row | {"id": -row["id"], "symbol": None} for row in ticks]
    process_batches(
        spark,
        spikes,
        ticks * 2 + invalid + null_symbol_ticks,
        [],
        ticks[:1],
        first_id=1,
    )
    expected = (at("09:00"), 2, 1000, 900, 1.8)
    assert collect_rows(spikes.read()) == [("AAA", *expected), (None, *expected)]


def count_scanned_rows(df) -> int:
    """Run the query and return the total rows output by its scans. Requires AQE to be disabled."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )


def test_alerts_are_read_in_one_scan_that_skips_minutes_without_alerts(
    spark, folder, settings
):
    alerts = IndicatorAlerts(spark, folder, RsiZoneRule())
    ticks = spark.range(30_000).selectExpr(
        "id",
        "string(id DIV 60) AS symbol",
        "timestamp_seconds(1672624800 + id % 60 * 60) AS time",
        "10D + id AS price",
        "100L AS volume",
    )
    alerts.update(alerts.prepare(ticks), 0)
    settings({"spark.sql.adaptive.enabled": "false"})
    assert get_query_plan(alerts.read()).count("FileScan") == 1
    assert alerts.read().count() == 500 <= count_scanned_rows(alerts.read()) < 3000


@pytest.mark.parametrize("marked", [True, False])
def test_retracted_alert_stays_retracted_until_raised_again(spark, folder, marked):
    writer, alerts = (
        IndicatorAlerts(spark, folder, RsiZoneRule(length=1)) for _ in range(2)
    )
    if not marked:
        store = writer.minutes.store
        schema_without_flag = store.read().drop("ever_raised").schema
        store.append = PartitionedDataset(
            spark, store.folder.path, schema_without_flag, store.partition_by
        ).append
    process_batches(
        spark, writer, [make_tick(1, at("09:00"), 10), make_tick(2, at("09:01"), 11)]
    )
    assert collect_values(alerts.read(), "alert") == ["OVERBOUGHT"]
    for _ in range(2):
        process_batches(spark, alerts, [make_tick(3, at("09:01:10"), 10)], first_id=1)
        assert alerts.read().isEmpty()
    process_batches(spark, alerts, [make_tick(4, at("09:01:20"), 9)], first_id=2)
    assert collect_values(alerts.read(), "alert") == ["OVERSOLD"]


def test_alerts_ignore_invalid_ticks_but_fail_on_null_time(spark, folder):
    alerts = IndicatorAlerts(spark, folder, RsiZoneRule(length=1))
    rising_ticks = [make_tick(1, at("09:00"), 10), make_tick(2, at("09:01"), 11)]
    invalid = [
        make_tick(3, at("09:01"), None),
        make_tick(4, at("09:01"), 5, None),
        make_tick(5, at("09:01"), 5, 0),
    ]
    process_batches(
        spark,
        alerts,
        [],
        invalid,
        [row | {"id": -row["id"], "symbol": None} for row in rising_ticks],
    )
    assert alerts.read().isEmpty()
    process_batches(spark, alerts, rising_ticks * 2 + invalid, first_id=3)
    with pytest.raises(TypeError):
        process_batches(
            spark,
            alerts,
            [make_tick(6, None, 20), make_tick(7, at("09:02"), 5)],
            first_id=4,
        )
    assert collect_rows(alerts.read()) == [("AAA", at("09:01"), "OVERBOUGHT", 11, 100)]


def test_running_stream_updates_board_without_writing_to_past_partitions(
    spark, tmp_path, folder
):
    append_table_file(tmp_path, "ticks", [make_tick(1, at("09:00"), 10)])
    board = PriceBoard(spark, folder)
    query = board.follow(
        stream_table(spark, str(tmp_path), "ticks"), "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert collect_values(board.read(), "last_price") == [10]
        append_table_file(tmp_path, "ticks", [make_tick(2, at("09:00", 1), 12)])
        # Wait twice: the first call may return after a poll that began before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        assert collect_values(board.read(), "last_price") == [10, 12]
    finally:
        query.stop()
    assert len(list_data_files(f"{folder}/board/trading_date=2023-01-02")) == 1


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_feed_recording_resumes_and_uses_standard_column_names(
    spark, tmp_path, folder, file_format
):
    # The truncated payload is synthetic.
    malformed = message("stock", "AAA") | {"payload": '{"a":\n"b,'}
    book = message(
        "board", "AAA", stock_id=7, side="S", price_1=9.5, volume_1=10, flag_1="d"
    )
    book["payload"] = json.dumps(
        json.loads(book["payload"]) | {"new": [1], "price_2": "ATO"}
    )
    for events in (get_shuffled_rows("feed_events"), [book, malformed]):
        append_table_file(tmp_path, "feed_events", events)
        stream = stream_table(spark, str(tmp_path), "feed_events")
        feed.record_feed(stream, folder, file_format).awaitTermination()
    messages = feed.read_recorded_messages(spark, folder, file_format)
    assert_matches_definition(
        feed.summarize_recording(messages), "stream_feed_archive", tmp_path
    )
    columns = ("time", "id", "ask_price_1", "ask_vol_1", "bid_price_1")
    assert collect_rows(messages.filter("symbol = 'AAA'"), *columns) == [
        (at("09:15"), 7, 9.5, 10, None)
    ]
    assert ("unreadable payload", malformed["payload"]) in collect_rows(
        messages, "reason", "raw_payload"
    )
    assert not [name for name in messages.columns if "flag" in name]
    extra = messages.filter("symbol = 'AAA'").first().extra
    assert (json.loads(extra) if file_format == "csv" else extra) == {
        "new": "[1]",
        "price_2": "ATO",
    }


def test_integer_fields_accept_whole_numbers_in_int_or_float_notation(spark, tmp_path):
    volumes = {"A": 100.0, "B": 2**60 + 1, "C": "100", "D": 100.5}
    events = [
        message("stock", s, last_volume=v, total_volume=2e3) for s, v in volumes.items()
    ]
    events += [
        message(
            "board", "A", side="B", price_1=9, volume_1=100.0, price_2=8, volume_2=50
        ),
        message(
            "aggregateforeignmarket",
            None,
            market_code="10",
            buy_volume=2e3,
            sell_volume=500.0,
        ),
    ]
    append_table_file(tmp_path, "feed_events", events)
    append_table_file(tmp_path, "listing", map(stock, volumes))
    trades = streams.stream_trades_standardize(spark, str(tmp_path))
    assert collect_values(trades, "volume", "symbol") == [100, 2**60 + 1, None, None]
    book = streams.stream_order_book(spark, str(tmp_path))
    assert collect_values(book, "cumulative_volume") == [100, 150]
    totals = streams.stream_market_totals(spark, str(tmp_path))
    assert collect_rows(totals, "total_volume", "foreign_net_volume") == [(8000, 1500)]


def make_numbered_row(source: str, index: int) -> dict:
    """Build the row at `index` in a day of source rows spaced 20 seconds apart."""
    time = at("09:00") + timedelta(seconds=20 * index)
    symbol = "ABC"[index % 3]
    if source == "ticks":
        return make_tick(index, time, 10 + index % 7) | {"symbol": symbol}
    if source == "articles":
        return article(
            str(index), f"story number{index} today", fetched_at=time, seq=index
        )
    return message("stock", symbol, timestamp=f"{time:%Y-%m-%d %H:%M:%S}") | {
        "seq": index
    }


@pytest.mark.parametrize(
    ("name", "rows_written"),
    [
        ("stream_trades_standardize", 1),
        ("stream_price_board", 3),
        ("stream_volume_spikes", 5),
        ("stream_rsi_alerts", 2),
        ("stream_macd_alerts", 2),
        ("stream_news_dedup", 2),
        ("stream_news_trends", 22),
    ],
)
def test_incremental_update_writes_only_changed_rows(
    spark, tmp_path, folder, name, rows_written
):
    source = STREAMS[name][0]
    query = getattr(streams, name)
    append_table_file(tmp_path, "listing", [])
    append_table_file(
        tmp_path, source, [make_numbered_row(source, i) for i in range(1000)]
    )
    query(spark, str(tmp_path), folder)
    existing_files = {path.name for path in list_data_files(folder)}
    append_table_file(tmp_path, source, [make_numbered_row(source, 1000)])
    assert_matches_definition(query(spark, str(tmp_path), folder), name, tmp_path)
    new_files = [
        path for path in list_data_files(folder) if path.name not in existing_files
    ]
    assert sum(pq.read_metadata(path).num_rows for path in new_files) == rows_written


def test_subscribers_receive_each_matching_trade_once(spark, folder):
    received = []
    trades = feed.StandardTrades(
        table(spark, "listing", [stock("FUT2301", contract_alias="F1M")]),
        folder,
        symbols=["FUT2301"],
        condition="volume >= 10",
        writer=lambda batch, batch_id: received.extend(
            collect_rows(batch, "symbol", "volume")
        ),
    )
    events = [
        message("stockps", s, last_volume=v)
        for s, v in [("F1M", 10), ("F1M", 1), ("B", 10)]
    ]
    for batch_id in range(2):
        trades.update(trades.prepare(table(spark, "feed_events", events * 2)), batch_id)
    assert (
        received == collect_rows(trades.read(), "symbol", "volume") == [("FUT2301", 10)]
    )


def test_order_book_limits_depth_and_empty_message_clears_side(spark, folder):
    books = feed.OrderBooks(table(spark, "listing"), folder)
    levels = {
        f"{field}_{level}": level
        for field in ("price", "volume")
        for level in (1, 3, 4)
    }
    events = [message("boardps", "AAA", side=side, **levels) for side in "BS"]
    events.append(message("boardps", "AAA", side="S"))
    books.update(books.prepare(table(spark, "feed_events", events)), 0)
    top_levels = books.read(depth=3)
    assert collect_rows(top_levels, "side", "level", "cumulative_volume") == [
        ("bid", 1, 1),
        ("bid", 3, 4),
    ]
