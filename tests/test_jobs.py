"""Test ingestion jobs: side outputs, incremental loads, idempotency and failure recovery."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr

from tests.awkward import EdgeCaseMarket
from tests.builders import (
    article,
    at,
    list_data_files,
    day,
    make_bar_fetch,
    frame,
    history,
    append_table_file,
    make_response,
    collect_rows,
    stock,
    stopped_at_write,
    table,
    make_tick,
    collect_values,
)
from tickloom.__main__ import main
from tickloom.jobs import companies, intraday, nightly, prices, quotes
from tickloom.jobs.reloads import reload_restated
from tickloom.plans import imports, loading


def run_refresh(spark, folder, stored_bars, fetches, **options):
    store = prices.bar_store(spark, folder)
    if stored_bars:
        prices.seed_store(store, table(spark, "bars", stored_bars))
    prices.refresh_bars(store, table(spark, "bar_fetches", fetches), **options)
    return collect_rows(
        store.read().filter("origin = 'fetched'"), "symbol", "time", "close"
    )


def test_refresh_uses_one_week_lookback_and_keeps_latest_fetch(spark, folder):
    stored_bars = history("AAA", [10] * 10)
    fetches = [
        make_bar_fetch("AAA", 1, 11),
        make_bar_fetch("AAA", 2, 11),
        make_bar_fetch("AAA", 2, float("nan")),
    ]
    for batch in (fetches, fetches, []):
        assert run_refresh(spark, folder, stored_bars, batch) == [("AAA", day(2), None)]


def test_backfills_new_symbol_only_when_requested_or_store_is_missing(spark, folder):
    stored_bars = history("AAA", [10], first=30)
    fetches = [make_bar_fetch("NEW", 0, 5), make_bar_fetch("NEW", -2000, 5)]
    backfilled = [("NEW", day(0), 5)]
    assert run_refresh(spark, f"{folder}/a", stored_bars, fetches) == []
    assert (
        run_refresh(spark, f"{folder}/a", stored_bars, fetches, per_symbol=True)
        == backfilled
    )
    assert run_refresh(spark, f"{folder}/b", [], fetches) == backfilled


def test_daily_sync_preserves_side_outputs_across_failure_and_rerun(spark, folder):
    fetches = [
        make_bar_fetch("AAA", 0, 5000, "VND"),
        make_bar_fetch("BBB", 0, 7, "VCI", high=1),
        make_bar_fetch("BBB", 1, 7, "KBS"),
    ]

    def run_sync(instrument_type: str):
        listing = table(
            spark, "listing", [stock("AAA", type=instrument_type), stock("CCC")]
        )
        stored_df = table(spark, "bars", history("AAA", [10]) + history("BBB", [7]))
        fetches_df = table(spark, "bar_fetches", fetches)
        return prices.sync_daily_prices(fetches_df, listing, folder, stored_df)

    # Fail on the fifth and final write, after the merge has overwritten the restated close.
    with stopped_at_write(5):
        run_sync("stock")
    assert collect_rows(run_sync("ETF"), "symbol", "instrument", "source", "close") == [
        ("AAA", "etf", "VND", 5),
        ("BBB", "unknown", "stored", 7),
    ]
    assert collect_values(spark.read.parquet(f"{folder}/quarantine"), "reason") == [
        "high below low"
    ]
    assert collect_values(spark.read.parquet(f"{folder}/reload"), "symbol") == ["AAA"]
    assert collect_values(spark.read.parquet(f"{folder}/unserved"), "symbol") == ["CCC"]
    assert collect_values(spark.read.parquet(f"{folder}/catalog"), "row_count") == [
        1,
        1,
    ]


def test_rerunning_migration_does_not_duplicate_rows(spark, folder):
    bars = table(spark, "bars", history("AAA", [1, None, 3], first=-2))
    prices.export_csv(bars, f"{folder}/flat")
    for _ in range(2):
        migration = prices.migrate_to_parquet(
            f"{folder}/flat", table(spark, "listing"), folder
        )
    assert collect_rows(migration.store.read(), *bars.columns) == collect_rows(bars)
    assert collect_rows(migration.catalog, "year", "null_values") == [
        (2022, 0),
        (2023, 4),
    ]
    assert migration.bytes_before > 0 and migration.bytes_after > 0


def test_instrument_type_change_moves_symbol_in_all_year_partitions(spark, folder):
    stored_df = table(spark, "bars", history("AAA", [10] * 3, first=-2))
    fetches_df = table(spark, "bar_fetches", [make_bar_fetch("AAA", 1, 10)])
    for instrument_type in ("stock", "etf"):
        listing = table(spark, "listing", [stock("AAA", type=instrument_type)])
        result = prices.sync_daily_prices(fetches_df, listing, folder, stored_df)
    assert collect_values(result, "instrument") == ["etf"] * 4


@pytest.mark.parametrize(
    ("query", "name"),
    [(loading.ohlcv_daily_sync, "prices"), (loading.bar_store_refresh, "bars")],
)
def test_identical_reruns_leave_plain_parquet_files_unchanged(
    spark, samples, folder, query, name
):
    file_snapshots = []
    for _ in range(3):
        keys = collect_rows(
            query(spark, str(samples / "sf0.001"), folder), "symbol", "time"
        )
        parquet_df = spark.read.parquet(f"{folder}/{name}")
        assert collect_rows(parquet_df, "symbol", "time") == sorted(set(keys))
        file_snapshots.append(list_data_files(folder))
    assert file_snapshots[0] == file_snapshots[1] == file_snapshots[2]


def test_cli_csv_store_migration_round_trips(spark, tmp_path, folder):
    bars = table(spark, "bars", history("AAA", [1, None, 3], first=-2))
    append_table_file(tmp_path, "listing", [stock("AAA")])
    prices.export_csv(bars, f"{tmp_path}/old")
    main(
        [
            "migrate_csv_store",
            str(tmp_path),
            "--source",
            f"{tmp_path}/old",
            "--folder",
            folder,
        ]
    )
    assert (
        spark.read.parquet(f"{folder}/prices/instrument=stock/year=2023").count() == 2
    )
    assert collect_rows(
        imports.export_csv_store(spark, "", f"{folder}/prices")
    ) == collect_rows(bars)


def test_stock_split_is_fully_reloaded_once_or_stays_queued(spark, folder):
    stored_bars = history("SPLIT", [20, 22, 24], -2) + history("LATE", [8] * 3, -2)
    stored_bars += history("OK", [100])
    fetched_closes = {"SPLIT": 12, "LATE": 4, "OK": 101}
    fetches = [
        make_bar_fetch(symbol, offset, close)
        for symbol, close in fetched_closes.items()
        for offset in (0, 1)
    ]

    def run_reload(batch, available_symbols):
        def fetch_histories(queued_df, bars):
            requested_df = bars.join(queued_df, "symbol").filter(
                col("symbol").isin(*available_symbols)
            )
            return requested_df.withColumn("close", expr("close * factor"))

        bars = table(spark, "bars", stored_bars)
        batch = table(spark, "bar_fetches", batch)
        rows = collect_rows(reload_restated(batch, fetch_histories, folder, bars))
        closes_by_symbol = {
            symbol: [row[5] for row in rows if row[0] == symbol]
            for symbol in fetched_closes
        }
        return closes_by_symbol, {row[0]: row[-1] for row in rows if row[-2]}

    with stopped_at_write(5):
        run_reload(fetches, ["SPLIT"])
    expected = {"SPLIT": [10, 11, 12, 12], "LATE": [8, 8, 8], "OK": [101, 101]}
    for _ in range(2):
        assert run_reload(fetches, ["SPLIT"]) == (expected, {"SPLIT": 0.5})
    assert collect_values(spark.read.parquet(f"{folder}/to_reload"), "symbol") == [
        "LATE"
    ]
    assert run_reload([], fetched_closes) == (
        expected | {"LATE": [4, 4, 4]},
        {"SPLIT": 0.5, "LATE": 0.5},
    )


def test_reloads_histories_from_files_only_for_restated_symbols(
    spark, tmp_path, folder
):
    market_dir = tmp_path / "market"
    refetched_dir = tmp_path / "refetched"
    append_table_file(
        market_dir, "bars", history("SPLIT", [20, 22, 24], -2) + history("OK", [7])
    )
    append_table_file(
        market_dir,
        "bar_fetches",
        [make_bar_fetch("SPLIT", 0, 12), make_bar_fetch("OK", 0, 7)],
    )
    append_table_file(
        refetched_dir,
        "bars",
        history("SPLIT", [10, 11, 12], -2) + history("OK", [1, 1], -1),
    )
    bars = imports.reload_histories(
        spark, str(market_dir), f"{refetched_dir}/bars.parquet", folder
    )
    expected = [("OK", 7, False), *(("SPLIT", close, True) for close in (10, 11, 12))]
    assert collect_rows(bars, "symbol", "close", "reloaded") == expected


def make_quote_response(symbol: str, **overrides) -> dict:
    record = {
        "time": "2023-01-02",
        "open": 1,
        "high": 2,
        "low": 1,
        "close": 1.5,
        "volume": 10,
    }
    return make_response("quotes", json.dumps({"quotes": [record | overrides]}), symbol)


def test_schema_validation_stores_valid_loads_and_enforces_saved_baseline(
    spark, folder
):
    responses = [
        make_quote_response("AAA"),
        make_quote_response("BBB", note="x"),
        make_quote_response("CCC", volume=10.0),
    ]
    quotes.validate_quote_loads(table(spark, "replies", responses[:2]), folder)
    validation_df = quotes.validate_quote_loads(
        table(spark, "replies", responses), folder, {"x": "double"}
    )
    assert collect_values(validation_df, "verdict", "seq") == [
        "safe",
        "warning",
        "breaking",
    ]
    records = spark.read.parquet(f"{folder}/records")
    assert collect_rows(records, "symbol", "time") == [("AAA", day(0)), ("BBB", day(0))]
    quarantine = spark.read.parquet(f"{folder}/quarantine")
    assert collect_rows(quarantine, "mistyped_columns", "body") == [
        ("volume", responses[2]["body"])
    ]


def test_double_encoded_json_object_is_not_parsed_as_record(spark, folder):
    # The malformed responses are synthetic test data.
    bar_json = json.dumps(json.loads(make_quote_response("AAA")["body"])["quotes"][0])
    double_encoded = json.dumps({"quotes": [bar_json]})
    bodies = [
        '{"quotes":["{oops"]}',
        double_encoded,
        double_encoded.replace('["{', '["\\u007b'),
    ]
    responses_df = table(
        spark, "replies", [make_response("quotes", body, body) for body in bodies]
    )
    assert (
        collect_values(quotes.validate_quote_loads(responses_df, folder), "verdict")
        == ["unreadable"] * 3
    )
    assert spark.read.parquet(f"{folder}/records").isEmpty()
    assert quotes.enrich_quotes(responses_df, folder).isEmpty()

    event = {"symbol": "AAA", "public_date": "2023-01-02"}
    body = json.dumps({"events": [json.dumps(event), event | {"symbol": "{B"}]})
    events = companies.sync_events(
        table(spark, "replies", [make_response("calendar", body)]), f"{folder}/c"
    )
    assert collect_values(events, "symbol") == ["{B"]


def test_enrichment_accepts_custom_validation_rules_and_steps(spark, folder):
    responses = [
        make_quote_response("AAA", volume=0),
        make_quote_response("BBB", close=99),
        make_response("quotes", "{", "CCC"),
    ]
    enriched = quotes.enrich_quotes(
        table(spark, "replies", responses),
        folder,
        faults={"close above high": expr("close > high")},
        steps=[lambda bars: bars.withColumn("spread", expr("high - low"))],
    )
    assert collect_rows(enriched, "symbol", "spread") == [("AAA", 1)]
    rejected = spark.read.parquet(f"{folder}/rejected")
    assert collect_rows(rejected) == [
        ("BBB", "close above high"),
        ("CCC", "unreadable reply"),
    ]


def test_exported_payloads_round_trip_to_original_bars(spark, folder):
    bars = sorted(
        EdgeCaseMarket(2).bars(), key=lambda row: (row["symbol"], row["time"])
    )
    result = quotes.export_payloads(table(spark, "bars", reversed(bars)), folder)
    files = Path(folder).rglob("part-*.txt")
    lines = sorted(
        line for path in files for line in path.read_text("utf-8").splitlines()
    )
    assert lines == collect_values(result, "payload")
    documents = list(map(json.loads, lines))
    parsed = [
        {"symbol": d["ticker"], **record} for d in documents for record in d["data"]
    ]
    assert parsed == [row | {"time": str(row["time"])} for row in bars]
    for document, (symbol, count, first_time, last_time, _) in zip(
        documents, collect_rows(result), strict=True
    ):
        times = [record["time"] for record in document["data"]]
        assert (symbol, count, count) == (
            document["ticker"],
            document["count"],
            len(times),
        )
        assert (str(first_time), str(last_time)) == (times[0], times[-1])


def test_late_arriving_tick_fills_gap_in_its_date_partition(spark, folder):
    first_batch = [
        make_tick(1, at("09:00"), 10),
        make_tick(3, at("09:02"), 10),
        make_tick(4, at("09:03"), None),
    ]
    first_batch.append(first_batch[1])
    second_batch = [
        first_batch[0],
        first_batch[2],
        make_tick(2, at("09:01"), 10),
        make_tick(5, at("09:00", 1), 10),
    ]
    with stopped_at_write(3):
        intraday.sync_ticks(table(spark, "ticks", first_batch), folder)
    report = intraday.sync_ticks(table(spark, "ticks", first_batch), folder)
    assert collect_rows(report, "stored", "rejected", "gaps") == [(2, 1, 1)]
    report = intraday.sync_ticks(table(spark, "ticks", second_batch), folder)
    columns = (
        "trading_date",
        "rows_read",
        "repeats",
        "rejected",
        "stored",
        "volume",
        "gaps",
    )
    assert collect_rows(report, *columns) == [
        (day(0), 5, 1, 1, 3, 300, 0),
        (day(1), 1, 0, 0, 1, 100, 0),
    ]
    assert collect_values(
        spark.read.parquet(f"{folder}/ticks/trading_date={day(0)}"), "id"
    ) == [1, 2, 3]
    assert collect_values(spark.read.parquet(f"{folder}/quarantine"), "reason") == [
        "price not positive"
    ]


def test_price_board_overwrites_only_its_date_partition(spark, folder):
    common_args = table(spark, "bars"), table(spark, "listing"), folder
    initial_ticks = [make_tick(1, at("09:00"), 10), make_tick(2, at("09:00", 1), 11)]
    intraday.write_price_boards(table(spark, "ticks", initial_ticks), *common_args)
    corrected_df = table(spark, "ticks", [make_tick(3, at("10:00", 1), 12)])
    assert collect_values(
        intraday.write_price_boards(corrected_df, *common_args), "close_price"
    ) == [10, 12]


def test_instrument_lists_and_watchlists_are_fully_overwritten(spark, folder):
    companies.sync_instruments(
        table(spark, "listing", [stock("OLD", type="bond")]), folder
    )
    listing = table(spark, "listing", [stock("AAA", baskets=["TOP30", None, "TOP30"])])
    assert collect_values(companies.sync_instruments(listing, folder), "symbol") == [
        "AAA"
    ]
    assert collect_rows(spark.read.parquet(f"{folder}/baskets")) == [("TOP30", "AAA")]
    for symbols in ("AB", "C"):
        companies.save_watchlist(frame(spark, symbol=symbols), folder, "mine")
    assert collect_rows(companies.read_watchlist(spark, folder, "mine")) == [("C",)]


def test_reports_are_pivoted_by_period_and_read_back(spark, folder):
    line_items = [
        ("2022", "1. Sales", 7.0),
        ("2022", "SALES (net)", 1.0),
        ("2023-Q1", "Sales", None),
    ]
    base_line = {"symbol": "AAA", "report": "income_statement"}
    lines = [
        base_line
        | {"line_no": line_no, "period": period, "item_en": label, "value": value}
        for line_no, (period, label, value) in enumerate(
            [*line_items, ("2022-Q3", "—", 2.0)]
        )
    ]
    aliases = {"sales": "revenue", "sales net": "revenue"}
    items = companies.write_period_tables(
        table(spark, "statements", lines), folder, aliases
    )
    assert collect_rows(items, "item_id", "period", "value") == [
        ("revenue", "2022", 8),
        ("revenue", "2023-Q1", None),
        ("unlabelled", "2022-Q3", 2),
    ]
    wide_df = spark.read.parquet(f"{folder}/wide_reports/report=income_statement")
    assert collect_rows(wide_df, "2022", "2022-Q3", "2023-Q1") == [
        (8, None, None),
        (None, 2, None),
    ]


def sync_flows(flows, folder):
    return companies.sync_trading_stats(
        flows, table(flows.sparkSession, "bars"), folder
    )


@pytest.mark.parametrize(
    ("name", "sync"),
    [
        ("statements", companies.sync_statements),
        ("replies", companies.sync_events),
        ("flows", sync_flows),
    ],
)
def test_incremental_and_replayed_loads_match_full_load(spark, folder, name, sync):
    source_df = table(spark, name, getattr(EdgeCaseMarket(3), name)())
    expected = collect_rows(sync(source_df, f"{folder}/whole"))
    for bucket in (1, 0, 1):
        result = sync(
            source_df.filter(f"hash(seq) & 1 = {bucket}"), f"{folder}/batched"
        )
    assert expected and collect_rows(result) == expected
    if name != "flows":
        rejected = collect_rows(spark.read.parquet(f"{folder}/whole/quarantine"))
        assert (
            rejected
            and collect_rows(spark.read.parquet(f"{folder}/batched/quarantine"))
            == rejected
        )


def test_filters_flows_by_type_and_events_by_type_and_date(spark, folder):
    market = EdgeCaseMarket(4)
    flows = table(spark, "flows", market.flows())
    bars = table(spark, "bars")
    stored_df = companies.sync_trading_stats(flows, bars, folder, ["deal"])
    assert set(collect_values(stored_df, "flow_type")) == {"deal"}
    events = collect_rows(
        companies.sync_events(table(spark, "replies", market.replies()), folder)
    )
    expected = [
        row for row in events if row[1] == "agm" and day(-2) <= row[2] <= day(1)
    ]
    assert (
        collect_rows(companies.read_events(spark, folder, day(-2), day(1), ["agm"]))
        == expected
        != []
    )


def test_nightly_sync_isolates_failures_and_retries_only_failed_tasks(
    spark, tmp_path, folder
):
    def run_sync(**options):
        datasets = ["reference", "trades", "news"]
        catalog = nightly.sync_all(spark, str(tmp_path), folder, datasets, **options)
        return collect_rows(catalog, "dataset", "status", "rows_read", "rows_stored")

    append_table_file(tmp_path, "listing", [stock("AAA")])
    frame(spark, url=[1]).write.parquet(str(tmp_path / "articles.parquet"))
    news_row = ("news", "failed", None, None)
    reference_row = ("reference", "ok", 1, 1)
    assert run_sync() == [news_row, reference_row, ("trades", "failed", None, None)]
    assert (
        "mistyped=['url']"
        in nightly.TaskLog(spark, f"{folder}/log").latest("news")["error"]
    )

    append_table_file(tmp_path, "ticks", [make_tick(1, at("09:00"), 10)] * 2)
    append_table_file(tmp_path, "listing", [stock("BBB")])
    assert run_sync(retry=True) == [news_row, reference_row, ("trades", "ok", 2, 1)]
    assert run_sync() == [news_row, ("reference", "ok", 2, 2), ("trades", "ok", 2, 1)]


def test_nightly_sync_does_not_rewrite_earlier_partitions(spark, tmp_path, folder):
    def run_nightly_sync(run_number: int) -> set[Path]:
        line = {
            "symbol": "AAA",
            "report": "cash_flow",
            "period": str(2020 + run_number),
            "line_no": 1,
        }
        landing_dir = tmp_path / str(run_number)
        append_table_file(landing_dir, "statements", [line])
        append_table_file(
            landing_dir,
            "flows",
            [{"symbol": "AAA", "flow_type": "deal", "trading_date": day(run_number)}],
        )
        append_table_file(
            landing_dir,
            "articles",
            [article("again", None), article(str(run_number), None)],
        )
        datasets = ["financial", "trading_stats", "news"]
        catalog = nightly.sync_all(spark, str(landing_dir), folder, datasets)
        assert collect_values(catalog, "rows_stored") == [
            run_number,
            run_number,
            run_number + 1,
        ]
        return set().union(*(list_data_files(f"{folder}/{name}") for name in datasets))

    assert run_nightly_sync(1) < run_nightly_sync(2)


def test_cli_runs_job_and_writes_result(spark, tmp_path, folder):
    append_table_file(tmp_path, "listing", [stock("AAA")])
    main(
        [
            "reference_sync",
            str(tmp_path),
            "--folder",
            folder,
            "--output",
            f"{folder}/result",
        ]
    )
    assert collect_values(spark.read.parquet(f"{folder}/result"), "instruments") == [1]
    assert Path(folder, "instruments").exists()
    with pytest.raises(SystemExit):
        main(["symbol_search", str(tmp_path), "--folder", folder])
