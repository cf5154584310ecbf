"""Schemas and readers for the raw market data tables.

Timestamps are absolute instants and prices are in thousands of the currency unit. `seq` is a
per-table ingestion sequence number that orders rows with the same key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OHLCV_SCHEMA = "open double, high double, low double, close double, volume bigint"

SCHEMAS = {
    "listing": """
        symbol string, id bigint, organ_name string, en_organ_name string, exchange string,
        type string, icb_code string, sector string, industry string, com_type string,
        baskets array<string>, listed_shares bigint, foreign_limit_pct double,
        underlying_symbol string, exercise_price double, exercise_ratio double,
        maturity_date date, contract_alias string, fund_type string, management_fee double""",
    "bars": f"symbol string, time date, {OHLCV_SCHEMA}",
    "bar_fetches": f"seq bigint, symbol string, source string, time timestamp, {OHLCV_SCHEMA}",
    "ticks": """
        id bigint, symbol string, time timestamp, price double, volume bigint, match_type string""",
    "feed_events": "seq bigint, received_at timestamp, event_type string, payload string",
    "flows": """
        seq bigint, symbol string, flow_type string, trading_date date,
        buy_vol bigint, buy_val double, buy_orders bigint,
        sell_vol bigint, sell_val double, sell_orders bigint""",
    "statements": """
        seq bigint, symbol string, report string, period string, line_no int, levels int,
        item string, item_en string, item_id string, value double, public_date date""",
    "series": """
        seq bigint, group_name string, name string, report_time date, last_updated date,
        value double, unit string, source string""",
    "holdings": """
        seq bigint, holder string, holder_type string, symbol string, quantity bigint,
        share_own_percent double, net_asset_percent double, update_at date""",
    "fills": """
        fill_id bigint, account_id bigint, symbol string, time timestamp, side string,
        price double, quantity bigint""",
    "articles": """
        seq bigint, url string, title string, short_description string, content string,
        publish_time timestamp, publish_text string, author string, category string, tags string,
        view_counts bigint, image_url string, source string, fetched_at timestamp""",
    "replies": """
        seq bigint, fetched_at timestamp, kind string, source string, target string, status int,
        body string""",
    "article_pages": """
        seq bigint, fetched_at timestamp, source string, url string, status int, body string""",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, `<name>.parquet`, which may be a file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table. The schema is explicit, so no file is opened until a job runs."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def bucket_by_symbol(bars: DataFrame, name: str, path: str) -> DataFrame:
    """Save bars at `path` as the catalog table `name`, bucketed by symbol, and return that table.

    Shuffling once on write avoids the initial shuffle in every indicator, signal and backtest.
    The number of buckets equals the session's number of shuffle partitions.
    """
    spark = bars.sparkSession
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = bars.repartition(num_buckets, "symbol").write.bucketBy(
        num_buckets, "symbol"
    )
    writer.sortBy("symbol", "time").saveAsTable(name, "parquet", path=path)
    return spark.table(name)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = None,
    max_file_age_days: int = 90,
) -> DataFrame:
    """Read a table as a file stream, where each new file appends rows.

    All files are eligible in the first batch. After that, Spark tracks files modified within
    `max_file_age_days` of the newest file and ignores older ones, so backfilled files must have
    recent modification times. The event time of the rows in a file does not matter.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFileAge", f"{max_file_age_days}d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a single-file path but accepts a glob that matches it.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
