"""Archive the live feed and derive trades, order books and market totals from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    to_json,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import trading_date
from tickloom.functions.numeric import total
from tickloom.functions.text import coalesce_unknown
from tickloom.operators.scans import in_values
from tickloom.operators.universe import exchange_code, with_listing
from tickloom.relational.combine import anti_join
from tickloom.relational.keys import first_per_key
from tickloom.sources import feed
from tickloom.sources.datasets import OverwritableDataset, collect_partitions
from tickloom.sources.files import FORMAT_OPTIONS
from tickloom.sources.tables import SCHEMAS
from tickloom.streaming.live import (
    HOURLY_PARTITION_COLUMNS,
    BatchHandler,
    IncrementalTable,
    build_checkpointed_writer,
    with_hourly_partitions,
)

REJECTED_EVENT_TYPE = "rejected"
RECORDING_PARTITION_COLUMNS = ("event_type", "event_date")


def _to_archive_rows(events: DataFrame, file_format: str) -> DataFrame:
    is_known_type = col("event_type").isin(*feed.MESSAGE_FIELDS)
    # Null out the payload of unknown event types so they are rejected like malformed messages.
    masked_events = events.withColumns(
        {"raw_payload": col("payload"), "payload": when(is_known_type, col("payload"))}
    )
    is_rejected = isnull("time")
    reason = when(is_known_type, "unreadable payload").otherwise("unknown event type")
    output_columns = {
        "reason": when(is_rejected, reason),
        "raw_event_type": when(is_rejected, col("event_type")),
        "raw_payload": when(is_rejected, col("raw_payload")),
        "event_type": when(is_rejected, REJECTED_EVENT_TYPE).otherwise(
            col("event_type")
        ),
        "symbol": when(~is_rejected, col("symbol")),
        "time": coalesce("time", "received_at"),
    }
    messages = feed.parse_messages(
        masked_events, list(feed.MESSAGE_FIELDS), keep_extra=True
    )
    if file_format == "csv":
        messages = messages.withColumn("extra", to_json("extra"))
    archive_df = messages.withColumns(output_columns).withColumn(
        "event_date", trading_date("time")
    )
    return archive_df.drop("payload")


def record_feed(
    events: DataFrame,
    folder: str,
    file_format: str = "parquet",
    interval: str | None = None,
) -> StreamingQuery:
    """Write each message exactly once as Parquet or CSV, partitioned by event type and date.

    Malformed messages and unknown event types are stored unmodified under the type "rejected",
    along with the reason. Undeclared or mistyped fields are preserved in the `extra` map, which
    is serialized as JSON for CSV output.
    """
    writer = build_checkpointed_writer(
        _to_archive_rows(events, file_format), folder, interval
    )
    writer = writer.partitionBy(*RECORDING_PARTITION_COLUMNS).options(
        **FORMAT_OPTIONS[file_format]
    )
    return writer.start(f"{folder}/messages", file_format)


def read_recorded_messages(
    spark: SparkSession, folder: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the messages committed by `record_feed`."""
    empty_df = _to_archive_rows(
        spark.createDataFrame([], SCHEMAS["feed_events"]), file_format
    ).limit(0)
    reader = spark.read.options(multiLine=True, **FORMAT_OPTIONS[file_format])
    stored_df = reader.load(
        f"{folder}/messages",
        file_format,
        empty_df.drop(*RECORDING_PARTITION_COLUMNS).schema,
    )
    # Partition columns are inferred from directory names, so an empty recording would lack them.
    return empty_df.unionByName(stored_df, allowMissingColumns=True)


def summarize_recording(messages: DataFrame) -> DataFrame:
    """Return the message count, distinct symbol count and time range per event type and date."""
    return messages.groupBy(*RECORDING_PARTITION_COLUMNS).agg(
        count("*").alias("messages"),
        count_distinct("symbol").alias("symbols"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


class StandardTrades(IncrementalTable):
    """Stock and futures trades resolved to listed symbols, with replayed messages deduplicated.

    `symbols` and `condition` filter the trades. If given, `writer` is called with each batch's
    previously unseen trades before they are stored.
    """

    SCHEMA = """
        seq bigint, event_type string, symbol string, time timestamp, price double, volume bigint,
        price_change double, percent_change double, ceiling_price double, total_volume bigint,
        side string, session_id string, fingerprint binary, trading_date date, hour int"""
    BOOKKEEPING = ("fingerprint", *HOURLY_PARTITION_COLUMNS)

    def __init__(
        self,
        listing: DataFrame,
        folder: str,
        symbols: Sequence[str] | None = None,
        condition: Column | str = "true",
        writer: BatchHandler | None = None,
    ) -> None:
        super().__init__(folder)
        self.listing = listing
        self.symbols = symbols
        self.condition = condition
        self.writer = writer
        self.trades = OverwritableDataset(
            listing.sparkSession,
            f"{folder}/trades",
            self.SCHEMA,
            HOURLY_PARTITION_COLUMNS,
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        messages = feed.parse_valid_messages(df, *feed.TRADE_TYPES).filter(
            "symbol IS NOT NULL"
        )
        trades = with_hourly_partitions(messages, "time").withColumn(
            "fingerprint", feed.fingerprint()
        )
        return trades.select(self.trades.schema.names)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        resolved = feed.resolve_symbols(batch, self.listing)
        filtered = resolved.filter(in_values("symbol", self.symbols)).filter(
            self.condition
        )
        partitions = collect_partitions(batch, HOURLY_PARTITION_COLUMNS)
        if self.writer:
            deduplicated = first_per_key(filtered, ["fingerprint"])
            new_trades = anti_join(
                deduplicated, self.trades.read(partitions), "fingerprint"
            )
            self.writer(new_trades.drop(*self.BOOKKEEPING), batch_id)
        self.trades.keep_first(filtered, "fingerprint", partitions)

    def read(self) -> DataFrame:
        return self.trades.read().drop(*self.BOOKKEEPING)


class OrderBooks(IncrementalTable):
    """Current bids and asks per symbol. Each message is a full snapshot of one side of a book."""

    SCHEMA = """symbol string, side string, time timestamp, seq bigint,
        levels array<struct<level int, price double, volume bigint>>"""

    def __init__(self, listing: DataFrame, folder: str) -> None:
        super().__init__(folder)
        self.listing = listing
        self.sides = OverwritableDataset(
            listing.sparkSession, f"{folder}/books", self.SCHEMA
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        levels_sql = ", ".join(
            f"""struct({n} AS level, coalesce(bid_price_{n}, ask_price_{n}) AS price,
                coalesce(bid_vol_{n}, ask_vol_{n}) AS volume)"""
            for n in range(1, feed.BOOK_LEVELS + 1)
        )
        return (
            feed.parse_valid_messages(df, *feed.BOOK_TYPES)
            .filter(isnotnull("symbol") & col("side").isin(*feed.BOOK_SIDES))
            .selectExpr(
                "symbol",
                "side",
                "time",
                "seq",
                f"filter(array({levels_sql}), quote -> quote.price > 0 AND quote.volume > 0) AS levels",
            )
            .replace(feed.BOOK_SIDES, subset=["side"])
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        resolved = feed.resolve_symbols(batch, self.listing)
        self.sides.merge(resolved, ["symbol", "side"], feed.latest_first_order())

    def read(self, depth: int = feed.BOOK_LEVELS) -> DataFrame:
        """Return each quoted level up to `depth`, with cumulative volume from the best price."""
        cumulative_volume_sql = "aggregate(slice(levels.volume, 1, place + 1), 0L, (sum, volume) -> sum + volume)"
        return (
            self.sides.read()
            .selectExpr("*", "posexplode(levels) AS (place, quote)")
            .filter(col("quote.level") <= depth)
            .selectExpr(
                "symbol",
                "side",
                "quote.level",
                "time",
                "quote.price",
                "quote.volume",
                f"{cumulative_volume_sql} AS cumulative_volume",
            )
        )


class MarketTotals(IncrementalTable):
    """Advances, declines, volume and net foreign volume per day and exchange."""

    # `subject` is a stock symbol or market code. Only its latest message per day is used.
    LATEST_SCHEMA = """
        trading_date date, event_type string, subject string, time timestamp, seq bigint,
        price_change double, total_volume bigint, foreign_net_volume bigint"""
    SCHEMA = """
        trading_date date, exchange string, symbols bigint, advances bigint, declines bigint,
        no_change bigint, total_volume bigint, foreign_net_volume bigint"""

    def __init__(self, listing: DataFrame, folder: str) -> None:
        super().__init__(folder)
        spark = listing.sparkSession
        self.listing = listing
        self.latest = OverwritableDataset(
            spark, f"{folder}/latest", self.LATEST_SCHEMA, ["trading_date"]
        )
        self.totals = OverwritableDataset(
            spark, f"{folder}/totals", self.SCHEMA, ["trading_date"]
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        derived_columns = {
            "trading_date": trading_date("time"),
            "subject": expr("IF(event_type = 'stock', symbol, market_code)"),
            "foreign_net_volume": expr("buy_volume - sell_volume"),
        }
        return (
            feed.parse_valid_messages(df, "stock", "aggregateforeignmarket")
            .withColumns(derived_columns)
            .filter("subject IS NOT NULL")
            .select(self.latest.schema.names)
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        partitions = self.latest.merge(
            batch, ["trading_date", "event_type", "subject"], feed.latest_first_order()
        )
        latest_messages = self.latest.read(partitions)
        foreign_flows = (
            latest_messages.filter("event_type = 'aggregateforeignmarket'")
            .filter(col("subject").isin(*feed.MARKET_CODES))
            .replace(feed.MARKET_CODES, subset=["subject"])
            .selectExpr("trading_date", "subject AS exchange", "foreign_net_volume")
        )
        stocks = latest_messages.filter("event_type = 'stock'").withColumnRenamed(
            "subject", "symbol"
        )
        totals = (
            with_listing(stocks, self.listing, "exchange")
            .groupBy(
                "trading_date", coalesce_unknown(exchange_code()).alias("exchange")
            )
            .agg(
                count("*").alias("symbols"),
                expr("count_if(price_change > 0)").alias("advances"),
                expr("count_if(price_change < 0)").alias("declines"),
                expr("count_if(price_change = 0)").alias("no_change"),
                total("total_volume").alias("total_volume"),
            )
        )
        self.totals.replace(
            totals.join(foreign_flows, ["trading_date", "exchange"], "left"), partitions
        )

    def read(self) -> DataFrame:
        return self.totals.read()
