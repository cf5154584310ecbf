"""Streaming tables for feed-published market summaries and turnover by asset group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    inline,
    length,
    lit,
    map_entries,
    struct,
    transform,
    when,
)

from tickloom.functions.clock import trading_date
from tickloom.functions.json_values import (
    parse_variant_map,
    get_numeric_fields,
    get_string_field,
)
from tickloom.functions.numeric import total
from tickloom.operators.universe import with_instrument_type
from tickloom.relational.keys import first_per_key
from tickloom.sources import feed
from tickloom.sources.datasets import (
    MergeOnReadTable,
    OverwritableDataset,
    collect_partitions,
)
from tickloom.streaming.live import IncrementalTable

SUMMARY_TYPES = tuple(
    name for name in feed.MESSAGE_FIELDS if name.startswith(("index", "aggregate"))
)
RENAMED_METRICS = ("index_id", "current_index", "open_index", "change", "unchanged")
NET_METRICS = ("net_volume", "net_value", "foreign_net_volume", "foreign_net_value")


class MarketSnapshots(IncrementalTable):
    """All metrics from the latest summary per day, event type and market or asset group."""

    KEY = ("trading_date", "event_type", "scope")
    SCHEMA = """
        trading_date date, event_type string, scope string, time timestamp, seq bigint,
        session_status string, figures array<struct<field string, value double>>"""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        self.snapshots = OverwritableDataset(
            spark, f"{folder}/snapshots", self.SCHEMA, ["trading_date"]
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        messages_df = feed.parse_messages(
            df.filter(col("event_type").isin(*SUMMARY_TYPES)), []
        )
        fields = col("fields")
        scope_candidates = (
            get_string_field(fields, name) for name in ("market_code", "group")
        )
        derived_cols = {
            "trading_date": trading_date("time"),
            "scope": coalesce(*scope_candidates, lit("all")),
            "session_status": get_string_field(fields, "status"),
            "numbers": get_numeric_fields(fields),
        }
        return (
            messages_df.filter("time IS NOT NULL")
            .withColumn("fields", parse_variant_map("payload"))
            .withColumns(derived_cols)
            .withColumn("figures", _standardize_metrics(col("numbers")))
            .select(self.snapshots.schema.names)
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.snapshots.merge(batch_df, self.KEY, feed.latest_first_order())

    def read(self) -> DataFrame:
        metrics_df = self.snapshots.read().select("*", inline("figures"))
        return metrics_df.select(*self.KEY, "field", "time", "session_status", "value")


def _standardize_metrics(numeric_fields: Column) -> Column:
    """Return a message's metrics under standard names, deriving any missing net metrics."""

    def build_metric(field: Column, value: Column) -> Column:
        return struct(field.alias("field"), value.alias("value"))

    def rename_metric(entry: Column) -> Column:
        name_mapping = {old: feed.STANDARD_NAMES[old] for old in RENAMED_METRICS}
        name_candidates = (
            when((entry.key == old) & numeric_fields[new].isNull(), new)
            for old, new in name_mapping.items()
        )
        return build_metric(coalesce(*name_candidates, entry.key), entry.value)

    def derive_net_metric(name: str) -> Column:
        buy_amount, sell_amount = (
            numeric_fields[name.replace("net", side)] for side in ("buy", "sell")
        )
        return build_metric(
            lit(name), when(numeric_fields[name].isNull(), buy_amount - sell_amount)
        )

    metrics = concat(
        transform(map_entries(numeric_fields), rename_metric),
        array(*map(derive_net_metric, NET_METRICS)),
    )
    return F.filter(metrics, lambda metric: metric.value.isNotNull())


class AssetTurnover(IncrementalTable):
    """Daily matched and negotiated volume and value by asset group (stocks, ETFs, warrants, etc.)."""

    # `subject` is a negotiated deal's fingerprint, or empty for a symbol's running session totals.
    KEY = ("trading_date", "symbol", "subject")
    MESSAGE_SCHEMA = """
        trading_date date, symbol string, subject binary, time timestamp, seq bigint,
        volume bigint, value double"""
    SCHEMA = """
        trading_date date, asset_group string, symbols bigint, total_volume bigint,
        total_value double, deals bigint, put_through_volume bigint, put_through_value double"""

    def __init__(self, listing: DataFrame, folder: str) -> None:
        super().__init__(folder)
        spark = listing.sparkSession
        partition_cols = ["trading_date"]
        self.listing = listing
        self.messages = MergeOnReadTable(
            spark,
            f"{folder}/messages",
            self.MESSAGE_SCHEMA,
            self.KEY,
            feed.latest_first_order(),
            partition_cols,
        )
        self.totals = OverwritableDataset(
            spark, f"{folder}/totals", self.SCHEMA, partition_cols
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        def extract_turnover(
            event_types: Sequence[str], subject: Column, *metric_exprs: str
        ) -> DataFrame:
            messages_df = feed.parse_valid_messages(df, *event_types).filter(
                "symbol IS NOT NULL"
            )
            keyed_df = messages_df.withColumns(
                {"trading_date": trading_date("time"), "subject": subject}
            )
            turnover_df = keyed_df.selectExpr(*self.KEY, "time", "seq", *metric_exprs)
            return turnover_df.toDF(*self.messages.store.schema.names)

        session_totals_df = extract_turnover(
            feed.TRADE_TYPES, lit(b""), "total_volume", "total_volume * average_price"
        )
        return session_totals_df.union(
            extract_turnover(["spt"], feed.fingerprint(), "volume", "value")
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        days = collect_partitions(batch_df, ["trading_date"])
        resolved_df = feed.resolve_symbols(batch_df, self.listing)
        self.messages.record(
            first_per_key(resolved_df, self.KEY, feed.latest_first_order()), days
        )
        is_deal = length("subject") > 0
        totals_df = (
            with_instrument_type(self.messages.read(days), self.listing)
            .groupBy("trading_date", col("instrument").alias("asset_group"))
            .agg(
                count_if(~is_deal).alias("symbols"),
                total("volume", ~is_deal).alias("total_volume"),
                total("value", ~is_deal).alias("total_value"),
                count_if(is_deal).alias("deals"),
                total("volume", is_deal).alias("put_through_volume"),
                total("value", is_deal).alias("put_through_value"),
            )
        )
        self.totals.replace(totals_df, days)

    def read(self) -> DataFrame:
        return self.totals.read()
