"""Streaming plans that process all available input and return the resulting table.

When rerun with the same `folder`, a query reads only the files added since its last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.universe import filter_eligible_stocks
from tickloom.session import resolve_work_dir
from tickloom.sources.tables import read_table, read_tables, stream_table
from tickloom.streaming import feed
from tickloom.streaming.alerts import IndicatorAlerts, MacdCrossoverRule, RsiZoneRule
from tickloom.streaming.breadth import LiveBreadth
from tickloom.streaming.news import DailyTrends, UniqueArticles
from tickloom.streaming.summaries import AssetTurnover, MarketSnapshots
from tickloom.streaming.tape import PriceBoard, VolumeSpikes


def stream_feed_archive(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Archive the feed, partitioned by event type and date, and return an archive summary."""
    folder = resolve_work_dir(spark, folder)
    feed.record_feed(
        stream_table(spark, data_dir, "feed_events"), folder
    ).awaitTermination()
    return feed.summarize_recording(feed.read_recorded_messages(spark, folder))


def stream_trades_standardize(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Parse stock and futures trades from the feed into a standard schema with listed symbols."""
    table = feed.StandardTrades(
        read_table(spark, data_dir, "listing"), resolve_work_dir(spark, folder)
    )
    return table.catch_up(stream_table(spark, data_dir, "feed_events"))


def stream_order_book(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Return each symbol's current order book, with cumulative depth."""
    table = feed.OrderBooks(
        read_table(spark, data_dir, "listing"), resolve_work_dir(spark, folder)
    )
    return table.catch_up(stream_table(spark, data_dir, "feed_events"))


def stream_market_totals(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Aggregate advances, declines, volume and net foreign volume per day and exchange."""
    table = feed.MarketTotals(
        read_table(spark, data_dir, "listing"), resolve_work_dir(spark, folder)
    )
    return table.catch_up(stream_table(spark, data_dir, "feed_events"))


def stream_market_snapshots(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Return all metrics from each day's latest index, market and foreign-flow feed summaries."""
    table = MarketSnapshots(spark, resolve_work_dir(spark, folder))
    return table.catch_up(stream_table(spark, data_dir, "feed_events"))


def stream_asset_turnover(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Aggregate matched and negotiated volume and value per day and asset group."""
    table = AssetTurnover(
        read_table(spark, data_dir, "listing"), resolve_work_dir(spark, folder)
    )
    return table.catch_up(stream_table(spark, data_dir, "feed_events"))


def stream_price_board(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Return each symbol's latest price and its session open, high, low, average and volume."""
    table = PriceBoard(spark, resolve_work_dir(spark, folder))
    return table.catch_up(stream_table(spark, data_dir, "ticks"))


def stream_rsi_alerts(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Emit an alert for each minute in which a symbol's RSI became oversold or overbought."""
    table = IndicatorAlerts(spark, resolve_work_dir(spark, folder), RsiZoneRule())
    return table.catch_up(stream_table(spark, data_dir, "ticks"))


def stream_macd_alerts(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Emit an alert for each minute in which a symbol's MACD crossed its signal line."""
    table = IndicatorAlerts(spark, resolve_work_dir(spark, folder), MacdCrossoverRule())
    return table.catch_up(stream_table(spark, data_dir, "ticks"))


def stream_volume_spikes(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Detect 30-minute sliding windows with a trade over five times the mean trade size."""
    table = VolumeSpikes(spark, resolve_work_dir(spark, folder))
    return table.catch_up(stream_table(spark, data_dir, "ticks"))


def stream_live_breadth(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Compute hourly market breadth: the share of stocks trading above their moving averages."""
    bars, listing = read_tables(spark, data_dir, "bars", "listing")
    table = LiveBreadth(
        bars, filter_eligible_stocks(listing), resolve_work_dir(spark, folder)
    )
    return table.catch_up(stream_table(spark, data_dir, "ticks"))


def stream_news_dedup(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Return the streaming news archive, deduplicated by URL."""
    table = UniqueArticles(spark, resolve_work_dir(spark, folder))
    stored_articles = table.catch_up(stream_table(spark, data_dir, "articles"))
    return stored_articles.select(
        "url", "seq", "source", "title", "publish_time", "fetched_at"
    )


def stream_news_trends(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Return each day's 20 most frequent headline phrases."""
    table = DailyTrends(spark, resolve_work_dir(spark, folder))
    return table.catch_up(stream_table(spark, data_dir, "articles"))
