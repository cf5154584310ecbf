"""Jobs that store instrument lists, financial statements, trading statistics and events."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, desc, isnull, lit, when, year

from tickloom.functions.text import is_full_match
from tickloom.operators import fundamentals, scans
from tickloom.operators.flows import FLOW_KEY, with_net_flow
from tickloom.operators.fundamentals import (
    LINE_KEY,
    YEAR_OR_QUARTER_PATTERN,
    period_quarter,
    period_year,
)
from tickloom.operators.quality import first_failed_check
from tickloom.operators.universe import basket_members, standardize_listing
from tickloom.session import materialize
from tickloom.sources.datasets import (
    OverwritableDataset,
    append_deduplicated,
    overwrite_dataset,
)
from tickloom.sources.replies import (
    EVENT_KEY,
    filter_successful_responses,
    parse_calendar_events,
    with_records,
)

EVENT_SCHEMA = """
    symbol string, event_type string, public_date date, year int, event_title string,
    ex_right_date date, record_date date, payout_date date, value double,
    seq bigint, position int"""


def sync_instruments(listing: DataFrame, folder: str) -> DataFrame:
    """Overwrite the `instruments` and `baskets` datasets, and return the instruments."""
    overwrite_dataset(basket_members(listing), f"{folder}/baskets")
    partition_cols = ["asset_type", "exchange"]
    standardized = standardize_listing(listing)
    return overwrite_dataset(
        standardized, f"{folder}/instruments", partition_by=partition_cols, gather=True
    )


def save_watchlist(symbols: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the named watchlist and return it."""
    return overwrite_dataset(symbols, f"{folder}/watchlists/{name}")


def read_watchlist(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the last saved version of the named watchlist."""
    return spark.read.parquet(f"{folder}/watchlists/{name}")


def sync_statements(statements: DataFrame, folder: str) -> DataFrame:
    """Upsert new and restated line items into `reports`, and return the populated line items.

    A line item that is null in every period stays stored but is not returned, since a later batch
    may supply a value. The result therefore does not depend on how rows are split into batches.
    """
    spark = statements.sparkSession
    is_valid_period = is_full_match("period", YEAR_OR_QUARTER_PATTERN)
    rejected = statements.filter(~is_valid_period).withColumn(
        "reason", lit("malformed period")
    )
    append_deduplicated(rejected, f"{folder}/quarantine")

    quarter = period_quarter()
    frequency = when(quarter.isNull(), "annual").otherwise("quarterly")
    line_items = statements.filter(is_valid_period).withColumns(
        {"year": period_year(), "quarter": quarter, "frequency": frequency}
    )
    partition_cols = ["report", "frequency", "year"]
    store = OverwritableDataset(
        spark, f"{folder}/reports", line_items.schema, partition_cols, gather=True
    )
    store.merge(line_items, LINE_KEY, [desc("seq")])
    non_null_count = count("value").over(
        Window.partitionBy("symbol", "report", "line_no")
    )
    return (
        store.read()
        .withColumn("known_values", non_null_count)
        .filter("known_values > 0")
        .select(*LINE_KEY, "year", "quarter", "item", "item_id", "value", "public_date")
    )


def write_period_tables(
    statements: DataFrame,
    folder: str,
    aliases: Mapping[str, str] = fundamentals.STANDARD_ITEMS,
) -> DataFrame:
    """Write each report with standard items as rows and periods as columns, for spreadsheets.

    Returns the written `wide_reports` dataset, unpivoted to one row per item and period.
    """
    items = fundamentals.map_item_ids(
        fundamentals.get_latest_lines(statements), aliases
    )
    items = materialize(items.select(*fundamentals.ITEM_KEY, "period", "value"))
    pivoted = fundamentals.pivot_periods(items)
    written = overwrite_dataset(
        pivoted, f"{folder}/wide_reports", partition_by=["report"]
    )
    return fundamentals.unpivot_periods(written)


def sync_trading_stats(
    flows: DataFrame,
    bars: DataFrame,
    folder: str,
    flow_types: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert daily statistics for `flow_types` (default: all), and return all stored rows."""
    stats = with_net_flow(flows.filter(scans.in_values("flow_type", flow_types)), bars)
    stats = stats.withColumn("year", year("trading_date"))
    store = OverwritableDataset(
        flows.sparkSession, f"{folder}/flows", stats.schema, ["flow_type", "year"]
    )
    store.merge(stats, FLOW_KEY, [desc("seq")])
    return store.read().select(
        *FLOW_KEY,
        "buy_vol",
        "sell_vol",
        "net_vol",
        "buy_val",
        "sell_val",
        "net_val",
        "buy_share_pct",
        "sell_share_pct",
    )


def _event_store(spark: SparkSession, folder: str) -> OverwritableDataset:
    return OverwritableDataset(
        spark, f"{folder}/events", EVENT_SCHEMA, ["event_type", "year"], gather=True
    )


def sync_events(replies: DataFrame, folder: str) -> DataFrame:
    """Upsert the events parsed from calendar responses, and return all stored events."""
    spark = replies.sparkSession
    responses = with_records(filter_successful_responses(replies, "calendar"), "events")
    reject_conditions = {
        "unreadable reply": isnull("position"),
        "no symbol": isnull("symbol"),
        "no valid public_date": isnull("public_date"),
    }
    malformed_body = when(isnull("records"), col("body")).alias("body")
    events = parse_calendar_events(responses, "seq", malformed_body)
    events = materialize(
        events.withColumn("reason", first_failed_check(reject_conditions))
    )
    rejected = events.filter("reason IS NOT NULL").fillna(-1, "position")
    append_deduplicated(rejected, f"{folder}/quarantine", ["seq", "position"])
    latest_first = [desc("seq"), desc("position")]
    _event_store(spark, folder).merge(
        events.filter("reason IS NULL"), EVENT_KEY, latest_first
    )
    return read_events(spark, folder)


def read_events(
    spark: SparkSession,
    folder: str,
    start: date | None = None,
    end: date | None = None,
    event_types: Sequence[str] | None = None,
) -> DataFrame:
    """Read stored events, optionally filtered by publication date and event type."""
    events = _event_store(spark, folder).read().drop("seq", "position")
    return scans.calendar(events, start, end, event_types)
