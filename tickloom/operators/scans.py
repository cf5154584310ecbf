"""Filtered reads of the raw tables for ad hoc queries.

The filters are plain predicates, which Spark pushes down to the file scan. An omitted filter
matches all rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, exists, lit

from tickloom.conventions import BAR_FIELDS, BAR_KEY, BOARD_LOT
from tickloom.functions.clock import period_start
from tickloom.functions.text import is_full_match
from tickloom.operators.bars import roll_up
from tickloom.operators.fundamentals import LINE_KEY, QUARTER_PATTERN, get_latest_lines
from tickloom.operators.ownership import CONTROLLING_STAKE_CONDITION, get_latest_stakes
from tickloom.operators.series import SERIES_KEY, get_latest_revisions
from tickloom.operators.ticks import deduplicate_valid_trades
from tickloom.relational.combine import filter_by_symbols
from tickloom.relational.keys import latest_per_key, top_n
from tickloom.sources.feed import parse_valid_messages

NameFilter = Sequence[str] | None

LOT_FILTERS = {
    "all": "true",
    "board_lot": f"volume >= {BOARD_LOT}",
    "odd_lot": f"volume < {BOARD_LOT}",
}
PERIOD_PATTERNS = {"year": r"\d{4}", "quarter": QUARTER_PATTERN}
LABEL_EXPRS = {
    "local": ["item"],
    "en": ["coalesce(item_en, item) AS item"],
    "both": ["item", "item_en"],
}

# Record kind -> (column that identifies the company, SQL condition that selects its stakes).
RECORD_KINDS = {
    "shareholders": ("symbol", "true"),
    "subsidiaries": (
        "holder",
        f"holder_type = 'company' AND {CONTROLLING_STAKE_CONDITION}",
    ),
    "affiliates": (
        "holder",
        f"holder_type = 'company' AND NOT {CONTROLLING_STAKE_CONDITION}",
    ),
    "fund_holdings": ("holder", "holder_type = 'fund'"),
}


def in_values(col_name: str, values: Sequence | None) -> Column:
    """Build an IN predicate for a column; `None` matches all rows."""
    return lit(True) if values is None else col(col_name).isin(*values)


def in_range(col_name: str, start: date | None, end: date | None) -> Column:
    """Build an inclusive range predicate for a column; either bound may be `None`."""
    start_filter = lit(True) if start is None else col(col_name) >= start
    return start_filter if end is None else start_filter & (col(col_name) <= end)


def history(
    bars: DataFrame,
    symbols: NameFilter | DataFrame = None,
    start: date | None = None,
    end: date | None = None,
    interval: str = "1D",
) -> DataFrame:
    """Return bars for a list or DataFrame of symbols at a 1D, 1W, 1M, 1Q or 1Y interval.

    A rolled-up bar is dated at the start of its period and covers only days within the date range.
    """
    bars_in_range = bars.filter(in_range("time", start, end))
    if isinstance(symbols, DataFrame):
        daily_bars = filter_by_symbols(bars_in_range, symbols)
    else:
        daily_bars = bars_in_range.filter(in_values("symbol", symbols))
    if interval == "1D":
        return daily_bars
    period_bars = roll_up(daily_bars, {interval: interval.removeprefix("1")})
    return period_bars.withColumnRenamed("period_start", "time").select(
        *BAR_KEY, *BAR_FIELDS
    )


def trades(
    ticks: DataFrame,
    symbols: NameFilter = None,
    last_time: datetime | None = None,
    kind: str = "all",
) -> DataFrame:
    """Return valid matched trades up to `last_time`; `kind` is "all", "board_lot" or "odd_lot"."""
    filtered_ticks = ticks.filter(
        in_values("symbol", symbols) & in_range("time", None, last_time)
    )
    return deduplicate_valid_trades(
        filtered_ticks.filter(LOT_FILTERS[kind]), "match_type"
    )


def block_trades(
    events: DataFrame, symbols: NameFilter = None, last_time: datetime | None = None
) -> DataFrame:
    """Return negotiated trades from the recorded feed, deduplicating replayed messages."""
    grouped_messages = events.filter("event_type = 'spt'").groupBy(
        "event_type", "payload"
    )
    return (
        parse_valid_messages(grouped_messages.agg(F.min("seq").alias("seq")), "spt")
        .filter(in_values("symbol", symbols) & in_range("time", None, last_time))
        .select("seq", "symbol", "time", "transaction_type", "price", "volume", "value")
    )


def company_records(
    holdings: DataFrame,
    kind: str,
    symbols: NameFilter = None,
    holder_types: NameFilter = None,
) -> DataFrame:
    """Return current stakes held in or by companies, with the queried company as `company`."""
    company_col, kind_condition = RECORD_KINDS[kind]
    stakes = get_latest_stakes(holdings.filter(in_values(company_col, symbols)))
    filtered_stakes = stakes.filter(kind_condition).filter(
        in_values("holder_type", holder_types)
    )
    return filtered_stakes.select(
        col(company_col).alias("company"), *holdings.drop("seq").columns
    )


def calendar(
    events: DataFrame,
    start: date | None = None,
    end: date | None = None,
    event_types: NameFilter = None,
) -> DataFrame:
    """Filter stored corporate events by publication date and type, pruning partitions by year."""
    partition_filter = in_range("year", start and start.year, end and end.year)
    date_filter = in_range("public_date", start, end)
    return events.filter(
        partition_filter & date_filter & in_values("event_type", event_types)
    )


def statements(
    lines: DataFrame,
    reports: NameFilter = None,
    period: str = "quarter",
    limit: int | None = None,
    lang: str = "both",
    symbols: NameFilter = None,
) -> DataFrame:
    """Return each report's latest `limit` periods ("year" or "quarter"); see `LABEL_EXPRS` for `lang`."""
    condition = in_values("symbol", symbols) & in_values("report", reports)
    filtered_lines = lines.filter(
        condition & is_full_match("period", PERIOD_PATTERNS[period])
    )
    if limit is not None:
        filings = filtered_lines.select("symbol", "report", "period").distinct()
        latest_filings = top_n(filings, [desc("period")], limit, ["symbol", "report"])
        filtered_lines = filtered_lines.join(
            latest_filings, filings.columns, "left_semi"
        )
    return get_latest_lines(filtered_lines).selectExpr(
        *LINE_KEY, "levels", *LABEL_EXPRS[lang], "item_id", "value"
    )


def select_items(
    lines: DataFrame,
    level: int | None = None,
    ids: NameFilter = None,
    pattern: str | None = None,
) -> DataFrame:
    """Filter report lines by level, item ID, or a case-insensitive regex on their ID or labels."""
    levels = None if level is None else [level]
    filtered_lines = lines.filter(
        in_values("levels", levels) & in_values("item_id", ids)
    )
    if pattern is None:
        return filtered_lines
    search_fields = array(
        *(name for name in ("item_id", "item", "item_en") if name in lines.columns)
    )
    return filtered_lines.filter(
        exists(search_fields, lambda text: text.rlike(f"(?iU){pattern}"))
    )


def series(
    observations: DataFrame,
    groups: NameFilter = None,
    names: NameFilter = None,
    start: date | None = None,
    end: date | None = None,
    period: str = "D",
) -> DataFrame:
    """Return the last value per D, W, M, Q or Y period of economic, commodity, valuation or fund series."""
    condition = (
        in_values("group_name", groups)
        & in_values("name", names)
        & in_range("report_time", start, end)
    )
    latest_values = get_latest_revisions(observations.filter(condition))
    latest_values = latest_values.withColumn(
        "period_start", period_start("report_time", period)
    )
    if period != "D":
        latest_values = latest_per_key(
            latest_values, [*SERIES_KEY, "period_start"], by=["report_time"]
        )
    return latest_values.select(
        *SERIES_KEY, "period_start", "report_time", "value", "unit"
    )
