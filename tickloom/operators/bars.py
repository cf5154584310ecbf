"""Filter, resample and export daily bars.

Bars have one row per symbol and date. The number of dates therefore bounds the row count of
each symbol, and of any table with one row per date, such as the market index. This makes it
safe to partition windows by symbol and to broadcast the index.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    date_from_unix_date,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    inline,
    isnotnull,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    unix_date,
    when,
)

from tickloom.conventions import BAR_FIELDS, BAR_KEY, INDEX_SYMBOL
from tickloom.functions.clock import period_start
from tickloom.functions.rolling import Rolling
from tickloom.relational.keys import latest_per_key

# Calendar days per unit of a lookback such as "3M"; "6W" is special-cased as a month and a half.
LOOKBACK_UNITS = {"D": 1, "W": 7, "M": 30, "Q": 90, "Y": 365}
LOOKBACK_PRESETS = {"6W": 45}


def is_complete(columns: Sequence[str] = BAR_FIELDS) -> Column:
    """Return a predicate that is true when all the columns are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def filter_complete_bars(bars: DataFrame) -> DataFrame:
    """Keep the bars whose five OHLCV values are all non-null."""
    return bars.filter(is_complete())


def filter_priced_bars(bars: DataFrame, *extra_cols: str) -> DataFrame:
    """Select symbol, time, close and `extra_cols` from the bars with a positive close."""
    return bars.filter("close > 0").select(*BAR_KEY, "close", *extra_cols)


def latest_date(bars: DataFrame) -> Column:
    """Return the latest bar date as a scalar subquery; reports use it instead of today's date."""
    return bars.agg(F.max("time")).scalar()


def index_level(bars: DataFrame, symbol: str = INDEX_SYMBOL) -> DataFrame:
    """Select `time` and `index_close` for a market index."""
    return bars.filter(col("symbol") == symbol).selectExpr(
        "time", "close AS index_close"
    )


def forward_fill_index(index: DataFrame, last_day: Column) -> DataFrame:
    """Forward-fill the index close to every calendar day, making as-of lookups equi-joins."""
    valid_until = coalesce(
        date_sub(lead("time").over(Window.orderBy("time")), 1), last_day
    )
    days = explode(sequence(unix_date("time"), unix_date("until"))).alias("day")
    daily = index.withColumn("until", valid_until).select(days, "index_close")
    return daily.select(date_from_unix_date("day").alias("time"), "index_close")


def bars_since_with_previous(bars: DataFrame, since: Column) -> DataFrame:
    """Return the bars on or after `since`, plus each symbol's last bar before that date.

    Earlier history is reduced to one row per symbol before any shuffle.
    """
    previous_bars = latest_per_key(
        bars.filter(col("time") < since), ["symbol"], by=["time"]
    )
    return bars.filter(col("time") >= since).union(previous_bars)


def with_returns(bars: DataFrame, periods: int = 1) -> DataFrame:
    """Add `price_change` and the fractional `daily_return` over the last `periods` bars."""
    w = Rolling()
    return w.select(
        bars,
        {
            "price_change": w.change("close", periods),
            "daily_return": w.growth("close", periods),
        },
    )


def daily_returns(bars: DataFrame) -> DataFrame:
    """Return symbol, time and the `daily_return` between consecutive positive closes."""
    returns = with_returns(filter_priced_bars(bars)).select(*BAR_KEY, "daily_return")
    return returns.filter("daily_return IS NOT NULL")


def lookback_days(length: str | int) -> int:
    """Convert a lookback length such as 45, "2W" or "1Y" to calendar days."""
    text = str(length).upper()
    match = re.fullmatch(r"(\d+)([DWMQY]?)", text)
    if match is None:
        raise ValueError(f"cannot read the lookback {length!r}")
    return LOOKBACK_PRESETS.get(text, int(match[1]) * LOOKBACK_UNITS[match[2] or "D"])


def lookback(
    bars: DataFrame, lengths: Sequence[str | int], end: Column | date | None = None
) -> DataFrame:
    """Return the bars in each lookback window, labeled by length in the `lookback` column.

    Lengths are calendar days back from `end`, which defaults to the latest date. A "b" suffix,
    as in "100b", counts bars per symbol instead.
    """
    last_day = latest_date(bars) if end is None else lit(end)
    bars_with_age = bars.withColumn("_days", datediff(last_day, "time")).filter(
        "_days >= 0"
    )
    recency_window = Window.partitionBy("symbol").orderBy(desc("time"))
    labels = []
    for length in map(str, lengths):
        bars_match = re.fullmatch(r"(\d+)b", length)
        condition = (
            f"_bars <= {bars_match[1]}"
            if bars_match
            else f"_days <= {lookback_days(length)}"
        )
        labels.append(when(expr(condition), length))
    return bars_with_age.withColumn("_bars", row_number().over(recency_window)).select(
        explode(array_compact(array(*labels))).alias("lookback"), *bars.columns
    )


def roll_up(
    bars: DataFrame, periods: Mapping[str, str], label: str = "bar_interval"
) -> DataFrame:
    """Resample bars to calendar periods; `periods` maps each label to D, W, M, Q or Y.

    Null values are ignored.
    """

    def time_if_not_null(price_col: str) -> Column:
        return when(isnotnull(price_col), col("time"))

    period_starts = [
        struct(
            lit(name).alias(label), period_start("time", period).alias("period_start")
        )
        for name, period in periods.items()
    ]
    return (
        bars.select("*", inline(array(*period_starts)))
        .groupBy("symbol", label, "period_start")
        .agg(
            min_by("open", time_if_not_null("open")).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", time_if_not_null("close")).alias("close"),
            F.sum("volume").alias("volume"),
            count("*").alias("sessions"),
        )
    )


def to_records_json(bars: DataFrame, exported_at: datetime) -> DataFrame:
    """Serialize each symbol's full history, in date order, into one JSON `payload`."""
    # Repartition first: map-side aggregation into lists would not reduce the shuffle size.
    by_symbol = bars.repartition("symbol").groupBy("symbol")
    histories = by_symbol.agg(
        count("*").alias("record_count"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        sort_array(collect_list(struct("time", *BAR_FIELDS))).alias("data"),
    )
    document = struct(
        col("symbol").alias("ticker"),
        lit(exported_at.isoformat(timespec="seconds")).alias("timestamp"),
        col("record_count").alias("count"),
        "data",
    )
    payload = to_json(document, {"ignoreNullFields": "false"})
    return histories.withColumn("payload", payload).drop("data")
