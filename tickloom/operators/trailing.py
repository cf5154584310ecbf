"""Trailing time-window statistics at every timestamp at which a symbol trades.

A range frame would sort all of a symbol's trades in one task and rescan the entire window for
each row. Instead, time is split into buckets (spans) that evenly divide the window, which then
has three parts:

    tail of the first span | complete spans | head of the last span

Heads and tails are running aggregates within a single span, and complete spans are aggregated once
per span. The cost is linear in the number of trades, and no subtraction is needed.

Trades are shuffled once, by symbol and a `lane` key that colocates all three parts. A symbol with
few trades has one lane per period, which covers many windows. A skewed (`busy`) symbol has one
lane per span offset within the window, such as 9:00 to 10:00 on every day of the period, and each
lane receives the complete spans in between as one pre-aggregated row. Symbols with more trades get
shorter spans, so the rows per task do not grow with the input size.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    desc,
    explode,
    expr,
    first,
    last,
    lead,
    lit,
    max_by,
    min_by,
)

from tickloom.functions.clock import DAY, HOUR, MICROS_PER_SECOND
from tickloom.relational.combine import broadcast_if_small
from tickloom.relational.portions import spread, estimate_row_count
from tickloom.session import materialize

# Approximate number of a symbol's trades that one task sorts, even if `LANES_PER_TASK` of its
# lanes hash to that task.
SPAN_ROWS = 500_000
LANES_PER_TASK = 10

# Period length, in windows. Trades in a period's last window are replicated to the next period.
WINDOWS_PER_PERIOD = 32

LANE_KEY = ("symbol", "lane")
SPAN_START_EXPR = "instant - pmod(instant, length)"

# Functions that merge partial aggregates across time ranges. The open is handled separately.
MERGE_AGGREGATES = {
    "high": F.max,
    "low": F.min,
    "trades": F.sum,
    "volume": F.sum,
    "value": F.sum,
}

# Columns that can be derived for a single trade, so they are left null during the shuffle.
IMPLIED_COLUMN_EXPRS = {
    "open": "close",
    "high": "close",
    "low": "close",
    "value": "close * volume",
}


def _compact_trades(trades: DataFrame) -> DataFrame:
    """Convert trades to partial aggregate rows, leaving the `IMPLIED_COLUMN_EXPRS` columns null.

    Trades with a null symbol or time are dropped. Rows are sorted within partitions so that they
    compress well.
    """
    sorted_trades = trades.dropna(subset=["symbol", "time"]).sortWithinPartitions(
        "symbol", "time"
    )
    return sorted_trades.selectExpr(
        *(f"NULL AS {field}" for field in IMPLIED_COLUMN_EXPRS),
        "1L AS trades",
        "symbol",
        "price AS close",
        "volume",
        "id",
        "unix_micros(time) AS instant",
    )


def _fill_implied_columns(df: DataFrame) -> DataFrame:
    filled_cols = {
        field: coalesce(field, expr(default))
        for field, default in IMPLIED_COLUMN_EXPRS.items()
    }
    return df.withColumns({**filled_cols, "span": expr(SPAN_START_EXPR)})


def _max_lane_rows(spark: SparkSession, size: int, span_rows: int) -> int:
    """Return the row limit per lane: a fraction of `span_rows`, capped at `size` per shuffle partition."""
    max_rows = math.ceil(span_rows / LANES_PER_TASK)
    rows_per_partition = math.ceil(
        size / int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return min(max_rows, rows_per_partition) if size else max_rows


def _with_span_length(
    trades: DataFrame, max_span_micros: int, period: int, max_lane_rows: int
) -> DataFrame:
    """Add the `busy` skew flag and the span `length` for each trade's symbol.

    A symbol is busy if it has more than `max_lane_rows` trades in any period. Its spans are then
    halved until the trades would roughly fit even if all fell in one lane at `max_span_micros`, or
    until halving no longer gives a whole number of microseconds.
    """
    max_splits = max_span_micros & -max_span_micros
    skewed_symbols = (
        trades.groupBy("symbol", expr(f"instant - pmod(instant, {period})"))
        .count()
        .filter(F.col("count") > max_lane_rows)
        .groupBy("symbol")
        .agg(expr(f"shiftleft(1L, int(log2(max(count) / {max_lane_rows}))) AS parts"))
    )
    return trades.join(broadcast_if_small(skewed_symbols), "symbol", "left").selectExpr(
        *trades.columns,
        "parts IS NOT NULL AS busy",
        f"{max_span_micros} DIV least(coalesce(parts, 1), {max_splits}) AS length",
    )


def _partial_aggregates(
    name: str,
    frame: WindowSpec,
    oldest: Callable = first,
    counts: str = "true",
    of: str = "",
) -> dict[str, Column]:
    """Aggregate each `<of><field>` column as `<name><field>` over frame rows matching the `counts` filter."""
    agg_fns = {"open": lambda col: oldest(col, ignorenulls=True), **MERGE_AGGREGATES}
    return {
        f"{name}{field}": agg_fn(expr(f"IF({counts}, {of}{field}, NULL)")).over(frame)
        for field, agg_fn in agg_fns.items()
    }


def _preceding_spans_window(window: int, *keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("span").rangeBetween(1 - window, -1)


def _assign_lanes(trades: DataFrame, window: int, period: int) -> DataFrame:
    """Replicate rows to each `lane` that needs them; a lane's ID is the start of its first span.

    For a busy symbol, the complete spans that precede a span are in other lanes. They are
    pre-aggregated into a summary row (`stand_in`): a one-microsecond span placed immediately before
    that span, where no other window includes it.
    """

    def compute_lane_id(instant_sql: str) -> Column:
        window_offset_sql = f"IF(busy, pmod({SPAN_START_EXPR}, {window}), 0)"
        return expr(
            f"{instant_sql} - pmod({instant_sql}, {period}) + {window_offset_sql}"
        )

    summary_rows = (
        _fill_implied_columns(trades.filter("busy"))
        .groupBy("symbol", compute_lane_id("instant").alias("lane"), "span")
        .agg(
            expr(
                "min_by(open, struct(instant, id)) FILTER (WHERE id IS NOT NULL) AS open"
            ),
            *(agg_fn(field).alias(field) for field, agg_fn in MERGE_AGGREGATES.items()),
        )
        .withColumns(_partial_aggregates("", _preceding_spans_window(window, "symbol")))
        .withColumns({"instant": F.col("span") - 1, "length": lit(1), "id": lit(0)})
    )
    lane_ids = array_distinct(
        array(compute_lane_id("instant"), compute_lane_id(f"instant + {window}"))
    )
    return (
        trades.withColumn("lane", explode(lane_ids))
        .unionByName(summary_rows, allowMissingColumns=True)
        .select(
            *IMPLIED_COLUMN_EXPRS,
            "trades",
            "length",
            *LANE_KEY,
            "close",
            "volume",
            "id",
            "instant",
        )
    )


def _moments(partitioned_trades: DataFrame) -> DataFrame:
    """Aggregate to one row per lane and timestamp, so that an auction's trades sort as a single row."""
    is_summary_row = expr("length = 1 AS stand_in")
    grouped = _fill_implied_columns(partitioned_trades).groupBy(
        *LANE_KEY, "span", "instant", is_summary_row
    )
    return grouped.agg(
        min_by("open", "id").alias("open"),
        max_by("close", "id").alias("close"),
        *(agg_fn(field).alias(field) for field, agg_fn in MERGE_AGGREGATES.items()),
    )


def trailing_stats(
    trades: DataFrame, seconds: int = DAY, span: int = HOUR, span_rows: int = SPAN_ROWS
) -> DataFrame:
    """Compute OHLC, VWAP, trade count and volume over the `seconds` up to and including each trade time.

    `span` is the maximum span length and must evenly divide `seconds`. Neither it nor `span_rows`
    affects the result.
    """
    if not 0 < span <= seconds or seconds % span:
        raise ValueError(f"a span of {span} s does not divide a window of {seconds} s")
    window_micros = seconds * MICROS_PER_SECOND
    period_micros = WINDOWS_PER_PERIOD * window_micros
    estimated_rows = estimate_row_count(trades)
    max_lane_rows = _max_lane_rows(trades.sparkSession, estimated_rows, span_rows)
    compacted = materialize(_compact_trades(trades))
    compacted = _with_span_length(
        compacted, span * MICROS_PER_SECOND, period_micros, max_lane_rows
    )
    # A task buffers each trade up to four times: once for the per-timestamp aggregation, twice for
    # the tails, and once for the heads.
    partitioned_trades = spread(
        _assign_lanes(compacted, window_micros, period_micros),
        *LANE_KEY,
        size=4 * estimated_rows,
    )

    # Emit two events per timestamp: one when it enters the window, and one a window later on exit.
    events = _moments(partitioned_trades).withColumn(
        "enters", explode(lit([False, True]))
    )
    event_offset = expr(f"IF(enters, 0, {window_micros})")
    events = events.withColumns(
        {name: F.col(name) + event_offset for name in ("span", "instant")}
    )
    span_window = Window.partitionBy(*LANE_KEY, "span")
    running_window = span_window.rowsBetween(Window.unboundedPreceding, 0)
    tail_window = running_window.orderBy(desc("instant"), desc("enters"))
    middle_window = _preceding_spans_window(window_micros, *LANE_KEY)

    def build_total_sql(field: str) -> str:
        return (
            f"(coalesce(tail_{field}, 0) + coalesce(middle_{field}, 0) + head_{field})"
        )

    return (
        events.withColumns(
            _partial_aggregates("tail_", tail_window, oldest=last, counts="NOT enters")
        )
        .filter("enters")
        .withColumns(_partial_aggregates("head_", running_window.orderBy("instant")))
        .withColumn(
            "ends_span", lead("span").over(span_window.orderBy("instant")).isNull()
        )
        .withColumns(
            _partial_aggregates(
                "middle_", middle_window, counts="ends_span", of="head_"
            )
        )
        .filter("span >= lane AND NOT stand_in")
        .selectExpr(
            "symbol",
            "timestamp_micros(instant) AS time",
            "coalesce(tail_open, middle_open, head_open) AS open",
            "greatest(tail_high, middle_high, head_high) AS high",
            "least(tail_low, middle_low, head_low) AS low",
            "close",
            f"{build_total_sql('value')} / {build_total_sql('volume')} AS vwap",
            f"{build_total_sql('trades')} AS trades",
            f"{build_total_sql('volume')} AS volume",
        )
    )
