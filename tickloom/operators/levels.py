"""Support and resistance levels: pivot points and volume profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickloom.functions.numeric import total
from tickloom.functions.rolling import Rolling
from tickloom.operators.bars import roll_up, with_returns
from tickloom.operators.distributions import with_equal_width_bins
from tickloom.relational.portions import spread


def pivot_points(
    bars: DataFrame, anchors: Sequence[str] = ("D", "W", "M")
) -> DataFrame:
    """Compute traditional pivot, resistance and support levels per symbol, anchor and period.

    Levels come from the symbol's previous period with bars, so they are null for its first period.
    """
    w = Rolling(("symbol", "anchor"), "period_start")
    high = w.lag("high")
    low = w.lag("low")
    close = w.lag("close")
    pivot = f"(({high} + {low} + {close}) / 3)"
    price_range = f"({high} - {low})"
    levels = {
        "pivot_point": pivot,
        "r1": f"2 * {pivot} - {low}",
        "r2": f"{pivot} + {price_range}",
        "r3": f"2 * {pivot} - {low} + {price_range}",
        "s1": f"2 * {pivot} - {high}",
        "s2": f"{pivot} - {price_range}",
        "s3": f"2 * {pivot} - {high} - {price_range}",
    }
    # Repartition by symbol so the aggregation and the window share a single shuffle.
    periods = roll_up(spread(bars, "symbol"), dict(zip(anchors, anchors)), "anchor")
    return w.select(periods, levels, ["symbol", "anchor", "period_start"])


def volume_profile(bars: DataFrame, num_bins: int = 10) -> DataFrame:
    """Sum each symbol's up, down and total volume in `num_bins` equal-width close price bins."""
    binned = with_equal_width_bins(
        with_returns(bars), "close", num_bins, ("price_from", "price_to")
    )
    return binned.groupBy("symbol", "bin", "price_from", "price_to").agg(
        total("volume", col("price_change") > 0).alias("up_volume"),
        total("volume", col("price_change") < 0).alias("down_volume"),
        total("volume").alias("total_volume"),
    )
