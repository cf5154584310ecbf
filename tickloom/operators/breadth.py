"""Market breadth: the share of stocks that close above their own moving averages.

Breadth measures participation in an index move; a rally driven by few stocks is fragile. The
computation shuffles once by symbol for the moving averages, then counts by date. The counts are
partially aggregated map-side, so the second shuffle moves only one row per date and task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    year,
)

from tickloom.conventions import BREADTH_LENGTHS, REPORT_START
from tickloom.functions.numeric import correlation, combine_fixed_point, percent_of
from tickloom.functions.rolling import Rolling


def with_moving_averages(
    bars: DataFrame, lengths: Sequence[int] = BREADTH_LENGTHS
) -> DataFrame:
    """Add `maN`, the mean of the last N closes if all exist, and the flag `above_maN`.

    The comparison is strict and uses exact arithmetic, so a flat price is never above its average.
    """
    w = Rolling()
    means = {
        f"ma{n}": f"{combine_fixed_point(w.exact_total('close', n))} / {n}e6"
        for n in lengths
    }
    flags = {
        f"above_ma{n}": f"({w.exact_lead('close', 1, n)} > 0) <=> true" for n in lengths
    }
    return w.select(bars, means | flags)


def percent_above(above_col: str, valid_col: str) -> Column:
    """Return the percentage of stocks with a valid average that are above it; 0 if none has one."""
    return coalesce(percent_of(above_col, valid_col), lit(0.0))


def daily_breadth(
    bars: DataFrame, lengths: Sequence[int] = BREADTH_LENGTHS, by: Sequence[str] = ()
) -> DataFrame:
    """Compute total, valid and above-average stock counts and percentages per date and `by`."""
    counts = (
        with_moving_averages(bars, lengths)
        .groupBy("time", *by)
        .agg(
            count("*").alias("total_stocks"),
            *(count(f"ma{n}").alias(f"valid_ma{n}") for n in lengths),
            *(count_if(f"above_ma{n}").alias(f"gt_ma{n}") for n in lengths),
        )
    )
    percentages = {
        f"pct_ma{n}": percent_above(f"gt_ma{n}", f"valid_ma{n}") for n in lengths
    }
    return counts.withColumns(percentages)


def join_index_close(
    breadth: DataFrame, index: DataFrame, start: date = REPORT_START
) -> DataFrame:
    """Inner-join the index close to breadth by date, keeping dates on or after `start`.

    The index has one row per date, so it is safe to broadcast. The date filter is applied only
    here so that earlier bars still contribute to the moving averages.
    """
    return broadcast(index).join(breadth, "time").filter(col("time") >= start)


def select_chart_series(breadth: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Select the index close and the breadth series of the given lengths for a chart."""
    return breadth.select("time", "index_close", *(f"pct_ma{n}" for n in lengths))


def unpivot_by_ma_length(
    breadth: DataFrame, id_cols: Sequence[str], lengths: Sequence[int] = BREADTH_LENGTHS
) -> DataFrame:
    """Unpivot breadth counts from wide to long format, with one row per `ma_length`."""
    stack_args = ", ".join(f"{n}, total_stocks, valid_ma{n}, gt_ma{n}" for n in lengths)
    stack_expr = f"stack({len(lengths)}, {stack_args}) AS (ma_length, total_stocks, valid, above)"
    return breadth.selectExpr(*id_cols, stack_expr).withColumn(
        "pct_above", percent_above("above", "valid")
    )


def index_correlation(
    breadth: DataFrame, lengths: Sequence[int] = BREADTH_LENGTHS
) -> DataFrame:
    """Correlate breadth with the index per year and length, given `join_index_close` output."""
    return (
        unpivot_by_ma_length(breadth, ["time", "index_close"], lengths)
        .filter("valid > 0 AND index_close IS NOT NULL")
        .groupBy(year("time").alias("year"), "ma_length")
        .agg(
            count("*").alias("sessions"),
            avg("pct_above").alias("mean_breadth"),
            correlation("pct_above", "index_close").alias("correlation"),
        )
    )
