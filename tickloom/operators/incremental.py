"""Prepare newly fetched bars for incremental updates of the stored bars."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    expr,
    lit,
    median,
    min_by,
    rint,
    when,
)

from tickloom.conventions import BAR_KEY, HISTORY_START, PRICE_FIELDS
from tickloom.functions.clock import trading_date
from tickloom.functions.numeric import compare_percent_change, nan_to_null
from tickloom.operators.bars import is_complete
from tickloom.operators.quality import first_failed_check
from tickloom.relational.keys import latest_per_key

# Price sources in descending priority, and the divisors that convert to the stored price unit.
SOURCE_PRIORITY = ("VCI", "KBS", "VND")
PRICE_SCALES = {"VND": 1000}
DEFAULT_SOURCE = "KBS"

# Each refresh refetches the last week to pick up corrections.
OVERLAP_DAYS = 7


def normalize_fetched_bars(
    fetches: DataFrame, scales: Mapping[str, float] = PRICE_SCALES
) -> DataFrame:
    """Keep the latest fetch per symbol and trading date, rescale prices and convert NaN to null."""
    scale = lit(1)
    for source, divisor in scales.items():
        scale = when(col("source") == source, divisor).otherwise(scale)
    prices = {name: nan_to_null(name) / scale for name in PRICE_FIELDS}
    return latest_per_key(
        fetches.withColumns({"time": trading_date("time"), **prices}), BAR_KEY
    )


def select_preferred_source(
    fetches: DataFrame, priority: Sequence[str] = SOURCE_PRIORITY
) -> DataFrame:
    """Keep each symbol's rows from the highest-priority source that has data for it.

    Providers adjust prices differently, so sources are never mixed within a symbol's history.
    """
    candidates = fetches.filter(col("source").isin(*priority))
    source_rank = array_position(lit(list(priority)), col("source"))
    preferred = candidates.groupBy("symbol").agg(
        min_by("source", source_rank).alias("source")
    )
    return candidates.join(preferred, ["symbol", "source"], "left_semi")


def validate_fetched_bars(
    fetches: DataFrame, priority: Sequence[str] = SOURCE_PRIORITY
) -> DataFrame:
    """Return each symbol's bars from its preferred source, with a `reason` on invalid rows."""
    checks = {
        "missing value": ~is_complete(),
        "high below low": expr("high < low"),
        "negative volume": expr("volume < 0"),
    }
    return normalize_fetched_bars(
        select_preferred_source(fetches, priority)
    ).withColumn("reason", first_failed_check(checks))


def get_refresh_start_date(
    stored: DataFrame,
    overlap_days: int = OVERLAP_DAYS,
    first_date: date = HISTORY_START,
) -> date:
    """Return the first date to refetch, or `first_date` if nothing is stored."""
    latest = stored.agg(F.max("time")).first()[0]
    return first_date if latest is None else latest - timedelta(days=overlap_days)


def filter_to_refresh_window(
    fetched: DataFrame,
    stored: DataFrame,
    overlap_days: int = OVERLAP_DAYS,
    first_date: date = HISTORY_START,
    per_symbol: bool = False,
) -> DataFrame:
    """Keep the fetched bars on or after the refresh start date.

    By default, all symbols share one cutoff. With `per_symbol`, each has its own, so that a new
    or long-failing symbol is backfilled.
    """
    if not per_symbol:
        return fetched.filter(
            col("time") >= get_refresh_start_date(stored, overlap_days, first_date)
        )
    cutoffs = stored.groupBy("symbol").agg(
        date_sub(F.max("time"), overlap_days).alias("_start")
    )
    in_window = col("time") >= coalesce("_start", lit(first_date))
    return fetched.join(cutoffs, "symbol", "left").filter(in_window).drop("_start")


def detect_restated_symbols(
    fetched: DataFrame, stored: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Flag restated symbols by comparing fetched and stored closes on the same dates.

    A split or dividend adjusts the entire price history, which a one-week overlap cannot repair,
    so a symbol whose closes changed by more than `tolerance` needs a full reload.
    """
    new_closes = fetched.filter("close > 0").selectExpr(
        *BAR_KEY, "source", "close AS fetched"
    )
    old_closes = stored.filter("close > 0").selectExpr(*BAR_KEY, "close AS stored")
    vs_upper, vs_lower = (
        compare_percent_change("fetched", "stored", scale * tolerance)
        for scale in (100, -100)
    )
    is_changed = (vs_upper > 0) | (vs_lower < 0)
    return (
        new_closes.join(old_closes, list(BAR_KEY))
        .groupBy("symbol", "source")
        .agg(
            count("*").alias("overlap_bars"),
            count_if(is_changed).alias("changed_bars"),
            expr("max(abs(fetched / stored - 1))").alias("max_change"),
        )
        .withColumn("needs_reload", col("changed_bars") > 0)
    )


def restatement_factors(
    fetched: DataFrame, stored: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Compute adjustment factors for symbols where any close changed by more than `tolerance`.

    Fetched-to-stored ratios are compared at nine decimal places. `factor` is the median ratio,
    and `seq` is the sequence number of the latest fetch.
    """
    old_closes = stored.filter("close > 0").selectExpr(*BAR_KEY, "close AS stored")
    ratio = expr("close / stored")
    return (
        fetched.filter("close > 0")
        .join(old_closes, list(BAR_KEY))
        .groupBy("symbol")
        .agg(
            F.max("seq").alias("seq"),
            median(ratio).alias("factor"),
            F.max(F.abs(rint(ratio * 1e9) - 1e9)).alias("distance"),
        )
        .filter(col("distance") > round(tolerance * 1e9))
        .drop("distance")
    )


def filter_overlapping_bars(stored: DataFrame, fetches: DataFrame) -> DataFrame:
    """Keep stored bars from the earliest fetched date onward, so the scan can skip older files."""
    return stored.filter(
        col("time") >= fetches.agg(trading_date(F.min("time"))).scalar()
    )
