"""Data quality checks and missing-value handling for stored bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.conventions import BAR_KEY
from tickloom.operators import incremental, quality
from tickloom.operators.bars import is_complete
from tickloom.sources.tables import read_table, read_tables


def restated_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect symbols that need a full reload because their fetched and stored closes differ."""
    bars, fetches = read_tables(spark, data_dir, "bars", "bar_fetches")
    fetched_bars = incremental.normalize_fetched_bars(
        incremental.select_preferred_source(fetches)
    )
    return incremental.detect_restated_symbols(
        fetched_bars, incremental.filter_overlapping_bars(bars, fetches)
    )


def store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each symbol's coverage, gaps, missing sessions and staleness."""
    return quality.audit_store(read_table(spark, data_dir, "bars"))


def bar_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each symbol's invalid bars by error type, and report whether it passes validation."""
    return quality.validate_bars(read_table(spark, data_dir, "bars"))


def bar_fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forward-filled bars with a mean-imputed close and a flag marking complete rows."""
    bars = read_table(spark, data_dir, "bars")
    flagged_bars = bars.withColumns(
        {"close_or_mean": col("close"), "complete": is_complete()}
    )
    return quality.fill_missing(
        quality.fill_missing(flagged_bars, "forward"), "mean", ["close_or_mean"]
    )


def bar_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closes that are IQR or z-score outliers within their symbol's history."""
    closes = read_table(spark, data_dir, "bars").select(*BAR_KEY, "close")
    return quality.flag_outliers(closes).filter("iqr_outlier OR z_outlier")


def bar_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, min, max and null rate of each value column per symbol."""
    return quality.profile(read_table(spark, data_dir, "bars"))
