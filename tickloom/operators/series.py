"""Economic, commodity and valuation time series.

After revisions are deduplicated, a series has one value per date, which bounds the size of its
window partition.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    first,
    max_by,
    min_by,
    stddev_samp,
    when,
)

from tickloom.functions.numeric import to_column, exceeds
from tickloom.functions.rolling import Rolling
from tickloom.relational.keys import latest_per_key

SERIES_KEY = ("group_name", "name")
NAV_GROUP = "nav"
VALUATION_GROUPS = ("pe", "pb")

# Annual CPI growth thresholds, in percent. Inflation that exceeds neither is low.
INFLATION_LEVELS = {"moderate": 3, "high": 5}


def get_latest_revisions(series: DataFrame) -> DataFrame:
    """Return the latest revision per series and date, dropping dates whose latest value is null."""
    return latest_per_key(series, [*SERIES_KEY, "report_time"]).filter(
        "value IS NOT NULL"
    )


def valuation_regime(
    observations: DataFrame, low: float = 0.8, high: float = 1.2
) -> DataFrame:
    """Classify each series' latest value as "cheap", "fair" or "dear" against its historical mean."""
    w = Rolling(SERIES_KEY, "report_time")
    window_exprs = {
        "latest": w.overall("last(value)"),
        "min_value": w.overall("min(value)"),
        "max_value": w.overall("max(value)"),
    }
    mean_rank_sql = "count_if(value < latest) + (count_if(value = latest) + 1) / 2"
    summary = (
        w.select(observations, window_exprs)
        .groupBy(*SERIES_KEY)
        .agg(
            F.max("report_time").alias("latest_time"),
            expr("min(report_time) FILTER (WHERE value = min_value)").alias("min_time"),
            expr("min(report_time) FILTER (WHERE value = max_value)").alias("max_time"),
            first("latest").alias("latest"),
            avg("value").alias("mean_value"),
            stddev_samp("value").alias("stdev"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            expr(f"100 * ({mean_rank_sql}) / count(*)").alias("percentile"),
        )
    )
    mean = col("mean_value")
    regime = (
        when(exceeds(mean * low, "latest"), "cheap")
        .when(exceeds("latest", mean * high), "dear")
        .otherwise("fair")
    )
    return summary.withColumn("regime", regime)


def latest_vs_trend(observations: DataFrame, length: int = 12) -> DataFrame:
    """Compare each series' latest value with its previous value, recent mean and historical range."""
    w = Rolling(SERIES_KEY, "report_time DESC")
    ranked = w.select(
        observations, {"age": w.row_number(), "step": f"value - {w.lag('value', -1)}"}
    )
    summary = ranked.groupBy(*SERIES_KEY).agg(
        F.max("report_time").alias("latest_time"),
        min_by("value", "age").alias("latest"),
        min_by("step", "age").alias("change"),
        expr(f"avg(value) FILTER (WHERE age <= {length})").alias("trend_mean"),
        F.min("value").alias("least"),
        F.max("value").alias("most"),
        expr("count_if(step > 0)").alias("ups"),
        expr("count_if(step < 0)").alias("downs"),
    )
    return summary.select(
        *SERIES_KEY,
        "latest_time",
        "latest",
        "change",
        "trend_mean",
        expr("try_divide(100 * (latest - least), most - least)").alias(
            "range_position"
        ),
        exceeds("latest", "trend_mean").alias("above_trend"),
        "ups",
        "downs",
    )


def level_label(
    value: Column | str, thresholds: Mapping[str, float], otherwise: str
) -> Column:
    """Return the label of the highest threshold that a value exceeds, such as "high" inflation."""
    value = to_column(value)
    label = when(value.isNull(), None)
    for name, threshold in sorted(thresholds.items(), key=lambda item: -item[1]):
        label = label.when(value > threshold, name)
    return label.otherwise(otherwise)


def latest_levels(
    observations: DataFrame, thresholds: Mapping[str, float], otherwise: str
) -> DataFrame:
    """Return each series' latest value, that value's `level_label`, and the historical mean."""
    summary = observations.groupBy(*SERIES_KEY).agg(
        F.max("report_time").alias("latest_time"),
        max_by("value", "report_time").alias("latest"),
        avg("value").alias("mean_value"),
    )
    return summary.withColumn("level", level_label("latest", thresholds, otherwise))
