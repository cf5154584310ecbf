"""Summary statistics for histograms, box plots and fan charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, first

from tickloom.conventions import TIE_TOLERANCE
from tickloom.functions.numeric import exceeds
from tickloom.functions.rolling import Rolling, double
from tickloom.relational.combine import broadcast_if_small
from tickloom.relational.ordered import exact_quantiles


def with_equal_width_bins(
    bars: DataFrame,
    value_col: str,
    bins: int,
    edges: tuple[str, str],
    min_range: float = 0.0,
) -> DataFrame:
    """Add each value's equal-width `bin` within its symbol's range, and the bin's `edges` columns.

    The maximum falls in the last bin. A range below `min_range` collapses to a single bin.
    """
    w = Rolling()
    min_value = w.overall(f"min({value_col})")
    span = f"({w.overall(f'max({value_col})')} - {min_value})"
    raw_index = f"least(floor({bins} * ({value_col} - {min_value}) / {span} + {double(TIE_TOLERANCE)}), {bins - 1})"
    bin_index = (
        f"CAST(IF({span} > 0 AND {span} >= {double(min_range)}, {raw_index}, 0) AS INT)"
    )
    start, end = (
        f"{min_value} + ({bin_index} + {offset}) * {span} / {bins}" for offset in (0, 1)
    )
    return w.select(bars, {"bin": bin_index, edges[0]: start, edges[1]: end})


def histogram(
    bars: DataFrame,
    value_col: str,
    bins: int = 50,
    edges: tuple[str, str] = ("bin_from", "bin_to"),
) -> DataFrame:
    """Count each symbol's non-null values in equal-width bins; empty bins are omitted."""
    binned = with_equal_width_bins(
        bars.dropna(subset=value_col), value_col, bins, edges, min_range=1e-12
    )
    return binned.groupBy("symbol", "bin", *edges).count()


def box_stats(
    df: DataFrame, value_col: str, by: Sequence[str], whisker: float = 1.5
) -> DataFrame:
    """Compute each group's five-number summary and count the outliers beyond its whiskers."""
    quartiles = exact_quantiles(
        df, value_col, by, {"q1": 0.25, "median": 0.5, "q3": 0.75}
    )
    whisker_length = (col("q3") - col("q1")) * whisker
    is_outlier = exceeds(col("q1") - whisker_length, value_col) | exceeds(
        value_col, col("q3") + whisker_length
    )
    return (
        df.select(*by, value_col)
        .join(broadcast_if_small(quartiles), list(by))
        .groupBy(*by, "observations")
        .agg(
            count_if(is_outlier).alias("outliers"),
            F.min(value_col).alias("minimum"),
            *(first(name).alias(name) for name in ("q1", "median", "q3")),
            F.max(value_col).alias("maximum"),
        )
    )


def percentile_bands(
    paths: DataFrame,
    value_col: str = "value",
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
) -> DataFrame:
    """Compute the path count and exact percentiles of the path values at each `step`."""
    bands = exact_quantiles(
        paths, value_col, ["step"], {f"p{p}": p / 100 for p in percentiles}
    )
    return bands.withColumnRenamed("observations", "paths")
