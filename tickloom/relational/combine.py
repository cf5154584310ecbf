"""Joins, set operations and reshaping shared by the analyses.

Listings and baskets grow with the market, so joins with them have no broadcast hint: Spark
broadcasts them when their measured size allows it, and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnull, last, lit, struct, when

from tickloom.session import materialize

# Tens of megabytes, assuming rows with a key and a few numeric columns.
MAX_BROADCAST_ROWS = 250_000


def broadcast_if_small(
    agg_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize an aggregate and add a broadcast hint if it has at most `max_rows` rows.

    Spark cannot estimate the size of an aggregate in advance, and would shuffle the other side
    of the join before finding out.
    """
    agg_df = materialize(agg_df)
    return broadcast(agg_df) if agg_df.count() <= max_rows else agg_df


def prepare_for_skew_join(agg_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate for a join whose other side may be skewed on the join key.

    Spark splits a skewed partition across tasks only if both sides come directly from a
    shuffle, which is not the case for an aggregate already partitioned by the join key.
    """
    return agg_df.hint("rebalance")


def union_sources(
    sources: Mapping[str, DataFrame], source_col: str = "source"
) -> DataFrame:
    """Union DataFrames by column name, tagging rows by source; missing columns are null."""
    tagged_dfs = (df.withColumn(source_col, lit(name)) for name, df in sources.items())
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_dfs)


def filter_by_symbols(df: DataFrame, symbols_df: DataFrame) -> DataFrame:
    """Return the rows whose symbol is in `symbols_df`, such as a basket or a watchlist."""
    return df.join(symbols_df.select("symbol"), "symbol", "left_semi").select(
        df.columns
    )


def anti_join(df: DataFrame, exclude_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in `exclude_df`."""
    return df.join(
        prepare_for_skew_join(exclude_df.select(key).distinct()), key, "left_anti"
    ).select(df.columns)


def except_symbols(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the distinct symbols that are in `left_df` but not in `right_df`."""
    return (
        left_df.select("symbol")
        .distinct()
        .subtract(right_df.select("symbol").distinct())
    )


def join_metrics(
    ranking_df: DataFrame,
    metrics_df: DataFrame,
    key: str = "symbol",
    metrics_key: str = "symbol",
) -> DataFrame:
    """Inner join metrics onto a ranking, dropping entries that have no metrics."""
    return ranking_df.join(metrics_df.withColumnRenamed(metrics_key, key), key)


def full_outer_join_all(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join DataFrames that are each unique on `keys`."""
    return reduce(lambda a, b: a.join(b, list(keys), "full"), dfs)


def as_of_join(
    df: DataFrame, facts_df: DataFrame, on: str, key: str = "symbol"
) -> DataFrame:
    """Join each row to the latest fact for its key dated on or before it.

    Both sides must have the date column `on` and one row per key and date. They are unioned into
    one timeline and the facts are forward-filled, which avoids a range join.
    """
    fact_cols = [name for name in facts_df.columns if name not in (key, on)]
    timeline_df = df.unionByName(
        facts_df.select(key, on, struct(*fact_cols).alias("_fact")),
        allowMissingColumns=True,
    ).withColumn("_asks", isnull("_fact"))
    fill_window = (
        Window.partitionBy(key)
        .orderBy(on, "_asks")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline_df.withColumn(
            "_fact", last("_fact", ignorenulls=True).over(fill_window)
        )
        .filter("_asks")
        .select(*df.columns, "_fact.*")
    )


def unpivot_to_long(
    df: DataFrame,
    id_cols: Sequence[str],
    variable_col: str = "period",
    value_col: str = "value",
) -> DataFrame:
    """Unpivot all columns except `id_cols`, e.g. for a report with one column per period."""
    return df.unpivot(list(id_cols), None, variable_col, value_col)


def pivot_to_wide(
    df: DataFrame,
    index_cols: Sequence[str],
    pivot_col: str,
    pivot_values: Sequence,
    value_col: str = "value",
    also: Sequence[Column] = (),
) -> DataFrame:
    """Pivot to one column per entry in `pivot_values`, summing `value_col` within each cell.

    The pivot values are explicit so that the output schema does not depend on the data. `also`
    lists additional aggregates to compute for each output row.
    """
    sum_exprs = (
        F.sum(when(col(pivot_col) == value, col(value_col))) for value in pivot_values
    )
    aliased_exprs = (
        expr.alias(str(name)) for expr, name in zip(sum_exprs, pivot_values)
    )
    return df.groupBy(*index_cols).agg(*aliased_exprs, *also)
