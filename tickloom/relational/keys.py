"""Top-N selection, deduplication, upserts and pagination.

The per-key selections filter on `row_number`. Spark runs such a filter as a window group limit
both before and after the shuffle, so even for a skewed key that holds a third of the table,
each task shuffles only its top rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, lit, pmod, row_number, xxhash64

SortOrder = Sequence[Column | str]

# Spark applies a group limit before the shuffle only up to this rank.
GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
NUM_SALT_BUCKETS = 1024


def top_n(
    df: DataFrame,
    order: SortOrder,
    n: int,
    keys: Sequence[str] = (),
    rank: str = "rank",
) -> DataFrame:
    """Return the first `n` rows in `order`, overall or per key, ranked from 1."""
    if not keys:
        return (
            df.orderBy(*order).limit(n).withColumn(rank, _row_number_per_key([], order))
        )
    if n > 1 and n > int(df.sparkSession.conf.get(GROUP_LIMIT_SETTING)):
        salt = pmod(xxhash64(*df.columns), NUM_SALT_BUCKETS)
        df = df.withColumn(rank, _row_number_per_key([*keys, salt], order)).filter(
            f"{rank} <= {n}"
        )
    return df.withColumn(rank, _row_number_per_key(keys, order)).filter(
        f"{rank} <= {n}"
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: SortOrder = ("seq",)
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row in `order` (by default, arrival order)."""
    return top_n(df, order, 1, keys, "_place").drop("_place")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], by: Sequence[str] = ("seq",)
) -> DataFrame:
    """Deduplicate on `keys`, keeping the row with the greatest `by` (by default, last to arrive)."""
    return first_per_key(df, keys, [desc(name) for name in by])


def upsert(
    existing_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    prefer: SortOrder = (),
) -> DataFrame:
    """Upsert `updates_df` into `existing_df`, replacing matching rows in full.

    Without `prefer`, `updates_df` must be unique on `keys`, and a small batch avoids shuffling
    `existing_df`. With it, the first row per key in that order is kept, and ties go to the update.
    """
    updates_df = updates_df.select(existing_df.columns)
    if not prefer:
        return updates_df.unionByName(
            existing_df.join(updates_df.select(*keys), list(keys), "left_anti")
        )
    combined_df = updates_df.withColumn("_age", lit(0)).unionByName(
        existing_df.withColumn("_age", lit(1))
    )
    return first_per_key(combined_df, keys, [*prefer, "_age"]).drop("_age")


def page(df: DataFrame, order: SortOrder, page_size: int, number: int = 1) -> DataFrame:
    """Return one page of rows sorted by `order`. Page numbers start at 1."""
    if number < 1:
        raise ValueError(f"pages count from 1, not {number}")
    return df.orderBy(*order).offset((number - 1) * page_size).limit(page_size)


def _row_number_per_key(keys: Sequence[Column | str], order: SortOrder) -> Column:
    return row_number().over(Window.partitionBy(*keys).orderBy(*order))
