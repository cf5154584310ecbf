"""Order-dependent calculations for groups that may be too large for one task.

A window partitioned by key sends all of a key's rows to a single task. These functions split
each group into ordered buckets, process the buckets in parallel, and pass only one or two rows
per bucket through a window over the whole key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    count,
    expr,
    floor,
    lag,
    lead,
    monotonically_increasing_id,
    percentile_approx,
    spark_partition_id,
)

from tickloom.relational.combine import broadcast_if_small, prepare_for_skew_join
from tickloom.relational.keys import SortOrder
from tickloom.session import materialize

# Ranking buckets values on an asinh scale: this many per unit near zero, per factor of e far from it.
RANK_BUCKETS = 256

# The sketch that brackets exact quantiles has a relative rank error of 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2000


def with_running_total(
    df: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    order: SortOrder,
    bucket: Column,
    grand_total_col: str | None = None,
) -> DataFrame:
    """Add the cumulative sum of `value` per key, and optionally the key's grand total.

    Keys must be non-null, and `bucket` must be non-decreasing along `order`.
    """
    df = df.withColumn("_bucket", bucket)
    bucket_keys = [*keys, "_bucket"]
    key_window = Window.partitionBy(*keys)
    sum_exprs = {
        "_offset": F.sum("_size").over(key_window.orderBy("_bucket")) - col("_size")
    }
    if grand_total_col:
        sum_exprs[grand_total_col] = F.sum("_size").over(key_window)
    offsets_df = (
        df.groupBy(*bucket_keys)
        .agg(F.sum(value).alias("_size"))
        .withColumns(sum_exprs)
        .drop("_size")
    )
    bucket_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.withColumn(name, F.sum(value).over(bucket_window))
        .join(offsets_df, bucket_keys)
        .withColumn(name, col(name) + col("_offset"))
        .drop("_bucket", "_offset")
    )


def with_range_partition_id(df: DataFrame, name: str, order: SortOrder) -> DataFrame:
    """Sort into range partitions of similar size despite skew, adding the partition ID as `name`."""
    partitioned_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return partitioned_df.withColumn(name, spark_partition_id())


def with_row_numbers(
    df: DataFrame, name: str, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Add 1-based row numbers in `order`, per key or globally if there are no keys.

    Rows are sorted once into range partitions of similar size and numbered within each. The numbers
    are then offset by the key's row count in preceding partitions. Keys must be non-null.
    """
    bucketed_df = with_range_partition_id(df, "_bucket", [*keys, *order])
    indexed_df = materialize(
        bucketed_df.withColumn("_place", monotonically_increasing_id())
    )
    bucket_keys = [*keys, "_bucket"]
    preceding_count = F.sum("_size").over(
        Window.partitionBy(*keys).orderBy("_bucket")
    ) - col("_size")
    offsets_df = (
        indexed_df.groupBy(*bucket_keys)
        .agg(count("*").alias("_size"), F.min("_place").alias("_first"))
        .select(*bucket_keys, (preceding_count + 1 - col("_first")).alias("_shift"))
    )
    joined_df = indexed_df.join(broadcast_if_small(offsets_df), bucket_keys)
    return joined_df.select(*df.columns, expr("_place + _shift").alias(name))


def with_lag(
    df: DataFrame, name: str, value: Column, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Add `value` from the previous row with the same key. `order` must have no ties.

    The buckets are range partitions of similar size, even on skewed data. Spark samples their
    boundaries, so they are checkpointed; a retried task might otherwise see different ones.
    """
    bucketed_df = with_range_partition_id(df, "_bucket", [*keys, *order])
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    flagged_df = materialize(bucketed_df).withColumns(
        {
            name: lag(value).over(bucket_window),
            "_opens": lag("_bucket").over(bucket_window).isNull(),
            "_closes": lead("_bucket").over(bucket_window).isNull(),
        }
    )
    key_window = Window.partitionBy(*keys).orderBy(*order)
    boundary_df = flagged_df.filter("_opens OR _closes").withColumn(
        name, lag(value).over(key_window)
    )
    result_df = flagged_df.filter("NOT _opens").unionByName(
        boundary_df.filter("_opens")
    )
    return result_df.drop("_bucket", "_opens", "_closes")


def with_group_total(
    df: DataFrame, name: str, value: Column, keys: Sequence[str]
) -> DataFrame:
    """Add the sum of `value` per key, using a join so that Spark can split skewed partitions."""
    return df.join(
        prepare_for_skew_join(df.groupBy(*keys).agg(F.sum(value).alias(name))),
        list(keys),
    )


def with_rank_counts(
    df: DataFrame, value: Column, keys: Sequence[str] = ()
) -> DataFrame:
    """Add the counts of `lower`, `equal` and all non-null (`ranked`) values in each row's group.

    Every kind of rank can be derived from these three. They are null where `value` is null.
    """
    df = df.withColumn("_value", value)
    counts_df = (
        df.dropna(subset="_value")
        .groupBy(*keys, "_value")
        .agg(count("*").alias("equal"))
    )
    bucket = floor(asinh("_value") * RANK_BUCKETS)
    ranks_df = with_running_total(
        counts_df, "lower", col("equal"), keys, ["_value"], bucket, "ranked"
    )
    ranks_df = ranks_df.withColumn("lower", expr("lower - equal"))
    non_null_df = df.join(ranks_df, [*keys, "_value"])
    result_df = non_null_df.unionByName(
        df.filter("_value IS NULL"), allowMissingColumns=True
    )
    return result_df.drop("_value")


def percentile_rank(
    df: DataFrame, value_col: str, keys: Sequence[str] = (), name: str = "percentile"
) -> DataFrame:
    """Add the percentile rank, 100 * rank / count. Tied values get their average rank."""
    ranked_df = with_rank_counts(df, col(value_col), keys)
    mean_rank = "lower + (equal + 1) / 2"
    return ranked_df.select(
        *df.columns, expr(f"100 * ({mean_rank}) / ranked").alias(name)
    )


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Return the number of `observations` and exact, linearly interpolated quantiles per key.

    Spark's `percentile` holds every distinct value of a group in one task's memory. Here a
    mergeable sketch first brackets each quantile. Values outside the brackets only need to be
    counted, so they are aggregated before the shuffle, and only the few inside are sorted. `df`
    is scanned twice, and keys must be non-null.
    """
    values_df = df.select(*keys, col(value_col).cast("double").alias("_value")).dropna(
        subset="_value"
    )
    margin = 3 / accuracy
    probabilities = sorted(quantiles.values())
    edges = [
        min(max(p + offset, 0.0), 1.0)
        for p in probabilities
        for offset in (-margin, margin)
    ]
    brackets_df = values_df.groupBy(*keys).agg(
        count("*").alias("observations"),
        percentile_approx("_value", edges, accuracy).alias("_edges"),
    )
    # All values between two brackets fall into one bin. If the sketch misses a rank by one, its
    # value is still available as that bin's minimum or maximum.
    when_clauses = " ".join(
        f"WHEN _value < _edges[{lower_idx}] THEN struct(_edges[{lower_idx}] AS at, -1 AS side) "
        f"WHEN _value <= _edges[{lower_idx + 1}] THEN struct(_value AS at, 0 AS side)"
        for lower_idx in range(0, len(edges), 2)
    )
    bin_sql = f"CASE {when_clauses} ELSE struct(_edges[{len(edges) - 1}] AS at, 1 AS side) END"
    bins_df = (
        values_df.join(broadcast_if_small(brackets_df), list(keys))
        .groupBy(*keys, "observations", expr(bin_sql).alias("_run"))
        .agg(
            count("*").alias("_size"),
            F.min("_value").alias("_min"),
            F.max("_value").alias("_max"),
        )
        .withColumn(
            "_through", F.sum("_size").over(Window.partitionBy(*keys).orderBy("_min"))
        )
    )

    def build_value_at_rank_sql(rank: str) -> str:
        return f"""max(CASE
            WHEN {rank} NOT BETWEEN _through - _size AND _through - 1 THEN NULL
            WHEN {rank} = _through - _size OR _min = _max THEN _min
            WHEN {rank} = _through - 1 THEN _max
            ELSE raise_error('a quantile lies outside its bracket') END)"""

    def interpolate_quantile(probability: float) -> Column:
        position = f"({probability!r}D * (observations - 1))"
        lower = build_value_at_rank_sql(f"floor{position}")
        upper = build_value_at_rank_sql(f"ceil{position}")
        return expr(f"{lower} + ({position} - floor{position}) * ({upper} - {lower})")

    return bins_df.groupBy(*keys, "observations").agg(
        *(
            interpolate_quantile(probability).alias(name)
            for name, probability in quantiles.items()
        )
    )
