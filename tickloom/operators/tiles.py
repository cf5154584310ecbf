"""Pairwise comparison of symbols within a group, using matrix products on tiles of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, collect_list, count, sort_array, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.relational.combine import broadcast_if_small


def to_return_matrix(
    table: pa.Table | pa.RecordBatch, slots: np.ndarray, fill_value: float
) -> np.ndarray:
    """Build a dense symbol-by-slot matrix from the list columns `slots` and `returns`."""
    matrix = np.full((len(table), len(slots)), fill_value)
    row_indices = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["slots"]).to_numpy()
    )
    col_indices = np.searchsorted(slots, pc.list_flatten(table["slots"]).to_numpy())
    matrix[row_indices, col_indices] = pc.list_flatten(table["returns"]).to_numpy()
    return matrix


def collect_return_lists(returns: DataFrame) -> DataFrame:
    """Collect each symbol's `slots` and `returns` into arrays, which hold at most one entry per date."""
    sorted_returns = sort_array(collect_list(struct("slot", "daily_return")))
    returns_by_symbol = returns.groupBy("symbol").agg(sorted_returns.alias("days"))
    return returns_by_symbol.selectExpr(
        "symbol", "days.slot AS slots", "days.daily_return AS returns"
    )


def compare_in_tiles(
    left: DataFrame,
    right: DataFrame,
    group_col: str,
    compare_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    tile_size: int,
    histories: DataFrame | None = None,
) -> DataFrame:
    """Apply `compare_fn` tile by tile, covering each left/right symbol pair in a group exactly once.

    `left` and `right` must contain `group_col` and `symbol`. Their other columns are passed through,
    as are those of `histories`, which is joined on `symbol`. Each side of a call has at most about
    `tile_size` symbols, so a large group is split into many tasks, and only input rows are
    shuffled, never pairs.
    """

    def count_tiles(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy(group_col).agg(ceil(count("*") / tile_size).alias(output_col))

    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    tile_counts = broadcast_if_small(
        count_tiles(left, "lefts").join(count_tiles(right, "rights"), group_col)
    )

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.join(tile_counts, group_col).selectExpr(
            *df.columns,
            f"'{side}' AS side",
            f"pmod(xxhash64(symbol), {side}s) AS {side}_tile",
            f"explode(sequence(0L, {other_side}s - 1)) AS {other_side}_tile",
        )

    def compare_sides(table: pa.Table) -> pa.Table:
        table = table.sort_by("symbol")
        is_left = pc.equal(table["side"], "left")
        return compare_fn(table.filter(is_left), table.filter(pc.invert(is_left))).cast(
            arrow_schema
        )

    tiled_sides = assign_tiles(left, "left", "right"), assign_tiles(
        right, "right", "left"
    )
    combined = DataFrame.unionByName(*tiled_sides, allowMissingColumns=True)
    if histories is not None:
        combined = combined.join(histories, "symbol")
    return combined.groupBy(group_col, "left_tile", "right_tile").applyInArrow(
        compare_sides, schema
    )
