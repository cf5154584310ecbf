"""Find each stock's most correlated peers without building the full correlation matrix.

For mean-centered, L2-normalized return vectors, correlation equals cosine similarity, so this is a
nearest-neighbor search. Spherical k-means clusters all stocks into regions, and each region into
cells. Each stock first searches its own cell. Other cells are pruned unless their centroid and
radius allow a peer that improves on the current results by more than the tolerance. The more
clustered the market, the more cells are pruned.

With noisy returns almost no cells are pruned, so query vectors are never replicated per cell.
Query and candidate vectors are stored once, in blocks, and each task reads a few blocks of each.
Computation is then quadratic, but the number of shuffles per vector is independent of market size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    rint,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    xxhash64,
    zeroifnull,
)

from tickloom.operators.bars import daily_returns
from tickloom.operators.tiles import compare_in_tiles, collect_return_lists
from tickloom.relational.combine import (
    broadcast_if_small,
    filter_by_symbols,
    prepare_for_skew_join,
)
from tickloom.relational.keys import first_per_key, top_n
from tickloom.session import materialize

VECTOR_SCHEMA = "symbol string, vector array<double>"
PEER_SCHEMA = "symbol string, peer string, correlation double"

# Each task compares about this many query blocks with the same number of candidate blocks.
BLOCKS_PER_TASK = 4


@dataclass(frozen=True)
class PeerSearchConfig:
    """Size and accuracy settings for the peer search.

    Each returned peer's correlation is within `tolerance` of the exact result at the same rank.
    """

    peers: int = 5
    sessions: int = 252
    tolerance: float = 0.05
    cell_size: int = 256
    tile: int = 2048


def find_correlated_peers(
    bars: DataFrame,
    candidates: DataFrame,
    config: PeerSearchConfig = PeerSearchConfig(),
) -> DataFrame:
    """Return each candidate's most correlated peers among the candidates over the latest sessions.

    Correlations are exact; only peer selection may be approximate. Stocks with constant
    returns have undefined correlation and are excluded.
    """
    vectors = _build_unit_vectors(bars, candidates, config.sessions)
    unclustered = materialize(vectors.withColumn("cell", lit("")))
    cell_count = col("count") / config.cell_size
    regions = _split_cells(unclustered, ceil(sqrt(cell_count)), config)
    stocks = _split_cells(regions, ceil(cell_count), config)

    # Stocks with identical returns are interchangeable as peers, so keep only a few per vector.
    hashed = stocks.withColumn("digest", xxhash64("vector"))
    peer_candidates = top_n(hashed, ["symbol"], config.peers + 1, ["digest"]).select(
        stocks.columns
    )
    peer_candidates = materialize(peer_candidates)
    in_cell_peers = materialize(
        _select_top_peers(_search_within_cells(stocks, peer_candidates, config), config)
    )
    kth_peers = in_cell_peers.filter(col("rank") == config.peers).select(
        "symbol", "correlation"
    )
    threshold = coalesce("correlation", lit(-math.inf)).alias("to_beat")
    queries = stocks.join(kth_peers, "symbol", "left").select(
        *stocks.columns, threshold
    )
    cross_cell_peers = _search_other_cells(
        queries, peer_candidates, unclustered.count(), config
    )
    return _select_top_peers(in_cell_peers.drop("rank").union(cross_cell_peers), config)


def _build_unit_vectors(
    bars: DataFrame, candidates: DataFrame, sessions: int
) -> DataFrame:
    """Build a zero-filled, mean-centered, L2-normalized vector of each stock's latest returns."""
    latest_sessions = top_n(
        bars.select("time").distinct(), [desc("time")], sessions, rank="slot"
    )
    slots = materialize(latest_sessions)
    dense_vector_sql = f"""map_values(map_zip_with(
        map_from_arrays(every_slot, every_slot), map_from_arrays(slots, returns),
        (slot, unused, value) -> zeroifnull(value)))"""
    return (
        collect_return_lists(
            daily_returns(filter_by_symbols(bars, candidates)).join(
                broadcast(slots), "time"
            )
        )
        .withColumn("every_slot", sequence(lit(1), lit(slots.count())))
        .select("symbol", explode(array(expr(dense_vector_sql))).alias("vector"))
        .filter("array_min(vector) < array_max(vector)")
        .withColumn("vector", _l2_normalize(_center_vector(col("vector"))))
    )


def _center_vector(vector: Column) -> Column:
    def subtract_mean(total: Column) -> Column:
        return transform(vector, lambda x: x - total / array_size(vector))

    return aggregate(vector, lit(0.0), lambda acc, x: acc + x, subtract_mean)


def _l2_normalize(vector: Column) -> Column:
    def normalize(values: Column) -> Column:
        def divide_by_norm(sum_squares: Column) -> Column:
            return transform(
                values, lambda x: zeroifnull(try_divide(x, sqrt(sum_squares)))
            )

        return aggregate(values, lit(0.0), lambda acc, x: acc + x * x, divide_by_norm)

    return transform(array(vector), normalize)[0]


def _to_matrix(stocks: pa.Table) -> np.ndarray:
    return pc.list_flatten(stocks["vector"]).to_numpy().reshape(len(stocks), -1)


def _cosine_similarities(left: pa.Table, right: pa.Table) -> np.ndarray:
    if not (len(left) and len(right)):
        return np.empty((len(left), len(right)))
    return (_to_matrix(left) @ _to_matrix(right).T).clip(-1, 1)


def _top_n_indices(scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the top `n` finite scores in each row."""
    n = min(n, scores.shape[1])
    columns = (
        np.argpartition(-scores, n - 1, axis=1)[:, :n].ravel()
        if n
        else np.empty(0, int)
    )
    rows = np.repeat(np.arange(len(scores)), n)
    is_finite = np.isfinite(scores[rows, columns])
    return rows[is_finite], columns[is_finite]


def _split_cells(
    stocks: DataFrame, num_splits: Column, config: PeerSearchConfig
) -> DataFrame:
    """Split each cell into `num_splits` cells with one k-means iteration from seed stocks.

    `num_splits` is an expression over the cell's `count`. Returns the stocks with their new cells.
    Each centroid is identified by its seed's symbol, and its `cell` is the parent cell.
    """

    def find_nearest_centroid(left: pa.Table, right: pa.Table) -> pa.Table:
        scores = _cosine_similarities(left, right)
        rows, columns = _top_n_indices(scores, 1)
        matches = left.select(["symbol", "vector", "cell"]).take(rows)
        matches = matches.append_column("center", right["symbol"].take(columns))
        return matches.append_column("cosine", pa.array(scores[rows, columns]))

    def assign_to_centroids(centroids: DataFrame) -> DataFrame:
        schema = f"{VECTOR_SCHEMA}, cell string, center string, cosine double"
        tile_matches = compare_in_tiles(
            stocks, centroids, "cell", find_nearest_centroid, schema, config.tile
        )
        return first_per_key(tile_matches, ["symbol"], [desc("cosine"), "center"])

    bucketed = stocks.join(
        prepare_for_skew_join(stocks.groupBy("cell").count()), "cell"
    )
    bucketed = bucketed.withColumn("part", pmod(F.hash("symbol"), num_splits))
    seeds = materialize(
        first_per_key(bucketed, ["cell", "part"], ["symbol"]).select(stocks.columns)
    )
    # Sum integer-rounded values so that cell assignments are deterministic regardless of task order.
    centroids = materialize(
        assign_to_centroids(seeds)
        .select("cell", col("center").alias("symbol"), posexplode("vector"))
        .groupBy("cell", "symbol", "pos")
        .agg(F.sum(rint(col("col") * 1e6)).alias("total"))
        .groupBy("cell", "symbol")
        .agg(
            _l2_normalize(sort_array(collect_list(struct("pos", "total"))).total).alias(
                "vector"
            )
        )
    )
    return materialize(
        assign_to_centroids(centroids).selectExpr("symbol", "vector", "center AS cell")
    )


def _pack_blocks(stocks: DataFrame, block_size: int) -> DataFrame:
    """Serialize each partition, sorted by cell, into Arrow blocks of up to `block_size` stocks."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), block_size):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema) as writer:
                    writer.write_batch(batch.slice(start, block_size))
                yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})

    sorted_stocks = stocks.sortWithinPartitions("cell", "symbol")
    return materialize(sorted_stocks.mapInArrow(serialize_batches, "block binary"))


def _correlation_upper_bound(vectors: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Bound each vector's correlation with `members` using their centroid and angular radius."""
    vector_sum = members.sum(axis=0)
    norm = np.linalg.norm(vector_sum)
    centroid = vector_sum / norm if norm else members[0]
    angles, radii = (
        np.arccos((matrix @ centroid).clip(-1, 1)) for matrix in (vectors, members)
    )
    return np.cos(np.maximum(angles - radii.max(), 0))


def _find_better_peers(
    queries: pa.Table, candidates: pa.Table, config: PeerSearchConfig
) -> pa.Table:
    """Return each query's top peers from other unpruned cells that score at least `to_beat`."""
    query_vectors = _to_matrix(queries)
    candidate_vectors = _to_matrix(candidates)
    thresholds = queries["to_beat"].to_numpy()
    matches = []
    for cell in candidates["cell"].unique():
        member_idx = np.flatnonzero(pc.equal(candidates["cell"], cell).to_numpy())
        can_improve = (
            _correlation_upper_bound(query_vectors, candidate_vectors[member_idx])
            > thresholds + config.tolerance
        )
        query_idx = np.flatnonzero(
            can_improve & pc.not_equal(queries["cell"], cell).to_numpy()
        )
        scores = (query_vectors[query_idx] @ candidate_vectors[member_idx].T).clip(
            -1, 1
        )
        meets_threshold = scores.max(axis=1) >= thresholds[query_idx]
        query_idx = query_idx[meets_threshold]
        scores = scores[meets_threshold]
        rows, columns = _top_n_indices(scores, config.peers)
        matches.append((query_idx[rows], member_idx[columns], scores[rows, columns]))
    rows, columns, scores = map(np.concatenate, zip(*matches))
    arrays = [queries["symbol"].take(rows), candidates["symbol"].take(columns), scores]
    return pa.table(arrays, ["symbol", "peer", "correlation"]).filter(
        scores >= thresholds[rows]
    )


def _search_other_cells(
    queries: DataFrame,
    candidates: DataFrame,
    num_queries: int,
    config: PeerSearchConfig,
) -> DataFrame:
    """Run `_find_better_peers` on every pair of query and candidate blocks."""

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(*batch.columns):
                tables = (
                    pa.ipc.open_stream(block.as_buffer()).read_all() for block in pair
                )
                yield from _find_better_peers(*tables, config).to_batches()

    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_partitions = math.ceil(
        max(num_queries / config.tile / BLOCKS_PER_TASK, math.sqrt(parallelism))
    )
    salt_counts = candidates.groupBy("cell").agg(
        ceil(count("*") / config.tile).alias("pieces")
    )
    candidates_by_cell = (
        candidates.join(broadcast_if_small(salt_counts), "cell")
        .repartition(num_partitions, "cell", pmod(xxhash64("symbol"), "pieces"))
        .select(candidates.columns)
    )
    left = _pack_blocks(
        queries.repartition(num_partitions, "symbol"), config.tile
    ).toDF("seekers")
    right = _pack_blocks(candidates_by_cell, config.tile).toDF("residents")
    # The hint creates one task per partition pair; a broadcast would hold an entire side in memory.
    return left.crossJoin(right.hint("shuffle_replicate_nl")).mapInArrow(
        compare_blocks, PEER_SCHEMA
    )


def _search_within_cells(
    queries: DataFrame, candidates: DataFrame, config: PeerSearchConfig
) -> DataFrame:
    """Return each query's top peers from every tile of its own cell."""

    def find_top_peers_in_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        scores = _cosine_similarities(left, right)
        symbols = (table["symbol"].to_numpy() for table in (left, right))
        _, rows, columns = np.intersect1d(
            *symbols, assume_unique=True, return_indices=True
        )
        scores[rows, columns] = -np.inf
        rows, columns = _top_n_indices(scores, config.peers)
        arrays = [
            left["symbol"].take(rows),
            right["symbol"].take(columns),
            scores[rows, columns],
        ]
        return pa.table(arrays, ["symbol", "peer", "correlation"])

    return compare_in_tiles(
        queries, candidates, "cell", find_top_peers_in_tile, PEER_SCHEMA, config.tile
    )


def _select_top_peers(matches: DataFrame, config: PeerSearchConfig) -> DataFrame:
    ranked = top_n(matches, [desc("correlation"), "peer"], config.peers, ["symbol"])
    return ranked.select("symbol", "rank", "peer", "correlation")
