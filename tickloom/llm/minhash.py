"""Near-duplicate detection by MinHash banding and sequential Bayesian verification.

Documents with identical shingle sets are deduplicated to one representative. Documents whose
signatures match in a band share an LSH bucket and become candidates. Candidate pairs are narrowed
down in stages instead of being enumerated for each bucket:

1. Compare every member with the bucket's leader (its smallest id). This takes linear time and
   connects most duplicate groups, regardless of their size.
2. In buckets that still span several components, prune a member if too few of its shingles occur
   in any other component, or if every member of the other components has too many private
   shingles. This is linear and exact. It clears buckets caused by boilerplate and separates large
   groups that are only superficially similar.
3. Split buckets that are still large by their members' rarest shingles, one of which near
   duplicates must share (prefix filtering). This is also exact, and separates texts assembled from
   shared passages.
4. Compare the remaining members pairwise, only within a bucket and across different components.

All comparisons are partitioned into tiles of bounded size, which Spark distributes across tasks.
Each tile is first screened on signatures alone. Texts are shuffled only for the pairs that pass,
and every edge is verified on the full shingle sets.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from itertools import groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tickloom.llm.components import connected_components
from tickloom.llm.corpus import (
    limit_arrow_batch_size,
    map_rows,
    filter_kept_docs,
    text_hash,
)
from tickloom.llm.overlaps import ShingleOverlaps
from tickloom.llm.signatures import SimilarityConfig
from tickloom.relational.keys import top_n
from tickloom.session import materialize
from tickloom.sources.scratch import ScratchDirectory, scratch_space

# Approximate number of documents on each side of a tile. A long document counts once per
# LONG_DOCUMENT_THRESHOLD shingles.
BLOCK_SIZE = 256
LONG_DOCUMENT_THRESHOLD = 4096

TILE_ASSIGNMENT_COLUMNS = ("tile", "doc_id", "component", "band", "on_left", "on_right")


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Group near duplicates and return `n_shingles`, `component_id` and `kept` for each row.

    `component_id` is the smallest `doc_id` in the connected component of near duplicates, and that
    document is the one kept. Texts are never truncated. A row with no words, a null text or a null
    id is never matched and is always kept. Duplicate rows are all returned with the same result.
    Other columns are ignored, an empty corpus returns no rows, and `block_size` does not affect
    the result.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"), text_hash(), col("text").cast("binary")
    )
    with scratch_space(docs.sparkSession) as scratch:
        sketches = scratch.keep(_compute_signatures(texts, similarity))
        distinct_sketches = scratch.keep(
            sketches.filter("set_digest IS NOT NULL")
            .groupBy("set_digest", "n_shingles", "signature")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        members = _get_bucket_members(distinct_sketches, similarity, scratch)
        candidate_ids = members.select(
            explode(array("doc_id", "leader")).alias("doc_id")
        ).distinct()
        candidates = scratch.keep(
            distinct_sketches.join(candidate_ids, "doc_id", "left_semi")
            .join(texts, "doc_id")
            .dropDuplicates(["doc_id", "set_digest", "text_hash"])
        )

        def find_components(seats: DataFrame) -> DataFrame:
            return connected_components(
                _find_duplicate_edges(seats, candidates, similarity), scratch
            )

        leader_components = find_components(_assign_leader_tiles(members, block_size))
        multi_pair_members = members.filter("size > 2").withColumn(
            "component", col("doc_id")
        )
        remapped_members = scratch.keep(
            _remap_components(multi_pair_members, leader_components)
        )
        unresolved = _prune_candidates(
            remapped_members, candidates, similarity, block_size, scratch
        )
        pairwise_components = find_components(_seats_with_strangers(unresolved))

        representatives = distinct_sketches.select(
            "set_digest", col("doc_id").alias("component")
        )
        rows = sketches.filter("set_digest IS NOT NULL").join(
            representatives, "set_digest"
        )
        rows = _remap_components(
            _remap_components(rows, leader_components), pairwise_components
        ).unionByName(
            sketches.filter("set_digest IS NULL").withColumn("component", col("doc_id"))
        )
        return materialize(
            rows.selectExpr(
                "doc_id",
                "n_shingles",
                "component AS component_id",
                "doc_id <=> component AS kept",
                "text_hash",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by `group_near_duplicates`, deduplicated and with columns unchanged."""
    return filter_kept_docs(docs, group_near_duplicates(docs, similarity))


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's shingle count, signature and set digest (null if it cannot be matched)."""
    limit_arrow_batch_size(texts.sparkSession)
    sketch_type = pa.struct(
        {"n_shingles": pa.int64(), "set_digest": pa.binary(), "signature": pa.binary()}
    )

    @arrow_udf("n_shingles bigint, set_digest binary, signature binary")
    def compute_sketches(batch: pa.Array) -> pa.Array:
        sketches = [
            (
                len(shingles),
                blake2b(shingles, digest_size=16).digest(),
                similarity.signature(shingles),
            )
            for shingles in map(similarity.shingles, batch.to_pylist())
        ]
        return pa.array(sketches, sketch_type)

    return (
        texts.select("doc_id", "text_hash", compute_sketches("text").alias("sketch"))
        .select("doc_id", "text_hash", "sketch.*")
        .withColumn(
            "set_digest", expr("IF(n_shingles = 0 OR doc_id IS NULL, NULL, set_digest)")
        )
    )


def _get_bucket_members(
    sketches: DataFrame, similarity: SimilarityConfig, scratch: ScratchDirectory
) -> DataFrame:
    """Return one row per document and LSH bucket, excluding each bucket's leader."""
    band_width = similarity.band_values
    banded = sketches.select(
        "doc_id",
        "signature",
        ceil(col("n_shingles") / LONG_DOCUMENT_THRESHOLD).alias("load"),
        explode(lit(list(range(similarity.bands)))).alias("band"),
    ).selectExpr(
        "doc_id",
        "load",
        "band",
        f"xxhash64(band, substring(signature, band * {band_width} + 1, {band_width})) AS bucket",
    )
    shared_buckets = scratch.keep(
        banded.groupBy("bucket")
        .agg(F.min("doc_id"), F.sum("load"), count("*"))
        .toDF("bucket", "leader", "bucket_load", "size")
        .filter("size > 1")
    )
    return scratch.keep(
        banded.join(shared_buckets, "bucket").filter("doc_id != leader")
    )


def _block_id(num_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id"), num_blocks)


def _assign_leader_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Build tiles that pair a leader with a block of its members, with each pair in only one tile."""
    tile = xxhash64("bucket", _block_id(ceil(col("bucket_load") / block_size)))
    pairs = members.groupBy("leader", "doc_id").agg(min_by(tile, "band").alias("tile"))
    sides_sql = "array(struct(leader AS id, true AS leads), struct(doc_id AS id, false AS leads))"
    assignments = pairs.selectExpr("tile", f"inline({sides_sql})").distinct()
    return assignments.selectExpr("tile", "id", "id", "0", "leads", "NOT leads").toDF(
        *TILE_ASSIGNMENT_COLUMNS
    )


def _prune_candidates(
    bucket_members: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    block_size: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Keep members that, by the exact overlap bounds, may match another component in their bucket."""
    members = bucket_members.withColumn("side", col("component"))
    unresolved_ids = (
        _find_unresolved_members(members, block_size, scratch)
        .select("doc_id", "component")
        .distinct()
    )
    overlaps = ShingleOverlaps(
        unresolved_ids.join(candidates, "doc_id"), similarity, scratch
    )
    linkable = _filter_linkable_members(
        members, scratch.keep(overlaps.tolerances()), scratch
    )
    unresolved = _find_unresolved_members(
        scratch.keep(linkable.select(members.columns)), block_size, scratch
    )
    return _split_large_buckets(unresolved, overlaps, block_size, scratch)


def _find_unresolved_members(
    members: DataFrame, block_size: int, scratch: ScratchDirectory
) -> DataFrame:
    """Return the members of buckets that have more than one `side`.

    Members on the same side need not be compared. `main` is the largest side, `main_blocks` is its
    number of blocks, and `stranger_blocks` is the number of blocks for all other sides combined.
    `seats` is the number of blocks a member must be compared with, i.e. its tile assignment count.
    """
    buckets = scratch.keep(
        members.groupBy("bucket", "side")
        .agg(F.sum("load").alias("load"))
        .groupBy("bucket")
        .agg(
            F.max(struct("load", "side")).side.alias("main"),
            ceil(F.max("load") / block_size).alias("main_blocks"),
            ceil((F.sum("load") - F.max("load")) / block_size).alias("stranger_blocks"),
        )
        .filter("stranger_blocks > 0")
    )
    num_assignments = expr("stranger_blocks + IF(side <=> main, 0, main_blocks)")
    return members.join(buckets, "bucket").withColumn("seats", num_assignments)


def _split_large_buckets(
    undecided: DataFrame,
    overlaps: ShingleOverlaps,
    block_size: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Split large buckets by prefix key (`clue`) where that reduces the number of tile assignments.

    A bucket is large if the members outside its main side fill more than one block. In each
    sub-bucket, the members for which the key is not `strong` form a single side.
    """
    large_buckets = scratch.keep(undecided.filter("stranger_blocks > 1"))
    if large_buckets.isEmpty():
        return undecided
    by_prefix_key = large_buckets.join(
        overlaps.clues(large_buckets), "doc_id"
    ).selectExpr(
        "bucket AS whole",
        "xxhash64(bucket, clue) AS bucket",
        "IF(strong, component, NULL) AS side",
        "doc_id",
        "component",
        "band",
        "load",
    )
    sub_buckets = scratch.keep(
        _find_unresolved_members(scratch.keep(by_prefix_key), block_size, scratch)
    )
    cost_deltas = large_buckets.select("bucket", "seats").union(
        sub_buckets.selectExpr("whole", "-seats")
    )
    savings = cost_deltas.groupBy("bucket").agg(F.sum("seats").alias("saved"))
    buckets_to_split = scratch.keep(savings.filter("saved > 0").select("bucket"))
    return undecided.join(buckets_to_split, "bucket", "left_anti").unionByName(
        sub_buckets.join(buckets_to_split.toDF("whole"), "whole", "left_semi"),
        allowMissingColumns=True,
    )


def _filter_linkable_members(
    members: DataFrame, tolerances: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Keep members whose `tolerance` covers the lowest `private` count among their bucket's other components."""
    eligible = scratch.keep(members.join(tolerances.filter("tolerance >= 0"), "doc_id"))
    min_private = eligible.groupBy("bucket", "component").agg(
        F.min("private").alias("private")
    )
    # Two per bucket suffice: excluding a member's own component always leaves the best of the rest.
    top_components = scratch.keep(
        top_n(min_private, ["private", "component"], 2, ["bucket"])
        .groupBy("bucket")
        .agg(collect_list(struct("component", "private")).alias("rivals"))
    )
    return eligible.join(top_components, "bucket").filter(
        "exists(rivals, rival -> rival.component != component AND rival.private <= tolerance)"
    )


def _seats_with_strangers(undecided: DataFrame) -> DataFrame:
    """Build tiles that cover every pair in a bucket, except pairs within its main side.

    Members outside the main side fill the first blocks, and every tile includes one of those
    blocks. The tile count for a huge duplicate group with a few outliers is therefore linear in
    the group's size.
    """
    main_blocks = col("main_blocks")
    non_main_blocks = col("stranger_blocks")
    block = when(
        expr("side <=> main"), non_main_blocks + _block_id(main_blocks)
    ).otherwise(_block_id(non_main_blocks))
    return (
        undecided.withColumn("block", block)
        .withColumn("other", explode(sequence(lit(0), col("seats") - 1)))
        .selectExpr(
            "xxhash64(bucket, least(block, other), greatest(block, other))",
            "doc_id",
            "component",
            "band",
            "block <= other",
            "block >= other",
        )
        .toDF(*TILE_ASSIGNMENT_COLUMNS)
    )


def _remap_components(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each row's `component` with the root component it was merged into, if any."""
    merged = rows.join(roots.toDF("component", "root"), "component", "left")
    return merged.withColumn("component", coalesce("root", "component")).drop("root")


def _find_duplicate_edges(
    seats: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified near-duplicate edges between components, as a spanning forest per tile."""

    def partition_by_tile(rows: DataFrame, *columns: str) -> DataFrame:
        enriched = rows.join(candidates.select("doc_id", *columns), "doc_id")
        return enriched.repartition("tile").sortWithinPartitions("tile")

    screened = map_rows(
        partition_by_tile(seats, "n_shingles", "signature"),
        partial(_screen_candidates, similarity),
        "tile bigint, doc_id bigint, component bigint, partners array<bigint>",
    )
    return map_rows(
        partition_by_tile(screened, "text"),
        partial(_verify_pairs, similarity),
        "a bigint, b bigint",
    )


def _screen_candidates(
    similarity: SimilarityConfig, seats: Iterator
) -> Iterator[tuple]:
    """Yield each tile's documents that belong to a pair passing the size and signature filters.

    Each pair is recorded only in the `partners` of its left document.
    """
    for tile, group in groupby(seats, attrgetter("tile")):
        rows = list(group)
        get_fields = attrgetter(
            "doc_id", "component", "n_shingles", "on_left", "on_right"
        )
        ids, components, sizes, on_left, on_right = map(
            np.array, zip(*map(get_fields, rows))
        )
        signatures = np.frombuffer(b"".join(row.signature for row in rows), np.uint8)
        signatures = signatures.reshape(len(rows), -1)

        pair_mask = np.outer(on_left, on_right)
        left, right = np.nonzero(
            pair_mask & ~np.tril(pair_mask.T) & (components[:, None] != components)
        )
        size_ratios = np.minimum(sizes[left], sizes[right]) / np.maximum(
            sizes[left], sizes[right]
        )
        similar_size = size_ratios >= similarity.threshold
        left, right = similarity.plausible(
            signatures, left[similar_size], right[similar_size]
        )

        # Skip pairs that match in an earlier band; that band's bucket handles them.
        earlier_bands = signatures.reshape(len(rows), similarity.bands, -1)[
            :, : rows[0].band
        ]
        is_first_match = (
            ~(earlier_bands[left] == earlier_bands[right]).all(axis=2).any(axis=1)
        )
        left = left[is_first_match]
        right = right[is_first_match]
        for idx in np.union1d(left, right):
            partners = right[left.searchsorted(idx) : left.searchsorted(idx, "right")]
            yield tile, rows[idx].doc_id, rows[idx].component, ids[partners].tolist()


def _verify_pairs(
    similarity: SimilarityConfig, survivors: Iterator
) -> Iterator[tuple[int, int]]:
    """Verify pairs on their full shingle sets, skipping pairs already connected within the tile."""
    for _, group in groupby(survivors, attrgetter("tile")):
        tile_docs, docs_by_id, merged = [], defaultdict(list), {}
        for row in group:
            shingles = similarity.shingles(row.text)
            if len(shingles):
                tile_docs.append((row.component, shingles, row.partners))
                docs_by_id[row.doc_id].append((row.component, shingles))
                merged[row.component] = {row.component}
        for component, shingles, partners in tile_docs:
            for other_component, other_shingles in (
                doc for partner in partners for doc in docs_by_id[partner]
            ):
                if other_component not in merged[component] and similarity.confirms(
                    shingles, other_shingles
                ):
                    yield min(merged[component]), min(merged[other_component])
                    combined = merged[component] | merged[other_component]
                    merged.update(dict.fromkeys(combined, combined))
