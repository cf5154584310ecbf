"""Exact bounds on the shingle overlap between a text and the texts of other components.

The bounds are derived from per-shingle counts, so they require no pairwise comparisons, and they
never prune a true match.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    least,
    xxhash64,
)

from tickloom.llm.signatures import SimilarityConfig
from tickloom.sources.scratch import ScratchDirectory


class ShingleOverlaps:
    """Index of the shingles shared by multiple components of `texts` (doc_id, component, text)."""

    def __init__(
        self, texts: DataFrame, similarity: SimilarityConfig, scratch: ScratchDirectory
    ) -> None:
        @arrow_udf("array<bigint>")
        def compute_shingles(batch: pa.Array) -> pa.Array:
            shingle_sets = [
                similarity.shingles(text).view(np.int64) for text in batch.to_pylist()
            ]
            return pa.array(shingle_sets, pa.list_(pa.int64()))

        self._ratio = similarity.ratio
        self._sets = scratch.keep(
            texts.select("doc_id", "component", compute_shingles("text").alias("set"))
        )
        self._shared = scratch.keep(
            _explode_shingles(self._sets)
            .groupBy("shingle")
            .agg(F.min("component"), F.max("component"), count("*"))
            .toDF("shingle", "first", "last", "holders")
            .filter("first < last")
        )

    def tolerances(self) -> DataFrame:
        """Return each document's `private` shingle count and its `tolerance`.

        Private shingles occur in no other component. The tolerance is the number of shingles a
        document from another component can add to the pair's union and still match, assuming it
        contains all of this document's shared shingles. If several texts have the same id, the
        most permissive values are used.
        """
        numerator, denominator = self._ratio
        return (
            _explode_shingles(self._sets)
            .join(self._shared, "shingle", "left_semi")
            .groupBy("doc_id", "n_shingles")
            .agg(least(count("*"), "n_shingles").alias("shared"))
            .groupBy("doc_id")
            .agg(
                expr("min(n_shingles - shared) AS private"),
                expr(
                    f"max(shared * {denominator}BD DIV {numerator} - n_shingles) AS tolerance"
                ),
            )
        )

    def clues(self, docs: DataFrame) -> DataFrame:
        """Return each document's prefix keys (`clue`) for prefix filtering (Xiao et al., 2008).

        Near duplicates share at least one key that is `strong` for the smaller text. If two sets
        share k shingles, the rarest of those has rank k or higher in each set, ranking from most to
        least frequent. One key represents all such shingles with the same minimum and maximum
        component, so an entire shared passage produces a single key.
        """
        numerator, denominator = self._ratio
        rank = col("place").cast("decimal(20)")
        set_size = col("n_shingles").cast("decimal(20)")
        frequency_window = Window.partitionBy("doc_id", "set_hash").orderBy(
            desc("holders"), "clue", "shingle"
        )
        return (
            _explode_shingles(self._sets.join(docs, "doc_id", "left_semi"))
            .join(self._shared, "shingle")
            .withColumn("clue", xxhash64("first", "last"))
            .withColumn("place", dense_rank().over(frequency_window))
            .filter(rank * denominator >= set_size * numerator)
            .groupBy("doc_id", "clue")
            .agg(
                F.max(
                    rank * (numerator + denominator) >= set_size * 2 * numerator
                ).alias("strong")
            )
        )


def _explode_shingles(shingle_sets: DataFrame) -> DataFrame:
    """Explode each set into one row per shingle, adding the set's size and hash."""
    with_metadata = shingle_sets.withColumns(
        {"n_shingles": array_size("set"), "set_hash": xxhash64("set")}
    )
    return with_metadata.withColumn("shingle", explode("set")).drop("set")
