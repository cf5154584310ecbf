"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every k-gram of `gram` characters is hashed, and the minimum of each `window` consecutive hashes is
selected along with its position. Two texts that share a passage of `gram + window - 1` characters
are guaranteed to share a selected hash within it, while passages shorter than `gram` never match.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    array_union,
    arrow_udf,
    when,
)

from tickloom.llm.characters import WINDOW_SIZE, to_code_points, rolling_hashes, windows
from tickloom.llm.corpus import limit_arrow_batch_size

FINGERPRINT_TYPE = pa.struct(
    {"hashes": pa.list_(pa.int64()), "positions": pa.list_(pa.int32())}
)
MATCHES_TYPE = pa.list_(
    pa.struct({"position": pa.int32(), "other_position": pa.int32()})
)

# When hashes are compared, their lowest 16 bits are replaced with the inverted position, so a
# plain minimum breaks ties in favor of the rightmost hash.
POSITION_BITS = np.uint64(2 * WINDOW_SIZE - 1)


@dataclass(frozen=True)
class WinnowingConfig:
    """Winnowing parameters: the k-gram length and the number of hashes per window."""

    gram: int = 20
    window: int = 31

    def __post_init__(self) -> None:
        if min(self.gram, self.window) < 1 or self.guarantee > WINDOW_SIZE:
            raise ValueError(
                f"gram and window must be positive and span at most {WINDOW_SIZE}"
            )

    @property
    def guarantee(self) -> int:
        """The minimum length at which a shared passage is guaranteed to be detected."""
        return self.gram + self.window - 1

    def marks(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's selected hashes and their zero-based code point positions."""
        hashes = [np.zeros(0, np.uint64)]
        positions = [np.zeros(0, np.int32)]
        last_position = -1
        for start, segment in windows(text or "", self.guarantee - 1):
            gram_hashes = rolling_hashes(
                to_code_points(segment), min(self.gram, len(segment))
            )
            selected_indices = _rightmost_minima(
                gram_hashes, min(self.window, len(gram_hashes))
            )
            selected_indices = selected_indices[
                selected_indices + start > last_position
            ]
            hashes.append(gram_hashes[selected_indices])
            positions.append(selected_indices + start)
            last_position = positions[-1].max(initial=last_position)
        return np.concatenate(hashes).view(np.int64), np.concatenate(positions)


def with_fingerprint(
    docs: DataFrame,
    output_col: str = "fingerprint",
    text_col: str = "text",
    config: WinnowingConfig = WinnowingConfig(),
) -> DataFrame:
    """Add `output_col`, a struct of each full text's selected `hashes` and their `positions`.

    Null or empty text yields no hashes, and any other text shorter than one window yields one.
    Identical texts have identical fingerprints. Long texts are hashed in segments, which does not
    affect the result. All rows are preserved, including duplicates, no shuffle is needed, and an
    existing `output_col` is replaced.
    """
    limit_arrow_batch_size(docs.sparkSession)

    @arrow_udf("hashes array<bigint>, positions array<int>")
    def winnow(texts: pa.Array) -> pa.Array:
        return pa.array(
            [config.marks(text) for text in texts.to_pylist()], FINGERPRINT_TYPE
        )

    return docs.withColumn(output_col, winnow(text_col))


def fingerprint_similarity(fingerprint: Column, other: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty.

    The result is null if either fingerprint is null, for example after an outer join.
    """
    intersection_size = array_size(array_intersect(fingerprint.hashes, other.hashes))
    union_size = array_size(array_union(fingerprint.hashes, other.hashes))
    return when(union_size == 0, 1.0).otherwise(intersection_size / union_size)


def matching_positions(fingerprint: Column, other: Column) -> Column:
    """Return the `position` of each hash shared with `other`, and its first `other_position` there.

    The result is null if either fingerprint is null.
    """

    def match_pair(
        left: dict | None, right: dict | None
    ) -> list[tuple[int, int]] | None:
        if left is None or right is None:
            return None
        first_positions = dict(
            zip(reversed(right["hashes"]), reversed(right["positions"]))
        )
        left_entries = zip(left["hashes"], left["positions"])
        return [
            (position, first_positions[value])
            for value, position in left_entries
            if value in first_positions
        ]

    @arrow_udf("array<struct<position: int, other_position: int>>")
    def matches(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            list(map(match_pair, left.to_pylist(), right.to_pylist())), MATCHES_TYPE
        )

    return matches(fingerprint, other)


def _rightmost_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct indices of the sliding-window minima, computed by doubling the span."""
    minima = (hashes | POSITION_BITS) - np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < window:
        step = min(span, window - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    minima = np.concatenate([minima[:1], minima[1:][minima[1:] != minima[:-1]]])
    return (~minima & POSITION_BITS).astype(np.int32)
