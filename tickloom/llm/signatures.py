"""Shingling, MinHash signatures and Jaccard similarity checks."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import chain

import numpy as np
from xxhash import xxh3_64_intdigest

from tickloom.llm.characters import HASH_BASE, mix_hash_bits

# Batch sizes for comparing signatures (in values) and for computing them (in shingles).
COMPARISON_BATCH_SIZE = 32
SHINGLE_BATCH_SIZE = 512

# Matches about 1 MB of text, extended to the next word boundary.
TEXT_CHUNK_PATTERN = re.compile(rb"(?s).{1,1000000}\S*")


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Two texts are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `threshold`. `miss_probability` is the approximate false negative rate
    for a pair exactly at the threshold, split evenly between banding and pruning. The rate drops
    steeply for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-6
    band_values: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")
        if min(self.shingle_words, self.band_values) < 1:
            raise ValueError("shingle_words and band_values must be positive")

    @cached_property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an exact numerator and denominator."""
        return Fraction(str(self.threshold)).as_integer_ratio()

    @cached_property
    def bands(self) -> int:
        """The number of LSH bands needed to keep banding within its half of `miss_probability`."""
        log_mismatch_prob = math.log1p(-(self.threshold**self.band_values))
        return math.ceil(math.log(self.miss_probability / 2) / log_mismatch_prob)

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """The minimum matches needed to avoid pruning, keyed by values compared after each batch.

        Given m matches in n values and a uniform prior, the posterior probability of a similarity
        of at least t is P(Binomial(n + 1, t) <= m). A pair is pruned once this falls below the
        batch's share of the miss probability (Satuluri and Parthasarathy, 2012).
        """
        signature_length = self.bands * self.band_values
        t = self.threshold
        batch_ends = [
            *range(COMPARISON_BATCH_SIZE, signature_length, COMPARISON_BATCH_SIZE),
            signature_length,
        ]
        # Scale by 1 - t: the extra trial can understate the true tail probability by up to that factor.
        batch_miss_prob = self.miss_probability / 2 / len(batch_ends) * (1 - t)
        min_matches = {}
        for n in batch_ends:
            m = np.arange(n + 1)
            log_binom_coeffs = np.r_[0, np.cumsum(np.log((n + 2 - m[1:]) / m[1:]))]
            posterior = np.cumsum(
                np.exp(
                    log_binom_coeffs + m * math.log(t) + (n + 1 - m) * math.log1p(-t)
                )
            )
            min_matches[n] = int(np.searchsorted(posterior, batch_miss_prob))
        return min_matches

    def shingles(self, text: bytes | None) -> np.ndarray:
        """Return the sorted 64-bit hashes of a text's distinct shingles.

        Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
        `shingle_words` words produces a single shingle, and a text with no words produces none.
        """
        word_chunks = (
            chunk[0].lower().split()
            for chunk in TEXT_CHUNK_PATTERN.finditer(text or b"")
        )
        hashes = np.fromiter(
            map(xxh3_64_intdigest, chain.from_iterable(word_chunks)), np.uint64
        )
        shingles = hashes
        for offset in range(1, min(self.shingle_words, len(hashes))):
            shingles = shingles[:-1] * np.uint64(HASH_BASE) + hashes[offset:]
        shingles = np.sort(mix_hash_bits(shingles))
        return np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )

    def signature(self, shingles: np.ndarray) -> bytes:
        """Return the MinHash signature, one byte per permutation. Collisions only add candidates."""
        multipliers, offsets = self._permutations
        min_hashes = np.full(len(multipliers), 0xFFFFFFFF, np.uint32)
        for start in range(0, len(shingles), SHINGLE_BATCH_SIZE):
            permuted = (
                shingles[start : start + SHINGLE_BATCH_SIZE, None].astype(np.uint32)
                * multipliers
            )
            permuted += offsets
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return (min_hashes * np.uint64(HASH_BASE) >> 56).astype(np.uint8).tobytes()

    def plausible(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index pairs whose `signatures` reach the minimum matches after every batch."""
        matches, start = np.zeros(len(left), np.intp), 0
        for end, min_matches in self.least_matches.items():
            batch = signatures[:, start:end]
            matches += (batch[left] == batch[right]).sum(axis=1)
            keep_mask = matches >= min_matches
            left = left[keep_mask]
            right = right[keep_mask]
            matches = matches[keep_mask]
            start = end
            if not len(left):
                break
        return left, right

    def confirms(self, shingles: np.ndarray, other_shingles: np.ndarray) -> bool:
        """Return whether two non-empty shingle sets meet the Jaccard threshold, in exact arithmetic."""
        nearest = other_shingles.take(
            other_shingles.searchsorted(shingles), mode="clip"
        )
        num_shared = int(np.count_nonzero(nearest == shingles))
        numerator, denominator = self.ratio
        return num_shared * denominator >= numerator * (
            len(shingles) + len(other_shingles) - num_shared
        )

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        shape = (2, self.bands * self.band_values)
        multipliers, offsets = np.random.default_rng(self.seed).integers(
            0, 1 << 32, shape, np.uint32
        )
        return multipliers | 1, offsets
