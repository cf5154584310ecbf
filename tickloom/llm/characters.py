"""Character classification and hashing on code point arrays, windowed to bound memory usage."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np

WINDOW_SIZE = 1 << 15

CHAR_CLASSES = (
    "lower",
    "upper",
    "mark",
    "digit",
    "punctuation",
    "symbol",
    "space",
    "other",
)
LOWER, UPPER, MARK, DIGIT, PUNCTUATION, SYMBOL, SPACE, OTHER = range(len(CHAR_CLASSES))

# Unicode classifies these as punctuation, but they are rare in prose, so they count as symbols.
MARKUP_CHARS = "#%&*@\\/_"

# There are no letters, digits or symbols beyond the first four Unicode planes.
CODE_POINT_LIMIT = 0x40000

# Odd multipliers with well-distributed bits, taken from the SplitMix64 generator.
HASH_BASE = 0x9E3779B97F4A7C15
MIX_MULTIPLIER = 0xBF58476D1CE4E5B9


def windows(text: str, overlap: int = 0) -> Iterator[tuple[int, str]]:
    """Yield (offset, substring) windows that cover the text and overlap by `overlap` characters."""
    for start in range(0, max(len(text) - overlap, bool(text)), WINDOW_SIZE):
        yield start, text[start : start + WINDOW_SIZE + overlap]


def to_code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return each code point's index in `CHAR_CLASSES`; caseless letters count as lowercase."""
    return _build_char_class_table().take(code_points, mode="clip")


def mix_hash_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values so that every bit affects the others."""
    values = (values ^ (values >> 32)) * np.uint64(MIX_MULTIPLIER)
    return values ^ (values >> 29)


def rolling_hashes(code_points: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the polynomial hash of each n-gram in at most `2 * WINDOW_SIZE` code points.

    Each hash is the difference of two prefix sums, rescaled to be independent of its position.
    """
    num_ngrams = max(len(code_points) - ngram_size + 1, 0)
    prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum(
        (code_points + np.uint64(1)) * _compute_powers(HASH_BASE)[: len(code_points)],
        out=prefix_sums[1:],
    )
    return mix_hash_bits(
        (prefix_sums[ngram_size:] - prefix_sums[:num_ngrams])
        * _compute_powers(pow(HASH_BASE, -1, 1 << 64))[:num_ngrams]
    )


@cache
def _compute_powers(base: int) -> np.ndarray:
    return np.cumprod(np.full(2 * WINDOW_SIZE, base, np.uint64))


@cache
def _build_char_class_table() -> np.ndarray:
    class_by_category = {
        "L": LOWER,
        "M": MARK,
        "N": DIGIT,
        "P": PUNCTUATION,
        "S": SYMBOL,
        "Z": SPACE,
    }
    categories = map(unicodedata.category, map(chr, range(CODE_POINT_LIMIT)))
    char_classes = [
        UPPER if category == "Lu" else class_by_category.get(category[0], OTHER)
        for category in categories
    ]
    table = np.array(char_classes, np.uint8)
    table[to_code_points(MARKUP_CHARS)] = SYMBOL
    table[to_code_points("\t\n\v\f\r")] = SPACE
    return table
