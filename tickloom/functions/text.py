"""Unicode-aware text matching, cleaning and tokenization."""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
    try_element_at,
)

from tickloom.conventions import UNKNOWN
from tickloom.functions.numeric import to_column, is_true

WORD_CHAR_PATTERN = r"[\p{L}\p{N}_]"
MIN_TOKEN_LENGTH = 3

# Cleaning strips HTML tags, then keeps only words, spaces, extended scripts and basic punctuation.
HTML_TAG_PATTERN = r"<[^>]+>"
SYMBOL_PATTERN = r"[^\p{L}\p{N}_ \x{0100}-\x{FFFF}.,!?;:'-]"


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire text matches. Unlike `$`, this rejects a trailing newline."""
    return to_column(text).rlike(rf"\A(?:{pattern})\z")


def equals_ignore_case(text: Column | str, word: str) -> Column:
    """Check whether the text equals `word`, ignoring case."""
    return lower(text) == word.lower()


def coalesce_unknown(label: Column | str) -> Column:
    """Replace a null grouping label with `UNKNOWN`."""
    return coalesce(label, lit(UNKNOWN))


def lookup_label(label: Column, mapping: Mapping[str, str]) -> Column:
    """Look up a label in a small mapping, returning null if it is not found."""
    keys_and_values = (
        lit(list(items)).cast("array<string>") for items in (mapping, mapping.values())
    )
    return try_element_at(map_from_arrays(*keys_and_values), label)


def is_not_blank(text: Column | str) -> Column:
    """Check whether the text contains any non-whitespace character."""
    return is_true(to_column(text).rlike(r"\P{IsWhite_Space}"))


def clean_text(text: Column | str) -> Column:
    """Strip HTML tags, collapse whitespace, then remove symbols, keeping the spaces around them."""
    # Consume a trailing unclosed tag in one match to avoid quadratic time on text with many "<".
    without_tags = regexp_replace(
        coalesce(text, lit("")), rf"{HTML_TAG_PATTERN}|(<[^>]*\z)", "$1"
    )
    normalized = trim(regexp_replace(without_tags, r"\p{IsWhite_Space}+", " "))
    return regexp_replace(normalized, SYMBOL_PATTERN, "")


def tokens(text: Column | str, min_length: int = MIN_TOKEN_LENGTH) -> Column:
    """Extract lowercase tokens of `min_length` or more letters, digits or underscores, in order."""
    lowercased = lower(coalesce(text, lit("")))
    return regexp_extract_all(
        lowercased, lit(f"{WORD_CHAR_PATTERN}{{{min_length},}}"), 0
    )


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Return the accented lowercase Latin letters and their ASCII equivalents for `translate`."""
    accent_map = {"đ": "d"}
    for letter in map(chr, range(0x00C0, 0x1F00)):
        base = unicodedata.normalize("NFD", letter)[0]
        if "a" <= base <= "z":
            accent_map[letter] = base
    return "".join(accent_map), "".join(accent_map.values())


def snake_case(label: Column | str) -> Column:
    """Normalize a label to a-z, digits and single underscores; empty if nothing remains."""
    unaccented = translate(lower(label), *_build_accent_mapping())
    underscored = regexp_replace(
        regexp_replace(unaccented, r"\p{M}", ""), "[^a-z0-9]+", "_"
    )
    return btrim(underscored, lit("_"))
