"""Small synthetic corpora for tests."""

from __future__ import annotations

import random

from pyspark.sql.functions import lit

SYLLABLES = {
    "en": "th he in er an re on at nd ing sh ly wh".split(),
    "de": "sch ung ei ch ver ü keit lich ge zu ä tz ß".split(),
    "fr": "é eau que ou ment è ier ç oi elle aux ê tre".split(),
    "ru": "ов ст но ен то на ра ли ко ый ть ще ю".split(),
}

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row key score size ticket origin digest kept component tile sketch a.b".split()
)

# Null, empty, whitespace-only, no letters, non-BMP Unicode, and 70,000 characters with no spaces.
EDGE_CASE_TEXTS = [None, "", " \t\n", "12 34 !?", "😀 𝒳 \x00  é", "x" * 70_000]


def words(count: int, seed: int, lang: str = "en") -> list[str]:
    """Generate random words from the syllables of a synthetic language."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def prose(word_count: int, seed: int, lang: str = "en") -> str:
    """Generate random text in ten-word sentences."""
    word_list = words(word_count, seed, lang)
    return " ".join(
        " ".join(word_list[i : i + 10]).capitalize() + "."
        for i in range(0, word_count, 10)
    )


def make_corpus(spark, texts, partitions: int = 2):
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return table(spark, list(enumerate(texts)), partitions=partitions)


def table(spark, rows, schema: str = "doc_id bigint, text string", partitions: int = 2):
    """Create a DataFrame from rows with the given number of partitions."""
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, partitions), schema
    )


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' internal columns."""
    extra_cols = [
        lit("mine").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    ]
    return df.select("*", *extra_cols)


def collect_by_id(df, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by the `key` column, asserting that it is unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
