"""Keyword and phrase (n-gram) frequencies in news articles."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
)

from tickloom.conventions import WILDCARD
from tickloom.functions.text import MIN_TOKEN_LENGTH, tokens
from tickloom.relational.keys import top_n
from tickloom.session import materialize

PHRASE_SIZES = (2, 3, 4, 5)

# Approximate number of words per chunk that each `frequent_phrases` task processes.
CHUNK_WORDS = 1_000_000


def headline_text() -> Column:
    """Concatenate an article's title and summary."""
    return concat_ws(" ", "title", "short_description")


def top_keywords(
    articles: DataFrame, top: int = 20, by: str = "source", text: Column | str = "title"
) -> DataFrame:
    """Return the most frequent words for each value of `by`, and overall under `*`."""
    counts = (
        articles.select(by, explode(tokens(text)).alias("keyword"))
        .withColumn(by, explode(array(by, lit(WILDCARD))))
        .groupBy(by, "keyword")
        .agg(count("*").alias("occurrences"))
    )
    ranked = top_n(counts, [desc("occurrences"), "keyword"], top, [by])
    return ranked.select(by, "keyword", "rank", "occurrences")


def trending_phrases(
    articles: DataFrame,
    text: Column | str,
    sizes: Sequence[int] = PHRASE_SIZES,
    stop_words: Sequence[str] = (),
    min_token_length: int = MIN_TOKEN_LENGTH,
    top: int = 20,
    day: str | None = None,
) -> DataFrame:
    """Return the `top` most frequent phrases, overall or per date in the `day` column.

    A phrase never outranks its own prefix, which occurs at least as often and sorts before it.
    Only the shortest phrases are therefore counted in full. Longer phrases have much higher
    cardinality and are counted only if they start with a top prefix. The result is still exact.
    """
    group_cols = [day] if day else []
    words = tokens(text, min_token_length)
    if stop_words:
        words = F.filter(
            words, lambda word: ~word.isin(*(stop.lower() for stop in stop_words))
        )
    min_size, max_size = min(sizes), max(sizes)
    ngrams_expr = f"transform(tokens, (word, i) -> slice(tokens, i + 1, {max_size}))"
    ngrams = (
        articles.select(*group_cols, "url", words.alias("tokens"))
        .selectExpr(*group_cols, "url", f"explode({ngrams_expr}) AS run")
        .filter(f"size(run) >= {min_size}")
        .withColumn("opening", concat_ws(" ", F.slice("run", 1, min_size)))
    )
    prefix_counts = ngrams.groupBy(*group_cols, "opening").count()
    top_prefixes = top_n(
        prefix_counts, [desc("count"), "opening"], top, group_cols
    ).select(*group_cols, "opening")
    # Safe to broadcast: there are at most `top` prefixes per date.
    counts = (
        ngrams.join(broadcast(top_prefixes), [*group_cols, "opening"], "left_semi")
        .withColumn("words", explode(lit(sorted(set(sizes)))))
        .filter("words <= size(run)")
        .groupBy(
            *group_cols,
            expr("concat_ws(' ', slice(run, 1, words))").alias("phrase"),
            "words",
        )
        .agg(
            count("*").alias("occurrences"),
            count_distinct("url").alias("article_count"),
        )
    )
    ranked = top_n(counts, [desc("occurrences"), "phrase"], top, group_cols)
    return ranked.select(
        *group_cols, "phrase", "rank", "words", "occurrences", "article_count"
    )


def _chunk_heavy_hitters(
    texts: pa.ListArray, sizes: Sequence[int], error: float
) -> pa.RecordBatch:
    """Count phrases whose share of the chunk exceeds `error`; a null phrase holds the total."""
    words = texts.flatten()
    lengths = texts.value_lengths().to_numpy()
    words_remaining = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(words))
    total = sum(int((words_remaining >= size).sum()) for size in sizes)
    phrases = [pa.nulls(1, words.type)]
    counts = [np.array([total])]
    starts, ngrams = np.arange(len(words)), words
    for size in range(1, max(sizes) + 1):
        encoded = ngrams.dictionary_encode()
        codes = encoded.indices.to_numpy()
        occurrences = np.bincount(codes)
        is_frequent = occurrences > error * total
        if size in sizes:
            phrases.append(encoded.dictionary.filter(is_frequent))
            counts.append(occurrences[is_frequent])
        # Apriori pruning: only a frequent phrase can be the prefix of a longer frequent phrase.
        can_extend = is_frequent[codes] & (words_remaining[starts] > size)
        starts = starts[can_extend]
        parts = (
            ngrams.filter(can_extend),
            words.take(starts + size),
            pa.scalar(" ", words.type),
        )
        ngrams = pc.binary_join_element_wise(*parts)
    return pa.record_batch(
        [pa.concat_arrays(phrases), np.concatenate(counts)], ["phrase", "seen"]
    )


def frequent_phrases(
    articles: DataFrame,
    text: Column | str = "content",
    share: float = 2e-4,
    sizes: Sequence[int] = PHRASE_SIZES,
    chunk_words: int = CHUNK_WORDS,
) -> DataFrame:
    """Find the phrases that make up at least `share` of all phrases, in a single pass.

    Uses lossy counting: each task emits only the phrases above `share / 4` within each chunk, so
    the long tail of rare phrases is never shuffled. The total error is bounded by `share / 4`.
    As a result, no frequent phrase is missed, no phrase below `0.75 * share` is returned, and
    counts are underestimated by at most `share / 4 * total_phrases`.
    """
    error = share / 4

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, buffered_words = [], 0
        for batch in batches:
            chunk.append(batch["tokens"])
            buffered_words += len(batch["tokens"].flatten())
            if buffered_words >= chunk_words:
                yield _chunk_heavy_hitters(pa.concat_arrays(chunk), sizes, error)
                chunk, buffered_words = [], 0
        if buffered_words:
            yield _chunk_heavy_hitters(pa.concat_arrays(chunk), sizes, error)

    counts = materialize(
        articles.select(tokens(text).alias("tokens"))
        .mapInArrow(count_chunks, "phrase string, seen bigint")
        .groupBy("phrase")
        .agg(F.sum("seen").alias("estimated_count"))
    )
    total = counts.filter("phrase IS NULL").agg(F.sum("estimated_count")).scalar()
    return (
        counts.filter("phrase IS NOT NULL")
        .withColumn("total_phrases", total)
        .filter(col("estimated_count") >= col("total_phrases") * (share - error))
    )
