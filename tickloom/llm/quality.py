"""Quality classifier using gradient-boosted trees over document-level statistics.

The features need no vocabulary, so one model works for every language. The model is fitted on a
bounded sample of labelled documents and applied without a shuffle.
"""

from __future__ import annotations

from collections import Counter
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from tickloom.llm.characters import (
    CHAR_CLASSES,
    to_code_points,
    classify_code_points,
    windows,
)
from tickloom.llm.corpus import limit_arrow_batch_size
from tickloom.llm.trees import GradientBoostedTrees, fit_boosted_trees

SHORT_WORD_LENGTH = 3
SENTENCE_ENDS = (".", "?", "!", '"', "。")

# Count features, grouped by the unit they are normalised by.
COUNTS_BY_UNIT = {
    "characters": (*CHAR_CLASSES, "exclamation_marks"),
    "words": (
        "word_characters",
        "short_words",
        "distinct_words",
        "commonest_word",
        "doubled_words",
        "distinct_triples",
        "full_stops",
        "commas",
    ),
    "lines": ("line_words", "distinct_lines", "finished_lines"),
}
STATISTICS = tuple(
    name for unit, counts in COUNTS_BY_UNIT.items() for name in (unit, *counts)
)
_UNIT_INDICES = np.array(
    [
        STATISTICS.index(unit)
        for unit, counts in COUNTS_BY_UNIT.items()
        for _ in (unit, *counts)
    ]
)


def compute_text_statistics(texts: list[str | None]) -> np.ndarray:
    """Return one row of `STATISTICS` per text, with all zeros for a null or empty text.

    Long texts are processed in windows, so repetition is only measured within each window.
    """
    totals = np.zeros((len(texts), len(STATISTICS)))
    for text_totals, text in zip(totals, texts):
        for _, chunk in windows(text or ""):
            text_totals += _count_features(chunk)
    features = totals / np.maximum(totals[:, _UNIT_INDICES], 1)
    features[:, _UNIT_INDICES] = totals[:, _UNIT_INDICES]
    return features


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    num_trees: int = 48,
    depth: int = 4,
    seed: int = 0,
) -> GradientBoostedTrees:
    """Fit a classifier for `labels.quality` on at most `max_examples` labelled documents.

    Documents are sampled by a hash of `doc_id`, so the sample is independent of partitioning.
    Labels other than 0 or 1, and labels with no matching document, are ignored. If a document has
    several labels, the lowest is used. A model fitted on no examples scores every text 0.5.
    """
    limit_arrow_batch_size(docs.sparkSession)
    sort_keys = [xxhash64("doc_id", lit(seed)), "doc_id"]
    sampled_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sort_keys)
        .limit(max_examples)
    )

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(compute_text_statistics(texts.to_pylist())), pa.list_(pa.float64())
        )

    sample = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "quality", extract_features("text").alias("statistics"))
        .orderBy("doc_id", "statistics")
        .limit(max_examples)
        .toArrow()
    )
    features = (
        sample["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTICS))
    )
    return fit_boosted_trees(features, sample["quality"].to_numpy(), num_trees, depth)


def score_quality(
    docs: DataFrame, model: GradientBoostedTrees, threshold: float = 0.5
) -> DataFrame:
    """Add `score` (the probability of label 1) and `predicted` (1 if `score >= threshold`, else 0).

    Only `text` is read, and it is never truncated. A null text is scored as an empty string. All
    rows are retained, including duplicates, and existing columns with either name are overwritten.
    """
    scored = docs.withColumn("score", _score(docs.sparkSession, model))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: GradientBoostedTrees, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that `score_quality` predicts as 1, with columns unchanged."""
    return docs.filter(_score(docs.sparkSession, model) >= threshold)


def _score(spark: SparkSession, model: GradientBoostedTrees) -> Column:
    limit_arrow_batch_size(spark)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(compute_text_statistics(texts.to_pylist())))

    return score("text")


def _count_features(chunk: str) -> list[int]:
    """Return the raw counts for a chunk of text, in `STATISTICS` order."""
    words = chunk.split()
    lengths = np.fromiter(map(len, words), np.intp, len(words))
    frequencies = Counter(words)
    lines = list(filter(None, map(str.strip, chunk.split("\n"))))
    return [
        len(chunk),
        *np.bincount(
            classify_code_points(to_code_points(chunk)), minlength=len(CHAR_CLASSES)
        ),
        chunk.count("!"),
        len(words),
        lengths.sum(),
        np.count_nonzero(lengths <= SHORT_WORD_LENGTH),
        len(frequencies),
        max(frequencies.values(), default=0),
        sum(map(eq, words, words[1:])),
        len(set(zip(words, words[1:], words[2:]))),
        chunk.count("."),
        chunk.count(","),
        len(lines),
        len(words),
        len(set(lines)),
        sum(line.endswith(SENTENCE_ENDS) for line in lines),
    ]
