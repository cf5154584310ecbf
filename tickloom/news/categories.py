"""News category classification with multinomial naive Bayes.

The model is a table of per-word weights, so training and prediction use aggregations and joins
that scale to any vocabulary size, and the model can be saved like any other table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_max,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    lit,
    ln,
    log1p,
    rint,
    struct,
    when,
)

from tickloom.functions.numeric import total
from tickloom.functions.text import tokens
from tickloom.news.articles import TEXT_FIELDS
from tickloom.relational.combine import broadcast_if_small
from tickloom.session import materialize

# Sentinel token added to every article. It never occurs in text; its weights are the class priors.
PRIOR_WORD = ""

MAX_CATEGORIES = 500

# Weights are fixed-point integers (millionths), so scores do not depend on summation order.
WEIGHT_SCALE = 1_000_000


def _words() -> Column:
    """Explode to one row per distinct word. Counting words once keeps long articles from dominating."""
    distinct_words = array_distinct(tokens(concat_ws(" ", *TEXT_FIELDS), 1))
    return explode(array_append(distinct_words, PRIOR_WORD)).alias("word")


def train(labelled_articles: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Train a model with columns `word`, `category`, `weight` and, on prior rows, `word_cost`.

    A category's score is its prior plus the weights of the article's words, minus its `word_cost`
    for each in-vocabulary word. The model is sparse: unseen word-category pairs have no row.
    """
    counts = materialize(
        labelled_articles.select("category", _words())
        .groupBy("word", "category")
        .count()
    )
    is_prior = col("word") == PRIOR_WORD
    vocab_size = counts.agg(count_distinct("word")).scalar()

    def to_fixed_point(weight: Column, name: str) -> Column:
        return rint(weight * WEIGHT_SCALE).cast("bigint").alias(name)

    priors = (
        counts.groupBy("category")
        .agg(total("count", is_prior).alias("articles"), F.sum("count").alias("words"))
        .select(
            lit(PRIOR_WORD).alias("word"),
            "category",
            to_fixed_point(ln("articles"), "weight"),
            to_fixed_point(
                ln((col("words") - col("articles")) / smoothing + vocab_size),
                "word_cost",
            ),
        )
    )
    weight = to_fixed_point(log1p(col("count") / smoothing), "weight")
    word_weights = counts.filter(~is_prior).select("word", "category", weight)
    return priors.unionByName(word_weights, allowMissingColumns=True)


def predict(
    articles: DataFrame, model: DataFrame, key_cols: tuple[str, ...] = ("url",)
) -> DataFrame:
    """Return `key_cols`, which must uniquely identify an article, and its `predicted_category`.

    Categories are site sections and few in number, so their priors are collected to the driver and
    each category gets its own aggregate expression. An empty model predicts null.
    """
    prior_rows = model.filter(col("word") == PRIOR_WORD).select("category", "word_cost")
    priors = sorted(prior_rows.take(MAX_CATEGORIES + 1))
    if len(priors) > MAX_CATEGORIES:
        raise ValueError(
            f"the model has over {MAX_CATEGORIES} categories; are they free text?"
        )
    if not priors:
        return articles.select(
            *key_cols, lit(None).cast("string").alias("predicted_category")
        )
    weights = model.groupBy("word").agg(
        *(
            F.sum(when(col("category") == category, col("weight"))).alias(
                f"weight{index}"
            )
            for index, (category, _) in enumerate(priors)
        )
    )
    known_word_count = count("*") - 1
    scores = [
        struct(
            (F.sum(f"weight{index}") - known_word_count * word_cost).alias("score"),
            lit(category).alias("category"),
        )
        for index, (category, word_cost) in enumerate(priors)
    ]
    return (
        articles.select(*key_cols, _words())
        .join(broadcast_if_small(weights), "word")
        .groupBy(*key_cols)
        .agg(array_max(array(*scores))["category"].alias("predicted_category"))
    )
