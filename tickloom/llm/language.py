"""Language identification using averaged subword embeddings and a linear softmax classifier.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). It is
trained on a bounded sample and applied to full texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, map_from_arrays

from tickloom.llm.characters import (
    MARK,
    UPPER,
    to_code_points,
    classify_code_points,
    windows,
)
from tickloom.llm.corpus import limit_arrow_batch_size, uniform

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
MAX_SUBWORD_LENGTH = 4

# Knuth's constant for 32-bit multiplicative hashing.
HASH_MULTIPLIER = np.uint32(2654435761)

# Each training example is this many subwords, sampled from its entire text. Training on smaller
# subsets as well helps the model handle short texts.
SUBWORD_SAMPLE_SIZE = 256
EXCERPT_LENGTHS = (8, 32, 128, SUBWORD_SAMPLE_SIZE)

BATCH_SIZE = 32
EMBEDDING_LEARNING_RATE = 2.0
SOFTMAX_LEARNING_RATE = 0.2 / BATCH_SIZE

# Every fifth example of each language is held out for calibration.
CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class LanguageModel:
    """Embeddings per subword bucket, softmax weights per language, and calibration parameters.

    Logits are scaled by `sharpness * n / (n + half_evidence)` for a text of n subwords, so that a
    score estimates the probability of a correct prediction. Scores below `threshold` are rejected.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_evidence: float = 0.0
    threshold: float = 0.0

    def probabilities(
        self, mean_embeddings: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Compute calibrated probabilities from mean embeddings and their subword counts."""
        scale = self.sharpness * counts / (counts + self.half_evidence)
        return _softmax(mean_embeddings @ self.weights * scale[:, None])

    def identify(self, text: str | None) -> tuple[str, float, bool]:
        """Return the most likely language, its probability, and whether it is rejected."""
        total, count = np.zeros(len(self.weights)), 0
        for buckets in iter_subword_buckets(text, len(self.embeddings)):
            total += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                buckets, axis=0
            )
            count += len(buckets)
        if not count or not self.languages:
            return UNDETERMINED, 0.0, True
        probs = self.probabilities(total[None] / count, np.array([count]))[0]
        score = float(probs.max())
        return self.languages[probs.argmax()], score, score < self.threshold


def iter_subword_buckets(text: str | None, num_buckets: int) -> Iterator[np.ndarray]:
    """Yield the hash buckets of each word's character n-grams, one array per text window.

    Words are lowercased runs of letters with a boundary marker on either side. Windows without a
    letter are skipped.
    """
    shift = 33 - num_buckets.bit_length()
    for _, chunk in windows(text or ""):
        code_points = to_code_points(f" {chunk.lower()} ")
        char_classes = classify_code_points(code_points)
        if char_classes.min() > UPPER:
            continue
        in_word = char_classes <= MARK
        code_points = (code_points * in_word)[np.r_[True, in_word[1:] | in_word[:-1]]]
        in_word = code_points != 0
        hashes = (code_points + 1) * HASH_MULTIPLIER
        ngram_hashes = [hashes[in_word]]
        valid_mask = np.ones(len(code_points) - 1, bool)
        for size in range(2, MAX_SUBWORD_LENGTH + 1):
            hashes = (hashes[:-1] ^ code_points[size - 1 :]) * HASH_MULTIPLIER
            ngram_hashes.append(hashes[valid_mask])
            valid_mask = valid_mask[:-1] & in_word[size - 1 : -1]
        yield np.concatenate(ngram_hashes) >> shift


def fit_language_model(
    labelled_df: DataFrame,
    max_examples: int = 20_000,
    precision: float = 0.99,
    bucket_bits: int = 16,
    dimensions: int = 16,
    steps: int = 1500,
    seed: int = 0,
) -> LanguageModel:
    """Train on the `text` and `lang` of at most `max_examples` rows, about 1 kB of memory each.

    The sample is stratified evenly by language and selected by a hash of `doc_id`, so it does not
    depend on partitioning. The rejection threshold is the lowest at which accepted predictions on
    the calibration set reach `precision`. Rows with a null language or no letters are ignored. If
    no examples remain, the model predicts `und` for every text.
    """
    num_buckets = 1 << bucket_bits
    example_langs, samples, counts = _sample_examples(
        labelled_df, max_examples, num_buckets, seed
    )
    languages, offsets, labels = np.unique(
        example_langs, return_index=True, return_inverse=True
    )
    rng = np.random.default_rng(seed)
    model = LanguageModel(
        tuple(languages),
        np.zeros((num_buckets, dimensions), np.float32),
        rng.normal(0, dimensions**-0.5, (dimensions, len(languages))).astype(
            np.float32
        ),
    )
    if not len(labels):
        return model
    holdout_mask = (
        np.arange(len(labels)) - offsets[labels] + 1
    ) % CALIBRATION_STRIDE == 0
    _run_sgd(model, samples[~holdout_mask], labels[~holdout_mask], steps, rng)
    calib_mask = holdout_mask if holdout_mask.any() else ~holdout_mask
    return _calibrate(
        model, samples[calib_mask], counts[calib_mask], labels[calib_mask], precision
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its calibrated `score`, and a `rejected` flag for low confidence.

    Only `text` is read, and it is never truncated. A text that is null or has no letters is
    rejected as `und` with score 0. Ties are broken by language name. All rows are preserved,
    including duplicates, and existing columns with these three names are overwritten.
    """
    limit_arrow_batch_size(docs.sparkSession)
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    schema = pa.struct(
        {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
    )

    @arrow_udf("lang_pred string, score double, rejected boolean")
    def identify(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model_bc.value.identify(text) for text in texts.to_pylist()], schema
        )

    prediction = identify("text")
    return docs.withColumns({name: prediction[name] for name in schema.names})


def _sample_examples(
    labelled_df: DataFrame, max_examples: int, num_buckets: int, seed: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each example's language, sampled subwords and subword count, sorted by language."""
    limit_arrow_batch_size(labelled_df.sparkSession)
    labelled_df = labelled_df.select("doc_id", "text", "lang").filter(
        "lang IS NOT NULL"
    )
    lang_counts = (
        labelled_df.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    sampling_rates = map_from_arrays(
        lit([lang for lang, _ in lang_counts]).cast("array<string>"),
        lit([max_examples / len(lang_counts) / n for _, n in lang_counts]).cast(
            "array<double>"
        ),
    )
    schema = pa.struct({"draws": pa.list_(pa.int32()), "subwords": pa.int64()})

    @arrow_udf("draws array<int>, subwords bigint")
    def sample_subwords_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_sample_subwords(text, num_buckets) for text in texts.to_pylist()], schema
        )

    examples = (
        labelled_df.withColumn("ticket", uniform("doc_id", lit(seed)))
        .filter(col("ticket") < sampling_rates[col("lang")])
        .select("lang", "ticket", sample_subwords_udf("text").alias("example"))
        .select("lang", "ticket", "example.*")
        .orderBy("ticket", "lang", "draws")
        .limit(max_examples)
        .toArrow()
        .sort_by("lang")
    )
    counts = examples["subwords"].to_numpy()
    samples = (
        examples["draws"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, SUBWORD_SAMPLE_SIZE)
    )
    usable = counts > 0
    return (
        np.array(examples["lang"].to_pylist(), object)[usable],
        samples[usable],
        counts[usable],
    )


def _sample_subwords(text: str | None, num_buckets: int) -> tuple[np.ndarray, int]:
    rng = np.random.default_rng(len(text or ""))
    reservoir = np.zeros(SUBWORD_SAMPLE_SIZE, np.int32)
    num_seen = 0
    for buckets in iter_subword_buckets(text, num_buckets):
        num_seen += len(buckets)
        replace_mask = rng.random(SUBWORD_SAMPLE_SIZE) < len(buckets) / num_seen
        reservoir[replace_mask] = rng.choice(buckets, replace_mask.sum())
    return reservoir, num_seen


def _run_sgd(
    model: LanguageModel,
    samples: np.ndarray,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Train the model in place with SGD on cross-entropy loss and linear learning rate decay."""
    for step in range(steps):
        batch_indices = rng.integers(len(labels), size=BATCH_SIZE)
        length = EXCERPT_LENGTHS[step % len(EXCERPT_LENGTHS)]
        excerpts = samples[batch_indices][
            :, rng.permutation(SUBWORD_SAMPLE_SIZE)[:length]
        ]
        buckets, inverse = np.unique(excerpts, return_inverse=True)
        flat_indices = (inverse + np.arange(BATCH_SIZE)[:, None] * len(buckets)).ravel()
        bags = np.bincount(flat_indices, minlength=BATCH_SIZE * len(buckets)).reshape(
            BATCH_SIZE, -1
        )
        bags = bags.astype(np.float32) / length
        mean_embeddings = bags @ model.embeddings[buckets]
        errors = _softmax(mean_embeddings @ model.weights)
        errors[np.arange(BATCH_SIZE), labels[batch_indices]] -= 1
        errors *= 1 - step / steps
        model.embeddings[buckets] -= EMBEDDING_LEARNING_RATE * (
            bags.T @ (errors @ model.weights.T)
        )
        model.weights[:] -= SOFTMAX_LEARNING_RATE * (mean_embeddings.T @ errors)


def _calibrate(
    model: LanguageModel,
    samples: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    precision: float,
) -> LanguageModel:
    """Grid-search the logit scale by log loss on held-out excerpts, then choose the threshold."""
    mean_embeddings = np.array(
        [
            model.embeddings[row[:n]].mean(axis=0)
            for n in EXCERPT_LENGTHS
            for row in samples
        ]
    )
    counts = np.concatenate([np.minimum(counts, n) for n in EXCERPT_LENGTHS])
    labels = np.tile(labels, len(EXCERPT_LENGTHS))
    # Label smoothing prevents overconfidence on a small calibration set with no errors.
    smoothing = 1 / (len(labels) + 2)

    def loss(candidate: LanguageModel) -> float:
        log_probs = np.log(candidate.probabilities(mean_embeddings, counts) + 1e-300)
        return (
            -(1 - smoothing) * log_probs[np.arange(len(labels)), labels].mean()
            - smoothing * log_probs.mean()
        )

    param_grid = product(np.geomspace(0.25, 16, 13), (0.0, 4.0, 16.0, 64.0, 256.0))
    model = min(
        (replace(model, sharpness=s, half_evidence=h) for s, h in param_grid), key=loss
    )
    probs = model.probabilities(mean_embeddings, counts)
    order = np.argsort(-probs.max(axis=1))
    cumulative_correct = np.cumsum((probs.argmax(axis=1) == labels)[order])
    meets_target = cumulative_correct >= precision * np.arange(1, len(order) + 1)
    return replace(
        model, threshold=float(probs.max(axis=1)[order][meets_target].min(initial=1.0))
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
