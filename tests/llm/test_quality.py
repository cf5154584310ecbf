from __future__ import annotations

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    prose,
    table,
    with_conflicting_columns,
    words,
)
from tickloom.llm import quality, queries
from tickloom.llm.models import load_model, save_model
from tickloom.llm.trees import GradientBoostedTrees, fit_boosted_trees

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_spam_text(seed: int) -> str:
    """Generate synthetic spam text."""
    return "!! ".join(words(5, seed) * 8).upper()


@pytest.fixture(scope="module")
def model(spark):
    texts = [prose(40, i) if i % 2 else make_spam_text(i) for i in range(120)]
    labels = [(i, i % 2) for i in range(120)] + [
        (1, None),
        (3, 7),
        (None, 1),
        (999, 0),
        (5, 1),
    ]
    return quality.fit_quality_model(
        with_conflicting_columns(make_corpus(spark, texts)),
        table(spark, labels, LABELS_SCHEMA),
    )


def test_text_statistics_match_hand_computed_values():
    actual = dict(
        zip(
            quality.STATISTICS,
            quality.compute_text_statistics(["Go go go go, now.\n#1 offer"])[0],
        )
    )
    expected = {
        "characters": 26,
        "upper": 1 / 26,
        "symbol": 1 / 26,
        "words": 7,
        "word_characters": 20 / 7,
        "distinct_words": 6 / 7,
        "commonest_word": 2 / 7,
        "doubled_words": 1 / 7,
        "lines": 2,
        "finished_lines": 1 / 2,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_boosted_trees_learn_xor_and_match_recursive_traversal():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((features[:, 0] > 0.5) ^ (features[:, 1] > 0)).astype(int)
    ensemble = fit_boosted_trees(features[:2000], labels[:2000], trees=20, depth=3)
    assert (
        (ensemble.probabilities(features[2000:]) > 0.5) == labels[2000:]
    ).mean() > 0.98

    def traverse(row, tree, node=0):
        if node >= 7:
            return ensemble.leaves[tree, node - 7]
        go_right = row[ensemble.features[tree, node]] > ensemble.thresholds[tree, node]
        return traverse(row, tree, 2 * node + (2 if go_right else 1))

    logits = np.array(
        [
            ensemble.base + sum(traverse(row, t) for t in range(20))
            for row in features[:50]
        ]
    )
    assert ensemble.probabilities(features[:50]) == pytest.approx(
        1 / (1 + np.exp(-logits))
    )


def test_drops_unseen_spam_and_preserves_columns(spark, model):
    docs = with_conflicting_columns(
        make_corpus(
            spark,
            [prose(45, 500), make_spam_text(501), prose(60, 502), make_spam_text(503)],
        )
    )
    filtered = quality.drop_low_quality(docs, model)
    assert filtered.columns == docs.columns
    assert [(row.doc_id, row.score) for row in filtered.collect()] == [
        (0, "mine"),
        (2, "mine"),
    ]


def test_handles_edge_case_rows(spark, model):
    docs = with_conflicting_columns(
        table(spark, [(None, text) for text in EDGE_CASE_TEXTS] * 2)
    )
    scored = quality.score_quality(docs, model).collect()
    assert len(scored) == 12 and scored[0].score == scored[1].score
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )


def test_reloaded_model_produces_identical_scores(spark, model, folder):
    save_model(spark, model, folder)
    features = quality.compute_text_statistics([make_spam_text(0), prose(40, 0)])
    scores = load_model(spark, GradientBoostedTrees, folder).probabilities(features)
    assert np.array_equal(scores, model.probabilities(features))


def test_empty_training_set(spark):
    empty_model = quality.fit_quality_model(
        make_corpus(spark, []), table(spark, [], LABELS_SCHEMA)
    )
    assert quality.score_quality(make_corpus(spark, ["text"]), empty_model).first()[
        -2:
    ] == (0.5, 1)
    assert quality.score_quality(make_corpus(spark, []), empty_model).count() == 0


def test_held_out_accuracy(spark, sample, sample_rows):
    predictions = collect_by_id(queries.document_quality(spark, sample))
    held_out_labels = [
        row for row in sample_rows("labels") if predictions[row["doc_id"]].held_out
    ]
    assert len(predictions) == len(sample_rows("documents"))
    assert (
        np.mean(
            [
                predictions[row["doc_id"]].predicted == row["quality"]
                for row in held_out_labels
            ]
        )
        >= 0.97
    )
