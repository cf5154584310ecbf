from __future__ import annotations

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    make_corpus,
    prose,
    table,
    with_conflicting_columns,
)
from tickloom.llm import queries
from tickloom.llm.language import (
    fit_language_model,
    identify_languages,
    iter_subword_buckets,
)
from tickloom.llm.models import load_model, save_model

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
TRAINING_ROWS = [
    (i, prose(40, i, lang), lang) for i, lang in enumerate(["en", "de", "fr"] * 100)
]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (-1, None, "en"),
        (-2, "123", "xx"),
        (-3, "no label", None),
        (None, "Thin he.", "en"),
    ]
    return fit_language_model(
        table(spark, TRAINING_ROWS + edge_case_rows, LABELLED_SCHEMA)
    )


def test_subwords_are_character_ngrams_with_word_boundary_markers():
    def get_buckets(text):
        return sorted(np.concatenate(list(iter_subword_buckets(text, 1 << 30))))

    # Expected n-grams by length: a b, <a ab b>, <ab ab>, <ab>
    assert len(set(get_buckets("ab"))) == len(get_buckets("ab")) == 8
    assert get_buckets("AB, 12 cde!") == sorted(get_buckets("ab") + get_buckets("cde"))


def test_identifies_unseen_texts_and_rejects_unknown_script(spark, model):
    texts = {lang: prose(30, 999, lang) for lang in SYLLABLES}
    predictions = collect_by_id(
        identify_languages(make_corpus(spark, texts.values()), model), "text"
    )
    for lang in ("en", "de", "fr"):
        assert (
            predictions[texts[lang]].lang_pred,
            predictions[texts[lang]].rejected,
        ) == (lang, False)
    assert (
        predictions[texts["ru"]].rejected
        and predictions[texts["ru"]].lang_pred in model.languages
    )


def test_scores_are_calibrated_and_rejection_improves_precision(model):
    cases = [
        (prose(1, 5000 + i, lang)[:2], lang)
        for i, lang in enumerate(model.languages * 200)
    ]
    predictions = [(model.identify(text), lang) for text, lang in cases]
    correct = np.array([prediction[0] == lang for prediction, lang in predictions])
    scores = np.array([prediction[1] for prediction, _ in predictions])
    accepted = np.array([not prediction[2] for prediction, _ in predictions])
    assert abs(scores.mean() - correct.mean()) < 0.1
    assert 0 < accepted.mean() < 1 and correct[accepted].mean() > correct.mean()


def test_long_text_is_not_truncated(model):
    assert (
        model.identify(prose(6000, 1, "en") + " " + prose(30_000, 2, "fr"))[0] == "fr"
    )


def test_handles_edge_case_rows(spark, model):
    docs = with_conflicting_columns(
        table(spark, [(None, text) for text in EDGE_CASE_TEXTS] * 2)
    )
    predictions = identify_languages(docs, model).collect()
    assert model.languages == ("de", "en", "fr")
    assert [row.lang_pred == "und" for row in predictions] == [
        True,
        True,
        True,
        True,
        False,
        False,
    ] * 2
    assert all(0 <= row.score <= 1 and row["a.b"] == "mine" for row in predictions)


def test_save_and_load_preserves_predictions(spark, model, folder):
    save_model(spark, model, folder)
    assert load_model(spark, type(model), folder).identify("Eau") == model.identify(
        "Eau"
    )


def test_empty_training_set(spark):
    empty_model = fit_language_model(table(spark, [], LABELLED_SCHEMA))
    assert empty_model.identify("Some text") == ("und", 0.0, True)
    assert identify_languages(make_corpus(spark, []), empty_model).count() == 0


def test_training_sample_is_independent_of_partitioning(spark):
    model_a, model_b = (
        fit_language_model(
            table(spark, rows, LABELLED_SCHEMA, num_partitions),
            max_examples=60,
            steps=40,
        )
        for rows, num_partitions in ((TRAINING_ROWS, 1), (TRAINING_ROWS[::-1], 3))
    )
    assert np.array_equal(model_a.embeddings, model_b.embeddings)


def test_held_out_accuracy(spark, sample, sample_rows):
    labels = {row["doc_id"]: row["lang"] for row in sample_rows("documents")}
    predictions = collect_by_id(queries.document_languages(spark, sample))
    assert predictions.keys() == labels.keys()
    assert (
        np.mean(
            [
                row.lang_pred == labels[i]
                for i, row in predictions.items()
                if row.held_out
            ]
        )
        >= 0.97
    )
