from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    prose,
    table,
    with_conflicting_columns,
)
from tickloom.llm.characters import to_code_points, rolling_hashes
from tickloom.llm.winnowing import (
    WinnowingConfig,
    fingerprint_similarity,
    matching_positions,
    with_fingerprint,
)

SMALL = WinnowingConfig(gram=3, window=4)


def brute_force_winnow(text: str, config: WinnowingConfig) -> list[int]:
    ngram_size = min(config.gram, len(text))
    ngrams = (
        [text[i : i + ngram_size] for i in range(len(text) - ngram_size + 1)]
        if text
        else []
    )
    hashes = [
        int(rolling_hashes(to_code_points(ngram), ngram_size)[0]) for ngram in ngrams
    ]
    window_size = min(config.window, len(hashes))
    windows = (
        range(i, i + window_size)
        for i in range(len(hashes) - window_size + 1)
        if hashes
    )
    return sorted({min(window, key=lambda i: (hashes[i], -i)) for window in windows})


@given(st.text("ab😀", max_size=40))
def test_selects_rightmost_minimum_hash_per_window(text):
    assert SMALL.marks(text)[1].tolist() == brute_force_winnow(text, SMALL)


@pytest.mark.parametrize(
    "text", [prose(11_000, 0), "ab" * 16_400], ids=["prose", "periodic"]
)
def test_long_texts_match_brute_force_across_chunk_boundaries(text):
    assert WinnowingConfig().marks(text)[1].tolist() == brute_force_winnow(
        text, WinnowingConfig()
    )


@given(st.text(min_size=SMALL.guarantee), st.text(), st.text())
def test_detects_shared_passages_meeting_guarantee_threshold(passage, prefix, suffix):
    left_hashes = SMALL.marks(prefix + passage)[0]
    right_hashes = SMALL.marks(passage + suffix)[0]
    assert set(left_hashes) & set(right_hashes)


def test_matching_positions_locate_shared_passage(spark):
    passage = prose(40, 1)
    text = f"😀 {prose(30, 2)} {passage}"
    other_text = f"{passage} {prose(30, 3)}"
    df = table(
        spark,
        [(text, other_text), (None, ""), ("short", "")],
        "text string, other string",
    )
    df = with_fingerprint(with_fingerprint(df, "a"), "b", "other")
    results = df.select(
        matching_positions(df.a, df.b), fingerprint_similarity(df.a, df.b)
    ).collect()
    matches, similarity = results[0]
    assert matches and 0.2 < similarity < 0.6
    assert all(text[i : i + 20] == other_text[j : j + 20] for i, j in matches)
    assert [tuple(row) for row in results[1:]] == [([], 1.0), ([], 0.0)]


def test_null_fingerprint_yields_null_matches_and_similarity(spark):
    left_df = with_fingerprint(make_corpus(spark, ["same", "alone"]), "a")
    df = left_df.join(
        with_fingerprint(make_corpus(spark, ["same"]), "b"), "doc_id", "left"
    )
    df = df.select(
        "doc_id", matching_positions(df.a, df.b), fingerprint_similarity(df.a, df.b)
    )
    assert sorted(df.collect()) == [(0, [(0, 0)], 1.0), (1, None, None)]


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        table(spark, [(None, text) for text in EDGE_CASE_TEXTS] * 2)
    )
    fingerprints = [row.score for row in with_fingerprint(docs, "score").collect()]
    assert [len(fingerprint.hashes) for fingerprint in fingerprints[:6]] == [
        0,
        0,
        1,
        1,
        1,
        70_000 - 49,
    ]
    assert fingerprints[:6] == fingerprints[6:]
    assert with_fingerprint(make_corpus(spark, [])).count() == 0
