from __future__ import annotations

import math
import random
from itertools import combinations, permutations

import numpy as np
import pytest

from tests.llm.corpora import (
    collect_by_id,
    make_corpus,
    table,
    with_conflicting_columns,
    words,
)
from tickloom.llm import minhash, queries
from tickloom.llm.components import connected_components
from tickloom.llm.minhash import drop_near_duplicates, group_near_duplicates
from tickloom.llm.overlaps import ShingleOverlaps
from tickloom.llm.signatures import SimilarityConfig
from tickloom.sources.scratch import scratch_space


def find_component_roots(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_groups(texts: dict, shingle_size: int) -> dict:
    def get_shingles(text):
        tokens = (text or "").encode().lower().split()
        ngrams = (
            tokens[i : i + shingle_size]
            for i in range(max(len(tokens) - shingle_size + 1, 1))
        )
        return {b" ".join(ngram) for ngram in ngrams if ngram}

    def is_similar(a, b):
        overlap = (
            len(a & b) if 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b)) else 0
        )
        return overlap and 100 * overlap >= 80 * (len(a) + len(b) - overlap)

    shingles = {i: get_shingles(text) for i, text in texts.items()}
    roots = find_component_roots(
        shingles,
        [
            (a, b)
            for a, b in combinations(shingles, 2)
            if is_similar(shingles[a], shingles[b])
        ],
    )
    return {i: (len(shingles[i]), roots[i], roots[i] == i) for i in shingles}


def collect_groups(groups) -> dict:
    return {
        i: (row.n_shingles, row.component_id, row.kept)
        for i, row in collect_by_id(groups).items()
    }


def test_sample_groups_match_brute_force(spark, sample, sample_rows):
    texts = {row["doc_id"]: row["text"] for row in sample_rows("documents")}
    expected = brute_force_groups(texts, 4)
    assert collect_groups(queries.near_duplicates(spark, sample)) == expected
    assert sum(not kept for _, _, kept in expected.values()) > 20


def test_large_buckets_near_threshold_match_brute_force(spark):
    rng = random.Random(0)
    base_words = words(200, 0)
    texts = []
    for variant in range(60):
        edited = list(base_words)
        for step in range(2):
            for position in rng.sample(range(200), rng.randint(2, 5)):
                edited[position] = f"edit{variant}x{step}"
            texts.append(" ".join(edited))
    chain_words = words(400, 1)
    passage = " ".join(words(80, 2))
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 10)]
    texts += [f"{passage} {' '.join(words(12, 10 + i))}" for i in range(40)] + [
        passage
    ] * 30
    rng.shuffle(texts)
    expected = brute_force_groups(dict(enumerate(texts)), 5)
    assert 20 < sum(kept for _, _, kept in expected.values()) < 120
    assert (
        collect_groups(group_near_duplicates(make_corpus(spark, texts), block_size=8))
        == expected
    )


@pytest.fixture
def seated(monkeypatch) -> list:
    """Record a document's ID once per tile that compares it with unlinked bucket members."""
    doc_ids = []
    original_fn = minhash._seats_with_strangers

    def spy(unresolved):
        assignments = original_fn(unresolved)
        doc_ids.extend(row.doc_id for row in assignments.collect())
        return assignments

    monkeypatch.setattr(minhash, "_seats_with_strangers", spy)
    return doc_ids


def test_skips_pairwise_comparison_when_only_one_passage_is_shared(spark, seated):
    passage = " ".join(words(140, 4))
    texts = [f"{passage} {' '.join(words(60, 100 + i))}" for i in range(200)]
    texts.append(texts[-1] + " more")
    groups = collect_groups(group_near_duplicates(make_corpus(spark, texts)))
    assert [i for i, (_, _, kept) in groups.items() if not kept] == [200]
    assert set(seated) <= {199, 200}


def test_skips_pairwise_comparison_of_large_groups_below_threshold(spark, seated):
    variants = [" ".join(words(340, 5) + words(60, seed)) for seed in (6, 7)]
    texts = [f"{variants[i % 2]} copy{i}" for i in range(300)]
    groups = collect_groups(group_near_duplicates(make_corpus(spark, texts)))
    assert [groups[i][1] for i in range(300)] == [0, 1] * 150
    assert not seated


@pytest.mark.parametrize("body", [80, 45])
def test_syndicated_articles_are_not_paired_by_site_boilerplate(spark, seated, body):
    def make_text(prefix: str, count: int) -> str:
        return " ".join(f"{prefix}x{i}" for i in range(count))

    articles = [make_text(f"article{i}", body) for i in range(300)]
    texts = [
        f"{make_text(site, 240)} {article}" for site in "ab" for article in articles
    ]
    texts.append(texts[-1] + " more")
    groups = collect_groups(
        group_near_duplicates(make_corpus(spark, texts), block_size=8)
    )
    assert [i for i, (_, _, kept) in groups.items() if not kept] == [600]
    assert len(seated) < len(texts)


def test_texts_built_from_shared_passages_match_brute_force(spark):
    rng = random.Random(2)
    boilerplate = [f"frame{i}" for i in range(60)]
    passages = [[f"p{i}x{j}" for j in range(rng.randint(2, 9))] for i in range(90)]
    selections = (rng.sample(passages, rng.randint(3, 4)) for _ in range(240))
    texts = [" ".join(sum(selection, boilerplate)) for selection in selections]
    expected = brute_force_groups(dict(enumerate(texts)), 1)
    assert 40 < sum(kept for _, _, kept in expected.values()) < 220
    groups = group_near_duplicates(
        make_corpus(spark, texts), SimilarityConfig(shingle_words=1), block_size=2
    )
    assert collect_groups(groups) == expected


def test_near_duplicates_share_a_prefix_token_marked_strong_in_smaller_document(spark):
    rng = random.Random(3)
    shingle_sets = [set(rng.sample(range(14), rng.randint(4, 12))) for _ in range(300)]
    rows = [
        (i, i, " ".join(map(str, shingles)).encode())
        for i, shingles in enumerate(shingle_sets)
    ]
    texts = table(
        spark, rows + rows[:20], "doc_id bigint, component bigint, text binary"
    )
    with scratch_space(spark) as scratch:
        prefix_rows = (
            ShingleOverlaps(texts, SimilarityConfig(shingle_words=1), scratch)
            .clues(texts)
            .collect()
        )
    prefixes = [
        {row.clue: row.strong for row in prefix_rows if row.doc_id == i}
        for i in range(300)
    ]
    similar_pairs = [
        (a, b)
        for a, b in permutations(range(300), 2)
        if len(shingle_sets[a]) <= len(shingle_sets[b])
        and 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]
    assert len(similar_pairs) > 500
    assert all(
        any(prefixes[a].get(token) for token in prefixes[b]) for a, b in similar_pairs
    )
    assert all(
        len(prefix) <= len(shingles) // 5 + 1
        for prefix, shingles in zip(prefixes, shingle_sets)
    )


def test_links_non_leader_documents_exactly_at_threshold(spark):
    def make_text(prefix: str, count: int) -> str:
        return " ".join(
            [f"common{i}" for i in range(80)] + [f"{prefix}{i}" for i in range(count)]
        )

    # The first 60 documents are the bucket leaders but have no near-duplicates.
    texts = [make_text(f"lead{i}x", 14) for i in range(60)] + [
        make_text("a", 9),
        make_text("b", 11),
    ]
    texts.append(make_text("c", 12))
    expected = brute_force_groups(dict(enumerate(texts)), 1)
    assert [i for i, (_, _, kept) in expected.items() if not kept] == [61]
    assert (
        collect_groups(
            group_near_duplicates(
                make_corpus(spark, texts), SimilarityConfig(shingle_words=1)
            )
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    tokens = words(150_000, 3)
    texts = [
        None,
        "",
        " \n",
        " \n",
        "Two words",
        "two\tWORDS ",
        "É b",
        "é b",
        "a b",
        "a b",
    ]
    texts += ["a b c d e f g h i", "a b c d e f g h", "a b c d e f g"]
    texts += [" ".join(tokens), " ".join(tokens[:130_000]), " ".join(tokens[:100_000])]
    expected = brute_force_groups(dict(enumerate(texts)), 5)
    assert [expected[i][1] for i in (3, 5, 7, 9, 11, 12, 14, 15)] == [
        3,
        4,
        7,
        9,
        10,
        12,
        13,
        15,
    ]
    assert (
        collect_groups(
            group_near_duplicates(with_conflicting_columns(make_corpus(spark, texts)))
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_group_and_null_ids(spark):
    docs = with_conflicting_columns(
        table(spark, [(2, "a b"), (1, "A b"), (1, "A b"), (None, "a b"), (3, "")])
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [row.doc_id for row in deduplicated.orderBy("doc_id").collect()] == [
        None,
        1,
        3,
    ]


def test_empty_corpus(spark):
    assert group_near_duplicates(make_corpus(spark, [])).count() == 0


@pytest.mark.parametrize("miss", [1e-2, 1e-6])
def test_banding_and_pruning_stay_within_miss_probability(miss):
    config = SimilarityConfig(miss_probability=miss)
    prune_probability = sum(
        math.comb(n, m) * 0.8**m * 0.2 ** (n - m)
        for n, min_matches in config.least_matches.items()
        for m in range(min_matches)
    )
    assert (
        miss / 10
        < prune_probability + (1 - 0.8**config.band_values) ** config.bands
        <= miss
    )


def test_pruning_drops_dissimilar_pairs_only():
    config = SimilarityConfig(shingle_words=1)
    base_words = [f"w{i}" for i in range(1000)]
    shingle_sets = (
        config.shingles(" ".join(base_words[:size]).encode())
        for size in (1000, 800, 450)
    )
    signatures = np.array(
        [list(config.signature(shingles)) for shingles in shingle_sets], np.uint8
    )
    _, right = config.plausible(signatures, np.array([0, 0]), np.array([1, 2]))
    assert right.tolist() == [1]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((999, i) for i in range(300, 400)), (7, 7)]
    edges += [(rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(150)]
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    with scratch_space(spark) as scratch:
        actual = connected_components(
            table(spark, edges, "a bigint, b bigint"), scratch
        ).collect()
    assert sorted(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
