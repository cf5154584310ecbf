from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import collect_by_id, table, with_conflicting_columns
from tickloom.llm import queries
from tickloom.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix

DOCS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def group_by_source(plan) -> dict:
    rows_by_source = defaultdict(list)
    for row in plan.collect():
        rows_by_source[row.source].append(row)
    return rows_by_source


def assert_near_targets(rows_by_source: dict) -> None:
    for rows in rows_by_source.values():
        deviation = sum(row.taken for row in rows) - rows[0].target
        assert abs(deviation) <= max(row["size"] for row in rows) / 2 + 1e-6
        assert max(row.copies for row in rows) - min(row.copies for row in rows) <= 1


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    docs = table(
        spark,
        [(0, "", name) for name in (None, "é", "a", "Z", "s10", "s2", "a")],
        DOCS_SCHEMA,
    )
    weights = dict(assign_cyclic_weights(docs, (5, 2, 1)).collect())
    assert weights == {"Z": 5, "a": 2, "s10": 1, "s2": 5, "é": 2, None: 1}


def test_redistributes_excess_until_all_targets_are_within_cap(spark):
    sizes = {"a": 10, "b": 100, "c": 190}
    docs = table(
        spark, [(0, "w " * size, name) for name, size in sizes.items()], DOCS_SCHEMA
    )
    plan = plan_mix(
        docs, assign_cyclic_weights(docs, (5, 2, 1)), scale=1.5, max_copies=2
    )
    targets = {row.source: row.target for row in plan.collect()}
    assert targets == pytest.approx({"a": 20, "b": 200, "c": 230})


def test_deep_tree_meets_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (i, "w " * rng.randint(1, 40), rng.choice(["a", "a", "b", None]))
        for i in range(900)
    ]
    weights = table(spark, [("a", 1.0), ("b", 2.0), (None, 1.5)], WEIGHTS_SCHEMA)
    plan, repartitioned_plan = (
        plan_mix(
            table(spark, input_rows, DOCS_SCHEMA, num_partitions),
            weights,
            max_copies=2,
            fan_in=8,
        )
        for input_rows, num_partitions in ((rows, 1), (rows[::-1], 3))
    )
    assert_near_targets(group_by_source(plan))
    assert collect_by_id(plan) == collect_by_id(repartitioned_plan)


def test_sampling_rate_is_independent_of_document_length(spark):
    docs = table(
        spark, [(i, "w " * (1, 30)[i % 2], "a") for i in range(6000)], DOCS_SCHEMA
    )
    plan = plan_mix(
        docs, table(spark, [("a", 1.0)], WEIGHTS_SCHEMA), scale=0.3, fan_in=20
    )
    assert dict(plan.groupBy("size").avg("copies").collect()) == pytest.approx(
        {1: 0.3, 30: 0.3}, abs=0.03
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "a b", None),
        (None, "c\td", None),
        (1, None, None),
        (2, " ", "blank"),
    ]
    rows += [(3, "x y z", "twice")] * 2 + [(4, "w " * 500_000, "unweighted")]
    docs = with_conflicting_columns(table(spark, rows, DOCS_SCHEMA))
    weights = table(
        spark,
        [(None, 1.0), ("twice", 1.0), ("blank", 1.0), ("gone", None)],
        WEIGHTS_SCHEMA,
    )
    mixed = mix_sources(docs, weights, max_copies=2)
    assert mixed.columns == docs.columns
    copies = Counter(row.text for row in mixed.collect())
    assert copies == {"a b": 2, "c\td": 2, None: 2, "x y z": 4}


def test_empty_corpus(spark):
    docs = table(spark, [], DOCS_SCHEMA)
    assert mix_sources(docs, assign_cyclic_weights(docs, (1,))).count() == 0


def test_sample_mix_meets_targets(spark, sample, sample_rows):
    plan = queries.source_mix(spark, sample)
    sizes = {
        row["doc_id"]: len(row["text"].encode().split())
        for row in sample_rows("documents")
    }
    rows_by_source = group_by_source(plan)
    assert {i: row["size"] for i, row in collect_by_id(plan).items()} == sizes
    total_target = sum(rows[0].target for rows in rows_by_source.values())
    assert total_target == pytest.approx(1.5 * sum(sizes.values()))
    assert all(row.copies <= 2 for rows in rows_by_source.values() for row in rows)
    assert_near_targets(rows_by_source)
