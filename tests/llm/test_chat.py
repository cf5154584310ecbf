"""Tests for chat formatting and parsing. All chat turns are synthetic."""

from __future__ import annotations

import random

import pytest

from tests.llm.corpora import collect_by_id, table, with_conflicting_columns
from tickloom.llm.chat import (
    ChatTemplate,
    format_reply_trees,
    format_threads,
    parse_conversations,
)

MESSAGES_SCHEMA = """
    conv_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"""
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_formats_highest_scoring_branch(spark):
    rows = [
        (1, 10, None, "user", "Hi 😀", None),
        (1, 11, 10, "assistant", "Go away", 0.1),
        (1, 12, 10, "assistant", "Hello", 0.9),
        (1, 13, 12, "user", "Bye", 0.5),
    ]
    actual = format_reply_trees(table(spark, rows, MESSAGES_SCHEMA)).collect()
    assert [
        (row.leaf_id, row.branch, row.path_score, row.n_turns) for row in actual
    ] == [(13, 1, 0.7, 3)]
    assert actual[0].formatted == (
        "### user: Hi 😀</turn>\n### assistant: Hello</turn>\n### user: Bye</turn>\n"
    )
    assert [tuple(span) for span in actual[0].loss_spans] == [(37, 42)]


@pytest.mark.parametrize("branches", [2, None])
def test_random_trees_match_leaf_to_root_traversal(spark, branches):
    rng, rows, expected = random.Random(0), [], set()
    for conv_id, size in enumerate((1, 2, 9, 40)):
        ids = rng.sample(range(100), size)
        parents = {ids[0]: None} | {
            ids[i]: rng.choice(ids[:i][-3:]) for i in range(1, size)
        }
        scores = {node: float(rng.randint(0, 2)) for node in ids}
        rows += [
            (conv_id, node, parents[node], "user", str(node), scores[node])
            for node in ids
        ]
        paths = [[leaf] for leaf in set(ids) - set(parents.values())]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(key=lambda path: (-sum(map(scores.get, path)) / len(path), path[-1]))
        expected |= {(conv_id, tuple(path)) for path in paths[:branches]}
    actual = parse_conversations(
        format_reply_trees(table(spark, rows, MESSAGES_SCHEMA), branches=branches)
    ).collect()
    paths = [
        (row.conv_id, tuple(int(turn.text) for turn in row.turns)) for row in actual
    ]
    assert sorted(paths) == sorted(expected)


def test_handles_orphans_cycles_and_duplicate_ids(spark):
    rows = [
        (1, 2, 99, "user", "orphan", None),
        (1, 3, 2, None, None, float("nan")),
        (2, 1, 2, "user", "loop", 9.0),
        (2, 2, 1, "user", "loop", 9.0),
        (2, 3, 2, "user", "below the loop", 9.0),
        (2, 4, None, "user", "worse", 1.0),
        (2, 4, None, "user", "better", 2.0),
        (3, 1, 1, "user", "its own parent", 1.0),
        (3, None, None, "user", "no id", 1.0),
        (None, 1, None, "user", "no tree", 1.0),
    ]
    messages = with_conflicting_columns(table(spark, rows, MESSAGES_SCHEMA))
    actual = collect_by_id(parse_conversations(format_reply_trees(messages)), "conv_id")
    assert {
        conv_id: [tuple(turn) for turn in row.turns] for conv_id, row in actual.items()
    } == {
        1: [("user", "orphan"), ("", "")],
        2: [("user", "better")],
    }


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|im_start|>", "\n", "<|im_end|>")]
)
def test_round_trip_preserves_embedded_delimiters(spark, template):
    rng = random.Random(1)
    delimiters = [template.turn_start, template.role_end, template.turn_end]
    fragments = [
        *delimiters,
        *(delimiter[:-1] for delimiter in delimiters),
        *"\\\\0123#>\n é😀",
        "assistant",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    conversations = {
        i: [
            (random_text(), random_text()),
            ("assistant", random_text()),
            ("assistant", ""),
        ]
        for i in range(300)
    }
    conversations[0][1] = ("assistant", random_text() * 50_000)
    rows = [
        (i, position, *turn)
        for i, turns in conversations.items()
        for position, turn in enumerate(turns)
    ]
    formatted = format_threads(table(spark, rows, TURNS_SCHEMA), template)
    actual = collect_by_id(parse_conversations(formatted, template), "conv_id")
    for i, original in conversations.items():
        assert [tuple(turn) for turn in actual[i].turns] == original
        assert actual[i].loss_texts == [
            text for role, text in original if role == "assistant"
        ]
        assert actual[i].formatted.count(template.turn_end) == 3


def test_keeps_rows_with_duplicate_or_null_turn_numbers(spark):
    rows = [
        (1, None, "a", "last"),
        (1, 5, "b", "x"),
        (1, 5, "a", "y"),
        (1, 5, "a", "y"),
    ]
    actual = parse_conversations(
        format_threads(table(spark, rows, TURNS_SCHEMA))
    ).first()
    assert [turn.text for turn in actual.turns] == ["y", "y", "x", "last"]


def test_threads_match_equivalent_reply_trees(spark):
    rows = [
        (1, -3, "user", "a"),
        (1, 8, "assistant", None),
        (1, 9, None, "b"),
        (2, 0, "user", ""),
    ]
    rows.append((None, 0, "user", "no conversation"))
    parents = [None, -3, 8, None, None]
    messages = [
        (*row[:2], parent, *row[2:], None) for row, parent in zip(rows, parents)
    ]
    threads = collect_by_id(
        format_threads(with_conflicting_columns(table(spark, rows, TURNS_SCHEMA))),
        "conv_id",
    )
    assert threads == collect_by_id(
        format_reply_trees(table(spark, messages, MESSAGES_SCHEMA)), "conv_id"
    )
    assert {conv_id: row.n_turns for conv_id, row in threads.items()} == {1: 3, 2: 1}


def test_format_threads_shuffles_once(spark, sample):
    formatted = format_threads(spark.read.parquet(f"{sample}/conversations.parquet"))
    assert (
        formatted._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )


def test_empty_input(spark):
    assert format_threads(table(spark, [], TURNS_SCHEMA)).count() == 0
    assert (
        parse_conversations(
            format_reply_trees(table(spark, [], MESSAGES_SCHEMA))
        ).count()
        == 0
    )


def test_rejects_unparseable_templates():
    for delimiters in (
        ("", ": ", "</t>"),
        ("<t>", "::", "</t>"),
        ("<t>", ": ", "\\end"),
    ):
        with pytest.raises(ValueError):
            ChatTemplate(*delimiters)
