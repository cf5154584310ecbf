"""Convert reply trees to formatted conversations with a loss mask.

A message has a `conv_id` (its tree), a `message_id`, the `parent_id` it replies to, a `role`, a
`text` and a `score`. Paths are found by pointer jumping: each self-join of the parent links doubles
the distance covered, so a tree of depth d takes log d joins. Texts are excluded from those joins,
and each aggregation group holds a single path, however many branches a tree has.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    desc_nulls_last,
    first,
    lag,
    length,
    lit,
    nanvl,
    replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_divide,
    when,
)

from tickloom.llm.corpus import limit_arrow_batch_size
from tickloom.relational.combine import prepare_for_skew_join
from tickloom.relational.keys import first_per_key, top_n
from tickloom.session import materialize
from tickloom.sources.scratch import ScratchDirectory, scratch_space

ESCAPE = "\\"
MESSAGE_KEY = ["conv_id", "message_id"]

# Sentinel for a null turn number, so that it sorts last.
MAX_TURN = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Template for a turn: `turn_start`, the role, `role_end`, the text, `turn_end` and a newline.

    Within roles and texts, backslashes and control strings are escaped as a backslash plus a digit.
    Escaping is reversible and prevents content from being parsed as markup.
    `role_end` is escaped only in roles.
    """

    turn_start: str = "### "
    role_end: str = ": "
    turn_end: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if not all(
            re.fullmatch(r"[^\\0-3]+", control) for control in self._controls(True)[1:]
        ):
            raise ValueError(
                "control strings must not be empty, or hold a backslash or 0 to 3"
            )
        for end in (self.role_end, self.turn_end):
            if any(end.startswith(end[offset:]) for offset in range(1, len(end))):
                raise ValueError(
                    f"{end!r} could overlap itself, and so end a field too early"
                )

    def escape(self, text: Column, is_role: bool = False) -> Column:
        """Replace backslashes and control strings with escape sequences."""
        for digit, control in enumerate(self._controls(is_role)):
            text = replace(text, lit(control), lit(f"{ESCAPE}{digit}"))
        return text

    def unescape(self, text: Column, is_role: bool = False) -> Column:
        """Restore the original text by reversing `escape`."""
        for digit, control in reversed(list(enumerate(self._controls(is_role)))):
            text = replace(text, lit(f"{ESCAPE}{digit}"), lit(control))
        return text

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of (`role`, `text`) structs."""

        def parse_turn(turn: Column) -> Column:
            body = substr(turn, lit(len(self.turn_start) + 1))
            parts = split(body, re.escape(self.role_end), 2)
            role = self.unescape(parts[0], True)
            text = self.unescape(parts[1])
            return struct(role.alias("role"), text.alias("text"))

        turns = array_remove(split(formatted, re.escape(f"{self.turn_end}\n")), "")
        return transform(turns, parse_turn)

    def _controls(self, is_role: bool) -> list[str]:
        return [ESCAPE, self.turn_start, self.turn_end, *[self.role_end] * is_role]


def select_best_paths(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """Return the messages on each tree's top `branches` root-to-leaf paths, or all paths if None.

    Each row has its path's `leaf_id`, `path_score` and rank (`branch`), and the message's `height`
    above the leaf. `messages` must be unique on (`conv_id`, `message_id`).
    """
    with scratch_space(messages.sparkSession) as scratch:
        score = nanvl(col("score").cast("double"), lit(None))
        nodes = scratch.keep(
            messages.select(*MESSAGE_KEY, "parent_id", score.alias("score"))
        )
        ancestor_tables = _build_ancestor_tables(nodes, scratch)
        rooted_nodes = ancestor_tables[-1].filter("above IS NULL")
        parent_keys = nodes.select(
            "conv_id", col("parent_id").alias("message_id")
        ).distinct()
        leaves = rooted_nodes.join(parent_keys, MESSAGE_KEY, "left_anti").select(
            *MESSAGE_KEY,
            col("message_id").alias("leaf_id"),
            try_divide("total", "scored").alias("path_score"),
            lit(0).cast("bigint").alias("height"),
        )
        if branches is None:
            path_nodes = leaves.withColumn("branch", lit(None).cast("int"))
        else:
            rank_order = [desc_nulls_last("path_score"), "leaf_id"]
            path_nodes = top_n(leaves, rank_order, branches, ["conv_id"], "branch")
        for level in reversed(range(len(ancestor_tables) - 1)):
            node_and_ancestor = f"""array(
                struct(message_id, height),
                struct(above AS message_id, height + {2**level} AS height))"""
            path_nodes = (
                path_nodes.join(
                    ancestor_tables[level].select(*MESSAGE_KEY, "above"), MESSAGE_KEY
                )
                .selectExpr(
                    "conv_id",
                    "leaf_id",
                    "path_score",
                    "branch",
                    f"inline({node_and_ancestor})",
                )
                .filter("message_id IS NOT NULL")
            )
        return materialize(path_nodes.join(nodes, MESSAGE_KEY, "left_semi"))


def format_reply_trees(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    branches: int | None = 1,
) -> DataFrame:
    """Format each tree's top `branches` root-to-leaf paths, one conversation per path.

    Returns `conv_id`, `leaf_id`, `branch`, `path_score`, `n_turns`, the `formatted` text, and
    `loss_spans`: the `start` and `end` code point offsets of each text from a trained role. Paths are
    ranked by the mean of their non-null scores, with unscored paths last and ties broken by `leaf_id`.

    A null role or text is treated as empty, and texts are never truncated. A message whose parent is
    null or missing is a root. Messages with a null `conv_id` or `message_id`, or with a cycle among
    their ancestors, are dropped. Duplicate ids are resolved by keeping the highest-scoring row. Other
    columns are ignored, and empty input returns no rows.
    """
    messages = messages.select(*MESSAGE_KEY, "parent_id", "score", "role", "text")
    messages = messages.dropna(subset=MESSAGE_KEY)
    dedup_order = [desc_nulls_last("score"), "parent_id"]
    paths = select_best_paths(
        first_per_key(messages.drop("role", "text"), MESSAGE_KEY, dedup_order), branches
    )
    texts = first_per_key(messages, MESSAGE_KEY, [*dedup_order, "role", "text"])
    # When all branches are selected, a root appears on every path of its tree and can skew the join.
    return _format_paths(
        paths.join(
            prepare_for_skew_join(texts) if branches is None else texts, MESSAGE_KEY
        ),
        template,
    )


def format_threads(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format chat logs (conv_id, turn, role, text), treating each turn as a reply to the previous one.

    The output matches `format_reply_trees`, with the last turn as `leaf_id`. Each thread is a single
    path, so one shuffle is enough both to attach path metadata to the texts and to format them.

    Null turns sort last. Rows with the same turn, including duplicates, are ordered by role and
    text. A null role or text is treated as empty, texts are never truncated, and rows with a null
    `conv_id` are dropped. Other columns are ignored, and empty input returns no rows.
    """
    turn = coalesce(col("turn").cast("bigint"), lit(MAX_TURN))
    messages = turns.select("conv_id", turn.alias("message_id"), "role", "text")
    messages = messages.dropna(subset=MESSAGE_KEY)
    parent_id = lag("message_id").over(
        Window.partitionBy("conv_id").orderBy("message_id")
    )
    message_keys = messages.select(MESSAGE_KEY).distinct()
    paths = select_best_paths(
        message_keys.withColumns({"parent_id": parent_id, "score": lit(None)})
    )
    path_metadata = struct("leaf_id", "branch", "path_score", "height").alias("step")
    path_messages = (
        messages.unionByName(
            paths.select(*MESSAGE_KEY, path_metadata), allowMissingColumns=True
        )
        .repartition("conv_id")
        .withColumn(
            "place",
            first("step", ignorenulls=True).over(Window.partitionBy(*MESSAGE_KEY)),
        )
        .filter("step IS NULL")
        .select("conv_id", "role", "text", "place.*")
    )
    return _format_paths(path_messages, template)


def parse_conversations(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add the original `turns` and `loss_texts`, parsed from `formatted` and `loss_spans` alone."""
    limit_arrow_batch_size(conversations.sparkSession)

    # Spark's substring scans from the start of the text, so it would be quadratic in the turn count.
    @arrow_udf("array<string>")
    def extract_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist())
        substrings = [
            [text[span["start"] : span["end"]] for span in row_spans]
            for text, row_spans in rows
        ]
        return pa.array(substrings, pa.list_(pa.string()))

    with_loss_texts = conversations.withColumn(
        "loss_texts", extract_spans("formatted", "loss_spans")
    )
    return with_loss_texts.withColumns(
        {
            "turns": template.parse(col("formatted")),
            "loss_texts": transform("loss_texts", lambda text: template.unescape(text)),
        }
    )


def _format_paths(path_messages: DataFrame, template: ChatTemplate) -> DataFrame:
    """Aggregate the `role` and `text` of each path's messages into one formatted conversation."""
    role = coalesce("role", lit(""))
    prefix = [
        lit(template.turn_start),
        template.escape(role, True),
        lit(template.role_end),
    ]
    text = template.escape(coalesce("text", lit("")))
    suffix = f"{template.turn_end}\n"
    turn = concat(*prefix, text, lit(suffix))
    path_window = (
        Window.partitionBy("conv_id", "leaf_id")
        .orderBy(desc("height"), asc_nulls_last("role"), asc_nulls_last("text"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    span = struct((col("end") - length(text)).alias("start"), "end")
    loss_span = when(role.isin(*template.trained_roles), span)
    sorted_turns = sort_array(collect_list(struct("end", turn.alias("turn"))))
    return (
        path_messages.withColumn(
            "end", F.sum(length(turn)).over(path_window) - len(suffix)
        )
        .groupBy("conv_id", "leaf_id")
        .agg(
            first("branch").alias("branch"),
            first("path_score").alias("path_score"),
            count("*").alias("n_turns"),
            array_join(sorted_turns.turn, "").alias("formatted"),
            sort_array(collect_list(loss_span)).alias("loss_spans"),
        )
    )


def _build_ancestor_tables(
    nodes: DataFrame, scratch: ScratchDirectory
) -> list[DataFrame]:
    """Build binary lifting tables, where table k maps each message to its 2^k-th ancestor (`above`).

    `total` and `scored` are the sum and count of the scores on the way to that ancestor. `above` is
    null once the jump goes past the root.
    """
    initial_exprs = [
        "parent_id AS above",
        "zeroifnull(score) AS total",
        "int(score IS NOT NULL) AS scored",
    ]
    tables = [nodes.selectExpr(*MESSAGE_KEY, *initial_exprs)]
    unresolved_count = None
    while True:
        unresolved = tables[-1].filter("above IS NOT NULL")
        previous_count = unresolved_count
        unresolved_count = unresolved.count()
        # Each level resolves at least one message per unfinished path, so an unchanged count means
        # that only cycles remain.
        if unresolved_count in (0, previous_count):
            return tables
        next_hops = tables[-1].toDF(
            "conv_id", "above", "beyond", "more_total", "more_scored"
        )
        next_level = unresolved.join(
            next_hops, ["conv_id", "above"], "left"
        ).selectExpr(
            *MESSAGE_KEY,
            "beyond AS above",
            "total + zeroifnull(more_total) AS total",
            "scored + zeroifnull(more_scored) AS scored",
        )
        tables.append(
            scratch.keep(next_level.union(tables[-1].filter("above IS NULL")))
        )
