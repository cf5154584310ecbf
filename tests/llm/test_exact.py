from __future__ import annotations

import duckdb
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length

from tests.llm.corpora import make_corpus, table, with_conflicting_columns
from tickloom.llm import queries
from tickloom.llm.exact import (
    DuplicateTracker,
    drop_exact_duplicates,
    group_exact_duplicates,
)


def collect_groups(groups) -> list[tuple]:
    sorted_df = groups.select("doc_id", "keep_id", "group_size", "kept").orderBy(
        "doc_id", "kept"
    )
    return [tuple(row) for row in sorted_df.collect()]


def test_sample_matches_reference_sql(spark, sample):
    conn = duckdb.connect()
    conn.read_parquet(f"{sample}/documents.parquet").create_view("documents")
    expected = conn.sql(queries.EXACT_DUPLICATES_SQL).fetchall()
    assert sorted(
        map(tuple, queries.exact_duplicates(spark, sample).collect())
    ) == sorted(expected)
    assert not all(row[3] for row in expected)


def test_groups_edge_case_rows(spark):
    long_prefix = "ab " * 400_000
    rows = [
        (1, None),
        (2, ""),
        (3, " \v\f"),
        (4, "a b"),
        (5, "a\tb"),
        (None, "ab "),
        (6, "a b"),
    ]
    rows += [(7, "twice"), (7, "twice"), (8, long_prefix + "x"), (9, long_prefix + "y")]
    assert collect_groups(
        group_exact_duplicates(with_conflicting_columns(table(spark, rows)))
    ) == [
        (None, 4, 3, False),
        (1, 3, 3, False),
        (2, 3, 3, False),
        (3, 3, 3, True),
        (4, 4, 3, True),
        (5, 4, 3, False),
        (6, 6, 1, True),
        (7, 7, 2, False),
        (7, 7, 2, True),
        (8, 8, 1, True),
        (9, 9, 1, True),
    ]


def test_dedup_keeps_one_row_per_text_and_shuffles_text_once(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = with_conflicting_columns(
        table(spark, [(1, "a"), (1, "a"), (2, "a"), (None, "b"), (None, "c")])
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert (
        deduped_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 2
    )
    assert sorted((row.text, row.doc_id) for row in deduped_df.collect()) == [
        ("a", 1),
        ("b", None),
        ("c", None),
    ]


def test_empty_corpus(spark):
    assert group_exact_duplicates(make_corpus(spark, [])).count() == 0


def test_recovers_state_after_crash_and_does_not_merge_hash_collisions(spark, folder):
    def colliding_digest(content):
        return length(content).cast("string").cast("binary")

    class CrashingTracker(DuplicateTracker):
        def _record(self, batch_df, batch_id):
            super()._record(batch_df, batch_id)
            raise RuntimeError("stopped before the batch was committed")

    crashing_tracker = CrashingTracker(spark, folder, digest=colliding_digest)
    crashing_tracker.add(table(spark, [(5, "aaa"), (6, "bbb"), (7, "cc")]))
    with pytest.raises(StreamingQueryException):
        crashing_tracker.catch_up()
    restarted_tracker = DuplicateTracker(spark, folder, digest=colliding_digest)
    restarted_tracker.add(table(spark, [(1, "a aa"), (2, "bbb"), (3, "ccc")]))
    restarted_tracker.catch_up()

    assert collect_groups(restarted_tracker.groups()) == [
        (1, 1, 2, True),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (5, 1, 2, False),
        (6, 2, 2, False),
        (7, 7, 1, True),
    ]
    ledger = {
        row.doc_id: (row.first_id, row.is_copy)
        for row in restarted_tracker.ledger().collect()
    }
    assert (ledger[1], ledger[2], ledger[5]) == ((5, True), (5, False), (5, False))
    state_rows = (
        spark.read.format("statestore").load(restarted_tracker.checkpoint).collect()
    )
    entries = [row.value[0] for row in state_rows]
    assert sorted(entry.doc_id for entry in entries) == [5, 7]
    assert all(entry.locator.file.endswith(".parquet") for entry in entries)
