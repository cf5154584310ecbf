from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tickloom.llm.corpus import SCHEMAS

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def test_each_stage_transforms_the_corpus(spark, sample_rows, sample, tmp_path):
    high_quality_ids = {
        row["doc_id"] for row in sample_rows("labels") if row["quality"] == 1
    }
    documents = [tuple(row.values()) for row in sample_rows("documents")]
    original = next(
        row for row in documents if row[0] in high_quality_ids and len(row[1]) > 3000
    )
    # Synthetic documents: spam, a copy with its last space removed, and a copy with an extra word.
    head, _, tail = original[1].rpartition(" ")
    injected = {
        10**6: "BUY!! NOW!! " * 90,
        10**6 + 1: head + tail,
        10**6 + 2: original[1] + " End.",
    }
    rows = documents + [
        (i, text, "en", "src0", len(text)) for i, text in injected.items()
    ]
    table(spark, rows, SCHEMAS["documents"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.read.parquet(f"{sample}/labels.parquet").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    tokens = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages")
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/stages/{name}") for name in STAGE_NAMES
    ]
    id_counts = [
        Counter(row.doc_id for row in df.select("doc_id").collect()) for df in stage_dfs
    ]
    assert all(df.columns == list(sample_rows("documents")[0]) for df in stage_dfs[:-1])
    assert [len(injected.keys() & counts.keys()) for counts in id_counts[:3]] == [
        2,
        1,
        0,
    ]
    assert (
        len(high_quality_ids - id_counts[0].keys()) <= 1 and original[0] in id_counts[0]
    )
    assert (
        id_counts[0] > id_counts[1] > id_counts[2]
        and id_counts[3].keys() <= id_counts[2].keys()
    )
    assert set(id_counts[3].values()) == {1, 2} and id_counts[4] == id_counts[3]
    assert tokens.filter("n_tokens = 0 OR n_tokens != size(ids)").count() == 0


def test_each_stage_handles_edge_case_rows_and_empty_input(spark, sample):
    rows = [(i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)] * 2
    docs = with_conflicting_columns(
        table(spark, [*rows, (None,) * 5], SCHEMAS["documents"])
    )
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, sample)
        assert {row.doc_id for row in result.collect()} <= {*range(6), None}
        assert name == STAGE_NAMES[-1] or result.dtypes == docs.dtypes
        assert stage(spark, docs.limit(0), sample).count() == 0
