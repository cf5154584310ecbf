from __future__ import annotations

import hashlib
import os
import struct
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    prose,
    table,
    with_conflicting_columns,
)
from tickloom.llm import queries
from tickloom.llm.bpe import decode_documents, encode_documents, find_shared_chunks
from tickloom.llm.tokens import TokenizerCodec, chunks

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]

# Fragments that tokenize differently when a chunk boundary separates them from adjacent text.
EDGE_CASE_FRAGMENTS = "the|ing| | | |  |\n|'|ll|s|é|́|ΟΣ|İ|12|!?|😀| |\x1c|中文".split(
    "|"
)
EDGE_CASE_FRAGMENTS.append("<|endoftext|>")


def get_tokenizer_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def encode_in_chunks(codec: TokenizerCodec, text: str) -> bytes:
    chunk_cache = {
        digest: codec.encode(text[start:end])
        for digest, start, end in chunks(text, 100)
    }
    return codec.assemble(text, chunk_cache, 100)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_chunked_encoding_matches_reference_tokenizer(name):
    codec = TokenizerCodec(Path(get_tokenizer_path(name)).read_text())
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))

    @search(deadline=None)
    @given(st.randoms(use_true_random=True))
    def check_random_text(rng):
        text = "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=600))
        assert encode_in_chunks(codec, text) == pack_ids(
            tokenizer.encode(text, add_special_tokens=False).ids
        )

    check_random_text()


def test_boundary_repair_expands_when_merges_span_spaces():
    merges = [("a", " "), ("a ", "a "), ("a a ", "a a ")]
    tokens = ["a", " ", *"0123456789", *map("".join, merges)]
    tokenizer = Tokenizer(
        models.BPE({token: i for i, token in enumerate(tokens)}, merges)
    )
    text = "".join(f"{i}{'a ' * (20 + i % 37)}" for i in range(1500))
    assert len(list(chunks(text, 100))) > 20
    assert encode_in_chunks(TokenizerCodec(tokenizer.to_str()), text) == pack_ids(
        tokenizer.encode(text).ids
    )


def test_shared_chunks_have_one_owner_regardless_of_offset(spark):
    passage = prose(1500, 0)
    texts = [f"{prose(10 * i, i)} {passage} {prose(50, -i - 9)}" for i in range(1, 5)]
    docs = make_corpus(spark, [*texts, prose(1500, 99)]).withColumnRenamed(
        "doc_id", "key"
    )
    occurrences = find_shared_chunks(docs).collect()
    chunk_lengths = {
        digest: end - start for digest, start, end in chunks(texts[3], 512)
    }
    assert {row.key for row in occurrences} == {0, 1, 2, 3} and {
        row.owner for row in occurrences
    } == {0}
    assert sum(
        chunk_lengths[bytes(row.digest)] for row in occurrences if row.key == 3
    ) > 0.7 * len(passage)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encodes_and_decodes_edge_case_rows(spark, name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    passage = prose(300, 0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a<|endoftext|>b",
        prose(20_000, 1) + passage,
        passage + "  \n x",
    ]
    rows = [
        *enumerate(texts),
        (8, texts[8]),
        (8, "same id"),
        (None, passage),
        (None, None),
    ]
    encoded = encode_documents(
        with_conflicting_columns(table(spark, rows)),
        get_tokenizer_path(name),
        ("doc_id", "text"),
    )
    actual = decode_documents(encoded, get_tokenizer_path(name)).collect()
    assert sorted(repr(row[:2]) for row in actual) == sorted(map(repr, rows))
    for row in actual:
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert (row.n_tokens, row.ids) == (len(ids), ids)
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_decode_skips_invalid_token_ids(spark):
    df = table(spark, [(None,), ([None, -1, 320, 999_999],)], "ids array<int>")
    actual = decode_documents(df, get_tokenizer_path(TOKENIZER_FILES[0])).collect()
    assert [row.decoded for row in actual] == ["", "a</w>"]


def test_empty_corpus(spark):
    assert (
        encode_documents(
            make_corpus(spark, []), get_tokenizer_path(TOKENIZER_FILES[0]), decoded=True
        ).count()
        == 0
    )


def test_sample_matches_reference_tokenizer_and_shuffles_text_once(
    spark, sample, sample_rows, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILES[0]))
    result = queries.document_tokens(spark, sample)
    actual = collect_by_id(result)
    documents = sample_rows("documents")
    encodings = tokenizer.encode_batch(
        [row["text"] for row in documents], add_special_tokens=False
    )
    assert len(actual) == len(documents)
    for row, encoding in zip(documents, encodings):
        decoded = tokenizer.decode(encoding.ids, skip_special_tokens=False).encode()
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_ids(encoding.ids), decoded)
        )
        assert actual[row["doc_id"]][1:] == (len(encoding), *digests)
    assert (
        "ReusedExchange [key" in result._jdf.queryExecution().executedPlan().toString()
    )
