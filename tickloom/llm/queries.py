"""Queries that apply the operators to landed tables. Each takes a session and the data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, sha2

from tickloom.llm import bpe, exact, language, licences, minhash, mixing, quality, warc
from tickloom.llm.corpus import read_corpus_table
from tickloom.llm.signatures import SimilarityConfig
from tickloom.session import resolve_work_dir
from tickloom.sources.scratch import scratch_space

TOKENIZER_FILE = "word_bpe_49k.json"

# Weights are assigned to sources round-robin. The total budget is 1.5 times the corpus word count.
WEIGHT_CYCLE = (5, 2, 1)
MIX_SCALE = 1.5
MAX_COPIES = 2

EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents)
SELECT doc_id,
    first_value(doc_id) OVER (PARTITION BY content ORDER BY n_chars DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    doc_id = keep_id AS kept,
    sha256(content) AS text_sha256
FROM texts
"""


def get_default_tokenizer_path() -> str:
    """Return the tokenizer file's path under the TOKENIZER_DIR environment variable's directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, 4)
    )
    model = language.fit_language_model(docs.filter("NOT held_out"))
    predictions = language.identify_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def archived_pages(spark: SparkSession, data_dir: str, folder: str = "") -> DataFrame:
    """Write every page to WARC archives, normalise them into `folder`, and read the records back."""
    folder = resolve_work_dir(spark, folder)
    with scratch_space(spark) as scratch:
        pages = read_corpus_table(spark, data_dir, "pages")
        monolithic_archives = warc.write_archives(
            pages, f"{scratch.path}/monolithic", revisit_from=0
        )
        corrupt_archive = (
            warc.normalise_archives(monolithic_archives, folder)
            .filter("error IS NOT NULL")
            .first()
        )
    if corrupt_archive:
        raise OSError(
            f"{corrupt_archive.source} was damaged after it was written: {corrupt_archive.error}"
        )
    records = warc.read_records(warc.read_index(spark, folder))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a third of the labels from training."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, 3)
    )
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_in_fold(1, 3))
    scored = quality.score_quality(docs, quality.fit_quality_model(docs, labels))
    return scored.select("doc_id", "held_out", "score", "predicted")


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_path: str = ""
) -> DataFrame:
    """Return every document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    path = tokenizer_path or get_default_tokenizer_path()
    return bpe.encode_documents(docs, path, packed=True, decoded=True).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the training mix."""
    docs = read_corpus_table(spark, data_dir, "documents")
    weights = mixing.assign_cyclic_weights(docs, WEIGHT_CYCLE)
    return mixing.plan_mix(docs, weights, MIX_SCALE, MAX_COPIES).drop("ticket")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, using a Jaccard threshold of 0.8 on four-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return minhash.group_near_duplicates(
        docs, SimilarityConfig(shingle_words=4, threshold=0.8)
    ).drop("text_hash")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and its effective licence."""
    scanned = licences.scan_licences(read_corpus_table(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id", "licence", "licence_family", "licences", "licence_sentences"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical ignoring whitespace, and flag the one to keep per group."""
    groups = exact.group_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )
    digest = lower(F.hex("digest")).alias("text_sha256")
    return groups.select("doc_id", "keep_id", "group_size", "kept", digest)


def _in_fold(fold: int, num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold
