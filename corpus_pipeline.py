"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes a Spark session, the output of the previous stage, and the directory of the
source tables. Every stage except the last preserves the `documents` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from tickloom.llm import bpe, exact, minhash, mixing, quality
from tickloom.llm.corpus import read_corpus_table
from tickloom.llm.queries import (
    MAX_COPIES,
    MIX_SCALE,
    WEIGHT_CYCLE,
    get_default_tokenizer_path,
)
from tickloom.llm.signatures import SimilarityConfig
from tickloom.session import resolve_work_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents."""
    training_docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return quality.drop_low_quality(
        docs, quality.fit_quality_model(training_docs, labels)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text match, ignoring whitespace."""
    return exact.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on five-word shingles)."""
    return minhash.drop_near_duplicates(
        docs, SimilarityConfig(shingle_words=5, threshold=0.8)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count."""
    weights = mixing.assign_cyclic_weights(docs, WEIGHT_CYCLE)
    return mixing.mix_sources(docs, weights, MIX_SCALE, MAX_COPIES)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning its token IDs and the SHA-256 of the decoded text."""
    passthrough_cols = ("doc_id", "lang", "source")
    encoded = bpe.encode_documents(
        docs, get_default_tokenizer_path(), passthrough_cols, decoded=True
    )
    return encoded.select(
        *passthrough_cols,
        "n_tokens",
        "ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("bpe_encode", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str = "") -> DataFrame:
    """Run all stages on `documents`, writing each output as Parquet under a new `work_dir`."""
    work_dir = resolve_work_dir(spark, work_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{work_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{work_dir}/{name}")
    return docs
