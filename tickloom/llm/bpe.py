"""BPE encoding and decoding, with chunk deduplication so that shared passages are encoded once.

Texts are split into content-defined chunks, and chunk digests are counted across the corpus. Each
repeated chunk is encoded from one of its documents, and its token ids are joined to the others.
Each document then encodes its remaining text and corrects the chunk boundaries, so the result is
identical to encoding the whole text at once. Texts are compressed and shuffled only once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType
from zstandard import ZstdCompressor, ZstdDecompressor

from tickloom.llm.corpus import limit_arrow_batch_size, map_rows
from tickloom.llm.tokens import ID_BYTES, chunks, codec_for, to_id_lists
from tickloom.session import materialize
from tickloom.sources.scratch import scratch_space

MEAN_CHUNK_SIZE = 512


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_cols: Sequence[str] = ("doc_id",),
    packed: bool = False,
    decoded: bool = False,
    mean_chunk_size: int = MEAN_CHUNK_SIZE,
) -> DataFrame:
    """Tokenize `text` and return each row's `id_cols`, `n_tokens` and token `ids`.

    `tokenizer_path` is a JSON file for the tokenizers library; only the driver needs access to it.
    No special tokens are added, and texts are never truncated. `packed` returns the ids as a binary
    column of little-endian 32-bit integers, and `decoded` adds the text that they decode to.
    Null text is treated as empty. Duplicate rows and rows with null identifiers are preserved,
    other columns are ignored, and an empty corpus returns no rows. `mean_chunk_size` does not
    affect the token ids.
    """
    tokenizer_json = _broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    texts = docs.select(
        xxhash64(*id_cols, "text").alias("key"),
        struct(*id_cols).alias("row"),
        coalesce("text", lit("")).alias("text"),
    )

    @arrow_udf("binary")
    def compress(batch: pa.Array) -> pa.Array:
        return pa.array(
            list(map(ZstdCompressor(1).compress, batch.to_pylist())), pa.binary()
        )

    shared_chunks = find_shared_chunks(texts, mean_chunk_size)
    compressed_texts = texts.withColumn("text", compress(col("text").cast("binary")))
    chunks_by_doc = (
        shared_chunks.join(
            _encode_shared_chunks(
                compressed_texts, shared_chunks, tokenizer_json, mean_chunk_size
            ),
            "digest",
        )
        .groupBy("key")
        .agg(collect_list(struct("digest", "ids")).alias("pieces"))
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(tokenizer_json.value)
        decompress = ZstdDecompressor().decompress
        for batch in batches:
            packed_ids = []
            for text, doc_chunks in zip(
                batch["text"].to_pylist(), batch["pieces"].to_pylist()
            ):
                ids_by_digest = {
                    chunk["digest"]: decompress(chunk["ids"])
                    for chunk in doc_chunks or ()
                }
                packed_ids.append(
                    codec.assemble(
                        decompress(text).decode(), ids_by_digest, mean_chunk_size
                    )
                )
            id_lists = to_id_lists(packed_ids)
            columns = {
                "row": batch["row"],
                "n_tokens": pa.array(
                    [len(ids) // ID_BYTES for ids in packed_ids], pa.int64()
                ),
                "ids": pa.array(packed_ids, pa.binary()) if packed else id_lists,
            }
            yield pa.record_batch(
                columns | ({"decoded": codec.decode(id_lists)} if decoded else {})
            )

    token_schema = StructType.fromDDL(
        f"n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
        + (", decoded string" if decoded else "")
    )
    schema = StructType([texts.schema["row"], *token_schema])
    encoded = compressed_texts.join(chunks_by_doc, "key", "left").mapInArrow(
        encode_batches, schema
    )
    return encoded.select("row.*", *token_schema.names)


def decode_documents(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode the `ids` array into a `decoded` column, replacing any existing column of that name.

    Special tokens are preserved. Null, negative and unknown ids are skipped, and a null or empty
    array decodes to an empty string. No rows are dropped, and no shuffle is required.
    """
    tokenizer_json = _broadcast_tokenizer(df.sparkSession, tokenizer_path)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return codec_for(tokenizer_json.value).decode(ids)

    valid_ids = expr(
        "CAST(coalesce(filter(ids, id -> id >= 0), array()) AS array<int>)"
    )
    return df.withColumn("decoded", decode(valid_ids))


def find_shared_chunks(
    texts: DataFrame, mean_chunk_size: int = MEAN_CHUNK_SIZE
) -> DataFrame:
    """Return a (`key`, `digest`) row for each chunk of `text` that is repeated in the corpus.

    `owner` is the key of the single document responsible for encoding the chunk.
    """

    def hash_chunks(rows: Iterator) -> Iterator[tuple]:
        return (
            (row.key, digest)
            for row in rows
            for digest, _, _ in chunks(row.text, mean_chunk_size)
        )

    with scratch_space(texts.sparkSession) as scratch:
        digests = scratch.keep(
            map_rows(
                texts.select("key", "text"), hash_chunks, "key bigint, digest binary"
            )
        )
        owners = digests.groupBy("digest").agg(
            F.min("key").alias("owner"), count("*").alias("n")
        )
        shared_digests = scratch.keep(owners.filter("n > 1").drop("n"))
        return materialize(digests.distinct().join(shared_digests, "digest"))


def _encode_shared_chunks(
    compressed_texts: DataFrame,
    shared_chunks: DataFrame,
    tokenizer_json: Broadcast,
    mean_chunk_size: int,
) -> DataFrame:
    """Return the `digest` and compressed token `ids` of each shared chunk."""

    def encode_owned_chunks(rows: Iterator) -> Iterator[tuple]:
        codec = codec_for(tokenizer_json.value)
        last_key = None
        compress = ZstdCompressor(1).compress
        decompress = ZstdDecompressor().decompress
        for row in rows:
            if row.key == last_key:
                continue
            text = decompress(row.text).decode()
            pending_digests = set(row.owed)
            last_key = row.key
            for digest, start, end in chunks(text, mean_chunk_size):
                if digest in pending_digests:
                    pending_digests.remove(digest)
                    yield digest, compress(codec.encode(text[start:end]))

    digests_by_owner = (
        shared_chunks.filter("key = owner")
        .groupBy("key")
        .agg(collect_list("digest").alias("owed"))
    )
    # Keep every column of the texts so that Spark can reuse one shuffle exchange for both joins.
    owner_texts = compressed_texts.join(digests_by_owner, "key").sortWithinPartitions(
        "key"
    )
    return map_rows(owner_texts, encode_owned_chunks, "digest binary, ids binary")


def _broadcast_tokenizer(spark: SparkSession, tokenizer_path: str) -> Broadcast:
    limit_arrow_batch_size(spark)
    return spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
