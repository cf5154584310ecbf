"""Exact deduplication as a stateful streaming query.

Documents are appended to a content log, which a streaming query reads. Its state is stored on disk
in RocksDB and never expires. For each digest it holds the id of the first document seen and a
locator, the file and row of that document's content. A later document with the same digest is a
candidate, and counts as a duplicate only after a byte comparison with the first document.

State is updated by an aggregation, so partial aggregation reduces even a heavily skewed duplicate
group to one row per task.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    current_timestamp,
    explode,
    expr,
    isnull,
    length,
    lit,
    pmod,
    raise_error,
    replace,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.streaming import StreamingQuery

from tickloom.llm.corpus import filter_kept_docs, text_hash
from tickloom.relational.combine import prepare_for_skew_join
from tickloom.session import changed_settings, materialize
from tickloom.sources.folders import HadoopDirectory
from tickloom.sources.scratch import ScratchDirectory, scratch_space

WHITE_SPACE = " \t\n\v\f\r"

CONTENT_SCHEMA = (
    "doc_id bigint, text_hash bigint, n_chars int, content binary, digest binary"
)
LEDGER_SCHEMA = """
    doc_id bigint, text_hash bigint, n_chars int, digest binary, variant binary,
    locator struct<file: string, row: bigint>, first_id bigint, is_copy boolean"""

# Content files are hashed into this many buckets, so a batch reads only the buckets it needs.
NUM_FILE_BUCKETS = 4096

STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
ROCKSDB_STATE_CONFIG = {
    f"{STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
    f"{STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}

Transform = Callable[[Column], Column]


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, text)


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest as 32 raw bytes."""
    return unhex(sha2(content, 256))


class DuplicateTracker:
    """Detects duplicates among all documents ever added to a folder, across runs and restarts.

    Texts are equal if they are identical after `normalise`; a null text is treated as empty. The
    `digest` only finds candidates, so hash collisions cost time but never merge different texts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        normalise: Transform = without_white_space,
        digest: Transform = sha256,
    ) -> None:
        self.spark = spark
        self.normalise = normalise
        self.digest = digest
        self._folder = HadoopDirectory(spark, folder)
        for subdir in ("content", "ledger"):
            if not self._folder.has(subdir):
                self._folder.create(subdir)
        self._content = f"{self._folder.path}/content"
        self.checkpoint = f"{self._folder.path}/checkpoint"

    def add(self, docs: DataFrame) -> None:
        """Append documents to the content log, the source of the streaming query."""
        text = coalesce("text", lit(""))
        content_df = docs.select(
            col("doc_id").cast("bigint"),
            text_hash(),
            length(text).alias("n_chars"),
            self.normalise(text).cast("binary").alias("content"),
        )
        hashed_df = content_df.withColumn("digest", self.digest(col("content")))
        hashed_df.write.parquet(self._content, mode="append", compression="zstd")

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a streaming query that checks new documents for duplicates every `interval`."""
        return self._start(ROCKSDB_STATE_CONFIG, processingTime=interval)

    def catch_up(self) -> None:
        """Process the documents added since the last run, then unload the state store."""
        settings = ROCKSDB_STATE_CONFIG | {
            f"{STATE_STORE_PREFIX}.unloadOnCommit": "true"
        }
        self._start(settings, availableNow=True).awaitTermination()

    def ledger(self) -> DataFrame:
        """Return each processed row with its digest's `first_id` and an `is_copy` flag.

        `is_copy` marks duplicates of that first row. Ledger rows are immutable, and `variant` is
        empty unless there was a digest collision.
        """
        reader = self.spark.read.schema(LEDGER_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(f"{self._folder.path}/ledger")

    def groups(self) -> DataFrame:
        """Return each processed row with its group's current size and the id of the row to keep.

        See `group_exact_duplicates` for how that row is chosen.
        """
        group_keys = ["digest", "variant"]
        sort_key = struct(
            -col("n_chars"), isnull("doc_id"), "doc_id", "text_hash", "locator"
        )
        ledger_df = self.ledger()
        best_df = ledger_df.groupBy(*group_keys).agg(
            F.min(sort_key).alias("best"), count("*").alias("group_size")
        )
        return ledger_df.join(prepare_for_skew_join(best_df), group_keys).select(
            "doc_id",
            col("best.doc_id").alias("keep_id"),
            "group_size",
            expr("locator = best.locator").alias("kept"),
            "digest",
            "first_id",
            "text_hash",
        )

    def _start(self, settings: dict[str, str], **trigger_options) -> StreamingQuery:
        log_df = self.spark.readStream.schema(CONTENT_SCHEMA).parquet(self._content)
        docs_df = log_df.select(
            "digest", "doc_id", "text_hash", "n_chars", _row_locator()
        )
        # Order by batch timestamp first, so later batches never replace an existing state entry.
        entry = F.min(struct("seen_at", "doc_id", "locator")).alias("entry")
        state_df = (
            docs_df.withColumn("seen_at", current_timestamp())
            .groupBy("digest")
            .agg(entry)
        )
        writer = (
            docs_df.unionByName(state_df, allowMissingColumns=True)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self._record)
        )
        with changed_settings(self.spark, settings):
            return writer.trigger(**trigger_options).start()

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's documents to the ledger. Idempotent if the batch is replayed."""
        batch_dir = f"ledger/batch-{batch_id}"
        with scratch_space(batch_df.sparkSession) as scratch:
            batch_df = scratch.keep(batch_df)
            if self._folder.has(batch_dir):
                return
            state_df = batch_df.filter("entry IS NOT NULL").selectExpr(
                "digest", "entry.doc_id AS first_id", "entry.locator AS first_locator"
            )
            docs_df = scratch.keep(
                batch_df.filter("entry IS NULL").drop("entry").join(state_df, "digest")
            )
            collisions_df = self._collisions(
                docs_df.filter("locator != first_locator"), scratch
            )
            verified_df = docs_df.join(collisions_df, "locator", "left").withColumns(
                {
                    "is_copy": expr("locator != first_locator AND variant IS NULL"),
                    "variant": coalesce("variant", lit(b"")),
                }
            )
            with self._folder.drafting(batch_dir) as staging_path:
                verified_df.drop("first_locator").write.parquet(
                    staging_path, mode="append"
                )

    def _collisions(
        self, candidates_df: DataFrame, scratch: ScratchDirectory
    ) -> DataFrame:
        """Return candidates whose bytes differ from the first document's, stored in `variant`."""
        candidates_df = candidates_df.select("locator", "first_locator")
        locators_df = candidates_df.select(
            explode(array("locator", "first_locator")).alias("locator")
        )
        bucket_rows = (
            locators_df.select(_file_bucket("locator.file")).distinct().collect()
        )
        log_df = scratch.spark.read.schema(CONTENT_SCHEMA).parquet(self._content)
        content_df = scratch.keep(
            log_df.filter(
                _file_bucket("_metadata.file_name").isin(
                    [row[0] for row in bucket_rows]
                )
            )
            .select(_row_locator(), "content")
            .join(locators_df.distinct(), "locator", "left_semi")
        )
        missing_file_error = raise_error(lit(f"a file is missing from {self._content}"))
        return (
            candidates_df.join(content_df, "locator", "left")
            .join(
                content_df.toDF("first_locator", "first_content"),
                "first_locator",
                "left",
            )
            .filter(coalesce(expr("content != first_content"), missing_file_error))
            .select("locator", concat(lit(b"="), "content").alias("variant"))
        )


def group_exact_duplicates(
    docs: DataFrame, normalise: Transform = without_white_space
) -> DataFrame:
    """Group exact duplicates with a temporary `DuplicateTracker`, returning one row per input row.

    In each group, `kept` marks the text with the most code points, with ties broken by smallest
    `doc_id`, nulls last; `keep_id` is that row's id. Only one of several identical rows is kept,
    but all count towards `group_size`. Null, empty and blank texts form one group. Texts are
    compared in full regardless of length, other columns are ignored, and an empty corpus returns
    no rows.
    """
    with scratch_space(docs.sparkSession) as scratch:
        tracker = DuplicateTracker(docs.sparkSession, scratch.path, normalise)
        tracker.add(docs)
        tracker.catch_up()
        return materialize(tracker.groups())


def drop_exact_duplicates(
    docs: DataFrame, normalise: Transform = without_white_space
) -> DataFrame:
    """Return the rows that `group_exact_duplicates` keeps, with their columns unchanged."""
    return filter_kept_docs(docs, group_exact_duplicates(docs, normalise))


def _row_locator() -> Column:
    return expr(
        "struct(_metadata.file_name AS file, _metadata.row_index AS row) AS locator"
    )


def _file_bucket(file_name_col: str) -> Column:
    return pmod(F.hash(file_name_col), NUM_FILE_BUCKETS)
