"""Corpus table schemas and row-processing helpers shared by the operators."""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import shiftrightunsigned, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20
BATCH_ROWS = 10_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless the session already sets a limit."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def map_rows(
    df: DataFrame, func: Callable[[Iterator], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply `func` to each partition, passing named tuples and expecting tuples that match `schema`.

    Input and output are transferred as Arrow batches of bounded size.
    """
    limit_arrow_batch_size(df.sparkSession)
    column_names = df.columns
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_record_batch(results: list[tuple]) -> pa.RecordBatch:
        columns = [
            pa.array(values, dtype)
            for values, dtype in zip(zip(*results), arrow_schema.types)
        ]
        return pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        record_type = namedtuple("Record", column_names)
        tables = ([column.to_pylist() for column in batch.columns] for batch in batches)
        results, batch_size = [], 0
        for result in func(row for table in tables for row in map(record_type, *table)):
            results.append(result)
            batch_size += sum(
                len(value) for value in result if isinstance(value, (bytes, str, list))
            )
            if batch_size >= BATCH_BYTES or len(results) >= BATCH_ROWS:
                yield to_record_batch(results)
                results, batch_size = [], 0
        if results:
            yield to_record_batch(results)

    return df.mapInArrow(process_partition, schema)


def text_hash() -> Column:
    """Return a hash of `text`, used to distinguish rows with a null or duplicate `doc_id`."""
    return xxhash64("text").alias("text_hash")


def filter_kept_docs(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the rows of `docs` marked as `kept` in `verdicts`, deduplicated by id and text hash."""

    # Cast both join keys to the same type so that deduplication can reuse the join's shuffle.
    def build_join_key(hash_col: Column | str) -> Column:
        return (
            struct("doc_id", hash_col)
            .cast("struct<id: bigint, hash: bigint>")
            .alias("key")
        )

    kept_keys = verdicts.where("kept").select(build_join_key("text_hash")).distinct()
    keyed_docs = docs.select(struct("*").alias("row"), build_join_key(text_hash()))
    return keyed_docs.join(kept_keys, "key").dropDuplicates(["key"]).select("row.*")


def uniform(*columns: Column | str) -> Column:
    """Hash `columns` to a pseudo-random number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)
