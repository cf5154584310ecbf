"""Write WARC archives, normalise single-stream gzip files, and read records by index.

A WARC file gzipped as a single stream is not splittable: one task must read it from the start.
`normalise_archives` decompresses such a file once, rewrites each record as a separate gzip member,
and stores the member offsets in a sidecar index. This allows random access to records and lets
many tasks read a file in parallel.

Tasks stream files directly through Arrow's file systems. Each step returns a manifest of the
files written by its successful tasks, which is the input to the next step.
"""

from __future__ import annotations

import gzip
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import attrgetter
from typing import BinaryIO
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, floor, length, lit, sha2, unhex

from tickloom.llm import warc_records as records
from tickloom.llm.corpus import map_rows
from tickloom.session import materialize
from tickloom.sources.folders import HadoopDirectory
from tickloom.sources.scratch import scratch_space

INDEX_SUFFIX = ".idx"
INDEX_SCHEMA = """
    archive string, offset bigint, length bigint, record_id string, record_type string,
    url string, payload_digest string"""
RECORD_SCHEMA = """
    page_id bigint, url string, record_type string, refers_to bigint, payload binary,
    payload_bytes bigint, payload_digest string, date string, archive string, offset bigint"""

PLACEHOLDER_URL = "about:blank"
GZIP_WBITS = 16 + zlib.MAX_WBITS

# Archives roll over after ARCHIVE_BYTES of uncompressed records and are read in RANGE_BYTES splits.
ARCHIVE_BYTES = 1 << 30
RANGE_BYTES = 1 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    revisit_from: int | None = 0,
    crawled_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per page (page_id, url, html) to single-stream gzip archives in a new folder.

    Identical payloads of at least `revisit_from` bytes are deduplicated: the lowest `page_id` is
    written as a response and the rest as revisit records that refer to it. Pass None to write only
    responses. Returns a manifest with each archive's `path` and number of `records`.

    Null html becomes an empty payload, a null or empty URL becomes `about:blank`, and control
    characters and spaces in URLs are percent-encoded. A page without an id is always a response,
    and duplicate rows are all written. Payloads are never truncated, extra columns are ignored,
    and empty input produces no archives.
    """
    spark = pages.sparkSession
    date = (
        (crawled_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select(col("page_id").cast("bigint"), "url", payload.alias("payload"))
    pages = pages.withColumn("digest", unhex(sha2("payload", 256)))
    write_partition = partial(
        _write_partition, _create_folder(spark, folder), date, archive_bytes
    )
    with scratch_space(spark) as scratch:
        meets_min_size = length("payload") >= lit(revisit_from)
        digests = scratch.keep(pages.filter(meets_min_size).select("page_id", "digest"))
        originals = scratch.keep(
            digests.groupBy("digest")
            .agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
            .filter("refers_to < last")
        )
        revisits = (
            digests.distinct().join(originals, "digest").filter("page_id > refers_to")
        )
        # Include page_id in the partition key so a large group of duplicates does not cause skew.
        repartitioned = pages.repartition(_num_tasks(spark), "page_id", "digest")
        rows = repartitioned.join(revisits.drop("last"), ["page_id", "digest"], "left")
        rows = rows.sortWithinPartitions("page_id", "digest", "url")
        return materialize(
            map_rows(rows, write_partition, "path string, records bigint")
        )


def find_archives(
    spark: SparkSession, folder: str, pattern: str = "*.warc.gz"
) -> DataFrame:
    """Recursively list the `path` of every archive under a folder."""
    options = {"pathGlobFilter": pattern, "recursiveFileLookup": True}
    return spark.read.load(folder, "binaryFile", **options).select("path")


def normalise_archives(
    archives: DataFrame, folder: str, compression_level: int = 4
) -> DataFrame:
    """Rewrite the archive at each `path` into a new folder, with one gzip member per record.

    Headers and blocks are preserved byte for byte. Each archive gets a `<name>.idx` sidecar with
    one JSON line per record. Returns a manifest with each `source`, its new `path`, the number of
    `records` and an `error`. For a corrupt archive, the complete records before the corruption are
    kept and `error` describes the failure. Multi-member archives are also accepted, null and
    duplicate paths are skipped, and an empty archive produces an empty archive. Each task holds
    one compressed record in memory at a time.
    """
    spark = archives.sparkSession
    output_folder = _create_folder(spark, folder)

    def normalise_partition(rows: Iterator) -> Iterator[tuple]:
        return (
            _normalise_archive(row.path, output_folder, compression_level)
            for row in rows
        )

    paths = archives.select("path").dropna().distinct().repartition(_num_tasks(spark))
    manifest_schema = "source string, path string, records bigint, error string"
    return materialize(map_rows(paths, normalise_partition, manifest_schema))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sidecar indexes of normalised archives, expanding `archive` to a full path."""
    index = spark.read.json(
        folder, INDEX_SCHEMA, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )
    return index.withColumn(
        "archive", concat(lit(f"{HadoopDirectory(spark, folder).path}/"), "archive")
    )


def read_records(index: DataFrame) -> DataFrame:
    """Fetch and decompress only the records referenced by the given `read_index` rows.

    `payload` is the block without its HTTP header. A revisit record has no payload, so its
    `payload_bytes` and `payload_digest` are the values it declares for the page it `refers_to`.
    For other records both are computed from the payload. `page_id` is null in archives written
    by other tools.
    """
    num_tasks = _num_tasks(index.sparkSession)
    byte_range = floor(col("offset") / RANGE_BYTES)
    rows = index.select("archive", "offset", "length").repartition(
        num_tasks, "archive", byte_range
    )
    return map_rows(
        rows.sortWithinPartitions("archive", "offset"), _fetch_records, RECORD_SCHEMA
    )


def _num_tasks(spark: SparkSession) -> int:
    """Return an explicit partition count, or Spark would coalesce small file references into one task."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _create_folder(spark: SparkSession, path: str) -> str:
    parent, _, name = HadoopDirectory(spark, path).path.rpartition("/")
    return HadoopDirectory(spark, f"{parent}/").create(name)


def _write_partition(
    folder: str, date: str, limit: int, pages: Iterator
) -> Iterator[tuple]:
    """Write a partition's archives. Names and contents are deterministic, so retries are idempotent."""
    for file_index, first_page in enumerate(pages):
        path = f"{folder}/pages-{TaskContext.get().partitionId():05d}-{file_index:05d}.warc.gz"
        with (
            records.new_file(path) as file,
            gzip.GzipFile("", "wb", 1, file, 0) as stream,
        ):
            for record_count, page in enumerate(chain([first_page], pages), 1):
                stream.write(_record(page, date))
                if stream.tell() >= limit:
                    break
        yield path, record_count


def _record(page, date: str) -> bytes:
    def make_record_id(page_id: int | None, url: str = "") -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {page_id} {url} {digest}').urn}>"

    digest = records.sha1_base32(page.payload)
    is_revisit = page.refers_to is not None
    url = re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page.url or PLACEHOLDER_URL
    )
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page.payload),
    }
    block = records.serialize_header("HTTP/1.1 200 OK", http_fields) + (
        b"" if is_revisit else page.payload
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(
            page.page_id, url if page.page_id is None else ""
        ),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": make_record_id(page.refers_to),
            "Refers-To-Page-ID": page.refers_to,
        }
    return records.serialize_header("WARC/1.1", fields) + block + records.RECORD_END


def _normalise_archive(
    source: str, folder: str, compression_level: int
) -> tuple[str, str, int, str | None]:
    # The path digest prevents collisions between same-named archives from different folders.
    stem = (
        source.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc").lstrip("._")
    )
    name = f"{stem}-{records.sha1_base32(source.encode())[:13].lower()}.warc.gz"
    path = f"{folder}/{name}"
    record_count = 0
    error = None
    with (
        records.open_file(source) as file,
        records.new_file(path + INDEX_SUFFIX) as sidecar,
        records.new_file(path) as archive,
    ):
        try:
            for record_count, (fields, member) in enumerate(
                _iter_gzip_members(file, compression_level), 1
            ):
                entry = {
                    "archive": name,
                    "offset": archive.tell(),
                    "length": len(member),
                    "record_id": fields.get("warc-record-id"),
                    "record_type": fields.get("warc-type"),
                    "url": fields.get("warc-target-uri"),
                    "payload_digest": fields.get("warc-payload-digest"),
                }
                archive.write(member)
                sidecar.write(f"{json.dumps(entry)}\n".encode())
        except (
            records.CorruptArchiveError,
            EOFError,
            gzip.BadGzipFile,
            zlib.error,
        ) as exc:
            error = str(exc)
    return source, path, record_count, error


def _iter_gzip_members(
    file: BinaryIO, compression_level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Decompress a file in one pass, yielding each record's fields and the record as a gzip member."""
    with gzip.GzipFile("", "rb", fileobj=file) as stream:
        while header := records.read_header(stream):
            fields = records.parse_header_fields(header)
            compressor = zlib.compressobj(compression_level, wbits=GZIP_WBITS)
            chunks = chain(
                [header], records.read_block(stream, fields), [records.RECORD_END]
            )
            yield fields, b"".join(
                map(compressor.compress, chunks)
            ) + compressor.flush()


def _fetch_records(entries: Iterator) -> Iterator[tuple]:
    for archive, group in groupby(entries, attrgetter("archive")):
        with records.open_file(archive) as file:
            for entry in group:
                member = file.read_at(entry.length, entry.offset)
                yield *_parse_record(
                    zlib.decompress(member, GZIP_WBITS)
                ), archive, entry.offset


def _parse_record(record: bytes) -> tuple:
    def parse_int(text: str | None) -> int | None:
        return int(text) if text and text.removeprefix("-").isdecimal() else None

    stream = io.BytesIO(record)
    fields = records.parse_header_fields(records.read_header(stream))
    http_header = b""
    payload = b"".join(records.read_block(stream, fields))
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(records.RECORD_END)
    if fields.get("warc-type") == "revisit":
        declared_digest = (
            fields.get("warc-payload-digest", "").rpartition(":")[2] or None
        )
        payload_fields = (
            None,
            parse_int(records.parse_header_fields(http_header).get("content-length")),
            declared_digest,
        )
    else:
        payload_fields = payload, len(payload), records.sha1_base32(payload)
    return (
        parse_int(fields.get("page-id")),
        fields.get("warc-target-uri"),
        fields.get("warc-type"),
        parse_int(fields.get("refers-to-page-id")),
        *payload_fields,
        fields.get("warc-date"),
    )
