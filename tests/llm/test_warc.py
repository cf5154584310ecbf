from __future__ import annotations

import base64
import gzip
import hashlib
import json
import zlib
from pathlib import Path

import pytest

from tests.llm.corpora import collect_by_id, table, with_conflicting_columns
from tickloom.llm import queries, warc

PAGES_SCHEMA = "page_id bigint, url string, html string"


def digest(text: str | None) -> str:
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def split_gzip_members(data: bytes) -> list[bytes]:
    members = []
    while data:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(data))
        data = decompressor.unused_data
    return members


def round_trip(spark, pages, folder, **options):
    archives = warc.write_archives(pages, f"{folder}/whole", **options)
    assert not warc.normalise_archives(archives, f"{folder}/by record").dropna().count()
    return warc.read_records(warc.read_index(spark, f"{folder}/by record"))


def test_normalise_writes_one_gzip_member_per_record_with_valid_index(spark, tmp_path):
    pages = table(
        spark,
        [(i, f"http://example.com/{i}", f"page {i % 30}") for i in range(40)],
        PAGES_SCHEMA,
    )
    assert round_trip(spark, pages, tmp_path, archive_bytes=3000).count() == 40
    sources = sorted((tmp_path / "whole").glob("*.gz"))
    assert len(sources) > 3
    for source, target in zip(
        sources, sorted((tmp_path / "by record").glob("*.gz")), strict=True
    ):
        data = target.read_bytes()
        index = [
            json.loads(line) for line in Path(f"{target}.idx").read_text().splitlines()
        ]
        records = [
            gzip.decompress(data[e["offset"] : e["offset"] + e["length"]])
            for e in index
        ]
        assert (
            split_gzip_members(source.read_bytes()) == [b"".join(records)]
            and split_gzip_members(data) == records
        )
        assert all(e["url"].encode() in record for e, record in zip(index, records))


def test_handles_edge_case_rows(spark, folder):
    # The third payload and URL are crafted to look like the start of another WARC record.
    fake_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    long_html = "é" * 2_000_000
    rows = [
        (5, None, None),
        (-4, "", ""),
        (3, f"http://a{fake_header}", fake_header),
        (7, "http://é", long_html),
    ]
    rows += [
        (8, "u", long_html),
        (8, "u", long_html),
        (None, "u", long_html),
        (9, "u", "twice"),
        (9, "u", "twice"),
    ]
    records = round_trip(
        spark, with_conflicting_columns(table(spark, rows, PAGES_SCHEMA)), folder
    ).collect()
    html_by_id = {page_id: text or "" for page_id, _, text in rows}
    assert sorted(repr(row.page_id) for row in records) == sorted(
        repr(row[0]) for row in rows
    )
    assert {row.page_id: row.refers_to for row in records if row.refers_to} == {
        5: -4,
        8: 7,
    }
    for row in records:
        payload = html_by_id[row.page_id].encode()
        assert (row.payload_bytes, row.payload_digest) == (
            len(payload),
            digest(html_by_id[row.page_id]),
        )
        expected = ("revisit", None) if row.refers_to else ("response", payload)
        assert (row.record_type, row.payload) == expected


def test_small_payloads_are_not_written_as_revisit_records(spark, folder):
    pages = table(
        spark,
        [(i, "u", text) for i, text in enumerate(["ab", "ab", "aé", "aé"])],
        PAGES_SCHEMA,
    )
    records = (
        round_trip(spark, pages, folder, revisit_from=3).orderBy("page_id").collect()
    )
    assert [row.refers_to for row in records] == [None, None, None, 2]


def test_handles_third_party_and_corrupt_archives(spark, tmp_path):
    # Synthetic archives; all but the first are deliberately corrupted.
    record = b"WARC/1.0\r\nwarc-type: resource\r\nX-Long: a\r\n b\r\n"
    record += b"content-length: 2\r\n\r\nhi\r\n\r\n"
    files = {
        "sound": gzip.compress(record * 2) + gzip.compress(record),
        "cut": gzip.compress(record + record[:-5]),
        "unended": gzip.compress(record * 2)[:-8],
        "plain": record,
    }
    (tmp_path / "in").mkdir()
    for name, data in files.items():
        (tmp_path / "in" / f"{name}.warc.gz").write_bytes(data)
    archives = warc.find_archives(spark, str(tmp_path / "in"))
    manifest = warc.normalise_archives(archives, str(tmp_path / "out")).collect()
    results = {
        Path(row.source).name.split(".")[0]: (row.records, bool(row.error))
        for row in manifest
    }
    assert results == {
        "sound": (3, False),
        "cut": (1, True),
        "unended": (2, True),
        "plain": (0, True),
    }
    records = warc.read_records(warc.read_index(spark, str(tmp_path / "out"))).collect()
    assert [(row.record_type, row.payload) for row in records] == [
        ("resource", b"hi")
    ] * 6


def test_handles_empty_input_and_rejects_overwrite(spark, folder):
    assert round_trip(spark, table(spark, [], PAGES_SCHEMA), folder).count() == 0
    with pytest.raises(FileExistsError):
        round_trip(spark, table(spark, [], PAGES_SCHEMA), folder)


def test_sample_payload_sizes_and_digests_match_source_pages(
    spark, sample, sample_rows
):
    records = collect_by_id(queries.archived_pages(spark, sample), "page_id")
    assert {
        i: (row.payload_bytes, row.payload_digest) for i, row in records.items()
    } == {
        page["page_id"]: (len(page["html"].encode()), digest(page["html"]))
        for page in sample_rows("pages")
    }
