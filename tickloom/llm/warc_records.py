"""Serialization and parsing of WARC 1.1 records, and file I/O helpers for Spark tasks."""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem, LocalFileSystem

RECORD_END = b"\r\n\r\n"

# Chunk size for copying blocks, also used as the size limit for a record header.
READ_CHUNK_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when a WARC record is malformed or truncated."""


def sha1_base32(payload: bytes) -> str:
    """Return the Base32 SHA-1 digest used in WARC headers, without the `sha1:` prefix."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def serialize_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, omitting fields whose value is None."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + RECORD_END


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase field name."""
    text = header.decode(errors="replace").replace("\r\n", "\n")
    lines = text.replace("\n ", " ").replace("\n\t", " ").split("\n")[1:]
    parts = (line.partition(":") for line in lines)
    return {
        name.strip().lower(): value.strip(" \t")
        for name, colon, value in parts
        if colon
    }


def read_header(stream: BinaryIO) -> bytes:
    """Read the next record header, including its trailing blank line. Return empty bytes at EOF."""
    while (header := stream.readline(READ_CHUNK_BYTES)) in (b"\r\n", b"\n"):
        pass
    if header and not header.startswith(b"WARC/"):
        raise CorruptArchiveError(f"a record starts with {header[:20]!r}")
    while header and not header.endswith((RECORD_END, b"\n\n")):
        line = stream.readline(READ_CHUNK_BYTES)
        if not line or len(header) > READ_CHUNK_BYTES:
            raise CorruptArchiveError("a header has no end")
        header += line
    return header


def read_block(stream: BinaryIO, fields: Mapping[str, str]) -> Iterator[bytes]:
    """Yield the content block that follows a header, in chunks."""
    if not fields.get("content-length", "").isdecimal():
        raise CorruptArchiveError("a record has no Content-Length")
    remaining_bytes = int(fields["content-length"])
    while remaining_bytes:
        chunk = stream.read(min(remaining_bytes, READ_CHUNK_BYTES))
        if not chunk:
            raise CorruptArchiveError("a record is cut short")
        remaining_bytes -= len(chunk)
        yield chunk


def open_file(path: str) -> BinaryIO:
    """Open a file on the shared file system for random-access reads."""
    filesystem, resolved_path = _resolve_filesystem(path)
    return filesystem.open_input_file(resolved_path)


@contextmanager
def new_file(path: str) -> Iterator[BinaryIO]:
    """Write to a temporary file and rename it on success, so failed tasks leave no partial output."""
    filesystem, resolved_path = _resolve_filesystem(path)
    temp_path = f"{resolved_path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=READ_CHUNK_BYTES
    )
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, resolved_path)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path to an Arrow file system and a path within it."""
    if path.startswith(("/", "file:")):
        return LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))
