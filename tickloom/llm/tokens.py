"""Task-level helpers for chunked tokenization: chunking, a tokenizer wrapper and boundary repair.

Token ids are packed into bytes as 4-byte little-endian integers.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property, lru_cache
from hashlib import blake2b
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tickloom.llm.characters import WINDOW_SIZE, to_code_points, rolling_hashes, windows

ID_BYTES = 4

# A chunk boundary depends on the preceding BOUNDARY_CONTEXT_SIZE characters. Below MIN_CHUNK_SIZE,
# repairing a chunk's two boundaries costs more than reusing the chunk saves.
BOUNDARY_CONTEXT_SIZE = 16
MIN_CHUNK_SIZE = 96

# Matches a space that ends a word, where a re-encoded span may start or end.
WORD_END = re.compile(r"(?<=\S) ")

# A full cache takes tens of megabytes.
WORD_CACHE_SIZE = 400_000


def chunks(text: str, mean_length: int) -> Iterator[tuple[bytes, int, int]]:
    """Yield the digest, start and end of each content-defined chunk that is worth reusing.

    Boundaries are placed where the rolling hash is below a threshold, so the same passage is
    chunked the same way in every text.
    """

    def iter_boundaries() -> Iterator[int]:
        for start, segment in windows(text, BOUNDARY_CONTEXT_SIZE - 1):
            is_boundary = (
                rolling_hashes(to_code_points(segment), BOUNDARY_CONTEXT_SIZE)
                < (1 << 64) // mean_length
            )
            yield from (
                np.flatnonzero(is_boundary) + start + BOUNDARY_CONTEXT_SIZE
            ).tolist()

    for start, end in pairwise(chain([0], iter_boundaries(), [len(text)])):
        if end - start >= MIN_CHUNK_SIZE and WORD_END.search(text, start + 1, end):
            yield blake2b(text[start:end].encode(), digest_size=16).digest(), start, end


def to_id_lists(packed_ids: Sequence[bytes]) -> pa.ListArray:
    """Convert packed token ids to an Arrow array of integer lists."""
    offsets = np.cumsum([0, *map(len, packed_ids)]) // ID_BYTES
    ids = np.frombuffer(b"".join(packed_ids), "<i4")
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


class TokenizerCodec:
    """Tokenizer wrapper that encodes without adding special tokens, truncating or padding."""

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._reach = max([BOUNDARY_CONTEXT_SIZE, *map(len, added_tokens)])
        probe = " ".join([" t h e  1 2 . .\nin\ng", *added_tokens, ""])
        probe_ids, *per_word_ids = self._encode_all([probe, *probe.split()])
        self._drops_spaces = probe_ids == b"".join(per_word_ids)
        self._words: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Encode a standalone text as packed token ids.

        If the tokenizer uses spaces only as word separators, the ids of recent words are cached.
        """
        if not self._drops_spaces:
            return self._encode_all([text])[0]
        if len(self._words) > WORD_CACHE_SIZE:
            self._words.clear()
        words = text.replace("\n", " ").split(" ")
        if uncached_words := list(set(words).difference(self._words)):
            self._words.update(zip(uncached_words, self._encode_all(uncached_words)))
        ids = b"".join(map(self._words.__getitem__, words))
        for word in uncached_words:
            if len(word) > 2 * BOUNDARY_CONTEXT_SIZE:
                del self._words[word]
        return ids

    def assemble(
        self, text: str, chunk_cache: Mapping[bytes, bytes], mean_length: int
    ) -> bytes:
        """Encode a full text, reusing the token ids of any chunks found in `chunk_cache`."""
        ids, offset = bytearray(), 0
        cached_chunks = (
            [chunk for chunk in chunks(text, mean_length) if chunk[0] in chunk_cache]
            if chunk_cache
            else []
        )
        for digest, start, end in [*cached_chunks, (None, len(text), len(text))]:
            while offset < start:
                stop = _next_word_boundary(text, offset + WINDOW_SIZE, start)
                self._extend(ids, text, offset, stop, self.encode(text[offset:stop]))
                offset = stop
            if digest:
                self._extend(ids, text, start, end, chunk_cache[digest])
                offset = end
        return bytes(ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, keeping special tokens and skipping unknown ids."""
        flat_ids = ids.flatten()
        if self._spellings is None or (pc.max(flat_ids).as_py() or 0) >= len(
            self._spellings
        ):
            texts = self._tokenizer.decode_batch(
                ids.to_pylist(), skip_special_tokens=False
            )
            return pa.array(texts, pa.string())
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._spellings.take(flat_ids)), " "
        )

    def _extend(
        self, ids: bytearray, text: str, boundary: int, end: int, next_ids: bytes
    ) -> None:
        """Extend `ids` in place from `text[:boundary]` to `text[:end]`, using `next_ids` for the rest.

        Tokens near the boundary may be wrong because the two sides were encoded independently. A
        span around it is re-encoded, doubling in size until it matches both sides exactly: on each
        side, the tokens changed by concatenation and the adjacent unchanged token must equal the
        existing ones.
        """
        if not boundary:
            ids += next_ids
            return
        radius = self._reach
        while True:
            start = _previous_word_boundary(text, boundary - radius)
            stop = _next_word_boundary(text, boundary + radius, end)
            left_ids = self.encode(text[start:boundary])
            right_ids = self.encode(text[boundary:stop])
            span_ids = self.encode(text[start:stop])
            prefix_len = _common_prefix_bytes(left_ids, span_ids)
            suffix_len = _common_prefix_bytes(
                right_ids[::-1], span_ids[prefix_len:][::-1]
            )
            left_matches = prefix_len and ids.endswith(
                left_ids[prefix_len - ID_BYTES :]
            )
            right_matches = suffix_len and next_ids.startswith(
                right_ids[: len(right_ids) - suffix_len + ID_BYTES]
            )
            if (left_matches or start == 0) and (right_matches or stop == end):
                del ids[len(ids) - len(left_ids) + prefix_len :]
                ids += (
                    span_ids[prefix_len : len(span_ids) - suffix_len]
                    + next_ids[len(right_ids) - suffix_len :]
                )
                return
            radius *= 2

    def _encode_all(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [
            struct.pack(f"<{len(encoding)}I", *encoding.ids) for encoding in encodings
        ]

    @cached_property
    def _spellings(self) -> pa.Array | None:
        """Token strings indexed by id, or None unless decoding simply joins them with spaces."""
        tokens = list(
            map(self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size()))
        )
        return None if self._tokenizer.decoder or None in tokens else pa.array(tokens)


@lru_cache(maxsize=1)
def codec_for(definition: str) -> TokenizerCodec:
    """Return the codec for a tokenizer's JSON definition, cached per worker across tasks."""
    return TokenizerCodec(definition)


def _common_prefix_bytes(ids: bytes, other_ids: bytes) -> int:
    """Return the length of the common prefix in bytes, rounded down to whole token ids."""
    return len(os.path.commonprefix([ids, other_ids])) // ID_BYTES * ID_BYTES


def _next_word_boundary(text: str, position: int, limit: int) -> int:
    match = WORD_END.search(text, position, limit)
    return match.start() if match else limit


def _previous_word_boundary(text: str, position: int) -> int:
    while position > 0 and not WORD_END.match(text, position):
        position = text.rfind(" ", 0, position)
    return max(position, 0)
