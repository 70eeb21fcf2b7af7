"""Binary format of a shard file: a sequence of frames, each containing whole documents.

All numbers are little-endian, and every section of a frame is 8-byte aligned:

==============  ====================================================================================
header          :data:`START_MARK`, then each field of :class:`Header` as an int64
ids, lengths    two sections, each with one int64 per document
block offsets   two uint32 per block, plus a final pair: offsets into the words and the escapes
words, escapes  see :mod:`reeltide.llm.shards.simple8b`
end             :data:`END_MARK`, which occurs nowhere else, making the file splittable across readers
==============  ====================================================================================
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Buffer, Iterator
from itertools import accumulate, count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reeltide.llm.shards import simple8b

START_MARK, END_MARK = b"SIMPLE8B", b"/FRAME01"


class Header(NamedTuple):
    """A frame header. ``part`` is the index of the partition, and ``offset`` is the frame's token offset within it.

    Documents with a null id come first. ``checksum`` is the CRC-32 of the sections. Each 8-byte word of the sections is
    XORed with ``mask``, which is 0 unless the frame body would otherwise contain the end marker.
    """

    part: int
    offset: int
    n_documents: int
    n_without_id: int
    n_tokens: int
    n_words: int
    n_escapes: int
    escape_bytes: int
    checksum: int
    mask: int

    @classmethod
    def read(cls, buffer: Buffer) -> Header:
        """Parse the header at the start of ``buffer``."""
        magic, *fields = _HEADER.unpack(
            bytes(memoryview(buffer)[:HEADER_BYTES]).ljust(HEADER_BYTES)
        )
        if magic != START_MARK:
            raise ValueError("this is not a token shard, or it is damaged")
        return cls(*fields)

    def bounds(self) -> list[int]:
        """Return byte offsets past the header: the five section starts, the last section's end, and the end marker."""
        n_blocks = -(-self.n_tokens // simple8b.IDS_PER_BLOCK)
        sizes = [
            8 * n
            for n in (self.n_documents, self.n_documents, n_blocks + 1, self.n_words)
        ]
        n_bytes = self.escape_bytes * self.n_escapes
        return list(accumulate([0, *sizes, n_bytes, -n_bytes % 8]))


_HEADER = struct.Struct(f"<8s{len(Header._fields)}q")
HEADER_BYTES = _HEADER.size


class Frame(NamedTuple):
    """A batch of documents: their ids, their token counts, and their concatenated, encoded token ids."""

    header: Header
    doc_ids: pa.Array
    lengths: np.ndarray
    encoded: simple8b.EncodedIds

    @classmethod
    def read(cls, buffer: Buffer) -> Frame:
        """Parse the frame at the start of ``buffer``. Raises ``ValueError`` if it is corrupt."""
        header = Header.read(buffer)
        *bounds, payload_size = header.bounds()
        payload = memoryview(buffer)[HEADER_BYTES : HEADER_BYTES + payload_size]
        if (
            len(payload) < payload_size
            or zlib.crc32(payload := _xor_mask(payload, header.mask)) != header.checksum
        ):
            raise ValueError("a frame of this token shard is damaged")
        dtypes = ["<i8", "<i8", "<u4", "<u8", f"<u{header.escape_bytes}"]
        sections = (payload[start:end] for start, end in pairwise(bounds))
        doc_ids, lengths, offsets, words, escapes = map(np.frombuffer, sections, dtypes)
        nullable_doc_ids = pa.array(
            doc_ids, mask=np.arange(header.n_documents) < header.n_without_id
        )
        return cls(
            header,
            nullable_doc_ids,
            lengths,
            simple8b.EncodedIds(words, escapes, offsets.reshape(-1, 2)),
        )

    def ids(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, relative to the start of the frame. Defaults to all of them."""
        start, stop, _ = slice(start, stop).indices(self.header.n_tokens)
        return simple8b.decode(self.encoded, start, max(start, stop))


def _xor_mask(payload: Buffer, mask: int) -> Buffer:
    return (np.frombuffer(payload, "<i8") ^ mask).tobytes() if mask else payload


def encode_frame_body(
    partition_id: int,
    offset: int,
    doc_ids: pa.Array,
    lengths: np.ndarray,
    ids: np.ndarray,
) -> bytes:
    """Serialise a frame, excluding its end marker."""
    words, escapes, offsets = simple8b.encode(ids)
    sections = [
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        lengths.astype("<i8"),
        offsets,
        words,
        escapes,
    ]
    payload = b"".join(
        [*(section.tobytes() for section in sections), bytes(-escapes.nbytes % 8)]
    )
    sizes = (
        len(doc_ids),
        doc_ids.null_count,
        len(ids),
        len(words),
        len(escapes),
        escapes.itemsize,
    )
    fields = (START_MARK, partition_id, offset, *sizes, zlib.crc32(payload))
    candidates = (
        _HEADER.pack(*fields, mask) + _xor_mask(payload, mask) for mask in count()
    )
    return next(body for body in candidates if END_MARK not in body)


def _iter_frames(shard: Buffer) -> Iterator[tuple[Header, memoryview]]:
    remaining = memoryview(shard)
    while remaining:
        header = Header.read(remaining)
        yield header, remaining
        remaining = remaining[HEADER_BYTES + header.bounds()[-1] + len(END_MARK) :]


def read_token_range(shard: Buffer, start: int, stop: int) -> np.ndarray:
    """Read a shard's token ids in ``[start, stop)`` without Spark, e.g. from a memory-mapped file during training.

    For frames outside the range, only the header is read.
    """
    chunks = [np.zeros(0, "<u4")]
    for header, frame in _iter_frames(shard):
        if stop > 0 and start < header.n_tokens:
            chunks.append(Frame.read(frame).ids(max(start, 0), stop))
        start = start - header.n_tokens
        stop = stop - header.n_tokens
    return np.concatenate(chunks)
