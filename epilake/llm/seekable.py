"""Token files in the Zstandard seekable format, which any zstd tool can decompress to raw little-endian token ids.

A file has three parts:

1. Independent frames, each containing the token ids of one or more complete documents.
2. A skippable frame containing the directory: the byte width of a token id, then each document's id and token count.
3. The seek table: each frame's compressed size, decompressed size and checksum, then a footer with the frame count.
"""

from collections.abc import Iterator, Sequence
from struct import calcsize, pack, unpack, unpack_from
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from epilake.llm.batches import lengths_to_offsets

# Magic numbers, checksum flag and struct layouts defined by the seekable format specification.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER = "<II"
_SEEK_ENTRY = "<III"
_FOOTER = "<IBI"

_DIRECTORY_MAGIC = 0x184D2A50
_DIRECTORY_HEADER = "<II"


class CorruptTokenFile(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return pack(_SKIPPABLE_HEADER, magic, len(content)) + content


class TokenFileWriter:
    """Writes documents to a stream, flushing a frame whenever the buffer reaches ``frame_bytes``."""

    def __init__(self, stream: BinaryIO, id_bytes: int, frame_bytes: int) -> None:
        self.doc_ids: list[int] = []
        self.n_tokens = 0
        self._stream = stream
        self._id_bytes = id_bytes
        self._frame_bytes = frame_bytes
        self._lengths: list[int] = []
        self._entries: list[bytes] = []
        self._pending = bytearray()
        self._compressor = zstandard.ZstdCompressor()

    def add(self, doc_id: int, token_ids: np.ndarray) -> None:
        """Append a document, which must have at least one token."""
        self.doc_ids.append(doc_id)
        self._lengths.append(len(token_ids))
        self.n_tokens += len(token_ids)
        self._pending += token_ids.astype(f"<u{self._id_bytes}").tobytes()
        if len(self._pending) >= self._frame_bytes:
            self._close_frame()

    def finish(self) -> None:
        """Write the last frame, the directory and the seek table."""
        if self._pending:
            self._close_frame()
        payload = np.array([self.doc_ids, self._lengths], "<i8").tobytes()
        directory = (
            pack(_DIRECTORY_HEADER, self._id_bytes, _checksum(payload)) + payload
        )
        self._write_frame(_pack_skippable_frame(_DIRECTORY_MAGIC, directory), b"")
        footer = pack(_FOOTER, len(self._entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC)
        self._stream.write(
            _pack_skippable_frame(_SEEK_TABLE_MAGIC, b"".join(self._entries) + footer)
        )

    def _close_frame(self) -> None:
        self._write_frame(self._compressor.compress(self._pending), self._pending)
        self._pending = bytearray()

    def _write_frame(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries.append(
            pack(_SEEK_ENTRY, len(frame), len(content), _checksum(content))
        )


class TokenFileReader:
    """Reads documents from a seekable stream, loading the seek table and directory eagerly and frames on demand."""

    def __init__(self, stream: BinaryIO, name: str) -> None:
        self._stream, self._name = stream, name
        footer_offset = stream.seek(0, 2) - calcsize(_FOOTER)
        n_frames, flags, magic = unpack(
            _FOOTER, self._read(footer_offset, calcsize(_FOOTER))
        )
        self._require(
            magic == _SEEKABLE_MAGIC and flags == _HAS_CHECKSUMS and n_frames > 0,
            "has no seek table",
        )
        table_bytes = n_frames * calcsize(_SEEK_ENTRY)
        entries = np.frombuffer(
            self._read(footer_offset - table_bytes, table_bytes), "<u4"
        ).reshape(n_frames, 3)
        self._frame_at = lengths_to_offsets(entries[:, 0])
        self._content_at = lengths_to_offsets(entries[:, 1])
        self._checksums = entries[:, 2]

        directory = self._raw_frame(n_frames - 1)[calcsize(_SKIPPABLE_HEADER) :]
        self._require(len(directory) >= calcsize(_DIRECTORY_HEADER), "has no directory")
        self._id_bytes, checksum = unpack_from(_DIRECTORY_HEADER, directory)
        payload = directory[calcsize(_DIRECTORY_HEADER) :]
        self._require(_checksum(payload) == checksum, "has a damaged directory")
        self.doc_ids, lengths = np.frombuffer(payload, "<i8").reshape(2, -1)
        self.token_offsets = lengths_to_offsets(lengths)
        self._require(
            self.token_offsets[-1] * self._id_bytes == self._content_at[-1],
            "has a damaged seek table",
        )

    def documents(
        self, doc_ids: Sequence[int] | None = None
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield (document id, token offset in the file, token ids) for ``doc_ids`` (default: all), in file order."""
        doc_indices = (
            range(len(self.doc_ids))
            if doc_ids is None
            else np.flatnonzero(np.isin(self.doc_ids, doc_ids))
        )
        frame_indices = (
            np.searchsorted(
                self._content_at, self.token_offsets * self._id_bytes, "right"
            )
            - 1
        )
        cached_frame, token_ids = None, None
        for doc_index in doc_indices:
            if frame_indices[doc_index] != cached_frame:
                cached_frame = frame_indices[doc_index]
                token_ids = self._frame_ids(frame_indices[doc_index])
            start, stop = self.token_offsets[doc_index : doc_index + 2].tolist()
            base_offset = self._content_at[cached_frame] // self._id_bytes
            yield int(self.doc_ids[doc_index]), start, token_ids[
                start - base_offset : stop - base_offset
            ]

    def _frame_ids(self, frame_index: int) -> np.ndarray:
        try:
            content = zstandard.decompress(self._raw_frame(frame_index))
        except zstandard.ZstdError as error:
            raise CorruptTokenFile(
                f"{self._name} has a damaged frame {frame_index}"
            ) from error
        self._require(
            _checksum(content) == self._checksums[frame_index],
            f"fails the checksum of frame {frame_index}",
        )
        return np.frombuffer(content, f"<u{self._id_bytes}")

    def _raw_frame(self, frame_index: int) -> bytes:
        start, stop = self._frame_at[frame_index : frame_index + 2].tolist()
        return self._read(start, stop - start)

    def _read(self, start: int, size: int) -> bytes:
        self._require(0 <= start <= self._stream.seek(0, 2) - size, "is cut off")
        self._stream.seek(start)
        return self._stream.read(size)

    def _require(self, condition: bool, message: str) -> None:
        if not condition:
            raise CorruptTokenFile(f"{self._name} {message}")
