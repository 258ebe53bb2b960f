"""Read and write the Zstandard seekable format: independent frames followed by a seek table of sizes and checksums.

A skippable frame before the seek table stores caller-defined metadata. Any ``zstd`` tool can decompress these files,
producing the concatenated content of the frames.
"""

import struct

import numpy as np
import zstandard
from xxhash import xxh64_intdigest

from clickweave.llm.batches import lengths_to_offsets

# Magic numbers and struct layouts from the format specification.
_METADATA_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_WITH_CHECKSUMS = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class CorruptFileError(ValueError):
    """Raised when a file is truncated or a frame is corrupt."""


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF


def _skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


class SeekableWriter:
    """Appends frames to a binary stream. The file is readable once :meth:`finish` has been called."""

    def __init__(self, stream, level: int = 3):
        self._stream, self._entries = stream, bytearray()
        self._compressor = zstandard.ZstdCompressor(level)

    def add(self, content: bytes) -> None:
        self._append(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        self._append(
            _skippable_frame(
                _METADATA_MAGIC,
                zstandard.ZstdCompressor(write_checksum=True).compress(metadata),
            ),
            b"",
        )
        footer = _FOOTER.pack(
            len(self._entries) // _ENTRY.size, _WITH_CHECKSUMS, _FOOTER_MAGIC
        )
        self._stream.write(_skippable_frame(_SEEK_TABLE_MAGIC, self._entries + footer))

    def _append(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries += _ENTRY.pack(len(frame), len(content), _checksum(content))


class SeekableReader:
    """Reads individual frames from a seekable binary file. ``sizes`` holds their decompressed sizes."""

    def __init__(self, file):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = file.seek(0, 2) - _FOOTER.size
        n_frames, flags, magic = _FOOTER.unpack(self._read(table_end, _FOOTER.size))
        if (flags, magic) != (_WITH_CHECKSUMS, _FOOTER_MAGIC):
            raise CorruptFileError(
                "the file does not end in a seek table with checksums"
            )
        table_start = table_end - n_frames * _ENTRY.size
        entries = (
            np.frombuffer(self._read(table_start, n_frames * _ENTRY.size), "<u4")
            .reshape(-1, 3)
            .astype(np.int64)
        )
        self._offsets = lengths_to_offsets(entries[:, 0])
        self.sizes = entries[:-1, 1]
        self._checksums = entries[:-1, 2]
        if not n_frames or self._offsets[-1] + _SKIPPABLE_HEADER.size != table_start:
            raise CorruptFileError("the seek table does not match the size of the file")
        self.metadata = self._unpack(n_frames - 1, skip=_SKIPPABLE_HEADER.size)

    def frame(self, index: int) -> bytes:
        """Decompress one frame and verify its size and checksum, without reading any other frame."""
        content = self._unpack(index)
        if (
            len(content) != self.sizes[index]
            or _checksum(content) != self._checksums[index]
        ):
            raise CorruptFileError(f"frame {index} fails its checksum")
        return content

    def _unpack(self, index: int, skip: int = 0) -> bytes:
        start, end = self._offsets[index : index + 2].tolist()
        try:
            return self._decompressor.decompress(
                self._read(start + skip, end - start - skip)
            )
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"frame {index} cannot be decompressed") from error

    def _read(self, start: int, size: int) -> bytes:
        if start < 0:
            raise CorruptFileError("the file is too short for its seek table")
        self._file.seek(start)
        return self._file.read(size)
