"""Read and write BGZF: a series of small gzip members that store their own size and decompress independently."""

import struct
import zlib
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs

# A block's gzip header up to the size field, followed by the parts of it that are the same for all writers.
_HEADER = bytes.fromhex("1f8b08040000000000ff060042430200")
_MAGIC = _HEADER[:4]
_SIZE_FIELD_TAG = _HEADER[10:]
_HEADER_BYTES = len(_HEADER) + 2
_MAX_BLOCK_BYTES = 1 << 16
_MAX_PAYLOAD_BYTES = 0xFF00
_MAX_READ_BYTES = 4 << 20

_ARROW_SCHEMES = {"s3a": "s3"}


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow filesystem and a path within it."""
    scheme, _, rest = path.partition(":")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def _is_block_header(raw: bytes) -> bool:
    return raw.startswith(_MAGIC) and raw[10:16] == _SIZE_FIELD_TAG


def is_bgzf(file: pa.NativeFile) -> bool:
    """Return whether the file is BGZF rather than plain gzip or another format."""
    return _is_block_header(file.read_at(_HEADER_BYTES, 0))


class BlockWriter:
    """Buffered writer that compresses data into BGZF blocks on an output stream."""

    def __init__(self, stream: pa.NativeFile, level: int):
        self._stream = stream
        self._level = level
        self._pending = bytearray()
        self._offsets = [0]
        self.accepted = 0

    def write(self, data: bytes) -> None:
        """Buffer ``data`` and flush any full blocks. ``accepted`` tracks the total uncompressed size."""
        self._pending += data
        self.accepted += len(data)
        while len(self._pending) >= _MAX_PAYLOAD_BYTES:
            self._write_block()

    def finish(self, ends_file: bool = True) -> int:
        """Flush the buffer, write the empty EOF block if ``ends_file`` is set, and return the compressed size."""
        if self._pending:
            self._write_block()
        if ends_file:
            self._write_block()
        return self._offsets[-1]

    def virtual_offsets(self, positions: np.ndarray) -> np.ndarray:
        """Convert uncompressed positions to BGZF virtual offsets. The data must already have been flushed."""
        block_indices, offsets_in_block = np.divmod(positions, _MAX_PAYLOAD_BYTES)
        return np.array(self._offsets)[block_indices] << 16 | offsets_in_block

    def _write_block(self) -> None:
        payload = self._pending[:_MAX_PAYLOAD_BYTES]
        del self._pending[:_MAX_PAYLOAD_BYTES]
        compressed = zlib.compress(
            payload, self._level if payload else 1, -zlib.MAX_WBITS
        )
        size_field = struct.pack("<H", _HEADER_BYTES + len(compressed) + 7)
        block = (
            _HEADER
            + size_field
            + compressed
            + struct.pack("<II", zlib.crc32(payload), len(payload))
        )
        self._offsets.append(self._offsets[-1] + self._stream.write(block))


class BlockReader:
    """Reader that lazily decompresses BGZF blocks into ``data``, starting at a given block offset."""

    def __init__(self, file: pa.NativeFile, offset: int):
        self._file = file
        self.data = bytearray()
        self.first_offset = self.next_offset = offset
        self._starts = {offset: 0}
        self._fetched, self._fetched_offset = b"", offset

    def _compressed_block(self) -> bytes:
        """Return enough bytes to cover the next block, growing the read-ahead to reduce remote storage requests."""
        pos = self.next_offset - self._fetched_offset
        if len(self._fetched) - pos < min(
            _MAX_BLOCK_BYTES, self._file.size() - self.next_offset
        ):
            size = min(max(4 * len(self._fetched), _MAX_BLOCK_BYTES), _MAX_READ_BYTES)
            self._fetched, self._fetched_offset, pos = (
                self._file.read_at(size, self.next_offset),
                self.next_offset,
                0,
            )
        return self._fetched[pos : pos + _MAX_BLOCK_BYTES]

    def read_block(self) -> bool:
        """Decompress the next block into ``data``. Return False at EOF."""
        if self.next_offset >= self._file.size():
            return False
        raw = self._compressed_block()
        if not _is_block_header(raw):
            raise ValueError(f"no BGZF block at byte {self.next_offset}")
        block_size = int.from_bytes(raw[16:_HEADER_BYTES], "little") + 1
        self._starts[self.next_offset] = len(self.data)
        self.data += zlib.decompress(raw[:block_size], zlib.MAX_WBITS | 16)
        self.next_offset += block_size
        return True

    def holds(self, size: int) -> bool:
        """Read blocks until ``data`` has at least ``size`` bytes. Return False if EOF is reached first."""
        while len(self.data) < size:
            if not self.read_block():
                return False
        return True

    def start_of(self, offset: int) -> int:
        """Return the position in ``data`` where the block at the given file offset starts."""
        while self.next_offset < offset and self.read_block():
            pass
        return self._starts.get(offset, len(self.data))

    def virtual_offsets(self, positions: np.ndarray) -> np.ndarray:
        """Convert positions in ``data`` to BGZF virtual offsets (``block_offset << 16 | offset_in_block``)."""
        block_offsets, data_starts = np.array(list(self._starts.items())).T
        block_indices = np.searchsorted(data_starts, positions, side="right") - 1
        return (
            block_offsets[block_indices] << 16 | positions - data_starts[block_indices]
        )

    def position_of(self, pos: int) -> tuple[int, int]:
        """Return ``(block_offset, offset_in_block)`` for a position in ``data`` within the last decompressed block."""
        block_offset, data_start = next(reversed(self._starts.items()))
        return (
            (self.next_offset, 0)
            if pos == len(self.data)
            else (block_offset, pos - data_start)
        )


def find_block(file: pa.NativeFile, start: int) -> int:
    """Return the offset of the first checksum-verified block at or after ``start``, or the file size if none exists."""
    window = (
        file.read_at(_MAX_BLOCK_BYTES + len(_MAGIC), start)
        if start < file.size()
        else b""
    )
    pos = window.find(_MAGIC)
    while pos >= 0:
        try:
            BlockReader(file, start + pos).read_block()
        except (ValueError, zlib.error):
            pos = window.find(_MAGIC, pos + 1)
        else:
            return start + pos
    return file.size()
