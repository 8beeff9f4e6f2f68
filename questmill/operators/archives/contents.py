"""Streaming access to an unpacked file, which may be far larger than a task's memory.

A file is decompressed once as a stream and hashed incrementally. Small files stay in memory. For
larger ones only the size, digest and leading bytes are kept, and the file is decompressed again,
block by block, on every read. Nothing is spilled to disk.
"""

import hashlib
import io
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import BinaryIO

from questmill.functions.formats import SIGNATURE_BYTES

BLOCK_BYTES = 1 << 18

# Yields the same bytes on every call, in blocks of bounded size.
BlockSource = Callable[[], Iterable[bytes]]


def iter_blocks(file: BinaryIO, size: int = BLOCK_BYTES) -> Iterator[bytes]:
    """Iterate over the rest of a file in blocks of ``size`` bytes."""
    return iter(partial(file.read, size), b"")


@dataclass(frozen=True)
class Content:
    """A file's byte source and metadata. ``filled`` is its size excluding trailing zero bytes."""

    source: bytes | BlockSource
    size: int
    filled: int
    head: bytes
    sha256: str

    @classmethod
    def of(cls, source: bytes | BlockSource, hold_bytes: int = 0) -> "Content":
        """Scan a source to the end, buffering it in memory if it fits within ``hold_bytes``."""
        digest = hashlib.sha256()
        buffered_blocks = []
        head = b""
        size = 0
        unpadded_size = 0
        for block in source() if callable(source) else [source]:
            digest.update(block)
            head += block[: SIGNATURE_BYTES - len(head)]
            if stripped_length := len(block.rstrip(b"\0")):
                unpadded_size = size + stripped_length
            size += len(block)
            if size <= hold_bytes:
                buffered_blocks.append(block)
            else:
                buffered_blocks.clear()
        source = b"".join(buffered_blocks) if size <= hold_bytes else source
        return cls(source, size, unpadded_size, head, digest.hexdigest())

    @property
    def is_held(self) -> bool:
        """Whether the bytes are in memory."""
        return not callable(self.source)

    def read(self) -> bytes:
        """Return the entire content as bytes."""
        return self.source if self.is_held else b"".join(self.source())

    def held(self) -> "Content":
        """Return a copy with the bytes loaded into memory."""
        return replace(self, source=self.read())

    def open(self, end: int | None = None) -> BinaryIO:
        """Open a seekable file object over the bytes up to ``end``."""
        size = self.size if end is None else min(end, self.size)
        if self.is_held:
            return io.BytesIO(self.source[:size])
        return io.BufferedReader(_SeekableBlockReader(self.source, size))


class _SeekableBlockReader(io.RawIOBase):
    """Block stream reader that buffers the last two blocks and restarts to seek further back."""

    def __init__(self, block_source: BlockSource, size: int):
        self._blocks = block_source
        self._size = size
        self._position = 0
        self._restart()

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        origin = {io.SEEK_SET: 0, io.SEEK_CUR: self._position, io.SEEK_END: self._size}[
            whence
        ]
        if origin + offset < 0:
            raise OSError("seek before the start of the file")
        self._position = origin + offset
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        if self._position >= self._size:
            return 0
        if self._position < self._end - len(self._window):
            self._restart()
        while self._position >= self._end:
            block = next(self._rest)
            self._window, self._last, self._end = (
                self._last + block,
                block,
                self._end + len(block),
            )
        start = self._position - (self._end - len(self._window))
        data = self._window[
            start : start + min(len(buffer), self._size - self._position)
        ]
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def _restart(self) -> None:
        self._rest, self._window, self._last, self._end = (
            iter(self._blocks()),
            b"",
            b"",
            0,
        )
