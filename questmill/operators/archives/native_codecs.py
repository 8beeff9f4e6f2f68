"""Decoders for the game's native file formats. Integers are unsigned 32-bit little-endian.

Each decoder raises an error if it needs to read past the end of its file.
"""

import json
import struct
import zlib
from collections.abc import Iterator
from functools import partial

from questmill.operators.archives.codecs import Decoder
from questmill.operators.archives.contents import Content

# The four-byte signature at the start of each format.
WRAPPER = "WRP1"
ARCHIVE = "ARC1"
SPLIT_ARCHIVE = "ARH1"
TEXTURES = "TEX1"
MESSAGES = "MSG1"

_CIPHER_BLOCK_BYTES = 64


def wrapped_payload(content: Content) -> Iterator[dict]:
    """Decompress a wrapper file: signature, payload size, stream size, then a ZLIB stream."""
    data = content.read()
    payload_size, stream_size = struct.unpack_from("<II", data, 4)
    decompressor = zlib.decompressobj()
    payload = decompressor.decompress(
        _read_bytes(data, 12, stream_size), payload_size + 1
    )
    if not decompressor.eof or len(payload) != payload_size:
        raise ValueError("the stream does not give the stated size")
    yield {"content": payload}


def archive_members(header: Content, data: Content | None = None) -> Iterator[dict]:
    """Yield the members that ``header`` lists by name offset, offset in ``data`` and size."""
    if data is None:
        raise ValueError("the data file is absent or unreadable")
    header_bytes = header.read()
    data_bytes = data.read()

    def read_blocks(offset: int, size: int) -> list[bytes]:
        return [_read_bytes(data_bytes, offset, size)]

    for name_offset, offset, size in _read_table(header_bytes, "<III"):
        yield {
            "name": _read_utf16_string(header_bytes, name_offset),
            "content": partial(read_blocks, offset, size),
        }


def message_document(content: Content) -> Iterator[dict]:
    """Convert a message file to JSON.

    The file has a table of ID ranges followed by one text offset per message; 0 means null.
    """
    data = content.read()
    id_ranges = _read_table(data, "<II")
    offsets = _read_records(
        data, "<I", 8 + 8 * len(id_ranges), sum(count for _, count in id_ranges)
    )
    ids = (first_id + i for first_id, count in id_ranges for i in range(count))
    texts = (
        _read_utf16_string(data, offset) if offset else None for (offset,) in offsets
    )
    entries = [{"id": message_id, "text": text} for message_id, text in zip(ids, texts)]
    document = json.dumps(entries, ensure_ascii=False, separators=(",", ":"))
    yield {"content": document.encode(), "is_plain": True}


DECODERS: dict[str, Decoder] = {
    WRAPPER: wrapped_payload,
    ARCHIVE: lambda data: archive_members(data, data),
    SPLIT_ARCHIVE: archive_members,
    TEXTURES: lambda data: (
        {**member, "is_plain": True} for member in archive_members(data, data)
    ),
    MESSAGES: message_document,
}


def decrypt_index_entries(
    ciphertext: bytes, modulus: int, exponent: int
) -> list[tuple[int, int, int]]:
    """Decrypt a pack index with textbook RSA and return each entry's path hash, offset and size.

    Each plaintext block is one byte shorter than its ciphertext block. The index has a table with
    each bucket's entry count and offset.
    """
    if min(modulus, exponent) <= 0 or len(ciphertext) % _CIPHER_BLOCK_BYTES:
        raise ValueError("no valid key or no whole blocks")
    index = b"".join(
        pow(int.from_bytes(block), exponent, modulus).to_bytes(_CIPHER_BLOCK_BYTES - 1)
        for (block,) in struct.iter_unpack(f"{_CIPHER_BLOCK_BYTES}s", ciphertext)
    )
    if not index.startswith(b"IDX1"):
        raise ValueError("does not decrypt to an index")
    return [
        row
        for count, offset in _read_table(index, "<II")
        for row in _read_records(index, "<qQI", offset, count)
    ]


def _read_bytes(data: bytes, offset: int, size: int) -> bytes:
    if offset + size > len(data):
        raise EOFError("cut short")
    return data[offset : offset + size]


def _read_records(
    data: bytes, record_format: str, offset: int, count: int
) -> list[tuple]:
    size = count * struct.calcsize(record_format)
    return list(struct.iter_unpack(record_format, _read_bytes(data, offset, size)))


def _read_table(data: bytes, record_format: str) -> list[tuple]:
    """Read the records that follow the signature and record count."""
    return _read_records(data, record_format, 8, *struct.unpack_from("<I", data, 4))


def _read_utf16_string(data: bytes, offset: int) -> str:
    """Read a null-terminated UTF-16 string."""
    end = data.index(b"\0\0", offset)
    while (end - offset) % 2:
        end = data.index(b"\0\0", end + 1)
    return data[offset:end].decode("utf-16-le")
