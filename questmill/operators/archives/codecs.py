"""Container decoders built on the standard library. Spark has no functions for these formats."""

import gzip
import lzma
import struct
import tarfile
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial

from questmill.operators.archives.contents import BLOCK_BYTES, Content, iter_blocks

# A decoder takes the ``Content`` of a container and yields one record per member, with its
# ``content`` (bytes or a ``BlockSource``), its ``name`` (omitted if the container is a wrapper),
# ``is_plain`` if it must not be expanded further, and any format-specific metadata. The decoder
# for a split archive's header receives the data file as a second argument.
Decoder = Callable[..., Iterable[dict]]

# Exceptions the standard library raises for truncated, corrupt or encrypted input.
DECODE_ERRORS = (
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
    lzma.LZMAError,
    struct.error,
    tarfile.TarError,
    zipfile.BadZipFile,
    zlib.error,
)

_ZIP_END_RECORD_BYTES = 22


def zip_members(content: Content) -> Iterator[dict]:
    """Yield the files of a ZIP archive, with their ``compression`` method and ``flag`` bits."""
    # Trim trailing padding, which can be any length: zipfile only looks for the end record near EOF.
    file = content.open(end=content.filled + _ZIP_END_RECORD_BYTES)
    archive = zipfile.ZipFile(file, metadata_encoding="utf-8")
    for info in archive.infolist():
        if not info.orig_filename.endswith("/"):
            yield {
                "name": info.orig_filename,
                "content": partial(_read_member_blocks, archive.open, info),
                "compression": info.compress_type,
                "flag": info.flag_bits,
            }


def tar_members(content: Content) -> Iterator[dict]:
    """Yield the regular files of a TAR archive."""
    file = content.open()
    tar = tarfile.TarFile(fileobj=file, encoding="utf-8", errors="replace")
    for info in tar:
        if info.isfile():
            yield {
                "name": info.name,
                "content": partial(_read_member_blocks, tar.extractfile, info),
            }
    # tarfile stops silently at a missing, truncated or corrupt header, so verify the end marker.
    file.seek(tar.offset)
    if file.read(tarfile.BLOCKSIZE) != bytes(tarfile.BLOCKSIZE):
        raise tarfile.ReadError("no end of archive after the last readable member")


def gzip_payload(content: Content) -> Iterator[dict]:
    """Yield the payload of a GZIP wrapper."""
    yield {
        "content": lambda: iter_blocks(gzip.GzipFile(fileobj=content.open(), mode="rb"))
    }


def zlib_payload(content: Content) -> Iterator[dict]:
    """Yield the payload of a ZLIB wrapper."""
    yield {"content": lambda: _decompress_blocks(iter_blocks(content.open()))}


DECODERS: dict[str, Decoder] = {
    "ZIP": zip_members,
    "GZIP": gzip_payload,
    "ZLIB": zlib_payload,
    "TAR": tar_members,
}


def decode_container(
    decoder: Decoder, files: list[Content], buffer_bytes: int
) -> list[dict]:
    """Return all members of a container with their ``Content``; raise if any part is corrupt.

    At most ``buffer_bytes`` are buffered in total. Unbuffered members are decompressed again on read.
    """
    members = []
    for member in decoder(*files):
        content = Content.of(member["content"], hold_bytes=max(buffer_bytes, 0))
        buffer_bytes -= content.size * content.is_held
        members.append({**member, "content": content})
    return members


def _read_member_blocks(open_member: Callable, info: object) -> Iterator[bytes]:
    return iter_blocks(open_member(info))


def _decompress_blocks(blocks: Iterable[bytes]) -> Iterator[bytes]:
    decompressor = zlib.decompressobj()
    for block in blocks:
        while decompressed := decompressor.decompress(block, BLOCK_BYTES):
            yield decompressed
            block = decompressor.unconsumed_tail
        if decompressor.eof:
            return
    raise EOFError("the stream is cut short")
