"""File format detection by magic bytes or extension."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from questmill.functions.basics import ColumnOrName
from questmill.functions.binary import has_bytes_at
from questmill.functions.paths import extension


class Signature(NamedTuple):
    """A file signature: the ``magic`` bytes at ``offset`` identify the format ``label``."""

    label: str
    magic: bytes
    offset: int = 0


# Signatures of archive and compression formats. The first match wins.
CONTAINER_SIGNATURES = (
    Signature("ZIP", b"PK\x03\x04"),
    Signature("GZIP", b"\x1f\x8b"),
    Signature("ZLIB", b"\x78\x9c"),
    Signature("TAR", b"ustar", 257),
)

# All known signatures: the containers, then the game's asset formats.
SIGNATURES = (
    *CONTAINER_SIGNATURES,
    Signature("AISD", b"AISD"),
    Signature("BDF3", b"BDF3"),
    Signature("BDF4", b"BDF4"),
    Signature("BHF3", b"BHF3"),
    Signature("BHF4", b"BHF4"),
    Signature("BND3", b"BND3"),
    Signature("BND4", b"BND4"),
    Signature("DDS", b"DDS "),
    Signature("DLSE", b"DLSE"),
    Signature("DRB", b"DRB\0"),
    Signature("EDF", b"EDF\0"),
    Signature("ELD", b"ELD\0"),
    Signature("ENFL", b"ENFL"),
    Signature("FSSL", b"FSSL"),
    Signature("EVD", b"EVD\0"),
    Signature("DFPN", b"DFPN"),
    Signature("TAE", b"TAE "),
    Signature("TPF", b"TPF\0"),
    Signature("FEV", b"FEV"),
    Signature("FSB", b"FSB"),
    Signature("GFX", b"GFX"),
    Signature("FLVER", b"FLVER\0"),
    Signature("DRB", b"\0BRD"),
    Signature("TXT", b"#BOM"),
    Signature("LUA", b"Lua", 1),
    Signature("ITL", b"ITLIMITER_INFO", 12),
    Signature("MTD", b"MTD ", 44),
    Signature("PNG", b"PNG", 1),
    Signature("SIB", b"SIB ", 40),
    Signature("XML", b"<?xml"),
)

# Number of leading bytes needed to check every signature.
SIGNATURE_BYTES = max(
    signature.offset + len(signature.magic) for signature in SIGNATURES
)

# Maps uppercase extensions to format labels where the two differ.
EXTENSION_ALIASES = {"ENTRYFILELIST": "ENFL"}


def detect_format(
    content: ColumnOrName, signatures: Sequence[Signature] = SIGNATURES
) -> Column:
    """Return the label of the first matching signature, or null if none matches."""
    return F.coalesce(
        *(F.when(has_bytes_at(content, s.magic, s.offset), s.label) for s in signatures)
    )


def format_by_extension(path: ColumnOrName) -> Column:
    """Infer the format from a path's extension; return an empty string if it has none."""
    ext = F.upper(extension(path))
    aliased = (F.when(ext == name, label) for name, label in EXTENSION_ALIASES.items())
    return F.coalesce(*aliased, ext)
