"""Encode bitmaps in a sparse format and explode them into rows for joins and aggregations.

Bitmaps can reach a megabyte and are almost all zeros. At scan time, each is reduced to its size and
its nonzero pieces (64-byte blocks). Only this sparse format is sorted, shuffled or kept as state,
so the cost scales with the number of set bits.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questmill.functions.basics import ColumnOrName, as_column, bind, floor_div
from questmill.functions.binary import byte_length, slice_bytes, uint_be
from questmill.functions.flags import is_bit_set
from questmill.runtime.actions import collect_metadata

SPARSE_BITMAP_SCHEMA = (
    "struct<size bigint, pieces array<struct<offset int, bytes binary>>>"
)

WORD_BYTES = 4
WORD_BITS = 8 * WORD_BYTES
_PAGE_BYTES, _PIECE_BYTES = 4096, 64


def sparse(bitmap: Column, pieces: Sequence[int] | None = None) -> Column:
    """Encode a bitmap as its ``size`` and its nonzero ``pieces`` in order, preserving nulls.

    If ``pieces`` from :func:`get_piece_offsets` is given, only those are extracted and the rest is
    treated as zeros. Otherwise, all-zero pages are skipped before splitting into pieces. Pass a
    lambda variable as ``bitmap``, because Spark copies a column each time it is read.
    """

    def filter_nonzero(offsets: Column, width: int) -> Column:
        return F.filter(
            offsets,
            lambda offset: slice_bytes(bitmap, offset, width) != F.lit(bytes(width)),
        )

    def find_nonzero_offsets(start: Column, end: Column, width: int) -> Column:
        return filter_nonzero(
            F.sequence(start, F.greatest(start, end - 1), F.lit(width)), width
        )

    def extract_piece(offset: Column) -> Column:
        return F.struct(
            offset.alias("offset"),
            slice_bytes(bitmap, offset, _PIECE_BYTES).alias("bytes"),
        )

    def scan_page(offset: Column) -> Column:
        return find_nonzero_offsets(
            offset, F.least(offset + _PAGE_BYTES, size), _PIECE_BYTES
        )

    size = F.octet_length(bitmap)
    if pieces is None:
        offsets = F.flatten(
            F.transform(find_nonzero_offsets(F.lit(0), size, _PAGE_BYTES), scan_page)
        )
    else:
        requested_offsets = F.filter(
            F.lit(np.array(pieces, np.int32)), lambda offset: offset < size
        )
        offsets = filter_nonzero(requested_offsets, _PIECE_BYTES)
    nonzero_pieces = F.transform(offsets, extract_piece).alias("pieces")
    return F.when(
        bitmap.isNotNull(), F.struct(byte_length(bitmap).alias("size"), nonzero_pieces)
    )


def get_piece_offsets(entries: DataFrame) -> list[int]:
    """Return the sorted byte offsets of the pieces that contain any ``bit`` in ``entries``."""
    offset = floor_div("bit", 8 * _PIECE_BYTES) * _PIECE_BYTES
    offsets = (
        entries.select(offset.try_cast("int").alias("offset"))
        .filter("offset >= 0")
        .distinct()
    )
    return sorted(
        offset for (offset,) in collect_metadata(offsets, "pieces with known flags")
    )


def has_bit(bitmap: ColumnOrName, bit: ColumnOrName) -> Column:
    """Check whether a bit is set in a sparse bitmap; null if the bitmap is null or too short."""
    bitmap, bit = as_column(bitmap), as_column(bit)
    bit_in_piece = bit % (8 * _PIECE_BYTES)

    def piece_has_bit(piece: Column) -> Column:
        offset_matches = piece["offset"].cast("bigint") * 8 == bit - bit_in_piece
        return offset_matches & is_bit_set(piece["bytes"], bit_in_piece)

    return F.when(bit < bitmap["size"] * 8, F.exists(bitmap["pieces"], piece_has_bit))


def truncate_bitmap(bitmap: ColumnOrName, size: Column) -> Column:
    """Truncate a sparse bitmap to its first ``size`` bytes. A null size clears all bits."""
    bitmap = as_column(bitmap)

    def truncate_piece(piece: Column) -> Column:
        return piece.withField(
            "bytes", slice_bytes(piece["bytes"], 0, size - piece["offset"])
        )

    pieces = F.transform(
        F.filter(bitmap["pieces"], lambda piece: piece["offset"] < size), truncate_piece
    )
    return bitmap.withField("size", F.least(bitmap["size"], size)).withField(
        "pieces", pieces
    )


def explode_nonzero_words(
    df: DataFrame,
    keys: Sequence[str],
    bitmap: ColumnOrName,
    unless: ColumnOrName | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Return one row of ``keys``, ``byte_offset`` and ``word`` per nonzero 32-bit word.

    Bits that are also set in the sparse bitmap ``unless`` are cleared first. Null or short bitmaps
    are treated as zero-padded. Rows where ``keep`` is true emit an extra placeholder row, with a
    null offset and a zero word, so that they still appear in downstream aggregations.
    """
    pieces = _pieces(bitmap) if unless is None else _changed_pieces(bitmap, unless)
    if keep is not None:
        pieces = F.when(keep, F.array_append(pieces, F.lit(None))).otherwise(pieces)
    last_offset = F.greatest(F.octet_length("_piece.bytes") - 1, F.lit(0))
    word_offsets = F.explode(
        F.sequence(F.lit(0), last_offset, F.lit(WORD_BYTES))
    ).alias("_start")
    data = slice_bytes("_piece.bytes", F.col("_start"), WORD_BYTES)
    is_placeholder = F.isnull("_piece")
    word = _decode_word(data)
    if unless is not None:
        clear_mask = _decode_word(
            slice_bytes("_piece.cleared", F.col("_start"), WORD_BYTES)
        )
        word = word.bitwiseAND(F.bitwise_not(clear_mask))
    offset = (F.col("_piece.offset") + F.col("_start")).cast("bigint")
    return (
        df.select(*keys, F.explode(pieces).alias("_piece"))
        .select("*", word_offsets)
        .filter(is_placeholder | (data != F.lit(bytes(WORD_BYTES))))
        .select(*keys, offset.alias("byte_offset"), word.alias("word"))
        .filter(F.isnull("byte_offset") | (F.col("word") != 0))
    )


def explode_set_bits(
    df: DataFrame,
    keys: Sequence[str],
    bitmap: ColumnOrName,
    unless: ColumnOrName | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Return one row of ``keys`` and ``bit`` per bit set in ``bitmap`` but not in ``unless``.

    Bits are indexed from 0, starting at the most significant bit of the first byte. Rows where
    ``keep`` is true emit an extra placeholder row with a null bit.
    """
    bit_positions = F.explode(F.sequence(F.lit(0), F.length(F.bin("word")) - 1)).alias(
        "_place"
    )
    bit = F.col("byte_offset") * 8 + (WORD_BITS - 1) - F.col("_place")
    return (
        explode_nonzero_words(df, keys, bitmap, unless, keep)
        .select("*", bit_positions)
        .filter((F.getbit("word", "_place") == 1) | F.isnull("byte_offset"))
        .select(*keys, bit.alias("bit"))
    )


def _pieces(bitmap: ColumnOrName) -> Column:
    return F.coalesce(as_column(bitmap)["pieces"], F.array())


def _changed_pieces(bitmap: ColumnOrName, other: ColumnOrName) -> Column:
    """Return the pieces that differ from ``other``, with its bytes at that offset as ``cleared``."""

    def tag_pieces(pieces: Column, is_other: bool) -> Column:
        tag = F.lit(is_other).alias("is_other")
        return F.transform(
            pieces,
            lambda p: F.struct(
                p["offset"].alias("offset"), tag, p["bytes"].alias("bytes")
            ),
        )

    def diff_pieces(sorted_pieces: Column) -> Column:
        def with_clear_mask(piece: Column, index: Column) -> Column:
            next_piece = F.get(sorted_pieces, index + 1)
            clear_mask = F.when(
                next_piece["offset"] == piece["offset"], next_piece["bytes"]
            )
            return piece.withField("cleared", clear_mask)

        def is_changed(piece: Column) -> Column:
            return ~piece["is_other"] & ~piece["bytes"].eqNullSafe(piece["cleared"])

        return F.filter(F.transform(sorted_pieces, with_clear_mask), is_changed)

    all_pieces = F.concat(
        tag_pieces(_pieces(bitmap), False), tag_pieces(_pieces(other), True)
    )
    return bind(F.sort_array(all_pieces), diff_pieces)


def _decode_word(data: Column) -> Column:
    return F.zeroifnull(uint_be(F.rpad(data, WORD_BYTES, F.lit(b"\0"))))
