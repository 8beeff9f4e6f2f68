"""Expressions that locate event flags in a save file's bitmap.

Flags are grouped into blocks of 1,000. A block map assigns each block a slot in the bitmap. Within
a byte, the most significant bit comes first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from questmill.functions.basics import ColumnOrName, as_column, floor_div, trunc_div
from questmill.functions.binary import slice_bytes, uint_be

FLAGS_PER_BLOCK = 1000


def flag_block(flag_id: ColumnOrName) -> Column:
    """Return the block that a flag belongs to."""
    return floor_div(flag_id, FLAGS_PER_BLOCK)


def flag_bit(flag_id: ColumnOrName, block_slot: ColumnOrName) -> Column:
    """Return the flag's bit index from the start of the bitmap."""
    return as_column(block_slot) * FLAGS_PER_BLOCK + F.pmod(
        flag_id, F.lit(FLAGS_PER_BLOCK)
    )


def bit_byte_offset(bit_index: ColumnOrName) -> Column:
    """Return the offset of the byte that contains a bit."""
    return trunc_div(bit_index, 8)


def bit_mask(bit_index: ColumnOrName) -> Column:
    """Return the mask that selects a bit within its byte."""
    return F.call_function(
        "shiftright", F.lit(128), (as_column(bit_index) % 8).cast("int")
    )


def to_bit_index(byte_offset: ColumnOrName, mask: ColumnOrName) -> Column:
    """Convert a byte offset and mask to a bit index."""
    return as_column(byte_offset) * 8 + 7 - F.bit_count(as_column(mask) - 1)


def is_bit_set(bitmap: ColumnOrName, bit_index: ColumnOrName) -> Column:
    """Check whether a bit is set; null if the bitmap is null or too short."""
    offset = bit_byte_offset(bit_index)
    byte = F.when(
        offset < F.octet_length(bitmap), uint_be(slice_bytes(bitmap, offset, 1))
    )
    return byte.bitwiseAND(bit_mask(bit_index)) != 0
