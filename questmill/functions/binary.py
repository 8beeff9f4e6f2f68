"""Expressions that decode numbers and strings from binary columns. Offsets are zero-based."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from questmill.functions.basics import ColumnOrName, as_column

# Matches well-formed, hex-encoded UTF-16LE up to and including the first null code unit.
_NULL_TERMINATED_UTF16_PATTERN = r"^(?:..D[89AB]..D[C-F]|(?!0000|..D[89A-F])....)*+0000"


def byte_length(data: ColumnOrName) -> Column:
    """Return the length in bytes as a bigint."""
    return F.octet_length(data).cast("bigint")


def slice_bytes(
    data: ColumnOrName, offset: Column | int, length: Column | int
) -> Column:
    """Return ``length`` bytes starting at ``offset``, or fewer if the data ends first."""
    return F.substring(data, (F.lit(offset) + 1).cast("int"), F.lit(length).cast("int"))


def has_bytes_at(data: ColumnOrName, expected: bytes, offset: int = 0) -> Column:
    """Check whether the bytes at ``offset`` match ``expected`` in full."""
    return F.substring(data, offset + 1, len(expected)) == F.lit(expected)


def uint_be(data: Column) -> Column:
    """Decode a big-endian unsigned integer; null if the input is empty or exceeds 63 bits."""
    return F.conv(F.hex(data), 16, 10).try_cast("bigint")


def reverse_bytes(data: ColumnOrName, width: int, offset: int = 0) -> Column:
    """Reverse up to ``width`` bytes at ``offset``; Spark's ``reverse`` does not support binary."""
    return F.concat(*(F.substring(data, offset + n, 1) for n in range(width, 0, -1)))


def uint_le(data: ColumnOrName, offset: int = 0, width: int = 4) -> Column:
    """Decode up to ``width`` bytes at ``offset`` as a little-endian unsigned integer."""
    return uint_be(reverse_bytes(data, width, offset))


def uint32_array_le(data: Column, offset: Column | int, count: Column) -> Column:
    """Decode ``count`` little-endian uint32 values at ``offset``; null if the data is truncated."""
    starts = F.array_repeat(F.lit(offset), count.cast("int"))
    values = F.transform(
        starts, lambda start, i: uint_le(slice_bytes(data, start + 4 * i, 4))
    )
    return F.when(F.lit(offset) + 4 * count <= F.octet_length(data), values)


def to_signed(unsigned: Column, width: Column | int) -> Column:
    """Reinterpret an unsigned integer of up to seven bytes as two's complement."""
    modulus = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.lit(width) * 8)
    return F.when(unsigned * 2 >= modulus, unsigned - modulus).otherwise(unsigned)


def to_float32(bits: Column) -> Column:
    """Decode 32 bits as an IEEE 754 single-precision float, returned exactly as a double."""
    exponent = F.shiftright(bits, 23).bitwiseAND(0xFF)
    fraction = bits.bitwiseAND(0x7FFFFF)
    magnitude = (
        F.when(exponent == 0, fraction * 2.0**-149)
        .when(
            exponent < 0xFF, (fraction + (1 << 23)) * F.pow(F.lit(2.0), exponent - 150)
        )
        .when(fraction == 0, float("inf"))
        .when(fraction > 0, float("nan"))
    )
    return magnitude * (1 - 2 * F.shiftright(bits, 31))


def decode_null_terminated_utf8(data: ColumnOrName) -> Column:
    """Decode UTF-8 up to the first null byte; return null if it is not valid UTF-8."""
    return F.try_validate_utf8(
        F.substring_index(as_column(data).cast("string"), "\0", 1)
    )


def decode_null_terminated_utf16(data: Column) -> Column:
    """Decode UTF-16LE up to the first null code unit, if any; return null if it is invalid."""
    hex_units = F.regexp_substr(
        F.concat(F.hex(data), F.lit("0000")), F.lit(_NULL_TERMINATED_UTF16_PATTERN)
    )
    return F.substring_index(F.decode(F.unhex(hex_units), "UTF-16LE"), "\0", 1)


def concat_in_order(chunk: ColumnOrName, order_by: ColumnOrName) -> Column:
    """Aggregate binary chunks by concatenating them in sort order. The result must fit in a row."""
    # Casting between binary and string preserves the bytes and is much faster than ``listagg``.
    keyed_chunk = F.struct(
        as_column(order_by).alias("order"),
        as_column(chunk).cast("string").alias("piece"),
    )
    return F.array_join(F.sort_array(F.collect_list(keyed_chunk))["piece"], "").cast(
        "binary"
    )


def data_uri(data: ColumnOrName, media_type: str) -> Column:
    """Encode bytes as a single-line Base64 data URI; null input yields only the prefix."""
    encoded = F.replace(F.base64(data), F.lit("\r\n"))
    return F.concat_ws("", F.lit(f"data:{media_type};base64,"), encoded)
