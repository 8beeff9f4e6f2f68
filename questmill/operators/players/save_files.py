"""Parse binary save files into the nested upload schema, entirely in the JVM.

Integers are unsigned 32-bit little-endian. The file header holds the magic bytes ``SAV1``, the
format version, a 64-bit account id and the slot count, and is followed by one entry per slot. An
entry holds an active byte, a 32-byte name, the level, play time, total runes and map id, and the
offset, length and CRC-32 of the slot's section. A section holds the integer fields in
``_SECTION_LAYOUT``, followed by the spells and the bitmap, both length-prefixed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questmill.functions.basics import bind, floor_div
from questmill.functions.binary import (
    byte_length,
    slice_bytes,
    has_bytes_at,
    reverse_bytes,
    uint_le,
    uint32_array_le,
    decode_null_terminated_utf16,
)

FORMAT_VERSIONS = (200, 210, 220)

_FORMAT_WITHOUT_DEATHS = 200
_HEADER_BYTES = 20
_ENTRY_BYTES = 61
_NAME_BYTES = 32
# The fixed-width fields at the start of a section, with the number of uint32 values in each.
_SECTION_LAYOUT = {
    "runes": 1,
    "total_runes": 1,
    "deaths": 1,
    "last_waypoint_id": 1,
    "attrs": 8,
    "hp": 3,
    "fp": 3,
    "sp": 3,
    "lefthand": 3,
    "righthand": 3,
    "arrows": 2,
    "bolts": 2,
}


def parse_saves(files: DataFrame) -> DataFrame:
    """Parse each file into an upload row, using its ``file_id`` as ``upload_id``.

    ``received_at`` is the file's modification time and ``selected_slot`` is null. If parsing fails,
    ``problem`` is ``not_a_save``, ``unknown_format``, ``cut_short``, ``bad_checksum`` or
    ``bad_name``, and the parsed fields are undefined.
    """
    version = floor_div(F.unix_micros("modified"), 1_000_000).alias("version")
    # A generator makes Spark decode each file once, however many of its fields are used.
    fields = F.inline(F.transform(F.array("content"), _parse_save))
    return files.select(
        F.col("file_id").alias("upload_id"),
        F.col("modified").alias("received_at"),
        version,
        F.lit(True).alias("file_exists"),
        byte_length("content").alias("file_size"),
        F.lit(None).cast("int").alias("selected_slot"),
        fields,
    )


def explode_snapshot_slots(snapshots: DataFrame) -> DataFrame:
    """Explode parsed files into one row per slot, with a digest of the bitmap.

    A file without slots yields one row with null slot fields.
    """
    slots = F.arrays_zip("active_flags", "profiles", "slot_data")
    file_columns = ["version", "file_size", "account_id", "format_version"]
    profile = F.col("col.profiles")
    detail = F.col("col.slot_data")
    return snapshots.select(
        "upload_id", *file_columns, F.posexplode_outer(slots)
    ).select(
        "upload_id",
        F.col("pos").alias("slot"),
        F.lit("ok").alias("status"),
        *file_columns,
        F.col("col.active_flags").alias("active"),
        *(profile[name].alias(name) for name in ("name", "level", "seconds_played")),
        profile["total_runes"].alias("profile_total"),
        uint_le(profile["map_id"]).alias("map_id"),
        detail["runes"].alias("runes"),
        detail["total_runes"].alias("detail_total"),
        *(detail[name].alias(name) for name in [*_SECTION_LAYOUT, "spells"][2:]),
        byte_length(detail["event_flags"]).alias("flags_size"),
        F.sha2(detail["event_flags"], 256).alias("flags_sha256"),
    )


def _parse_save(data: Column) -> Column:
    format_version = uint_le(data, 4)
    declared_slot_count = uint_le(data, 16)
    entries_end = _HEADER_BYTES + _ENTRY_BYTES * F.zeroifnull(declared_slot_count)
    header_error = (
        F.when(~has_bytes_at(data, b"SAV1"), "not_a_save")
        .when(entries_end > F.octet_length(data), "cut_short")
        .when(~format_version.isin(*FORMAT_VERSIONS), "unknown_format")
    )

    def parse_slot_at(has_deaths: Column, index: Column) -> Column:
        entry = slice_bytes(data, _HEADER_BYTES + _ENTRY_BYTES * index, _ENTRY_BYTES)
        return bind(
            entry, lambda bound_entry: _parse_slot(data, bound_entry, has_deaths)
        )

    def build_save_struct(slots: Column) -> Column:
        return F.struct(
            F.conv(F.hex(reverse_bytes(data, 8, offset=8)), 16, 10).alias("account_id"),
            format_version.alias("format_version"),
            slots["profile"].alias("profiles"),
            slots["active"].alias("active_flags"),
            slots["detail"].alias("slot_data"),
            F.coalesce(header_error, F.array_max(slots["problem"])).alias("problem"),
        )

    slot_count = F.when(header_error.isNull(), declared_slot_count.cast("int"))
    has_deaths_per_slot = F.array_repeat(
        format_version != _FORMAT_WITHOUT_DEATHS, slot_count
    )
    return bind(F.transform(has_deaths_per_slot, parse_slot_at), build_save_struct)


def _parse_slot(data: Column, entry: Column, has_deaths: Column) -> Column:
    field_offsets = range(1 + _NAME_BYTES, _ENTRY_BYTES, 4)
    level, seconds_played, total_runes, _, offset, length, checksum = (
        uint_le(entry, pos) for pos in field_offsets
    )
    name = decode_null_terminated_utf16(slice_bytes(entry, 1, _NAME_BYTES))
    profile = F.struct(
        name.alias("name"),
        level.alias("level"),
        seconds_played.alias("seconds_played"),
        total_runes.alias("total_runes"),
        slice_bytes(entry, field_offsets[3], 4).alias("map_id"),
    )

    def build_slot_struct(section: Column, detail: Column) -> Column:
        error = (
            F.when(F.crc32(section) != checksum, "bad_checksum")
            .when(detail.isNull(), "cut_short")
            .when(name.isNull(), "bad_name")
        )
        fields = {
            "active": ~has_bytes_at(entry, b"\0"),
            "profile": profile,
            "detail": detail,
        }
        return F.struct(
            *(col.alias(key) for key, col in fields.items()), error.alias("problem")
        )

    def parse_and_validate(section: Column) -> Column:
        return bind(
            _parse_section(section, has_deaths),
            lambda detail: build_slot_struct(section, detail),
        )

    is_in_bounds = offset + length <= F.octet_length(data)
    return bind(
        F.when(is_in_bounds, slice_bytes(data, offset, length)), parse_and_validate
    )


def _parse_section(section: Column, has_deaths: Column) -> Column:
    """Parse a section into a struct, or return null if it is truncated."""
    fixed_count = sum(_SECTION_LAYOUT.values()) - (~has_deaths).cast("int")
    spells_offset = 4 * fixed_count + 4

    def read_length_prefix(offset: Column) -> Column:
        return uint32_array_le(section, offset - 4, F.lit(1))[0]

    def build_section_struct(values: Column, spell_count: Column) -> Column:
        index, fields = 0, []
        for name, width in _SECTION_LAYOUT.items():
            field = F.slice(values, index + 1, width) if width > 1 else values[index]
            fields.append(field.alias(name))
            index += width
        flags_offset = spells_offset + 4 * spell_count + 4
        flags_size = read_length_prefix(flags_offset)
        spells = uint32_array_le(section, spells_offset, spell_count).alias("spells")
        flags = slice_bytes(section, flags_offset, flags_size).alias("event_flags")
        is_in_bounds = flags_offset + flags_size <= F.octet_length(section)
        return F.when(is_in_bounds, F.struct(*fields, spells, flags))

    raw_values = uint32_array_le(section, 0, fixed_count)
    padded_values = F.array_insert(
        raw_values, list(_SECTION_LAYOUT).index("deaths") + 1, F.lit(None)
    )
    values = F.when(has_deaths, raw_values).otherwise(padded_values).alias("numbers")
    header = F.struct(values, read_length_prefix(spells_offset).alias("spell_count"))
    return bind(
        header,
        lambda bound: build_section_struct(bound["numbers"], bound["spell_count"]),
    )
