"""Tests for the game's native binary formats. All files, valid or corrupted, are synthetic."""

import json
import struct
import zlib
from collections import Counter
from datetime import timedelta

from questmill.plans.native import parse_save_files, unpack_native_formats
from questmill.sources.tables import Tables
from tests.support import NOON, assert_rows_equal, read_published, read_rows
from tests.tiny_game import sha256_hex

# Test key: a prime modulus just below 2**512, so that the private exponent is easy to compute.
MODULUS, EXPONENT = 2**512 - 569, 65537


def pack_uint32s(*values: int) -> bytes:
    return struct.pack(f"<{len(values)}I", *values)


def text(value: str) -> bytes:
    return value.encode("utf-16-le", "surrogatepass") + b"\0\0"


def build_wrapper(payload: bytes, size: int | None = None) -> bytes:
    compressed = zlib.compress(payload)
    return (
        b"WRP1"
        + pack_uint32s(len(payload) if size is None else size, len(compressed))
        + compressed
    )


def build_archive(magic: bytes, *members: tuple[str, bytes]) -> bytes:
    member_table = b""
    body = b""
    body_offset = 8 + 12 * len(members)
    for name, content in members:
        member_table += pack_uint32s(
            body_offset + len(body), body_offset + len(body + text(name)), len(content)
        )
        body += text(name) + content
    return magic + pack_uint32s(len(members)) + member_table + body


def encrypt_index(index: bytes) -> bytes:
    private_exponent = pow(EXPONENT, -1, MODULUS - 1)
    blocks = (
        index[offset : offset + 63].ljust(63, b"\0")
        for offset in range(0, len(index), 63)
    )
    return b"".join(
        pow(int.from_bytes(block), private_exponent, MODULUS).to_bytes(64)
        for block in blocks
    )


def test_unpacks_all_formats_and_reports_corruption(spark, make_tables, out_dir):
    messages = b"MSG1" + pack_uint32s(2, 7, 2, 7, 1, 36, 0, 42) + text("aĀ") + text("")
    split_header = b"ARH1" + pack_uint32s(1, 20, 1, 2) + text("Part")
    entries = [
        (
            "Dir/A.BND.dcx",
            build_wrapper(
                build_archive(b"ARC1", ("N:\\x\\m.fmg.dcx", build_wrapper(messages)))
            ),
        ),
        (None, b"unknown"),
        (
            "dir/b.bnd",
            build_archive(
                b"ARC1",
                ("N:\\work\\root\\p.q.dcx", build_wrapper(b"p")),
                ("w", b"WRP1"),
            ),
        ),
        ("dir/t.tpf", build_archive(b"TEX1", ("Tex", b"ARC1"), ("Tex", b"x" * 5000))),
        ("s.bhd", split_header),
        ("s.bdt", b"abc"),
        ("s.bdt", b""),
        ("lone.bhd", split_header),
        ("self.bnd", b"ARC1" + pack_uint32s(1, 20, 0, 26) + text("me")),
        ("size.dcx", build_wrapper(b"abc", size=2)),
        ("name.bnd", build_archive(b"ARC1", ("\ud800", b""))),
        ("empty.fmg", b"MSG1" + pack_uint32s(0)),
        ("absurd.fmg", b"MSG1" + pack_uint32s(1, 0, 2**32 - 1)),
    ]
    data, index_records = b"", []
    for i, (_, content) in enumerate(entries):
        index_records.append(struct.pack("<qQI", -i, len(data), len(content)))
        data += content
    index_records.append(struct.pack("<qQI", 0, 2**64 - 1, 1))
    # Store the buckets out of order: the first follows the second.
    buckets = pack_uint32s(
        2, 3, 24 + 20 * (len(index_records) - 3), len(index_records) - 3, 24
    )
    known_paths = [
        (0, None),
        *((-n, path) for n, (path, _) in enumerate(entries)),
        (0, "later"),
    ]
    pack = {
        "modulus": MODULUS.to_bytes(64),
        "exponent": EXPONENT,
        "sealed_index": encrypt_index(
            b"IDX1" + buckets + b"".join(index_records[3:] + index_records[:3])
        ),
        "known_paths": [
            {"path_hash": path_hash, "path": path} for path_hash, path in known_paths
        ],
    }
    truncated = [{"sealed_index": pack["sealed_index"][:-size]} for size in (1, 64)]
    variants = enumerate([{}, {"exponent": 3}, {"modulus": b""}, *truncated])
    data_dir = make_tables(
        native_packs=[
            {**pack, "pack_id": pack_id, **overrides} for pack_id, overrides in variants
        ],
        native_chunks=[
            {
                "pack_id": 0,
                "chunk_no": offset // 4096,
                "content": data[offset : offset + 4096],
            }
            for offset in range(0, len(data), 4096)
        ],
    )

    def make_row(entry_no, item_no, kind, path, content=None, message=(None, None)):
        size_and_hash = (
            (None, None) if content is None else (len(content), sha256_hex(content))
        )
        return 0, entry_no, item_no, kind, path, *size_and_hash, *message

    expected = [
        make_row(0, 0, "message", "dir/m.fmg.json", message=(7, "aĀ")),
        make_row(0, 1, "message", "dir/m.fmg.json", message=(8, None)),
        make_row(0, 2, "message", "dir/m.fmg.json", message=(7, "")),
        make_row(2, 0, "file", "p.q", b"p"),
        make_row(2, 1, "damaged", "dir/w"),
        make_row(3, 0, "texture", "dir/tex.dds", b"ARC1"),
        make_row(3, 1, "texture", "dir/tex.dds", b"x" * 5000),
        make_row(4, 0, "file", "part", b"bc"),
        make_row(5, 0, "file", "s.bdt", b"abc"),
        make_row(6, 0, "file", "s.bdt", b""),
        make_row(7, 0, "damaged", "lone.bhd"),
        make_row(8, 0, "damaged", "me"),
        make_row(9, 0, "damaged", "size.dcx"),
        make_row(10, 0, "damaged", "name.bnd"),
        make_row(12, 0, "damaged", "absurd.fmg"),
        make_row(13, 0, "unreadable", "dir/a.bnd.dcx"),
    ]
    assert_rows_equal(unpack_native_formats(spark, data_dir, out_dir), expected)

    root = f"{out_dir}/unpack_native_formats"
    assert read_published(spark, root, "entries").count() == 14
    assert_rows_equal(read_published(spark, root, "unknown_hashes"), [(0, 1, -1)])
    assert_rows_equal(
        read_published(spark, root, "damaged_indexes").drop("error"), zip([1, 2, 3, 4])
    )
    documents = dict(
        read_published(spark, root, "message_files").select("path", "content").collect()
    )
    assert json.loads(documents["empty.json"]) == []
    assert json.loads(documents["dir/m.fmg.json"])[1] == {"id": 8, "text": None}
    assert all(
        sha256_hex(row.content) == row.sha256
        for row in read_published(spark, root, "files").collect()
    )


def test_unpacking_sample_packs_covers_all_kinds_and_is_idempotent(
    spark, medium_dir, out_dir
):
    first_run = unpack_native_formats(spark, medium_dir, out_dir).collect()
    kind_counts = Counter(row.kind for row in first_run)
    assert (
        len(kind_counts) == 5
        and kind_counts["damaged"] + kind_counts["unreadable"] < kind_counts["file"] / 4
    )
    assert_rows_equal(unpack_native_formats(spark, medium_dir, out_dir), first_run)


def save(*slots: tuple[bytes, bytes], version: int = 210) -> bytes:
    slot_table, body = b"", b""
    for slot_no, (name, section) in enumerate(slots):
        section_metadata = (
            20 + 61 * len(slots) + len(body),
            len(section),
            zlib.crc32(section),
        )
        slot_table += struct.pack("<B32s", 2 * slot_no, name) + pack_uint32s(
            9, 60, 70, 2**32 - 1, *section_metadata
        )
        body += section
    return (
        b"SAV1"
        + struct.pack("<IQI", version, 2**64 - 1, len(slots))
        + slot_table
        + body
    )


def test_save_files_are_fully_parsed_or_quarantined(spark, make_tables, out_dir):
    flags = bytes(1_400_000) + b"\1"
    full_slot = pack_uint32s(*range(31), 2, 7, 7, len(flags)) + flags
    minimal_slot = pack_uint32s(*range(31), 0, 0)
    valid_save = save(
        (text(" 😀") + b"\0\xd8", full_slot + b"spare"), (text("x" * 16), minimal_slot)
    )
    readable = [
        valid_save,
        save((b"", pack_uint32s(0, 1, *range(3, 31), 0, 0)), version=200),
        save(),
    ]
    unreadable = {
        b"": "not_a_save",
        b"SAV2" + valid_save[4:]: "not_a_save",
        save(version=211): "unknown_format",
        save()[:-1]: "cut_short",
        save()[:16] + pack_uint32s(2**32 - 1): "cut_short",
        valid_save[:-1]: "cut_short",
        save((b"", minimal_slot[:-1])): "cut_short",
        save((b"", full_slot[:-1])): "cut_short",
        save((b"", pack_uint32s(*range(31), 2**32 - 1, 0))): "cut_short",
        save((b"", minimal_slot))[:69]
        + b"\xff" * 8
        + save((b"", minimal_slot))[77:]: "cut_short",
        valid_save[:-9] + b"\1" + valid_save[-8:]: "bad_checksum",
        save((text("a\ud800b"), minimal_slot)): "bad_name",
    }
    files = [
        {
            "file_id": file_id,
            "modified": NOON + timedelta(seconds=0.9),
            "content": content,
        }
        for file_id, content in enumerate([*readable, *unreadable])
    ]
    version = int(NOON.timestamp())

    def make_row(file_id, slot, format_version, name, deaths, spells, bitmap):
        file_metadata = (
            "ok",
            version,
            len(readable[file_id]),
            str(2**64 - 1),
            format_version,
        )
        profile = slot > 0, name, 9, 60, 70, 2**32 - 1
        bounds = [4, 12, 15, 18, 21, 24, 27, 29, 31]
        array_fields = [
            list(range(start, end)) for start, end in zip(bounds, bounds[1:])
        ]
        detail = 0, 1, deaths, 3, *array_fields, spells, len(bitmap), sha256_hex(bitmap)
        return file_id, slot, *file_metadata, *profile, *detail

    expected = [
        make_row(0, 0, 210, " 😀", 2, [7, 7], flags),
        make_row(0, 1, 210, "x" * 16, 2, [], b""),
        make_row(1, 0, 200, "", None, [], b""),
        (2, None, "ok", version, 20, str(2**64 - 1), 210, *[None] * 21),
    ]
    for file_id, content in enumerate(unreadable, 3):
        expected.append(
            (file_id, None, "unreadable", version, len(content), *[None] * 23)
        )
    data_dir = make_tables(save_files=files)
    assert_rows_equal(parse_save_files(spark, data_dir, out_dir), expected)
    root = f"{out_dir}/parse_save_files"
    quarantine_df = read_published(spark, root, "quarantine").select(
        "upload_id", "problem"
    )
    assert_rows_equal(quarantine_df, enumerate(unreadable.values(), 3))
    assert (
        read_published(spark, root, "saves").dtypes
        == Tables(spark, data_dir).saves.dtypes
    )
    assert_rows_equal(parse_save_files(spark, data_dir, out_dir), expected)
    assert Tables(spark, f"{root},{data_dir}").saves.count() == len(readable)


def test_most_sample_saves_parse_with_intact_bitmaps(spark, medium_dir):
    rows = parse_save_files(spark, medium_dir).collect()
    content_by_id = {
        file["file_id"]: file["content"] for file in read_rows(medium_dir, "save_files")
    }
    assert {row.file_id for row in rows} == content_by_id.keys()
    assert 0 < sum(row.status == "unreadable" for row in rows) < len(content_by_id) / 4
    for row in rows:
        if row.slot is not None:
            data = content_by_id[row.file_id]
            level, *_, offset, _, _ = struct.unpack_from(
                "<7I", data, 53 + 61 * row.slot
            )
            flags_start = offset + 4 * (
                33 + len(row.spells) - (row.format_version == 200)
            )
            assert (row.level, row.flags_sha256) == (
                level,
                sha256_hex(data[flags_start : flags_start + row.flags_size]),
            )
