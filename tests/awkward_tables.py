"""Generators for small random input tables that exercise edge cases.

Values are drawn from narrow ranges to produce key collisions and dangling foreign keys, and
nullable fields are frequently null.
"""

import hashlib
import random
import struct
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from tests.support import make_stage_rows

START_TIME = datetime(2025, 1, 31, 23, 58, tzinfo=UTC)
PLACE_NAMES = [
    "Keep",
    "Hero's Grave",
    "hero grave",
    "Old-Mill",
    "A - B",
    "B",
    "Été",
    "Lesser Shrine",
    "",
]
CHARACTER_NAMES = [
    "Knight",
    "Knights",
    "Seer, Pale",
    "seer pale",
    "Lantern Moth",
    "霜月",
    "Keep",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " padded ",
    'a "b",\\c',
    "two\r\nlines",
    "[ERROR]",
    "DLC dummy",
    "[ERROR]Axe",
    "Ann's 😀",
]
FLAG_IDS = [-1, 0, 7, 8, 999, 1000, 1001, 1007, 2000, 2015, 2016, 3000, 5003, 9000]
BLOCK_SLOTS = {0: 1, 1: 0, 2: 2, 5: 0, 9: 40}
WEAPON_IDS = [100, 200, 300, 1000, 110000]


class RandomDataGenerator(random.Random):
    def maybe(self, value, null_probability: float = 0.12):
        return None if self.random() < null_probability else value

    def pick(self, *values):
        return self.choice(values)

    def some(self, factory, max_size: int, min_size: int = 0) -> list:
        return [factory() for _ in range(self.randint(min_size, max_size))]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = RandomDataGenerator(seed)
    tables = {
        "saves": _with_duplicates(rng, _generate_saves(rng)),
        "icon_requests": _with_duplicates(rng, _generate_icon_requests(rng)),
        "flag_blocks": [
            {"block": block, "block_slot": slot} for block, slot in BLOCK_SLOTS.items()
        ],
        "entity_rows": _generate_entities(rng),
        "messages": _generate_messages(rng),
        "name_lists": _generate_name_lists(rng),
        "stage_files": _generate_stage_files(rng),
        **_generate_param_tables(rng),
        **_generate_pack_tables(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _with_duplicates(rng: RandomDataGenerator, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 4)


def _generate_bitmap(rng: RandomDataGenerator) -> bytes:
    bitmap = bytearray(5001)
    for flag in [
        *rng.sample(FLAG_IDS, 6),
        *rng.pick([], [1007, 1500, 1501], [1007, 1500]),
    ]:
        if flag // 1000 in BLOCK_SLOTS:
            bit = BLOCK_SLOTS[flag // 1000] * 1000 + flag % 1000
            bitmap[bit // 8] |= 128 >> bit % 8
    bitmap[70] = 64 if bitmap[0] & 1 else 0
    return bytes(bitmap[: rng.pick(0, 1, 126, 251, 252, 253, 5000, 5001, 5001)])


def _generate_saves(rng: RandomDataGenerator) -> list[dict]:
    def make_int_array(length: int, *values: int):
        return rng.maybe(
            [
                rng.maybe(rng.choice(values), 0.03)
                for _ in range(rng.pick(0, *[length] * 6, length + 1))
            ]
        )

    def make_profile():
        fields = {
            "name": rng.pick("Ann", "Ann", "Ann ", ""),
            "level": rng.pick(0, 1, 24, 25, 60, 700),
            "seconds_played": rng.pick(0, 179, 180, 540, 90000, 2**32 - 1),
            "total_runes": rng.pick(0, 5, 2**32 - 1),
            "map_id": rng.randbytes(rng.pick(4, 4, 4, 3, 5, 0)),
        }
        return rng.maybe(
            {name: rng.maybe(value) for name, value in fields.items()}, 0.05
        )

    def make_slot():
        item_ids = [100, 103, 125, 200, 999, 1000, 110000, 110001, 2**32 - 1]
        scalar_fields = ("runes", "total_runes", "deaths", "last_waypoint_id")
        fields = {
            **{name: rng.maybe(rng.randrange(8)) for name in scalar_fields},
            "attrs": make_int_array(8, 0, 9, 10, 40),
            **{stat: make_int_array(3, 0, 3, 7) for stat in ("hp", "fp", "sp")},
            **{
                equip_slot: make_int_array(3, *item_ids)
                for equip_slot in ("lefthand", "righthand", "arrows", "bolts")
            },
            "spells": make_int_array(2, 100, 103, 300, 110000, 2**32 - 1),
            "event_flags": rng.maybe(_generate_bitmap(rng)),
        }
        return rng.maybe(fields, 0.05)

    def make_upload(upload_id: int) -> dict:
        file_exists = rng.random() > 0.1
        saved_at = (
            int(START_TIME.timestamp())
            + rng.pick(0, 1, 1800, 3600, 3601, 86400)
            + 86400 * rng.pick(-400, 0, 1, 9, 60)
        )
        return {
            "upload_id": upload_id,
            "received_at": START_TIME
            + timedelta(hours=7 * upload_id, microseconds=999_999),
            "account_id": rng.pick("7", "18446744073709551615", str(rng.randrange(40))),
            "version": saved_at if file_exists else 0,
            "file_exists": file_exists,
            "file_size": rng.randrange(99) if file_exists else 0,
            "selected_slot": rng.pick(None, None, None, 0, 1, -1, 9),
            "format_version": rng.maybe(1),
            "profiles": rng.maybe(rng.some(make_profile, 4)) if file_exists else None,
            "active_flags": rng.maybe(rng.some(lambda: rng.pick(True, False, None), 4)),
            "slot_data": rng.maybe(rng.some(make_slot, 5, 1)) if file_exists else None,
        }

    return [make_upload(upload_id) for upload_id in range(-3, 160)]


def _generate_icon_requests(rng: RandomDataGenerator) -> list[dict]:
    def make_request(request_id: int) -> dict:
        icon_id = rng.pick(0, 1, 2, 3, 123456)
        offset_seconds = 10 * request_id - rng.pick(0, 0, 0, 0.000001, 70, 3 * 86400)
        return {
            "request_id": request_id,
            "requested_at": START_TIME + timedelta(seconds=offset_seconds),
            "account_id": rng.maybe(str(rng.randrange(9))),
            "icon_id": icon_id,
            "path": rng.pick(f"icons/icon_{icon_id:05d}.png", "Icons/other.png"),
            "url": f"https://icons.example/{rng.pick('a', 'a', 'A', 'b')}",
        }

    return [make_request(request_id) for request_id in range(-2, 150)]


def _generate_entities(rng: RandomDataGenerator) -> list[dict]:
    def make_entity(row_no: int) -> dict:
        kind = rng.pick(
            "waypoint",
            "waypoint",
            "sign",
            "area",
            "tab",
            "boss",
            "boss",
            "weapon",
            "goods",
        )
        ids = {"boss": FLAG_IDS, "weapon": WEAPON_IDS, "goods": WEAPON_IDS}.get(
            kind, range(-1, 12)
        )
        optional_fields = {
            "parent_id": rng.randint(-1, 5),
            "text_id": rng.randint(0, 12),
            "eventflag_id": rng.choice([*FLAG_IDS, 2017, -1001]),
            "match_area_id": rng.pick(1, 1000),
            "icon_id": rng.pick(0, 1, 2, 3, 4, 5, 6, 123456),
            "type_code": rng.pick(-1, 0, 5, 16, 18, 19),
            "is_dlc": rng.pick(0, 1),
            **{
                column: rng.pick(0, 7, -1, 123)
                for column in ("area_no", "grid_x", "grid_z")
            },
            **{
                axis: rng.pick(1000.0, 0.1, -1e-300, float("inf"))
                for axis in ("pos_x", "pos_y", "pos_z")
            },
        }
        fields_with_nulls = {
            name: rng.maybe(value) for name, value in optional_fields.items()
        }
        return {
            "row_no": row_no * 10**12,
            "kind": kind,
            "id": rng.choice(ids),
            **fields_with_nulls,
        }

    return [make_entity(row_no) for row_no in range(-5, 150)]


def _generate_messages(rng: RandomDataGenerator) -> list[dict]:
    def make_message(entry_no: int) -> dict:
        tag = rng.pick(
            "PlaceName",
            "NpcName",
            "MenuText",
            "WeaponName",
            "GoodsName",
            rng.pick("dlc", "PlaceName_x", "A_dlc_B", "", "a/b=c %"),
        )
        return {
            "entry_no": entry_no,
            "lang": rng.pick("zhocn", "zhocn", "jpnjp", "engus", "engus", "frafr"),
            "file_name": tag + rng.pick("", "", "_dlc01", "_dlc02"),
            "id": rng.choice(
                WEAPON_IDS if tag in ("WeaponName", "GoodsName") else range(12)
            ),
            "text": rng.choice(
                rng.pick(
                    EDGE_CASE_TEXTS,
                    CHARACTER_NAMES if tag == "NpcName" else PLACE_NAMES,
                )
            ),
        }

    return [make_message(entry_no) for entry_no in range(-5, 700)]


def _generate_name_lists(rng: RandomDataGenerator) -> list[dict]:
    def make_place_name() -> str:
        parts = rng.some(lambda: rng.choice([*PLACE_NAMES, "Kep", "Nowhere"]), 3, 1)
        return " - ".join(parts) + "".join(
            rng.some(lambda: rng.pick(" Entrance", " Midway"), 2)
        )

    def make_character_name() -> str:
        return rng.pick(*CHARACTER_NAMES, "Knigt", "s", make_place_name()) + rng.pick(
            "", "s", " (Solo)", "s (Duo)"
        )

    def make_boss_label() -> str:
        return rng.pick(
            *[f"[{make_place_name()}] {make_character_name()}"] * 6,
            f"[{make_place_name()}]",
            "[] ",
            "a] b] c",
            "",
        )

    lines = [
        ("boss", f"{rng.pick('', '00')}{rng.choice(FLAG_IDS)} {make_boss_label()}")
        for _ in range(40)
    ]
    lines += [
        (rng.pick("waypoint", "sign", "area"), f"{rng.randrange(12)}  x ")
        for _ in range(15)
    ]
    lines += [
        ("boss", line)
        for line in ("", "# note", "1000", " 7 x", "١ x", "9" * 19 + " x")
    ]
    lines += [
        ("alias_place", f"{text}\t{rng.choice(PLACE_NAMES)}")
        for text in ("A - B", "Nowhere", "Nowhere", "B Entrance")
    ]
    lines += [
        ("alias_character", line)
        for line in ("Knights\tSeer\tPale", "Keep\t", "no tab", "\tKnight")
    ]
    lines += [
        ("alias_definition", line)
        for line in ("Odd\tLoot", "Odd\tArmorParam", "Blank\t")
    ]
    rng.shuffle(lines)
    return [
        {"line_no": n, "list_name": name, "line": line}
        for n, (name, line) in enumerate(lines)
    ]


def _generate_param_tables(rng: RandomDataGenerator) -> dict[str, list[dict]]:
    fields = [
        ("ArmorParam", "price", "uint", 4, 0, 0),
        ("ArmorParam", "weight", "float", 4, 0, 0),
        ("ArmorParam", "defense", "int", 2, 0, 0),
        ("ArmorParam", "wear", "uint", 1, 0, 30),
        ("ArmorParam", "body_part", "uint", 3, 0, 0),
        ("ArmorParam", "poise", "float", 4, 20, 0),
        ("ArmorParam", "model_code", "text", 4, 0, 0),
        ("ArmorParam", "resist", "int", 1, 30, 0),
        ("ArmorParam", "pad", "bytes", 2, 0, 0),
        ("Loot", "code", "uint", 2, 5, 9),
        ("Loot", "code", "text", 4, 9, 0),
        ("GoneParam", "old", "int", 4, 0, 3),
    ]
    columns = (
        "def_name",
        "field_name",
        "field_type",
        "width",
        "first_version",
        "removed_version",
    )
    byte_patterns = [
        b"1000",
        b"\xe8\x03\0\0",
        b"\x10\0\x10\0",
        b"\xff" * 4,
        b"\0" * 4,
        b"\xc3\xa9\0\xff",
        b"\0\0\x80\xff",
    ]

    def make_record(record_no: int) -> dict:
        param = rng.pick(
            "ArmorParam",
            "ArmorParam",
            "Armor",
            "LootParam",
            "Loot_a",
            "Loot_a_b",
            "Odd",
            "Blank",
            "Gone",
        )
        return {
            "record_no": record_no,
            "param": param,
            "id": rng.pick(1, 1000),
            "row_name": rng.choice(
                [None, ""] if param == "Loot_a" else [*EDGE_CASE_TEXTS, "1000"]
            ),
            "payload": b"".join(rng.choices(byte_patterns, k=7))[
                : rng.pick(0, 2, 4, 4, 20, 24, 24, 25)
            ],
        }

    return {
        "param_fields": [
            dict(zip(columns, field), field_no=n) for n, field in enumerate(fields)
        ],
        "param_records": [make_record(record_no) for record_no in range(200)],
    }


def _generate_pack_tables(rng: RandomDataGenerator) -> dict[str, list[dict]]:
    large_chunk_no = 2**21
    data = rng.randbytes(5 * 4096)
    chunk_lengths = {0: 4096, 1: 4096, 2: 100, 3: 4096}
    chunks = [
        {
            "pack": pack,
            "chunk_no": base_chunk_no + n,
            "content": data[n * 4096 :][:length],
        }
        for pack, base_chunk_no in (("Data0", 0), ("a/b =%", large_chunk_no))
        for n, length in chunk_lengths.items()
    ]

    def make_index_entry(entry_id: int) -> dict:
        pack, base_chunk_no = rng.pick(
            ("Data0", 0), ("Data0", 0), ("a/b =%", large_chunk_no), ("", 0)
        )
        offset = rng.pick(0, 10, 4000, 4096, 8192, 8200, 12288, 16384)
        size = rng.pick(0, 10, 96, 100, 4096, 4097, 8192, 2**40)
        digest = hashlib.sha256(data[offset : offset + size]).hexdigest()
        return {
            "entry_id": entry_id,
            "pack": pack,
            "path_hash": Decimal(2**64 - 1 - rng.randrange(60)),
            "padded_size": size,
            "unpadded_size": rng.pick(0, size // 2, size + 1),
            "file_offset": base_chunk_no * 4096 + offset,
            "checksum": rng.pick(None, "", digest, digest.upper()),
        }

    def make_path() -> str:
        segments = rng.some(
            lambda: rng.pick(
                "map", "map", "maps", "Map", "É", "", ".", "..", ".rc", "a.B.c", 'q"\n'
            ),
            3,
        )
        return rng.pick("/", "/", "/map/", "", "\\") + rng.pick("/", "/", "\\").join(
            segments
        )

    paths = ["/icons/icon_00000.png", "/empty", *(make_path() for _ in range(50))]
    return {
        "pack_chunks": chunks,
        "pack_index": [make_index_entry(entry_id) for entry_id in range(-2, 120)],
        "path_dictionary": [
            {"path_hash": Decimal(2**64 - 1 - n), "path": p}
            for n, p in enumerate(paths)
        ],
    }


def _generate_stage_files(rng: RandomDataGenerator) -> list[dict]:
    def make_texture(height: int, width: int, pixel_bytes: int) -> bytes:
        header = b"DDS " + bytes(8) + struct.pack("<II", height, width)
        return header.ljust(128, b"\0") + rng.randbytes(pixel_bytes)

    textures = {
        1: make_texture(2, 3, 24),
        2: make_texture(2, 3, 23),
        3: make_texture(2**32 - 1, 2**32 - 1, 4),
        4: make_texture(0, 3, 0),
        5: b"DDS ",
        123456: make_texture(1, 1, 4),
    }
    img_tag_suffixes = [
        'src="https://a/1" srcset="https://a/2?x&amp;y 2x" /> https://late',
        'src="http://a" />',
        "\nhttps://end",
    ]
    files = {
        **{
            f"menu/hi/00_solo/MENU_Knowledge_{n:05d}.dds": content
            for n, content in textures.items()
        },
        **{
            f"wiki/{name}.html": f'é<img alt="{name}.png" {rng.choice(img_tag_suffixes)}'.encode()
            for name in PLACE_NAMES[2:]
        },
        "wiki/Keep.html": b'<img alt="keep.png" src="https://a/1" />',
        "icons/icon_00000.png": rng.randbytes(200),
        "icons/icon_00002.png": b"",
        "icons/icon_3.png": b"x",
        "empty": b"",
        "bhd/a.bhdbhd": b"BHF4",
        "bhd/a.bdtbdt": b"BDF4!",
        "bhd/.bhd": b"BHF4",
        "bhd/b.tpfbhd": b"BHF4",
        "x.EntryFileList": b"FLVER",
        "y.": b"\x1bLua" + bytes(36) + b"SIB MTD ",
        "z.png": bytes(40) + b"SIB MTD ",
    }
    return make_stage_rows(files)
