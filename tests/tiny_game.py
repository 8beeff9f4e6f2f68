"""Synthetic game dataset small enough to calculate every job's expected output by hand."""

import hashlib
import struct
from datetime import datetime, timedelta

from tests.support import NOON, make_stage_rows

ANN, BO, CY = "70001234", "5", "9"
# Upload versions: V1 to V3 belong to Ann, V4 to Bo.
V1, V2, V3, V4 = (
    int(NOON.timestamp()) + seconds for seconds in (-5000, -3200, -100, 60)
)
LARGE_BYTE_OFFSET = 1_400_000
GATE_NAME = "Old Keep - Gate Entrance"
SPECIAL_CHARS_NAME = ' a,"b"\r\n'


def at(offset_seconds: int) -> datetime:
    return NOON + timedelta(seconds=offset_seconds)


def sha256_hex(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def make_icon_path(icon_id: int) -> str:
    return f"icons/icon_{icon_id:05d}.png"


def make_texture(icon_id: int, bgra: bytes) -> dict[str, bytes]:
    header = struct.pack("<4s8xII108x", b"DDS ", 1, 1)
    return {f"menu/hi/00_solo/MENU_Knowledge_{icon_id:05d}.dds": header + bgra}


def table(columns: str, *rows: tuple) -> list[dict]:
    """Build rows with a zero-based index as the first column; omitted trailing values are null."""
    return [dict(zip(columns.split(), (index, *row))) for index, row in enumerate(rows)]


def make_upload(upload_id: int, account_id: str, version: int, **overrides) -> dict:
    keys = {"upload_id": upload_id, "account_id": account_id, "version": version}
    file_metadata = {"file_exists": version > 0, "file_size": 9 if version else 0}
    return {
        **keys,
        "received_at": at(10 * upload_id - 10),
        **file_metadata,
        **overrides,
    }


def make_request(
    request_id: int, offset_seconds: int, account_id: str | None, icon_id: int
) -> dict:
    icon_fields = {
        "icon_id": icon_id,
        "path": make_icon_path(icon_id),
        "url": f"url{icon_id}",
    }
    return {
        "request_id": request_id,
        "requested_at": at(offset_seconds),
        "account_id": account_id,
    } | icon_fields


_PLACE_ROWS = table(
    "row_no kind id parent_id text_id eventflag_id area_no grid_x grid_z match_area_id pos_x",
    ("tab", 1, None, 900),
    ("area", 10, 1, 901),
    ("area", 20, 7, 902),
    ("waypoint", 100, 10, 1, 5000, 1, 2, 300),
    ("waypoint", 101, 10, 2, 5009),
    ("waypoint", 102, 20, None, 5001),
    ("waypoint", 103, 0, 1, 5002),
    ("waypoint", 104, 10, 1, 6000),
    ("sign", 200, 10, 1, None, 1, 2, 3, 3),
    ("sign", 201, None, None, None, 1, 2, 3),
    ("boss", 5016, None, None, 5016, 1, 2, 3, None, 1.5),
    ("boss", 5017, None, None, 5016),
    ("boss", 5023, None, None, 5023),
    ("boss", 5030, None, None, 9999),
)
_ITEM_ROWS = [
    {"row_no": 14, "kind": "weapon", "id": 1000, "icon_id": 1, "type_code": 3},
    {"row_no": 15, "kind": "weapon", "id": 2000, "icon_id": 2, "type_code": 4},
    {"row_no": 16, "kind": "goods", "id": 7, "icon_id": 3, "type_code": 5},
    {"row_no": 17, "kind": "goods", "id": 8, "type_code": 19},
]
_FIRST_UPLOAD = make_upload(
    1,
    ANN,
    V1,
    profiles=[
        {"name": "Ann", "level": 10, "seconds_played": 900, "map_id": b"\1\2\0\0"}
    ],
    slot_data=[{"deaths": 1, "last_waypoint_id": 100, "event_flags": b"\x80\x40\0"}],
)
_SECOND_UPLOAD = make_upload(
    2,
    ANN,
    V2,
    active_flags=[True],
    profiles=[
        {"name": "Ann", "level": 30, "seconds_played": 540, "total_runes": 9},
        {"name": "", "level": 0},
    ],
    slot_data=[
        {
            **{"runes": 4, "total_runes": 8, "deaths": 4, "last_waypoint_id": 102},
            **{"attrs": [1, 2, 3, 4, 5, 6, 7, 8], "hp": [1, 4, 3], "fp": [0, 0, 0]},
            **{
                "lefthand": [110000, None],
                "righthand": [1007, 2000],
                "spells": [7, 2**32 - 1, 8],
            },
            "event_flags": b"\xc0\x01\x81".ljust(LARGE_BYTE_OFFSET, b"\0") + b"\x80",
        },
        {},
        {"event_flags": b"\xff"},
    ],
)
_UNREADABLE_UPLOAD = make_upload(3, ANN, V3, selected_slot=1)
_OTHER_ACCOUNT_UPLOAD = make_upload(
    4,
    BO,
    V4,
    profiles=[{"name": "Bo", "level": 26, "seconds_played": 3600}],
    slot_data=[
        {"last_waypoint_id": 100, "righthand": [1001], "event_flags": b"\0\x40"}
    ],
)

TABLES = {
    "entity_rows": [_PLACE_ROWS[0] | {"is_dlc": 0}, *_PLACE_ROWS[1:], *_ITEM_ROWS],
    "flag_blocks": [
        {"block": 5, "block_slot": 0},
        {"block": 6, "block_slot": LARGE_BYTE_OFFSET // 125},
    ],
    "messages": table(
        "entry_no lang file_name id text",
        ("engus", "PlaceName", 1, "Overwritten"),
        ("engus", "PlaceName", 1, "Old Keep"),
        ("zhocn", "PlaceName", 1, "古堡"),
        ("engus", "PlaceName", 2, "gate"),
        ("engus", "PlaceName_dlc01", 2, "New Lantern"),
        ("zhocn", "MenuText", 900, "世界"),
        ("engus", "MenuText", 901, "North"),
        ("zhocn", "MenuText", 901, "北"),
        ("engus", "MenuText", 902, "South"),
        ("engus", "NpcName", 50, "Wolf"),
        ("jpnjp", "NpcName", 50, "Wolf's den"),
        ("engus", "WeaponName", 1000, "Axe"),
        ("zhocn", "WeaponName", 1000, "斧"),
        ("engus", "WeaponName", 2000, "[ERROR]"),
        ("jpnjp", "WeaponName", 2000, None),
        ("engus", "GoodsName", 7, "Spark"),
        ("zhocn", "GoodsName", 7, "火"),
        ("engus", "GoodsName", 8, "Rock"),
    ),
    "name_lists": table(
        "line_no list_name line",
        ("boss", f"5016 [{GATE_NAME}] Wolfs"),
        ("boss", "5017 [Fort] Ghost"),
        ("boss", "05023 [Nowhere] Ghost"),
        ("alias_place", "Fort\tOld Keep"),
        ("waypoint", "100 First"),
        ("alias_definition", "Drops\tLoot"),
    ),
    "stage_files": make_stage_rows(
        {
            make_icon_path(1): b"png",
            **make_texture(2, b"\1\2\3\4"),
            "wiki/火.html": '<img alt="火.png" src="https://a.test/1 https://a.test/2"/>'.encode(),
            "map/x.tpfbhd": b"BHF4",
            "map/x.tpfbdt": b"data!",
            "map/a.txt": b"old",
        }
    ),
    "saves": [
        _FIRST_UPLOAD,
        _SECOND_UPLOAD,
        _UNREADABLE_UPLOAD,
        _OTHER_ACCOUNT_UPLOAD,
        make_upload(5, CY, 0),
        _SECOND_UPLOAD,
    ],
    "icon_requests": [
        make_request(1, -1, ANN, 1),
        *[make_request(2, 10, ANN, 3)] * 2,
        make_request(3, 58, ANN, 1),
        make_request(4, 59, None, 1),
        make_request(5, 30, BO, 3),
    ],
    "pack_chunks": [{"pack": "P", "chunk_no": 0, "content": b"abcdefgh"}],
    "path_dictionary": table(
        "path_hash path", ("\\Map\\.\\A.TXT",), ("/map/a.txt",), ("/map/s/B",)
    ),
    "pack_index": table(
        "entry_id pack path_hash padded_size unpadded_size file_offset checksum",
        ("P", 1, 3, 2, 0, sha256_hex(b"abc")),
        ("P", 2, 3, 0, 2, "00"),
        ("P", 2, 1, 0, 7),
        ("P", 9, 4, 0, 8),
    ),
    "param_fields": table(
        "field_no def_name field_name field_type width first_version removed_version",
        ("Loot", "count", "uint", 2, 0, 0),
        ("Loot", "code", "text", 4, 3, 0),
        ("ArmorParam", "weight", "float", 4, 0, 0),
    ),
    "param_records": table(
        "record_no param id payload row_name",
        ("LootParam", 1000, b"\xe8\x03007\0"),
        ("LootParam", 2, b"\0\0"),
        ("Drops", 3, b"\1\0\0\0\0\0", SPECIAL_CHARS_NAME),
        ("ArmorParam", 4, struct.pack("<f", 2.0)),
        ("Other", 5, b""),
    ),
}
