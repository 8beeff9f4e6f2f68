"""Lossless round trips and strict parsing of CSV, message files, name lists and bundles."""

import csv
import io
import itertools
import json
from decimal import Decimal
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StringType

from questmill.operators.gamedata.name_lists import parse_id_labels, parse_name_lists
from questmill.plans import catalogs, messages, packs
from questmill.sources.csv_files import read_csv, read_csv_inferred, write_csv
from questmill.sources.keyed_table import KeyedTable
from tests.support import (
    Stopped,
    assert_matches_reference_sql,
    assert_rows_equal,
    get_latest_table_dir,
    read_published,
    read_rows,
    make_stage_rows,
    read_staged_files,
    crash_at_call,
)

CSV_HEADER = b'"pack","path","size","actual_size","on_disk_size","checksum","path_hash","offset"\n'
LANGUAGES = ("zhocn", "jpnjp", "engus")
TEXT_STRATEGY = st.none() | st.text() | st.text(' \t\r\n",\\#\0\ufeffa')


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(TEXT_STRATEGY, TEXT_STRATEGY), min_size=30, max_size=60))
@example(
    [(None, None), ("", ""), (None, ""), (" ", "\r"), ('"', "\\"), ("#", "a\r\nb")]
)
@example(
    [("".join(chars),) * 2 for chars in itertools.product('"\0a,\n\r \\', repeat=4)]
)
def test_csv_round_trips_arbitrary_text(spark, tmp_path_factory, rows):
    folder = str(tmp_path_factory.mktemp("csv") / "sheet")
    schema = "a string, b string"
    write_csv(spark.createDataFrame(rows, schema), folder)
    assert_rows_equal(read_csv(spark, folder, schema), rows)


def test_csv_type_overrides_bypass_schema_inference(spark, tmp_path):
    (tmp_path / "a.csv").write_text('size,checksum\n1,"007"\n')
    assert_rows_equal(
        read_csv_inferred(spark, str(tmp_path), {"checksum": StringType()}),
        [(1, "007")],
    )


def test_manifests_match_stdlib_csv_parser(spark, medium_dir):
    expected = [
        (path, fields[0], fields[1], Decimal(fields[6]), int(fields[7]))
        for path, content in read_staged_files(medium_dir).items()
        if path.startswith("logs/")
        for fields in csv.reader(io.StringIO(content.decode(), newline=""))
        if len(fields) == 8 and fields[2].isdigit()
    ]
    actual = packs.consolidate_manifests(spark, medium_dir).fillna("")
    assert expected
    assert_rows_equal(
        actual.select("source_file", "pack", "path", "path_hash", "file_offset"),
        expected,
    )


def test_invalid_manifest_records_are_quarantined(spark, make_tables, out_dir):
    # Synthetic records, intentionally malformed.
    invalid_records = [
        b"p,a,1,1,1,c,1",
        b"p,a,1,1,1,c,1,1,",
        b"",
        b'p,a,"",1,1,c,1,1',
        b"p,a, 1,1,1,c,1,1",
        b"p,a,1,1,1,c,1.0,1",
        b"p,a,9223372036854775808,1,1,c,1,1",
        b"p,a,1,1,1,c,18446744073709551616,1",
        b"p,a,1,1,1,c,-1,1",
        b'p,a,1,1,1,c,1,"12',
    ]
    valid_csv = b'" p ","a,""b""\r\nc",007,,-1,"",18446744073709551615,"5"\r\n5" disk,,,,,00A,,\n'
    files = {
        "logs/unpack_a.csv": CSV_HEADER + valid_csv + b"\n".join(invalid_records),
        "logs/unpack_b.csv": CSV_HEADER,
        "logs/other.csv": CSV_HEADER + valid_csv,
    }
    result = packs.consolidate_manifests(
        spark, make_tables(stage_files=make_stage_rows(files)), out_dir
    )
    assert_rows_equal(
        result.drop("source_file"),
        [
            (" p ", 'a,"b"\r\nc', 7, None, -1, "", Decimal(2**64 - 1), 5),
            ('5" disk', None, None, None, None, "00A", None, None),
        ],
    )
    quarantine = read_published(spark, f"{out_dir}/consolidate_manifests", "quarantine")
    assert_rows_equal(
        quarantine.select("source_file", "record"),
        [("logs/unpack_a.csv", r.decode()) for r in invalid_records],
    )


def iter_parsed_json_files(data_dir: str, folder: str):
    for path, content in read_staged_files(data_dir).items():
        if path.startswith(folder):
            try:
                yield path, json.loads(content)
            except ValueError:
                continue


def test_imported_messages_match_stdlib_json_parser(spark, medium_dir):
    expected = [
        (
            *path.removesuffix(".json").split("/")[1:],
            position,
            entry["id"],
            entry.get("text"),
        )
        for path, entries in iter_parsed_json_files(medium_dir, "msg/")
        for position, entry in enumerate(entries)
    ]
    assert expected
    assert_rows_equal(
        messages.import_message_files(spark, medium_dir).drop("tag", "dlc"), expected
    )


def test_message_file_is_fully_imported_or_quarantined(spark, make_tables, out_dir):
    # Synthetic files, intentionally malformed.
    malformed = [
        b"",
        b"null",
        b'{"id":1}',
        b'[{"id":1}',
        b'[{"id":1}] x',
        b'[{"id":1}][]',
        b'[{"id":1},null]',
        b'[{"id":1},{}]',
        b'[{"id":"1"}]',
        b'[{"id":1.5}]',
        b'[{"id":1,"text":2}]',
        b"[{'id':1}]",
        b'[{"id":1,"text":"\xff"}]',
    ]
    files = {f"msg/engus/Bad{n}.json": content for n, content in enumerate(malformed)}
    valid_json = (
        b' [{"id":2,"text":" \\u00e9\\n"},{"id":2,"extra":1},{"text":"","id":-1}]\n'
    )
    files |= {
        "msg/xx/A_b_dlc9.json": valid_json,
        "msg/xx/None.json": b"[]",
        "msg/xx/deep/A.json": valid_json,
    }
    result = messages.import_message_files(
        spark, make_tables(stage_files=make_stage_rows(files)), out_dir
    )
    entries = [(2, " é\n"), (2, None), (-1, "")]
    assert_rows_equal(
        result,
        [
            ("xx", "A_b_dlc9", n, "A_b", "dlc9", *entry)
            for n, entry in enumerate(entries)
        ],
    )
    quarantine = read_published(spark, f"{out_dir}/import_message_files", "quarantine")
    assert sorted(row.content for row in quarantine.collect()) == sorted(malformed)


def test_large_message_file_is_exported_as_ordered_part_files(
    spark, make_tables, out_dir
):
    texts = ["霜", None, "", "a\n", "霜"]
    rows = [
        {"entry_no": -n, "lang": "zhocn", "file_name": "007", "id": n, "text": text}
        for n, text in enumerate(texts)
    ]
    data_dir = make_tables(messages=rows)
    result = messages.export_message_files(
        spark, data_dir, out_dir, entries_per_piece=3
    )
    assert_matches_reference_sql(result, data_dir, "export_message_files")
    part_files = sorted(
        get_latest_table_dir(spark, f"{out_dir}/export_message_files", "json").rglob(
            "part-*"
        )
    )
    assert [part_file.read_text("utf-8") for part_file in part_files] == [
        '[{"id":4,"text":"霜"},{"id":3,"text":"a\\n"},{"id":2,"text":""}]\n',
        '[{"id":1,"text":null},{"id":0,"text":"霜"}]\n',
    ]


def test_restart_does_not_reapply_merged_addons(
    spark, awkward_dir, out_dir, monkeypatch
):
    crash_at_call(monkeypatch, KeyedTable, "upsert", 3)
    with pytest.raises(Stopped):
        messages.merge_addon_messages(spark, awkward_dir, out_dir)
    for _ in range(2):
        assert_matches_reference_sql(
            messages.merge_addon_messages(spark, awkward_dir, out_dir),
            awkward_dir,
            "merge_addon_messages",
        )


def test_late_arriving_addon_does_not_override_newer_addons(
    spark, awkward_dir, make_tables, out_dir
):
    initial_rows = [
        row
        for row in read_rows(awkward_dir, "messages")
        if not row["file_name"].endswith("_dlc01")
    ]
    messages.merge_addon_messages(spark, make_tables(messages=initial_rows), out_dir)
    assert_matches_reference_sql(
        messages.merge_addon_messages(spark, awkward_dir, out_dir),
        awkward_dir,
        "merge_addon_messages",
    )


def test_corrected_addon_is_reapplied_and_counted_once(spark, make_tables, out_dir):
    base = {"entry_no": 0, "lang": "engus", "file_name": "Tag", "id": 1, "text": "base"}
    for text in ("zzz", "aaa", "zzz", "zzz"):
        addon = {**base, "entry_no": 1, "file_name": "Tag_dlc01", "text": text}
        merged = messages.merge_addon_messages(
            spark, make_tables(messages=[base, addon]), out_dir
        )
        assert_rows_equal(merged, [("engus", "Tag", 1, text, "dlc01", 2)])
    assert len(list(Path(out_dir, "merge_addon_messages/_commits").glob("0*"))) == 4


def test_bundle_requires_data_but_not_count_or_text(spark, make_tables):
    files = {"bundles/a/weapon.out.json": b'{"data":[{"id":3}]}'}
    files["bundles/b/weapon.out.json"] = b'{"count":0,"text":{}}'
    data_dir = make_tables(stage_files=make_stage_rows(files))
    assert_rows_equal(
        catalogs.load_bundles(spark, data_dir).select("id", "count_matches"),
        [(3, False)],
    )
    assert_rows_equal(
        catalogs.localize_bundles(spark, data_dir).select("id", "name"), [(3, "3")] * 3
    )


def test_name_lists_are_parsed_from_text_files(spark):
    files = [
        ("names/boss.txt", "\ufeff12 [Keep]  Guard \r\n\n# note\n007 \n".encode()),
        ("names/tab.txt", b""),
    ]
    lines = parse_name_lists(
        spark.createDataFrame(files, "path string, content binary")
    )
    assert lines.count() == 4
    assert_rows_equal(
        parse_id_labels(lines), [("boss", 12, 0, "[Keep]  Guard "), ("boss", 7, 3, "")]
    )


def test_loaded_bundles_match_stdlib_json_parser(spark, medium_dir):
    expected_loaded, expected_localized = [], []
    for path, bundle in iter_parsed_json_files(medium_dir, "bundles/"):

        def get_text(lang, text_map, key, bundle=bundle):
            return ((bundle["text"].get(lang) or {}).get(text_map) or {}).get(str(key))

        place_ids = {}
        for position, row in enumerate(bundle["data"]):
            place_ids[row["id"]] = row.get("map_id", row.get("map_text_id"))
            numeric_values = [
                row.get(name)
                for name in ("eventflag_id", "block", "offset", "bit_mask", "icon_id")
            ]
            item_type = None if row.get("type") is None else str(row["type"])
            kind = path.split("/")[2].split(".")[0]
            count_matches = bundle["count"] == len(bundle["data"])
            expected_loaded.append(
                (
                    path,
                    position,
                    kind,
                    row["id"],
                    place_ids[row["id"]],
                    *numeric_values,
                    item_type,
                    row.get("path"),
                    count_matches,
                )
            )
        for entry_id, place_id in place_ids.items():
            for lang in LANGUAGES:
                names = [
                    get_text(lang, "name", entry_id),
                    get_text("engus", "name", entry_id),
                    str(entry_id),
                ]
                place_names = [
                    get_text(lang, "map_name", place_id),
                    get_text("engus", "map_name", place_id),
                ]
                resolved_names = [
                    next((text for text in candidates if text is not None), None)
                    for candidates in (names, place_names)
                ]
                expected_localized.append(
                    (path, entry_id, lang, names[0], *resolved_names)
                )
    assert expected_loaded
    assert_rows_equal(catalogs.load_bundles(spark, medium_dir), expected_loaded)
    assert_rows_equal(catalogs.localize_bundles(spark, medium_dir), expected_localized)


def test_missing_languages_fall_back_and_malformed_bundles_are_quarantined(
    spark, make_tables, out_dir
):
    translations = {
        "zhocn": None,
        "jpnjp": {"name": {"1": ""}},
        "engus": {"name": {"1": "One", "02": "x"}, "map_name": {"8": "Keep"}},
    }
    data = [{"id": 1, "map_text_id": 7}, {"id": 2}, {"id": 1, "map_text_id": 8}]
    valid_json = json.dumps({"count": 2, "data": data, "text": translations}).encode()
    # Synthetic bundles, intentionally malformed.
    malformed = {
        "bundles/b/boss.out.json": valid_json[:-1],
        "bundles/c/boss.out.json": valid_json + b"}",
        "bundles/d/goods.out.json": b"[]",
    }
    data_dir = make_tables(
        stage_files=make_stage_rows(
            {
                "bundles/a/boss.out.json": valid_json,
                "bundles/a/sign.out.json": valid_json,
                **malformed,
            }
        )
    )

    loaded = catalogs.load_bundles(spark, data_dir, out_dir).select(
        "position", "id", "place_id", "count_matches"
    )
    assert_rows_equal(loaded, [(0, 1, 7, False), (1, 2, None, False), (2, 1, 8, False)])
    assert_rows_equal(
        read_published(spark, f"{out_dir}/load_bundles", "quarantine"),
        malformed.items(),
    )
    assert_rows_equal(
        catalogs.localize_bundles(spark, data_dir).drop("bundle"),
        [
            (1, "zhocn", None, "One", "Keep"),
            (1, "jpnjp", "", "", "Keep"),
            (1, "engus", "One", "One", "Keep"),
            *((2, lang, None, "2", None) for lang in LANGUAGES),
        ],
    )
