"""Side outputs of the batch jobs, and their behavior on reruns."""

import csv
import hashlib
import json
import random
from collections import defaultdict
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from questmill.operators.common.audits import AuditError
from questmill.operators.gamedata import matching, sheets
from questmill.operators.gamedata.catalogs import build_goods_rows
from questmill.plans import catalogs, dashboard, names, packs, saves, settings
from questmill.plans.derived_tables import DerivedTables
from questmill.sources.bundles import Bundles
from questmill.sources.file_store import FileStore
from questmill.sources.keyed_table import KeyedTable
from questmill.sources.outputs import OutputFolder
from questmill.sources.tables import SAVES
from tests import tiny_game
from tests.support import (
    Stopped,
    assert_matches_reference_sql,
    assert_rows_equal,
    get_latest_table_dir,
    read_published,
    read_rows,
    run_sql,
    read_staged_files,
    get_reference_rows,
    crash_at_call,
    write_rows,
)


def read_csv_records(folder: Path) -> list[dict]:
    records = []
    for part_file in sorted(folder.rglob("part-*.csv")):
        with part_file.open(newline="", encoding="utf-8") as stream:
            records += csv.DictReader(stream)
    return records


def test_interrupted_unpack_resumes_with_remaining_packs(
    spark, small_dir, out_dir, monkeypatch
):
    root = f"{out_dir}/unpack_archives"
    crash_at_call(monkeypatch, packs, "write_csv", 2)
    with pytest.raises(Stopped):
        packs.unpack_archives(spark, small_dir, out_dir, packs_per_share=2)
    assert len(OutputFolder(spark, f"{root}/packs").commits) == 1
    for _ in range(2):
        manifest = packs.unpack_archives(spark, small_dir, out_dir)
        assert_matches_reference_sql(manifest, small_dir, "unpack_archives")
    assert len(OutputFolder(spark, f"{root}/packs").commits) == 2

    stored_files = FileStore(OutputFolder(spark, f"{root}/store")).read().collect()
    manifest_files = {
        (row.path.removeprefix("/"), row.stored_sha256)
        for row in manifest.dropna(subset="stored_sha256").collect()
    }
    already_staged = read_staged_files(small_dir)
    assert_rows_equal(
        [
            (row.path, hashlib.sha256(row.content).hexdigest().upper())
            for row in stored_files
        ],
        [file for file in manifest_files if file[0] not in already_staged],
    )


def test_unpack_writes_manifests_per_pack_and_reports_problems(
    spark, awkward_dir, out_dir
):
    root = f"{out_dir}/unpack_archives"
    manifest = packs.unpack_archives(spark, awkward_dir, out_dir).collect()
    pack_dirs = get_latest_table_dir(spark, f"{root}/packs", "manifests").glob("unit=*")
    assert sorted(
        list({r["pack"] for r in read_csv_records(folder)}) for folder in pack_dirs
    ) == [
        [""],
        ["Data0"],
        ["a/b =%"],
    ]

    part_files = sorted(get_latest_table_dir(spark, root, "manifest").glob("part-*"))
    paths = [
        path
        for part_file in part_files
        for path in pq.read_table(part_file)["path"].to_pylist()
    ]
    assert paths == sorted(paths, key=lambda path: (path is None, path))

    unknown_entries = [
        (row.entry_id, "unknown_hash") for row in manifest if row.path is None
    ]
    unreadable_entries = [
        (row[0], row[3])
        for row in get_reference_rows(awkward_dir, "verify_checksums")
        if row[3] == "unreadable"
    ]
    assert_rows_equal(
        read_published(spark, f"{root}/packs", "problems").select(
            "entry_id", "problem"
        ),
        unknown_entries + unreadable_entries,
    )


def test_small_catalog_is_written_as_one_compact_json_document(
    spark, make_tables, out_dir
):
    entities = [
        {"row_no": 9, "kind": "boss", "id": 5, "eventflag_id": 73008},
        {"row_no": 1, "kind": "boss", "id": 5, "eventflag_id": 73007},
    ]
    data_dir = make_tables(
        entity_rows=entities,
        flag_blocks=[{"block": 73, "block_slot": 23}],
        name_lists=[{"line_no": 0, "list_name": "boss", "line": "5 [Nowhere] Été"}],
    )
    catalogs.boss_catalog(spark, data_dir, out_dir)
    (bundle_file,) = get_latest_table_dir(
        spark, f"{out_dir}/boss_catalog", "boss_bundle"
    ).rglob("part-*")
    assert bundle_file.read_text("utf-8") == (
        '{"count":2,"data":['
        '{"id":5,"map_text_id":null,"eventflag_id":73007,"block":73,"offset":2875,"bit_mask":1},'
        '{"id":5,"map_text_id":null,"eventflag_id":73008,"block":73,"offset":2876,"bit_mask":128}'
        '],"text":{"zhocn":{"name":{"5":null},"map_name":{}},'
        '"jpnjp":{"name":{"5":null},"map_name":{}},"engus":{"name":{"5":"Été"},"map_name":{}}}}\n'
    )
    audit = read_published(spark, f"{out_dir}/boss_catalog", "boss_key_audit")
    assert_rows_equal(audit.select("row_count", "distinct_keys"), [(2, 2)])


def test_sharded_rebuild_replaces_release_and_matches_reference(
    spark, awkward_dir, empty_dir, out_dir
):
    root = f"{out_dir}/build_all_catalogs"
    catalogs.build_all_catalogs(spark, empty_dir, out_dir)
    (empty_bundle,) = get_latest_table_dir(spark, root, "goods_bundle").rglob("part-*")
    assert json.loads(empty_bundle.read_text())["data"] == []

    audit = catalogs.build_all_catalogs(spark, awkward_dir, out_dir, rows_per_shard=3)
    assert_matches_reference_sql(audit, awkward_dir, "build_all_catalogs")
    assert_matches_reference_sql(
        read_published(spark, root, "unresolved_labels"),
        awkward_dir,
        "unresolved_names",
    )
    assert sorted(
        p.name for p in get_latest_table_dir(spark, root, "item_sheets").glob("kind=*")
    ) == [
        "kind=goods",
        "kind=weapon",
    ]

    bundle_dir = get_latest_table_dir(spark, root, "waypoint_bundle")
    row_counts = [
        json.loads(shard.read_text("utf-8"))["count"]
        for shard in bundle_dir.rglob("part-*")
    ]
    assert len(row_counts) > 2 and max(row_counts) == 3
    entries = (
        Bundles.read(spark, "waypoint", str(bundle_dir))
        .entries()
        .select("id", "place_id", "name_engus", "mapname_zhocn", "copies")
    )
    assert_rows_equal(
        entries,
        [
            (r[0], r[1], r[8], r[9], r[12])
            for r in get_reference_rows(awkward_dir, "waypoint_catalog")
        ],
    )


@pytest.fixture(scope="module")
def catalog_dir(spark, awkward_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("catalogs"))
    catalogs.build_all_catalogs(spark, awkward_dir, folder, rows_per_shard=4)
    return folder


@pytest.mark.parametrize(
    "report",
    [
        dashboard.player_card,
        dashboard.loadout_report,
        dashboard.progress_report,
        dashboard.unlocked_ids,
    ],
)
def test_reports_require_only_saves_once_catalogs_are_published(
    spark, awkward_dir, make_tables, catalog_dir, report
):
    saves_only_dir = make_tables(saves=read_rows(awkward_dir, "saves"))
    assert_matches_reference_sql(
        report(spark, saves_only_dir, catalog_dir), awkward_dir, report.__name__
    )


def test_report_raises_when_no_catalogs_are_published(spark, small_dir, out_dir):
    with pytest.raises(FileNotFoundError, match="nothing is published"):
        dashboard.player_card(spark, small_dir, catalog_dir=out_dir)


def test_waypoint_sheet_with_duplicated_rows_is_not_published(
    spark, small_dir, out_dir, monkeypatch
):
    original = sheets.waypoint_sheet
    monkeypatch.setattr(
        sheets,
        "waypoint_sheet",
        lambda *tables: original(*tables).union(original(*tables)),
    )
    with pytest.raises(AuditError):
        catalogs.waypoint_sheet(spark, small_dir, out_dir)
    assert not [path for path in Path(out_dir).rglob("*") if path.is_file()]


def test_strict_mode_raises_on_first_short_bitmap(spark, make_tables):
    with pytest.raises(AuditError, match="upload 1, slot 0: .* offset 1400000"):
        saves.validate_bitmaps(spark, make_tables(**tiny_game.TABLES), strict=True)
    no_blocks_dir = make_tables(**tiny_game.TABLES | {"flag_blocks": []})
    assert saves.validate_bitmaps(spark, no_blocks_dir, strict=True).isEmpty()


def test_choices_path_overrides_selected_slots(spark, make_tables, tmp_path):
    ann, bo = tiny_game.ANN, tiny_game.BO
    choices = tiny_game.table(
        "upload_id account_id selected_slot", (ann, 7), (ann, 1), (ann, None)
    )
    write_rows(tmp_path / "choices", choices, SAVES)
    data_dir = make_tables(**tiny_game.TABLES)
    cards = dashboard.player_card(
        spark, data_dir, choices_path=str(tmp_path / "choices")
    )
    assert_rows_equal(
        cards.select("account_id", "slot", "level"), [(ann, 1, 0), (bo, 0, 26)]
    )


def test_replayed_views_match_brute_force_as_of_lookup(
    spark, spread_out, awkward_dir, make_tables, tmp_path
):
    uploads = read_rows(awkward_dir, "saves")
    timestamps = sorted({row["received_at"] for row in uploads})[::3]
    refreshes = set(product({row["account_id"] for row in uploads}, timestamps))
    requests = [
        {"account_id": account, "requested_at": as_of} for account, as_of in refreshes
    ]
    custom_choices = [
        {**row, "selected_slot": row["upload_id"] % 4 - 1} for row in uploads[::7]
    ]
    write_rows(tmp_path / "choices", custom_choices, SAVES)

    def build_expected_view(account: str, as_of, choices: list[dict]) -> tuple:
        def filter_as_of(rows: list[dict], *required_columns: str) -> list[dict]:
            account_rows = [
                r
                for r in rows
                if r["account_id"] == account and r["received_at"] <= as_of
            ]
            return [
                row
                for row in account_rows
                if None not in map(row.get, required_columns)
            ]

        if not (readable_saves := filter_as_of(uploads, "profiles", "slot_data")):
            return account, as_of, "no_save", *[None] * 7
        save = max(readable_saves, key=lambda row: (row["version"], -row["upload_id"]))
        selections = [
            (row["upload_id"], row["selected_slot"])
            for row in filter_as_of(choices, "selected_slot")
        ]
        active_flags = save["active_flags"] or []
        slot = (
            max(selections)[1]
            if selections
            else active_flags.index(True) if True in active_flags else 0
        )
        slot_exists = 0 <= slot < min(len(save["profiles"]), len(save["slot_data"]))
        profile = (save["profiles"][slot] if slot_exists else None) or {}
        slot_fields = (
            slot,
            bool(selections),
            *map(profile.get, ("name", "level", "seconds_played")),
        )
        status = "ok" if slot_exists else "no_slot"
        return account, as_of, status, save["upload_id"], save["version"], *slot_fields

    data_dir = make_tables(saves=uploads, icon_requests=requests * 2)
    for path, choices in ((None, uploads), (str(tmp_path / "choices"), custom_choices)):
        expected = [build_expected_view(*refresh, choices) for refresh in refreshes]
        assert_rows_equal(
            dashboard.replay_dashboard_views(spark, data_dir, path), expected
        )


def test_aliased_label_is_not_rewritten_further(spark, make_tables):
    label = "Keep - " * 14 + "Gate" + " Entrance" * 14
    lines = [("boss", f"1 [{label}] "), ("alias_place", f"{label}\tKeep")]
    data_dir = make_tables(
        entity_rows=[{"row_no": 0, "kind": "boss", "id": 1}],
        name_lists=tiny_game.table("line_no list_name line", *lines),
    )
    expected = [("place", label, 0, label), ("place", label, 1, "Keep")]
    assert_rows_equal(names.name_candidates(spark, data_dir), expected)


def test_deduplicating_candidates_preserves_minimum_rank(spark):
    rng = random.Random(1)
    fragments = ["A", "A - ", "B - ", "Lesser Shrine", " Entrance", " Midway", "s"]
    texts = {"".join(rng.choices(fragments, k=rng.randrange(1, 9))) for _ in range(300)}
    texts.add("A - " * 4 + "B" + " Entrance" * 4)
    kinds = [matching.PLACE, matching.CHARACTER]
    labels = spark.createDataFrame(
        list(product(kinds, texts)), "kind string, label string"
    )
    alias_rows = list(product(kinds, ["A - A", "B Entrance"], ["B"]))
    aliases = spark.createDataFrame(
        alias_rows, "kind string, text string, alias string"
    )
    full_df, deduped_df = (
        matching.generate_candidates(labels, aliases, repeats=r) for r in (True, False)
    )
    keys = ["kind", "label", "candidate"]
    assert_rows_equal(
        deduped_df.groupBy(keys).agg(F.min("rank")),
        full_df.groupBy(keys).agg(F.min("rank")),
    )
    assert deduped_df.count() < full_df.count()


def test_matches_label_with_millions_of_rewrite_paths(spark, make_tables):
    label = "".join(f"Keep {n} - " for n in range(15)) + "Gate" + " Entrance" * 15
    data_dir = make_tables(
        entity_rows=[{"row_no": 0, "kind": "boss", "id": 1}],
        name_lists=tiny_game.table("line_no list_name line", ("boss", f"1 [{label}] ")),
        messages=tiny_game.TABLES["messages"],
    )
    assert_rows_equal(
        names.match_names(spark, data_dir), [("place", label, 2, "Gate", False)]
    )


def test_reloaded_table_profiles_match_decoded_cells(spark, awkward_dir, out_dir):
    cells_by_column = defaultdict(list)
    for cell in settings.decode_param_tables(spark, awkward_dir, out_dir).collect():
        values = [
            value for value in cell[6:] if value is not None and value == value != ""
        ]
        cells_by_column[cell.param, cell.field_name].append(values)
    csv_dir = get_latest_table_dir(spark, f"{out_dir}/decode_param_tables", "tables")
    (csv_dir / "param=Extra").mkdir()
    (csv_dir / "param=Extra/a.csv").write_text("a.b,zip\n-0.0,007\n0.0,7\nNaN,\n")
    profiles = settings.reload_param_tables(
        spark, awkward_dir, str(csv_dir), ["zip"]
    ).collect()
    stats_by_column = {row[:2]: row[4:] for row in profiles}
    assert stats_by_column["Extra", "a.b"] == (3, 1, 1, 0, 0, None, None)
    assert stats_by_column["Extra", "zip"] == (3, 1, 2, None, None, "007", "7")
    for key, cells in cells_by_column.items():
        values = sum(cells, [])
        min_max = [min(values), max(values)] if values else []
        assert stats_by_column[key][:3] == (
            len(cells),
            len(cells) - len(values),
            len(set(values)),
        )
        assert [
            value for value in stats_by_column[key][3:] if value is not None
        ] == min_max


def test_keep_unknown_types_retains_goods_with_null_type(spark, awkward_dir):
    sheet = DerivedTables(spark, awkward_dir).sheet("goods")
    all_goods = build_goods_rows(sheet, keep_unknown_types=True)
    assert not all_goods.filter(F.col("item_type").isNull()).isEmpty()
    assert_rows_equal(all_goods.dropna(subset="item_type"), build_goods_rows(sheet))


def test_malformed_name_lines_are_reported(spark, make_tables, out_dir):
    lines = [
        ("boss", "1 a"),
        ("boss", " "),
        ("sign", "# x"),
        ("tab", "12"),
        ("alias_place", "a\tb"),
    ]
    rows = [
        {"line_no": n, "list_name": name, "line": line}
        for n, (name, line) in enumerate(lines)
    ]
    names.attach_row_names(spark, make_tables(name_lists=rows), out_dir)
    report = read_published(spark, f"{out_dir}/attach_row_names", "malformed_lines")
    assert_rows_equal(
        report.select("line_no", "problem"),
        [(1, "blank"), (2, "comment"), (3, "no_id")],
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_suggested_aliases_match_all_pairs_comparison(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    unresolved = [
        (kind, label, label.replace("'s ", "").translate(dict.fromkeys(b"-, ")).lower())
        for kind, label, text_id, *_ in get_reference_rows(data_dir, "match_names")
        if text_id is None
    ]
    labels = spark.createDataFrame(
        unresolved, "kind string, label string, typed string"
    )
    schema = "kind string, id bigint, text string, file_name string, entry_no bigint, normal string"
    pairs = labels.join(
        spark.createDataFrame(get_reference_rows(data_dir, "name_dictionary"), schema),
        "kind",
    )
    best_match = F.min(
        F.struct(
            F.levenshtein("typed", "normal").alias("distance"),
            "file_name",
            "entry_no",
            "id",
            "text",
        )
    )
    expected = (
        pairs.groupBy("kind", "label")
        .agg(best_match.alias("n"))
        .filter("n.distance <= 2")
    )
    assert not expected.isEmpty()
    assert_rows_equal(
        names.suggest_aliases(spark, data_dir),
        expected.select("kind", "label", "n.id", "n.text", "n.distance"),
    )


def test_settings_tables_are_exported_and_invalid_records_reported(
    spark, awkward_dir, out_dir
):
    root = f"{out_dir}/decode_param_tables"
    cells = settings.decode_param_tables(spark, awkward_dir, out_dir)
    csv_dir = get_latest_table_dir(spark, root, "tables")
    armor_rows = read_csv_records(csv_dir / "param=ArmorParam")
    assert (
        list(armor_rows[0])
        == "id row_name price weight defense body_part poise model_code resist pad".split()
    )
    defenses = cells.filter("param = 'ArmorParam' AND field_name = 'defense'").select(
        "id", "row_name", "int_value"
    )
    assert_rows_equal(
        [(int(r["id"]), r["row_name"], int(r["defense"])) for r in armor_rows], defenses
    )
    assert list(read_csv_records(csv_dir / "param=Loot_a")[0]) == ["id", "code"]

    assert_rows_equal(
        read_published(spark, root, "undefined").select("param"),
        [("Blank",), ("Loot_a_b",)],
    )
    _, defined_records = run_sql(
        awkward_dir,
        "SELECT record_no FROM param_records WHERE param NOT IN ('Blank', 'Loot_a_b')",
    )
    valid_records = {row[:1] for row in get_reference_rows(awkward_dir, "kept_records")}
    assert_rows_equal(
        read_published(spark, root, "quarantine").select("record_no"),
        set(defined_records) - valid_records,
    )


def test_decodes_settings_with_all_fields_older_version_or_mixed_versions(
    spark, make_tables, out_dir
):
    base_field = {
        "def_name": "Loot",
        "field_name": "code",
        "first_version": 0,
        "removed_version": 0,
    }
    fields = [
        {
            **base_field,
            "field_no": 0,
            "field_type": "int",
            "width": 1,
            "removed_version": 9,
        },
        {
            **base_field,
            "field_no": 1,
            "field_type": "text",
            "width": 2,
            "first_version": 9,
        },
    ]
    records = [
        {"record_no": n, "param": "Loot", "id": 7, "payload": payload}
        for n, payload in enumerate([b"\xff", b"ab", b"abc"])
    ]
    data_dir = make_tables(param_fields=fields, param_records=records)
    settings.decode_param_tables(spark, data_dir, out_dir, all_fields=True)
    exported = read_csv_records(
        get_latest_table_dir(spark, f"{out_dir}/decode_param_tables", "tables")
    )
    assert exported == [{"id": "7", "code": "97", "code_1": "bc"}]
    assert_rows_equal(
        settings.decode_param_tables(spark, data_dir, version=8).select(
            "record_no", "int_value"
        ),
        [(0, -1)],
    )
    assert_rows_equal(
        settings.decode_mixed_versions(spark, data_dir, out_dir, "Loot"),
        [(0, 7, 0, "-1"), (1, 7, 9, "ab")],
    )
    assert_rows_equal(
        read_published(spark, f"{out_dir}/decode_mixed_versions", "quarantine").select(
            "payload"
        ),
        [(b"abc",)],
    )


def test_merge_handles_out_of_order_months_and_resumes_after_crash(
    spark, awkward_dir, make_tables, out_dir, monkeypatch
):
    later_uploads = [
        row for row in read_rows(awkward_dir, "saves") if row["upload_id"] > 60
    ]
    saves.merge_current_characters(spark, make_tables(saves=later_uploads), out_dir)
    crash_at_call(monkeypatch, KeyedTable, "upsert", 2)
    with pytest.raises(Stopped):
        saves.merge_current_characters(spark, awkward_dir, out_dir)
    for _ in range(2):
        assert_matches_reference_sql(
            saves.merge_current_characters(spark, awkward_dir, out_dir),
            awkward_dir,
            "merge_current_characters",
        )
    merged_months = [
        commit.label[:7]
        for commit in OutputFolder(spark, f"{out_dir}/merge_current_characters").commits
    ]
    assert merged_months == ["2025-02", "2025-03", "2025-01", "2025-02"]
