"""Test nested containers and directory trees against a recursive reference unpacker."""

import bz2
import gzip
import hashlib
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from questmill import duckdb_sql
from questmill.functions.formats import CONTAINER_SIGNATURES, Signature
from questmill.operators.archives.codecs import DECODERS
from questmill.operators.archives.containers import (
    MAX_ROW_BYTES,
    Unpacker,
    expand_containers,
)
from questmill.plans import containers, packs
from questmill.sources.file_store import FileStore
from questmill.sources.leaf_store import LeafStore
from questmill.sources.outputs import OutputFolder
from tests import container_model
from tests.support import (
    Stopped,
    assert_rows_equal,
    get_latest_table_dir,
    read_published,
    read_rows,
    run_sql,
    make_stage_rows,
    read_staged_files,
    crash_at_call,
    tar_of,
    zip_of,
)
from tests.tiny_game import sha256_hex

# Synthetic containers, some intentionally damaged.
INNER_TAR = tar_of(
    ("same.dds", b"DDS inner"),
    ("N:\\other\\drive\\Leaf", b""),
    ("deep.zz", zlib.compress(b"FLVER\0")),
)
EDGE_CASE_FILES = {
    "map/M1/Outer.zip.gz": gzip.compress(
        zip_of(
            ("folder/", b""),
            ("same.dds", b"first"),
            ("inner.tar", INNER_TAR),
            ("inner.tar", INNER_TAR),
            ("N:\\work\\root\\É\\a.FLVER", b"rooted"),
            ("cut.zip", zip_of(("lost", b"x"))[:-9]),
            ("twice.txt.gz", gzip.compress(zlib.compress(b"#BOM"))),
        )
    ),
    "map/m1/outer.ZIP.gz": gzip.compress(
        zip_of(*((f"{n % 3}", bytes([n])) for n in range(12)))
    ),
    "asset/x/.hidden": zlib.compress(b""),
    "cut.tar.gz": gzip.compress(tar_of(("a", b"x" * 900))[:1000]),
    "cut.gz": gzip.compress(b"x" * 99)[:-4],
    "plain.zip": b"no archive",
}


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, medium_dir, make_tables):
    return (
        medium_dir
        if request.param == "sample"
        else make_tables(stage_files=make_stage_rows(EDGE_CASE_FILES))
    )


@pytest.fixture
def model(data_dir):
    return container_model.unpack(read_staged_files(data_dir))


def create_files_df(spark, files):
    return spark.createDataFrame(list(files.items()), "origin string, content binary")


def test_lineage(spark, data_dir, model):
    assert_rows_equal(containers.trace_containers(spark, data_dir), model.edges)


def test_extraction_stores_last_leaf_per_path_and_is_idempotent(
    spark, data_dir, model, out_dir
):
    path_counts = Counter(path for path, _, _ in model.leaves)
    last_by_path = {path: (root, data) for path, root, data in model.leaves}
    expected = [
        (p, root, len(data), hashlib.sha256(data).hexdigest(), path_counts[p])
        for p, (root, data) in last_by_path.items()
    ]
    store_dir = f"{out_dir}/extract_containers/store"

    assert_rows_equal(containers.extract_containers(spark, data_dir, out_dir), expected)
    assert_rows_equal(
        read_published(spark, store_dir, "rows").select("path", "content"),
        [(p, data) for p, (_, data) in last_by_path.items()],
    )
    assert_rows_equal(containers.extract_containers(spark, data_dir, out_dir), expected)
    assert not list(get_latest_table_dir(spark, store_dir, "rows").rglob("part-*"))
    assert read_published(
        spark, f"{out_dir}/extract_containers", "damaged"
    ).count() == len(model.damaged)


def test_origins(spark, data_dir, model):
    descendant_counts = Counter(
        chain[:size] for chain in model.chains.values() for size in range(2, len(chain))
    )
    expected = [
        (key, c[-1], c[0], len(c) - 1, " > ".join(c), descendant_counts[c])
        for key, c in model.chains.items()
    ]
    assert_rows_equal(containers.trace_origins(spark, data_dir), expected)


def test_format_reports(spark, data_dir, model):
    formats = [
        (edge[8] or edge[3].split(".")[-1], edge[1].split("/")[0])
        for edge in model.edges
    ]
    ranked = sorted(
        Counter(label for label, _ in formats).items(),
        key=lambda item: (-item[1], item[0]),
    )
    assert_rows_equal(
        containers.format_histogram(spark, data_dir),
        [(*item, n) for n, item in enumerate(ranked)],
    )
    case_folded_df = containers.format_histogram(spark, data_dir, fold_case=True).drop(
        "position"
    )
    assert_rows_equal(
        case_folded_df, Counter(label.upper() for label, _ in formats).items()
    )
    folder_counts = Counter(
        folder for label, folder in formats if label.lower() == "flver"
    )
    assert_rows_equal(
        containers.format_by_folder(spark, data_dir), folder_counts.items()
    )


def test_damaged_containers(spark, data_dir, model):
    expected = [
        (root, container_model.detect_format_label(data), len(data))
        for root, data in model.damaged
    ]
    assert expected
    assert_rows_equal(
        containers.damaged_containers(spark, data_dir).select(
            "root_path", "format", "size"
        ),
        expected,
    )


def test_pack_census(spark, medium_dir):
    sql = f"""
        SELECT pack, payload, unpadded_size FROM ({duckdb_sql.build_query("entry_payloads")})
        JOIN pack_index USING (entry_id) JOIN path_dictionary USING (path_hash)
    """
    _, entries = run_sql(medium_dir, sql)
    sizes = defaultdict(list)
    for pack, payload, unpadded_size in entries:
        data = payload[: unpadded_size or None]
        unpacked = container_model.UnpackResult()
        is_container = unpacked.visit(pack, ("entry",), None, data)
        for leaf in (
            [leaf for _, _, leaf in unpacked.leaves] if is_container else [data]
        ):
            sizes[pack, container_model.detect_format_label(leaf) or "UNKNOWN"].append(
                len(leaf)
            )
        for _, damaged in unpacked.damaged:
            sizes[pack, "DAMAGED"].append(len(damaged))
    assert_rows_equal(
        containers.pack_contents_census(spark, medium_dir),
        [(*k, len(v), sum(v)) for k, v in sizes.items()],
    )


def test_multi_pass_expansion_matches_single_pass(spark):
    files_df = create_files_df(spark, EDGE_CASE_FILES)
    multi_pass_df = expand_containers(
        files_df, Unpacker(keep_content=True, task_bytes=0)
    )
    assert_rows_equal(
        multi_pass_df, expand_containers(files_df, Unpacker(keep_content=True))
    )


@pytest.mark.parametrize(
    "wrap",
    [
        gzip.compress,
        lambda data: zlib.compress(tar_of(("small", b"x"), ("big", data))),
        lambda data: gzip.compress(
            zip_of(("t", tar_of(("big", data), ("cut", b"\x1f\x8b"))))
        ),
    ],
)
def test_member_exceeding_task_bytes_is_unpacked_in_bounded_memory(wrap):
    leaf = b"DDS " + bytes(range(251)) * 200_000
    root = {"origin": "file", "names": [], "positions": [], "content": wrap(leaf)}
    hasher, leaves = hashlib.sha256(), []
    tracemalloc.start()
    try:
        for node in Unpacker(
            keep_content=True, task_bytes=1 << 20, row_bytes=1 << 20
        ).walk(root):
            if node["state"] == "chunk":
                hasher.update(node["content"])
            elif node["size"] == len(leaf):
                leaves.append((node["state"], node["head"][:4], node["sha256"]))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert leaves == [
        ("leaf", b"DDS ", sha256_hex(leaf))
    ] and hasher.hexdigest() == sha256_hex(leaf)
    assert peak_bytes < len(leaf) / 8


def test_streaming_unpack_matches_in_memory_unpack():
    random_bytes = random.Random(1).randbytes(700_000)
    inner = zip_of(
        ("noise", random_bytes), ("t.tar", tar_of(("a", random_bytes), ("b", b"")))
    ) + bytes(99_999)
    padded = gzip.compress(tar_of(("first.zip", inner), ("second.zip", inner))) + bytes(
        9
    )

    def collect_nodes(content: bytes, **limits: int) -> list[dict]:
        root = {"origin": "file", "names": [], "positions": [], "content": content}
        return list(Unpacker(**limits).walk(root))

    for content in (*EDGE_CASE_FILES.values(), padded):
        assert collect_nodes(content, task_bytes=0, row_bytes=0) == collect_nodes(
            content
        )
    assert Counter(node["state"] for node in collect_nodes(padded)) == {
        "opened": 6,
        "leaf": 6,
    }


def test_large_leaves_are_deduplicated_and_chunked(spark, make_tables, out_dir):
    large = bytes(range(251)) * (MAX_ROW_BYTES // 200)
    overwritten = bytes(MAX_ROW_BYTES + 1)
    files = {
        "a.zip": zip_of(
            ("big", overwritten), ("big", large), ("twin", large), ("small", b"")
        )
    }
    data_dir = make_tables(stage_files=make_stage_rows(files))
    expected = {"big": large, "twin": large, "small": b""}
    for _ in range(2):
        listing_df = containers.extract_containers(spark, data_dir, out_dir)
        assert_rows_equal(
            listing_df.select("path", "sha256"),
            [(p, sha256_hex(expected[p])) for p in expected],
        )
    output = OutputFolder(spark, f"{out_dir}/extract_containers/store")
    stored = defaultdict(bytes)
    for path, _, chunk in sorted(LeafStore(output).contents().collect()):
        stored[path] += chunk
    assert stored == expected
    chunks_df = output.child("large").read("chunks", "content binary")
    assert_rows_equal(chunks_df.agg(F.sum(F.length("content"))), [(len(large),)])


def test_unpack_all_stages_traces_leaves_to_source_packs_after_crash(
    spark, small_dir, out_dir, monkeypatch
):
    sql = f"""
        SELECT path, payload, pack, entry_id FROM ({duckdb_sql.build_query("entry_payloads")})
        JOIN pack_index USING (entry_id) JOIN path_dictionary USING (path_hash) ORDER BY entry_id
    """
    files = read_staged_files(small_dir)
    sources = defaultdict(lambda: (None, None))
    for path, payload, *source in run_sql(small_dir, sql)[1]:
        if (target := path.removeprefix("/")) not in files:
            files[target], sources[target] = payload, source
    model = container_model.unpack(files)
    path_counts = Counter(path for path, _, _ in model.leaves)
    expected = {
        path: (
            path,
            root,
            *sources[root],
            container_model.detect_format_label(data),
            len(data),
            sha256_hex(data),
        )
        for path, root, data in model.leaves
    }
    assert len({row[2] is None for row in expected.values()}) == 2

    options = {
        "out_dir": out_dir,
        "unpacked_dir": f"{out_dir}/first",
        "units_per_share": 20,
    }
    crash_at_call(monkeypatch, containers, "_trace_share", 2)
    with pytest.raises(Stopped):
        containers.unpack_all_stages(spark, small_dir, **options)
    result_df = containers.unpack_all_stages(spark, small_dir, **options)
    assert_rows_equal(
        result_df, [(*row, path_counts[path]) for path, row in expected.items()]
    )
    output = OutputFolder(spark, f"{out_dir}/unpack_all_stages")
    stored_df = (
        LeafStore(output.child("store"))
        .contents()
        .select("path", F.sha2("content", 256))
    )
    assert_rows_equal(stored_df, [(path, row[-1]) for path, row in expected.items()])
    assert_rows_equal(read_published(spark, output.root, "lineage"), model.edges)
    assert output.child("folders").read("damaged", "origin string").count() == len(
        model.damaged
    )
    assert (
        len(OutputFolder(spark, f"{out_dir}/first/unpack_archives/packs").commits) == 1
    )


def test_nesting_depth_is_unlimited(spark):
    data = b"core"
    for _ in range(1500):
        data = zlib.compress(data)
    files_df = create_files_df(spark, {"deep": data})
    assert_rows_equal(
        expand_containers(files_df).filter("state = 'leaf'").select("head"),
        [(b"core",)],
    )


@pytest.mark.parametrize("task_bytes", [0, 1000])
def test_container_cycle_yields_one_damaged_row(spark, task_bytes):
    # Synthetic format: two files contain each other, and the second also has two identical empty containers.
    children = {b"@a": [b"@b"], b"@b": [b"@none", b"@a", b"@none"], b"@none": []}
    decoders = {
        "RING": lambda stream: [
            {"content": content} for content in children[stream.read()]
        ]
    }
    unpacker = Unpacker(False, [Signature("RING", b"@")], decoders, task_bytes)
    nodes_df = expand_containers(create_files_df(spark, {"ring": b"@a"}), unpacker)
    assert nodes_df.count() == 5
    damaged_df = nodes_df.filter("state = 'damaged'").select("positions", "error")
    assert_rows_equal(damaged_df, [([0, 1], "RING: contains itself")])


def test_tar_truncated_before_end_of_first_zero_block_is_damaged(spark):
    archive = tar_of(("a", b"x"), ("b", b"y"))
    truncated = {str(size): archive[:size] for size in (1024, 1224, 2048, 2559, 2560)}
    states_df = (
        expand_containers(create_files_df(spark, truncated))
        .filter("method IS NULL")
        .select("origin", "state")
    )
    assert_rows_equal(
        states_df,
        [(size, "opened" if size == "2560" else "damaged") for size in truncated],
    )


def test_supports_custom_container_format(spark):
    unpacker = Unpacker(
        signatures=(*CONTAINER_SIGNATURES, Signature("BZIP2", b"BZh")),
        decoders={
            **DECODERS,
            "BZIP2": lambda stream: [{"content": bz2.decompress(stream.read())}],
        },
    )
    nodes_df = expand_containers(
        create_files_df(spark, {"a": bz2.compress(zip_of(("b", b"c")))}), unpacker
    )
    assert_rows_equal(
        nodes_df.filter("state = 'leaf'").select("names", "head"), [(["b"], b"c")]
    )


@pytest.mark.parametrize("pack", [zip_of, tar_of])
def test_truncated_or_corrupted_archive_does_not_raise(pack):
    nested = gzip.compress(zlib.compress(b"y"))
    archive = pack(("a/", b""), ("é", b"x" * 600), ("b.gz", nested))[:4096]
    for offset in range(len(archive)):
        corrupted = [
            archive[:offset] + bytes([byte]) + archive[offset + 1 :]
            for byte in (0, 12, 14, 55, 255)
        ]
        for data in (archive[:offset], *corrupted):
            root = {"origin": "file", "names": [], "positions": [], "content": data}
            root_node, *descendants = Unpacker().walk(root)
            assert root_node["state"] == "opened" or not descendants


def test_restarted_trace_skips_completed_folders(
    spark, small_dir, out_dir, monkeypatch
):
    crash_at_call(monkeypatch, containers, "_trace_share", 2)
    with pytest.raises(Stopped):
        containers.trace_containers(spark, small_dir, out_dir, folders_per_share=12)
    assert len(OutputFolder(spark, f"{out_dir}/trace_containers/folders").commits) == 1
    for _ in range(2):
        result_df = containers.trace_containers(spark, small_dir, out_dir)
        assert_rows_equal(
            result_df, container_model.unpack(read_staged_files(small_dir)).edges
        )
    assert len(OutputFolder(spark, f"{out_dir}/trace_containers/folders").commits) == 2
    assert list(Path(out_dir).glob("trace_containers/folders/lineage/*/unit=map%2F*"))


def test_trace_includes_files_unpacked_from_packs(spark, small_dir, out_dir):
    packs.unpack_archives(spark, small_dir, out_dir)
    store = FileStore(OutputFolder(spark, f"{out_dir}/unpack_archives/store"))
    unpacked = dict(store.read().select("path", "content").collect())
    assert container_model.unpack(unpacked).edges
    expected = container_model.unpack(read_staged_files(small_dir) | unpacked).edges
    assert_rows_equal(
        containers.trace_containers(spark, small_dir, unpacked_dir=out_dir), expected
    )


def test_settings_archives_store_first_member_per_name(spark, make_tables, out_dir):
    archive = zip_of(
        ("dir/", b""),
        ("N:\\a\\x.param", b"first"),
        ("b\\x.param", b"2"),
        ("é/X.param", b""),
    )
    files = {
        "mods/a/regulation.bin": archive,
        "regulation.bin": archive[:-5],
        "mods/a/old_regulation.bin": archive,
    }
    data_dir = make_tables(stage_files=make_stage_rows(files))
    root = f"{out_dir}/unpack_settings_archives"
    for _ in range(2):
        assert_rows_equal(
            containers.unpack_settings_archives(spark, data_dir, out_dir).drop(
                "archive"
            ),
            [
                (0, "x.param", 5, 8, 0, "N:\\a\\x.param", True),
                (1, "x.param", 5, 8, 0, "b\\x.param", False),
                (2, "é/X.param", 0, 0, 2048, "é/X.param", True),
            ],
        )
        stored_df = (
            FileStore(OutputFolder(spark, f"{root}/store"))
            .read()
            .select("path", "content")
        )
        assert_rows_equal(
            stored_df,
            [
                ("mods/a/regulation.bin/x.param", b"first"),
                ("mods/a/regulation.bin/é/X.param", b""),
            ],
        )
    assert_rows_equal(
        read_published(spark, root, "damaged").select("archive"), [("regulation.bin",)]
    )


def test_scan_file_tree_preserves_paths_and_metadata(spark, small_dir, make_tables):
    files = read_rows(small_dir, "stage_files") + make_stage_rows(
        {".a/_b": b"", "x y/%20:*?[#]\n\\é": bytes(range(99))}
    )
    files[-1]["modified"] = datetime(1969, 12, 31, 23, 59, 58, 999999, UTC)
    listing_df = containers.scan_file_tree(spark, make_tables(stage_files=files)).drop(
        "work_unit"
    )
    expected = [
        (
            f["path"],
            len(f["content"]),
            int(f["modified"].timestamp() // 1),
            f["content"][:64].hex().upper(),
        )
        for f in files
    ]
    assert_rows_equal(listing_df, expected)
