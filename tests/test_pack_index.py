"""Tests that the pack index and published manifest reduce scans and shuffles, on synthetic packs."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from questmill.operators.archives.packs import (
    CHUNK_BYTES,
    REGION_CHUNKS,
    PackData,
    compute_readable_runs,
    with_readability,
)
from questmill.plans import packs
from questmill.runtime.filesystem import to_arrow_uri
from questmill.sources.tables import PACK_CHUNKS, Tables
from tests.support import (
    assert_matches_reference_sql,
    assert_rows_equal,
    counting_records,
    iter_plan_nodes,
    get_reference_rows,
)
from tests.tiny_game import table

INDEX_COLUMNS = "entry_id pack path_hash padded_size unpadded_size file_offset"


def test_run_based_readability_matches_per_byte_check(spark):
    rng = random.Random(1)
    first_chunk = REGION_CHUNKS - 10
    sizes = {
        first_chunk + n: rng.choice([CHUNK_BYTES] * 4 + [0, 100])
        for n in range(20)
        if n % 7
    }
    sizes |= dict.fromkeys([REGION_CHUNKS - 1, REGION_CHUNKS], CHUNK_BYTES)
    readable_offsets = {
        n * CHUNK_BYTES + i for n, size in sizes.items() for i in range(size)
    }
    bounds = [
        (first_chunk + n) * CHUNK_BYTES + offset
        for n in range(21)
        for offset in (0, 1, 100, 101)
    ]
    entries = [
        ("P", start, end - start) for start in bounds for end in bounds if start <= end
    ]
    expected = [
        (*e, all(i in readable_offsets for i in range(e[1], e[1] + e[2])))
        for e in entries
    ]
    expected += [
        ("P", 2**62, 2**62, False),
        ("absent", 0, 1, False),
        ("absent", 0, 0, True),
    ]

    chunks_df = spark.createDataFrame(
        [("P", n, bytes(sizes[n])) for n in sizes], PACK_CHUNKS
    )
    entries_df = spark.createDataFrame(
        [row[:3] for row in expected],
        "pack string, file_offset bigint, padded_size bigint",
    )
    for source in (
        PackData(chunks_df),
        PackData(chunks_df.limit(0), compute_readable_runs(chunks_df)),
    ):
        assert_rows_equal(with_readability(entries_df, source), expected)


def test_indexed_chunks_are_read_once_and_never_shuffled(spark, awkward_dir, tmp_path):
    out_dir = str(tmp_path / "the packs' index")
    packs.index_packs(spark, awkward_dir, out_dir, buckets=3)
    verified_df = packs.verify_checksums(
        spark.newSession(), awkward_dir, indexed_dir=out_dir
    )
    nodes = [
        (node.nodeName(), node.output().toString())
        for node in iter_plan_nodes(verified_df)
    ]
    content_nodes = [
        name.split()[0] for name, output in nodes if re.search(r"\bcontent#", output)
    ]
    assert content_nodes.count("Scan") == 1 and not [
        name for name in content_nodes if "Exchange" in name
    ]
    assert_matches_reference_sql(verified_df, awkward_dir, "verify_checksums")
    unpacked_df = packs.unpack_archives(spark, awkward_dir, indexed_dir=out_dir)
    assert_matches_reference_sql(unpacked_df, awkward_dir, "unpack_archives")
    assert not spark.catalog.listTables()


def test_resume_skips_chunks_of_completed_packs(spark, make_tables, out_dir):
    chunks = [
        {"pack": "Done", "chunk_no": n, "content": bytes(CHUNK_BYTES)}
        for n in range(5000)
    ]
    chunks.append({"pack": "Left", "chunk_no": 0, "content": b"new"})
    entries = table(
        INDEX_COLUMNS, ("Done", 0, 9, 0, 0), ("Left", 1, 3, 0, 0), ("Left", 0, 1, 0, 0)
    )
    shared_tables = {
        "pack_chunks": chunks,
        "path_dictionary": table("path_hash path", ("/a",), ("/b",)),
    }
    packs.unpack_archives(
        spark, make_tables(pack_index=entries[:1], **shared_tables), out_dir
    )

    data_dir = make_tables(pack_index=entries, **shared_tables)
    chunks_path = Path(data_dir, "pack_chunks.parquet")
    pq.write_table(pq.read_table(chunks_path), chunks_path, row_group_size=100)
    with counting_records(spark) as records_read:
        manifest_df = packs.unpack_archives(spark, data_dir, out_dir)
    assert 0 < records_read() < 500
    assert_matches_reference_sql(manifest_df, data_dir, "unpack_archives")


def test_directory_listing_avoids_full_manifest_scan(spark, make_tables, out_dir):
    paths = [
        f"/{top_dir}/m{n % 3}/{n}"
        for top_dir in ("asset", "map", "mapping")
        for n in range(3000)
    ]
    paths += [
        "/map/m0",
        "/map/m0/",
        "/map/m0//deep/x",
        "//map/m0/x",
        "map/m0/relative",
        "/",
    ]
    entries = [("P", n % len(paths), n % 3, 0, 0) for n in range(len(paths) + 3100)]
    data_dir = make_tables(
        pack_index=table(INDEX_COLUMNS, *entries),
        path_dictionary=table("path_hash path", *zip(paths)),
        pack_chunks=[{"pack": "P", "chunk_no": 0, "content": b"x"}],
    )
    writer_session = spark.newSession()
    writer_session.conf.set("parquet.block.size", "16384")
    packs.unpack_archives(writer_session, data_dir, out_dir)

    expected = get_reference_rows(data_dir, "browse_published_manifest")
    assert_rows_equal(
        packs.browse_published_manifest(spark, unpacked_dir=out_dir), expected
    )
    for raw_dir, normalized_dir in {"": "/", "map//m0": "/map/m0/"}.items():
        with counting_records(spark) as records_read:
            directory_df = packs.browse_published_manifest(
                spark, unpacked_dir=out_dir, directory=raw_dir
            )
        assert_rows_equal(
            directory_df, [row for row in expected if row[0] == normalized_dir]
        )
    assert 0 < records_read() < len(entries) / 4
    with counting_records(spark) as records_read:
        listing_df = packs.list_under_prefix(
            spark, "unused", "/asset/m1/", unpacked_dir=out_dir
        )
    assert 0 < records_read() < len(entries) / 2
    assert_rows_equal(
        listing_df, packs.list_under_prefix(spark, data_dir, "/asset/m1/")
    )


def test_overlay_dir_overrides_only_tables_it_contains(spark, make_tables, tmp_path):
    data_dir = make_tables(flag_blocks=table("block block_slot", (7,)))
    chunks_df = spark.createDataFrame([("P", 0, b"x")], PACK_CHUNKS)
    chunks_df.write.parquet(f"{tmp_path}/pack_chunks.parquet")
    tables = Tables(spark, f"{tmp_path},{data_dir}")
    assert_rows_equal(tables.pack_chunks, [("P", 0, b"x")])
    assert_rows_equal(tables.flag_blocks, [(0, 7)])
    with pytest.raises(FileNotFoundError):
        Tables(spark, f"{tmp_path}/typo,{data_dir}").read("pack_chunks", PACK_CHUNKS)


def test_to_arrow_uri_translates_hadoop_schemes():
    assert to_arrow_uri("s3a://made-up/a:b") == "s3://made-up/a:b"
    assert [to_arrow_uri(uri) for uri in ("hdfs://host/a", "/a")] == [
        "hdfs://host/a",
        "/a",
    ]
