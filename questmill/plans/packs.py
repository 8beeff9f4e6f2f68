"""Jobs that unpack archive packs and report on the pack index.

Jobs that take ``indexed_dir`` read the pack bytes written there by ``index_packs``. Jobs that take
``unpacked_dir`` read the manifest published there by ``unpack_archives``. The manifest is sorted
by path, so a directory query scans only the matching range.
"""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questmill.operators.archives import directories, files, packs
from questmill.operators.archives.packs import PackData
from questmill.operators.common.joins import (
    prefilter_by_keys,
    get_pending_rows,
    union_all,
)
from questmill.runtime.actions import run_concurrently
from questmill.runtime.scratch import new_scratch_dir, materialize
from questmill.sources.csv_files import parse_csv_files, read_csv, write_csv
from questmill.sources.file_store import FileStore, with_digests
from questmill.sources.outputs import (
    OutputFolder,
    create_empty_df,
    make_parquet_write_action,
)
from questmill.sources.pack_store import load_pack_bytes, store_packs
from questmill.sources.tables import Tables
from questmill.sources.work_log import UNIT_PARTITION_COLUMN, UNITS_PER_BATCH, WorkLog

BUCKET_BYTES = 1 << 30

LOGGED_MANIFEST = """
    pack string, path string, size bigint, actual_size bigint, on_disk_size bigint,
    checksum string, path_hash decimal(20,0), file_offset bigint
"""
MANIFEST = f"entry_id bigint, {LOGGED_MANIFEST}, stored_sha256 string"


def index_packs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Bucket the packs so later jobs avoid a shuffle, and return their contiguous byte runs.

    Chunks are shuffled once into ``buckets`` files, about 1 GiB each by default. Multiple runs in
    one region of a pack indicate gaps in its data.
    """
    chunks = Tables(spark, data_dir).pack_chunks
    if not buckets:
        required_buckets = math.ceil(chunks.count() * packs.CHUNK_BYTES / BUCKET_BYTES)
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        buckets = min(
            max(required_buckets, spark.sparkContext.defaultParallelism), max_buckets
        )
    return store_packs(chunks, out_dir, buckets).runs


def unpack_archives(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    packs_per_share: int = UNITS_PER_BATCH,
    indexed_dir: str | None = None,
) -> DataFrame:
    """Unpack every pack into a file store and publish a manifest sorted by path.

    Targets that are already staged or stored are not overwritten. Every other target is extracted
    from its first readable entry across all packs. Each pack gets a CSV manifest and a report of
    unknown hashes and unreadable entries. A restart skips packs that already have a manifest and
    uses the persisted byte runs to determine which entries are readable.
    """
    tables = Tables(spark, data_dir)
    output = OutputFolder.for_job(spark, out_dir, "unpack_archives")
    store = FileStore(output.child("store"))
    work_log = WorkLog(output.child("packs"), "pack")

    batches = work_log.pending_shares(tables.pack_index, packs_per_share)
    if batches:
        source = load_pack_bytes(tables, indexed_dir)
        if source.runs is None:
            source = replace(
                source, runs=_load_pack_runs(tables, output.child("index"))
            )
        entries = materialize(
            packs.with_readability(_resolve_pack_entries(tables), source)
        )
        targets = work_log.rows_of(union_all(batches), entries).select(
            F.col("target").alias("path")
        )
        staged = materialize(
            with_digests(prefilter_by_keys(tables.stage_files, targets)).drop("content")
        )
        for batch in batches:
            _unpack_batch(entries, source, staged, batch, store, work_log)

    folders = [commit.folder("manifests") for commit in work_log.output.commits]
    manifests = (
        read_csv(spark, folders, MANIFEST, nested=True)
        if folders
        else create_empty_df(spark, MANIFEST)
    )
    output.publish(manifest=_sort_by_path(manifests, "entry_id"))
    return output.read_latest("manifest", MANIFEST)


def consolidate_manifests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the staged ``logs/unpack_*.csv`` manifests into one table sorted by path.

    Truncated records and records with invalid numbers are quarantined with their source file name.
    """
    path = F.col("path")
    logs = Tables(spark, data_dir).stage_files.filter(
        path.startswith("logs/unpack_") & path.rlike(r"^logs/[^/]*\.csv\z")
    )
    records = materialize(parse_csv_files(logs, LOGGED_MANIFEST))
    hash_in_range = F.col("path_hash").between(
        0, F.lit(str(2**64 - 1)).cast("decimal(20,0)")
    )
    is_valid = F.col("is_valid") & F.coalesce(hash_in_range, F.lit(True))
    sorted_records = _sort_by_path(records.filter(is_valid), "source_file", "record_no")

    output = OutputFolder.for_job(spark, out_dir, "consolidate_manifests")
    output.publish(
        manifest=sorted_records.drop("record_no", "record", "is_valid"),
        quarantine=records.filter(~is_valid).select(
            "source_file", "record_no", "record"
        ),
    )
    return output.read_latest("manifest", f"source_file string, {LOGGED_MANIFEST}")


def pending_extractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the targets an incremental unpack has yet to write, each with its first entry."""
    tables = Tables(spark, data_dir)
    return packs.get_pending_targets(
        _resolve_pack_entries(tables), tables.stage_files
    ).select(
        "target",
        "entries",
        "entry_id",
        "pack",
        "file_offset",
        F.col("padded_size").alias("size"),
    )


def conflicting_entries(
    spark: SparkSession, data_dir: str, indexed_dir: str | None = None
) -> DataFrame:
    """Find paths whose pack entries differ in content. Unpacking keeps only one version."""
    tables = Tables(spark, data_dir)
    return packs.find_conflicting_targets(
        _resolve_pack_entries(tables), load_pack_bytes(tables, indexed_dir)
    )


def pack_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each pack's size and path dictionary coverage."""
    return packs.summarize_packs(_resolve_pack_entries(Tables(spark, data_dir)))


def verify_checksums(
    spark: SparkSession, data_dir: str, indexed_dir: str | None = None
) -> DataFrame:
    """Hash each entry's bytes and compare the result with the checksum in the index."""
    tables = Tables(spark, data_dir)
    return packs.verify_checksums(
        tables.pack_index, load_pack_bytes(tables, indexed_dir)
    )


def pack_layout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unused and overlapping byte ranges in each pack."""
    return packs.find_layout_issues(Tables(spark, data_dir).pack_index)


def browse_directory(
    spark: SparkSession,
    data_dir: str,
    prefixes: Sequence[str] = ("/", "/map/"),
    unpacked_dir: str | None = None,
) -> DataFrame:
    """Summarize the immediate children of the given pack directories."""
    return directories.summarize_children(
        _load_listing_entries(spark, data_dir, unpacked_dir), prefixes
    )


def list_under_prefix(
    spark: SparkSession,
    data_dir: str,
    prefix: str = "/map/",
    unpacked_dir: str | None = None,
) -> DataFrame:
    """List a directory's entries recursively, numbered in display order for pagination."""
    return directories.list_entries(
        _load_listing_entries(spark, data_dir, unpacked_dir), prefix
    )


def browse_published_manifest(
    spark: SparkSession,
    data_dir: str | None = None,
    unpacked_dir: str | None = None,
    directory: str | None = None,
) -> DataFrame:
    """List the children that an unpack actually stored, for one directory or all directories.

    Only the manifest in ``unpacked_dir`` is required. If ``unpacked_dir`` is omitted, ``data_dir``
    is unpacked first.
    """
    if not unpacked_dir:
        if not data_dir:
            raise ValueError("name a data folder or the folder of an earlier unpack")
        unpack_archives(
            spark, data_dir, unpacked_dir := new_scratch_dir(spark, "unpacked")
        )
    return directories.list_stored_children(
        _read_published_manifest(spark, unpacked_dir), directory
    )


def directory_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up entry counts and byte totals for every directory in the packs."""
    return directories.roll_up_directories(
        _resolve_pack_entries(Tables(spark, data_dir))
    )


def normalize_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize dictionary paths to find those that refer to the same file."""
    return files.normalize_paths(Tables(spark, data_dir).path_dictionary)


def _resolve_pack_entries(tables: Tables) -> DataFrame:
    return packs.resolve_paths(tables.pack_index, tables.path_dictionary)


def _read_published_manifest(spark: SparkSession, unpacked_dir: str) -> DataFrame:
    output = OutputFolder.of_earlier_job(spark, unpacked_dir, "unpack_archives")
    return output.read_latest("manifest", MANIFEST)


def _load_listing_entries(
    spark: SparkSession, data_dir: str, unpacked_dir: str | None
) -> DataFrame:
    if unpacked_dir:
        return _read_published_manifest(spark, unpacked_dir)
    return _resolve_pack_entries(Tables(spark, data_dir))


def _load_pack_runs(tables: Tables, index: OutputFolder) -> DataFrame:
    """Update the index and return all packs' byte runs, reading chunks only for unindexed packs."""
    chunks = tables.pack_chunks
    if index.commits:
        indexed_runs = index.read("runs", packs.RUN_SCHEMA)
        new_packs = get_pending_rows(
            tables.pack_index.select("pack").distinct(), indexed_runs, ["pack"]
        )
        chunks = packs.prune_chunks(
            chunks, new_packs.select("pack", F.lit(0), F.lit(2**63 - 1))
        )
        index.publish(
            runs=get_pending_rows(
                packs.compute_readable_runs(chunks), indexed_runs, ["pack"]
            )
        )
    else:
        index.publish(runs=packs.compute_readable_runs(chunks))
    return index.read("runs", packs.RUN_SCHEMA)


def _sort_by_path(manifest: DataFrame, *tie_breakers: str) -> DataFrame:
    """Sort by path, nulls last. Tie-breakers spread null paths across partitions to avoid skew."""
    return manifest.orderBy(F.asc_nulls_last("path"), *tie_breakers)


def _unpack_batch(
    entries: DataFrame,
    source: PackData,
    staged: DataFrame,
    batch: DataFrame,
    store: FileStore,
    work_log: WorkLog,
) -> None:
    """Store the targets referenced by a batch of packs, then commit those packs' manifests."""
    batch_entries = work_log.rows_of(batch, entries)
    candidates = entries.filter("is_readable").join(
        batch_entries.select("target").distinct(), "target", "semi"
    )
    pending = packs.get_pending_targets(candidates, store.together_with_digests(staged))
    ranges = pending.select(
        F.col("target").alias("path"), "pack", "file_offset", "padded_size"
    )
    payloads = packs.with_payloads_pruned(ranges, source)
    missing_bytes_error = F.raise_error(
        F.concat(F.lit("bytes have gone since indexing, from pack "), "pack")
    )
    store.add(
        payloads.withColumn("content", F.coalesce("payload", missing_bytes_error))
    )

    manifests = work_log.by_unit(
        packs.build_manifest(batch_entries, store.together_with_digests(staged)),
        "entry_id",
    )
    with work_log.finish(batch) as commit:
        run_concurrently(
            entries.sparkSession,
            lambda: write_csv(
                manifests, commit.folder("manifests"), [UNIT_PARTITION_COLUMN]
            ),
            make_parquet_write_action(
                packs.find_entry_problems(batch_entries), commit.folder("problems")
            ),
        )
