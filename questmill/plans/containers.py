"""Jobs that process the staged files and their nested containers.

Jobs that accept ``unpacked_dir`` also include the files that ``unpack_archives`` wrote there.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questmill.functions.paths import base_name, parent_folder, work_unit
from questmill.operators.archives import (
    containers,
    files,
    lineage,
    packs,
    settings_archives,
)
from questmill.operators.archives.containers import Unpacker
from questmill.operators.common.joins import skew_join
from questmill.plans.packs import unpack_archives
from questmill.runtime.actions import run_concurrently
from questmill.runtime.scratch import new_scratch_dir, materialize
from questmill.sources.csv_files import read_csv, write_csv
from questmill.sources.file_store import FileStore
from questmill.sources.file_tree import scan_files, write_files
from questmill.sources.leaf_store import LEAVES_SCHEMA, LeafStore
from questmill.sources.outputs import OutputFolder, make_parquet_write_action
from questmill.sources.pack_store import load_pack_bytes
from questmill.sources.tables import Tables
from questmill.sources.work_log import UNIT_PARTITION_COLUMN, UNITS_PER_BATCH, WorkLog

SETTINGS_ARCHIVE = "regulation.bin"
HEAD_BYTES = 64
FINAL_FILES = """
    path string, root_path string, pack string, entry_id bigint, fmt string, size bigint,
    sha256 string, copies bigint
"""


def unpack_settings_archives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten the settings archives into files named by base name, and list all their members.

    Members are deduplicated by name, and the first is stored as ``<archive>/<name>``. Writes to the
    store are idempotent. Archives that cannot be fully read are reported and yield no members.
    """
    archives = Tables(spark, data_dir).stage_files.filter(
        base_name("path") == SETTINGS_ARCHIVE
    )
    extracted = materialize(settings_archives.open_zip_archives(archives))
    members = extracted.filter(F.col("error").isNull())
    damaged = extracted.filter(F.col("error").isNotNull()).select("archive", "error")
    listing = settings_archives.list_members(members)
    target_path = F.concat_ws("/", "archive", "name")
    flattened = settings_archives.deduplicate_members(members).withColumn(
        "path", target_path
    )

    output = OutputFolder.for_job(spark, out_dir, "unpack_settings_archives")
    with output.commit() as commit:
        run_concurrently(
            spark,
            lambda: FileStore(output.child("store")).add(flattened),
            lambda: write_csv(listing, commit.folder("listing")),
            make_parquet_write_action(damaged, commit.folder("damaged")),
        )
    return read_csv(spark, commit.folder("listing"), listing.schema)


def trace_containers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    unpacked_dir: str | None = None,
    folders_per_share: int = UNITS_PER_BATCH,
) -> DataFrame:
    """Record the container lineage of every nested file without storing file contents.

    Lineage is partitioned by top-level folder, or by subfolder for large folders, so a restart
    skips completed partitions. It is then consolidated into one table. Damaged containers are
    reported and their contents are omitted.
    """
    output = OutputFolder.for_job(spark, out_dir, "trace_containers")
    trace_output = _trace_pending_folders(
        _load_working_files(spark, data_dir, unpacked_dir), output, folders_per_share
    )
    output.publish(lineage=trace_output.read("lineage", lineage.EDGE_SCHEMA))
    return output.read_latest("lineage", lineage.EDGE_SCHEMA)


def extract_containers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    unpacked_dir: str | None = None,
) -> DataFrame:
    """Unpack all nested containers and store each leaf file under its target path.

    Leaves are deduplicated by path, keeping the last. Only new or changed leaves are written, so a
    rerun does not modify the store. Damaged containers are reported.
    """
    nodes = _expand_staged_files(
        _load_working_files(spark, data_dir, unpacked_dir), keep_content=True
    )
    output = OutputFolder.for_job(spark, out_dir, "extract_containers")
    store = LeafStore(output.child("store"))
    deduped_leaves = lineage.get_last_leaf_per_path(nodes)
    store.add_chunks(deduped_leaves, containers.get_leaf_chunks(nodes))
    run_concurrently(
        spark,
        lambda: store.update(deduped_leaves),
        lambda: output.publish(damaged=containers.get_damaged_containers(nodes)),
    )
    return store.read().drop("content")


def unpack_all_stages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    unpacked_dir: str | None = None,
    indexed_dir: str | None = None,
    units_per_share: int = UNITS_PER_BATCH,
) -> DataFrame:
    """Unpack the packs and then all containers, and trace every output file to its source pack.

    The first stage runs ``unpack_archives`` into ``unpacked_dir``, falling back to ``out_dir``. The
    second expands that output along with the staged files, which have no source pack. It writes the
    last leaf per path, the lineage of every member and a report of damaged containers. A restart
    skips completed packs and folders.
    """
    unpacked_dir = unpacked_dir or out_dir or new_scratch_dir(spark, "unpacked")
    manifest = unpack_archives(
        spark, data_dir, unpacked_dir, units_per_share, indexed_dir
    )
    unpack_output = OutputFolder.of_earlier_job(spark, unpacked_dir, "unpack_archives")
    problem_entries = unpack_output.child("packs").read("problems", "entry_id bigint")
    written_entries = packs.get_written_entries(
        manifest, problem_entries, FileStore(unpack_output.child("store")).read()
    )

    output = OutputFolder.for_job(spark, out_dir, "unpack_all_stages")
    store = LeafStore(output.child("store"))
    trace_output = _trace_pending_folders(
        _load_working_files(spark, data_dir, unpacked_dir),
        output,
        units_per_share,
        store,
    )
    deduped_leaves = lineage.merge_last_leaves(
        trace_output.read("leaves", f"{LEAVES_SCHEMA}, fmt string")
    )
    store.update(deduped_leaves)
    root_entries = written_entries.withColumnRenamed("path", "root_path")
    output.publish(
        files=skew_join(deduped_leaves.drop("content"), root_entries, "root_path"),
        lineage=trace_output.read("lineage", lineage.EDGE_SCHEMA),
    )
    return output.read_latest("files", FINAL_FILES)


def damaged_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List containers at any depth that cannot be fully read and need to be fetched again."""
    nodes = _expand_staged_files(Tables(spark, data_dir).stage_files)
    return containers.get_damaged_containers(nodes).withColumnRenamed(
        "origin", "root_path"
    )


def trace_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-level source file and container chain for every nested file."""
    return lineage.trace_file_origins(_load_lineage_edges(spark, data_dir))


def format_histogram(
    spark: SparkSession, data_dir: str, fold_case: bool = False
) -> DataFrame:
    """Count nested files by format to help prioritize decoder support."""
    return lineage.count_by_format(_load_lineage_edges(spark, data_dir), fold_case)


def format_by_folder(
    spark: SparkSession, data_dir: str, file_format: str = "flver"
) -> DataFrame:
    """Count nested files of the given format by top-level folder."""
    return lineage.count_format_by_folder(
        _load_lineage_edges(spark, data_dir), file_format
    )


def pack_contents_census(
    spark: SparkSession, data_dir: str, indexed_dir: str | None = None
) -> DataFrame:
    """Count leaf files by pack and format, recursively expanding containers from raw pack bytes."""
    tables = Tables(spark, data_dir)
    named_entries = tables.pack_index.join(
        tables.path_dictionary, "path_hash", "left_semi"
    )
    pack_bytes = load_pack_bytes(tables, indexed_dir)
    payloads = packs.with_payloads(
        named_entries.drop("path_hash", "checksum"), pack_bytes
    )
    contents = payloads.filter(F.col("payload").isNotNull()).select(
        F.col("pack").alias("origin"), packs.unpadded_payload().alias("content")
    )
    return containers.count_leaves_by_format(contents).withColumnRenamed(
        "origin", "pack"
    )


def classify_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every staged file by its signature, falling back to its extension."""
    return files.classify(Tables(spark, data_dir).stage_files)


def pair_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each split archive's header to its data file to detect missing data files."""
    return files.pair_companions(Tables(spark, data_dir).stage_files)


def scan_file_tree(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the staged files to a directory tree and scan it for file system metadata."""
    output = OutputFolder.for_job(spark, out_dir, "scan_file_tree")
    with output.commit() as commit:
        write_files(Tables(spark, data_dir).stage_files, commit.folder("tree"))
    return scan_files(spark, commit.folder("tree"), max_bytes=HEAD_BYTES).select(
        "path",
        "size",
        F.unix_seconds("modified").alias("modified_epoch"),
        F.hex("content").alias("head_hex"),
        work_unit("path").alias("work_unit"),
    )


def _load_working_files(
    spark: SparkSession, data_dir: str, unpacked_dir: str | None
) -> DataFrame:
    staged_files = Tables(spark, data_dir).stage_files
    if not unpacked_dir:
        return staged_files
    unpack_output = OutputFolder.of_earlier_job(spark, unpacked_dir, "unpack_archives")
    return FileStore(unpack_output.child("store")).together_with(staged_files)


def _expand_staged_files(
    staged_files: DataFrame, keep_content: bool = False
) -> DataFrame:
    return containers.expand_containers(
        containers.filter_containers(staged_files), Unpacker(keep_content)
    )


def _load_lineage_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage.build_lineage_edges(
        _expand_staged_files(Tables(spark, data_dir).stage_files)
    )


def _trace_partition_key(path: str) -> Column:
    """Return a file's partition folder. Root-level files share one to limit the partition count."""
    return work_unit(parent_folder(path))


def _trace_pending_folders(
    staged_files: DataFrame,
    output: OutputFolder,
    folders_per_share: int,
    store: LeafStore | None = None,
) -> OutputFolder:
    """Expand pending folders in batches and return the output holding all folders' commits."""
    staged_files = staged_files.withColumn("folder", _trace_partition_key("path"))
    work_log = WorkLog(output.child("folders"), "folder")
    for batch in work_log.pending_shares(staged_files, folders_per_share):
        _trace_share(work_log.rows_of(batch, staged_files), batch, work_log, store)
    return work_log.output


def _trace_share(
    staged_files: DataFrame,
    batch: DataFrame,
    work_log: WorkLog,
    store: LeafStore | None,
) -> None:
    """Commit a batch's ``lineage``, ``damaged`` and, given a store, deduplicated ``leaves``."""
    nodes = _expand_staged_files(staged_files, keep_content=store is not None)
    edges = lineage.build_lineage_edges(nodes).withColumn(
        "folder", _trace_partition_key("origin")
    )
    tables = {
        "lineage": work_log.by_unit(edges, "origin", "dst_path").write.partitionBy(
            UNIT_PARTITION_COLUMN
        ),
        "damaged": containers.get_damaged_containers(nodes),
    }
    if store:
        tables["leaves"] = lineage.get_last_leaf_per_path(nodes)
        store.add_chunks(tables["leaves"], containers.get_leaf_chunks(nodes))
    with work_log.finish(batch) as commit:
        write_actions = (
            make_parquet_write_action(table, commit.folder(name))
            for name, table in tables.items()
        )
        run_concurrently(staged_files.sparkSession, *write_actions)
