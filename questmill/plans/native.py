"""Jobs that process the game's native binary formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questmill.functions.binary import byte_length
from questmill.operators.archives import native
from questmill.operators.common.joins import union_all
from questmill.operators.players.save_files import parse_saves, explode_snapshot_slots
from questmill.runtime.scratch import materialize, scratch_scope
from questmill.runtime.session import SMALL_BATCH_SETTINGS, using_defaults
from questmill.sources.outputs import OutputFolder, get_schema_string
from questmill.sources.save_store import SaveStore
from questmill.sources.tables import Tables


def unpack_native_formats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decrypt the pack indexes and unpack every named entry into files, textures and messages.

    Publishes ``entries``, ``files`` with their binary content and ``message_files`` as JSON.
    Damaged indexes, unknown hashes and per-file ``failures`` are reported without failing the job.
    Returns one row per file, texture, message and failure, numbered depth-first within each entry.
    """
    tables = Tables(spark, data_dir)
    indexes = materialize(native.decrypt_indexes(tables.native_packs))
    is_valid = F.col("error").isNull()
    has_path = F.col("path").isNotNull()
    valid_indexes = indexes.filter(is_valid).drop("error")
    entries = materialize(native.with_paths(valid_indexes, tables.native_packs))
    unpacked = native.unpack_entries(entries.filter(has_path), tables.native_chunks)

    kind = F.col("kind")
    metadata_columns = {
        "size": byte_length("content"),
        "sha256": F.sha2("content", 256),
    }
    output_tables = {
        "files": unpacked.filter(kind.isin("file", "texture"))
        .drop("error")
        .withColumns(metadata_columns),
        "failures": unpacked.filter(kind.isin("damaged", "unreadable")).drop("content"),
        "message_files": unpacked.filter(kind == "message").drop("error"),
    }
    output = OutputFolder.for_job(spark, out_dir, "unpack_native_formats")
    output.publish(
        entries=entries,
        damaged_indexes=indexes.filter(~is_valid).select("pack_id", "error"),
        unknown_hashes=entries.filter(~has_path).select(*native.ENTRY_KEY, "path_hash"),
        **output_tables,
    )
    files, failures, messages = (
        output.read_latest(name, get_schema_string(output_tables[name]))
        for name in output_tables
    )
    return native.items(union_all([files, failures], fill_missing=True), messages)


def parse_save_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the raw save files into nested snapshots and return one row per file and slot.

    An unrecognized, truncated or modified file is quarantined with its error and yields one row
    with status ``unreadable``. A rerun stores only new files. To use the snapshots in any job that
    reads saves, prepend ``<out_dir>/parse_save_files`` to its data directory.
    """
    output = OutputFolder.for_job(spark, out_dir, "parse_save_files")
    store = SaveStore(output)
    files = Tables(spark, data_dir).save_files
    with using_defaults(spark, SMALL_BATCH_SETTINGS):
        with scratch_scope(spark):
            store.add(f"run-{len(output.commits)}", materialize(parse_saves(files)))
        # Materialize with small batches; the caller's session may read thousands of saves at once.
        slots = materialize(explode_snapshot_slots(store.saves()))
    unreadable = (
        store.quarantine().drop("problem").withColumn("status", F.lit("unreadable"))
    )
    results = union_all([slots, unreadable], fill_missing=True)
    return results.withColumnRenamed("upload_id", "file_id")
