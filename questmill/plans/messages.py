"""Jobs that import, export, merge and validate the game's localized messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questmill.operators.gamedata import messages
from questmill.runtime.actions import collect_metadata
from questmill.runtime.scratch import materialize
from questmill.sources import message_files
from questmill.sources.keyed_table import KeyedTable
from questmill.sources.outputs import OutputFolder
from questmill.sources.tables import Tables

IMPORTED_MESSAGES_SCHEMA = """
    lang string, file_name string, position bigint, tag string, dlc string, id bigint, text string
"""
EFFECTIVE_MESSAGES_SCHEMA = (
    "lang string, tag string, id bigint, text string, dlc string, layers array<string>"
)


def import_message_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the staged ``msg/LANG/FILE.json`` files into one table, preserving entry order.

    If any part of a file is malformed, the entire file is quarantined.
    """
    source_files = materialize(
        message_files.find_message_files(Tables(spark, data_dir).stage_files)
    )
    output = OutputFolder.for_job(spark, out_dir, "import_message_files")
    output.publish(
        messages=messages.with_tag(message_files.parse_message_entries(source_files)),
        quarantine=message_files.find_malformed_message_files(source_files).select(
            "path", "content"
        ),
    )
    return output.read_latest("messages", IMPORTED_MESSAGES_SCHEMA)


def export_message_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    entries_per_piece: int = message_files.ENTRIES_PER_PART,
) -> DataFrame:
    """Export the messages as ordered JSON per language and file, then read the export back."""
    with OutputFolder.for_job(
        spark, out_dir, "export_message_files"
    ).commit() as commit:
        export_dir = commit.folder("json")
        message_files.write_message_files(
            Tables(spark, data_dir).messages, export_dir, entries_per_piece
        )
    return message_files.read_message_files(spark, export_dir)


def align_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each file's messages into one column per language."""
    return messages.pivot_languages(Tables(spark, data_dir).messages)


def merge_addon_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the base game's messages, then each add-on's in order, into an effective message table.

    Each layer is a separate commit, so a rerun applies only new or changed layers.
    ``files`` is the number of layers that contain a message. Rows are never deleted.
    """
    entries = messages.with_tag(Tables(spark, data_dir).messages)
    output = OutputFolder.for_job(spark, out_dir, "merge_addon_messages")
    target_table = KeyedTable(output, ["lang", "tag", "id"], EFFECTIVE_MESSAGES_SCHEMA)
    digest_expr = F.bit_xor(F.xxhash64("entry_no", "lang", "tag", "id", "text")).alias(
        "digest"
    )
    layer_digests = collect_metadata(
        entries.groupBy("dlc").agg(digest_expr).orderBy("dlc"), "add-ons"
    )
    # Commit labels are <layer>:<digest>:<sequence number>. Keep the latest digest for each layer.
    applied_digests = dict(
        c.label.rsplit(":", 2)[:2] for c in output.commits if ":" in c.label
    )
    for dlc, digest in layer_digests:
        if applied_digests.get(layer_name := dlc or "base") != str(digest):
            layer = messages.get_effective_entries(
                entries.filter(F.col("dlc").eqNullSafe(dlc))
            )
            label = f"{layer_name}:{digest}:{len(output.commits)}"
            target_table.upsert(
                label, messages.get_layer_upserts(target_table.read(), layer)
            )
    return (
        target_table.read()
        .withColumn("files", F.size("layers").cast("bigint"))
        .drop("layers")
    )


def search_messages(
    spark: SparkSession,
    data_dir: str,
    pattern: str = "Lantern|salt (moth|oath)|霜月",
    lang: str = "jpnjp",
    lang_pattern: str = "^[A-Z][a-z]+'s ",
    message_id: int = 1000,
) -> DataFrame:
    """Search the messages for a pattern in any language, a pattern in one language, and an id."""
    return messages.search(
        align_messages(spark, data_dir),
        any_language=messages.text_matches(pattern),
        one_language=messages.text_matches(lang_pattern, [lang]),
        by_id=F.col("id") == message_id,
    )


def translation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute translation coverage by message file and language."""
    return messages.compute_translation_coverage(Tables(spark, data_dir).messages)


def addon_text_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the existing messages whose text each add-on changes."""
    return messages.find_addon_changes(Tables(spark, data_dir).messages)
