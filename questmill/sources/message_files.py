"""Message files: JSON arrays of ``{id, text}``, one per language and file name."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questmill.functions.basics import array_if_all_valid
from questmill.operators.common.ordering import with_row_index
from questmill.runtime.filesystem import FileSystem
from questmill.sources.json_documents import parse_document, serialize_document
from questmill.sources.outputs import create_empty_df

ENTRIES_PER_PART = 10_000


def find_message_files(files_df: DataFrame, root: str = "msg/") -> DataFrame:
    """Select files matching ``<root>LANG/FILE.json`` and add ``lang`` and ``file_name``."""
    pattern = rf"^{re.escape(root)}([^/]*)/([^/]*)\.json\z"
    matched_df = files_df.filter(
        F.col("path").startswith(root) & F.col("path").rlike(pattern)
    )
    lang, file_name = (F.regexp_extract("path", pattern, group) for group in (1, 2))
    return matched_df.withColumns({"lang": lang, "file_name": file_name})


def parse_message_entries(files_df: DataFrame) -> DataFrame:
    """Parse well-formed files into entries, each with its zero-based ``position`` in the file."""
    entries_df = files_df.select(
        "lang", "file_name", F.posexplode(_parse_entries("content"))
    )
    return entries_df.select(
        "lang",
        "file_name",
        F.col("pos").cast("bigint").alias("position"),
        "col.id",
        F.col("col.text").cast("string").alias("text"),
    )


def find_malformed_message_files(files_df: DataFrame) -> DataFrame:
    """Return files that are not a valid array of entries with an integer id and optional text."""
    return files_df.filter(_parse_entries("content").isNull())


def write_message_files(
    messages_df: DataFrame, folder: str, entries_per_part: int = ENTRIES_PER_PART
) -> None:
    """Write each language's files in ``entry_no`` order, splitting large files into parts.

    Each part is one JSON array in ``lang=<lang>/file_name=<name>/start=<first entry position>``.
    """
    indexed_df = with_row_index(messages_df, ["entry_no"], keys=["lang", "file_name"])
    start = F.col("position") - F.col("position") % entries_per_part
    entry = F.struct("id", "text").alias("entry")
    sorted_entries = F.sort_array(F.collect_list(F.struct("position", entry)))
    parts_df = indexed_df.groupBy("lang", "file_name", start.alias("start")).agg(
        serialize_document(sorted_entries["entry"]).alias("value")
    )
    parts_df.write.partitionBy("lang", "file_name", "start").text(folder)


def read_message_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the entries written by :func:`write_message_files`, with their positions."""
    schema = "value string, lang string, file_name string, start bigint"
    names = FileSystem(spark, folder).list_names(folder)
    has_partitions = any(name.startswith("lang=") for name in names)
    parts_df = (
        spark.read.schema(schema).text(folder)
        if has_partitions
        else create_empty_df(spark, schema)
    )
    entries = F.from_json(
        "value", "array<struct<id bigint, text string>>", {"mode": "FAILFAST"}
    )
    return parts_df.select("lang", "file_name", "start", F.posexplode(entries)).select(
        # Spark stores an empty partition value as null.
        F.coalesce("lang", F.lit("")).alias("lang"),
        F.coalesce("file_name", F.lit("")).alias("file_name"),
        (F.col("start") + F.col("pos")).alias("position"),
        "col.id",
        "col.text",
    )


def _parse_entries(content: str) -> Column:
    """Parse a file's entries, returning null if the file is malformed.

    ``text`` is parsed as a variant because a string column would also accept numbers.
    """

    def is_valid_entry(entry: Column) -> Column:
        text_type = F.coalesce(F.schema_of_variant(entry["text"]), F.lit("VOID"))
        return entry["id"].isNotNull() & text_type.isin("STRING", "VOID")

    parsed = parse_document(content, "array<struct<id bigint, text variant>>")
    return array_if_all_valid(parsed, is_valid_entry)
