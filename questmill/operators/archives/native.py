"""Decrypt the game's native pack indexes and extract files, textures and messages.

Python only runs the cipher and the codecs. Spark handles entry name lookup, payload extraction,
pairing of split archives, path resolution and row numbering.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questmill.functions.basics import strip_suffix
from questmill.functions.binary import has_bytes_at
from questmill.functions.formats import Signature, detect_format
from questmill.functions.paths import (
    parent_folder,
    resolve_member_path,
    normalize_path,
    strip_extension,
)
from questmill.operators.archives import native_codecs as codecs
from questmill.operators.archives.codecs import DECODE_ERRORS
from questmill.operators.archives.containers import (
    DAMAGED,
    OPENED,
    Unpacker,
    expand_containers,
)
from questmill.operators.archives.packs import PackData, with_payloads
from questmill.operators.common.joins import skew_join, union_all
from questmill.operators.common.keyed import first_per_key
from questmill.operators.common.ordering import with_row_index
from questmill.runtime.scratch import materialize
from questmill.runtime.tasks import flat_map_records

ENTRY_KEY = ["pack_id", "entry_no"]

_SIGNATURES = [Signature(label, label.encode()) for label in codecs.DECODERS]
_INDEX_SCHEMA = """
    pack_id bigint, entry_no bigint, path_hash bigint, position decimal(20,0), size bigint,
    error string
"""
_ORIGIN_SCHEMA = "pack_id bigint, entry_no bigint, path string"
_MAX_POSITION = 2**63 - 1
# Files and message documents in these formats are stored unchunked, up to the maximum row size.
_UNLIMITED_ROW_BYTES = 2**31 - 1


def decrypt_indexes(packs: DataFrame) -> DataFrame:
    """Decrypt each index into entries numbered in order; a corrupt index yields one ``error`` row."""

    def decrypt_index(pack: dict) -> Iterator[dict]:
        key = int.from_bytes(pack["modulus"]), pack["exponent"]
        try:
            entries = codecs.decrypt_index_entries(pack["sealed_index"], *key)
        except DECODE_ERRORS as error:
            yield {"pack_id": pack["pack_id"], "error": str(error)}
            return
        columns = [*ENTRY_KEY, "path_hash", "position", "size"]
        for entry_no, entry in enumerate(entries):
            yield dict(zip(columns, (pack["pack_id"], entry_no, *entry)))

    return flat_map_records(packs.drop("known_paths"), decrypt_index, _INDEX_SCHEMA)


def with_paths(entries: DataFrame, packs: DataFrame) -> DataFrame:
    """Add the first known ``path`` in each entry's pack that matches its hash; null if none does."""
    known_paths = packs.select("pack_id", F.posexplode("known_paths")).select(
        "pack_id", "pos", "col.*"
    )
    join_keys = ["pack_id", "path_hash"]
    return skew_join(
        entries,
        first_per_key(known_paths.dropna(), join_keys, ["pos"]).drop("pos"),
        join_keys,
    )


def unpack_entries(named_entries: DataFrame, chunks: DataFrame) -> DataFrame:
    """Unpack entries into rows of ``positions``, ``kind``, ``path``, ``content`` and ``error``.

    ``content`` holds the bytes of a ``file`` or ``texture``, or the JSON document of a ``message``
    file. It is null for ``damaged`` files and ``unreadable`` entries.
    """
    file_offset = F.least("position", F.lit(_MAX_POSITION)).cast("bigint")
    ranges = named_entries.select(*ENTRY_KEY, "path", file_offset, "size")
    ranges = ranges.toDF("pack", "entry_no", "path", "file_offset", "padded_size")
    payloads = with_payloads(
        ranges, PackData(chunks.withColumnRenamed("pack_id", "pack"))
    )
    files = materialize(
        payloads.selectExpr("pack AS pack_id", "entry_no", "path", "payload AS content")
    )

    is_container = detect_format("content", _SIGNATURES).isNotNull()
    plain_files = files.filter(~is_container).withColumns(
        {
            "positions": F.array().cast("array<int>"),
            "kind": F.when(F.col("content").isNull(), "unreadable").otherwise("file"),
            "path": normalize_path("path"),
        }
    )
    origin = F.to_json(F.struct(*ENTRY_KEY, "path"))
    containers = _with_data_files(files.filter(is_container), files).withColumn(
        "origin", origin
    )
    nodes = expand_containers(
        containers,
        Unpacker(True, _SIGNATURES, codecs.DECODERS, row_bytes=_UNLIMITED_ROW_BYTES),
    )
    return union_all(
        [_placed(nodes.filter(F.col("state") != OPENED)), plain_files],
        fill_missing=True,
    )


def items(files: DataFrame, message_files: DataFrame) -> DataFrame:
    """Return one row per file and per message, numbered depth-first within each entry."""
    document = F.from_json(
        F.col("content").cast("string"), "array<struct<id bigint, text string>>"
    )
    messages = message_files.select(
        *ENTRY_KEY, "positions", "kind", "path", F.posexplode(document)
    )
    messages = messages.withColumns(
        {"message_id": F.col("col.id"), "text": F.col("col.text")}
    )
    all_items = union_all(
        [files.drop("content"), messages.drop("col")], fill_missing=True
    )
    return with_row_index(all_items, ["positions", "pos"], ENTRY_KEY, "item_no").select(
        *ENTRY_KEY, "item_no", "kind", "path", "size", "sha256", "message_id", "text"
    )


def _with_data_files(containers: DataFrame, files: DataFrame) -> DataFrame:
    """Join each split archive header to the first data file with its path stem, as ``companion``."""
    join_keys = ["pack_id", "stem"]
    is_header = has_bytes_at("content", codecs.SPLIT_ARCHIVE.encode())
    stem = strip_suffix("path", "bdt").alias("stem")
    data_files = files.select(*ENTRY_KEY, stem, F.col("content").alias("companion"))
    companions = first_per_key(
        data_files.dropna(subset="stem"), join_keys, ["entry_no"]
    ).drop("entry_no")
    headers = containers.filter(is_header).withColumn(
        "stem", strip_suffix("path", "bhd")
    )
    paired_headers = headers.join(companions.hint("merge"), join_keys, "left")
    return union_all([containers.filter(~is_header), paired_headers], fill_missing=True)


def _placed(nodes: DataFrame) -> DataFrame:
    """Resolve the kind and output path of each node. The input must exclude opened containers."""
    method = F.col("method")
    is_damaged = F.col("state") == DAMAGED
    is_texture = method.eqNullSafe(codecs.TEXTURES)
    member_names = F.slice("names", 1, F.size("names") - is_texture.cast("int"))
    resolved_path = F.aggregate(
        member_names,
        normalize_path("entry.path"),
        lambda parent_path, name: resolve_member_path(name, parent_path),
    )
    texture_path = F.concat(
        parent_folder("place"), F.try_element_at("names", F.lit(-1)), F.lit(".dds")
    )
    kind = (
        F.when(is_damaged, "damaged")
        .when(is_texture, "texture")
        .when(method == codecs.MESSAGES, "message")
        .otherwise("file")
    )
    path = (
        F.when(is_texture, normalize_path(texture_path))
        .when(
            method == codecs.MESSAGES,
            F.concat(strip_extension("place"), F.lit(".json")),
        )
        .when((method == codecs.WRAPPER) & ~is_damaged, strip_extension("place"))
        .otherwise(F.col("place"))
    )
    resolved_nodes = nodes.withColumn(
        "entry", F.from_json("origin", _ORIGIN_SCHEMA)
    ).withColumn("place", resolved_path)
    key_columns = [F.col("entry")[name].alias(name) for name in ENTRY_KEY]
    value_columns = [kind.alias("kind"), path.alias("path"), "content", "error"]
    return resolved_nodes.select(*key_columns, "positions", *value_columns)
