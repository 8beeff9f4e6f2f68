"""Read settings archives: ZIP files whose members are identified by base name only."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questmill.functions.binary import byte_length
from questmill.functions.paths import base_name
from questmill.operators.archives.codecs import (
    DECODE_ERRORS,
    decode_container,
    zip_members,
)
from questmill.operators.archives.containers import MAX_TASK_BYTES
from questmill.operators.archives.contents import Content
from questmill.operators.common.joins import skew_join
from questmill.operators.common.keyed import first_per_key
from questmill.runtime.tasks import flat_map_records

_ZIP_MEMBER_SCHEMA = """
    archive string, id bigint, path string, compression int, flag int, content binary, error string
"""


def open_zip_archives(files: DataFrame) -> DataFrame:
    """Extract one row per ZIP member, or a single row with an ``error`` for a corrupt archive.

    ``id`` is the member's position, ``path`` its name in the archive and ``name`` its base name.
    """

    def extract_members(file: dict) -> Iterator[dict]:
        try:
            members = decode_container(
                zip_members, [Content.of(file["content"])], MAX_TASK_BYTES
            )
        except DECODE_ERRORS as error:
            yield {"archive": file["path"], "error": f"ZIP: {error}"}
            return
        for position, member in enumerate(members):
            location = {"archive": file["path"], "id": position, "path": member["name"]}
            yield {**member, **location, "content": member["content"].read()}

    extracted = flat_map_records(
        files.select("path", "content"), extract_members, _ZIP_MEMBER_SCHEMA
    )
    return extracted.withColumn("name", base_name("path", "\\"))


def deduplicate_members(members: DataFrame) -> DataFrame:
    """Keep the first member per archive and base name, as when directories are flattened."""
    return first_per_key(members, ["archive", "name"], ["id"])


def list_members(members: DataFrame) -> DataFrame:
    """List all members, flagging those retained by deduplication as ``stored``.

    ``size`` is the size of the retained member with the same archive and base name.
    """
    deduplicated = deduplicate_members(
        members.withColumn("size", byte_length("content"))
    )
    stored_members = deduplicated.select(
        "archive", "name", F.col("id").alias("first_id"), "size"
    )
    return skew_join(
        members.drop("content"), stored_members, ["archive", "name"]
    ).select(
        "archive",
        "id",
        "name",
        "size",
        "compression",
        "flag",
        "path",
        (F.col("id") == F.col("first_id")).alias("stored"),
    )
