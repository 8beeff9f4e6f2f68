"""Query a manifest as a directory tree. Paths are not normalized."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questmill.functions.basics import coalesce_sentinel, strip_prefix
from questmill.functions.paths import ancestor_folders, parent_folder, top_folder
from questmill.operators.common.joins import union_all
from questmill.operators.common.ordering import with_row_index


def filter_by_prefix(manifest: DataFrame, prefix: str) -> DataFrame:
    """Return the rows under a directory, with relative ``depth``, ``next_segment`` and ``is_file``."""
    directory = prefix if prefix.endswith("/") else f"{prefix}/"
    relative_path = strip_prefix("path", directory)
    depth = F.regexp_count(relative_path, F.lit("/")) + 1
    return manifest.filter(F.col("path").startswith(directory)).withColumns(
        {
            "next_segment": top_folder(relative_path),
            "depth": depth,
            "is_file": depth == 1,
        }
    )


def list_entries(manifest: DataFrame, prefix: str) -> DataFrame:
    """List all entries under a directory, indexed in browsing order: folders first, then by path."""
    entries = filter_by_prefix(manifest, prefix).select(
        "entry_id", "path", "next_segment", "depth", "is_file"
    )
    return with_row_index(entries, ["is_file", "path", "entry_id"])


def summarize_children(manifest: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """Return one summary row per directory and child, indexed by ascending entry count."""
    entries = union_all(
        filter_by_prefix(manifest, prefix).withColumn("prefix", F.lit(prefix))
        for prefix in prefixes
    )
    children = entries.groupBy("prefix", "next_segment").agg(
        F.count("*").alias("entry_count"),
        F.count_if("is_file").alias("file_count"),
        F.max(F.struct("is_file", "path"))["path"].alias("last_path"),
    )
    return with_row_index(children, ["entry_count", "next_segment"], keys=["prefix"])


def list_stored_children(
    manifest: DataFrame, directory: str | None = None
) -> DataFrame:
    """List the children of one or all directories, considering only entries unpacked to disk.

    ``stored_bytes`` counts each path once. Directory names have no empty segments, so those in
    ``directory`` are ignored, and a path is not traversed past its first empty segment. Children
    are indexed by ascending entry count.
    """
    dir_segments = [segment for segment in (directory or "").split("/") if segment]
    entries = manifest.filter(
        F.col("path").startswith("/".join(["", *dir_segments, ""]))
    )
    path_counts = (
        entries.dropna(subset="on_disk_size").groupBy("path", "on_disk_size").count()
    )

    # The first segment is the empty string before the leading slash.
    segments = F.col("segments")
    depth = F.col("depth")
    first_empty = F.array_position(F.slice(segments, 2, F.size(segments)), "").cast(
        "int"
    )
    depths = F.sequence(
        F.lit(1), coalesce_sentinel(first_empty, 0, F.size(segments) - 1)
    )
    path_levels = path_counts.withColumn("segments", F.split("path", "/"))
    path_levels = path_levels.withColumn("depth", F.explode(depths))
    if directory is not None:
        path_levels = path_levels.filter(depth == len(dir_segments) + 1)
    dir_path = F.array_join(F.array_append(F.slice(segments, 1, depth), ""), "/")
    is_file = depth == F.size(segments) - 1
    children = path_levels.groupBy(
        dir_path.alias("directory"), segments[depth].alias("next_segment")
    ).agg(
        F.sum("count").alias("entry_count"),
        F.sum(F.when(is_file, F.col("count")).otherwise(0)).alias("file_count"),
        F.sum("on_disk_size").alias("stored_bytes"),
        F.max(F.struct(is_file, "path"))["path"].alias("last_path"),
    )
    return with_row_index(children, ["entry_count", "next_segment"], keys=["directory"])


def roll_up_directories(manifest: DataFrame) -> DataFrame:
    """Roll up entry, byte and pack counts for every directory, using absolute paths only.

    Entries are pre-aggregated per folder before being exploded to ancestor directories, so the
    root receives one row per pack and task rather than one per entry.
    """
    per_folder = (
        manifest.filter(F.col("path").startswith("/"))
        .groupBy(parent_folder("path").alias("folder"), "pack")
        .agg(F.count("*").alias("entries"), F.sum("padded_size").alias("bytes"))
    )
    is_direct = F.col("directory") == F.col("folder")
    return (
        per_folder.select(
            "*", F.posexplode(ancestor_folders("folder")).alias("depth", "directory")
        )
        .groupBy("directory", "depth")
        .agg(
            F.sum("entries").alias("entry_count"),
            F.sum(F.when(is_direct, F.col("entries")).otherwise(0)).alias(
                "direct_files"
            ),
            F.sum("bytes").alias("total_bytes"),
            F.count_distinct("pack").alias("packs"),
        )
    )
