"""Track the lineage of unpacked files as an edge list from container hashes to file hashes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questmill.functions.basics import coalesce_sentinel
from questmill.functions.formats import detect_format
from questmill.functions.paths import (
    lineage_hash,
    resolve_member_path,
    normalize_path,
    top_folder,
    strip_extension,
)
from questmill.operators.archives.containers import LEAF
from questmill.operators.common.iteration import follow_pointers
from questmill.operators.common.keyed import last_per_key
from questmill.operators.common.ordering import with_row_index

EDGE_SCHEMA = """
    parent_hash string, src_path string, src_hash string, dst_path string, dst_hash string,
    original_path string, size bigint, method string, fmt string
"""


def build_lineage_edges(nodes: DataFrame) -> DataFrame:
    """Build one edge per archive member and per plain file inside a wrapper, with its ``origin``.

    A wrapper around a container is transparent and gets no edge. The ``src_hash`` of an edge is
    the ``dst_hash`` of its container's incoming edge.
    """
    ancestor_paths = F.slice("container_paths", 1, F.size("container_paths") - 1)
    parent_hash = F.aggregate(
        ancestor_paths,
        F.lit(None).cast("string"),
        lambda parent, path: lineage_hash(path, parent),
    )
    is_member = F.col("is_member")
    return (
        _placed(nodes)
        .withColumn("parent_hash", parent_hash)
        .withColumn("src_hash", lineage_hash("src_path", "parent_hash"))
        .select(
            "origin",
            "parent_hash",
            "src_path",
            "src_hash",
            "dst_path",
            lineage_hash("dst_path", "src_hash").alias("dst_hash"),
            "original_path",
            F.when(is_member, F.col("size")).alias("size"),
            "method",
            detect_format("head").alias("fmt"),
        )
    )


def get_last_leaf_per_path(nodes: DataFrame) -> DataFrame:
    """Deduplicate leaves by target path, keeping the last one in file and member order."""
    leaves = _placed(nodes.filter(F.col("state") == LEAF)).select(
        F.col("dst_path").alias("path"),
        F.col("origin").alias("root_path"),
        "positions",
        "size",
        "sha256",
        detect_format("head").alias("fmt"),
        "content",
    )
    return last_per_key(leaves, ["path"], ["root_path", "positions"], count_as="copies")


def merge_last_leaves(batch_leaves: DataFrame) -> DataFrame:
    """Merge results from several batches of top-level files, keeping the last leaf per path."""
    value_columns = [
        name for name in batch_leaves.columns if name not in ("path", "copies")
    ]
    last_values = (F.max_by(name, "root_path").alias(name) for name in value_columns)
    return batch_leaves.groupBy("path").agg(
        *last_values, F.sum("copies").alias("copies")
    )


def trace_file_origins(edges: DataFrame) -> DataFrame:
    """Return each unpacked file's top-level file, lineage chain and descendant count."""
    is_top_level = F.col("parent_hash").isNull()
    parent_links = edges.dropDuplicates(["dst_hash"]).select(
        "dst_hash",
        F.when(~is_top_level, F.col("src_hash")).alias("container"),
        F.array(F.struct("src_path", "dst_path", "dst_hash")).alias("trail"),
    )
    chains = follow_pointers(parent_links, "dst_hash", "container", trail="trail")
    descendant_counts = (
        chains.select(F.explode("trail.dst_hash").alias("dst_hash"))
        .groupBy("dst_hash")
        .agg((F.count("*") - 1).alias("descendants"))
    )
    root_path = F.col("trail")[0]["src_path"]
    return chains.select(
        "dst_hash",
        F.element_at("trail.dst_path", -1).alias("dst_path"),
        root_path.alias("root_path"),
        F.size("trail").alias("depth"),
        F.concat_ws(" > ", root_path, "trail.dst_path").alias("chain"),
    ).join(descendant_counts, "dst_hash")


def count_by_format(edges: DataFrame, fold_case: bool = False) -> DataFrame:
    """Count edges per format, indexed by descending count.

    Detected formats are uppercase and extensions lowercase; ``fold_case`` counts them together.
    """
    file_format = F.upper(_file_format()) if fold_case else _file_format()
    counts = edges.groupBy(file_format.alias("format")).agg(
        F.count("*").alias("members")
    )
    return with_row_index(counts, [F.desc("members"), "format"])


def count_format_by_folder(edges: DataFrame, file_format: str) -> DataFrame:
    """Count edges of one format (case-insensitive) per top-level folder of their container."""
    return (
        edges.filter(F.lower(_file_format()) == file_format.lower())
        .groupBy(top_folder("src_path").alias("src_folder"))
        .agg(F.count("*").alias("members"))
    )


def _file_format() -> Column:
    return coalesce_sentinel("fmt", "", F.substring_index("dst_path", ".", -1))


def _placed(nodes: DataFrame) -> DataFrame:
    """Return edge destination nodes with their resolved paths and those of all their ancestors."""
    is_member = F.col("is_member")
    container_names = F.slice("names", 1, F.size("names") - is_member.cast("int"))
    container_paths = F.aggregate(
        container_names,
        F.array(normalize_path("origin")),
        lambda paths, name: F.array_append(
            paths, resolve_member_path(name, F.element_at(paths, -1))
        ),
    )
    src_path = F.col("src_path")
    name = F.col("original_path")
    dst_path = F.when(is_member, resolve_member_path(name, src_path)).otherwise(
        strip_extension(src_path)
    )
    return (
        nodes.filter(is_member | (~is_member & (F.col("state") == LEAF)))
        .withColumn("container_paths", container_paths)
        .withColumn("src_path", F.element_at("container_paths", -1))
        .withColumn("original_path", F.when(is_member, F.element_at("names", -1)))
        .withColumn("dst_path", dst_path)
    )
