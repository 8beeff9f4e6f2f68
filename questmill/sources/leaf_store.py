"""Storage for leaf files of any size extracted from archives, keyed by path."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questmill.operators.common.joins import balanced_join, get_pending_rows
from questmill.sources.keyed_table import KeyedTable
from questmill.sources.outputs import OutputFolder

LEAVES_SCHEMA = "path string, root_path string, size bigint, sha256 string, copies bigint, content binary"
LEAF_CHUNKS_SCHEMA = "sha256 string, chunk_no bigint, content binary"


class LeafStore:
    """One row per path. Large files have null ``content`` and are stored as chunks by digest."""

    def __init__(self, output: OutputFolder):
        self._leaves = KeyedTable(output, ["path"], LEAVES_SCHEMA)
        self._large = output.child("large")

    def add_chunks(self, leaves_df: DataFrame, chunks_df: DataFrame) -> None:
        """Store the chunks of large leaves, deduplicated by digest. Call this before ``update``.

        Leaves and chunks are joined on ``root_path`` and ``positions``.
        """
        if chunks_df.isEmpty():
            return
        join_key = F.struct("root_path", "positions").alias("place")
        large_files_df = chunks_df.filter(F.col("chunk_no") == 0).select(
            join_key, "sha256"
        )
        large_leaves_df = large_files_df.join(
            leaves_df.select(join_key), "place", "semi"
        )
        new_leaves_df = get_pending_rows(
            large_leaves_df, self._chunks().filter(F.col("chunk_no") == 0), ["sha256"]
        )
        deduped_keys_df = (
            new_leaves_df.groupBy("sha256")
            .agg(F.min("place").alias("place"))
            .drop("sha256")
        )
        keyed_chunks_df = chunks_df.select(join_key, "sha256", "chunk_no", "content")
        self._large.publish(
            chunks=balanced_join(keyed_chunks_df, deduped_keys_df, "place").drop(
                "place"
            )
        )

    def update(self, leaves_df: DataFrame) -> None:
        """Upsert new and changed leaves. ``leaves_df`` must have one row per path."""
        stored_df = self.read()
        changed_df = get_pending_rows(
            leaves_df, stored_df, ["path", "root_path", "sha256", "copies"]
        )
        label = f"run-{len(self._leaves.output.commits)}"
        self._leaves.upsert(label, changed_df.select(stored_df.columns))

    def read(self) -> DataFrame:
        """Return the current row for each path."""
        return self._leaves.read()

    def contents(self) -> DataFrame:
        """Return all files as ``path``, ``chunk_no`` and ``content``; a small file is chunk 0."""
        leaves_df = self.read()
        is_small = F.col("content").isNotNull()
        small_df = leaves_df.filter(is_small).select(
            "path", F.lit(0).alias("chunk_no"), "content"
        )
        large_df = leaves_df.filter(~is_small).select("path", "sha256")
        return small_df.unionByName(
            balanced_join(self._chunks(), large_df, "sha256").drop("sha256")
        )

    def _chunks(self) -> DataFrame:
        return self._large.read("chunks", LEAF_CHUNKS_SCHEMA)
