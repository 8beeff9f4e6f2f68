"""Merge-on-read upserts on plain Parquet.

Keys are hashed into buckets, one folder each. An upsert writes only the changed keys, and reads
resolve each key to its latest commit. Once a bucket accumulates enough commits it is compacted,
so reads can skip its earlier commits. Buckets that a batch does not touch are neither read nor
rewritten.
"""

import re
from collections.abc import Collection, Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questmill.operators.common.keyed import last_per_key
from questmill.runtime.filesystem import FileSystem
from questmill.sources.outputs import Commit, OutputFolder, create_empty_df

_REVISION_COLUMN = "_revision"
_COMPACTED_LABEL = "compacted"
_BUCKET_DIR_PATTERN = re.compile(r"bucket=(\d+)-of-(\d+)")


class KeyedTable:
    """A table with one row per key, plus optional detail tables with any number of rows per key.

    Upserting a key atomically replaces its row and all of its detail rows. The first non-empty
    write fixes the number of ``buckets``, which defaults to one per cluster core.
    """

    def __init__(
        self,
        output: OutputFolder,
        keys: Sequence[str],
        schema: str,
        detail_schemas: Mapping[str, str] | None = None,
        compact_after: int = 32,
        buckets: int | None = None,
    ):
        self.output = output
        self._keys = list(keys)
        self._schemas = {"rows": schema, **(detail_schemas or {})}
        self._compact_after = compact_after
        self._wanted_buckets = buckets or output.spark.sparkContext.defaultParallelism
        self._files = FileSystem(output.spark, output.root)
        self._listings: dict[str, dict[int, re.Match]] = {}

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys present in ``only``."""
        if only is None or not self.output.commits:
            return self._current(self._live_commits()).drop(_REVISION_COLUMN)
        buckets_to_read = [
            bucket for (bucket,) in only.select(self._bucket()).distinct().collect()
        ]
        return self._current(self._live_commits(buckets_to_read), only).drop(
            _REVISION_COLUMN
        )

    def read_detail(self, name: str) -> DataFrame:
        """Return the current rows of a detail table."""
        return self._current_detail(name, self._live_commits())

    def changes(self) -> DataFrame:
        """Return every row ever upserted, with the table ``revision`` it was written in."""
        upsert_commits = [
            commit for commit in self.output.commits if commit.label != _COMPACTED_LABEL
        ]
        stored_df = self.output.read(
            "rows", self._stored_schema("rows"), upsert_commits
        )
        return stored_df.withColumnRenamed(_REVISION_COLUMN, "revision")

    def upsert(self, label: str, rows: DataFrame, **details: DataFrame) -> None:
        """Insert or replace rows with unique keys. No-op if ``label`` is already committed."""
        if self.output.has(label):
            return
        commit = self._publish(label, {"rows": rows, **details})
        live_commits = self._live_commits(self._buckets_in(commit, "rows"))
        buckets_to_compact = [
            bucket
            for bucket, commits in live_commits.items()
            if len(commits) > self._compact_after
        ]
        if buckets_to_compact:
            self.compact(buckets_to_compact)

    def compact(self, buckets: Collection[int] | None = None) -> None:
        """Rewrite some or all buckets as one commit. Their earlier commits are no longer read."""
        live_commits = self._live_commits(buckets)
        details = {
            n: self._current_detail(n, live_commits)
            for n in self._schemas
            if n != "rows"
        }
        self._publish(
            _COMPACTED_LABEL, {"rows": self._current(live_commits), **details}
        )

    @cached_property
    def _bucket_count(self) -> int:
        matches = (
            m for c in self.output.commits for m in self._buckets_in(c, "rows").values()
        )
        return next((int(match[2]) for match in matches), self._wanted_buckets)

    def _bucket(self) -> Column:
        # Cast keys to string so that the hash does not depend on the caller's integer type.
        string_keys = (F.col(key).cast("string") for key in self._keys)
        return F.pmod(F.xxhash64(*string_keys), F.lit(self._bucket_count))

    def _buckets_in(self, commit: Commit, table: str) -> dict[int, re.Match]:
        """Map each bucket that a commit wrote for a table to the regex match of its folder name."""
        folder = commit.folder(table)
        if folder not in self._listings:
            names = self._files.list_names(folder)
            if any(name.startswith("part-") for name in names):
                raise ValueError(
                    f"{folder} was written without buckets; use a new output folder"
                )
            matches = filter(None, map(_BUCKET_DIR_PATTERN.fullmatch, names))
            self._listings[folder] = {int(match[1]): match for match in matches}
        return self._listings[folder]

    def _live_commits(
        self, buckets: Collection[int] | None = None
    ) -> dict[int, list[Commit]]:
        """Map each bucket to the commits that wrote to it, back to its last compaction."""
        pending_buckets = set(range(self._bucket_count) if buckets is None else buckets)
        live_commits = {bucket: [] for bucket in pending_buckets}
        for commit in reversed(self.output.commits):
            if not pending_buckets:
                break
            written_buckets = pending_buckets.intersection(
                self._buckets_in(commit, "rows")
            )
            for bucket in written_buckets:
                live_commits[bucket].append(commit)
            if commit.label == _COMPACTED_LABEL:
                pending_buckets -= written_buckets
        return live_commits

    def _publish(self, label: str, tables: Mapping[str, DataFrame]) -> Commit:
        metadata_columns = {
            _REVISION_COLUMN: F.lit(len(self.output.commits)).cast("bigint"),
            "bucket": F.concat(self._bucket(), F.lit(f"-of-{self._bucket_count}")),
        }
        output_tables = {
            name: tables[name].withColumns(metadata_columns) for name in self._schemas
        }
        writers = {
            name: rows.hint("rebalance", "bucket").write.partitionBy("bucket")
            for name, rows in output_tables.items()
        }
        return self.output.publish(label, **writers)

    def _current(
        self, live_commits: dict[int, list[Commit]], only: DataFrame | None = None
    ) -> DataFrame:
        stored_df = self._stored("rows", live_commits)
        if only is not None:
            stored_df = stored_df.join(
                only.select(*self._keys).distinct(), self._keys, "left_semi"
            )
        needs_dedup = any(len(commits) > 1 for commits in live_commits.values())
        return (
            last_per_key(stored_df, self._keys, [_REVISION_COLUMN])
            if needs_dedup
            else stored_df
        )

    def _current_detail(
        self, name: str, live_commits: dict[int, list[Commit]]
    ) -> DataFrame:
        stored_df = self._stored(name, live_commits)
        return stored_df.join(
            self._current(live_commits), [*self._keys, _REVISION_COLUMN], "semi"
        ).drop(_REVISION_COLUMN)

    def _stored(self, table: str, live_commits: dict[int, list[Commit]]) -> DataFrame:
        folders = [
            f"{commit.folder(table)}/{match[0]}"
            for bucket, commits in live_commits.items()
            for commit in commits
            if (match := self._buckets_in(commit, table).get(bucket))
        ]
        spark = self.output.spark
        schema = self._stored_schema(table)
        if not folders:
            return create_empty_df(spark, schema)
        return spark.read.schema(schema).parquet(*folders, recursiveFileLookup=True)

    def _stored_schema(self, table: str) -> str:
        return f"{self._schemas[table]}, {_REVISION_COLUMN} bigint"
