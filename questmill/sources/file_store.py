"""Store files as rows of a Parquet table, as billions of small files would overload a cluster."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questmill.functions.binary import byte_length
from questmill.operators.common.joins import get_pending_rows
from questmill.sources.outputs import OutputFolder

STORED_FILES_SCHEMA = "path string, size bigint, sha256 string, content binary"

_REPLACE_LABEL = "replace"


def with_digests(files_df: DataFrame) -> DataFrame:
    """Return each file's ``path``, ``size``, ``sha256`` (lowercase hex) and ``content``."""
    size = byte_length("content")
    digest = F.sha2("content", 256)
    return files_df.select(
        "path", size.alias("size"), digest.alias("sha256"), "content"
    )


class FileStore:
    """File contents keyed by path. A path's content only changes when explicitly replaced."""

    def __init__(self, output: OutputFolder):
        self._output = output

    def read(self) -> DataFrame:
        """Return the current version of every stored file."""
        return _overlay_files(self._replacements(), self._additions())

    def together_with(self, files_df: DataFrame) -> DataFrame:
        """Merge ``files_df`` with the stored files by path.

        Stored replacements take precedence, then ``files_df``, then stored additions.
        """
        return self.together_with_digests(with_digests(files_df))

    def together_with_digests(self, digests_df: DataFrame) -> DataFrame:
        """Merge like :meth:`together_with`, for input with a subset of the store's columns."""
        return _overlay_files(
            self._replacements(), _overlay_files(digests_df, self._additions())
        )

    def add(self, files_df: DataFrame) -> None:
        """Store the ``content`` of each ``path`` not already stored. Paths must be unique."""
        self._output.publish(
            files=with_digests(get_pending_rows(files_df, self.read(), ["path"]))
        )

    def replace(self, files_df: DataFrame) -> None:
        """Atomically replace the ``content`` at the given paths. Paths must be unique."""
        revision = F.lit(len(self._output.commits)).cast("bigint")
        self._output.publish(
            _REPLACE_LABEL,
            files=with_digests(files_df).withColumn("revision", revision),
        )

    def _additions(self) -> DataFrame:
        commits = [
            commit for commit in self._output.commits if commit.label != _REPLACE_LABEL
        ]
        return self._output.read("files", STORED_FILES_SCHEMA, commits)

    def _replacements(self) -> DataFrame:
        commits = [
            commit for commit in self._output.commits if commit.label == _REPLACE_LABEL
        ]
        files_df = self._output.read(
            "files", f"{STORED_FILES_SCHEMA}, revision bigint", commits
        )
        if len(commits) > 1:
            latest_revisions_df = files_df.groupBy("path").agg(
                F.max("revision").alias("revision")
            )
            files_df = files_df.join(
                latest_revisions_df, ["path", "revision"], "left_semi"
            )
        return files_df.drop("revision")


def _overlay_files(overrides_df: DataFrame, base_df: DataFrame) -> DataFrame:
    """Merge files by path, preferring ``overrides_df`` and keeping only the common columns."""
    common_columns = [name for name in overrides_df.columns if name in base_df.columns]
    return overrides_df.select(common_columns).union(
        get_pending_rows(base_df, overrides_df, ["path"]).select(common_columns)
    )
