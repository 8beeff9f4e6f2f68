"""Output folders with atomic commits, so readers never see a partial write.

A job writes its tables into new folders and then creates one empty marker file::

    <root>/<table>/<commit name>/part-*
    <root>/_commits/<commit name>

Readers only see commits that have a marker, so multi-table writes are atomic. Nothing is renamed
or overwritten, which also suits object stores. An output folder supports one writer at a time.
"""

import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from questmill.runtime.actions import run_concurrently
from questmill.runtime.filesystem import FileSystem
from questmill.runtime.scratch import new_scratch_dir

logger = logging.getLogger(__name__)


@dataclass
class Commit:
    """A single atomic write. ``label`` identifies the unit of work it completed.

    ``attempt`` is a random id, so the folders in ``handed_out`` are unique to this write.
    """

    root: str
    number: int
    attempt: str
    label: str
    handed_out: set[str] = field(default_factory=set, repr=False)

    @property
    def name(self) -> str:
        """The name of the marker file."""
        return f"{self.number:08d}-{self.attempt}-{quote(self.label, safe='')}"

    def folder(self, table: str) -> str:
        """Return this commit's folder for a table and track it for cleanup on failure."""
        folder = f"{self.root}/{table}/{self.number:08d}-{self.attempt}"
        self.handed_out.add(folder)
        return folder


class OutputFolder:
    """An output folder at ``root`` and its commit log, ordered oldest first."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._files = FileSystem(spark, root)
        markers = (
            name.split("-", 2) for name in self._files.list_names(f"{root}/_commits")
        )
        self.commits = [
            Commit(root, int(number), attempt, unquote(label))
            for number, attempt, label in markers
        ]

    @classmethod
    def for_job(
        cls, spark: SparkSession, out_dir: str | None, job: str
    ) -> "OutputFolder":
        """Open ``<out_dir>/<job>``, or a new shared scratch folder if ``out_dir`` is not set."""
        return cls(
            spark, f"{out_dir}/{job}" if out_dir else new_scratch_dir(spark, job)
        )

    @classmethod
    def of_earlier_job(
        cls, spark: SparkSession, out_dir: str, job: str
    ) -> "OutputFolder":
        """Open ``<out_dir>/<job>`` for reading, raising an error if it has no commits."""
        output = cls.for_job(spark, out_dir, job)
        if not output.commits:
            raise FileNotFoundError(f"nothing is published in {output.root}")
        return output

    def child(self, name: str) -> "OutputFolder":
        """Return a subfolder with its own commit log."""
        return OutputFolder(self.spark, f"{self.root}/{name}")

    def has(self, label: str) -> bool:
        """Return whether a commit with this label exists."""
        return any(commit.label == label for commit in self.commits)

    @contextmanager
    def commit(self, label: str = "run") -> Iterator[Commit]:
        """Commit the writes made in the ``with`` block, or roll them back if it raises."""
        number = self.commits[-1].number + 1 if self.commits else 0
        commit = Commit(self.root, number, uuid.uuid4().hex[:12], label)
        try:
            yield commit
        except Exception:
            for folder in commit.handed_out:
                self._files.discard(folder)
            raise
        self._files.touch(f"{self.root}/_commits/{commit.name}")
        self.commits.append(commit)
        for folder in sorted(commit.handed_out):
            logger.info("published %s", folder)

    def publish(
        self, label: str = "run", **tables: DataFrame | DataFrameWriter
    ) -> Commit:
        """Write Parquet tables concurrently and commit them atomically."""
        with self.commit(label) as commit:
            write_actions = [
                make_parquet_write_action(data, commit.folder(name))
                for name, data in tables.items()
            ]
            run_concurrently(self.spark, *write_actions)
        return commit

    def read(
        self, table: str, schema: str, commits: Sequence[Commit] | None = None
    ) -> DataFrame:
        """Read a Parquet table from the given commits, or from all commits by default."""
        commits = self.commits if commits is None else commits
        folders = [commit.folder(table) for commit in commits]
        if not folders:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def read_latest(self, table: str, schema: str) -> DataFrame:
        """Read the latest snapshot of a Parquet table that every commit rewrites in full."""
        return self.read(table, schema, self.commits[-1:])


def make_parquet_write_action(
    data: DataFrame | DataFrameWriter, folder: str
) -> Callable[[], None]:
    """Return a callable that saves a DataFrame or configured writer to a new Parquet folder."""
    writer = data.write if isinstance(data, DataFrame) else data
    return lambda: writer.parquet(folder)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that Spark knows is empty, so joins with it are optimized away."""
    null_row = F.lit(None).cast(f"struct<{schema}>").alias("row")
    return spark.range(1).select(null_row).select("row.*").limit(0)


def get_schema_string(df: DataFrame) -> str:
    """Return the DataFrame's schema as a DDL string that can be used to read it back."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)
