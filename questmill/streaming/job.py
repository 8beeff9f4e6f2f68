"""Base class for streaming jobs: file ingestion, exactly-once micro-batches and backfills."""

import math
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from questmill.operators.common.joins import broadcast_if_small, get_pending_rows
from questmill.runtime.actions import collect_metadata
from questmill.runtime.filesystem import FileSystem
from questmill.runtime.scratch import scratch_scope
from questmill.runtime.session import clone_session, using_defaults
from questmill.sources.outputs import (
    Commit,
    OutputFolder,
    create_empty_df,
    get_schema_string,
)
from questmill.sources.versioned_views import VersionedViews

MIN_MICRO_BATCHES = 2
MAX_BATCH_BYTES = 256 << 20

# Keep state on executor disks instead of the heap, and checkpoint only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Let a task write several wave partitions concurrently, to avoid sorting all its rows by wave.
_STAGING_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}
_STAGED_ROW_GROUP_BYTES = 8 << 20
_SOURCE_FILE_COLUMN = "landed_file"
_GLOB_CHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")


def landed_file() -> Column:
    """Return a column with each row's source file path, for :meth:`StreamJob.read_landed`."""
    return F.col("_metadata.file_path").alias(_SOURCE_FILE_COLUMN)


class StreamJob(ABC):
    """A streaming job over a landing directory of immutable Parquet files added in arrival order.

    The job's tables and checkpoint are stored in ``<out_dir>/<name>``. Every micro-batch is
    committed to ``output`` under its label, which makes writes idempotent: a batch that Spark
    redelivers after a restart is detected and not applied again.

    All rows for a key in a batch may be shuffled to one task, so batch size is bounded: by bytes
    when streaming from a directory, and by ``rows_per_wave`` when replaying a table.
    ``settings`` are Spark config defaults for this job; the caller's session takes precedence.
    """

    name: str
    input_schema: str
    arrival_column: str
    rows_per_wave = 10_000_000
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, out_dir: str | None):
        self.spark = spark
        self.output = OutputFolder.for_job(spark, out_dir, self.name)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the input stream before its micro-batches are passed to :meth:`apply`."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, label: str) -> None:
        """Update the job's tables from a micro-batch. Evaluate a stateful batch only once."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""

    def start(
        self,
        landing_dir: str,
        interval: str | None = None,
        max_batch_bytes: int = MAX_BATCH_BYTES,
    ) -> StreamingQuery:
        """Poll for new files every ``interval``; if unset, process the available files and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer(landing_dir, maxBytesPerTrigger=max_batch_bytes)
        return writer.trigger(**trigger).start()

    def replay(self, table: DataFrame, waves: int | None = None) -> DataFrame:
        """Backfill the job from a stored table, which need not be sorted, and return the result.

        Rows not yet ingested are partitioned into contiguous arrival ranges, called waves. By
        default, the number of waves depends on the row count. Each wave is moved to the landing
        directory and processed before the next. An interrupted replay resumes with its remaining
        waves first.
        """
        staging = self.output.child("replay")
        landing_dir = f"{staging.root}/landing"
        FileSystem(self.spark, landing_dir).make_folder(landing_dir)
        # The files within a wave are unordered, so they must all be read in one micro-batch.
        stream_writer = self._writer(landing_dir).trigger(availableNow=True)

        def process_available() -> None:
            stream_writer.start().awaitTermination()

        if staging.commits:
            process_available()
            self._land(staging.commits[-1], landing_dir, process_available)
            table = self._not_landed(table, landing_dir)
        staged_df = table.withColumn("wave", self._wave(table, waves))
        # Use a separate session: changing the number of writers breaks in-progress writes.
        session = clone_session(self.spark, {**_STAGING_SETTINGS, **self.settings})
        writer = (
            create_empty_df(session, get_schema_string(staged_df))
            .union(staged_df)
            .write.partitionBy("wave")
        )
        with using_defaults(
            table.sparkSession, self.settings
        ), staging.commit() as commit:
            writer.option("parquet.block.size", _STAGED_ROW_GROUP_BYTES)
            writer.parquet(commit.folder("waves"))
        self._land(commit, landing_dir, process_available)
        return self.result()

    def compact(self) -> None:
        """Compact versioned tables so readers skip old versions. The job must not be running."""
        for table in vars(self).values():
            if isinstance(table, VersionedViews):
                table.compact()

    def read_landed(self, df: DataFrame) -> DataFrame:
        """Read the source files referenced by a batch's rows, using the full input schema."""
        files = collect_metadata(
            df.select(_SOURCE_FILE_COLUMN).distinct(), "files in one batch"
        )
        paths = (_GLOB_CHAR_PATTERN.sub(r"\\\g<0>", unquote(uri)) for (uri,) in files)
        return df.sparkSession.read.schema(self.input_schema).parquet(*paths)

    def _writer(self, landing_dir: str, **options: int) -> DataStreamWriter:
        session = clone_session(self.spark, {**_STATE_SETTINGS, **self.settings})
        reader = session.readStream.schema(self.input_schema)
        return (
            self.prepare(
                reader.options(recursiveFileLookup=True, **options).parquet(landing_dir)
            )
            .writeStream.outputMode("update")
            .foreachBatch(self._run_batch)
            .option("checkpointLocation", f"{self.output.root}/checkpoint")
        )

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.output.has(label := f"batch-{batch_id}"):
            # State only advances when a batch is evaluated, even one committed before a restart.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(self.spark):
            self.apply(batch, label)

    def _land(
        self, commit: Commit, landing_dir: str, process_available: Callable[[], None]
    ) -> None:
        """Move each remaining staged wave to the landing directory and process it."""
        fs = FileSystem(self.spark, landing_dir)
        staged_dir = commit.folder("waves")
        for wave in fs.list_names(staged_dir):
            if wave.startswith("wave="):
                fs.move(
                    f"{staged_dir}/{wave}", f"{landing_dir}/{commit.number:08d}-{wave}"
                )
                process_available()

    def _not_landed(self, table: DataFrame, landing_dir: str) -> DataFrame:
        """Return rows above the landing directory's high-water mark, and earlier rows it lacks."""
        arrival = self.arrival_column
        reader = self.spark.read.schema(f"{arrival} bigint")
        ingested = reader.parquet(landing_dir, recursiveFileLookup=True)
        (max_arrival,) = ingested.agg(F.max(arrival)).first()
        if max_arrival is None:
            return table
        earlier = table.filter(F.col(arrival) <= max_arrival)
        gaps = broadcast_if_small(
            get_pending_rows(earlier.select(arrival), ingested, [arrival])
        )
        later = table.filter(F.col(arrival) > max_arrival)
        return (
            later
            if gaps.isEmpty()
            else later.unionByName(earlier.join(gaps, arrival, "semi"))
        )

    def _wave(self, table: DataFrame, waves: int | None) -> Column:
        """Return each row's wave partition value, zero-padded to sort in arrival order."""
        arrival = self.arrival_column
        stats = table.agg(F.min(arrival), F.max(arrival), F.count("*"))
        first, last, row_count = stats.fillna(0).first()
        num_buckets = F.lit(
            waves or max(MIN_MICRO_BATCHES, math.ceil(row_count / self.rows_per_wave))
        )
        bucket = F.least(
            F.width_bucket(arrival, F.lit(first), F.lit(last), num_buckets), num_buckets
        )
        return F.format_string("%06d", bucket)
