"""Storage for pack data, bucketed by pack and chunk, with an index of its readable runs."""

from pyspark.sql import DataFrame

from questmill.operators.archives.packs import (
    CHUNK_KEY,
    RUN_SCHEMA,
    PackData,
    compute_readable_runs,
)
from questmill.runtime.actions import run_concurrently
from questmill.sources.bucketed import read_bucketed, write_bucketed
from questmill.sources.outputs import OutputFolder, make_parquet_write_action
from questmill.sources.tables import PACK_CHUNKS, Tables

_JOB_NAME = "index_packs"
_BUCKETS_LABEL_PREFIX = "buckets-"


def store_packs(
    chunks_df: DataFrame, out_dir: str | None, num_buckets: int
) -> PackData:
    """Write the bucketed chunks and their run index in a single commit."""
    output = OutputFolder.for_job(chunks_df.sparkSession, out_dir, _JOB_NAME)
    with output.commit(f"{_BUCKETS_LABEL_PREFIX}{num_buckets}") as commit:
        run_concurrently(
            output.spark,
            lambda: write_bucketed(
                chunks_df, commit.folder("chunks"), CHUNK_KEY, num_buckets
            ),
            make_parquet_write_action(
                compute_readable_runs(chunks_df), commit.folder("runs")
            ),
        )
    return _read_latest_packs(output)


def load_pack_bytes(tables: Tables, indexed_dir: str | None = None) -> PackData:
    """Load the latest packs from ``indexed_dir``, or from the input tables if it is not set."""
    if not indexed_dir:
        return PackData(tables.pack_chunks)
    return _read_latest_packs(
        OutputFolder.of_earlier_job(tables.spark, indexed_dir, _JOB_NAME)
    )


def _read_latest_packs(output: OutputFolder) -> PackData:
    commit = output.commits[-1]
    num_buckets = int(commit.label.removeprefix(_BUCKETS_LABEL_PREFIX))
    chunks_df = read_bucketed(
        output.spark, commit.folder("chunks"), PACK_CHUNKS, CHUNK_KEY, num_buckets
    )
    return PackData(chunks_df, output.read_latest("runs", RUN_SCHEMA), is_bucketed=True)
