"""Shared scratch storage for intermediate results that must survive executor loss."""

import posixpath
import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from questmill.runtime.filesystem import FileSystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_shared_dir_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    If no checkpoint directory is set, local mode falls back to a temporary directory. On a cluster
    this raises an error, because no directory is known to be accessible from every node.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _shared_dir_lock:
        current_dir = sc.getCheckpointDir()
        if configured_dir:
            expected_path = posixpath.normpath(urlsplit(configured_dir).path or "/")
            if current_dir is None or expected_path not in current_dir:
                sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="questmill-"))
        return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path in shared storage."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_scratch_table_dir(spark: SparkSession) -> str:
    """Return a unique scratch table path, cleaned up when the active scope (if any) exits."""
    return f"{_scope_dir.get() or get_shared_dir(spark)}/table-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to truncate its lineage. Best for narrow data that is read in full.

    Inside a :func:`scratch_scope`, this writes a scratch table instead, which is deleted on exit.
    """
    if _scope_dir.get():
        return materialize(rows)
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back.

    Unlike a checkpoint, the table has size statistics that Spark uses to plan broadcast joins,
    and it supports column and partition pruning.
    """
    spark = rows.sparkSession
    folder = new_scratch_table_dir(spark)
    rows.write.partitionBy(*partition_by).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized inside the block on exit, so streaming jobs do not leak them."""
    folder = new_scratch_dir(spark, "scope")
    token = _scope_dir.set(folder)
    try:
        yield
    finally:
        _scope_dir.reset(token)
        FileSystem(spark, folder).discard(folder)
