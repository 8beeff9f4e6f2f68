"""Helpers for multi-step operators: materialization, partition sizing and joining results."""

import math
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questmill.llm.batches import columns_except
from questmill.runtime.filesystem import FileSystem
from questmill.runtime.measured import MeasuredDataFrame, materialize_and_measure
from questmill.runtime.scratch import new_scratch_dir

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Per-session state: the number of active releasing_shuffles contexts and the setting to restore.
_RELEASING_BLOCKS = "questmill.releasing.blocks"
_SETTING_BEFORE = "questmill.releasing.before"

_BLOCK_COUNT_LOCK = threading.Lock()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark clean up shuffle files as soon as each action in this context completes.

    The setting is session-wide, so when contexts overlap, the last one to exit restores it.
    """

    def update_ref_count(delta: int) -> None:
        with _BLOCK_COUNT_LOCK:
            if not (ref_count := int(spark.conf.get(_RELEASING_BLOCKS, "0"))):
                spark.conf.set(_SETTING_BEFORE, spark.conf.get(_SHUFFLE_CLEANUP_CONF))
            spark.conf.set(_RELEASING_BLOCKS, ref_count := ref_count + delta)
            spark.conf.set(
                _SHUFFLE_CLEANUP_CONF,
                "true" if ref_count else spark.conf.get(_SETTING_BEFORE),
            )

    update_ref_count(1)
    try:
        yield
    finally:
        update_ref_count(-1)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[str]:
    """Yield a new shared scratch directory for temporary tables and discard it on exit."""
    scratch_dir = new_scratch_dir(spark, "workspace")
    try:
        yield scratch_dir
    finally:
        FileSystem(spark, scratch_dir).discard(scratch_dir)


def store(rows: DataFrame, within: str | None = None) -> DataFrame:
    """Materialize ``rows`` as a shared Parquet table, under the ``within`` workspace if given."""
    spark = rows.sparkSession
    path = f"{within}/{uuid.uuid4().hex}" if within else new_scratch_dir(spark, "table")
    with releasing_shuffles(spark):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_stats(
    rows: DataFrame, within: str | None = None
) -> MeasuredDataFrame:
    """Materialize ``rows`` with ``store``, collecting the row count and size during the write."""
    return materialize_and_measure(rows, partial(store, within=within))


def materialize_summary(
    rows: DataFrame, within: str | None = None
) -> MeasuredDataFrame:
    """Materialize with stats in one file per core, for results much smaller than their input."""
    return materialize_with_stats(
        rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism), within
    )


def text_bytes(rows: DataFrame) -> int:
    """Return the uncompressed size of the ``text`` column in bytes."""
    return rows.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]


def compute_num_partitions(
    spark: SparkSession, total_size: int, target_size: int
) -> int:
    """Return the partition count for about ``target_size`` each, with at least one per core."""
    return max(
        math.ceil(total_size / target_size), spark.sparkContext.defaultParallelism
    )


def document_key() -> Column:
    """Return a composite key that distinguishes documents even with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("id"), F.xxhash64("text").alias("digest")
    )


def distinct_documents(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return the ``key`` and ``text`` of each distinct document, and their total text bytes.

    Duplicate rows would all land in one task and cause skew. Texts are only shuffled if
    duplicates exist.
    """
    keyed_df = docs.select(document_key().alias("key"), "text")
    key_counts = keyed_df.groupBy("key", F.octet_length("text").alias("size")).count()
    total_bytes, max_count = (
        key_counts.agg(F.sum("size"), F.max("count")).fillna(0).first()
    )
    return keyed_df.distinct() if max_count > 1 else keyed_df, total_bytes


def join_results(
    rows: DataFrame, key: Column, results: DataFrame, join_fn: Callable | None = None
) -> DataFrame:
    """Left join ``results``, which has at most one row per ``key``, onto ``rows``.

    If many rows may share a key, pass a skew-aware ``join_fn`` such as ``salted_join``.
    """
    result_columns = [name for name in results.columns if name != "key"]
    join_key = "key"
    while join_key in map(str.lower, rows.columns):
        join_key += "_"
    keyed_df = rows.select(*columns_except(rows, result_columns), key.alias(join_key))
    results = results.withColumnRenamed("key", join_key)
    joined_df = (
        join_fn(keyed_df, results, join_key, "left")
        if join_fn
        else keyed_df.join(results, join_key, "left")
    )
    return joined_df.drop(join_key)
