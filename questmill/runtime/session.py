"""Recommended Spark settings and session helpers.

These settings do not affect results: every job also runs in a caller-provided session.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A save can hold ten bitmaps of over 1 MB; a batch of 4,096 rows would exhaust task memory.
    "spark.sql.parquet.columnarReaderBatchSize": "32",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# For jobs that copy entire saves: read small batches and check Parquet page size more often.
SMALL_BATCH_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "32",
    "parquet.page.size.row.check.min": "8",
    "parquet.page.size.row.check.max": "32",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("questmill")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def clone_session(spark: SparkSession, defaults: Mapping[str, str]) -> SparkSession:
    """Create a new session with the settings of ``spark``, using ``defaults`` for unset keys."""
    session = spark.newSession()
    for key, value in {
        **defaults,
        **spark.conf.getAll,
    }.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


@contextmanager
def using_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that the session has not set."""
    unset_keys = defaults.keys() - spark.conf.getAll.keys()
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
