"""Helpers for running Spark actions concurrently and collecting results with a row limit."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

MAX_CONCURRENT_ACTIONS = 8
MAX_METADATA_ROWS = 100_000


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently so straggler tasks do not leave the cluster idle.

    Waits for all actions to finish, then returns their results or raises the first failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        thread_targets = [
            inheritable_thread_target(spark)(action) for action in actions
        ]
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]


def collect_metadata(
    df: DataFrame, description: str, limit: int = MAX_METADATA_ROWS
) -> list[Row]:
    """Collect metadata used to build a plan, such as field definitions, to the driver.

    Raises ``ValueError`` if there are more than ``limit`` rows.
    """
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit:,} {description}")
    return rows
