"""Test helpers for building input tables and comparing results."""

import io
import tarfile
import uuid
import warnings
import zipfile
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from questmill import duckdb_sql
from questmill.sources import tables
from questmill.sources.outputs import OutputFolder

TABLE_NAMES = [
    name for name, value in vars(tables.Tables).items() if isinstance(value, property)
]
NOON = datetime(2025, 1, 1, 12, tzinfo=UTC)

# Simulate large inputs by disabling shuffle partition coalescing and automatic broadcast joins.
LARGE_DATA_SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def write_tables(folder: Path, **rows: list[dict]) -> str:
    for name in TABLE_NAMES:
        write_rows(
            folder / f"{name}.parquet",
            rows.get(name, []),
            getattr(tables, name.upper()),
        )
    return str(folder)


def write_rows(path: Path, rows: list[dict], schema: str) -> None:
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema))), path
    )


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_stage_rows(files: dict[str, bytes]) -> list[dict]:
    return [
        {"path": path, "modified": NOON, "content": content}
        for path, content in files.items()
    ]


def read_staged_files(data_dir: str) -> dict[str, bytes]:
    return {row["path"]: row["content"] for row in read_rows(data_dir, "stage_files")}


def zip_of(*members: tuple[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for name, content in members:
            archive.writestr(
                name, content, zipfile.ZIP_DEFLATED if content else zipfile.ZIP_STORED
            )
    return buffer.getvalue()


def tar_of(*members: tuple[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as archive:
        for name, content in members:
            info = tarfile.TarInfo(name)
            info.size = len(content)
            archive.addfile(info, io.BytesIO(content))
    return buffer.getvalue()


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Return rows as a multiset, with floats rounded to 12 significant digits and timestamps in UTC."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow().to_pylist()
    return Counter(map(_normalize_value, rows))


def _normalize_value(value):
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float):
        return f"{value:.12g}"
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)[:3]
    missing = list(expected - actual)[:3]
    assert not unexpected and not missing, f"surplus {unexpected}, missing {missing}"


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for name in TABLE_NAMES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def get_reference_rows(data_dir: str, query_name: str) -> list[tuple]:
    return run_sql(data_dir, duckdb_sql.build_query(query_name))[1]


def assert_matches_reference_sql(
    actual: DataFrame, data_dir: str, query_name: str
) -> None:
    columns, rows = run_sql(data_dir, duckdb_sql.build_query(query_name))
    assert actual.columns == columns
    assert_rows_equal(actual, rows)


def get_latest_table_dir(spark, root: str, table_name: str) -> Path:
    return Path(OutputFolder(spark, root).commits[-1].folder(table_name))


def read_published(spark, root: str, table_name: str) -> DataFrame:
    return spark.read.parquet(str(get_latest_table_dir(spark, root, table_name)))


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def iter_plan_nodes(rows: DataFrame) -> Iterator:
    """Execute a query and yield every node of its final physical plan."""
    rows.collect()
    stack = [rows._jdf.queryExecution().executedPlan()]
    while stack:
        yield (node := stack.pop())
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += map(node.children().apply, range(node.children().size()))


def get_shuffle_row_counts(rows: DataFrame) -> list[tuple[str, int]]:
    """Return the output columns and row count of each shuffle in a query."""
    return [
        (
            node.output().toString(),
            node.metrics().apply("shuffleRecordsWritten").value(),
        )
        for node in iter_plan_nodes(rows)
        if node.nodeName() == "Exchange"
    ]


def count_records_read(spark, job_group: str) -> int:
    """Count the records a job group has read from storage, using Spark's input metrics."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty(120_000)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = filter(
        tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
    )
    return sum(
        context.statusStore().lastStageAttempt(stage).inputRecords() for stage in stages
    )


@contextmanager
def counting_records(spark) -> Iterator[Callable[[], int]]:
    """Yield a function that counts the records read by jobs in the ``with`` block."""
    spark.sparkContext.setJobGroup(job_group := uuid.uuid4().hex, "")
    try:
        yield lambda: count_records_read(spark, job_group)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


@contextmanager
def settings(spark, values: dict[str, str]):
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def crash_at_call(monkeypatch, target, name: str, call_number: int) -> None:
    """Patch a function to raise :class:`Stopped` only on the given call (1-based)."""
    original, calls = getattr(target, name), []

    def wrapper(*args, **kwargs):
        calls.append(None)
        if len(calls) == call_number:
            raise Stopped(name)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)
