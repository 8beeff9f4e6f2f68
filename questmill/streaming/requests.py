"""Streaming jobs that turn icon requests into download tasks and demand metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questmill.functions.times import utc_date
from questmill.operators.common.joins import get_pending_rows
from questmill.runtime.measured import materialize_and_measure
from questmill.runtime.scratch import materialize
from questmill.sources.tables import ICON_REQUESTS, Tables
from questmill.sources.versioned_views import VersionedViews
from questmill.streaming.gates import Gate
from questmill.streaming.job import StreamJob

IN_FLIGHT_SECONDS = 60

TASKS_SCHEMA = "request_id bigint, requested_at timestamp, url string, path string"

_DEMAND_KEY_COLUMNS = ["request_date", "icon_id", "path"]
_DEMAND_SCHEMA = """
    request_date date, icon_id bigint, path string, requests bigint, first_requested timestamp,
    last_requested timestamp
"""


class RequestJob(StreamJob):
    """Base class for streaming jobs over icon requests."""

    input_schema = ICON_REQUESTS
    arrival_column = "request_id"


class DownloadQueueJob(RequestJob):
    """Queues a download for each request whose URL is not in flight from an earlier task.

    Dropped requests do not extend the in-flight window. No watermark is used, since it would make
    the result depend on micro-batch boundaries. The state holds the time of each URL's last task.
    """

    name = "stream_dedupe_requests"

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str | None,
        in_flight_seconds: int = IN_FLIGHT_SECONDS,
    ):
        super().__init__(spark, out_dir)
        self._gate = Gate(
            "url", "request_id", "micros", gap=in_flight_seconds * 1_000_000
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        micros = F.unix_micros("requested_at").alias("micros")
        tasks = self._gate.passing(stream.select("request_id", micros, "url", "path"))
        requested_at = F.timestamp_micros("micros").alias("requested_at")
        return tasks.select("request_id", requested_at, "url", "path")

    def apply(self, batch: DataFrame, label: str) -> None:
        self.output.publish(label, tasks=batch)

    def result(self) -> DataFrame:
        return self.output.read("tasks", TASKS_SCHEMA)


class MissingIconDemandJob(RequestJob):
    """Counts requests for paths missing from ``stored_files``, per UTC day and icon.

    Each request is counted once, by event date, however late it arrives. That rules out a
    watermark: the state store keeps the request IDs for deduplication and a running count per day,
    icon and path. Each micro-batch appends the updated counts without reading stored output.

    If the stored paths are small enough to broadcast, their requests are dropped before the
    stateful operators. Otherwise they are dropped after aggregation, when a popular icon has only
    one row per day and cannot skew the join.
    """

    name = "stream_missing_icon_demand"

    def __init__(
        self, spark: SparkSession, out_dir: str | None, stored_files: DataFrame
    ):
        super().__init__(spark, out_dir)
        stored_paths = materialize_and_measure(stored_files.select("path"))
        self._stored_paths = stored_paths.hinted()
        self._drops_early = stored_paths.is_small()
        self.demand = VersionedViews(
            self.output, _DEMAND_KEY_COLUMNS, _DEMAND_SCHEMA, version="requests"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        requests = stream.select("request_id", "requested_at", "icon_id", "path")
        if self._drops_early:
            requests = self._missing(requests)
        deduped = requests.dropDuplicates(["request_id"])
        return (
            deduped.withColumn("request_date", utc_date("requested_at"))
            .groupBy(_DEMAND_KEY_COLUMNS)
            .agg(
                F.count("*").alias("requests"),
                F.min("requested_at").alias("first_requested"),
                F.max("requested_at").alias("last_requested"),
            )
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        self.demand.upsert(
            label, batch if self._drops_early else self._missing(materialize(batch))
        )

    def result(self) -> DataFrame:
        return (
            self.demand.read()
            .groupBy("request_date", "icon_id")
            .agg(
                F.sum("requests").alias("requests"),
                F.min("first_requested").alias("first_requested"),
                F.max("last_requested").alias("last_requested"),
            )
        )

    def _missing(self, df: DataFrame) -> DataFrame:
        return get_pending_rows(df, self._stored_paths, ["path"])


def stream_dedupe_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    waves: int | None = None,
) -> DataFrame:
    """Stream the icon requests into a download queue, dropping those whose URL is in flight."""
    return DownloadQueueJob(spark, out_dir).replay(
        Tables(spark, data_dir).icon_requests, waves
    )


def stream_missing_icon_demand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    waves: int | None = None,
) -> DataFrame:
    """Stream the icon requests into daily counts per missing icon, to prioritize downloads."""
    tables = Tables(spark, data_dir)
    return MissingIconDemandJob(spark, out_dir, tables.stage_files).replay(
        tables.icon_requests, waves
    )
