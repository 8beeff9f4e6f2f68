"""Streaming jobs that ingest save uploads and track the latest save per account."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questmill.operators.players.saves import (
    SAVE_KEY,
    SAVE_KEY_SCHEMA,
    is_readable,
    slot_count,
)
from questmill.runtime.session import SMALL_BATCH_SETTINGS
from questmill.sources.ledger import Ledger
from questmill.sources.tables import SAVES, Tables
from questmill.sources.versioned_views import VersionedViews
from questmill.streaming.gates import Gate
from questmill.streaming.job import StreamJob

# Accept a readable save only if its version exceeds every earlier version for the account.
NEWER_VERSION_FILTER = Gate("account_id", "upload_id", "version")


class UploadJob(StreamJob):
    """Base class for streaming jobs that consume save uploads."""

    input_schema = SAVES
    arrival_column = "upload_id"
    settings = SMALL_BATCH_SETTINGS


class SaveIngestJob(UploadJob):
    """Appends each upload exactly once: to ``saves`` if readable, otherwise to ``quarantine``."""

    name = "stream_ingest_saves"

    def __init__(self, spark: SparkSession, out_dir: str | None):
        super().__init__(spark, out_dir)
        schemas = {"saves": SAVES, "quarantine": f"{SAVES}, status string"}
        self.uploads = Ledger(self.output, "upload_id", schemas)

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        status = F.when(F.col("file_exists"), "unreadable").otherwise("missing")
        self.uploads.append(
            batch_label,
            saves=batch_df.filter(is_readable()),
            quarantine=batch_df.filter(~is_readable()).withColumn("status", status),
        )

    def result(self) -> DataFrame:
        """Return every upload with its status, slot count and delay from save to arrival."""
        valid_df = self.uploads.read("saves").withColumns(
            {"status": F.lit("ok"), "slots": slot_count()}
        )
        delay = F.when(
            F.col("file_exists"), F.unix_seconds("received_at") - F.col("version")
        )
        return valid_df.unionByName(
            self.uploads.read("quarantine"), allowMissingColumns=True
        ).select(
            "upload_id",
            "account_id",
            "version",
            "file_size",
            "status",
            "slots",
            delay.alias("delay_seconds"),
        )


class LatestSaveJob(UploadJob):
    """Upserts each account's latest readable save and counts its accepted uploads in ``loads``.

    Only accounts with an accepted upload are written, so ``accounts.changes()`` is a change feed.
    """

    name = "stream_latest_save"

    def __init__(self, spark: SparkSession, out_dir: str | None):
        super().__init__(spark, out_dir)
        schema = (
            f"{SAVE_KEY_SCHEMA}, file_size bigint, format_version bigint, loads bigint"
        )
        self.accounts = VersionedViews(self.output, "account_id", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        readable_df = stream_df.filter(is_readable()).select(
            *SAVE_KEY, "file_size", "format_version"
        )
        return NEWER_VERSION_FILTER.last_passing(readable_df).withColumnRenamed(
            "passes", "loads"
        )

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        self.accounts.upsert(batch_label, batch_df)

    def result(self) -> DataFrame:
        return self.accounts.read()


class FreshnessJob(UploadJob):
    """Classifies the save served to each account as ``current``, ``stale`` or ``missing``.

    The state is a streaming aggregate of three maxima per account, which are unaffected by
    duplicate or out-of-order uploads. Each micro-batch appends only the accounts it contains,
    without reading any others.
    """

    name = "stream_freshness"

    def __init__(self, spark: SparkSession, out_dir: str | None):
        super().__init__(spark, out_dir)
        schema = "account_id string, observed_version bigint, served_version bigint, status string"
        self.statuses = VersionedViews(
            self.output, "account_id", f"{schema}, arrivals bigint", version="arrivals"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        observed_version = F.max(F.when(F.col("file_exists"), F.col("version")))
        served_version = F.max(F.when(is_readable(), F.col("version")))
        status = (
            F.when(~F.max_by("file_exists", "upload_id"), "missing")
            .when(served_version == observed_version, "current")
            .otherwise("stale")
        )
        return stream_df.groupBy("account_id").agg(
            observed_version.alias("observed_version"),
            served_version.alias("served_version"),
            status.alias("status"),
            F.count("*").alias("arrivals"),
        )

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        self.statuses.upsert(batch_label, batch_df)

    def result(self) -> DataFrame:
        return self.statuses.read().drop("arrivals")


def stream_ingest_saves(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    num_batches: int | None = None,
) -> DataFrame:
    """Stream the uploads into a snapshot store exactly once, quarantining the unreadable ones."""
    return SaveIngestJob(spark, out_dir).replay(
        Tables(spark, data_dir).saves, num_batches
    )


def stream_latest_save(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    num_batches: int | None = None,
) -> DataFrame:
    """Stream the uploads into a table of each account's latest readable save."""
    return LatestSaveJob(spark, out_dir).replay(
        Tables(spark, data_dir).saves, num_batches
    )


def stream_freshness(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    num_batches: int | None = None,
) -> DataFrame:
    """Stream the uploads into a table showing whether each account is served its latest save."""
    return FreshnessJob(spark, out_dir).replay(
        Tables(spark, data_dir).saves, num_batches
    )
