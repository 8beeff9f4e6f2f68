"""Runs a streaming job, selected by name, on a landing directory."""

from pyspark.sql import DataFrame, SparkSession

from questmill.operators.gamedata.messages import DISPLAY_LANGUAGE
from questmill.plans.served_catalogs import get_catalog_provider
from questmill.sources.tables import Tables
from questmill.streaming.job import MAX_BATCH_BYTES
from questmill.streaming.progress import (
    DashboardRefreshJob,
    NewUnlocksJob,
    SaveFileWatchJob,
)
from questmill.streaming.requests import DownloadQueueJob, MissingIconDemandJob
from questmill.streaming.uploads import FreshnessJob, LatestSaveJob, SaveIngestJob


def follow(
    spark: SparkSession,
    data_dir: str,
    stream: str,
    landing_dir: str,
    out_dir: str,
    interval: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
    catalog_dir: str | None = None,
    lang: str = DISPLAY_LANGUAGE,
    compact: bool = False,
) -> DataFrame:
    """Run the named streaming job on the files arriving in a landing directory.

    With an ``interval``, the job runs until stopped. Otherwise it processes the available files and
    returns its stored output. The input tables only supply the catalogs and the staged files.
    With ``compact``, the output of earlier runs is first compacted to the current rows.
    """
    catalogs = get_catalog_provider(spark, data_dir, catalog_dir)
    tables = Tables(spark, data_dir)
    job_factories = {
        SaveIngestJob.name: lambda: SaveIngestJob(spark, out_dir),
        LatestSaveJob.name: lambda: LatestSaveJob(spark, out_dir),
        FreshnessJob.name: lambda: FreshnessJob(spark, out_dir),
        DashboardRefreshJob.name: lambda: DashboardRefreshJob(
            spark, out_dir, catalogs, lang
        ),
        SaveFileWatchJob.name: lambda: SaveFileWatchJob(spark, out_dir, catalogs, lang),
        NewUnlocksJob.name: lambda: NewUnlocksJob(spark, out_dir, catalogs),
        DownloadQueueJob.name: lambda: DownloadQueueJob(spark, out_dir),
        MissingIconDemandJob.name: lambda: MissingIconDemandJob(
            spark, out_dir, tables.stage_files
        ),
    }
    if stream not in job_factories:
        raise ValueError(
            f"unknown stream {stream!r}; choose from {', '.join(job_factories)}"
        )
    job = job_factories[stream]()
    if compact:
        job.compact()
    job.start(landing_dir, interval, max_batch_bytes).awaitTermination()
    return job.result()
