"""Streaming jobs that refresh dashboards and emit unlock events as saves arrive."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questmill.operators.common.bitmaps import get_piece_offsets, explode_set_bits
from questmill.operators.gamedata.entities import filter_by_kind
from questmill.operators.gamedata.messages import DISPLAY_LANGUAGE
from questmill.operators.players import dashboard
from questmill.operators.players.save_files import parse_saves
from questmill.operators.players.saves import (
    SAVE_KEY,
    SAVE_KEY_SCHEMA,
    get_saves_by_upload_id,
    is_readable,
    get_readable_saves,
    explode_slot_numbers,
)
from questmill.plans.served_catalogs import CatalogProvider, get_catalog_provider
from questmill.runtime.actions import run_concurrently
from questmill.runtime.measured import MeasuredDataFrame, materialize_and_measure
from questmill.runtime.scratch import materialize
from questmill.runtime.session import SMALL_BATCH_SETTINGS
from questmill.sources.outputs import OutputFolder, create_empty_df, get_schema_string
from questmill.sources.save_store import SaveStore
from questmill.sources.tables import SAVE_FILES, SAVES, Tables
from questmill.sources.versioned_views import VersionedViews
from questmill.streaming.gates import LARGE_PAYLOAD_SETTINGS
from questmill.streaming.job import StreamJob, landed_file
from questmill.streaming.uploads import NEWER_VERSION_FILTER, UploadJob

UNLOCKS_SCHEMA = "upload_id bigint, slot int, kind string, id bigint, account_id string, version bigint"


class DashboardStore(VersionedViews):
    """Stores the key of each account's current save and the selected dashboard views.

    The available views are ``profile``, ``loadout``, ``bosses`` and ``progress``.
    """

    def __init__(
        self,
        output: OutputFolder,
        catalogs: CatalogProvider,
        lang: str,
        views: Sequence[str],
    ):
        flags, items = run_concurrently(
            output.spark,
            lambda: catalogs.named_flag_entries(lang),
            lambda: catalogs.item_entries(lang),
        )
        builders = {
            "profile": partial(dashboard.player_cards, entries=flags),
            "loadout": partial(dashboard.loadouts, items=items),
            "bosses": partial(
                dashboard.defeated_bosses, bosses=filter_by_kind(flags, "boss")
            ),
            "progress": partial(dashboard.progress_by_place, entries=flags),
        }
        self._makers = {name: builders[name] for name in views}
        self._pieces = get_piece_offsets(flags)
        empty_saves = get_readable_saves(
            create_empty_df(output.spark, SAVES), pieces=[]
        )
        schemas = {
            name: get_schema_string(build(empty_saves))
            for name, build in self._makers.items()
        }
        super().__init__(
            output, "account_id", f"{SAVE_KEY_SCHEMA}, loads bigint", schemas
        )

    def refresh(
        self, label: str, accepted: MeasuredDataFrame, uploads: DataFrame
    ) -> None:
        """Compute and upsert the views for the ``accepted`` uploads (one upload per account)."""
        saves = materialize(get_saves_by_upload_id(uploads, accepted, self._pieces))
        updates = accepted.rows.select(*SAVE_KEY, F.col("passes").alias("loads"))
        self.upsert(
            label,
            updates,
            **{name: build(saves) for name, build in self._makers.items()},
        )

    def summary(self, profile_columns: Sequence[str], **view_aggs: Column) -> DataFrame:
        """Return one row per account with ``profile_columns`` and the given per-view aggregates."""
        agg_dfs = [
            self.view(name).groupBy("account_id").agg(view_aggs[name])
            for name in view_aggs
        ]
        summary = self.read()
        for view_df in (
            self.view("profile").select("account_id", *profile_columns),
            *agg_dfs,
        ):
            summary = summary.join(view_df, "account_id", "left")
        return summary


class DashboardRefreshJob(UploadJob):
    """Maintains versioned ``profile``, ``loadout`` and ``progress`` views for each account.

    Only upload keys go through the stateful filter. For accounts whose version increased, the
    latest save is then read from its source file; no other saves are decoded.
    """

    name = "stream_refresh_dashboard"

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str | None,
        catalogs: CatalogProvider,
        lang: str,
    ):
        super().__init__(spark, out_dir)
        self.accounts = DashboardStore(
            self.output, catalogs, lang, ["profile", "loadout", "progress"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        upload_keys = stream.filter(is_readable()).select(*SAVE_KEY, landed_file())
        return NEWER_VERSION_FILTER.last_passing(upload_keys)

    def apply(self, batch: DataFrame, label: str) -> None:
        if (accepted := materialize_and_measure(batch)).count:
            self.accounts.refresh(label, accepted, self.read_landed(accepted.rows))

    def result(self) -> DataFrame:
        """Return one row per account summarizing its stored views."""
        summary = self.accounts.summary(
            ["slot", "handle", "level", "bosses", "waypoints"],
            loadout=F.count_if(~F.col("is_empty")).alias("equipped"),
            progress=F.count("*").alias("places"),
        )
        return summary.drop("loads").fillna(0, ["equipped", "places"])


class SaveFileWatchJob(StreamJob):
    """Parses incoming raw save files and maintains all four views of each account's latest save.

    Every file is written to ``files``, a :class:`SaveStore` in the ``parsed`` subdirectory. Files
    that are unreadable or not newer than the current version leave the views unchanged.
    """

    name = "watch_save_files"
    input_schema = SAVE_FILES
    arrival_column = "file_id"
    settings = SMALL_BATCH_SETTINGS

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str | None,
        catalogs: CatalogProvider,
        lang: str,
    ):
        super().__init__(spark, out_dir)
        self.files = SaveStore(self.output.child("parsed"))
        views = ["profile", "loadout", "bosses", "progress"]
        self.accounts = DashboardStore(self.output, catalogs, lang, views)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Union all parsed files with each account's last accepted save key and its ``passes``."""
        parsed = parse_saves(stream)
        readable = parsed.filter(F.col("problem").isNull()).select(SAVE_KEY)
        return parsed.unionByName(
            NEWER_VERSION_FILTER.last_passing(readable), allowMissingColumns=True
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        df = materialize(batch)
        is_file = F.col("passes").isNull()
        # Write the files first, since committing the views marks the batch as processed.
        self.files.add(label, df.filter(is_file))
        if (
            accepted := materialize_and_measure(
                df.filter(~is_file).select(*SAVE_KEY, "passes")
            )
        ).count:
            self.accounts.refresh(label, accepted, df.filter(is_file))

    def result(self) -> DataFrame:
        """Return one row per account summarizing its stored views."""
        item = F.when(~F.col("is_empty"), F.struct("holder", "position", "name"))
        summary = self.accounts.summary(
            [
                "slot",
                "handle",
                "level",
                "hours",
                "runes",
                "deaths",
                "bosses",
                "waypoints",
            ],
            loadout=F.sort_array(F.collect_list(item))["name"].alias("equipment"),
            bosses=F.sort_array(F.collect_list("boss_id")).alias("boss_ids"),
            progress=F.count("*").alias("places"),
        )
        array_columns = {
            name: F.coalesce(name, F.array()) for name in ("equipment", "boss_ids")
        }
        filled = summary.withColumns(array_columns).fillna(0, ["places"])
        return filled.withColumnRenamed("upload_id", "file_id")


class NewUnlocksJob(UploadJob):
    """Appends an event for each boss or waypoint flag newly set since the previous accepted save.

    The state holds the sparse bitmaps of each account's last accepted save. They include flags not
    yet in any catalog, so a later catalog update does not cause those to be reported as new.
    """

    name = "stream_new_unlocks"
    rows_per_wave = 500_000
    settings = {**UploadJob.settings, **LARGE_PAYLOAD_SETTINGS}

    def __init__(
        self, spark: SparkSession, out_dir: str | None, catalogs: CatalogProvider
    ):
        super().__init__(spark, out_dir)
        self._flags = catalogs.flag_entries()

    def prepare(self, stream: DataFrame) -> DataFrame:
        return NEWER_VERSION_FILTER.steps(
            get_readable_saves(stream).select(*SAVE_KEY, "slots", "flags")
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        keys = [*SAVE_KEY, "slot"]
        slots = batch.select(
            "*", explode_slot_numbers(F.least("slots", "previous.slots"))
        )
        bitmaps = slots.selectExpr(
            *keys, "flags[slot] AS now", "previous.flags[slot] AS before"
        )
        # Materialize first: an empty catalog would short-circuit the join without advancing state.
        new_bits = materialize(
            explode_set_bits(bitmaps.dropna(), keys, "now", unless="before")
        )
        unlocks = new_bits.join(self._flags, "bit").select(*keys, "kind", "id")
        self.output.publish(label, unlocks=unlocks)

    def result(self) -> DataFrame:
        return self.output.read("unlocks", UNLOCKS_SCHEMA)


def stream_refresh_dashboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    waves: int | None = None,
    catalog_dir: str | None = None,
    lang: str = DISPLAY_LANGUAGE,
) -> DataFrame:
    """Stream the uploads into stored dashboard views, refreshed whenever a save changes."""
    job = DashboardRefreshJob(
        spark, out_dir, get_catalog_provider(spark, data_dir, catalog_dir), lang
    )
    return job.replay(Tables(spark, data_dir).saves, waves)


def watch_save_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    waves: int | None = None,
    catalog_dir: str | None = None,
    lang: str = DISPLAY_LANGUAGE,
) -> DataFrame:
    """Stream raw save files end to end into parsed saves and per-account dashboard views."""
    job = SaveFileWatchJob(
        spark, out_dir, get_catalog_provider(spark, data_dir, catalog_dir), lang
    )
    return job.replay(Tables(spark, data_dir).save_files, waves)


def stream_new_unlocks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    waves: int | None = None,
    catalog_dir: str | None = None,
) -> DataFrame:
    """Stream the uploads and emit an event for each newly defeated boss or unlocked waypoint."""
    job = NewUnlocksJob(
        spark, out_dir, get_catalog_provider(spark, data_dir, catalog_dir)
    )
    return job.replay(Tables(spark, data_dir).saves, waves)
