"""Player dashboard reports, computed in batch from every account's latest save.

If ``catalog_dir`` is set, a report reads the catalogs that ``build_all_catalogs`` published there.
Otherwise it builds the required catalog data from the input tables.

The displayed slot defaults to the one selected by the uploads. Callers can override it with
``choices_path``: a Parquet table with the columns ``account_id``, ``received_at``, ``upload_id``
and ``selected_slot``.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from questmill.operators.common.bitmaps import get_piece_offsets
from questmill.operators.gamedata.messages import DISPLAY_LANGUAGE
from questmill.operators.players import dashboard, history
from questmill.operators.players.saves import (
    get_saves_by_upload_id,
    get_latest_upload_ids,
    get_latest_saves,
    compute_save_ages,
    summarize_saves,
    apply_slot_choices,
)
from questmill.plans.served_catalogs import get_catalog_provider
from questmill.runtime.actions import run_concurrently
from questmill.runtime.scratch import materialize
from questmill.sources.tables import Tables


def account_summary(
    spark: SparkSession, data_dir: str, choices_path: str | None = None
) -> DataFrame:
    """Summarize the slots of each account's latest save and select the slot to display."""
    return summarize_saves(_load_latest_saves(spark, data_dir, choices_path))


def save_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time since each account's last save, in the largest applicable unit."""
    return compute_save_ages(Tables(spark, data_dir).saves)


def player_card(
    spark: SparkSession,
    data_dir: str,
    catalog_dir: str | None = None,
    choices_path: str | None = None,
) -> DataFrame:
    """Return each account's selected character with its attributes, gauges and progress counts."""
    load_catalog = get_catalog_provider(spark, data_dir, catalog_dir).flag_entries
    saves, entries = _load_latest_saves_and_catalog(
        load_catalog, spark, data_dir, choices_path
    )
    return dashboard.player_cards(
        materialize(saves.select(dashboard.CARD_FIELDS)), entries
    )


def loadout_report(
    spark: SparkSession,
    data_dir: str,
    catalog_dir: str | None = None,
    lang: str = DISPLAY_LANGUAGE,
    choices_path: str | None = None,
) -> DataFrame:
    """List the weapons, ammunition and spells that each selected character has equipped."""
    items = get_catalog_provider(spark, data_dir, catalog_dir).item_entries(lang)
    return dashboard.loadouts(
        _load_latest_saves(spark, data_dir, choices_path), items
    ).drop("version")


def equipped_hands(
    spark: SparkSession, data_dir: str, choices_path: str | None = None
) -> DataFrame:
    """Return each selected character's weapons and ammunition as two dashboard weapon bars."""
    return dashboard.get_weapon_bars(_load_latest_saves(spark, data_dir, choices_path))


def resting_places(
    spark: SparkSession,
    data_dir: str,
    catalog_dir: str | None = None,
    lang: str = DISPLAY_LANGUAGE,
    choices_path: str | None = None,
) -> DataFrame:
    """Return each selected character's last waypoint; a locked one suggests an edited save."""
    provider = get_catalog_provider(spark, data_dir, catalog_dir)
    load_catalog = partial(provider.named_flag_entries, lang, ["waypoint"])
    return dashboard.get_last_waypoints(
        *_load_latest_saves_and_catalog(load_catalog, spark, data_dir, choices_path)
    )


def progress_report(
    spark: SparkSession,
    data_dir: str,
    catalog_dir: str | None = None,
    lang: str = DISPLAY_LANGUAGE,
) -> DataFrame:
    """Count defeated bosses and unlocked waypoints by slot and place."""
    load_catalog = partial(
        get_catalog_provider(spark, data_dir, catalog_dir).named_flag_entries, lang
    )
    saves, entries = _load_latest_saves_and_catalog(load_catalog, spark, data_dir)
    return dashboard.progress_by_place(saves, entries).drop("version")


def defeated_bosses(
    spark: SparkSession,
    data_dir: str,
    catalog_dir: str | None = None,
    lang: str = DISPLAY_LANGUAGE,
    choices_path: str | None = None,
) -> DataFrame:
    """List the bosses that each selected character has defeated, with their names and places."""
    provider = get_catalog_provider(spark, data_dir, catalog_dir)
    load_catalog = partial(provider.named_flag_entries, lang, ["boss"])
    saves, bosses = _load_latest_saves_and_catalog(
        load_catalog, spark, data_dir, choices_path
    )
    return dashboard.defeated_bosses(saves, bosses).drop("version")


def unlocked_ids(
    spark: SparkSession, data_dir: str, catalog_dir: str | None = None
) -> DataFrame:
    """Collect each slot's defeated boss and unlocked waypoint ids into lists in catalog order."""
    load_catalog = get_catalog_provider(spark, data_dir, catalog_dir).flag_rows
    return dashboard.collect_unlocked_ids(
        *_load_latest_saves_and_catalog(load_catalog, spark, data_dir)
    )


def waypoint_checklist(
    spark: SparkSession,
    data_dir: str,
    catalog_dir: str | None = None,
    choices_path: str | None = None,
) -> DataFrame:
    """List the unlocked and remaining waypoints in each area that a player has visited."""
    load_catalog = partial(
        get_catalog_provider(spark, data_dir, catalog_dir).flag_entries, ["waypoint"]
    )
    return dashboard.build_waypoint_checklist(
        *_load_latest_saves_and_catalog(load_catalog, spark, data_dir, choices_path)
    )


def replay_dashboard_views(
    spark: SparkSession, data_dir: str, choices_path: str | None = None
) -> DataFrame:
    """Reconstruct the save and character displayed as of each dashboard refresh.

    A refresh is a timestamp at which an account requested icons. A slot selection stays in effect
    until the next selection, regardless of any saves in between.
    """
    tables = Tables(spark, data_dir)
    choices = spark.read.parquet(choices_path) if choices_path else tables.saves
    return history.get_views_at_refreshes(tables.icon_requests, tables.saves, choices)


def _load_latest_saves(
    spark: SparkSession, data_dir: str, choices_path: str | None = None
) -> DataFrame:
    return _load_and_apply_choices(
        get_latest_saves(Tables(spark, data_dir).saves), choices_path
    )


def _load_latest_saves_and_catalog(
    load_catalog: Callable[[], DataFrame],
    spark: SparkSession,
    data_dir: str,
    choices_path: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Load the latest saves and a catalog, pruning bitmaps to the chunks with its flags."""
    uploads = Tables(spark, data_dir).saves
    latest_upload_ids, entries = run_concurrently(
        spark, lambda: get_latest_upload_ids(uploads), load_catalog
    )
    saves = get_saves_by_upload_id(
        uploads, latest_upload_ids, get_piece_offsets(entries)
    )
    return _load_and_apply_choices(saves, choices_path), entries


def _load_and_apply_choices(saves: DataFrame, choices_path: str | None) -> DataFrame:
    if not choices_path:
        return saves
    return apply_slot_choices(saves, saves.sparkSession.read.parquet(choices_path))
