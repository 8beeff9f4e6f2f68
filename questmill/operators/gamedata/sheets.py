"""Build sheets: entity rows with their names in every language, used as input to the catalogs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questmill.operators.common.joins import balanced_join, union_all
from questmill.operators.common.keyed import last_per_key
from questmill.operators.gamedata.entities import (
    ITEM_KINDS,
    LINKS,
    filter_by_kind,
    with_map_cell,
)
from questmill.operators.gamedata.matching import CHARACTER_TAG, PLACE_TAG
from questmill.operators.gamedata.messages import localize, get_language_columns


def waypoints(entities: DataFrame) -> DataFrame:
    """Return the waypoint rows, with their area id as ``map_id``."""
    return filter_by_kind(entities, "waypoint").select(
        "row_no", "id", F.col("parent_id").alias("map_id"), "eventflag_id", "text_id"
    )


def waypoint_sheet(entities: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each waypoint with its localized waypoint and area names.

    If an id matches several areas or message files, use the last and flag the row ``ambiguous``.
    """
    deduped_areas = last_per_key(
        filter_by_kind(entities, "area"), ["id"], ["row_no"], count_as="area_rows"
    )
    areas = deduped_areas.select(
        F.col("id").alias("map_id"), F.col("text_id").alias("map_text_id"), "area_rows"
    )
    named_areas = localize(
        areas, messages, "map_text_id", "MenuText", "mapname", files="last"
    )
    named_waypoints = localize(
        waypoints(entities), messages, "text_id", PLACE_TAG, "name", files="last"
    )
    max_matches = F.zeroifnull(F.greatest("area_rows", "name_files", "mapname_files"))
    return balanced_join(
        named_waypoints, named_areas, "map_id", "left", costly=True
    ).select(
        "row_no",
        "id",
        "map_id",
        "eventflag_id",
        "text_id",
        "map_text_id",
        *get_language_columns("name"),
        *get_language_columns("mapname"),
        (max_matches > 1).alias("ambiguous"),
    )


def boss_sheet(bosses: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each boss with its localized names. The English name falls back to its label."""
    with_names = localize(
        bosses, messages, "npc_text_id", CHARACTER_TAG, "name", files="first"
    )
    with_map_names = localize(
        with_names, messages, "map_text_id", PLACE_TAG, "mapname", files="first"
    )
    return (
        with_map_cell(with_map_names)
        .withColumn("name_engus", F.coalesce("name_engus", "character_label"))
        .select(
            "row_no",
            "id",
            "eventflag_id",
            "map_cell",
            "pos_x",
            "pos_y",
            "pos_z",
            "map_text_id",
            "npc_text_id",
            *get_language_columns("name"),
            *get_language_columns("mapname"),
        )
    )


def join_item_names(
    entities: DataFrame, messages: DataFrame, kinds: Sequence[str] = ITEM_KINDS
) -> DataFrame:
    """Left join weapons and goods to their names, one row per item and matching message file."""
    named_items = union_all(
        localize(
            filter_by_kind(entities, kind), messages, "id", LINKS[kind]["id"], "name"
        )
        for kind in kinds
    )
    return named_items.select(
        "row_no",
        F.col("name_file").alias("file_name"),
        "kind",
        "id",
        "icon_id",
        "type_code",
        F.col("name_dlc").alias("dlc"),
        *get_language_columns("name"),
    )


def item_sheet(items: DataFrame, icons: DataFrame) -> DataFrame:
    """Add ``icon_path`` to named items by looking up their ``icon_id`` in ``icons``."""
    paths = icons.select("icon_id", F.col("path").alias("icon_path"))
    with_paths = balanced_join(items, paths, "icon_id", "left", costly=True)
    return with_paths.select(*items.columns, "icon_path")
