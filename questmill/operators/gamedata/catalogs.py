"""Catalogs: sheet rows that are valid for display to players, in a common schema for all kinds.

A catalog's *data rows* are ordered by ``data_order`` and may have duplicate ids. Its *entries* are
the deduplicated view: the last data row per id. All have a ``name_<language>``. Waypoints and
bosses add a flag address, a ``place_id`` and a ``mapname_<language>``; items add an ``item_type``.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questmill.functions.basics import label_at, map_of
from questmill.operators.common.keyed import first_per_key, last_per_key
from questmill.operators.gamedata.entities import filter_by_kind, with_flag_addresses
from questmill.operators.gamedata.messages import (
    LANGUAGES,
    PLACEHOLDERS,
    get_language_columns,
)

# Goods type names, indexed by type code.
GOODS_TYPES = (
    "Normal",
    "KeyItem",
    "Crafting",
    "Remembrance",
    "None4",
    "Sorcery",
    "None6",
    "Spirit",
    "NamedSpirit",
    "Wondrous",
    "Tear",
    "Container",
    "Info",
    "None13",
    "Reinforcement",
    "GreatRune",
    "Incantation",
    "SorceryBuff",
    "IncantationBuff",
)


class TextMap(NamedTuple):
    """A mapping from the ``key`` column to the ``<prefix>_<language>`` text columns."""

    name: str
    key: str
    prefix: str


TEXT_MAPS = (TextMap("name", "id", "name"), TextMap("map_name", "place_id", "mapname"))


def build_waypoint_rows(sheet_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Build data rows for waypoints that have an area and a flag addressable in a save file."""
    waypoints_df = sheet_df.filter(F.col("map_id") > 0).withColumnRenamed(
        "map_id", "place_id"
    )
    return _with_catalog_columns(
        with_flag_addresses(waypoints_df, blocks_df), "waypoint", F.col("row_no")
    )


def build_boss_rows(sheet_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Build one data row per fight: the first named boss per flag addressable in a save file."""
    named_df = sheet_df.filter(F.col("name_engus").isNotNull()).withColumnRenamed(
        "map_text_id", "place_id"
    )
    fights_df = first_per_key(named_df, ["eventflag_id"], ["row_no"])
    return _with_catalog_columns(
        with_flag_addresses(fights_df, blocks_df), "boss", F.col("row_no")
    )


def build_weapon_rows(sheet_df: DataFrame) -> DataFrame:
    """Build data rows for named, non-placeholder weapons, with the type code as ``item_type``."""
    return _filter_valid_items(sheet_df, "weapon").withColumnRenamed(
        "type_code", "item_type"
    )


def build_goods_rows(
    sheet_df: DataFrame, keep_unknown_types: bool = False
) -> DataFrame:
    """Build data rows for named, non-placeholder goods, with the type name as ``item_type``."""
    goods_df = _filter_valid_items(sheet_df, "goods").withColumn(
        "item_type", label_at("type_code", GOODS_TYPES)
    )
    return goods_df.filter(F.col("item_type").isNotNull() | keep_unknown_types).drop(
        "type_code"
    )


def entries(catalog_df: DataFrame) -> DataFrame:
    """Deduplicate to the last data row per kind and id, with the row count as ``copies``."""
    return last_per_key(catalog_df, ["kind", "id"], ["data_order"], count_as="copies")


def get_text_maps(catalog_df: DataFrame) -> list[TextMap]:
    """Return the ``TEXT_MAPS`` whose key column is present in the catalog."""
    return [text_map for text_map in TEXT_MAPS if text_map.key in catalog_df.columns]


def build_text_lookup(catalog_df: DataFrame) -> DataFrame:
    """Unpivot a catalog's text maps to ``kind``, ``lang``, ``text_map``, ``id`` and ``text``."""
    map_structs = [
        F.struct(
            F.lit(name).alias("text_map"),
            F.col(key).alias("id"),
            map_of(dict(zip(LANGUAGES, get_language_columns(prefix)))).alias("texts"),
        )
        for name, key, prefix in get_text_maps(catalog_df)
    ]
    exploded_df = catalog_df.select(
        "kind", "data_order", F.inline(F.array(*map_structs))
    ).dropna(subset="id")
    return (
        last_per_key(exploded_df, ["kind", "text_map", "id"], ["data_order"])
        .select("*", F.explode("texts").alias("lang", "text"))
        .select("kind", "lang", "text_map", "id", "text")
    )


def _filter_valid_items(sheet_df: DataFrame, kind: str) -> DataFrame:
    valid_df = filter_by_kind(sheet_df, kind).filter(
        ~F.col("name_engus").isin(*PLACEHOLDERS)
    )
    return _with_catalog_columns(valid_df, kind, F.struct("row_no", "file_name"))


def _with_catalog_columns(df: DataFrame, kind: str, sort_key: Column) -> DataFrame:
    return df.withColumns({"kind": F.lit(kind), "data_order": sort_key})
