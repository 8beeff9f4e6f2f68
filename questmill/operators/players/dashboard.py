"""Dashboard views, each computed from one save per account.

Progress is computed by joining a save's set bits to the catalog. The cost therefore scales with
the number of set bits, rather than the number of slots times the size of the catalog.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questmill.functions.basics import concat_non_null_arrays, map_of
from questmill.functions.characters import (
    NO_SPELL,
    gauge_percent,
    format_display_name,
    hours_played,
    is_empty_hand,
    split_weapon,
)
from questmill.operators.common.bitmaps import has_bit, explode_set_bits
from questmill.operators.common.joins import balanced_join, skew_join
from questmill.operators.gamedata.entities import FLAGGED_KINDS
from questmill.operators.players.saves import explode_slots, select_displayed_slots

ATTRIBUTES = (
    "vigor",
    "mind",
    "endurance",
    "strength",
    "dexterity",
    "intelligence",
    "faith",
    "arcane",
)
GAUGES = ("hp", "fp", "sp")
EQUIPMENT_FIELDS = ("lefthand", "righthand", "arrows", "bolts", "spells")

# Save columns required to build a player card.
CARD_FIELDS = [
    *("account_id", "version", "slots", "selected_slot", "active", "name", "level"),
    *("seconds_played", "runes", "deaths", "attrs", *GAUGES, "flags"),
]

_SLOT_KEY = ["account_id", "version", "slot"]


def get_flagged_entries(
    slots: DataFrame, keys: Sequence[str], entries: DataFrame
) -> DataFrame:
    """Return the slot's ``keys`` and the entry's columns for each entry whose flag a slot has set."""
    return explode_set_bits(slots, keys, "flags").join(entries, "bit")


def player_cards(saves: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the displayed character's profile, attributes, gauges, and boss and waypoint counts.

    ``saves`` is scanned twice to avoid duplicating the wide card row for every set bit.
    """
    displayed_slots = select_displayed_slots(saves)
    counts = (
        get_flagged_entries(displayed_slots, ["account_id"], entries)
        .groupBy("account_id")
        .agg(
            F.count_if(F.col("kind") == "boss").alias("bosses"),
            F.count_if(F.col("kind") == "waypoint").alias("waypoints"),
        )
    )
    return displayed_slots.join(counts, "account_id", "left").select(
        *_SLOT_KEY,
        "name",
        format_display_name("name", "account_id").alias("handle"),
        "level",
        hours_played("seconds_played").alias("hours"),
        "runes",
        "deaths",
        F.zeroifnull("bosses").alias("bosses"),
        F.zeroifnull("waypoints").alias("waypoints"),
        *(F.get("attrs", i).alias(attribute) for i, attribute in enumerate(ATTRIBUTES)),
        *(column for gauge in GAUGES for column in _gauge_columns(gauge)),
    )


def loadouts(saves: DataFrame, items: DataFrame) -> DataFrame:
    """Return the displayed character's equipment, keeping empty positions for weapons only."""
    equipment_map = map_of({field: field for field in EQUIPMENT_FIELDS})
    is_spell = F.col("holder") == "spells"
    value = F.col("value")
    weapon_id, upgrade = split_weapon(value)
    equipped = (
        select_displayed_slots(saves)
        .select(*_SLOT_KEY, F.explode(equipment_map).alias("holder", "values"))
        .select(*_SLOT_KEY, "holder", F.posexplode("values").alias("position", "value"))
        .filter(value.isNotNull() & ~(is_spell & (value == NO_SPELL)))
        .withColumns(
            {
                "kind": F.when(is_spell, "goods").otherwise("weapon"),
                "item_id": F.when(is_spell, value).otherwise(weapon_id),
                "upgrade_level": F.when(~is_spell, upgrade),
                "is_empty": ~is_spell & is_empty_hand(weapon_id),
            }
        )
    )
    is_empty = F.col("is_empty")
    name = F.coalesce("name", F.col("item_id").cast("string"))
    return equipped.join(items, ["kind", "item_id"], "left").select(
        "account_id",
        "version",
        "holder",
        "position",
        "slot",
        "item_id",
        "upgrade_level",
        "item_type",
        F.when(~is_empty, F.col("icon_id")).alias("icon_id"),
        F.when(is_empty, "").otherwise(name).alias("name"),
        "is_empty",
    )


def get_weapon_bars(saves: DataFrame) -> DataFrame:
    """Return the displayed character's weapon ids by bar: right hand + arrows, left hand + bolts."""

    def build_bar(*fields: str) -> Column:
        return F.transform(
            concat_non_null_arrays(*fields), lambda value: split_weapon(value)[0]
        )

    return select_displayed_slots(saves).select(
        "account_id",
        "slot",
        build_bar("righthand", "arrows").alias("right_bar"),
        build_bar("lefthand", "bolts").alias("left_bar"),
    )


def get_last_waypoints(saves: DataFrame, waypoints: DataFrame) -> DataFrame:
    """Return the waypoint the displayed character last rested at and whether it is unlocked."""
    displayed_slots = select_displayed_slots(saves).select(
        "account_id", "slot", F.col("last_waypoint_id").alias("id"), "flags"
    )
    return displayed_slots.join(waypoints, "id", "left").select(
        "account_id",
        "slot",
        F.col("id").alias("waypoint_id"),
        "name",
        "place_name",
        has_bit("flags", "bit").alias("is_unlocked"),
    )


def progress_by_place(saves: DataFrame, entries: DataFrame) -> DataFrame:
    """Count flagged and total entries per slot, kind and place with at least one flag set."""
    # Wrap the join key in a struct to make the join null-safe.
    keyed_entries = entries.withColumn("place", F.struct("kind", "place_id"))
    place_totals = keyed_entries.groupBy("place").agg(
        F.max("place_name").alias("place_name"), F.count("*").alias("n_total")
    )
    flagged_counts = (
        get_flagged_entries(explode_slots(saves), _SLOT_KEY, entries)
        .groupBy(*_SLOT_KEY, "kind", "place_id")
        .agg(F.count("*").alias("n_set"))
        .withColumn("place", F.struct("kind", "place_id"))
    )
    return skew_join(flagged_counts, place_totals, "place").select(
        *_SLOT_KEY, "kind", "place_id", "place_name", "n_set", "n_total"
    )


def defeated_bosses(saves: DataFrame, bosses: DataFrame) -> DataFrame:
    """Return the bosses that the displayed character has defeated."""
    return get_flagged_entries(select_displayed_slots(saves), _SLOT_KEY, bosses).select(
        "account_id",
        "version",
        F.col("id").alias("boss_id"),
        "slot",
        "eventflag_id",
        F.col("place_id").alias("map_text_id"),
        "name",
        "place_name",
    )


def collect_unlocked_ids(saves: DataFrame, catalog_rows: DataFrame) -> DataFrame:
    """Collect the unlocked ids per slot and kind into a possibly empty array, in catalog order."""
    keys = ["account_id", "slot"]

    def collect_ids(kind: str) -> Column:
        matching_entry = F.when(F.col("kind") == kind, F.struct("data_order", "id"))
        return F.sort_array(F.collect_list(matching_entry))["id"].alias(kind)

    bits = explode_set_bits(explode_slots(saves), keys, "flags", keep=F.lit(True))
    id_lists = (
        bits.join(catalog_rows, "bit", "left")
        .groupBy(*keys)
        .agg(*map(collect_ids, FLAGGED_KINDS))
    )
    ids_by_kind = map_of({kind: kind for kind in FLAGGED_KINDS})
    return id_lists.select(*keys, F.explode(ids_by_kind).alias("kind", "ids"))


def build_waypoint_checklist(saves: DataFrame, waypoints: DataFrame) -> DataFrame:
    """List all waypoints in each area where the displayed character has unlocked at least one.

    ``is_set`` is null for a waypoint whose flag lies beyond the end of the bitmap.
    """
    displayed_slots = select_displayed_slots(saves).withColumn(
        "bitmap_bits", F.col("flags.size") * 8
    )
    visited_areas = (
        get_flagged_entries(displayed_slots, ["account_id", "bitmap_bits"], waypoints)
        .groupBy("account_id", "bitmap_bits", "place_id")
        .agg(F.collect_list("id").alias("unlocked"))
    )
    is_in_bounds = F.col("bit") < F.col("bitmap_bits")
    return balanced_join(visited_areas, waypoints, "place_id", costly=True).select(
        "account_id",
        F.col("id").alias("waypoint_id"),
        F.col("place_id").alias("map_id"),
        F.when(is_in_bounds, F.array_contains("unlocked", F.col("id"))).alias("is_set"),
    )


def _gauge_columns(gauge: str) -> list[Column]:
    current, maximum, base = (F.get(gauge, i) for i in range(3))
    return [
        current.alias(f"{gauge}_current"),
        maximum.alias(f"{gauge}_max"),
        base.alias(f"{gauge}_base"),
        gauge_percent(current, maximum).alias(f"{gauge}_percent"),
    ]
