"""Entity tables: flag addresses, location hierarchy, and key and referential integrity audits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questmill.functions.flags import bit_byte_offset, bit_mask, flag_bit, flag_block
from questmill.functions.labels import map_cell_key
from questmill.operators.common.audits import compute_key_counts
from questmill.operators.common.iteration import follow_pointers
from questmill.operators.common.joins import balanced_join, skew_join, union_all
from questmill.operators.common.keyed import first_per_key
from questmill.operators.common.ordering import with_row_index
from questmill.operators.gamedata.messages import (
    pivot_languages,
    localize,
    filter_by_tags,
)

# Kinds whose progress a save records in an event flag, and kinds that a character can carry.
FLAGGED_KINDS = ("waypoint", "boss")
ITEM_KINDS = ("weapon", "goods")

_BLOCK_MAP = "flag_blocks"

# Foreign key columns per kind and their targets: another kind, a message tag or the block map.
LINKS = {
    "waypoint": {
        "parent_id": "area",
        "text_id": "PlaceName",
        "eventflag_id": _BLOCK_MAP,
    },
    "sign": {"parent_id": "area", "text_id": "PlaceName"},
    "area": {"parent_id": "tab", "text_id": "MenuText"},
    "tab": {"text_id": "MenuText"},
    "boss": {"eventflag_id": _BLOCK_MAP},
    "weapon": {"id": "WeaponName"},
    "goods": {"id": "GoodsName"},
}


def filter_by_kind(entities_df: DataFrame, *kinds: str) -> DataFrame:
    """Return the rows of the given kinds."""
    return entities_df.filter(F.col("kind").isin(*kinds))


def with_map_cell(entities_df: DataFrame) -> DataFrame:
    """Add ``map_cell``, the key of the cell containing each entity."""
    return entities_df.withColumn(
        "map_cell", map_cell_key("area_no", "grid_x", "grid_z")
    )


def with_flag_addresses(df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Add the ``block``, ``bit``, ``byte_offset`` and ``bit_mask`` of ``eventflag_id``.

    Rows whose flag has no matching block are dropped, since their state cannot be read from a save.
    """
    return (
        df.withColumn("block", flag_block("eventflag_id"))
        .join(blocks_df, "block")
        .withColumn("bit", flag_bit("eventflag_id", "block_slot"))
        .withColumns(
            {"byte_offset": bit_byte_offset("bit"), "bit_mask": bit_mask("bit")}
        )
        .drop("block_slot")
    )


def build_location_hierarchy(
    locations_df: DataFrame, entities_df: DataFrame, messages_df: DataFrame, lang: str
) -> DataFrame:
    """Join named waypoints or signs to their area and tab, with a name in ``lang`` at each level.

    Every match is kept, so duplicate ids and add-on texts produce additional rows.
    """
    areas_df = filter_by_kind(entities_df, "area").select(
        F.col("id").alias("area_id"),
        F.col("parent_id").alias("tab_id"),
        F.col("text_id").alias("area_text_id"),
    )
    tabs_df = filter_by_kind(entities_df, "tab").select(
        F.col("id").alias("tab_id"), "is_dlc", F.col("text_id").alias("tab_text_id")
    )
    localized_tabs_df = localize(tabs_df, messages_df, "tab_text_id", "MenuText", "tab")
    localized_areas_df = localize(
        areas_df, messages_df, "area_text_id", "MenuText", "area"
    )
    places_df = (
        with_map_cell(locations_df)
        .drop("is_dlc")
        .withColumnRenamed("parent_id", "area_id")
    )
    ancestors_df = localized_areas_df.join(localized_tabs_df, "tab_id", "left").select(
        "area_id",
        F.col(f"area_{lang}").alias("area_name"),
        "tab_id",
        "is_dlc",
        F.col(f"tab_{lang}").alias("tab_name"),
    )
    localized_places_df = localize(
        places_df, messages_df, "text_id", "PlaceName", "name"
    ).select(
        "row_no",
        "kind",
        "id",
        "row_name",
        "match_area_id",
        "area_id",
        "map_cell",
        F.col(f"name_{lang}").alias("name"),
    )
    joined_df = balanced_join(
        localized_places_df, ancestors_df, "area_id", "left", costly=True
    )
    return joined_df.select(
        *localized_places_df.columns, *ancestors_df.drop("area_id").columns
    )


def count_areas_per_cell(locations_df: DataFrame) -> DataFrame:
    """Count the distinct areas of the locations in each map cell; a null area counts as one."""
    cell_areas_df = (
        with_map_cell(locations_df).select("map_cell", "parent_id").distinct()
    )
    counts_df = cell_areas_df.groupBy("map_cell").agg(F.count("*").alias("areas"))
    indexed_df = with_row_index(counts_df, ["areas", F.asc_nulls_last("map_cell")])
    return indexed_df.select("position", "map_cell", "areas")


def find_redirects(bosses: DataFrame) -> DataFrame:
    """Left-join labelled bosses whose flag differs from their id to the rows it references."""
    targets_df = bosses.select(
        F.col("id").alias("eventflag_id"),
        F.col("row_no").alias("target_row_no"),
        F.col("label").alias("target_label"),
    )
    return (
        bosses.filter(F.col("eventflag_id") != F.col("id"))
        .join(targets_df, "eventflag_id", "left")
        .select(
            "row_no", "target_row_no", "id", "eventflag_id", "label", "target_label"
        )
    )


def resolve_redirect_chains(bosses: DataFrame) -> DataFrame:
    """Resolve each boss id to the end of its redirect chain, using the first row per id."""
    deduplicated_df = first_per_key(bosses, ["id"], ["row_no"])
    pointers_df = deduplicated_df.select(
        "id", F.nullif("eventflag_id", "id").alias("next_id")
    )
    return follow_pointers(pointers_df, "id", "next_id").withColumnRenamed(
        "final", "final_id"
    )


def audit_keys(entities_df: DataFrame) -> DataFrame:
    """Report the uniqueness of ids per kind, and of event flags for the ``FLAGGED_KINDS``."""
    keys_df = entities_df.unpivot("kind", ["id", "eventflag_id"], "key_name", "key")
    audited_df = keys_df.filter(
        (F.col("key_name") == "id") | F.col("kind").isin(*FLAGGED_KINDS)
    )
    return compute_key_counts(audited_df, "key", by=["kind", "key_name"])


def audit_links(
    entities_df: DataFrame, messages_df: DataFrame, blocks_df: DataFrame
) -> DataFrame:
    """Find foreign keys in ``LINKS`` that do not match exactly one row, and count ``matches``."""
    targets = {target for links in LINKS.values() for target in links.values()}
    kinds = sorted(targets & LINKS.keys())
    tags = sorted(targets - LINKS.keys() - {_BLOCK_MAP})
    target_key_dfs = (
        filter_by_kind(entities_df, *kinds).select("kind", "id"),
        pivot_languages(filter_by_tags(messages_df, *tags)).select("tag", "id"),
        blocks_df.select(F.lit(_BLOCK_MAP), "block"),
    )
    counts_df = (
        union_all(df.toDF("target", "key") for df in target_key_dfs)
        .groupBy("target", "key")
        .agg(F.count("*").alias("matches"))
    )
    return (
        skew_join(_explode_links(entities_df), counts_df, ["target", "key"])
        .select(
            "row_no",
            "column_name",
            "kind",
            "value",
            F.zeroifnull("matches").alias("matches"),
        )
        .filter(F.col("matches") != 1)
    )


def _explode_links(entities_df: DataFrame) -> DataFrame:
    """Return one row per non-null foreign key, with its ``target`` and lookup ``key``."""
    link_structs = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(target).alias("target"),
            F.when(F.col("kind") == kind, F.col(column)).alias("value"),
        )
        for kind, columns in LINKS.items()
        for column, target in columns.items()
    ]
    join_key = F.when(F.col("target") == _BLOCK_MAP, flag_block("value")).otherwise(
        F.col("value")
    )
    links_df = entities_df.select("row_no", "kind", F.inline(F.array(*link_structs)))
    return links_df.filter(F.col("value").isNotNull()).withColumn("key", join_key)
