"""Aggregate statistics on bosses, weapons and unmapped flags across all current characters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from questmill.functions.basics import concat_non_null_arrays, trunc_div
from questmill.functions.characters import is_empty_hand, level_band, split_weapon
from questmill.functions.flags import FLAGS_PER_BLOCK
from questmill.operators.common.bitmaps import explode_set_bits
from questmill.operators.common.joins import skew_join
from questmill.operators.common.keyed import first_per_key
from questmill.operators.common.ordering import with_preceding_sum
from questmill.operators.common.set_similarity import (
    summarize_sets,
    pack_members,
    jaccard_similarity_join,
)
from questmill.operators.gamedata.entities import filter_by_kind
from questmill.operators.players.dashboard import get_flagged_entries
from questmill.runtime.scratch import materialize


def compute_completion_rates(characters: DataFrame, bosses: DataFrame) -> DataFrame:
    """Compute each boss's completion rate among the characters whose bitmap covers its flag.

    To avoid joining every eligible character to every boss, counts per bitmap length are unioned
    with the bosses' bit positions and sorted descending. A running total then gives the number of
    bitmaps that cover each bit.
    """
    bitmaps = materialize(characters.select("level", "flags"))
    length_counts = (
        bitmaps.groupBy((F.col("flags.size") * 8).alias("bit")).count().dropna()
    )
    combined = bosses.select("id", "bit").unionByName(
        length_counts, allowMissingColumns=True
    )
    eligible_counts = with_preceding_sum(
        combined, [F.desc("bit"), F.asc_nulls_last("id")], "count", "eligible"
    )
    defeat_stats = (
        get_flagged_entries(bitmaps, ["level"], bosses)
        .groupBy("id")
        .agg(F.count("*").alias("defeated"), F.min("level").alias("lowest_level"))
    )
    defeated = F.zeroifnull("defeated")
    return (
        eligible_counts.filter(F.col("id").isNotNull())
        .join(defeat_stats, "id", "left")
        .select(
            F.col("id").alias("boss_id"),
            "eligible",
            defeated.alias("defeated"),
            F.try_divide(defeated, "eligible").alias("rate"),
            "lowest_level",
        )
    )


def get_top_weapons(characters: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` weapons per level band, ranked by how many characters equip them."""
    equipped = concat_non_null_arrays("lefthand", "righthand")
    weapon_id, upgrade = split_weapon("held")
    rank_window = Window.partitionBy("level_band").orderBy(
        F.desc("characters"), "weapon_id"
    )
    return (
        characters.select(
            "account_id",
            "slot",
            level_band("level").alias("level_band"),
            F.explode(equipped).alias("held"),
        )
        .filter(~is_empty_hand(weapon_id))
        .groupBy("account_id", "slot", "level_band", weapon_id.alias("weapon_id"))
        .agg(F.max(upgrade).alias("upgrade"))
        .groupBy("level_band", "weapon_id")
        .agg(F.count("*").alias("characters"), F.avg("upgrade").alias("mean_upgrade"))
        # Spark pushes the row_number limit down into each task, before the window's shuffle.
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top_n)
        .select(
            "level_band",
            "weapon_id",
            (F.col("rank") - 1).alias("position"),
            "characters",
            "mean_upgrade",
        )
    )


def find_unmapped_flags(
    characters: DataFrame, blocks: DataFrame, entities: DataFrame
) -> DataFrame:
    """Return the flags that are set for at least one character but map to no entity."""
    bit_stats = (
        explode_set_bits(characters, ["account_id", "level"], "flags")
        .groupBy("bit")
        .agg(
            F.count("*").alias("characters"),
            F.count_distinct("account_id").alias("accounts"),
            F.min("level").alias("lowest_level"),
        )
    )
    flag_stats = _with_flag_ids(bit_stats, blocks).drop("bit")
    return flag_stats.join(_get_distinct_flag_ids(entities), "flag_id", "left_anti")


def match_flags_to_bosses(
    characters: DataFrame,
    blocks: DataFrame,
    entities: DataFrame,
    min_characters: int,
    min_similarity: float,
) -> DataFrame:
    """Match each unmapped flag to the closest boss flag by Jaccard similarity of character sets.

    Flags with identical character sets are deduplicated before comparison. Otherwise a few edited
    saves with every flag set would pair millions of flags with every boss.
    """
    # Materialize so that the generated ids stay stable across task retries.
    row_id = F.monotonically_increasing_id().alias("number")
    indexed = materialize(characters.select(row_id, "flags"))
    memberships = explode_set_bits(indexed, ["number"], "flags")
    packed_sets = materialize(pack_members(memberships, "bit", "number"))
    flags = materialize(_with_flag_ids(summarize_sets(packed_sets, "bit"), blocks))

    frequent_flags = flags.filter(F.col("set_size") >= min_characters)
    unmapped_flags = frequent_flags.join(
        _get_distinct_flag_ids(entities), "flag_id", "left_anti"
    )
    boss_flags = flags.join(
        _get_distinct_flag_ids(filter_by_kind(entities, "boss")), "flag_id", "left_semi"
    )

    def deduplicate_sets(flag_subset: DataFrame) -> DataFrame:
        return packed_sets.join(
            first_per_key(flag_subset, ["fingerprint"], ["flag_id"]), "bit"
        )

    boss_sets = deduplicate_sets(boss_flags).withColumnRenamed(
        "flag_id", "boss_flag_id"
    )
    matches = jaccard_similarity_join(
        deduplicate_sets(unmapped_flags),
        "fingerprint",
        boss_sets,
        "boss_flag_id",
        min_similarity,
    )
    best_matches = first_per_key(
        matches, ["fingerprint"], [-F.col("similarity"), "boss_flag_id"]
    )
    return skew_join(unmapped_flags, best_matches, "fingerprint", "inner").select(
        "flag_id", "boss_flag_id", F.col("shared").alias("both_set"), "similarity"
    )


def _get_distinct_flag_ids(entities: DataFrame) -> DataFrame:
    return entities.select(F.col("eventflag_id").alias("flag_id")).distinct()


def _with_flag_ids(df: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add the ``flag_id`` of each ``bit``, dropping bits with no matching block."""
    flag_id = F.col("block") * FLAGS_PER_BLOCK + F.col("bit") % FLAGS_PER_BLOCK
    joined = df.join(blocks, trunc_div("bit", FLAGS_PER_BLOCK) == F.col("block_slot"))
    return joined.withColumn("flag_id", flag_id).drop("block", "block_slot")
