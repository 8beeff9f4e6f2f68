"""Exact Jaccard similarity join between two collections of very large sets.

Similar sets have similar sizes, so sets are bucketed into size bands and compared only within the
same or adjacent bands. Each band bounds the symmetric difference of two similar sets. Members are
hashed into more parts than that bound, so at least one part must be identical (pigeonhole
principle) and an equi-join on the parts finds every candidate pair. Candidates are then verified
with bit counts over 64-bit words. No set is ever collected in one place.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questmill.runtime.scratch import materialize


def pack_members(
    memberships_df: DataFrame, set_id_col: str, member_col: str
) -> DataFrame:
    """Pack sets into rows of ``set_id_col``, ``word_no`` and ``word``, a bitmap of 64 members.

    ``member_col`` must be a bigint column; denser member ids need fewer words.
    """
    bit_index = F.col(member_col).bitwiseAND(63).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    word_no = F.shiftright(member_col, 6).alias("word_no")
    return memberships_df.groupBy(set_id_col, word_no).agg(
        F.bit_or(bit_mask).alias("word")
    )


def summarize_sets(packed_df: DataFrame, set_id_col: str) -> DataFrame:
    """Compute each packed set's ``set_size`` and a 128-bit ``fingerprint`` shared by equal sets."""
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(seed), "word_no", "word")) for seed in range(2)
    ]
    return packed_df.groupBy(set_id_col).agg(
        F.sum(F.bit_count("word")).alias("set_size"),
        F.array(*hashes).alias("fingerprint"),
    )


def jaccard_similarity_join(
    left_df: DataFrame,
    left_id: str,
    right_df: DataFrame,
    right_id: str,
    threshold: float,
) -> DataFrame:
    """Return all pairs of sets with a Jaccard ``similarity`` of at least ``threshold``.

    Both inputs are packed sets joined to their sizes. ``shared`` is the intersection size.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the similarity threshold must be above 0 and at most 1")
    left_df = _prepare_join_side(left_df, left_id, "left")
    right_df = _prepare_join_side(right_df, right_id, "right")
    pair_cols = [left_id, right_id, "left_size", "right_size"]
    left_parts_df = _hash_set_parts(left_df, left_id, "left", threshold, reach=0)
    right_parts_df = _hash_set_parts(right_df, right_id, "right", threshold, reach=1)
    candidates_df = (
        left_parts_df.join(right_parts_df.hint("merge"), ["band", "part", "members"])
        .filter(F.least(*pair_cols[2:]) / F.greatest(*pair_cols[2:]) >= threshold)
        .select(pair_cols)
        .distinct()
    )
    shared_bit_count = F.bit_count(F.col("left_word").bitwiseAND(F.col("right_word")))
    union_size = F.col("left_size") + F.col("right_size") - F.col("shared")
    return (
        candidates_df.join(left_df.drop("left_size"), left_id)
        .join(right_df.drop("right_size"), [right_id, "word_no"])
        .groupBy(pair_cols)
        .agg(F.sum(shared_bit_count).alias("shared"))
        .select(
            left_id,
            right_id,
            "shared",
            (F.col("shared") / union_size).alias("similarity"),
        )
        .filter(F.col("similarity") >= threshold)
    )


def _prepare_join_side(packed_df: DataFrame, set_id_col: str, side: str) -> DataFrame:
    projected_df = packed_df.select(set_id_col, "word_no", "word", "set_size")
    return materialize(
        projected_df.toDF(set_id_col, "word_no", f"{side}_word", f"{side}_size")
    )


def _hash_set_parts(
    packed_df: DataFrame, set_id_col: str, side: str, threshold: float, reach: int
) -> DataFrame:
    """Hash the ``members`` in each ``part`` of a set, for all bands within ``reach`` of its own."""
    # Slightly wider than the maximum size ratio, so rounding cannot put a pair two bands apart.
    band_width = 1e-6 - math.log(threshold)
    size_col = f"{side}_size"
    base_band = F.floor(F.log(size_col) / band_width)
    bands = F.explode(F.sequence(base_band - reach, base_band + reach)).alias("band")
    size_bound = F.exp((F.col("band") + 1) * band_width) + 1
    max_differences = F.floor(size_bound * (1 - threshold) / threshold)

    bits_df = packed_df.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(63))))
    member_hash = F.xxhash64("word_no", "place").alias("member")
    members_df = bits_df.filter(F.getbit(f"{side}_word", "place") == 1).select(
        "*", member_hash, bands
    )
    part = F.pmod("member", max_differences + 1).alias("part")
    # Include empty parts, since two sets can also match on a part that is empty in both.
    sets_df = packed_df.select(set_id_col, size_col).distinct().select("*", bands)
    all_parts_df = sets_df.select(
        "*", F.explode(F.sequence(F.lit(0), max_differences)), F.lit(0)
    )
    combined_df = members_df.select(set_id_col, size_col, "band", part, "member").union(
        all_parts_df
    )
    return combined_df.groupBy(set_id_col, size_col, "band", "part").agg(
        F.bit_xor("member").alias("members")
    )
