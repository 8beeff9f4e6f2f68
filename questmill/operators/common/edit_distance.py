"""Fuzzy join that finds every match within an edit distance of two, without a cross join.

Each dictionary string is split into a fixed number of segments. Two edits affect at most two
segments, so any string within that distance matches on all the others. Both sides get blocking
keys built by masking two segments and hashing the rest, and only strings that share a key are
compared. Each key covers most of the string, so common words do not create hot keys, and the
number of keys per string does not grow with its length.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questmill.functions.basics import trunc_div

MAX_DISTANCE = 2
NUM_SEGMENTS = 8

_MASKS = list(combinations(range(NUM_SEGMENTS), 2))

# Possible changes in length, in characters, of the two masked segments after the edits.
_LENGTH_DELTAS = [
    (first, second)
    for first in range(-MAX_DISTANCE, MAX_DISTANCE + 1)
    for second in range(-MAX_DISTANCE, MAX_DISTANCE + 1)
    if abs(first) + abs(second) <= MAX_DISTANCE
]


def fuzzy_join(
    probes: DataFrame,
    probe_col: str,
    entries: DataFrame,
    entry_col: str,
    on: Sequence[str] = (),
) -> DataFrame:
    """Join probes to entries with equal ``on`` columns and a Levenshtein distance of at most two.

    The result has the columns of both sides plus ``distance``, measured in code points. A pair
    appears once per matching mask, so aggregate or deduplicate the result.
    """
    keyed_probes = _with_mask_keys(probes, probe_col, _LENGTH_DELTAS)
    keyed_entries = _with_mask_keys(entries, entry_col, [(0, 0)])
    return (
        keyed_probes.join(keyed_entries.hint("merge"), [*on, "_mask_key"])
        .withColumn("distance", F.levenshtein(probe_col, entry_col, MAX_DISTANCE))
        .filter(F.col("distance") >= 0)
        .drop("_mask_key")
    )


def _with_mask_keys(
    df: DataFrame, text_col: str, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """Emit one row per mask and pair of length deltas, with the unedited entry's blocking key."""
    with_deltas = df.select(
        "*", _explode_pairs(length_deltas, "_grew_first", "_grew_second")
    )
    with_masks = with_deltas.select("*", _explode_pairs(_MASKS, "_first", "_second"))
    first = F.col("_first")
    second = F.col("_second")
    first_delta = F.col("_grew_first")
    total_delta = first_delta + F.col("_grew_second")
    entry_length = F.length(text_col) - total_delta

    def get_offset(segment: Column) -> Column:
        return trunc_div(segment * entry_length.cast("bigint"), NUM_SEGMENTS).cast(
            "int"
        )

    prefix = F.left(text_col, get_offset(first))
    middle = F.substr(
        text_col,
        get_offset(first + 1) + first_delta + 1,
        get_offset(second) - get_offset(first + 1),
    )
    suffix = F.substr(text_col, get_offset(second + 1) + total_delta + 1)
    key = F.xxhash64(entry_length, first, second, prefix, middle, suffix)
    return with_masks.filter(entry_length >= 0).select(
        *df.columns, key.alias("_mask_key")
    )


def _explode_pairs(
    pairs: list[tuple[int, int]], left_col: str, right_col: str
) -> Column:
    left_values, right_values = (F.lit(list(values)) for values in zip(*pairs))
    return F.inline(F.arrays_zip(left_values, right_values)).alias(left_col, right_col)
