"""Vectorized hashing and grouping of 64-bit keys."""

from typing import NamedTuple

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Return a well-distributed hash of each ordered pair of unsigned 64-bit integers."""
    mixed = left * _GOLDEN_RATIO
    mixed += right
    mixed ^= mixed >> 30
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of ``length`` elements, indexed by start position."""
    current_length = 1
    while current_length < length:
        step = min(current_length, length - current_length)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_length = current_length + step
    return hashes


def sort_hashes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys in ascending order and the stable permutation that sorts them.

    NumPy's ``sort`` is several times faster than ``argsort``, so the indices are packed into the
    low bits of the keys. A second sort fixes the few keys that differ only in those bits.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys & ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    keys = keys.take(order)
    if (keys[1:] < keys[:-1]).any():
        fixup_order = np.argsort(keys, kind="stable")
        keys = keys.take(fixup_order)
        order = order.take(fixup_order)
    return keys, order


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return is_first


class DistinctKeys(NamedTuple):
    """Sorted distinct keys with first-occurrence and inverse indices, as in ``np.unique``."""

    keys: np.ndarray
    firsts: np.ndarray
    inverse: np.ndarray


def distinct(keys: np.ndarray) -> DistinctKeys:
    """Deduplicate an array of hashes."""
    keys, order = sort_hashes(keys)
    is_first = is_run_start(keys)
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    return DistinctKeys(keys[is_first], order[is_first], inverse)


def group_by_bucket(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group small bucket ids; return the stable sort order, distinct ids and group offsets."""
    buckets = buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
    order = np.argsort(buckets, kind="stable")
    buckets = buckets.take(order)
    starts = np.flatnonzero(is_run_start(buckets))
    return order, buckets[starts].astype(np.int64), np.append(starts, len(buckets))
