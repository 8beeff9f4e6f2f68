"""Shingle sets, MinHash sketches and task-local similarity comparisons."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from questmill.llm.batches import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from questmill.llm.hashing import combine_hashes, distinct, is_run_start
from questmill.llm.words import split_words

SKETCH_SCHEMA = (
    "n_shingles bigint, digest binary, signature binary, bands array<bigint>"
)
SHINGLE_SET_SCHEMA = "shingles array<bigint>, signature binary"


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH with a configurable near-duplicate threshold and false negative rate.

    A text is represented by its set of ``shingle_words``-word shingles, with A-Z lower-cased; a
    shorter text is a single shingle. Shingles are identified by 64-bit hashes. Two sets are
    near-duplicates if their Jaccard similarity is at least ``percent`` percent.

    The number of bands, each of ``band_rows`` MinHash values, is derived from these settings. A
    pair exactly at the threshold shares no band with probability at most ``miss``, and the same
    bound applies to it failing the signature check.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 6
    miss: float = 1e-7

    def __post_init__(self):
        if min(self.shingle_words, self.band_rows) < 1:
            raise ValueError("shingles need a word and bands need a row")
        if not (0 < self.percent <= 100 and 0 < self.miss < 1):
            raise ValueError(
                "the percentage must be from 1 to 100, and the chance between 0 and 1"
            )

    @cached_property
    def n_bands(self) -> int:
        """The minimum number of bands that keeps the false negative rate within ``miss``."""
        band_miss_prob = 1 - (self.percent / 100) ** self.band_rows
        return math.ceil(math.log(self.miss, band_miss_prob)) if band_miss_prob else 1

    @property
    def n_hashes(self) -> int:
        """The length of a signature."""
        return self.n_bands * self.band_rows

    @cached_property
    def min_agreement(self) -> int:
        """The minimum number of matching signature positions: the binomial ``miss`` quantile."""
        pmf, match_prob = np.ones(1), self.percent / 100
        for _ in range(self.n_hashes):
            pmf = np.convolve(pmf, [1 - match_prob, match_prob])
        return int(np.searchsorted(np.cumsum(pmf), self.miss, "right"))

    def full_set(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Compute the ``SHINGLE_SET_SCHEMA`` columns, with shingles as a sorted list of hashes."""
        shingles, offsets = self._sets(texts)
        return to_list_array(shingles.view(np.int64), offsets), _low_bytes(
            self._minima(shingles, offsets)
        )

    def sketch(self, texts: pa.Array) -> tuple:
        """Compute the ``SKETCH_SCHEMA`` columns. The 128-bit digest uniquely identifies a set.

        Each band is one hash of its full-width MinHash values. The signature keeps the low byte
        of each value; byte collisions can only pass extra candidates to the exact set comparison.
        """
        shingles, offsets = self._sets(texts)
        spans = pairwise(offsets.tolist())
        digests = [xxhash.xxh3_128_digest(shingles[start:end]) for start, end in spans]
        minhashes = self._minima(shingles, offsets)
        bands = np.tile(np.arange(self.n_bands, dtype=np.uint64), (len(texts), 1))
        for row in range(self.band_rows):
            bands = combine_hashes(bands, minhashes[:, row :: self.band_rows])
        bands = to_list_array(
            bands.ravel().view(np.int64), np.arange(len(texts) + 1) * self.n_bands
        )
        return np.diff(offsets), digests, _low_bytes(minhashes), bands

    def agreeing_pairs(self, buckets: pa.Table) -> np.ndarray:
        """Return a 2 x N array of node pairs that share a small bucket and pass the signature check.

        The table must be sorted by bucket. Pairs where both nodes also belong to oversized buckets
        are skipped here and handled with those buckets.
        """
        keys = buckets["bucket"].to_numpy()
        nodes = buckets["node"].to_numpy()
        signatures = self._signatures(buckets)
        in_oversized_bucket = buckets["is_crowded"].to_numpy()
        rows, pairs = np.arange(len(buckets)), []
        for offset in count(1):
            rows = rows[rows + offset < len(keys)]
            rows = rows[keys[rows] == keys[rows + offset]]
            candidates = rows[
                ~(in_oversized_bucket[rows] & in_oversized_bucket[rows + offset])
            ]
            candidates = candidates[
                self._agree(signatures[candidates], signatures[candidates + offset])
            ]
            pairs.append([nodes[candidates], nodes[candidates + offset]])
            if not len(rows):
                return np.hstack(pairs)

    def connect(self, tile: pa.Table) -> np.ndarray:
        """Cluster a tile by exact Jaccard similarity and return a 2 x N array of (id, root id).

        A component's root is its first set. Rows must be sorted by ``side``: side -1 is compared
        with side 1, and side 0 with itself. Sets already in the same component are not compared;
        all sets with ``is_apart`` false start in one component.
        """
        ids, sides, is_isolated = (
            tile[name].to_numpy() for name in ("id", "side", "is_apart")
        )
        initial_roots = np.where(is_isolated, np.arange(len(ids)), is_isolated.argmin())
        roots = initial_roots.copy()
        signatures = self._signatures(tile)
        sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
        vocabulary, _, shingle_ids = distinct(
            pc.list_flatten(tile["shingles"]).to_numpy().view(np.uint64)
        )
        offsets = lengths_to_offsets(sizes)
        in_current_set = np.zeros(len(vocabulary), bool)
        for row in np.flatnonzero(sides[:-1] <= 0):
            candidates = np.flatnonzero((sides >= 0) & (roots != roots[row]))
            candidates = candidates[candidates > row]
            candidates = candidates[
                self._agree(signatures[candidates], signatures[row])
            ]
            if not len(candidates):
                continue
            current_set = shingle_ids[offsets[row] : offsets[row + 1]]
            in_current_set[current_set] = True
            is_shared = in_current_set.take(
                shingle_ids.take(concat_ranges(offsets[candidates], sizes[candidates]))
            )
            in_current_set[current_set] = False
            n_shared = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            matches = candidates[
                100 * n_shared
                >= self.percent * (sizes[row] + sizes[candidates] - n_shared)
            ]
            roots_to_merge = roots[np.append(matches, row)]
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        return np.array([ids, ids[roots]])[:, roots != initial_roots]

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as a flat array with offsets."""
        words = split_words(texts, lower=True)
        counts = np.maximum(words.window_counts(self.shingle_words), words.counts > 0)
        starts = concat_ranges(words.bounds[:-1], counts)
        text_ends = np.repeat(words.bounds[1:], counts)
        word_hashes = words.hashes()
        shingles = word_hashes.take(starts)
        for shift in range(1, self.shingle_words):
            next_hashes = word_hashes.take(starts + shift, mode="clip") * (
                starts + shift < text_ends
            )
            shingles = combine_hashes(shingles, next_hashes)
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first_occurrence = is_run_start(shingles)
        is_first_occurrence[offsets[:-1][counts > 0]] = True
        return (
            shingles[is_first_occurrence],
            lengths_to_offsets(is_first_occurrence)[offsets],
        )

    def _minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each set's MinHash values using hash functions (a * x + b) mod 2**32, a odd."""
        coefficients = combine_hashes(
            np.arange(2 * self.n_hashes, dtype=np.uint64), 1
        ).astype(np.uint32)
        keys = shingles.astype(np.uint32)
        nonempty_sets = np.flatnonzero(np.diff(offsets))
        minhashes = np.zeros((len(offsets) - 1, self.n_hashes), np.uint32)
        hashes = np.empty_like(keys)
        starts = offsets[nonempty_sets]
        for hash_index, (multiplier, increment) in enumerate(
            coefficients.reshape(-1, 2)
        ):
            np.multiply(keys, multiplier | 1, out=hashes)
            hashes += increment
            minhashes[nonempty_sets, hash_index] = np.minimum.reduceat(hashes, starts)
        return minhashes

    def _signatures(self, rows: pa.Table) -> np.ndarray:
        return flatten_bytes(rows["signature"])[0].reshape(-1, self.n_hashes)

    def _agree(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left == right).sum(axis=1, dtype=np.int32) >= self.min_agreement


def _low_bytes(minhashes: np.ndarray) -> pa.Array:
    return to_binary_array(
        minhashes.astype(np.uint8).ravel(),
        np.arange(len(minhashes) + 1) * minhashes.shape[1],
    )
