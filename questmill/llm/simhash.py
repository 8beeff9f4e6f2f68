"""Near-duplicate detection using a self-join of SimHash fingerprints over a binary trie.

The join traverses pairs of trie nodes at the same depth, tracking the bits in which their prefixes
differ. A pair that exceeds the maximum Hamming distance is pruned along with its subtrees. Spark
expands the top of the trie until every pair fits in one task, and tasks traverse the rest locally.
Exact duplicates share a fingerprint and are inserted into the trie only once.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from questmill.llm.batches import add_arrow_columns, concat_ranges
from questmill.llm.components import EDGE_SCHEMA, connected_components, to_star_edges
from questmill.llm.steps import join_results, store, workspace
from questmill.llm.words import split_words
from questmill.operators.common.joins import broadcast_if_small, salted_join, union_all

MAX_TASK_FINGERPRINTS = 200_000

_SEED = 42
_FINGERPRINT_BITS = 64
_LEVELS_PER_STEP = 4
_MAX_FRONTIER = 1 << 16
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1
_NODE_PAIR_COLUMNS = ["prefix", "differing"]


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_task_fingerprints: int = MAX_TASK_FINGERPRINTS,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    See ``with_fingerprints`` and ``cluster_fingerprints``.
    """
    fingerprints = with_fingerprints(docs.select("doc_id", "text"), shingle_words)
    return cluster_fingerprints(fingerprints, max_distance, max_task_fingerprints)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, **options: int
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each connected component.

    Ties are broken by smallest fingerprint, then smallest text. Rows with a null id are all kept.
    ``options`` are passed to ``near_duplicates``. Texts are only shuffled if their id is
    duplicated, or if the set of ids to drop is too large to broadcast.
    """
    clustered = near_duplicates(docs, shingle_words, **options).dropna()
    canonical_fingerprint = F.min(
        F.when(F.col("doc_id") == F.col("component_id"), F.col("fingerprint"))
    )
    id_stats = clustered.groupBy("doc_id").agg(
        canonical_fingerprint.alias("leading"), F.count("*").alias("n_rows")
    )
    has_rows_to_drop = F.col("leading").isNull() | (F.col("n_rows") > 1)
    affected_ids = broadcast_if_small(id_stats.filter(has_rows_to_drop).drop("n_rows"))
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    has_id = F.col("doc_id").isNotNull()
    retained_dfs = [
        rows.filter(has_id).join(affected_ids, "doc_id", "anti"),
        rows.filter(~has_id),
    ]
    if not (duplicate_ids := affected_ids.dropna()).isEmpty():
        candidates = with_fingerprints(
            rows.join(duplicate_ids, "doc_id"), shingle_words
        )
        row_number = F.row_number().over(
            Window.partitionBy("doc_id").orderBy("row.text")
        )
        canonical_rows = candidates.filter(F.col("fingerprint") == F.col("leading"))
        retained_dfs.append(
            canonical_rows.withColumn("place", row_number).filter("place = 1")
        )
    return union_all(df.select("row") for df in retained_dfs).select("row.*")


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a 64-bit ``fingerprint``: the bits set in more than half of the shingles' XXH64 hashes.

    A shingle is ``shingle_words`` words joined by spaces, with A-Z lower-cased; duplicate shingles
    count each time. A shorter text is a single shingle, and a null text or one without words has
    fingerprint 0. A very long text is processed in full by one task, which needs about 25 times
    the text's size in memory.
    """
    compute = partial(_compute_fingerprints, shingle_words=shingle_words)
    return add_arrow_columns(docs, ["text"], lambda: compute, "fingerprint bigint")


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 2,
    max_task_fingerprints: int = MAX_TASK_FINGERPRINTS,
) -> DataFrame:
    """Assign a ``component_id`` to each (``doc_id``, ``fingerprint``) row.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and each connected
    component is labelled with its smallest id. Duplicate rows get the same result. Rows with a
    null id are excluded from clustering and get a null component. ``max_task_fingerprints`` does
    not affect the result.
    """
    fingerprints = store(
        fingerprints.select(F.col("doc_id").cast("bigint"), "fingerprint")
    )
    with workspace(fingerprints.sparkSession) as scratch_dir:
        leaves = (
            fingerprints.dropna()
            .groupBy("fingerprint")
            .agg(F.min("doc_id").alias("node"))
        )
        leaves = store(leaves, scratch_dir)
        edges = _find_trie_edges(
            leaves, max_distance, max(max_task_fingerprints, 2), scratch_dir
        )
        # Materialize edges: traversing and merging in one stage starts two Python workers per core.
        roots = leaves.join(
            connected_components(store(edges, scratch_dir)), "node", "left"
        )
        component_id = F.coalesce("parent", "node").alias("component_id")
        components = store(
            roots.select(F.col("fingerprint").alias("key"), component_id)
        )
    component_or_null = F.when(F.col("doc_id").isNotNull(), F.col("component_id"))
    clustered = join_results(
        fingerprints, F.col("fingerprint"), components, salted_join
    )
    return clustered.withColumn("component_id", component_or_null)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray]:
    words = split_words(texts, lower=True).single_spaced()
    shingle_counts = np.maximum(words.window_counts(shingle_words), words.counts > 0)
    first_words = concat_ranges(words.bounds[:-1], shingle_counts)
    last_words = (
        np.minimum(
            first_words + shingle_words, np.repeat(words.bounds[1:], shingle_counts)
        )
        - 1
    )
    spans = map(
        slice, words.starts[first_words].tolist(), words.ends[last_words].tolist()
    )
    shingles = map(words.data.tobytes().__getitem__, spans)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(first_words)
    )
    # A per-text histogram of each byte's values is much cheaper than counting each bit.
    bin_offsets = np.repeat(256 * np.arange(len(texts)), shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte_values, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return (np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel(),)


def _find_trie_edges(
    leaves: DataFrame, max_distance: int, max_task_rows: int, scratch_dir: str
) -> DataFrame:
    """Return edges that connect all distinct fingerprints within Hamming distance ``max_distance``.

    A node pair is keyed by its smaller ``prefix`` and the ``differing`` bits, and has one row per
    fingerprint under either node. Oversized pairs, typical of near-duplicate clusters, are split
    by descending further.
    """
    pair_rows = leaves.withColumn("differing", F.lit(0).cast("bigint"))
    estimated_depth = math.ceil(math.log2(1 + 4 * leaves.count() / max_task_rows))
    depth = 0
    next_depth = max(estimated_depth, _LEVELS_PER_STEP)
    edge_dfs = []
    while True:
        pair_rows = _descend_trie(pair_rows, depth, next_depth, max_distance)
        min_max_xor = F.min("fingerprint").bitwiseXOR(F.max("fingerprint"))
        has_both_nodes = (
            min_max_xor.bitwiseAND(_prefix_mask(range(next_depth)))
            == F.col("differing")
        ).alias("has_both")
        pair_sizes = pair_rows.groupBy(_NODE_PAIR_COLUMNS).agg(
            F.count("*").alias("size"), has_both_nodes
        )
        oversized = store(pair_sizes.filter(F.col("size") > max_task_rows), scratch_dir)
        if oversized.isEmpty():
            return union_all(
                [*edge_dfs, _traverse_node_pairs(pair_rows, next_depth, max_distance)]
            )
        small_pair_rows = pair_rows.join(
            broadcast_if_small(oversized), _NODE_PAIR_COLUMNS, "anti"
        )
        edge_dfs.append(_traverse_node_pairs(small_pair_rows, next_depth, max_distance))
        pair_rows = pair_rows.join(
            broadcast_if_small(oversized.filter("has_both")), _NODE_PAIR_COLUMNS, "semi"
        )
        pair_rows = store(pair_rows, scratch_dir)
        depth = next_depth
        next_depth = min(next_depth + _LEVELS_PER_STEP, _FINGERPRINT_BITS)


def _descend_trie(
    pair_rows: DataFrame, depth: int, next_depth: int, max_distance: int
) -> DataFrame:
    """Explode each row into its node pairs at ``next_depth`` that are within ``max_distance``."""
    levels = range(depth, next_depth)
    flip_masks = [
        _prefix_mask(subset)
        for n_flips in range(max_distance + 1)
        for subset in combinations(levels, n_flips)
    ]
    exploded = pair_rows.withColumn(
        "flip", F.explode(F.lit(np.array(flip_masks, np.int64)))
    )
    diff_mask = F.col("differing").bitwiseOR(F.col("flip"))
    prefix = F.col("fingerprint").bitwiseAND(_prefix_mask(range(next_depth)))
    return exploded.filter(F.bit_count(diff_mask) <= max_distance).select(
        F.least(prefix, prefix.bitwiseXOR(diff_mask)).alias("prefix"),
        diff_mask.alias("differing"),
        "fingerprint",
        "node",
    )


def _prefix_mask(levels: Iterable[int]) -> int:
    """Return a signed bitmask for the given trie levels; level 0 is the most significant bit."""
    mask = sum(1 << (_FINGERPRINT_BITS - 1 - level) for level in levels)
    return int.from_bytes(mask.to_bytes(8), signed=True)


def _traverse_node_pairs(
    pair_rows: DataFrame, depth: int, max_distance: int
) -> DataFrame:
    """Find the edges under each node pair, merging incrementally to keep the edge list small."""

    def traverse_pair(rows: pa.Table) -> pa.Table:
        fingerprints = rows["fingerprint"].to_numpy().view(np.uint64)
        order = np.argsort(fingerprints)
        fingerprints = fingerprints[order]
        nodes = rows["node"].to_numpy()[order]
        prefix_distance = int(
            np.bitwise_count(rows["differing"].to_numpy().view(np.uint64)[0])
        )
        edges = to_star_edges(nodes[:0], nodes[:0])
        for left, right in _find_close_leaves(
            fingerprints, depth, prefix_distance, max_distance
        ):
            edges = to_star_edges(
                np.append(edges[0], nodes[left]), np.append(edges[1], nodes[right])
            )
        return edges

    return pair_rows.groupBy(_NODE_PAIR_COLUMNS).applyInArrow(
        traverse_pair, EDGE_SCHEMA
    )


def _find_close_leaves(
    fingerprints: np.ndarray, depth: int, prefix_distance: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices of fingerprints within ``max_distance``, one from each node of a pair.

    The fingerprints are sorted, so each trie node is a contiguous range. The frontier has one
    column per node pair: both ranges and the Hamming distance so far, starting at
    ``prefix_distance``. It is traversed depth-first in chunks of bounded size.
    """
    size = len(fingerprints)
    cumulative_zeros = np.zeros((_FINGERPRINT_BITS, size + 1), np.int32)
    for level in range(depth, _FINGERPRINT_BITS):
        np.cumsum(
            (fingerprints >> (_FINGERPRINT_BITS - 1 - level) & 1) == 0,
            out=cumulative_zeros[level, 1:],
        )
    split = np.count_nonzero(
        (fingerprints ^ fingerprints[0]) >> (_FINGERPRINT_BITS - depth) == 0
    )
    if prefix_distance and split == size:
        return
    stack = [
        (
            depth,
            np.array(
                [[0, split, split if prefix_distance else 0, size, prefix_distance]],
                np.int32,
            ).T,
        )
    ]
    while stack:
        level, frontier = stack.pop()
        is_leaf_pair = (frontier[1] - frontier[0] == 1) & (
            frontier[3] - frontier[2] == 1
        )
        left = frontier[0][is_leaf_pair]
        right = frontier[2][is_leaf_pair]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        ) & (left != right)
        if is_match.any():
            yield left[is_match], right[is_match]
        if not is_leaf_pair.all():
            children = _child_pairs(
                frontier.compress(~is_leaf_pair, 1),
                cumulative_zeros[level],
                max_distance,
            )
            chunk_starts = range(0, children.shape[1], _MAX_FRONTIER)
            stack += [
                (level + 1, children[:, start : start + _MAX_FRONTIER])
                for start in chunk_starts
            ]


def _child_pairs(
    frontier: np.ndarray, cumulative_zeros: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the non-empty child pairs within ``max_distance``, without symmetric duplicates."""

    def split_node(
        start: np.ndarray, end: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        split = start + cumulative_zeros[end] - cumulative_zeros[start]
        return [(start, split), (split, end)]

    left_children = split_node(*frontier[:2])
    right_children = split_node(*frontier[2:4])
    pairs = []
    for left_bit, (left, left_end) in enumerate(left_children):
        for right_bit, (right, right_end) in enumerate(right_children):
            distances = frontier[4] + (left_bit != right_bit)
            is_valid = (left < left_end) & (right < right_end) & (left <= right)
            selected = np.flatnonzero(is_valid & (distances <= max_distance))
            pairs.append(
                [row[selected] for row in (left, left_end, right, right_end, distances)]
            )
    return np.hstack(pairs)
