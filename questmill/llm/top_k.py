"""Exact top-k inner product search with term-at-a-time scoring.

Candidates and queries are partitioned into blocks of bounded size, and each pair of a query block
and a candidate block (a tile) is processed in one task. The task builds an inverted index of the
candidates. For each query it accumulates the weighted postings into a dense score array and selects
the top k by partitioning. Spark then merges the results of all tiles. Nothing is broadcast.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from questmill.llm.hashing import group_by_bucket
from questmill.llm.steps import compute_num_partitions
from questmill.operators.common.keyed import first_per_key

BLOCK_ENTRIES = 1 << 19

_TILE_COLUMNS = ["query_block", "candidate_block"]


def to_sparse_vector(dense_vector: Column) -> Column:
    """Convert a dense array to a map from index to value, dropping zeros."""
    entries = F.transform(dense_vector, lambda weight, term: F.struct(term, weight))
    return F.map_filter(
        F.map_from_entries(entries), lambda _, weight: ~weight.eqNullSafe(0)
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    skip_own_id: bool = False,
    block_entries: int = BLOCK_ENTRIES,
) -> DataFrame:
    """Return each query's top ``k`` candidates: ``query_id``, 1-based ``rank``, ``id``, ``score``.

    Both inputs have an integer ``id`` and a ``vector``, a map from term to weight. Integer weights
    give exact scores as long as those fit in 64 bits; other weights give doubles. Ties go to the
    smaller id. If there are fewer than ``k`` candidates, all are returned.

    Rows with a null id, a null vector or a null or non-finite weight are ignored. An empty vector
    scores 0. Rows are deduplicated by id deterministically. A very long vector is never split, so
    it increases the size of its block.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = candidates.sparkSession
    weight_types = [
        df.schema["vector"].dataType.valueType for df in (queries, candidates)
    ]
    score_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in weight_types)
        else "double"
    )
    queries, candidates = _filter_valid_vectors(
        queries, score_type
    ), _filter_valid_vectors(candidates, score_type)
    block_counts = {
        "query_block": max(math.ceil(_count_entries(queries) / block_entries), 1),
        "candidate_block": compute_num_partitions(
            spark, _count_entries(candidates), block_entries
        ),
    }

    def group_by_tile(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        df = first_per_key(df, ["id"], [F.xxhash64("terms", "weights")])
        df = df.withColumn(
            block_col, F.pmod(F.hash("id"), F.lit(block_counts[block_col]))
        )
        other_block_ids = F.explode(
            F.sequence(F.lit(0), F.lit(block_counts[other_block_col] - 1))
        )
        return df.withColumn(other_block_col, other_block_ids).groupBy(_TILE_COLUMNS)

    tiles = group_by_tile(queries, *_TILE_COLUMNS).cogroup(
        group_by_tile(candidates, *reversed(_TILE_COLUMNS))
    )
    tile_results = tiles.applyInArrow(
        lambda query_block, candidate_block: _search_tile(
            query_block, candidate_block, k, skip_own_id
        ),
        f"query_id bigint, id bigint, score {score_type}",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return tile_results.select("query_id", rank.alias("rank"), "id", "score").where(
        F.col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame, score_type: str) -> DataFrame:
    vectors_df = df.select(
        F.col("id").cast("bigint").alias("id"),
        F.map_keys("vector").alias("terms"),
        F.map_values("vector").cast(f"array<{score_type}>").alias("weights"),
    )
    is_finite = F.forall(
        "weights", lambda weight: F.abs(weight.cast("double")) < math.inf
    )
    return vectors_df.where(F.col("id").isNotNull() & is_finite)


def _count_entries(df: DataFrame) -> int:
    return df.agg(F.zeroifnull(F.sum(F.size("terms") + 1))).first()[0]


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    candidates = candidates.sort_by("id")
    ids = candidates["id"].to_numpy()
    postings = _build_inverted_index(candidates)
    scores = np.zeros(len(ids), candidates["weights"].type.value_type.to_pandas_dtype())
    results = [(ids[:0], ids[:0], scores[:0])]
    for query in queries.to_pylist():
        scores[:] = 0
        for term, weight in zip(query["terms"], query["weights"]):
            if term in postings:
                row_indices, weights = postings[term]
                scores[row_indices] += weight * weights
        top_indices = _top_k_indices(scores, k + skip_own_id)
        if skip_own_id:
            top_indices = top_indices[ids[top_indices] != query["id"]]
        results.append(
            (
                np.full(len(top_indices), query["id"]),
                ids[top_indices],
                scores[top_indices],
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "id", "score"],
    )


def _build_inverted_index(candidates: pa.Table) -> dict:
    """Map each term to its row indices and weights, stored densely if most rows contain it."""
    vectors = candidates["terms"].combine_chunks()
    terms = vectors.flatten().dictionary_encode()
    order, _, offsets = group_by_bucket(terms.indices.to_numpy())
    row_indices = np.repeat(
        np.arange(len(vectors)), vectors.value_lengths().to_numpy()
    )[order]
    weights = candidates["weights"].combine_chunks().flatten().to_numpy()[order]
    postings = {}
    for term, start, end in zip(terms.dictionary.to_pylist(), offsets, offsets[1:]):
        postings[term] = row_indices[start:end], weights[start:end]
        if 2 * (end - start) > len(vectors):
            dense = np.zeros(len(vectors), weights.dtype)
            dense[row_indices[start:end]] = weights[start:end]
            postings[term] = slice(None), dense
    return postings


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the unsorted indices of the ``k`` highest scores, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    threshold = np.partition(scores, -k)[-k]
    return np.append(
        np.flatnonzero(scores > threshold), np.flatnonzero(scores == threshold)
    )[:k]
