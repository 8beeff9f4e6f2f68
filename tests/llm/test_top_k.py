"""Test exact top-k search against brute-force scoring of all query-candidate pairs."""

import math
import random

import pytest

from questmill.llm.queries import nearest_vectors
from questmill.llm.top_k import top_k
from tests.llm.support import create_df, write_corpus
from tests.support import assert_rows_equal, get_physical_plan


def brute_force_top_k(
    queries: list, candidates: list, k: int, skip_own_id: bool
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = [
            (
                -sum(weight * vector.get(term, 0) for term, weight in query.items()),
                candidate_id,
            )
            for candidate_id, vector in candidates
            if not (skip_own_id and candidate_id == query_id)
        ]
        top_matches = enumerate(sorted(scores)[:k], 1)
        results += [
            (query_id, rank, candidate_id, -score)
            for rank, (score, candidate_id) in top_matches
        ]
    return results


@pytest.mark.parametrize(("k", "skip_own_id"), [(5, True), (1, False), (500, True)])
def test_blockwise_search_matches_brute_force(spark, spread_out, k, skip_own_id):
    rng = random.Random(k)
    schema = "id bigint, vector map<string, bigint>"
    terms = ["common"] * 20 + [f"term{n}" for n in range(30)]
    vectors = [
        (n, {term: rng.randint(-2, 2) for term in rng.sample(terms, rng.randrange(7))})
        for n in rng.sample(range(-99, 999), 200)
    ]
    vectors.append((1000, {"common": 2**30 + 1, "rare": 2**31 - 1}))
    invalid_rows = [(None, {"common": 9}), (2000, None), (2001, {"common": None})]
    queries_df = create_df(spark, vectors[-30:] * 2 + invalid_rows, schema)
    candidates_df = create_df(spark, vectors + vectors[:50] + invalid_rows, schema)
    result_df = top_k(queries_df, candidates_df, k, skip_own_id, block_entries=100)
    assert "Broadcast" not in get_physical_plan(
        result_df
    ) and "Cartesian" not in get_physical_plan(result_df)
    assert_rows_equal(
        result_df, brute_force_top_k(vectors[-30:], vectors, k, skip_own_id)
    )


def test_job_quantizes_with_floor_and_does_not_truncate_long_vectors(spark, tmp_path):
    rng = random.Random(1)
    lengths = [100_000] * 2 + [rng.randrange(6) for _ in range(60)]
    # Multiples of 1/4096 are exactly representable as floats, and most fall between quantization levels.
    vectors = [[rng.randint(-9, 9) / 4096 for _ in range(length)] for length in lengths]
    rows = [(50 * n, vector) for n, vector in enumerate(vectors)]
    quantized = [
        (n, {i: math.floor(1024 * x) for i, x in enumerate(vector)})
        for n, vector in rows
    ]
    invalid_rows = [(-100, None), (-200, [None]), (-300, [math.nan]), (-1, [math.inf])]
    result_df = nearest_vectors(
        spark, write_corpus(tmp_path, embeddings=rows + invalid_rows)
    )
    assert_rows_equal(
        result_df, brute_force_top_k(quantized[::2], quantized, 10, skip_own_id=True)
    )


def test_handles_float_weights_extra_columns_and_empty_input(spark):
    schema = "id int, vector map<int, double>, score string, terms int"
    vectors = [
        (1, {0: 0.5}),
        (2, {0: 3.0}),
        (3, {0: math.nan}),
        (4, {0: -math.inf}),
        (5, {}),
    ]
    vectors_df = create_df(spark, [(*row, "old", 0) for row in vectors], schema)
    expected = [(1, 1, 2, 1.5), (1, 2, 1, 0.25), (1, 3, 5, 0.0)]
    assert_rows_equal(top_k(vectors_df.filter("id = 1"), vectors_df), expected)
    assert (
        top_k(vectors_df, vectors_df.limit(0)).count()
        == top_k(vectors_df.limit(0), vectors_df).count()
        == 0
    )
