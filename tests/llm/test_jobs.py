"""Check each job's output schema and compare its results with reference SQL where available."""

import math
import random

import pytest
from pyspark.sql.types import StructType

from questmill.llm import queries, statements
from tests.llm.support import (
    assert_matches_sql,
    generate_overlapping_docs,
    write_corpus,
)

PREDICTION_SCHEMA = "doc_id bigint, held_out boolean, score double, predicted int"
EXPECTED_SCHEMAS = {
    queries.toxicity_scores: f"{PREDICTION_SCHEMA}, n_matches bigint",
    queries.repeated_passages: """
        doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string""",
    queries.language_model_scores: """
        doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,
        base_score double, score double, perplexity double""",
    queries.nearest_vectors: "query_id bigint, rank int, vec_id bigint, score bigint",
    queries.token_round_trips: """
        doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string""",
    queries.quality_scores: PREDICTION_SCHEMA,
    queries.benchmark_contamination: """
        doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string,
        contaminated boolean""",
    queries.url_verdicts: """
        page_id bigint, host string, path string, rule string, verdict string, mined_rule string,
        confidence double""",
    queries.page_texts: """
        page_id bigint, url string, text string, n_chars bigint, content_path string""",
    queries.near_duplicate_groups: "doc_id bigint, fingerprint string, component_id bigint",
    queries.similar_document_groups: """
        doc_id bigint, n_shingles bigint, component_id bigint, kept boolean""",
    queries.importance_draw: """
        doc_id bigint, n_features bigint, weight bigint, score bigint, rank bigint""",
    queries.document_proofs: """
        doc_id bigint, leaf string, subroot string, root string, proof_sha256 string,
        folded_root string, verified boolean""",
}
REFERENCE_SQL = {
    queries.repeated_passages: statements.REPEATED_PASSAGES,
    queries.nearest_vectors: statements.NEAREST_VECTORS,
    queries.benchmark_contamination: statements.BENCHMARK_CONTAMINATION,
    queries.similar_document_groups: statements.SIMILAR_DOCUMENT_GROUPS,
    queries.importance_draw: statements.IMPORTANCE_DRAW,
    queries.document_proofs: statements.DOCUMENT_PROOFS,
}


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory) -> str:
    rng = random.Random(1)
    docs = generate_overlapping_docs(1, 80)
    vectors = [[rng.choice([-0.0004, 0, 0.3, 1]) for _ in range(3)] for _ in range(40)]
    vectors += [None, [], [1.0], [None, 1.0], [math.nan], [math.inf, 0.0]] * 2
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=docs,
        benchmark=[
            (n, " ".join(text.split()[:n])) for n, (_, text) in enumerate(docs[:25])
        ],
        embeddings=[
            (50 * n - 200, vector) for n, vector in enumerate(vectors + vectors[-7:])
        ],
    )


@pytest.mark.parametrize("job", EXPECTED_SCHEMAS)
def test_empty_input_returns_no_rows_with_expected_schema(spark, tmp_path, job):
    result_df = job(spark, write_corpus(tmp_path))
    assert (
        result_df.schema.simpleString()
        == StructType.fromDDL(EXPECTED_SCHEMAS[job]).simpleString()
    )
    assert result_df.collect() == []


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_results_match_reference_sql(spark, small_dir, odd_dir, job):
    for data_dir in (small_dir, odd_dir):
        assert_matches_sql(job(spark, data_dir), data_dir, REFERENCE_SQL[job])
