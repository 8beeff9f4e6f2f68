"""Test importance resampling against a row-by-row reference implementation."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from questmill.llm import queries, resampling
from questmill.llm.resampling import (
    NgramFeaturizer,
    sample_documents,
    fit_importance_model,
    resample,
    with_importance_weights,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_df,
    lower,
    generate_overlapping_docs,
    generate_text,
    write_corpus,
)
from tests.support import assert_rows_equal, read_rows


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def hash_ngrams_to_buckets(text: str | None, featurizer: NgramFeaturizer) -> list[int]:
    words = tokenize_words(text)
    return [
        zlib.crc32(" ".join(words[i : i + length]).encode()) % featurizer.n_buckets
        for length in range(featurizer.min_words, featurizer.max_words + 1)
        for i in range(len(words) - length + 1)
    ]


def brute_force_resample(
    docs, target_docs, featurizer, percent, seed, min_words
) -> list[tuple]:
    raw_counts = Counter(
        bucket
        for _, text in docs
        for bucket in hash_ngrams_to_buckets(text, featurizer)
    )
    target_counts = Counter(
        bucket
        for _, text in target_docs
        for bucket in hash_ngrams_to_buckets(text, featurizer)
    )
    n_raw = raw_counts.total() + featurizer.n_buckets
    n_target = target_counts.total() + featurizer.n_buckets
    ratios = {
        b: (target_counts[b] + 1) * n_raw / ((raw_counts[b] + 1) * n_target)
        for b in raw_counts
    }
    rows = []
    for doc_id, text in docs:
        buckets = hash_ngrams_to_buckets(text, featurizer)
        weight = sum(math.floor(1000 * math.log(ratios[bucket])) for bucket in buckets)
        hash_bits = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((hash_bits + 0.5) / 2**32))
        )
        score = None if doc_id is None else weight + gumbel_noise
        rows.append(
            [doc_id, len(tokenize_words(text)), len(buckets), weight, score, None]
        )
    eligible = [row for row in rows if row[1] >= min_words and row[0] is not None]
    eligible.sort(key=lambda row: (-row[4], row[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[5] = rank
    return rows


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(EDGE_CASE_TEXTS) | st.text("aaB1é_ .\0", max_size=30)),
    st.sampled_from([(1, 1), (1, 2), (2, 4)]),
    st.sampled_from([1, 7, 1000]),
)
def test_no_ngram_spans_documents_or_is_lost_between_chunks(
    texts, ngram_range, pass_bytes
):
    featurizer = NgramFeaturizer(*ngram_range)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(resampling, "_PASS_BYTES", pass_bytes)
        chunks = list(featurizer.find(pa.array(["skipped", *texts], pa.string())[1:]))
    actual = [pair for chunk in chunks for pair in zip(chunk.texts, chunk.buckets)]
    expected = [
        (n, b)
        for n, text in enumerate(texts)
        for b in hash_ngrams_to_buckets(text, featurizer)
    ]
    assert sorted(actual) == sorted(expected)
    text_indices = [n for n, text in enumerate(texts) for _ in tokenize_words(text)]
    assert [n for chunk in chunks for n in chunk.word_texts] == text_indices


def test_job_matches_brute_force(spark, small_dir, tmp_path):
    docs = [(row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")]
    edge_cases = [
        *EDGE_CASE_TEXTS,
        "w " * 19,
        "w " * 20,
        generate_text(random.Random(1), 500_000),
    ]
    docs += [(-n, text) for n, text in enumerate(edge_cases, 1)]
    target_docs = [
        *enumerate(row["text"] for row in read_rows(small_dir, "benchmark")),
        (-1, None),
    ]
    result_df = queries.importance_draw(
        spark, write_corpus(tmp_path, documents=docs, benchmark=target_docs)
    )
    expected = brute_force_resample(
        docs, target_docs, NgramFeaturizer(1, 1), 10, 2024, 20
    )
    assert_rows_equal(result_df, [(doc_id, *rest) for doc_id, _, *rest in expected])


@pytest.mark.parametrize("n_items", [0, 20])
def test_resample_handles_ties_duplicates_and_null_ids(spark, spread_out, n_items):
    docs = [
        *generate_overlapping_docs(1, 60),
        *((1000 + n, "the same few words") for n in range(1500)),
    ]
    docs, target_docs, featurizer = (
        [*docs, *docs[:20], (None, "no id at all")],
        docs[:n_items],
        NgramFeaturizer(),
    )
    expected = brute_force_resample(docs, target_docs, featurizer, 60, 7, 3)
    assert max(Counter(row[4] for row in expected[80:-21] if row[5]).values()) > 1
    model = fit_importance_model(
        create_df(spark, docs), create_df(spark, target_docs), featurizer
    )
    assert_rows_equal(
        resample(create_df(spark, docs), model, 60, seed=7, min_words=3), expected
    )


def test_resample_favors_target_distribution_and_ignores_extra_columns(spark):
    rng = random.Random(2)
    texts = [
        generate_text(rng, 50).replace("e", "e" if n % 5 else "y") for n in range(1200)
    ]
    rows = [(n, text, "old", 0, 0) for n, text in enumerate(texts[:200])]
    docs_df = create_df(
        spark, rows, f"{DOCS_SCHEMA}, weight string, score int, position int"
    )
    model = fit_importance_model(
        docs_df, create_df(spark, [(0, text) for text in texts[200::5]])
    )
    sampled_df = resample(docs_df, model, 20).dropna().select("doc_id")
    assert_rows_equal(sampled_df, [(n,) for n in range(0, 200, 5)])
    weighted_df = with_importance_weights(docs_df, model)
    assert (
        weighted_df.columns
        == "doc_id text score position n_words n_features weight".split()
    )


def test_sampling_returns_full_rows_and_duplicates_share_best_rank(spark):
    docs = generate_overlapping_docs(3, 40)
    docs, target_docs, featurizer = (
        [*docs, *docs[:20], (None, "no id at all")],
        docs[:10],
        NgramFeaturizer(),
    )
    scored_rows = brute_force_resample(docs, target_docs, featurizer, 50, 1, 0)
    ranks = sorted((rank, doc_id) for doc_id, *_, rank in scored_rows if rank)
    best_ranks = {doc_id: rank for rank, doc_id in reversed(ranks)}
    docs_df = create_df(
        spark,
        [(*doc, "old", "kept") for doc in docs],
        f"{DOCS_SCHEMA}, RANK string, row string",
    )
    sampled_df = sample_documents(
        docs_df,
        fit_importance_model(docs_df, create_df(spark, target_docs), featurizer),
        50,
        seed=1,
    )
    assert sampled_df.columns == ["doc_id", "text", "row", "rank"] and len(
        best_ranks
    ) < len(ranks)
    assert_rows_equal(
        sampled_df,
        [(*doc, "kept", best_ranks[doc[0]]) for doc in docs if doc[0] in best_ranks],
    )
