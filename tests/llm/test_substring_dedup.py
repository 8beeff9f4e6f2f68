"""Test substring deduplication against a brute-force comparison of all sliding windows."""

import hashlib
import math
import random

import pytest

from questmill.llm import queries
from questmill.llm.substring_dedup import (
    remove_duplicate_substrings,
    iter_candidate_levels,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    create_df,
    generate_overlapping_docs,
    generate_text,
    words_of,
    write_corpus,
)
from tests.support import assert_rows_equal


def brute_force_dedup(docs: list[tuple], window_size: int) -> list[tuple]:
    def get_windows(words: list[str]) -> list[tuple]:
        return [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]

    def get_sort_key(doc_id: int | None) -> float:
        return math.inf if doc_id is None else doc_id

    first_seen, results = {}, []
    for doc_id, text in sorted(docs, key=lambda doc: get_sort_key(doc[0])):
        words, removed_positions = words_of(text), set()
        for i, window in enumerate(get_windows(words)):
            if first_seen.setdefault(window, get_sort_key(doc_id)) < get_sort_key(
                doc_id
            ):
                removed_positions.update(range(i, i + window_size))
        kept_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        results.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                kept_words,
                sorted(removed_positions),
            )
        )
    return results


def collect_results(deduped_df) -> list[tuple]:
    def expand_spans(spans: list) -> list[int]:
        return [i for span in spans for i in range(*span)]

    return [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            words_of(row.text),
            expand_spans(row.removed_spans),
        )
        for row in deduped_df.collect()
    ]


@pytest.mark.parametrize(("size", "seed_words"), [(13, 4), (5, 1), (1, 4)])
def test_blockwise_dedup_matches_brute_force(spark, spread_out, size, seed_words):
    docs = generate_overlapping_docs(size, 120)
    docs += [
        *docs[:9],
        (None, docs[1][1]),
        (None, docs[2][1]),
        (docs[3][0], docs[4][1]),
    ]
    deduped_df = remove_duplicate_substrings(
        create_df(spark, docs), size, seed_words, block_bytes=2000
    )
    assert_rows_equal(collect_results(deduped_df), brute_force_dedup(docs, size))


def test_job_digests_match_brute_force(spark, tmp_path):
    docs = generate_overlapping_docs(3, 120)
    expected = [
        (*fields, hashlib.sha256(" ".join(kept_words).encode()).hexdigest())
        for *fields, kept_words, _ in brute_force_dedup(docs, 13)
    ]
    assert_rows_equal(
        queries.repeated_passages(spark, write_corpus(tmp_path, documents=docs)),
        expected,
    )


def test_handles_very_long_texts_and_high_frequency_passage(spark):
    rng = random.Random(2)
    long_text = generate_text(rng, 150_000)
    shared_passage = generate_text(rng, 60)
    docs = [(1, long_text), (2, f"{generate_text(rng, 100_000)} {long_text[-400:]}")]
    docs += [(n, f"{generate_text(rng, 20)} {shared_passage}") for n in range(3, 600)]
    assert_rows_equal(
        collect_results(remove_duplicate_substrings(create_df(spark, docs))),
        brute_force_dedup(docs, 13),
    )


def test_preserves_extra_columns_and_whitespace(spark):
    schema = (
        f"{DOCS_SCHEMA}, key string, block string, n_words string, removed_spans int"
    )
    docs = [
        (2, "x\ta b\nc  y", "k", "b", "old", 1),
        (1, "a  b c", None, None, None, None),
    ]
    deduped_df = remove_duplicate_substrings(
        create_df(spark, [*docs, (3, None, "k", None, "old", 2)], schema), 3
    )
    assert (
        deduped_df.columns
        == "doc_id key block text n_words n_removed removed_spans".split()
    )
    expected = [
        (1, None, None, "a  b c", 3, 0, []),
        (2, "k", "b", "x\t  y", 5, 3, [(1, 4)]),
        (3, "k", None, None, 0, 0, []),
    ]
    assert_rows_equal(deduped_df, expected)


def test_window_size_doubles_until_no_candidates_remain(spark):
    docs_df = create_df(
        spark, [(1, "a b c d e x p q"), (2, "p q y a b c d e"), (3, "u v u v")]
    )
    candidate_levels = iter_candidate_levels(docs_df, seed_words=2)
    texts_by_size = {
        size: sorted(row.text for row in df.collect()) for size, df in candidate_levels
    }
    assert texts_by_size == {
        2: ["a b c d e"] * 2 + ["p q"] * 2,
        4: ["a b c d e"] * 2,
        8: [],
    }
