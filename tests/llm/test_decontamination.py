"""Tests for winnowing-based benchmark decontamination against a brute-force n-gram lookup."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from questmill.llm import decontamination, queries
from questmill.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    DOCS_SCHEMA,
    SCHEMAS,
    create_df,
    lower,
    generate_overlapping_docs,
    generate_text,
    write_corpus,
)
from tests.support import assert_rows_equal

BENCHMARK_SCHEMA = SCHEMAS["benchmark"]


def windows(text: str | None, size: int) -> list[tuple]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def brute_force_contamination(
    docs: list[tuple], items: list[tuple], size: int
) -> list[tuple]:
    item_ids_by_ngram, results = defaultdict(set), []
    for item_id, text in items:
        for ngram in windows(text, min(size, len(windows(text, 1))) or 1):
            item_ids_by_ngram[ngram].add(item_id)
    for doc_id, text in docs:
        hit_positions, matched_ids = set(), set()
        for length in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(windows(text, length)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        results.append(
            (
                doc_id,
                len(windows(text, 1)),
                len(hit_positions),
                sorted(hit_positions),
                sorted(matched_ids),
            )
        )
    return results


def collect_results(contamination_df) -> list[tuple]:
    return [
        (
            *row[:3],
            [position for span in row.hit_spans for position in range(*span)],
            row.item_ids,
        )
        for row in contamination_df.collect()
    ]


@pytest.mark.parametrize(
    ("size", "gram_words", "filter_words"), [(10, 7, 1 << 22), (6, 2, 1)]
)
def test_find_contamination_matches_brute_force(
    spark, spread_out, monkeypatch, size, gram_words, filter_words
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", filter_words)
    docs = generate_overlapping_docs(size, 150)
    items = [(n, text.replace(" ", ", ", n % 9)) for n, text in docs[:8]]
    items += [(n, " ".join(text.split()[: n % 11])) for n, text in docs[8:40]]
    items += [
        *items[:3],
        (None, docs[50][1]),
        (1, None),
        (2, "?!"),
        (3, "Élan\xa0Élan"),
    ]
    docs += [*docs[:9], (None, docs[1][1]), (docs[3][0], docs[4][1])]
    contamination_df = find_contamination(
        create_df(spark, docs),
        create_df(spark, items, BENCHMARK_SCHEMA),
        size,
        gram_words,
    )
    assert_rows_equal(
        collect_results(contamination_df), brute_force_contamination(docs, items, size)
    )


def test_benchmark_contamination_digests_match_brute_force(spark, tmp_path):
    docs = generate_overlapping_docs(3, 120)
    expected = []
    items = [(n, " ".join(text.split()[:n])) for n, (_, text) in enumerate(docs[:25])]
    for *doc_stats, hit_positions, matched_ids in brute_force_contamination(
        docs, items, 10
    ):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        expected.append((*doc_stats, len(matched_ids), digest, bool(hit_positions)))
    data_dir = write_corpus(tmp_path, documents=docs, benchmark=items)
    assert_rows_equal(queries.benchmark_contamination(spark, data_dir), expected)


def test_detects_overlap_at_end_of_long_document_but_ignores_nine_word_overlap(spark):
    item = " ".join(f"item{n}" for n in range(30))
    ten_words, nine_words = (" ".join(item.split()[7 : 7 + count]) for count in (10, 9))
    docs = [
        (1, f"{generate_text(random.Random(1), 300_000)} {ten_words.upper()}"),
        (2, f"{nine_words} other"),
    ]
    contamination_df = find_contamination(
        create_df(spark, docs), create_df(spark, [(4, item)], BENCHMARK_SCHEMA)
    )
    assert_rows_equal(
        contamination_df,
        [(1, 300_010, 10, [(300_000, 300_010)], [4]), (2, 10, 0, [], [])],
    )


def test_drops_only_contaminated_rows(spark):
    schema = f"{DOCS_SCHEMA}, key int, row int, item_id int"
    clean_rows = [
        (1, "fine", 1, 2, 3),
        (1, "fine", 1, 2, 3),
        (None, None, None, None, None),
    ]
    docs_df = create_df(
        spark, [*clean_rows, (1, "a Leak!", 0, 0, 0), (None, "leak", 0, 0, 0)], schema
    )
    clean_df = drop_contaminated(
        docs_df, create_df(spark, [(1, "leak")], BENCHMARK_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(clean_df, clean_rows)
    assert (
        drop_contaminated(docs_df, create_df(spark, [], BENCHMARK_SCHEMA)).count() == 5
    )
