"""Test MinHash clustering against brute-force pairwise Jaccard similarity."""

import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from questmill.llm import minhash, queries
from questmill.llm.minhash import drop_near_duplicates, find_near_duplicates
from questmill.llm.sketches import MinHash
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_df,
    lower,
    generate_text,
    words_of,
    write_corpus,
)
from tests.support import assert_rows_equal, read_rows


def extract_shingles(text: str | None, length: int) -> set[tuple]:
    words = words_of(lower(text))
    starts = range(max(len(words) - length + 1, bool(words)))
    return {tuple(words[i : i + length]) for i in starts}


def brute_force_dedup(
    docs: list[tuple], shingle_words: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets, labels = [
        extract_shingles(text, shingle_words) for _, text in docs
    ], list(range(len(docs)))
    indices_with_id = [n for n, (doc_id, _) in enumerate(docs) if doc_id is not None]
    for a, b in combinations(indices_with_id, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        is_similar = (
            100 * overlap
            >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            > 0
        )
        if is_similar or docs[a][0] == docs[b][0]:
            old_label, new_label = labels[a], labels[b]
            labels = [new_label if label == old_label else label for label in labels]
    min_ids = [
        min(docs[n][0] for n, other in enumerate(labels) if other == label)
        for label in labels
    ]
    return [
        (n, len(shingles), min_id, n == min_id)
        for (n, _), shingles, min_id in zip(docs, shingle_sets, min_ids)
    ]


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(
            ["", "ka", f"new{rng.randrange(10**9)}"]
        )
    return " ".join(words)


def assign_random_ids(rng: random.Random, texts: list) -> list[tuple]:
    return list(zip(rng.sample(range(-99, 9 * len(texts)), len(texts)), texts))


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate variants above and below the threshold, an edit chain, a shared passage and edge cases."""
    rng = random.Random(seed)
    base = generate_text(rng, 120)
    chain = [generate_text(rng, 100)]
    passage = generate_text(rng, 80)
    for _ in range(60):
        chain.append(apply_random_edits(rng, chain[-1], rng.choice([1, 1, 1, 3])))
    texts = [
        *chain,
        *(apply_random_edits(rng, base, rng.randrange(1, 7)) for _ in range(150)),
    ]
    texts += [f"{passage} {generate_text(rng, rng.randrange(60))}" for _ in range(100)]
    for _ in range(30):
        original = generate_text(rng, rng.randrange(1, 90))
        texts += [
            original,
            original.upper(),
            apply_random_edits(rng, original, rng.randrange(1, 4)),
        ]
    docs = assign_random_ids(
        rng,
        [
            *texts,
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            "a b",
            "A\tB",
            "a b a b a b",
            "a b a b",
        ],
    )
    return [*docs, *docs[:3], (None, base), (None, None), (docs[5][0], docs[70][1])]


@pytest.mark.parametrize(
    ("settings", "bounds"),
    [(MinHash(), {}), (MinHash(3, 85), {"max_bucket_nodes": 4, "block_nodes": 7})],
)
def test_components_match_brute_force(spark, spread_out, settings, bounds):
    docs = generate_near_duplicates(settings.percent)
    expected = brute_force_dedup(docs, settings.shingle_words, settings.percent)
    assert 100 < sum(is_kept for *_, is_kept in expected) < len(docs) - 100
    assert_rows_equal(
        find_near_duplicates(create_df(spark, docs), settings, **bounds), expected
    )


def test_job_groups_documents_at_threshold_but_not_below(spark, small_dir, tmp_path):
    def build_text(prefix: str, n_shingles: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(n_shingles + 2))

    long_text = generate_text(random.Random(1), 200_000)
    docs = [(row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")]
    docs += [
        (-1, build_text("a", 100)),
        (-2, build_text("a", 85)),
        (-3, build_text("b", 100)),
        (-4, build_text("b", 84)),
    ]
    docs += [
        (-5, long_text),
        (-6, f"{long_text} more"),
        (-7, long_text[: len(long_text) * 3 // 4]),
    ]
    result_df = queries.similar_document_groups(
        spark, write_corpus(tmp_path, documents=docs)
    )
    assert_rows_equal(result_df, brute_force_dedup(docs, 3, 85))
    assert_rows_equal(
        result_df.filter("doc_id < 0 AND NOT kept").select("doc_id"), [(-1,), (-5,)]
    )


def test_scales_linearly_with_large_clusters_and_shared_passage(spark, monkeypatch):
    rng = random.Random(3)
    tile_row_counts = []
    original_links_by = minhash._links_by
    base, template, passage = (" ".join(f"{c}{n}" for n in range(100)) for c in "abc")
    texts = [base, *(f"{base} {generate_text(rng, 14, 10**9)}" for _ in range(1000))]
    texts += [f"{template} {generate_text(rng, 14, 10**9)}" for _ in range(1000)]
    texts += [f"{passage} {generate_text(rng, 30, 10**9)}" for _ in range(1000)]

    def spy_links_by(rows, order, pairs):
        tile_row_counts.append(rows.count() if "tile" in order else 0)
        return original_links_by(rows, order, pairs)

    monkeypatch.setattr(minhash, "_links_by", spy_links_by)
    result_df = find_near_duplicates(
        create_df(spark, list(enumerate(texts))), MinHash(3, 85), block_nodes=20
    )
    expected = [(n, 0 if n <= 1000 else n) for n in range(len(texts))]
    assert_rows_equal(result_df.select("doc_id", "component_id"), expected)
    assert sum(tile_row_counts) < 2 * len(texts)


def test_dedup_preserves_columns_with_conflicting_names(spark):
    rows = [
        (n, text, "x", 1)
        for n, text in [(2, "A b"), (1, "a B"), (None, "a b"), (3, None)]
    ]
    docs_df = create_df(spark, [*rows, rows[1]], f"{DOCS_SCHEMA}, kept string, key int")
    assert_rows_equal(drop_near_duplicates(docs_df), [*rows[1:], rows[1]])


def test_signature_and_band_collision_rates_follow_jaccard_similarity():
    settings, n_pairs = MinHash(1, 85), 2000
    texts = [
        " ".join(f"{n}.{k}" for k in range(size))
        for n in range(n_pairs)
        for size in (85, 100)
    ]
    *_, signatures, bands = settings.sketch(pa.array(texts))
    signatures = np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(
        n_pairs, 2, -1
    )
    bands = bands.values.to_numpy().reshape(n_pairs, 2, -1)
    hash_matches = (signatures[:, 0] == signatures[:, 1]).sum(axis=1)
    band_matches = (bands[:, 0] == bands[:, 1]).sum(axis=1)
    assert hash_matches.mean() == pytest.approx(0.85 * settings.n_hashes, rel=0.01)
    assert hash_matches.std() == pytest.approx(
        math.sqrt(0.85 * 0.15 * settings.n_hashes), rel=0.1
    )
    assert band_matches.mean() == pytest.approx(0.85**6 * settings.n_bands, rel=0.03)
    assert hash_matches.min() >= settings.min_agreement and band_matches.min() > 0


def test_settings_are_derived_from_false_negative_rate():
    settings = MinHash(3, 85)
    exact_settings = MinHash(percent=100)
    n_hashes = settings.n_hashes
    min_agreement = settings.min_agreement
    binomial_pmf = [
        math.comb(n_hashes, n) * 0.85**n * 0.15 ** (n_hashes - n)
        for n in range(min_agreement + 1)
    ]
    assert sum(binomial_pmf[:-1]) <= settings.miss < sum(binomial_pmf)
    assert (1 - 0.85**6) ** settings.n_bands <= settings.miss
    assert (exact_settings.n_bands, exact_settings.min_agreement) == (
        1,
        exact_settings.n_hashes,
    )
    with pytest.raises(ValueError):
        MinHash(percent=0)
