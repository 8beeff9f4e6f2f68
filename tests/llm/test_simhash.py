"""Test SimHash fingerprints and connected components against brute-force pairwise comparison."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from questmill.llm import queries, simhash
from tests.llm.support import (
    DOCS_SCHEMA,
    create_df,
    lower,
    generate_overlapping_docs,
    generate_text,
    words_of,
    write_corpus,
)
from tests.support import assert_rows_equal, get_physical_plan


def reference_simhash(text: str | None) -> int:
    words = words_of(lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    components = {}
    for root_id in sorted(fingerprints):
        stack = [] if root_id in components else [root_id]
        while stack:
            current = fingerprints[stack.pop()]
            neighbors = [
                n
                for n in fingerprints.keys() - components
                if (fingerprints[n] ^ current).bit_count() <= max_distance
            ]
            components |= dict.fromkeys(neighbors, root_id)
            stack += neighbors
    return components


def to_signed_int64(value: int) -> int:
    return int.from_bytes(value.to_bytes(8), signed=True)


def test_job_matches_brute_force(spark, tmp_path):
    rng = random.Random(1)
    original = generate_text(rng, 400)
    docs = dict(generate_overlapping_docs(1, 60)) | {9999: generate_text(rng, 30_000)}
    docs |= {n: f"{original} {generate_text(rng, n % 6)}" for n in range(1000, 1060)}
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in docs.items()}
    components = find_connected_components(fingerprints, 2)
    assert len(set(components.values())) < len(set(fingerprints.values()))
    result_df = queries.near_duplicate_groups(
        spark, write_corpus(tmp_path, documents=docs.items())
    )
    assert_rows_equal(
        result_df, [(n, f"{fingerprints[n]:016x}", components[n]) for n in docs]
    )


@pytest.mark.parametrize(
    ("distance", "task_size"), [(0, 10_000), (2, 120), (4, 10_000)]
)
def test_components_are_independent_of_trie_partitioning(
    spark, spread_out, distance, task_size
):
    rng = random.Random(distance)
    values = [0, 2**64 - 1, 2**63, 2**63 - 1]
    values += [rng.getrandbits(rng.choice([56, 64])) for _ in range(100)]
    for _ in range(900):
        flipped_bits = rng.sample(
            [*range(64), *range(52, 64), *range(52, 64)], rng.randrange(6)
        )
        values.append(rng.choice(values) ^ sum(1 << bit for bit in set(flipped_bits)))
    fingerprints = dict(zip(rng.sample(range(5000), len(values)), values))
    rows = [(n, to_signed_int64(value)) for n, value in fingerprints.items()]
    fingerprints_df = create_df(spark, rows, "doc_id bigint, fingerprint bigint")
    components = find_connected_components(fingerprints, distance)
    clustered_df = simhash.cluster_fingerprints(fingerprints_df, distance, task_size)
    assert_rows_equal(clustered_df, [(n, value, components[n]) for n, value in rows])


def test_short_text_fingerprint_matches_spark_xxhash64(spark):
    docs_df = create_df(
        spark, [(1, " Two\n\nWÖRDS ", "old")], f"{DOCS_SCHEMA}, fingerprint string"
    )
    matches_xxhash = F.col("fingerprint") == F.xxhash64(F.lit("two wÖrds"))
    assert simhash.with_fingerprints(docs_df).filter(matches_xxhash).count() == 1


def test_dedup_keeps_one_row_per_component(spark):
    schema = f"{DOCS_SCHEMA}, row string, place string, component_id string"
    docs = [
        (5, "a b c d"),
        *[(3, "A b  c d")] * 2,
        (None, "a b c d"),
        (8, ""),
        (7, None),
    ]
    docs_df = create_df(spark, [(*row, "r", None, "c") for row in docs], schema)
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(
        deduped_df, [(*docs[index], "r", None, "c") for index in (1, 3, 5)]
    )


def test_dedup_keeps_non_duplicate_text_when_rows_share_an_id(spark, spread_out):
    docs = [
        (1, "a b c d"),
        (3, "a b c d"),
        (3, "w x y z"),
        (4, "w x y z"),
        (None, "w x y z"),
    ]
    deduped_df = simhash.drop_near_duplicates(create_df(spark, docs))
    assert_rows_equal(deduped_df, [docs[0], docs[2], docs[4]])


def test_dedup_avoids_shuffling_text_when_duplicates_are_few(spark):
    docs = [(1, "a b c d"), (2, "a b c d"), (3, "w x y z")]
    deduped_df = simhash.drop_near_duplicates(create_df(spark, docs))
    assert "hashpartitioning" not in get_physical_plan(deduped_df)
    assert_rows_equal(deduped_df, [docs[0], docs[2]])
