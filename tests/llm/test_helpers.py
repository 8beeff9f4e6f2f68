"""Tests for word splitting, hashing, Arrow columns, sampling and connected components.

Results are compared with plain Python reference implementations.
"""

import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs
from pyspark.sql import functions as F

from questmill.llm.batches import add_arrow_columns, rebatch_by_key
from questmill.llm.components import EDGE_SCHEMA, connected_components
from questmill.llm.hash_arrays import (
    SHARDS_PER_VOLUME,
    LookupRequest,
    ShardStore,
    Volume,
)
from questmill.llm.hashing import distinct
from questmill.llm.steps import releasing_shuffles
from questmill.llm.training import collect_examples, sample_labelled_documents
from questmill.llm.words import split_words
from questmill.runtime import filesystem
from tests.llm.support import LABELS_SCHEMA, EDGE_CASE_TEXTS, create_df, lower, words_of
from tests.support import assert_rows_equal, get_physical_plan

TEXTS_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_TEXTS) | st.text("aaaaaaaB\0é \n\x1c", max_size=90)
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_split_words_matches_regex_and_hashes_without_collisions(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], lower=True)
    expected = [words_of(lower(text)) for text in texts]
    word_indices = np.arange(words.bounds[-1])
    actual_words = (
        words.single_spaced().phrases(word_indices, word_indices + 1).to_pylist()
    )
    assert actual_words == sum(expected, []) and words.counts.tolist() == list(
        map(len, expected)
    )
    hashes = words.hashes().tolist()
    assert (
        len(set(hashes))
        == len(set(actual_words))
        == len(set(zip(hashes, actual_words)))
    )


@given(st.lists(st.integers(0, 40) | st.integers(0, 2**64 - 1)))
def test_distinct_matches_numpy_even_when_keys_differ_only_in_low_bits(values):
    keys = np.array(values, np.uint64)
    expected = np.unique(keys, return_index=True, return_inverse=True)
    assert all(map(np.array_equal, distinct(keys), expected))


@given(st.lists(st.integers(-3, 3)), st.integers(1, 5))
def test_rebatch_by_key_preserves_rows_and_keeps_each_key_in_one_batch(
    keys, batch_size
):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    key_batches = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(table.to_batches(batch_size), "key")
    ]
    assert sum(key_batches, []) == sorted(keys)
    assert sum(len(set(batch)) for batch in key_batches) == len(set(keys))


def test_overlapping_shuffle_cleanup_contexts_restore_session_config(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    first = releasing_shuffles(spark)
    second = releasing_shuffles(spark)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(config_key) == "true"
    assert spark.conf.get(config_key) == "false"


def test_shard_lookup_matches_only_stored_keys(tmp_path):
    keys = np.sort(np.random.default_rng(1).integers(0, 2**64, 20_000, np.uint64))
    counts = np.vstack([keys % 700 + 1, keys % 3])
    store = ShardStore(f"file:{tmp_path}/with space")
    store.write_volume("table", 0, Volume.of(keys[::2], counts[:, ::2], np.uint32))
    counts[:, 1::2] = 0
    assert np.array_equal(
        store.answer(LookupRequest("table", 2, keys, keys * 0)), counts
    )


def test_lookup_across_volumes_matches_dict(tmp_path):
    rng = np.random.default_rng(2)
    store = ShardStore(str(tmp_path))
    shard_sizes = [0, 1, 70_000, *rng.integers(0, 900, 2 * SHARDS_PER_VOLUME - 3), 0, 0]
    shards, expected = [], {}
    for index, size in enumerate(shard_sizes):
        keys = np.unique(rng.integers(0, 2**64, size, np.uint64))
        counts = np.vstack([keys % 70_001 + 1, keys % (index + 1)])
        shards.append(Volume.of(keys, counts, np.uint32))
        for position, (key, key_counts) in enumerate(
            zip(keys.tolist(), counts.T.tolist())
        ):
            expected[key, index] = [*key_counts, position]
    for index, start in enumerate(range(0, len(shards), SHARDS_PER_VOLUME)):
        store.write_volume(
            "table", index, Volume.bind(shards[start : start + SHARDS_PER_VOLUME])
        )
    lookups = [*expected, *((key, key % len(shard_sizes)) for key, _ in expected)]
    actual = store.answer(LookupRequest("table", 3, *np.array(lookups, np.uint64).T))
    assert actual.T.tolist() == [expected.get(pair, [0, 0, 0]) for pair in lookups]


def test_shard_store_accepts_hadoop_s3a_scheme(tmp_path, monkeypatch):
    filesystems_by_uri = {"s3://made-up/model": (fs.LocalFileSystem(), str(tmp_path))}
    fake_fs = SimpleNamespace(
        FileSystem=SimpleNamespace(from_uri=filesystems_by_uri.__getitem__)
    )
    monkeypatch.setattr(filesystem, "fs", fake_fs)
    store = ShardStore("s3a://made-up/model")
    keys = np.array([5, 2**63], np.uint64)
    store.write_volume(
        "table", 0, Volume.of(keys, np.array([[7, 8]], np.uint64), np.uint64)
    )
    assert store.answer(LookupRequest("table", 1, keys, keys * 0)).tolist() == [[7, 8]]
    assert not store.is_mounted


def test_add_arrow_columns_replaces_existing_columns_and_evaluates_udf_once(spark):
    schema = "text string, SIZE string, `a.b` int"
    input_df = create_df(
        spark, [("abc", "old", 1), (None, None, 2), ("abc", "old", 1)], schema
    )

    def compute_lengths(texts: pa.Array) -> tuple:
        return ([len(text or "") for text in texts.to_pylist()],)

    result_df = add_arrow_columns(
        input_df, ["text"], lambda: compute_lengths, "size int", chunk_size=1
    )
    assert result_df.columns == ["text", "a.b", "size"]
    assert_rows_equal(result_df, [("abc", 1, 3), (None, 2, 0), ("abc", 1, 3)])
    assert get_physical_plan(result_df.filter("size > 0")).count("ArrowEvalPython") == 1


def test_sampling_respects_row_and_entry_limits_and_is_partition_independent(spark):
    docs_df = create_df(spark, [(n, f"text {n}") for n in range(400)] * 2)
    labels_df = create_df(
        spark, [(n, [0, 1, None, 7][n % 4]) for n in range(900)], LABELS_SCHEMA
    )
    sample_df = sample_labelled_documents(docs_df, labels_df, 20)
    assert sample_df.filter(F.col("label").isin(0, 1)).count() == 20
    assert_rows_equal(
        sample_labelled_documents(docs_df.repartition(5), labels_df.repartition(2), 20),
        sample_df,
    )
    examples = collect_examples(
        sample_df.withColumn("features", F.lit([1, 2, 3])), max_entries=31
    )
    assert len(examples.labels) == 10 and examples.bounds[-1] == 30


def test_connected_components_handles_long_chains_and_star_graph(spark, spread_out):
    nodes = random.Random(1).sample(range(-300, 600), 900)
    chain_a, chain_b, (hub, *leaves) = nodes[:300], nodes[300:600], nodes[600:]
    edges = [
        *zip(chain_a, chain_a[1:]),
        *zip(chain_b, chain_b[1:]),
        *((hub, node) for node in leaves),
    ]
    edges_df = create_df(
        spark, [(max(edge), min(edge)) for edge in edges * 2], EDGE_SCHEMA
    )
    components = (chain_a, chain_b, [hub, *leaves])
    expected = [
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    ]
    assert_rows_equal(connected_components(edges_df), expected)
