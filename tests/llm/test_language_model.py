"""Test the Kneser-Ney model against a dictionary-based reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from questmill.llm import queries
from questmill.llm.language_model import (
    NgramModel,
    estimate_discounts,
    score_texts,
    train_ngram_model,
)
from questmill.llm.ngram_counts import FAN_OUT, GRAMS, ShardLayout
from tests.llm.support import (
    DOCS_SCHEMA,
    create_df,
    lower,
    generate_overlapping_docs,
    generate_text,
    words_of,
)
from tests.support import read_rows

START, END = object(), object()


def extract_ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = [START] * (order - 1) + words_of(lower(text)) + [END]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


class ReferenceLanguageModel:
    def __init__(self, texts: list, order: int):
        counts = Counter(
            ngram for text in texts for ngram in extract_ngrams(text, order)
        )
        self.words = Counter(
            word for text in texts for (word,) in extract_ngrams(text, 1)
        )
        self.followers = defaultdict(Counter)
        self.cuts = {}
        for length in range(order, 0, -1):
            counts_of_counts = Counter(counts.values())
            self.cuts[length] = [
                0,
                *estimate_discounts([counts_of_counts[n] for n in range(5)]),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.freed = {
            context: sum(
                self.cuts[len(context) + 1][min(n, 3)] for n in word_counts.values()
            )
            for context, word_counts in self.followers.items()
        }
        self.totals = {
            context: word_counts.total()
            for context, word_counts in self.followers.items()
        }

    def chance(self, ngram: tuple) -> float:
        lower_order_prob = (
            self.chance(ngram[1:]) if len(ngram) > 1 else 1 / (len(self.words) + 1)
        )
        if (context := ngram[:-1]) not in self.totals:
            return lower_order_prob
        count = self.followers[context][ngram[-1]]
        discounted_count = count - self.cuts[len(ngram)][min(count, 3)]
        return (
            discounted_count + self.freed[context] * lower_order_prob
        ) / self.totals[context]


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts([0, 60, 20, 10, 5]) == pytest.approx([0.6, 1.1, 1.8])
    assert estimate_discounts([0, 60, 1, 10, 0]) == [0.5, 1.0, 1.5]


@pytest.mark.parametrize(
    ("order", "waves", "shard_tokens", "fan_out"),
    [
        (2, 1, 1500, FAN_OUT),
        (3, 3, 1500, FAN_OUT),
        (4, 2, 1500, FAN_OUT),
        (3, 2, 300, 6),
    ],
)
def test_scores_match_reference_model(
    spark, spread_out, tmp_path, order, waves, shard_tokens, fan_out
):
    docs = generate_overlapping_docs(order, 150)
    train_docs = [
        *docs[40:],
        *docs[40:45],
        (None, generate_text(random.Random(1), 20_000)),
    ]
    train_ngram_model(
        create_df(spark, train_docs), order, str(tmp_path), waves, shard_tokens, fan_out
    )
    model = NgramModel.load(str(tmp_path))
    reference = ReferenceLanguageModel([text for _, text in train_docs], order)
    assert (model.n_tokens, model.n_distinct_tokens) == (
        reference.words.total(),
        len(reference.words),
    )
    docs.append((None, generate_text(random.Random(2), 120_000 // order)))
    eval_df = create_df(spark, [*docs, *train_docs[-6:]])
    scored_rows = score_texts(eval_df, model).collect()
    scored_rows += score_texts(eval_df, model, max_mapped_bytes=0).collect()
    assert len(scored_rows) == 2 * (len(docs) + 6)
    smoothed_total = reference.words.total() + 0.1 * (len(reference.words) + 1)
    for row in scored_rows:
        counts = [reference.words[word] for (word,) in extract_ngrams(row.text, 1)]
        score = sum(
            math.log10(reference.chance(ngram))
            for ngram in extract_ngrams(row.text, order)
        )
        base_score = sum(math.log10((count + 0.1) / smoothed_total) for count in counts)
        expected = (
            len(counts),
            sum(map(bool, counts)),
            base_score,
            score,
            10 ** (-score / len(counts)),
        )
        assert row[2:] == pytest.approx(expected, rel=1e-9)
    for context in (extract_ngrams(docs[50][1], order)[0][:-1], ("ne",) * (order - 1)):
        total_prob = sum(
            reference.chance((*context, word)) for word in [*reference.words, "unknown"]
        )
        assert total_prob == pytest.approx(1)
    with pytest.raises(ValueError, match="not empty"):
        train_ngram_model(create_df(spark, train_docs), folder=str(tmp_path))


@pytest.mark.parametrize("wave_shards", [50, 5_000, 5_000_000])
def test_fan_out_is_bounded_regardless_of_shard_count(wave_shards):
    layout = ShardLayout("unused", 1, waves=2, wave_shards=wave_shards, fan_out=64)
    word_ids = np.random.default_rng(3).integers(2, 50_000, (3, 100_000), np.uint32)
    shard_ids = layout.parcels(GRAMS, word_ids, [np.ones(100_000, bool)])[
        "shard"
    ].to_pylist()
    assert len(shard_ids) <= 2 * 64
    assert all(
        any(shard_id in layout.shards_of_wave(wave) for wave in (0, 1))
        for shard_id in shard_ids
    )


def test_shuffle_batches_are_balanced_across_shards():
    layout = ShardLayout("unused", 1, wave_shards=16, fan_out=4)
    rng = np.random.default_rng(4)
    batches_per_shard = Counter()
    for word_ids in rng.integers(2, 50_000, (400, 2, 200), np.uint32):
        batches_per_shard.update(
            layout.parcels(GRAMS, word_ids, [np.ones(200, bool)])["shard"].to_pylist()
        )
    assert batches_per_shard.keys() == set(range(16))
    assert max(batches_per_shard.values()) < 1.4 * batches_per_shard.total() / 16


def test_model_trained_on_empty_corpus_scores_zero(spark):
    model = train_ngram_model(create_df(spark, []), waves=1)
    docs_df = create_df(
        spark, [(1, "a b", "old"), (None, None, None)], f"{DOCS_SCHEMA}, score string"
    )
    scored_rows = score_texts(docs_df, model).collect()
    assert scored_rows == [(1, "a b", 3, 0, 0, 0, 1), (None, None, 1, 0, 0, 0, 1)]


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    rows = queries.language_model_scores(spark, medium_dir).collect()
    texts = {row["doc_id"]: row["text"] for row in read_rows(medium_dir, "documents")}
    held_out = [row for row in rows if row.held_out]
    train_ids = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10}
    assert {row.doc_id for row in held_out} == texts.keys() - train_ids
    assert {row.train_tokens for row in rows} == {
        sum(len(extract_ngrams(texts[n], 1)) for n in train_ids)
    }
    assert sum(row.base_score for row in held_out) < sum(row.score for row in held_out)
