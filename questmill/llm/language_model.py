"""Train and apply an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. They are
left-padded so that every token has a full context. The highest order uses raw counts; lower orders
use continuation counts (the number of distinct preceding words). No pruning is applied.
"""

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from questmill.llm.batches import (
    add_arrow_columns,
    chunks,
    lengths_to_offsets,
    concat_ranges,
)
from questmill.llm.hash_arrays import LookupRequest, ShardStore
from questmill.llm.hashing import distinct
from questmill.llm.ngram_counts import (
    CONTEXTS,
    FAN_OUT,
    FIRST_WORD,
    GRAMS,
    PADDING,
    PARTIAL_COUNTS_SCHEMA,
    UNKNOWN,
    COUNT_WIDTHS,
    WORDS,
    ShardLayout,
    extend_keys,
    tallies,
)
from questmill.llm.routed_lookups import (
    LOOKUP_REQUEST_SCHEMA,
    answer_questions,
    pack_lookup_requests,
    unpack_answer,
)
from questmill.llm.steps import (
    join_results,
    distinct_documents,
    document_key,
    releasing_shuffles,
    compute_num_partitions,
    store,
    text_bytes,
    workspace,
)
from questmill.llm.words import split_words
from questmill.operators.common.joins import union_all
from questmill.runtime.filesystem import FileSystem
from questmill.runtime.scratch import new_scratch_dir

SHARD_TOKENS = 1 << 20
MAX_MAPPED_BYTES = 64 << 30
BASE_SMOOTHING = 0.1

_CHUNK_BYTES = 4 << 20
_BYTES_PER_NGRAM = 7
# Approximate number of bytes per distinct word in a chunk of prose.
_BYTES_PER_DISTINCT_WORD = 32
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_PADDING_HASH, _END_HASH = 0, 1 << 63
_METADATA_FILE = "model.json"
_SCORE_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double, perplexity double"


@dataclass(frozen=True)
class NgramModel:
    """Model metadata: shard layout, corpus size and count statistics per order, from unigrams up."""

    layout: ShardLayout
    n_tokens: int
    n_distinct_tokens: int
    tallies: list[list[int]]

    @property
    def size(self) -> int:
        """Estimated size of the model files in bytes."""
        return _BYTES_PER_NGRAM * sum(sum(stats[1:]) for stats in self.tallies)

    @classmethod
    def load(cls, folder: str) -> "NgramModel":
        """Load the model written to ``folder`` by a completed ``train_ngram_model`` run."""
        metadata = json.loads(ShardStore(folder).read_file(_METADATA_FILE).to_pybytes())
        return cls(
            ShardLayout(**metadata.pop("layout") | {"folder": folder}), **metadata
        )


def train_ngram_model(
    docs: DataFrame,
    order: int = 3,
    folder: str | None = None,
    waves: int = 4,
    shard_tokens: int = SHARD_TOKENS,
    fan_out: int = FAN_OUT,
) -> NgramModel:
    """Count all n-grams up to ``order`` and write the model to an empty shared ``folder``.

    Increasing ``waves`` reduces shuffle disk usage, ``shard_tokens`` limits memory per task, and
    ``fan_out`` limits the batches of partial counts a task emits. None of these affects scores.
    Duplicate rows are counted each time, and a null or empty text counts as one end token.
    """
    if order < 2 or fan_out < 2:
        raise ValueError("the order and the fan-out must be at least 2")
    spark = docs.sparkSession
    texts = docs.select("text")
    folder = folder or new_scratch_dir(spark, "ngram-model")
    fs = FileSystem(spark, folder)
    if fs.list_names(folder):
        raise ValueError(f"{folder} is not empty")
    word_shards = compute_num_partitions(
        spark, text_bytes(texts), _BYTES_PER_DISTINCT_WORD * shard_tokens
    )
    layout = ShardLayout(fs.qualify(folder), word_shards, fan_out=fan_out)
    with releasing_shuffles(spark):
        word_counts = _build_partial_counts(texts, layout, _word_partial_counts)
        n_tokens, *counts_of_counts = _count_unigrams(word_counts, layout, WORDS)[1]
        wave_shards = compute_num_partitions(spark, n_tokens, waves * shard_tokens)
        layout = replace(layout, waves=waves, wave_shards=wave_shards)
        stats = _count_ngrams_in_waves(
            _build_partial_counts(texts, layout, partial(_ngram_partial_counts, order)),
            layout,
            order,
        )
    model = NgramModel(
        layout, n_tokens, sum(counts_of_counts), [stats[n] for n in sorted(stats)]
    )
    ShardStore(layout.folder).write_file(
        _METADATA_FILE, json.dumps(asdict(model)).encode()
    )
    return model


def score_texts(
    docs: DataFrame, model: NgramModel, max_mapped_bytes: int = MAX_MAPPED_BYTES
) -> DataFrame:
    """Add each text's log10 probability as ``score``, and its per-token ``perplexity``.

    Also adds ``n_tokens``, the in-vocabulary token count ``n_known``, and ``base_score``, a unigram
    baseline with additive smoothing. All out-of-vocabulary words share one extra vocabulary entry.
    A null or empty text counts as one end token, and a model trained on an empty corpus scores
    everything 0. A very long text is scored by a single task, using about 40x its size in memory.

    Each entry stores a 32-bit fingerprint beyond the hash bits that select its slot, so an unseen
    n-gram gives a false positive about once in 300 million lookups. Word lookups never do.

    A model on a mounted filesystem is memory-mapped by every worker, avoiding a shuffle, if it is
    no larger than ``max_mapped_bytes``. That limit should fit in a machine's page cache. Otherwise,
    lookups are routed to the tasks that hold the relevant model files. Scores are the same.
    """
    folder = model.layout.folder
    if model.size > max_mapped_bytes or not ShardStore(folder).is_mounted:
        return join_results(
            docs, document_key(), _score_with_routed_lookups(docs, model)
        )

    def create_scorer() -> Callable:
        return partial(_score_batch, model, ShardStore(folder).answer)

    return add_arrow_columns(docs, ["text"], create_scorer, _SCORE_SCHEMA, _CHUNK_BYTES)


def estimate_discounts(stats: list[int]) -> list[float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from n-gram counts of counts."""
    if not all(stats[1:5]):
        return list(_FALLBACK_DISCOUNTS)
    ratio = stats[1] / (stats[1] + 2 * stats[2])
    estimates = [n - (n + 1) * ratio * stats[n + 1] / stats[n] for n in (1, 2, 3)]
    return [
        value if value > 0 else fallback
        for value, fallback in zip(estimates, _FALLBACK_DISCOUNTS)
    ]


def _build_partial_counts(
    texts: DataFrame, layout: ShardLayout, count_fn: Callable
) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = ShardStore(layout.folder)
        for batch in batches:
            for chunk in chunks(batch["text"], _CHUNK_BYTES):
                yield count_fn(batch["text"][chunk], layout, shards)

    return texts.mapInArrow(count_partition, PARTIAL_COUNTS_SCHEMA)


def _word_partial_counts(
    texts: pa.Array, layout: ShardLayout, _: ShardStore
) -> pa.RecordBatch:
    hashes = _token_hashes(texts, padding=0)[0]
    return layout.parcels(WORDS, [hashes], [np.ones(len(hashes), bool)])


def _ngram_partial_counts(
    length: int, texts: pa.Array, layout: ShardLayout, shards: ShardStore
) -> pa.RecordBatch:
    tokens = _TokenBatch(texts, layout, length)
    word_ids, _ = tokens.word_numbers(shards.answer)
    word_ids = word_ids.astype(np.min_scalar_type(word_ids.max())).take(tokens.word_at)
    end_positions = np.flatnonzero(word_ids != PADDING)
    ngrams = [
        word_ids.take(end_positions - offset) for offset in reversed(range(length))
    ]
    return layout.parcels(GRAMS, ngrams, [np.ones(len(end_positions), bool)])


def _count_unigrams(
    partial_counts: DataFrame, layout: ShardLayout, kind: str
) -> dict[int, list[int]]:
    """Write a unigram table; return its count statistics and any carried in the input."""
    spark = partial_counts.sparkSession
    tables_and_shards = ([(kind, 1)], range(layout.word_shards))
    with workspace(spark) as scratch_dir:
        staging_dir = FileSystem(spark, scratch_dir).qualify(scratch_dir)
        stats = tallies(layout.merge(partial_counts, *tables_and_shards, staging_dir))
        layout.bind(spark, *tables_and_shards, staging_dir)
    return stats


def _count_ngrams_in_waves(
    ngram_counts: DataFrame, layout: ShardLayout, order: int
) -> dict[int, list[int]]:
    """Write all n-gram and context tables from highest-order partial counts; return count stats."""
    spark = ngram_counts.sparkSession
    wave_outputs = []
    levels = [
        [
            (kind, length)
            for kind in [GRAMS] * (length > 1) + [CONTEXTS] * (length < order)
        ]
        for length in range(order, 0, -1)
    ]
    with workspace(spark) as scratch_dir:
        fs = FileSystem(spark, scratch_dir)
        counts_by_wave = ngram_counts.withColumn(
            "wave", F.expr(f"shard div {layout.wave_stride}")
        )
        counts_by_wave.write.partitionBy("wave").parquet(
            f"{scratch_dir}/longest", compression="none"
        )
        for wave in range(layout.waves):
            fs.make_folder(partition_dir := f"{scratch_dir}/longest/wave={wave}")
            partial_counts = spark.read.schema(PARTIAL_COUNTS_SCHEMA).parquet(
                partition_dir
            )
            shards, staging_dir = (
                layout.shards_of_wave(wave),
                f"{scratch_dir}/drafts-{wave}",
            )
            for tables in levels:
                partial_counts = layout.merge(
                    partial_counts, tables, shards, fs.qualify(staging_dir)
                )
            wave_outputs.append(store(partial_counts, scratch_dir))
            fs.discard(partition_dir)
            layout.bind(spark, list(chain(*levels)), shards, fs.qualify(staging_dir))
            fs.discard(staging_dir)
        return _count_unigrams(union_all(wave_outputs), layout, GRAMS)


def _token_hashes(texts: pa.Array, padding: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's padding, words and end token, and the text offsets."""
    words = split_words(texts, lower=True)
    offsets = lengths_to_offsets(words.counts + padding + 1)
    hashes = np.full(offsets[-1], _PADDING_HASH, np.uint64)
    hashes[concat_ranges(offsets[:-1] + padding, words.counts)] = words.hashes()
    hashes[offsets[1:] - 1] = _END_HASH
    return hashes, offsets


class _TokenBatch:
    """A batch of padded tokens, dictionary-encoded as distinct words and an index per position."""

    def __init__(self, texts: pa.Array, layout: ShardLayout, order: int):
        hashes, self.bounds = _token_hashes(texts, padding=order - 1)
        words, _, self.word_at = distinct(hashes)
        self.word_question = LookupRequest(f"{WORDS}-1", 2, words, layout.shards(words))
        self._layout, self._order = layout, order

    def word_numbers(self, answer: Callable) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's compact ID, derived from its vocabulary position, and its count."""
        counts, entries = answer(self.word_question)
        positions = entries * self._layout.word_shards + self.word_question.shards.view(
            np.int64
        )
        word_ids = np.where(counts > 0, FIRST_WORD + positions, UNKNOWN)
        word_ids[self.word_question.keys == _PADDING_HASH] = PADDING
        return word_ids.view(np.uint64), counts

    def gram_questions(self, word_ids: np.ndarray) -> Iterator[LookupRequest]:
        """Yield lookup requests for unigrams, then for each higher order's contexts and n-grams.

        Single-word tables are queried per distinct word, and all other tables per position.
        """

        def build_request(
            kind: str, length: int, previous_ids: np.ndarray | None
        ) -> LookupRequest:
            shards = self._layout.shards(keys, previous_ids)
            return LookupRequest(f"{kind}-{length}", COUNT_WIDTHS[kind], keys, shards)

        keys = extend_keys(None, word_ids)
        yield build_request(GRAMS, 1, None)
        for length in range(2, self._order + 1):
            yield build_request(CONTEXTS, length - 1, word_ids)
            if length == 2:
                keys, word_ids = keys.take(self.word_at), word_ids.take(self.word_at)
            keys = extend_keys(np.roll(keys, 1), word_ids)
            yield build_request(GRAMS, length, np.roll(word_ids, 1))


def _score_with_routed_lookups(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Score each distinct document ``key``. Each block looks up its words, then its n-grams."""
    (distinct_docs, n_bytes), layout, order = (
        distinct_documents(docs),
        model.layout,
        len(model.tallies),
    )
    n_blocks = F.lit(compute_num_partitions(docs.sparkSession, n_bytes, _CHUNK_BYTES))
    blocks = distinct_docs.select(
        F.pmod(F.xxhash64("key"), n_blocks).alias("block"), "key.*", "text"
    )
    route_lookups = partial(
        answer_questions, folder=layout.folder, spread=1 + n_bytes // max(model.size, 1)
    )

    def request_words(rows: pa.Table) -> pa.Table:
        tokens = _TokenBatch(rows["text"], layout, order)
        return pack_lookup_requests(rows["block"][0], [tokens.word_question])

    def request_ngrams(rows: pa.Table, responses: pa.Table) -> pa.Table:
        tokens = _TokenBatch(rows["text"], layout, order)
        word_ids, _ = tokens.word_numbers(partial(unpack_answer, responses))
        return pack_lookup_requests(rows["block"][0], tokens.gram_questions(word_ids))

    def score_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        scores = _score_batch(model, partial(unpack_answer, responses), rows["text"])
        return pa.table([rows["id"], rows["digest"], *scores], schema.names)

    blocks = blocks.groupBy("block")
    schema = StructType.fromDDL(f"id long, digest long, {_SCORE_SCHEMA}")
    words = route_lookups(blocks.applyInArrow(request_words, LOOKUP_REQUEST_SCHEMA))
    ngrams = route_lookups(
        blocks.cogroup(words.groupBy("block")).applyInArrow(
            request_ngrams, LOOKUP_REQUEST_SCHEMA
        )
    )
    scores_df = blocks.cogroup(words.union(ngrams).groupBy("block")).applyInArrow(
        score_block, schema
    )
    return scores_df.withColumn("key", F.struct("id", "digest")).drop("id", "digest")


def _score_batch(model: NgramModel, answer: Callable, texts: pa.Array) -> tuple:
    order = len(model.tallies)
    tokens = _TokenBatch(texts, model.layout, order)
    word_ids, counts = tokens.word_numbers(answer)
    responses = map(answer, tokens.gram_questions(word_ids))
    probs = _token_probabilities(model, responses, tokens.word_at)
    smoothed_total = model.n_tokens + BASE_SMOOTHING * (model.n_distinct_tokens + 1)
    base_scores = np.log10((counts + BASE_SMOOTHING) / smoothed_total).take(
        tokens.word_at
    )
    is_token = (word_ids != PADDING).take(tokens.word_at)
    token_metrics = (
        np.minimum(counts, 1).take(tokens.word_at),
        base_scores,
        np.log(probs) / math.log(10),
    )
    sums = [
        np.add.reduceat(values * is_token, tokens.bounds[:-1])
        for values in token_metrics
    ]
    n_tokens = np.diff(tokens.bounds) - (order - 1)
    return n_tokens, *sums, 10 ** (-sums[-1] / n_tokens)


def _token_probabilities(
    model: NgramModel, responses: Iterator[np.ndarray], word_indices: np.ndarray
) -> np.ndarray:
    """Compute the probability at each position from responses in ``gram_questions`` order."""
    discounts_by_order = [
        np.array([0.0, *estimate_discounts(stats)]) for stats in model.tallies
    ]
    total, n1, n2, *n3_plus = model.tallies[0]
    scale, backoff = _interpolation_weights(
        np.array([[total], [n1], [n2], [sum(n3_plus)]]), discounts_by_order[0]
    )
    (counts,) = next(responses)
    uniform_prob = 1 / (model.n_distinct_tokens + 1)
    probs = (
        scale * (counts - discounts_by_order[0].take(counts, mode="clip"))
        + backoff * uniform_prob
    )
    for length, discounts in enumerate(discounts_by_order[1:], 2):
        contexts = next(responses)
        # A known n-gram with no context entry had a single continuation, seen once.
        contexts[:2] += (counts > 0) & (contexts[0] == 0)
        scale, backoff = _interpolation_weights(contexts, discounts)
        if length == 2:
            probs, scale, backoff = (
                values.take(word_indices) for values in (probs, scale, backoff)
            )
        (counts,) = next(responses)
        discounted_counts = counts - discounts.take(counts, mode="clip")
        probs[1:] = scale[:-1] * discounted_counts[1:] + backoff[:-1] * probs[1:]
    return probs


def _interpolation_weights(
    contexts: np.ndarray, discounts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each context's scale for discounted counts and its lower-order backoff weight."""
    totals, *counts_of_counts = contexts
    discount_mass = sum(
        row * discount for row, discount in zip(counts_of_counts, discounts[1:])
    )
    scale = 1 / np.maximum(totals, 1)
    return scale, discount_mass * scale + (totals == 0)
