"""Select documents similar to a target corpus by importance resampling (Xie et al., 2023).

Both corpora are modelled by their hashed word n-gram frequencies. A document's weight is its
log-likelihood ratio under the two models, and Gumbel top-k sampling selects documents without
replacement. Weights and noise are fixed-point integers (thousandths), so sums are order-independent.

The texts in a batch are concatenated with a sentinel after each, so a single regex pass tokenizes
them all. A binary search over the text offsets maps each word back to its text, so that n-grams
spanning two texts can be masked out before counting.
"""

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questmill.llm.batches import (
    CHUNK_SIZE,
    add_arrow_columns,
    chunks,
    flatten_bytes,
    columns_except,
)
from questmill.llm.steps import store, materialize_with_stats, workspace
from questmill.operators.common.joins import balanced_join
from questmill.operators.common.ordering import with_row_index

SCALE = 1000

_SENTINEL = b"\0"
_WORD = re.compile(rb"([0-9A-Za-z\x80-\xFF]+)")
_WORD_END = re.compile(rb"[^0-9A-Za-z\x80-\xFF]|\Z")
# Only a batch containing a very long text exceeds this size and needs multiple passes.
_PASS_BYTES = 2 * CHUNK_SIZE


class ExtractedFeatures(NamedTuple):
    """The text index of each word, and the text index and hash bucket of each feature."""

    word_texts: np.ndarray
    texts: np.ndarray
    buckets: np.ndarray


@dataclass(frozen=True)
class NgramFeaturizer:
    """Hashes all n-grams of ``min_words`` to ``max_words`` words into ``n_buckets`` with CRC-32.

    A word is a run of ASCII alphanumeric or non-ASCII characters. Only A-Z is lower-cased.
    """

    min_words: int = 1
    max_words: int = 2
    n_buckets: int = 10_000

    def __post_init__(self):
        if not 1 <= self.min_words <= self.max_words or self.n_buckets < 1:
            raise ValueError("features need a range of lengths from 1 up, and a bucket")

    def find(self, texts: pa.Array) -> Iterator[ExtractedFeatures]:
        """Extract the words and n-gram features of a batch in chunks of bounded size."""
        words, text_ids = [], np.zeros(0, np.int64)
        for new_words, new_text_ids in _tokenize_words(texts):
            overlap = min(len(words), self.max_words - 1)
            words = words[len(words) - overlap :] + new_words
            text_ids = np.append(text_ids[len(text_ids) - overlap :], new_text_ids)
            features = []
            for n in range(self.min_words, self.max_words + 1):
                start = max(overlap - n + 1, 0)
                shifted_words = [words[start + shift :] for shift in range(n)]
                ngrams = (
                    map(b" ".join, zip(*shifted_words)) if n > 1 else shifted_words[0]
                )
                hashes = np.fromiter(
                    map(zlib.crc32, ngrams), np.uint32, len(shifted_words[-1])
                )
                end_text_ids = text_ids[start + n - 1 :]
                in_same_text = text_ids[start : start + len(hashes)] == end_text_ids
                features.append(
                    (end_text_ids[in_same_text], hashes[in_same_text] % self.n_buckets)
                )
            yield ExtractedFeatures(new_text_ids, *map(np.concatenate, zip(*features)))


@dataclass(frozen=True)
class ImportanceModel:
    """A featurizer and the per-bucket log ratio (``gains``) a feature adds to a text's weight."""

    features: NgramFeaturizer
    gains: np.ndarray


def count_features(
    docs: DataFrame, featurizer: NgramFeaturizer = NgramFeaturizer()
) -> DataFrame:
    """Return the feature ``count`` of each non-empty ``bucket`` over all texts, untruncated."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(featurizer.n_buckets, np.int64)
        for batch in batches:
            for chunk in chunks(batch["text"]):
                for features in featurizer.find(batch["text"][chunk]):
                    counts += np.bincount(features.buckets, minlength=len(counts))
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "count": counts[nonempty_buckets]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "bucket bigint, count bigint"
    )
    return partial_counts.groupBy("bucket").agg(F.sum("count").alias("count"))


def fit_importance_model(
    docs: DataFrame, target: DataFrame, featurizer: NgramFeaturizer = NgramFeaturizer()
) -> ImportanceModel:
    """Fit an importance model from the ``text`` columns of the source and target corpora.

    A bucket's gain is the log ratio of its target and source frequencies with add-one smoothing,
    in thousandths rounded down. An empty table therefore gives a uniform distribution. Duplicate
    rows are counted each time they occur.
    """
    source_counts, target_counts = np.ones((2, featurizer.n_buckets), np.int64)
    for counts, corpus in ((source_counts, docs), (target_counts, target)):
        for bucket, count in count_features(corpus, featurizer).collect():
            counts[bucket] += count
    ratios = (
        target_counts
        * float(source_counts.sum())
        / (source_counts * float(target_counts.sum()))
    )
    log_ratios = [math.floor(SCALE * math.log(ratio)) for ratio in ratios]
    return ImportanceModel(featurizer, np.array(log_ratios))


def with_importance_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight``, the sum of the features' log ratios.

    All three are 0 for a null or empty text. A very long text is processed a few megabytes at a
    time, so it needs about 100 MB of memory beyond its own size.
    """

    def compute_weights(texts: pa.Array) -> np.ndarray:
        totals = np.zeros((3, len(texts)), np.int64)
        for features in model.features.find(texts):
            totals[0] += np.bincount(features.word_texts, minlength=len(texts))
            totals[1] += np.bincount(features.texts, minlength=len(texts))
            weights = np.bincount(
                features.texts, model.gains.take(features.buckets), len(texts)
            )
            totals[2] += weights.astype(np.int64)
        return totals

    schema = "n_words bigint, n_features bigint, weight bigint"
    return add_arrow_columns(docs, ["text"], lambda: compute_weights, schema)


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    percent: int,
    seed: int = 0,
    min_words: int = 0,
) -> DataFrame:
    """Return each row's ``doc_id``, ``with_importance_weights`` columns, ``score`` and ``rank``.

    The score is the weight plus Gumbel noise. Among rows with at least ``min_words`` words, the
    top ``percent`` by score (rounded down) are sampled and ranked from 1; all other rows have a
    null rank. Ties go to the smaller id. The noise depends only on ``seed`` and the id, so
    duplicate rows tie and get consecutive ranks, and a row with a null id has a null score and is
    neither counted nor sampled.
    """
    weighted = with_importance_weights(docs.select("doc_id", "text"), model).drop(
        "text"
    )
    scored = weighted.withColumn(
        "score", F.col("weight") + gumbel_noise("doc_id", seed)
    )
    is_excluded = (F.col("n_words") < min_words) | F.col("score").isNull()
    # The last sort key spreads duplicate rows across range partitions to avoid skew.
    sort_keys = {
        "is_out": is_excluded,
        "falling": -F.col("score"),
        "copy": F.monotonically_increasing_id(),
    }
    with workspace(docs.sparkSession) as scratch_dir:
        keyed = store(scored.withColumns(sort_keys), scratch_dir)
        sample_size = keyed.filter(~F.col("is_out")).count() * min(percent, 100) // 100
        ordered = with_row_index(keyed, ["is_out", "falling", "doc_id", "copy"])
    rank = F.when(F.col("position") < sample_size, F.col("position") + 1)
    return ordered.select(*scored.columns, rank.alias("rank"))


def sample_documents(
    docs: DataFrame,
    model: ImportanceModel,
    percent: int,
    seed: int = 0,
    min_words: int = 0,
) -> DataFrame:
    """Return the rows sampled by ``resample``, with all their columns and their ``rank``.

    Rows sharing an id are one document: if any is sampled, all are returned with the best rank.
    """
    ranks = resample(docs, model, percent, seed, min_words).filter(
        F.col("rank").isNotNull()
    )
    best_ranks = materialize_with_stats(
        ranks.groupBy("doc_id").agg(F.min("rank").alias("rank"))
    )
    rows = docs.select("doc_id", F.struct(*columns_except(docs, ["rank"])).alias("row"))
    return balanced_join(rows, best_ranks, "doc_id").select("row.*", "rank")


def gumbel_noise(key: str, seed: int) -> Column:
    """Derive standard Gumbel noise, in thousandths, from the first 32 bits of SHA-256(seed:key)."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return F.floor(-SCALE * F.log(-F.log(uniform)))


def _tokenize_words(texts: pa.Array) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Yield chunks of lower-cased words, with the index of the text each word belongs to."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.binary()), b"", _SENTINEL, null_handling="replace"
    )
    data, offsets = flatten_bytes(terminated)
    start = 0
    while start < len(data):
        end = _WORD_END.search(data, start + _PASS_BYTES).end()
        segments = _WORD.split(data[start:end].tobytes().lower())
        segment_ends = start + np.cumsum(
            np.fromiter(map(len, segments), np.int64, len(segments))
        )
        yield segments[1::2], np.searchsorted(offsets, segment_ends[:-1:2], "right") - 1
        start = end
