"""Detect benchmark passages in training documents using winnowing (Schleimer et al., 2003).

Of all k-grams within a window of words, the one with the smallest hash is a *fingerprint*. Two
texts that share a window select the same k-gram from it, so joining on fingerprints finds every
shared window. An *anchor* is a fingerprint plus a few words of context. That is enough to extend
a match to a full window and verify it word by word, so full document text is never shuffled.

Before the join, a size-capped Bloom filter drops most anchors that appear in no benchmark item. A
larger benchmark only raises its false positive rate.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from questmill.llm.batches import add_arrow_columns, to_list_array
from questmill.llm.hashing import combine_hashes, is_run_start, window_hashes
from questmill.llm.steps import (
    join_results,
    document_key,
    store,
    materialize_with_stats,
    workspace,
)
from questmill.llm.words import ASCII_SYMBOLS, Words, split_words
from questmill.operators.common.joins import balanced_join, broadcast_if_small

MAX_FILTER_WORDS = 1 << 22

_ANCHORS = """
    n_words bigint,
    anchors array<struct<
        fingerprint bigint, position bigint, gram_words bigint, window_words bigint,
        before string, gram string, after string>>
"""


def find_contamination(
    docs: DataFrame, items: DataFrame, window_words: int = 10, gram_words: int = 7
) -> DataFrame:
    """Find the word spans in each row of ``docs`` that match a window of a benchmark item.

    ``items`` has ``item_id`` and ``text``. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lower-cased. A window is ``window_words`` consecutive words of an item, or
    all words of a shorter item. ``gram_words`` affects only performance.

    Returns ``doc_id``, ``n_words``, ``n_hit``, the merged ``hit_spans`` (zero-based word indices,
    end exclusive) and the sorted ``item_ids``. Null and empty texts have no words and match
    nothing. Duplicate items count once; an item with a null id produces hits but is not listed.
    Each text, however long, is processed by a single task that holds all its words in memory.
    """
    word_counts, hits = _find_hits(docs, items, window_words, gram_words)
    span_window = Window.partitionBy("key").orderBy("first_word", "end_word")
    prev_max_end = F.max("end_word").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_span_start = F.col("first_word") > F.coalesce("reach", F.lit(-1))
    starts = F.array_sort(F.collect_list(F.when(is_span_start, F.col("first_word"))))
    ends = F.array_sort(F.collect_list(F.when(is_span_start, F.col("reach"))))
    distinct_hits = hits.distinct().withColumn("reach", prev_max_end)
    merged_hits = distinct_hits.groupBy("key").agg(
        starts.alias("first_word"),
        F.array_append(ends, F.max("end_word")).alias("end_word"),
        F.array_sort(F.collect_set("item_id")).alias("item_ids"),
    )
    spans = F.coalesce(F.arrays_zip("first_word", "end_word"), F.array())
    zero = F.lit(0).cast("bigint")
    n_hit = F.aggregate(
        spans, zero, lambda total, span: total + span.end_word - span.first_word
    )
    return join_results(word_counts, F.col("key"), merged_hits).select(
        F.col("key.id").alias("doc_id"),
        "n_words",
        n_hit.alias("n_hit"),
        spans.alias("hit_spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window_words: int = 10, gram_words: int = 7
) -> DataFrame:
    """Return the rows for which ``find_contamination`` finds no hits, unchanged."""
    _, hits = _find_hits(docs, items, window_words, gram_words)
    contaminated = broadcast_if_small(hits.select("key.*").distinct())
    contaminated_keys = contaminated.select(F.struct("id", "digest").alias("key"))
    keyed_docs = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    return keyed_docs.join(contaminated_keys, "key", "anti").select("row.*")


def _find_hits(
    docs: DataFrame, items: DataFrame, window_words: int, gram_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's ``key`` and ``n_words``, and the word spans it shares with items."""
    if min(window_words, gram_words) < 1:
        raise ValueError("windows and k-grams need at least one word")
    spark = docs.sparkSession
    item_anchor_fn = partial(
        _item_anchors, window_words=window_words, gram_words=gram_words
    )
    items = add_arrow_columns(
        items.select("item_id", "text"), ["text"], lambda: item_anchor_fn, _ANCHORS
    )
    with workspace(spark) as scratch_dir:
        item_anchors = store(items.select("item_id", F.inline("anchors")), scratch_dir)
        lengths, count = item_anchors.agg(
            F.collect_set("window_words"), F.count("*")
        ).first()
        bloom = spark.sparkContext.broadcast(_build_bloom_filter(item_anchors, count))
        context_cols = (
            F.col(name).alias(f"item_{name}") for name in ("before", "gram", "after")
        )
        item_anchors = materialize_with_stats(
            item_anchors.select("fingerprint", "item_id", *context_cols).distinct()
        )

    def make_doc_anchor_fn() -> Callable:
        return partial(
            _document_anchors, lengths=lengths, gram_words=gram_words, bloom=bloom.value
        )

    texts = docs.select(document_key().alias("key"), "text")
    doc_anchors = store(
        add_arrow_columns(texts, ["text"], make_doc_anchor_fn, _ANCHORS).drop("text")
    )
    candidates = balanced_join(
        doc_anchors.select("key", F.inline("anchors")), item_anchors, "fingerprint"
    )
    overlap_before = _common_prefix_length(
        F.reverse(_split_words("before")), F.reverse(_split_words("item_before"))
    )
    overlap_after = _common_prefix_length(
        _split_words("after"), _split_words("item_after")
    )
    match_spans = candidates.filter(
        _split_words("gram") == _split_words("item_gram")
    ).select(
        "key",
        "item_id",
        "window_words",
        (F.col("position") - overlap_before).alias("first_word"),
        (F.col("position") + F.col("gram_words") + overlap_after).alias("end_word"),
    )
    hits = match_spans.filter(
        F.col("end_word") - F.col("first_word") >= F.col("window_words")
    )
    return doc_anchors.select("key", "n_words"), hits.drop("window_words")


def _split_words(col_name: str) -> Column:
    return F.array_remove(F.split(col_name, " "), "")


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the number of leading elements that two arrays share."""
    is_equal = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return F.array_position(F.array_append(is_equal, False), False) - 1


def _build_bloom_filter(anchors: DataFrame, count: int) -> np.ndarray:
    """Build a blocked Bloom filter in which each fingerprint sets two bits of one 64-bit word."""
    size = min(4 << count.bit_length(), MAX_FILTER_WORDS)
    block_index = F.shiftright("fingerprint", 12).bitwiseAND(size - 1).alias("index")
    first_mask, second_mask = (
        F.expr(f"shiftleft(1L, int(shiftright(fingerprint, {n}) & 63))") for n in (0, 6)
    )
    blocks = (
        anchors.groupBy(block_index)
        .agg(F.bit_or(first_mask.bitwiseOR(second_mask)).alias("bits"))
        .toArrow()
    )
    bloom = np.zeros(size, np.uint64)
    bloom[blocks["index"].to_numpy()] = blocks["bits"].to_numpy().view(np.uint64)
    return bloom


def _may_contain(bloom: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    blocks = bloom.take(((fingerprints >> 12) & (len(bloom) - 1)).view(np.int64))
    return (
        (blocks >> (fingerprints & 63)) & (blocks >> ((fingerprints >> 6) & 63)) & 1
    ) == 1


def _item_anchors(texts: pa.Array, window_words: int, gram_words: int) -> tuple:
    """Return each item's word count and anchors, capping the window at the item's length."""
    words = split_words(texts, ASCII_SYMBOLS, lower=True)
    hashes = words.hashes()
    window_lengths = np.minimum(words.counts, window_words)
    parts = []
    for length in set(window_lengths.tolist()) - {0}:
        window_starts = words.windows(length)
        window_starts = window_starts[
            window_lengths[words.text_of(window_starts)] == length
        ]
        parts.append((length, *_winnow(hashes, window_starts, length, gram_words)))
    return words.counts, _build_anchor_lists(words, parts, gram_words)


def _document_anchors(
    texts: pa.Array, lengths: Sequence[int], gram_words: int, bloom: np.ndarray
) -> tuple:
    """Return each document's word count and Bloom-filtered anchors for all item window lengths."""
    words = split_words(texts, ASCII_SYMBOLS, lower=True)
    hashes, parts = words.hashes(), []
    for length in lengths:
        positions, fingerprints = _winnow(
            hashes, words.windows(length), length, gram_words
        )
        is_candidate = _may_contain(bloom, fingerprints)
        parts.append((length, positions[is_candidate], fingerprints[is_candidate]))
    return words.counts, _build_anchor_lists(words, parts, gram_words)


def _winnow(
    hashes: np.ndarray, window_starts: np.ndarray, length: int, gram_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and fingerprints of the k-grams with the minimum hash in some window.

    Ties go to the rightmost k-gram.
    """
    grams_per_window = max(length - gram_words, 0) + 1
    gram_hashes = window_hashes(hashes, min(gram_words, length))
    min_hashes = gram_hashes[: max(len(gram_hashes) - grams_per_window + 1, 0)].copy()
    min_offsets = np.zeros(len(min_hashes), np.int32)
    for offset in range(1, grams_per_window):
        candidates = gram_hashes[offset : offset + len(min_hashes)]
        np.maximum(
            min_offsets, (candidates <= min_hashes) * np.int32(offset), out=min_offsets
        )
        np.minimum(min_hashes, candidates, out=min_hashes)
    positions = window_starts + min_offsets[window_starts]
    positions = positions[is_run_start(positions)]
    return positions, combine_hashes(gram_hashes[positions], length)


def _build_anchor_lists(words: Words, parts: list[tuple], gram_words: int) -> pa.Array:
    """Build one anchor list per text from batch-wide (window length, positions, fingerprints)."""
    columns = [
        [np.full(len(starts), length), starts, hashes.view(np.int64)]
        for length, starts, hashes in parts
    ]
    columns = np.hstack([np.zeros((3, 0), np.int64), *columns])
    lengths, positions, fingerprints = columns.take(np.argsort(columns[1]), axis=1)
    text_indices = words.text_of(positions)
    gram_lengths = np.minimum(lengths, gram_words)
    context_starts = np.maximum(
        positions + gram_lengths - lengths, words.bounds[text_indices]
    )
    context_ends = np.minimum(positions + lengths, words.bounds[text_indices + 1])
    anchors = {
        "fingerprint": fingerprints,
        "position": positions - words.bounds[text_indices],
        "gram_words": gram_lengths,
        "window_words": lengths,
        "before": words.phrases(context_starts, positions),
        "gram": words.phrases(positions, positions + gram_lengths),
        "after": words.phrases(positions + gram_lengths, context_ends),
    }
    offsets = np.searchsorted(text_indices, np.arange(len(words.bounds)))
    return to_list_array(pa.record_batch(anchors).to_struct_array(), offsets)
