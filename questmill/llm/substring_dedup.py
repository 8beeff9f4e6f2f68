"""Substring deduplication across documents by iteratively doubling the window size.

A window of words can only be a duplicate if both of its halves are. All windows of a short seed
size are therefore compared first, reducing the corpus to the *segments* in which every window is
duplicated. Only those are searched at twice the size, and so on, until no candidates remain.

Each level has three steps. Segments are partitioned into *blocks* of a few megabytes, and each
block sends the hashes of its distinct windows to hash *buckets*. Each bucket returns one duplicate
flag per hash. The block then splits its segments by those flags. A window is sent only once per
block and without its position, so even a passage in a third of all documents is not a hot key.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questmill.llm.batches import (
    add_arrow_columns,
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    to_string_array,
)
from questmill.llm.hashing import DistinctKeys, group_by_bucket, distinct, window_hashes
from questmill.llm.steps import (
    join_results,
    distinct_documents,
    document_key,
    compute_num_partitions,
    store,
    text_bytes,
    workspace,
)
from questmill.llm.words import Words, split_words

BLOCK_BYTES = 4 << 20

_SEGMENT_SCHEMA = "key struct<id bigint, digest bigint>, first_word bigint, end_word bigint, text string"
_DEDUP_RESULT_SCHEMA = """
    text string, n_words bigint, n_removed bigint,
    removed_spans array<struct<first_word bigint, end_word bigint>>
"""
_KEY_ARROW_TYPE = pa.struct({"id": pa.int64(), "digest": pa.int64()})
_MAX_DOC_ID = np.iinfo(np.int64).max


def remove_duplicate_substrings(
    docs: DataFrame,
    min_words: int = 13,
    seed_words: int = 4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every run of ``min_words`` words also found in a document with a smaller ``doc_id``.

    The input texts are split on ASCII whitespace and words are compared without normalization.
    Replaces ``text`` with the remaining text, preserving whitespace, and adds ``n_words``,
    ``n_removed`` and ``removed_spans`` (zero-based word indices, end exclusive).

    Doubling stops early if no candidates remain, and otherwise at ``min_words``, since a longer
    duplicate is a chain of such windows. Windows are compared by hash. Collisions at earlier
    levels only retain extra candidates; the final level compares 64 bits within each bucket.

    A null text stays null and has no words. Duplicates within a document, or between rows with
    the same id, are kept. Null ids sort last. A very long text is never split, so it increases
    the size of its block and the memory usage of that task.
    """
    if min(min_words, seed_words) < 1:
        raise ValueError("a window needs at least one word")
    with workspace(docs.sparkSession) as scratch_dir:
        *_, (_, duplicates) = iter_candidate_levels(
            docs, seed_words, min_words, block_bytes, scratch_dir
        )
        spans = F.collect_set(F.struct("first_word", "end_word")).alias("removed_spans")
        spans_df = store(duplicates.groupBy("key").agg(spans))
    docs_with_spans = join_results(docs, document_key(), spans_df)
    return add_arrow_columns(
        docs_with_spans,
        ["text", "removed_spans"],
        lambda: _remove_spans,
        _DEDUP_RESULT_SCHEMA,
    )


def iter_candidate_levels(
    docs: DataFrame,
    seed_words: int = 4,
    final_words: int | None = None,
    block_bytes: int = BLOCK_BYTES,
    within: str | None = None,
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each doubled window size with its candidates, up to the first size that has none.

    Candidates are the segments in which every window of that size has a hash match in another
    document, with columns ``key``, ``first_word``, ``end_word`` and ``text``. If ``final_words``
    is set, candidates are at least that long, and a final level of that size keeps only the
    segments that duplicate an earlier document.
    """
    segments, total_bytes = distinct_documents(docs)
    segments = segments.withColumn("first_word", F.lit(0))
    window_size = seed_words
    while True:
        window_size = min(window_size, final_words or window_size)
        level = _WindowLevel(
            window_size, final_words or 1, later_only=window_size == final_words
        )
        segments = store(level.run(segments, total_bytes, block_bytes), within)
        yield window_size, segments
        if level.later_only or not (total_bytes := text_bytes(segments)):
            return
        window_size *= 2


@dataclass(frozen=True)
class _Block:
    """A block's segments (``stretches``), their windows, and the order their hashes are sent in."""

    stretches: pa.Table
    words: Words
    firsts: np.ndarray
    ids: np.ndarray
    hashes: DistinctKeys
    sent: np.ndarray
    buckets: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, segments: pa.Table, window_size: int, n_buckets: int) -> "_Block":
        doc_ids = (
            segments["key"]
            .combine_chunks()
            .field("id")
            .fill_null(_MAX_DOC_ID)
            .to_numpy()
        )
        segments = segments.take(np.argsort(doc_ids))
        words = split_words(segments["text"])
        window_starts = words.windows(window_size)
        word_hashes = words.hashes()
        hashes = distinct(window_hashes(word_hashes, window_size)[window_starts])
        # Bucket by the sum of a window's word hashes, which adds to the hash bits compared.
        prefix_sums = lengths_to_offsets(word_hashes.view(np.int64))
        distinct_starts = window_starts[hashes.firsts]
        bucketed = group_by_bucket(
            (prefix_sums[distinct_starts + window_size] - prefix_sums[distinct_starts])
            % n_buckets
        )
        window_doc_ids = np.repeat(np.sort(doc_ids), words.window_counts(window_size))
        return cls(segments, words, window_starts, window_doc_ids, hashes, *bucketed)


@dataclass(frozen=True)
class _WindowLevel:
    """A search at one window size. ``later_only`` excludes each window's earliest document."""

    length: int
    min_words: int
    later_only: bool

    def run(self, segments: DataFrame, total_bytes: int, block_bytes: int) -> DataFrame:
        """Reduce ``segments``, of size ``total_bytes``, to their runs of duplicate windows."""
        num_partitions = compute_num_partitions(
            segments.sparkSession, total_bytes, block_bytes
        )
        block_id = F.pmod(F.xxhash64("key"), F.lit(num_partitions)).alias("block")
        blocks = segments.select(block_id, "key", "first_word", "text").groupBy("block")
        requests = blocks.applyInArrow(
            lambda table: self._ask(_Block.of(table, self.length, num_partitions)),
            "bucket bigint, block bigint, hashes binary, ids binary",
        )
        responses = requests.groupBy("bucket").applyInArrow(
            lambda table: self._answer(table),
            "bucket bigint, block bigint, flags binary",
        )
        return blocks.cogroup(responses.groupBy("block")).applyInArrow(
            lambda table, flags: self._cut(
                _Block.of(table, self.length, num_partitions), flags
            ),
            _SEGMENT_SCHEMA,
        )

    def _ask(self, block: _Block) -> pa.Table:
        hashes = block.hashes.keys[block.sent]
        if self.later_only:
            doc_ids = to_binary_array(
                block.ids[block.hashes.firsts[block.sent]], block.offsets
            )
        else:
            hashes = hashes.astype(np.uint32)
            doc_ids = pa.nulls(len(block.buckets), pa.binary())
        block_ids = pa.repeat(block.stretches["block"][0], len(block.buckets))
        columns = [
            block.buckets,
            block_ids,
            to_binary_array(hashes, block.offsets),
            doc_ids,
        ]
        return pa.table(columns, ["bucket", "block", "hashes", "ids"])

    def _answer(self, requests: pa.Table) -> pa.Table:
        data, offsets = flatten_bytes(requests["hashes"])
        if self.later_only:
            hashes = data.view(np.uint64)
            doc_ids = flatten_bytes(requests["ids"])[0].view(np.int64)
            groups = distinct(hashes).inverse
            min_doc_ids = np.full(len(hashes), _MAX_DOC_ID)
            np.minimum.at(min_doc_ids, groups, doc_ids)
            flags = min_doc_ids[groups] < doc_ids
        else:
            hashes = data.view(np.uint32)
            groups = distinct(hashes.astype(np.uint64) << 32).inverse
            flags = np.bincount(groups)[groups] > 1
        routing_keys = requests.select(["bucket", "block"])
        return routing_keys.append_column(
            "flags", to_binary_array(flags, offsets // hashes.itemsize)
        )

    def _cut(self, block: _Block, responses: pa.Table) -> pa.Table:
        groups = block.hashes.inverse
        is_flagged = np.empty(len(block.sent), bool)
        is_flagged[block.sent] = flatten_bytes(responses.sort_by("bucket")["flags"])[0]
        in_later_doc = block.ids > block.ids[block.hashes.firsts][groups]
        if not self.later_only:
            is_flagged[groups[in_later_doc]] = True
        duplicate_starts = block.firsts[in_later_doc | is_flagged[groups]]
        segment_indices = block.words.text_of(duplicate_starts)
        # Adding the segment index keeps runs from crossing segment boundaries.
        run_bounds = np.flatnonzero(
            np.diff(duplicate_starts + segment_indices, prepend=-2, append=-2) != 1
        )
        starts = duplicate_starts[run_bounds[:-1]]
        ends = duplicate_starts[run_bounds[1:] - 1] + self.length
        is_long_enough = ends - starts >= self.min_words
        starts = starts[is_long_enough]
        ends = ends[is_long_enough]
        segment_indices = segment_indices[run_bounds[:-1]][is_long_enough]
        word_offsets = (
            block.stretches["first_word"].to_numpy()[segment_indices]
            - block.words.bounds[segment_indices]
        )
        keys = block.stretches["key"].take(segment_indices).cast(_KEY_ARROW_TYPE)
        columns = [
            keys,
            starts + word_offsets,
            ends + word_offsets,
            block.words.phrases(starts, ends),
        ]
        return pa.table(columns, ["key", "first_word", "end_word", "text"])


def _remove_spans(texts: pa.Array, spans: pa.Array) -> tuple:
    """Remove the given word spans from each text. Spans may overlap and need not be sorted."""
    words, (data, offsets) = split_words(texts), flatten_bytes(texts)
    word_offsets = np.repeat(
        words.bounds[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        np.sort(field.to_numpy() + word_offsets) for field in spans.flatten().flatten()
    )
    row_indices = words.text_of(starts)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (row_indices[1:] != row_indices[:-1])
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    row_indices = row_indices[is_boundary[:-1]]
    span_bounds = np.searchsorted(row_indices, np.arange(len(texts) + 1))

    # Word positions include one padding space per text that is not in the original bytes.
    byte_bounds = np.column_stack(
        [words.starts[starts] - row_indices, words.ends[ends - 1] - row_indices]
    ).ravel()
    sizes = np.diff(byte_bounds, prepend=0, append=len(data))
    retained_bytes = data[np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)]
    deduped_texts = to_string_array(
        retained_bytes, offsets - lengths_to_offsets(sizes[1::2])[span_bounds]
    )
    merged_spans = [
        starts - words.bounds[row_indices],
        ends - words.bounds[row_indices],
    ]
    return (
        pc.if_else(texts.is_valid(), deduped_texts, None),
        words.counts,
        np.diff(lengths_to_offsets(ends - starts)[span_bounds]),
        to_list_array(
            pa.StructArray.from_arrays(merged_spans, ["first_word", "end_word"]),
            span_bounds,
        ),
    )
