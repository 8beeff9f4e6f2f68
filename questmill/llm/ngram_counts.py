"""Count n-grams in Spark and write them directly to a language model's sorted hash arrays.

Counts are shuffled as *partial counts*: one compressed row per producer and shard, containing word
ids and their partial sums. Each table is sharded by the hash of its full key and pre-aggregated
before every shuffle, so frequent words and phrases do not cause skew. Merging an n-gram shard
writes its file and emits its contributions to the context and lower-order n-gram tables.

A producer emits at most ``fan_out`` rows per table and wave. With more shards than that, each row
covers a *span* of shards and is routed to one of them by a hash of its payload, so each task
receives about one shard's worth of data. The task aggregates its input and reshuffles it into
narrower spans. One intermediate hop supports a million shards, and payloads stay large at any
corpus size.
"""

import math
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questmill.llm.hash_arrays import SHARDS_PER_VOLUME, ShardStore, Volume
from questmill.llm.hashing import (
    group_by_bucket,
    combine_hashes,
    sort_hashes,
    is_run_start,
)

FAN_OUT = 1 << 10

# Table kinds. The word table is keyed by word hash, the others by word ids.
WORDS = "words"
GRAMS = "grams"
CONTEXTS = "contexts"
# A context stores its total n-gram count and the number of n-grams with count 1, 2 and 3+.
COUNT_WIDTHS = {WORDS: 1, GRAMS: 1, CONTEXTS: 4}
# A histogram (``tally``) stores the total count and the number of keys with count 1, 2, 3, 4 and 5+.
HISTOGRAM_SIZE = 6
# Reserved word ids, followed by the first vocabulary id.
PADDING, UNKNOWN, FIRST_WORD = range(3)

# Tables are identified by (kind, key length).
TableKeys = list[tuple[str, int]]

PARTIAL_COUNTS_SCHEMA = (
    "kind string, length int, shard bigint, planes binary, tally array<bigint>"
)
_PARTIAL_COUNTS_ARROW_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "length": pa.int32(),
        "shard": pa.int64(),
        "planes": pa.binary(),
        "tally": pa.list_(pa.int64()),
    }
)


def extend_keys(keys: np.ndarray | None, word_ids: np.ndarray) -> np.ndarray:
    """Return the n-gram keys after appending one word. ``None`` represents empty n-grams."""
    return (
        combine_hashes(word_ids, 1) if keys is None else combine_hashes(keys, word_ids)
    )


@dataclass(frozen=True)
class ShardLayout:
    """The storage location and sharding scheme of a model's tables.

    An n-gram, its context and its lower-order n-grams are assigned to a *wave* by the n-gram's
    second-to-last word. Waves run sequentially to limit how much shuffle data exists at once.
    """

    folder: str
    word_shards: int
    waves: int = 1
    wave_shards: int = 1
    fan_out: int = FAN_OUT

    @property
    def wave_stride(self) -> int:
        """The shard id offset between consecutive waves, aligned so each starts a new volume."""
        return math.ceil(self.wave_shards / SHARDS_PER_VOLUME) * SHARDS_PER_VOLUME

    def shards_of_wave(self, wave: int) -> range:
        """Return a wave's shard ids, which are the same for all of its tables."""
        return range(
            wave * self.wave_stride, wave * self.wave_stride + self.wave_shards
        )

    def shards(
        self, keys: np.ndarray, previous_words: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the shard id for each key. Omit ``previous_words`` for unigrams."""
        if previous_words is None:
            return keys % self.word_shards
        return (
            combine_hashes(previous_words, 2) % self.waves * self.wave_stride
            + keys % self.wave_shards
        )

    def parcels(
        self,
        kind: str,
        words: Sequence[np.ndarray],
        counts: Sequence[np.ndarray],
        hop: int = 0,
    ) -> pa.RecordBatch:
        """Sum counts by key and serialize them as partial counts for the given shuffle ``hop``.

        ``words`` and ``counts`` each contain one array per column.
        """
        keys, key_indices, sums = _sum_counts_by_key(kind, words, counts)
        wave_column = len(words) - 1 if kind == CONTEXTS else len(words) - 2
        shards = self.shards(
            keys, words[wave_column].take(key_indices) if wave_column >= 0 else None
        )
        n_shards = self.wave_shards if wave_column >= 0 else self.word_shards
        stride = self.wave_stride if wave_column >= 0 else n_shards
        if (span := self._spans(n_shards)[hop]) > 1:
            shards -= shards % stride % span
        order, span_starts, offsets = group_by_bucket(shards)
        key_indices = key_indices.take(order)
        columns = [
            *(col.take(key_indices) for col in words),
            *(col.take(order) for col in sums),
        ]
        rows = []
        for span_start, payload in zip(
            span_starts.tolist(), _pack_columns(columns, offsets)
        ):
            n_covered = min(span, n_shards - span_start % stride)
            shard_id = span_start + zlib.crc32(payload) % n_covered
            rows.append(
                {
                    "kind": kind,
                    "length": len(words),
                    "shard": shard_id,
                    "planes": payload,
                }
            )
        return pa.RecordBatch.from_pylist(rows, _PARTIAL_COUNTS_ARROW_SCHEMA)

    def merge(
        self,
        partial_counts: DataFrame,
        tables: TableKeys,
        shards: range,
        staging_dir: str,
    ) -> DataFrame:
        """Write each table's merged ``shards`` to ``staging_dir`` and return the unmerged counts.

        The result also includes a histogram (``tally``) row for each word or n-gram shard. Once it
        has been materialized, call ``bind`` to add the staged shards to the model.
        """
        for hop in range(1, len(self._spans(len(shards)))):
            partial_counts = _apply_per_shard(
                partial_counts, tables, partial(self._relay, hop)
            )
        table_keys = F.array(
            *(F.struct(F.lit(kind), F.lit(length)) for kind, length in tables)
        )
        # Write a file even for empty shards, so that a missing file always indicates an error.
        placeholders = partial_counts.sparkSession.range(
            shards.start, shards.stop, numPartitions=1
        )
        placeholders = placeholders.select(
            F.inline(table_keys), "id", F.lit(None), F.lit(None)
        )
        return _apply_per_shard(
            partial_counts.union(placeholders),
            tables,
            partial(self._merge_shard, staging_dir),
        )

    def bind(
        self, spark: SparkSession, tables: TableKeys, shards: range, staging_dir: str
    ) -> None:
        """Compact the shards staged by ``merge`` into the model's volumes, one volume per task."""
        volume_starts = shards[::SHARDS_PER_VOLUME]

        def write_volumes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for task_id in batch["id"].to_pylist():
                    start, (kind, length) = (
                        volume_starts[task_id // len(tables)],
                        tables[task_id % len(tables)],
                    )
                    table, staging_store = f"{kind}-{length}", ShardStore(staging_dir)
                    shard_ids = range(
                        start, min(start + SHARDS_PER_VOLUME, shards.stop)
                    )
                    volume = Volume.bind(
                        [
                            staging_store.volume(table, shard_id)
                            for shard_id in shard_ids
                        ]
                    )
                    ShardStore(self.folder).write_volume(
                        table, start // SHARDS_PER_VOLUME, volume
                    )
                yield batch

        n_tasks = len(volume_starts) * len(tables)
        write_tasks = spark.range(n_tasks, numPartitions=n_tasks).mapInArrow(
            write_volumes, "id bigint"
        )
        write_tasks.write.format("noop").mode("append").save()

    def _spans(self, n_shards: int) -> list[int]:
        """Return the number of shards a partial count row covers at each hop, ending with 1."""
        spans = [1]
        while spans[0] * self.fan_out < n_shards:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def _relay(
        self, hop: int, kind: str, length: int, _: int, rows: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        columns = _unpack_columns(
            rows["planes"].to_pylist(), length + COUNT_WIDTHS[kind]
        )
        yield self.parcels(kind, columns[:length], columns[length:], hop)

    def _merge_shard(
        self, staging_dir: str, kind: str, length: int, shard_id: int, rows: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        columns = _unpack_columns(
            rows["planes"].drop_null().to_pylist(), length + COUNT_WIDTHS[kind]
        )
        keys, key_indices, counts = _sum_counts_by_key(
            kind, columns[:length], columns[length:]
        )
        words = [col.take(key_indices) for col in columns[:length]]
        del columns, key_indices
        if kind == CONTEXTS:
            # Skip singleton contexts, which the n-grams already imply, unless they are all padding.
            stored_indices = np.flatnonzero((counts[0] > 1) | (words[-1] == PADDING))
            keys = keys.take(stored_indices)
            counts = counts.take(stored_indices, axis=1)
        shard = Volume.of(keys, counts, np.uint64 if kind == WORDS else np.uint32)
        ShardStore(staging_dir).write_volume(f"{kind}-{length}", shard_id, shard)
        del keys, shard
        if kind == CONTEXTS:
            return
        (counts,) = counts
        histogram = np.bincount(
            np.minimum(counts, HISTOGRAM_SIZE - 1).view(np.int64),
            minlength=HISTOGRAM_SIZE,
        )
        histogram[0] = counts.sum()
        summary = {
            "kind": kind,
            "length": length,
            "shard": shard_id,
            "tally": histogram,
        }
        yield pa.RecordBatch.from_pylist([summary], _PARTIAL_COUNTS_ARROW_SCHEMA)
        if length > 1:
            yield self.parcels(
                CONTEXTS, words[:-1], [counts, counts == 1, counts == 2, counts > 2]
            )
            yield self.parcels(GRAMS, words[1:], [np.ones(len(counts), bool)])


def tallies(partial_counts: DataFrame) -> dict[int, list[int]]:
    """Sum the per-shard count histograms for each n-gram length."""
    sums = F.array(*(F.sum(F.col("tally")[index]) for index in range(HISTOGRAM_SIZE)))
    return dict(
        partial_counts.filter(F.col("tally").isNotNull())
        .groupBy("length")
        .agg(sums)
        .collect()
    )


def _apply_per_shard(
    partial_counts: DataFrame, tables: TableKeys, process: Callable
) -> DataFrame:
    """Apply ``process`` to each shard of ``tables``, passing other rows through unchanged."""

    def process_shard(key: tuple, rows: pa.Table) -> pa.Table:
        kind, length, shard_id = (part.as_py() for part in key)
        if (kind, length) not in tables:
            return rows
        return pa.Table.from_batches(
            process(kind, length, shard_id, rows), _PARTIAL_COUNTS_ARROW_SCHEMA
        )

    grouped = partial_counts.groupBy("kind", "length", "shard")
    return grouped.applyInArrow(
        lambda key, rows: process_shard(key, rows), PARTIAL_COUNTS_SCHEMA
    )


def _sum_counts_by_key(
    kind: str, words: Sequence[np.ndarray], counts: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, one input row index per key, and the summed counts."""
    keys = None
    for col in words:
        word_ids = col.astype(np.uint64, copy=False)
        keys = word_ids if kind == WORDS else extend_keys(keys, word_ids)
    keys, order = sort_hashes(keys)
    run_ends = np.flatnonzero(np.roll(is_run_start(keys), -1))
    sums = np.empty((len(counts), len(run_ends)), np.uint64)
    for totals, col in zip(sums, counts):
        cumulative = np.cumsum(col.take(order), dtype=np.uint64).take(run_ends)
        totals[:1], totals[1:] = cumulative[:1], np.diff(cumulative)
    return keys.take(run_ends), order.take(run_ends), sums


def _pack_columns(columns: list[np.ndarray], offsets: np.ndarray) -> Iterator[bytes]:
    """Serialize each row range as the column byte widths followed by compressed byte planes."""
    columns = [
        col.astype(np.min_scalar_type(col.max(initial=0)), copy=False)
        for col in columns
    ]
    widths = bytes(col.itemsize for col in columns)
    planes = np.vstack(
        [col.view(np.uint8).reshape(-1, col.itemsize).T.copy() for col in columns]
    )
    compressor = zstandard.ZstdCompressor(level=1)
    for start, end in zip(offsets, offsets[1:]):
        yield widths + compressor.compress(planes[:, start:end].copy())


def _unpack_columns(payloads: list[bytes], n_columns: int) -> list[np.ndarray]:
    columns = [[np.zeros(0, np.uint8)] for _ in range(n_columns)]
    decompressor = zstandard.ZstdDecompressor()
    for payload in payloads:
        widths = payload[:n_columns]
        data = decompressor.decompress(payload[n_columns:])
        planes = np.frombuffer(data, np.uint8).reshape(sum(widths), -1)
        for chunks, width in zip(columns, widths):
            chunks.append(np.column_stack(planes[:width]).view(f"u{width}").ravel())
            planes = planes[width:]
    return [np.concatenate(chunks) for chunks in columns]
