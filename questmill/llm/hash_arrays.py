"""Hash-to-counts lookup tables, stored as sorted arrays in files that workers memory-map.

A table is split into *shards*, each small enough for one task to aggregate. The leading bits of a
hash select a slot in the shard's directory, and the sorted array holds the bits after them. Counts
repeat often, so they are dictionary-encoded: each entry stores only an index into a codebook. This
takes about six bytes per entry. Consecutive shards are concatenated into a *volume*: one Arrow file
whose shards are searched together, so lookup cost scales with the number of keys, not of shards.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs

from questmill.llm.batches import to_list_array, lengths_to_offsets
from questmill.llm.hashing import group_by_bucket, combine_hashes, is_run_start
from questmill.runtime.filesystem import get_arrow_filesystem

SHARDS_PER_VOLUME = 32
MAX_MAPPED_VOLUMES = 30_000

_ENTRIES_PER_SLOT = 16
# Search keys in batches small enough for their slots to stay in the CPU cache.
_KEY_BATCH_SIZE = 1 << 13


class LookupRequest(NamedTuple):
    """Keys to look up in a table, their shard ids, and the number of values to return per key."""

    table: str
    width: int
    keys: np.ndarray
    shards: np.ndarray


@dataclass(frozen=True)
class Volume:
    """Sorted hash arrays and their counts for one or more concatenated shards.

    The last four arrays have one element per shard: the number of bits that select a slot, and the
    start offsets of its directory, its entries and its section of the codebook.
    """

    directory: np.ndarray
    tails: np.ndarray
    codes: np.ndarray
    codebook: np.ndarray
    codebook_shape: np.ndarray
    slot_bits: np.ndarray
    first_slots: np.ndarray
    first_entries: np.ndarray
    first_codes: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray, tail_dtype: type) -> "Volume":
        """Build a single-shard volume from sorted distinct keys and one column of counts per key.

        With 32-bit tails, about one in 300 million lookups of a missing key is a false positive.
        With 64-bit tails, lookups are exact.
        """
        slot_bits = max(len(keys) // _ENTRIES_PER_SLOT, 1).bit_length()
        slots, tails = _split_keys(keys, slot_bits, tail_dtype)
        directory = lengths_to_offsets(
            np.bincount(slots, minlength=1 << slot_bits)
        ).astype(np.int32)
        digests = counts[0]
        for row in counts[1:]:
            digests = combine_hashes(digests, row)
        unique_digests = np.sort(digests)
        unique_digests = unique_digests[is_run_start(unique_digests)]
        codes = np.searchsorted(unique_digests, digests)
        source_indices = np.zeros(len(unique_digests), np.int64)
        source_indices[codes] = np.arange(len(keys))
        codes = codes.astype(np.min_scalar_type(len(unique_digests)))
        codebook = counts[:, source_indices]
        codebook_fields = codebook.ravel().view(np.int64), np.array(codebook.shape)
        shard_fields = np.array([slot_bits], np.uint64), *np.zeros((3, 1), np.int64)
        return cls(directory, tails, codes, *codebook_fields, *shard_fields)

    @classmethod
    def bind(cls, shards: Sequence["Volume"]) -> "Volume":
        """Concatenate single-shard volumes; each shard's index is its position in the list."""

        def concat_field(name: str) -> np.ndarray:
            return np.concatenate([getattr(shard, name) for shard in shards])

        codebook = np.hstack(
            [shard.codebook.reshape(shard.codebook_shape) for shard in shards]
        )
        sizes = [
            (len(shard.directory), len(shard.tails), shard.codebook_shape[1])
            for shard in shards
        ]
        offsets = (lengths_to_offsets(column)[:-1] for column in np.array(sizes).T)
        arrays = map(concat_field, ("directory", "tails", "codes"))
        return cls(
            *arrays,
            codebook.ravel(),
            np.array(codebook.shape),
            concat_field("slot_bits"),
            *offsets,
        )

    def look_up(
        self,
        keys: np.ndarray,
        shard_indices: np.ndarray,
        out: np.ndarray,
        out_columns: np.ndarray,
    ) -> None:
        """Write each matched key's counts, then its index in its shard, to its column of ``out``.

        ``shard_indices`` gives the shard to search for each key. Lookups are fastest when the keys
        are sorted by shard.
        """
        codebook = self.codebook.reshape(self.codebook_shape)
        for start in range(0, len(keys) if len(self.tails) else 0, _KEY_BATCH_SIZE):
            batch = slice(start, start + _KEY_BATCH_SIZE)
            shards = shard_indices[batch].astype(np.int64)
            matched, entries = self._find(keys[batch], shards)
            shards = shards.take(matched)
            target_columns = out_columns[batch].take(matched)
            codes = self.first_codes.take(shards) + self.codes.take(entries)
            for row, counts in zip(out, codebook):
                row[target_columns] = counts.take(codes)
            for row in out[len(codebook) :]:
                row[target_columns] = entries - self.first_entries.take(shards)

    def _find(
        self, keys: np.ndarray, shard_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Binary search each key's slot; return the indices of matched keys and their entries."""
        slots, tails = _split_keys(
            keys, self.slot_bits.take(shard_indices), self.tails.dtype
        )
        slots += self.first_slots.take(shard_indices)
        positions = self.directory.take(slots).astype(np.int64)
        sizes = self.directory.take(slots + 1) - positions
        positions += self.first_entries.take(shard_indices)
        is_nonempty = sizes > 0
        for _ in range(int(sizes.max() - 1).bit_length()):
            half = sizes >> 1
            sizes -= half
            half *= self.tails.take(positions + half, mode="clip") <= tails
            positions += half
        matched = np.flatnonzero(
            is_nonempty & (self.tails.take(positions, mode="clip") == tails)
        )
        return matched, positions.take(matched)


def _split_keys(
    keys: np.ndarray, slot_bits: np.ndarray | int, tail_dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    tails = (keys << slot_bits) >> (64 - np.iinfo(tail_dtype).bits)
    return (keys >> (64 - slot_bits)).view(np.int64), tails.astype(tail_dtype)


class ShardStore:
    """A shared directory of volume files.

    On a mounted file system, volumes are memory-mapped, so workers on the same machine share pages
    instead of holding private copies. On other storage, volumes are loaded one at a time.
    """

    def __init__(self, location: str):
        self.is_mounted = urlsplit(location).scheme in ("", "file")
        if self.is_mounted:
            self._files = fs.LocalFileSystem()
            self._path = urlsplit(location).path
        else:
            self._files, self._path = get_arrow_filesystem(location)
        self._opened: dict[tuple[str, int], Volume] = {}

    @contextmanager
    def _publishing(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a temp file and rename it, so retried or lost tasks publish no partial file."""
        path = f"{self._path}/{name}"
        self._files.create_dir(path.rpartition("/")[0])
        with self._files.open_output_stream(
            temp_path := f"{path}.{uuid.uuid4().hex}"
        ) as stream:
            yield stream
        self._files.move(temp_path, path)

    def write_file(self, name: str, content: bytes) -> None:
        """Write a file atomically."""
        with self._publishing(name) as stream:
            stream.write(content)

    def read_file(self, name: str) -> pa.Buffer:
        """Return the contents of a file, memory-mapped if possible."""
        open_file = pa.memory_map if self.is_mounted else self._files.open_input_file
        with open_file(f"{self._path}/{name}") as source:
            return source.read_buffer()

    def write_volume(self, table: str, volume_id: int, volume: Volume) -> None:
        """Write a volume as a single-row Arrow IPC stream."""
        arrays = vars(volume).items()
        batch = pa.record_batch(
            {name: to_list_array(values, [0, len(values)]) for name, values in arrays}
        )
        name = f"{table}/{volume_id}.arrows"
        with self._publishing(name) as stream, pa.ipc.new_stream(
            stream, batch.schema
        ) as writer:
            writer.write(batch)

    def volume(self, table: str, volume_id: int) -> Volume:
        """Return one volume of a table, loading it on a cache miss."""
        if (table, volume_id) not in self._opened:
            if len(self._opened) >= (MAX_MAPPED_VOLUMES if self.is_mounted else 1):
                self._opened.popitem()
            batch = pa.ipc.open_stream(
                self.read_file(f"{table}/{volume_id}.arrows")
            ).read_next_batch()
            arrays = (column.values.to_numpy() for column in batch.columns)
            self._opened[table, volume_id] = Volume(*arrays)
        return self._opened[table, volume_id]

    def answer(self, request: LookupRequest) -> np.ndarray:
        """Return a column of ``width`` values per key from ``Volume.look_up``; zeros if missing."""
        order, shard_indices, volume_ids, offsets = group_by_volume(request.shards)
        keys = request.keys.take(order)
        result = np.zeros((request.width, len(order)), np.int64)
        for volume_id, group in zip(
            volume_ids.tolist(), map(slice, offsets, offsets[1:])
        ):
            volume = self.volume(request.table, volume_id)
            volume.look_up(keys[group], shard_indices[group], result, order[group])
        return result


def group_by_volume(
    shard_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order, in-volume shard indices, distinct volume ids and group offsets."""
    order, unique_shard_ids, offsets = group_by_bucket(shard_ids)
    volume_ids, shard_indices = np.divmod(unique_shard_ids, SHARDS_PER_VOLUME)
    is_first = is_run_start(volume_ids)
    shard_indices = np.repeat(shard_indices.astype(np.uint8), np.diff(offsets))
    return (
        order,
        shard_indices,
        volume_ids[is_first],
        offsets[np.append(is_first, True)],
    )
