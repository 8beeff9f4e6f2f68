"""Byte-level BPE encoding and decoding with a given table of merge ranks.

``pretokenize`` splits texts into pieces. Each distinct piece is merged into tokens once and
cached; the token ids of each text are then gathered from those of its pieces.
"""

import base64
import heapq
from array import array
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache, partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questmill.llm.batches import (
    add_arrow_columns,
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
)
from questmill.llm.pretokenize import PreTokenizer

MAX_CACHED_PIECES = 500_000

_SHORT_PIECE_BYTES = 48
_WINDOW_BYTES = 2048
_NO_RANK = 2**31 - 1
_ENCODED = "n_tokens bigint, token_ids array<int>, token_ends array<int>"
_UNKNOWN_TOKEN = "\N{REPLACEMENT CHARACTER}".encode()


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, in which each line is a Base64-encoded token and its rank."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    docs: DataFrame, ranks: Mapping[bytes, int], round_trip: bool = False
) -> DataFrame:
    """Tokenize ``text``, adding ``n_tokens``, ``token_ids`` and ``token_ends`` (byte offsets).

    The lowest-ranked pair merges first, with ties going to the leftmost; there are no special
    tokens. Null and empty texts yield no tokens, and invalid UTF-8 is replaced with U+FFFD.
    ``round_trip`` also adds ``packed_ids``, the ids as little-endian 32-bit integers, and the bytes
    ``decoded`` from them. A very long text needs about 40 times its size in memory, even if it is
    a single piece.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("the ranks must hold every single byte")
    text = F.make_valid_utf8("text")
    if round_trip:
        schema = f"{_ENCODED}, packed_ids binary, decoded binary"
        return add_arrow_columns(docs, [text], lambda: _Codec(ranks).round_trip, schema)
    return add_arrow_columns(docs, [text], lambda: _Codec(ranks).encode, _ENCODED)


def decode(rows: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    A null list decodes to empty bytes; a null or unknown id decodes to U+FFFD.
    """
    return add_arrow_columns(
        rows, ["token_ids"], lambda: _Codec(ranks).decode, "decoded binary"
    )


class _Codec:
    """Per-task BPE encoder and decoder with a cache of merged pieces."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks, self._cache = ranks, {}
        self._splitter = PreTokenizer()
        self._pairs = _MergeTable(ranks)
        token_by_rank = {rank: token for token, rank in ranks.items()}
        vocab = [
            token_by_rank.get(rank, _UNKNOWN_TOKEN)
            for rank in range(max(token_by_rank) + 2)
        ]
        self._tokens = pa.array(vocab, pa.large_binary())
        self._token_sizes = np.array(list(map(len, vocab)))

    def encode(self, texts: pa.Array) -> tuple:
        data, text_offsets = flatten_bytes(texts)
        piece_offsets = self._splitter.piece_offsets(data, text_offsets)
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()
        merged = self._merged(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, merged), np.int64, len(merged))
        ids = np.fromiter(chain.from_iterable(merged), np.int32, sizes.sum())
        ids_per_piece = to_list_array(ids, lengths_to_offsets(sizes)).take(
            pieces.indices
        )
        ids = ids_per_piece.values.to_numpy()
        bounds = ids_per_piece.offsets.to_numpy()[
            np.searchsorted(piece_offsets, text_offsets)
        ]
        counts = np.diff(bounds)
        ends = np.cumsum(self._token_sizes.take(ids)) - np.repeat(
            text_offsets[:-1], counts
        )
        return (
            counts,
            to_list_array(ids, bounds),
            to_list_array(ends.astype(np.int32), bounds),
        )

    def decode(self, token_ids: pa.Array) -> tuple:
        unknown_id = len(self._tokens) - 1
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        data, offsets = flatten_bytes(self._tokens.take(ids))
        bounds = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        return (to_binary_array(data, offsets[bounds]),)

    def round_trip(self, texts: pa.Array) -> tuple:
        counts, token_ids, token_ends = self.encode(texts)
        packed_ids = to_binary_array(
            token_ids.values.to_numpy().astype("<u4"), lengths_to_offsets(counts)
        )
        return counts, token_ids, token_ends, packed_ids, *self.decode(token_ids)

    def _merged(self, pieces: list[bytes]) -> list[Sequence[int]]:
        """Return the token ids of each piece.

        A piece that is already in the vocabulary becomes one token. Other long pieces are not
        cached.
        """
        if len(self._cache) >= MAX_CACHED_PIECES:
            self._cache.clear()
        ranks = self._ranks
        merged = list(map(self._cache.get, pieces))
        short_indices = []
        for i in [i for i, ids in enumerate(merged) if ids is None]:
            if (piece := pieces[i]) in ranks:
                merged[i] = self._cache[piece] = (ranks[piece],)
            elif len(piece) > _SHORT_PIECE_BYTES:
                merged[i] = _merge_long_piece(piece, ranks)
            else:
                short_indices.append(i)
        for i, ids in zip(
            short_indices, self._pairs.merge([pieces[i] for i in short_indices])
        ):
            merged[i] = self._cache[pieces[i]] = ids
        return merged


class _MergeTable:
    """Lookup table from token pairs to their merged token, stored as sorted arrays."""

    def __init__(self, ranks: Mapping[bytes, int]):
        rank_by_pair = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        rank_by_pair[_NO_RANK << 32] = _NO_RANK
        self._keys = np.sort(list(rank_by_pair))
        self._ranks = np.array([rank_by_pair[key] for key in self._keys.tolist()])
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])

    def merge(self, pieces: list[bytes]) -> Iterator[tuple[int, ...]]:
        """Run vectorized BPE on short pieces, merging each one's lowest-ranked pair per step."""
        data, offsets = flatten_bytes(pa.array(pieces, pa.binary()))
        ids = self._byte_ids[data]
        is_last = np.zeros(len(data), bool)
        is_last[offsets[1:] - 1] = True
        pair_ranks = np.empty_like(ids)
        stale_idx = np.arange(len(ids))
        while len(stale_idx):
            keys = ids[stale_idx] << 32 | ids.take(stale_idx + 1, mode="wrap")
            key_idx = np.searchsorted(self._keys, keys)
            can_merge = (self._keys[key_idx] == keys) & ~is_last[stale_idx]
            pair_ranks[stale_idx] = np.where(can_merge, self._ranks[key_idx], _NO_RANK)
            piece_starts = np.flatnonzero(np.roll(is_last, 1))
            best_pairs = np.minimum.reduceat(
                pair_ranks << 32 | np.arange(len(ids)), piece_starts
            )
            left_idx = best_pairs[best_pairs >> 32 < _NO_RANK] & 0xFFFFFFFF
            ids[left_idx + 1] = pair_ranks[left_idx]
            keep_idx = np.delete(np.arange(len(ids)), left_idx)
            ids = ids[keep_idx]
            is_last = is_last[keep_idx]
            pair_ranks = pair_ranks[keep_idx]
            merged_idx = left_idx - np.arange(len(left_idx))
            stale_idx = np.append(merged_idx - 1, merged_idx)
        flat_ids = tuple(ids.tolist())
        ends = (np.flatnonzero(is_last) + 1).tolist()
        return (flat_ids[start:end] for start, end in pairwise([0, *ends]))


def _merge_long_piece(piece: bytes, ranks: Mapping[bytes, int]) -> Sequence[int]:
    """Return the token ids of an arbitrarily long piece, merging one window at a time.

    A token sequence is the piece's BPE encoding if and only if every adjacent pair is the encoding
    of its own bytes: the first merge across a boundary would also occur for that pair in isolation.
    Each window therefore backtracks over increasingly many preceding tokens until the boundary at
    its start is stable.
    """
    token_ends = lru_cache(64)(partial(_token_end_offsets, ranks=ranks))
    bounds = array("i", [0])
    while bounds[-1] < len(piece):
        end, n_backtrack = bounds[-1] + _WINDOW_BYTES, 4
        while True:
            del bounds[max(len(bounds) - n_backtrack, 1) :]
            start, ends = bounds[-1], token_ends(piece[bounds[-1] : end])
            if not start or start - bounds[-2] in token_ends(
                piece[bounds[-2] : start + ends[0]]
            ):
                break
            n_backtrack *= 2
        bounds.extend(start + offset for offset in ends)
    return array("i", (ranks[piece[start:end]] for start, end in pairwise(bounds)))


def _token_end_offsets(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Return the end offset of each token in a piece, using a min-heap of candidate merges."""
    size = len(piece)
    # Tokens form a linked list indexed by start offset. An end of 0 marks a token that was merged
    # into its left neighbour.
    end_by_start = list(range(1, size + 1))
    prev_start = list(range(-1, size))
    heap = []

    def push_pair(start: int, middle: int) -> None:
        if (
            start >= 0
            and middle < size
            and (pair := piece[start : end_by_start[middle]]) in ranks
        ):
            heapq.heappush(heap, (ranks[pair], start, middle, end_by_start[middle]))

    for start in range(size):
        push_pair(start, start + 1)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if end_by_start[start] == middle and end_by_start[middle] == end:
            end_by_start[start], end_by_start[middle], prev_start[end] = end, 0, start
            push_pair(prev_start[start], start)
            push_pair(start, end)
    return [end for end in end_by_start if end]
