"""Vectorized word tokenization over the UTF-8 bytes of a batch of texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from questmill.llm.batches import (
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    to_string_array,
)
from questmill.llm.hashing import combine_hashes

WHITESPACE = b" \t\n\v\f\r"
ASCII_SYMBOLS = bytes(code for code in range(128) if not chr(code).isalnum())

_SPACE = ord(" ")
_LONG_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, indexed consecutively across the batch.

    ``data`` holds the texts, each followed by a space, with every separator replaced by a space.
    Word i is ``data[starts[i]:ends[i]]``; text t spans words ``bounds[t]`` to ``bounds[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def window_counts(self, length: int) -> np.ndarray:
        """Count the sliding windows of ``length`` words in each text."""
        return np.maximum(self.counts - length + 1, 0)

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words within a single text."""
        return concat_ranges(self.bounds[:-1], self.window_counts(length))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        first_block = uint64_view[self.starts] & _LOW_BYTE_MASKS.take(
            lengths, mode="clip"
        )
        hashes = combine_hashes(lengths.view(np.uint64), first_block)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            block = uint64_view[self.starts[pending] + offset] & _LOW_BYTE_MASKS.take(
                remaining, mode="clip"
            )
            hashes[pending] = combine_hashes(hashes[pending], block)
            pending = pending[remaining > 8]
        for index in pending:
            hashes[index] = xxhash.xxh64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def single_spaced(self) -> "Words":
        """Return a copy in which each word is followed by exactly one space."""
        keep_mask = self.data != _SPACE
        keep_mask[self.ends] = True
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        return Words(self.data[keep_mask], offsets[:-1], offsets[1:] - 1, self.bounds)

    def phrases(self, start_indices: np.ndarray, end_indices: np.ndarray) -> pa.Array:
        """Return the text of each word range, ``start_indices`` to ``end_indices`` (exclusive)."""
        byte_starts = self.starts.take(start_indices, mode="clip")
        lengths = np.where(
            end_indices > start_indices, self.ends[end_indices - 1] - byte_starts, 0
        )
        return to_string_array(
            self.data[concat_ranges(byte_starts, lengths)], lengths_to_offsets(lengths)
        )


def split_words(
    texts: pa.Array | pa.ChunkedArray,
    separators: bytes = WHITESPACE,
    lower: bool = False,
) -> Words:
    """Split texts into words on runs of ``separators``, optionally lowercasing A-Z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    if lower:
        table = table.replace(
            string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
        )
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.binary()), b"", b" ", null_handling="replace"
    )
    raw, offsets = flatten_bytes(terminated)
    data = np.frombuffer(raw.tobytes().translate(table), np.uint8)
    starts, ends = (
        np.flatnonzero(np.diff(data != _SPACE, prepend=False)).reshape(-1, 2).T.copy()
    )
    return Words(data, starts, ends, np.searchsorted(starts, offsets))
