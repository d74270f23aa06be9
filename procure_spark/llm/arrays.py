"""Flat numpy views of a batch of texts or lists, for the kernels that run inside tasks."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd 64-bit multipliers with well mixed bits.
HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class WordBatch(NamedTuple):
    """Dictionary-encoded words of a batch of texts, so each distinct word is processed once."""

    spellings: pa.Array
    """The dictionary of distinct words."""
    codes: np.ndarray
    """The index into ``spellings`` of every word, flattened across all texts."""
    offsets: np.ndarray
    """Text ``i`` has the words ``offsets[i]`` up to ``offsets[i + 1]``."""

    @classmethod
    def split(cls, texts: pa.Array) -> WordBatch:
        """Split texts on ASCII whitespace. A null text has no words."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        non_empty = pc.binary_length(tokens.flatten()).to_numpy() > 0
        encoded = tokens.flatten().filter(non_empty).dictionary_encode()
        offsets = lengths_to_offsets(non_empty)[list_offsets(tokens)]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)


class SpanHashes:
    """64-bit polynomial hashes of arbitrary spans of ``values``, in constant time per span."""

    def __init__(self, values: np.ndarray, multiplier: int = HASH_MULTIPLIERS[0]):
        def compute_powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(values) + 1, base, np.uint64))

        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * compute_powers(multiplier)[:-1], out=self._sums[1:])
        self._undo = compute_powers(pow(multiplier, -1, 1 << 64))

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._undo[starts]

    def sliding(self, length: int) -> np.ndarray:
        """Return the rolling hash of ``length`` values at each position, or 0 if too few remain."""
        hashes = np.zeros(len(self._sums) - 1, np.uint64)
        count = max(len(self._sums) - length, 0)
        hashes[:count] = self.between(slice(count), slice(length, length + count))
        return hashes


def mix_hashes(hashes: np.ndarray, seed: int) -> np.ndarray:
    """Apply a seed-dependent pseudo-random permutation of the 64-bit integers to each hash."""
    mixed = (
        hashes ^ np.uint64((seed + 1) * HASH_MULTIPLIERS[0] % 2**64)
    ) * np.uint64(HASH_MULTIPLIERS[1])
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(HASH_MULTIPLIERS[2])
    return mixed


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the list offsets into ``lists.flatten()``. Null lists are treated as empty."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_struct_lists(lists: pa.Array) -> tuple[np.ndarray, pa.RecordBatch]:
    """Flatten lists of structs into their parent row indices and a record batch."""
    row_indices = np.repeat(np.arange(len(lists)), np.diff(list_offsets(lists)))
    return row_indices, pa.RecordBatch.from_struct_array(lists.flatten())


def group_by_row(values: pa.Array, row_indices: np.ndarray, row_count: int) -> pa.Array:
    order = np.argsort(row_indices, kind="stable")
    return to_list_array(
        values.take(order),
        np.searchsorted(row_indices[order], np.arange(row_count + 1)),
    )


def little_endian(lists: pa.Array) -> pa.Array:
    """Serialise each list as little-endian unsigned 32-bit integers."""
    values = lists.flatten().to_numpy().astype("<u4")
    offsets = list_offsets(lists)
    return pa.array(
        [values[a:b].tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary()
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()


def coverage(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Count the half-open ranges that cover each of ``size`` positions."""
    start_counts, end_counts = (
        np.bincount(pos, minlength=size + 1) for pos in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts)[:size]


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and positions."""
    lengths = ends - starts
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return range_ids, np.arange(len(range_ids)) + np.repeat(
        starts - lengths_to_offsets(lengths)[:-1], lengths
    )
