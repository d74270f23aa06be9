"""Vectorised XXH32 hashing of the words in a batch of texts, avoiding a Python call per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh32_intdigest

_PRIMES = np.array(
    [2654435761, 2246822519, 3266489917, 668265263, 374761393], np.uint32
)
# XXH32 uses a different code path from this input length up. Such words fall back to xxhash.
_LONG_BYTES = 16


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened hashes of the lowercased words and ``len(texts) + 1`` offsets into them.

    Words are split on ASCII whitespace. A null text has no words.
    """
    lowered = pc.utf8_lower(texts.fill_null("")).cast(pa.large_binary())
    joined = b" ".join([b"", *lowered.to_pylist(), b"    "])
    data = np.frombuffer(joined, np.uint8)
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[::2] + 1
    lengths = (boundaries[1::2] - boundaries[::2]).astype(np.uint32)

    hashes = _hash_short_words(data, starts, lengths)
    long_idx = np.flatnonzero(lengths >= _LONG_BYTES)
    spans = zip(starts[long_idx].tolist(), lengths[long_idx].tolist())
    hashes[long_idx] = [
        xxh32_intdigest(joined[start : start + length]) for start, length in spans
    ]
    text_ends = np.cumsum(pc.binary_length(lowered).to_numpy() + 1)
    return hashes, np.append(0, starts.searchsorted(text_ends))


def _hash_short_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute XXH32 for short words: mix in 4-byte lanes, then tail bytes, then avalanche."""
    hashes = lengths + _PRIMES[4]

    def mix(
        word_idx: np.ndarray, values: np.ndarray, rotation: int, prime: np.uint32
    ) -> None:
        values += hashes[word_idx]
        hashes[word_idx] = (values << rotation | values >> 32 - rotation) * prime

    lanes = np.ndarray(len(data) - 3, "<u4", data, strides=1)
    for offset in range(0, _LONG_BYTES - 4, 4):
        word_idx = np.flatnonzero(lengths >= offset + 4)
        mix(word_idx, lanes[starts[word_idx] + offset] * _PRIMES[2], 17, _PRIMES[3])
    tail_lengths = lengths & 3
    tail_starts = starts + (lengths - tail_lengths)
    for offset in range(3):
        word_idx = np.flatnonzero(tail_lengths > offset)
        mix(word_idx, data[tail_starts[word_idx] + offset] * _PRIMES[4], 11, _PRIMES[0])
    hashes = (hashes ^ hashes >> 15) * _PRIMES[1]
    hashes = (hashes ^ hashes >> 13) * _PRIMES[2]
    return hashes ^ hashes >> 16
