"""Per-worker cache of word tokenisations, with a fixed size independent of the corpus."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from procure_spark.llm.arrays import (
    HASH_MULTIPLIERS,
    WordBatch,
    to_list_array,
    list_offsets,
    lengths_to_offsets,
)

CACHE_SLOTS = 1 << 20

_MAX_WORD_BYTES = 8 * len(HASH_MULTIPLIERS)
_MAX_IDS_PER_WORD = 11


def to_arrow_id_lists(id_lists: Sequence[Sequence[int]]) -> pa.Array:
    flat_ids = np.fromiter(chain.from_iterable(id_lists), np.int32)
    return to_list_array(flat_ids, lengths_to_offsets([len(ids) for ids in id_lists]))


class WordCache:
    """Fixed-size, direct-mapped cache of the token ids of recently seen words."""

    def __init__(self, vocab_size: int, slots: int = CACHE_SLOTS):
        id_type = np.min_scalar_type(vocab_size)
        key_fields = [("bytes", f"S{_MAX_WORD_BYTES}"), ("length", "u1")]
        self._table = np.zeros(
            slots, [*key_fields, ("count", "u1"), ("ids", id_type, _MAX_IDS_PER_WORD)]
        )

    def text_ids(
        self, words: WordBatch, encode: Callable[[list[str]], pa.Array]
    ) -> pa.Array:
        """Return the token ids of each text, passing only cache misses to ``encode``."""
        ids_per_word = self._ids(words.spellings, encode).take(words.codes)
        return to_list_array(
            ids_per_word.flatten(), list_offsets(ids_per_word)[words.offsets]
        )

    def _ids(
        self, words: pa.Array, encode: Callable[[list[str]], pa.Array]
    ) -> pa.Array:
        lengths = pc.binary_length(words).to_numpy()
        keys = (
            words.cast(pa.binary())
            .to_numpy(zero_copy_only=False)
            .astype(f"S{_MAX_WORD_BYTES}")
        )
        key_parts = keys.view((np.uint64, len(HASH_MULTIPLIERS)))
        hashes = (key_parts ^ key_parts >> 29) @ np.array(HASH_MULTIPLIERS, np.uint64)
        slots = (hashes >> 32) * len(self._table) >> 32
        entries = self._table.take(slots.view(np.int64))
        is_hit = (entries["bytes"] == keys) & (entries["length"] == lengths)
        encoded_misses = encode(
            words.filter(~is_hit).to_numpy(zero_copy_only=False).tolist()
        )

        counts = entries["count"].astype(np.int64)
        counts[~is_hit] = np.diff(list_offsets(encoded_misses))
        token_mask = np.arange(_MAX_IDS_PER_WORD) < counts[:, None]
        ids = np.empty(counts.sum(), np.int32)
        from_cache = np.repeat(is_hit, counts)
        ids[from_cache] = entries["ids"][token_mask & is_hit[:, None]]
        ids[~from_cache] = encoded_misses.flatten().to_numpy()

        should_cache = (
            ~is_hit & (lengths <= _MAX_WORD_BYTES) & (counts <= _MAX_IDS_PER_WORD)
        )
        entries["bytes"], entries["length"], entries["count"] = keys, lengths, counts
        entries["ids"][token_mask & should_cache[:, None]] = ids[
            np.repeat(should_cache, counts)
        ]
        self._table.put(
            slots[should_cache].view(np.int64), entries.compress(should_cache)
        )
        return to_list_array(ids, lengths_to_offsets(counts))
