"""Compute min-hashes for all subsequences of a text at once, and compare pairs of text segments.

In the Cartesian tree of a text's shingle hashes, each node is the minimum of the range that its
subtree spans. So all subsequences that lie in that range and include the node have the node's
hash as their min-hash: they form one compact window. Subtrees too narrow for a subsequence of
the required length are pruned, which leaves about ``2 / length`` windows per word.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from procure_spark.llm.alignment import find_similar_spans
from procure_spark.llm.arrays import (
    SpanHashes,
    to_list_array,
    list_offsets,
    lengths_to_offsets,
    mix_hashes,
    expand_ranges,
)
from procure_spark.llm.word_hashes import hash_words

# Break hash ties by hashed position, which keeps the tree shallow on repetitive text.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)
# Floating-point tolerance for the similarity bound, in shingles.
_ROUNDING_TOLERANCE = 0.01


@dataclass(frozen=True)
class SegmentBatch:
    """Concatenated segments of 32-bit word hashes; segment ``i`` starts at ``offsets[i]``."""

    words: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> SegmentBatch:
        """Hash the words of each text, ignoring differences in case and whitespace."""
        return cls(*hash_words(texts))

    @classmethod
    def from_lists(cls, lists: pa.Array) -> SegmentBatch:
        return cls(lists.flatten().to_numpy().view(np.uint32), list_offsets(lists))

    def to_lists(self) -> pa.Array:
        """Return one list per segment, as signed integers because Spark has no unsigned types."""
        return to_list_array(self.words.view(np.int32), self.offsets)

    def cut(
        self, segment_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> SegmentBatch:
        """Slice the given segments, clipping each range to the end of its segment."""
        low = self.offsets[segment_ids]
        high = self.offsets[segment_ids + 1]
        starts = np.minimum(low + starts, high)
        ends = np.minimum(low + ends, high)
        return SegmentBatch(
            self.words[expand_ranges(starts, ends)[1]],
            lengths_to_offsets(ends - starts),
        )

    def grams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the segment index and start of each ``length``-word n-gram within a segment."""
        starts = self.offsets[:-1]
        return expand_ranges(starts, np.maximum(self.offsets[1:] - length + 1, starts))

    def number_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1


def compact_windows(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build compact windows by traversing the ascending ranges' Cartesian trees breadth-first.

    Returns each window's centre, and the half-open range of start positions of its subsequences
    of exactly ``length`` hashes. Every such subsequence belongs to one window.
    """
    tiebreakers = np.arange(len(hashes), dtype=np.uint32) * np.uint32(_HASH_MULTIPLIER)
    keys = np.append(
        hashes >> np.uint64(32) << np.uint64(32) | tiebreakers, np.uint64(0)
    )
    # Descending order stops reduceat from scanning the gaps between the ranges.
    ranges = np.stack([starts, ends], axis=1)[::-1]
    windows = [np.empty((3, 0), np.int64)]
    while len(ranges := ranges[ranges[:, 1] - ranges[:, 0] >= length]):
        low, high = ranges.T
        min_keys = np.minimum.reduceat(keys, np.append(ranges.ravel(), len(hashes)))[
            :-1:2
        ]
        centre = (
            min_keys.astype(np.uint32) * np.uint32(_HASH_MULTIPLIER_INVERSE)
        ).astype(np.int64)
        first = np.maximum(low, centre - length + 1)
        last = np.minimum(centre, high - length)
        windows.append(np.stack([centre, first, last + 1]))
        ranges = np.stack([centre + 1, high, low, centre], axis=1).reshape(-1, 2)
    all_windows = np.concatenate(windows, axis=1)
    return tuple(all_windows[:, np.argsort(all_windows[0])])


def overlapping_pairs(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs ``a < b`` of overlapping half-open ranges. ``starts`` must be sorted."""
    next_indices = np.arange(len(starts)) + 1
    return expand_ranges(next_indices, np.searchsorted(starts, ends))


def label_connected_ranges(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Label the connected components of overlapping or adjacent half-open ranges per group."""
    starts = groups << 32 | starts
    ends = groups << 32 | ends
    order = np.argsort(starts, kind="stable")
    labels = np.zeros(len(order), np.int64)
    labels[order[1:]] = np.cumsum(
        starts[order[1:]] > np.maximum.accumulate(ends[order[:-1]])
    )
    return labels


def find_exact_match_starts(
    targets: SegmentBatch, sources: SegmentBatch, length: int
) -> np.ndarray:
    """Return the starts of ``length``-word target n-grams that also occur in the paired source."""
    return np.flatnonzero(_find_source_positions(targets, sources, length) >= 0)


def find_similar_passages(
    targets: SegmentBatch,
    sources: SegmentBatch,
    min_words: int,
    shingle_size: int,
    similarity: float,
    uncut_before: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and Jaccard similarity of passages shared by targets and sources.

    A candidate range merges subsequences whose shingles are mostly in the source, and is trimmed
    to start and end on a shared shingle. It is a passage if it has at least ``min_words`` words
    and is similar enough to the source span that covers its shingles. First occurrences are enough
    to confirm most candidates. The rest are aligned against all occurrences and searched for
    similar spans, which may overlap. See ``find_candidate_ranges`` for ``uncut_before``.
    """
    src_positions = _find_source_positions(targets, sources, shingle_size)
    starts, ends = find_candidate_ranges(
        targets, src_positions >= 0, min_words, shingle_size, similarity, uncut_before
    )

    range_ids, tgt_idx = expand_ranges(starts, ends)
    is_shared = src_positions[tgt_idx] >= 0
    src_first = np.full(len(starts), len(sources.words))
    src_last = np.zeros(len(starts), int)
    np.minimum.at(src_first, range_ids[is_shared], src_positions[tgt_idx[is_shared]])
    np.maximum.at(src_last, range_ids[is_shared], src_positions[tgt_idx[is_shared]])
    src_range_ids, src_idx = expand_ranges(src_first, src_last + 1)

    tgt_hashes, src_hashes = (
        SpanHashes(side.words).sliding(shingle_size) for side in (targets, sources)
    )
    tgt_distinct = _is_first_occurrence(tgt_hashes[tgt_idx], range_ids)
    src_distinct = _is_first_occurrence(src_hashes[src_idx], src_range_ids)
    intersection, tgt_only_size, src_size = (
        np.bincount(ids, minlength=len(starts))
        for ids in (
            range_ids[tgt_distinct & is_shared],
            range_ids[tgt_distinct & ~is_shared],
            src_range_ids[src_distinct],
        )
    )
    jaccard = intersection / (tgt_only_size + src_size)
    aligned = (src_first == src_positions[starts]) & (
        src_last == src_positions[ends - 1]
    )
    confirmed = jaccard >= np.where(aligned, similarity, 1)

    passages = [(starts[confirmed], ends[confirmed], jaccard[confirmed])]
    starts, ends = starts[~confirmed], ends[~confirmed]
    segment_ids = targets.number_at(starts)
    src_counts = _source_shingle_counts(
        sources, src_hashes, np.unique(segment_ids), shingle_size
    )
    may_match = _may_contain_similar_spans(
        starts,
        ends,
        tgt_hashes,
        src_positions,
        src_counts,
        uncut_before,
        min_words,
        shingle_size,
        similarity,
    )
    for low, high, segment_id in zip(
        starts[may_match], ends[may_match], segment_ids[may_match]
    ):
        source = src_hashes[
            sources.offsets[segment_id] : sources.offsets[segment_id + 1]
            - shingle_size
            + 1
        ]
        spans = find_similar_spans(
            tgt_hashes[low:high], source, min_words - shingle_size + 1, similarity
        )
        passages += [
            ([low + start], [low + end], [score]) for start, end, score in spans
        ]
    starts, ends, jaccard = map(np.concatenate, zip(*passages))
    return starts, ends + shingle_size - 1, jaccard


def find_candidate_ranges(
    targets: SegmentBatch,
    is_shared: np.ndarray,
    min_words: int,
    shingle_size: int,
    similarity: float,
    uncut_before: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle ranges that may contain a similar passage.

    ``is_shared`` marks the shingles that occur in the source. If given, ``uncut_before`` counts
    the uncut words before each position, and ranges with no uncut word are dropped.
    """
    matched = np.flatnonzero(is_shared)
    width = min_words - shingle_size + 1
    shared_before = lengths_to_offsets(is_shared)
    _, starts = targets.grams(min_words)
    dense_starts = starts[
        shared_before[starts + width] - shared_before[starts]
        >= math.ceil(similarity * width)
    ]
    low, high = merge_runs(dense_starts, width, targets.number_at(dense_starts))
    range_starts = matched[shared_before[low]]
    range_ends = matched[shared_before[high] - 1] + 1
    is_valid = range_ends - range_starts >= width
    if uncut_before is not None:
        is_valid &= (
            uncut_before[range_ends + shingle_size - 1] > uncut_before[range_starts]
        )
    return range_starts[is_valid], range_ends[is_valid]


def candidate_end_mask(
    range_ids: np.ndarray,
    positions: np.ndarray,
    score_before: np.ndarray,
    score_after: np.ndarray,
    uncut_before: np.ndarray | None,
    min_words: int,
    shingle_size: int,
) -> np.ndarray:
    """Mark the shared shingles that end a span with an uncut word and a non-negative net score.

    ``positions`` must be ascending. ``score_before`` and ``score_after`` hold the cumulative
    score before and after each shingle.
    """
    # Shift each range's scores below all earlier ones, so the running minimum resets per range.
    shift = range_ids * 2 * np.abs(score_before).max(initial=0)
    latest_start = (
        positions.searchsorted(positions - (min_words - shingle_size), "right") - 1
    )
    if uncut_before is not None:
        latest_start = np.minimum(
            latest_start,
            uncut_before[positions].searchsorted(uncut_before[positions + shingle_size])
            - 1,
        )
    max_gain = (
        score_after - shift - np.minimum.accumulate(score_before - shift)[latest_start]
    )
    return (
        (latest_start >= 0)
        & (range_ids[latest_start] == range_ids)
        & (max_gain >= -_ROUNDING_TOLERANCE)
    )


def first_occurrence_indices(hashes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return the index at which each hash first occurs in its group."""
    keys = _salt_hashes(hashes, groups)
    return pc.index_in(keys, keys).to_numpy()


def merge_runs(
    starts: np.ndarray, width: int, groups: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent runs of ``width`` per group. ``starts`` must be sorted."""
    is_range_start = np.ones(len(starts), bool)
    is_range_start[1:] = (np.diff(starts) > width) | (np.diff(groups) != 0)
    return starts[is_range_start], starts[np.roll(is_range_start, -1)] + width


def _source_shingle_counts(
    sources: SegmentBatch,
    shingles: np.ndarray,
    segment_ids: np.ndarray,
    shingle_size: int,
) -> np.ndarray:
    """Count each shingle per selected source, storing the count at its first occurrence."""
    range_ids, positions = expand_ranges(
        sources.offsets[segment_ids],
        sources.offsets[segment_ids + 1] - shingle_size + 1,
    )
    return np.bincount(
        positions[first_occurrence_indices(shingles[positions], range_ids)],
        minlength=len(shingles),
    )


def _may_contain_similar_spans(
    starts: np.ndarray,
    ends: np.ndarray,
    shingles: np.ndarray,
    src_positions: np.ndarray,
    src_counts: np.ndarray,
    uncut_before: np.ndarray | None,
    min_words: int,
    shingle_size: int,
    similarity: float,
) -> np.ndarray:
    """Return False for candidate ranges where no span with an uncut word can be similar enough.

    If a range's shared shingles occur in the source once each and in order, every span has a
    unique alignment. Its ``intersection - similarity * union`` is then bounded above by the
    increase in a cumulative score. Ranges with an ambiguous alignment are never pruned.
    """
    range_ids, tgt_idx = expand_ranges(starts, ends)
    tgt_prefix_size = lengths_to_offsets(
        _is_first_occurrence(shingles[tgt_idx], range_ids)
    )
    src_prefix_size = lengths_to_offsets(src_counts > 0)
    shared = np.flatnonzero(src_positions[tgt_idx] >= 0)
    range_ids = range_ids[shared]
    tgt_matches = tgt_idx[shared]
    src_matches = src_positions[tgt_idx[shared]]
    is_ambiguous = src_counts[src_matches] > 1
    is_ambiguous[1:] |= (np.diff(src_matches) <= 0) & (np.diff(range_ids) == 0)

    score_before = (1 + similarity) * np.arange(len(tgt_matches)) - similarity * (
        tgt_prefix_size[shared] + src_prefix_size[src_matches]
    )
    is_candidate_end = candidate_end_mask(
        range_ids,
        tgt_matches,
        score_before,
        score_before + 1 - similarity,
        uncut_before,
        min_words,
        shingle_size,
    )
    return (
        np.bincount(range_ids[is_ambiguous | is_candidate_end], minlength=len(starts))
        > 0
    )


def _find_source_positions(
    targets: SegmentBatch, sources: SegmentBatch, length: int
) -> np.ndarray:
    """Return where the n-gram at each target position first occurs in the paired source, or -1."""
    sides = []
    for side in (targets, sources):
        segment_ids, starts = side.grams(length)
        sides.append(
            (
                _salt_hashes(
                    SpanHashes(side.words).sliding(length)[starts], segment_ids
                ),
                starts,
            )
        )
    (tgt_keys, starts), (src_keys, src_starts) = sides
    match_indices = pc.index_in(tgt_keys, src_keys).fill_null(-1).to_numpy()
    src_positions = np.full(len(targets.words), -1)
    src_positions[starts] = np.append(src_starts, -1)[match_indices]
    return src_positions


def _is_first_occurrence(hashes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    return first_occurrence_indices(hashes, groups) == np.arange(len(hashes))


def _salt_hashes(hashes: np.ndarray, groups: np.ndarray) -> pa.Array:
    return pa.array(hashes ^ mix_hashes(groups.astype(np.uint64), 0))
