"""Find the spans of a near-duplicate text segment that are similar to a span of its source.

A run is a sequence of consecutive shingles that occurs in both target and source. Adding a
shingle to both sides never lowers their similarity, so only run boundaries need to be considered
as span boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from procure_spark.llm.arrays import lengths_to_offsets, expand_ranges


def find_similar_spans(
    target: np.ndarray, source: np.ndarray, min_shingles: int, similarity: float
) -> Iterator[tuple[int, int, float]]:
    """Yield the start, end and Jaccard similarity of the longest similar span from each start.

    Both inputs are shingle hashes, and a span has at least ``min_shingles`` of them. Spans nested
    in another are omitted. A span is compared with every source range between a run that shares
    its start and a run that shares its end, including all repeats in the source. To handle
    reordered text, it is also compared with the source range that covers its shingles.
    """
    unique_hashes, codes = np.unique(
        np.concatenate([target, source]), return_inverse=True
    )
    sides = np.split(codes, [len(target)])
    if (alignment := _only_alignment(*sides, len(unique_hashes))) is not None:
        yield from _find_aligned_spans(*alignment, min_shingles, similarity)
        return
    tgt = _Shingles(*sides, len(unique_hashes))
    src = _Shingles(*sides[::-1], len(unique_hashes))
    matched = np.flatnonzero(tgt.shared)
    src_positions = src.places(tgt.codes[matched], matched)
    start_bounds = _RunBoundaries(tgt, src, -1)
    end_bounds = _RunBoundaries(tgt, src, 1)
    run_starts = start_bounds.positions
    run_ends = end_bounds.positions + 1

    max_end = 0
    for start in run_starts:
        ends = run_ends[run_ends >= max(start + min_shingles, max_end + 1)]
        if not len(ends):
            return
        size, shared = tgt.counts(start, ends)
        ends = ends[shared / size >= similarity]
        if not len(ends):
            continue
        first_match = np.searchsorted(matched, start)
        last = np.searchsorted(matched, ends) - first_match - 1
        src_matches = src_positions[:, first_match : first_match + last[-1] + 1]
        _, src_firsts = start_bounds.pairs(np.array([start]))
        tgt_lasts, src_lasts = end_bounds.pairs(ends - 1)
        src_starts = np.append(
            np.minimum.accumulate(src_matches, axis=1)[:, last], src_firsts
        )
        src_ends = (
            np.append(np.maximum.accumulate(src_matches, axis=1)[:, last], src_lasts)
            + 1
        )
        ends = np.append(np.tile(ends, len(src_positions)), tgt_lasts + 1)
        end, jaccard = _longest(
            tgt, src, start, ends, np.unique(src_starts), src_ends, similarity
        )
        if end:
            max_end = end
            yield start, end, jaccard


def _only_alignment(
    tgt_codes: np.ndarray, src_codes: np.ndarray, num_codes: int
) -> tuple[np.ndarray, np.ndarray] | None:
    """Return the target and source positions of the shared codes if the alignment is unique.

    Returns None if any code in the aligned ranges is reordered or repeated.
    """
    src_position_by_code = np.full(num_codes, -1)
    src_position_by_code[src_codes] = np.arange(len(src_codes))
    matched = np.flatnonzero(src_position_by_code[tgt_codes] >= 0)
    src_positions = src_position_by_code[tgt_codes[matched]]
    if (np.diff(src_positions) <= 0).any() or np.bincount(tgt_codes).max() > 1:
        return None
    src_span = src_codes[src_positions[0] : src_positions[-1] + 1]
    return (
        (matched, src_positions)
        if np.bincount(src_codes)[src_span].max() == 1
        else None
    )


def _find_aligned_spans(
    matched: np.ndarray, src_positions: np.ndarray, min_shingles: int, similarity: float
) -> Iterator[tuple[int, int, float]]:
    """Fast path of ``find_similar_spans`` for a unique alignment, where set sizes equal lengths."""
    gaps = np.flatnonzero((np.diff(matched) > 1) | (np.diff(src_positions) > 1))
    run_firsts = np.append(0, gaps + 1)
    run_lasts = np.append(gaps, len(matched) - 1)
    union_before = matched + src_positions - np.arange(len(matched))
    ends = matched[run_lasts] + 1
    max_end = 0
    for first, start in zip(run_firsts, matched[run_firsts]):
        candidates = run_lasts[
            ends.searchsorted(max(start + min_shingles, max_end + 1)) :
        ]
        if not len(candidates):
            return
        jaccard = (candidates - first + 1) / (
            union_before[candidates] - union_before[first] + 1
        )
        if len(similar := np.flatnonzero(jaccard >= similarity)):
            max_end = matched[candidates[similar[-1]]] + 1
            yield start, max_end, jaccard[similar[-1]]


class _Shingles:
    """An index of one side's shingles, dictionary-encoded as integers below ``num_codes``."""

    def __init__(self, codes: np.ndarray, other_codes: np.ndarray, num_codes: int):
        self.codes, self.kinds = codes, num_codes
        self.shared = np.bincount(other_codes, minlength=num_codes)[codes] > 0
        self._order = np.argsort(codes, kind="stable")
        self._offsets = lengths_to_offsets(np.bincount(codes, minlength=num_codes))
        duplicates = np.flatnonzero(np.diff(codes[self._order]) == 0)
        self._previous = np.full(len(codes), -1)
        self._previous[self._order[duplicates + 1]] = self._order[duplicates]

    def distinct(self, start: int, end: int) -> np.ndarray:
        return self.codes[start:end][self._previous[start:end] < start]

    def counts(self, start: int, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count distinct shingles up to each end, and those found anywhere on the other side."""
        span = slice(start, ends.max())
        lengths = ends - start
        is_duplicate = self._previous[span] >= start
        size = lengths - np.flatnonzero(is_duplicate).searchsorted(lengths)
        return size, size - np.flatnonzero(
            ~(is_duplicate | self.shared[span])
        ).searchsorted(lengths)

    def places(self, codes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Locate the other side's shingles, returning two rows: first occurrence and best match.

        The best match is the occurrence nearest to the expected position, which is interpolated
        from the offsets of the rarest surrounding shingles.
        """
        low = self._offsets[codes]
        high = self._offsets[codes + 1]
        first = self._order[low]
        rarest = high - low == (high - low).min()
        expected = positions + np.interp(
            positions, positions[rarest], (first - positions)[rarest]
        )
        keys = self.codes[self._order] * len(self.codes) + self._order
        index = keys.searchsorted(codes * len(self.codes) + expected.astype(np.int64))
        before, after = (
            self._order[np.clip(i, low, high - 1)] for i in (index - 1, index)
        )
        return np.stack(
            [first, np.where(expected - before <= after - expected, before, after)]
        )


class _RunBoundaries:
    """The first (``step`` -1) or last (``step`` 1) shingles of all runs.

    A boundary is a pair of matching shingles whose neighbours differ, so the pairs inside runs
    are never enumerated.
    """

    def __init__(self, tgt: _Shingles, src: _Shingles, step: int):
        base = tgt.kinds + 2

        def encode_with_neighbours(codes: np.ndarray, sentinel: int) -> np.ndarray:
            padded = np.concatenate([[sentinel], codes, [sentinel]])
            return codes * base + padded[1 + step :][: len(codes)]

        tgt_keys = encode_with_neighbours(tgt.codes, base - 1)
        src_keys = encode_with_neighbours(src.codes, base - 2)
        self._order = np.argsort(src_keys)
        bounds = np.stack(
            [tgt.codes * base, tgt_keys + 1, tgt_keys, (tgt.codes + 1) * base]
        )
        self._low, self._high = np.split(src_keys[self._order].searchsorted(bounds), 2)
        self.positions = np.flatnonzero((self._low < self._high).any(axis=0))

    def pairs(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the target and source position of each boundary at the target ``positions``."""
        range_ids, indices = expand_ranges(
            self._low[:, positions].ravel(), self._high[:, positions].ravel()
        )
        return positions[range_ids % len(positions)], self._order[indices]


def _longest(
    tgt: _Shingles,
    src: _Shingles,
    start: int,
    ends: np.ndarray,
    src_starts: np.ndarray,
    src_ends: np.ndarray,
    similarity: float,
) -> tuple[int, float]:
    """Return the end and best similarity of the longest similar span, or zeros if there is none.

    The source range begins at any of ``src_starts``, and ends at ``src_ends[i]`` for ``ends[i]``.
    The exact intersection is computed only for candidates that the size-based bound cannot prune.
    """
    best = (0, 0.0)
    tgt_size, tgt_shared = tgt.counts(start, ends)
    for src_start in src_starts:
        src_size, src_shared = src.counts(src_start, np.maximum(src_ends, src_start))
        max_intersection = np.minimum(tgt_shared, src_shared)
        upper_bound = max_intersection / (tgt_size + src_size - max_intersection)
        candidates = np.flatnonzero(upper_bound >= similarity)
        for i in candidates[
            np.lexsort((upper_bound[candidates], ends[candidates]))[::-1]
        ]:
            if (ends[i], upper_bound[i]) <= best:
                break
            in_span = np.zeros(tgt.kinds, bool)
            in_span[tgt.codes[start : ends[i]]] = True
            intersection = np.count_nonzero(
                in_span[src.distinct(src_start, src_ends[i])]
            )
            jaccard = intersection / (tgt_size[i] + src_size[i] - intersection)
            if jaccard >= similarity:
                best = max(best, (ends[i], jaccard))
    return best
