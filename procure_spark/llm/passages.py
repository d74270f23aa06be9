"""Remove passages that are exact or near duplicates of a passage in an earlier document.

1. For each of several hash functions, group the subsequences of every text into compact windows
   with one min-hash each (see ``compact_windows``).
2. Link each window whose min-hash occurs in multiple documents to its earliest occurrence. A
   passage in a million documents thus yields a million links and needs no all-pairs join.
3. The earliest occurrence of a common phrase says nothing about the surrounding text. Where two
   windows overlap but their earliest occurrences do not, link the overlap to the earliest overlap
   that has both min-hashes.
4. Join a document's links to each source by interval. Where the windows of enough hash functions
   overlap on both sides, compare the two text segments exactly.
5. Earlier texts with several of a passage's min-hashes side by side can still mask its source.
   Group the subsequences this can affect by their full content, so that no exact duplicate is
   missed.
6. An edited copy need not resemble the earliest occurrences of its windows. Wherever enough
   windows are shared and words are still uncut, search all other earlier texts as well (see
   ``passage_sources``).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    exists,
    explode,
    flatten,
    get,
    inline,
    lit,
    min_by,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from procure_spark.llm.arrays import (
    HASH_MULTIPLIERS,
    SpanHashes,
    to_list_array,
    to_struct_array,
    group_by_row,
    coverage,
    flatten_struct_lists,
    list_offsets,
    lengths_to_offsets,
    mix_hashes,
)
from procure_spark.llm.compact_windows import (
    SegmentBatch,
    label_connected_ranges,
    compact_windows,
    merge_runs,
    overlapping_pairs,
    find_similar_passages,
    find_exact_match_starts,
)
from procure_spark.llm.frames import (
    bind,
    document_key,
    to_keyed_rows,
    with_interval_group,
)
from procure_spark.llm.occurrences import (
    Columns,
    take_rows,
    run_offsets,
    find_shared_occurrences,
)
from procure_spark.llm.passage_sources import find_additional_passages
from procure_spark.llm.stored import MaterializedFrame, materialize_with_stats
from procure_spark.llm.workers import batch_udf, prepare_workers

# Typical size of a word plus its trailing space, used to estimate the number of windows.
_WORD_BYTES = 6
# ``span`` packs the range of start positions of a window's subsequences into one integer.
_WINDOWS_SCHEMA = "signature bigint, doc_id bigint, span bigint"
_LINK_COLUMNS = ["start", "end", "source_id", "source_start", "source_end"]
_SHARED_WINDOWS_SCHEMA = (
    "doc_id bigint, windows array<struct<start: int, end: int, signature: bigint,"
    " source_id: bigint, source_start: int, source_end: int, in_later: boolean>>"
)
_CANDIDATES_SCHEMA = "doc_id bigint, source_id bigint, start int, source_start int, end int, source_end int"
_VERIFIED_SCHEMA = (
    "passages array<struct<start: int, end: int, source_id: bigint, similarity: double>>,"
    " unsettled array<struct<start: int, high: bigint, low: bigint>>,"
    " targets array<struct<start: int, words: array<int>>>, sources array<array<int>>"
)


@dataclass(frozen=True)
class PassageSettings:
    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    """Minimum Jaccard similarity between the shingle sets of a passage and its source."""
    hashes: int = 6
    recall: float = 0.98
    """Probability that enough min-hashes match for a passage of minimum length and similarity."""

    def __post_init__(self):
        if not (1 <= self.shingle_words <= self.min_words and 0 < self.similarity <= 1):
            raise ValueError(
                "a passage holds at least one shingle, and a similarity is in (0, 1]"
            )

    @property
    def enough_hashes(self) -> int:
        """The largest number of matching min-hashes that can be required at this ``recall``."""
        probability = 0.0
        p = self.similarity
        n = self.hashes
        for k in range(n, 1, -1):
            probability += math.comb(n, k) * p**k * (1 - p) ** (n - k)
            if probability >= self.recall:
                return k
        return 1


def find_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Find passages that duplicate text in an earlier document.

    Returns one row per passage: document ``key``, ``start``, ``end``, ``source_id`` and
    ``similarity``. Words are split on ASCII whitespace, compared in lowercase and indexed from 0;
    ``end`` is exclusive. Earlier means a smaller ``doc_id``, so rows with the same id never match
    each other, and rows with a null id are ignored. Overlapping or adjacent passages are merged,
    keeping the smallest source id and the lowest similarity.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("bigint"), "text").dropna()
    shared_windows = materialize_with_stats(_find_shared_windows(texts, settings)).rows
    candidates = materialize_with_stats(
        _find_candidates(_build_links(shared_windows), settings)
    )
    verified = materialize_with_stats(
        _verify_candidates(
            texts, shared_windows, _with_source_excerpts(candidates, texts), settings
        )
    ).rows

    unresolved = verified.select("key", inline("unsettled"))
    first_occurrences = unresolved.groupBy("high", "low").agg(
        F.min("key.doc_id").alias("source_id"), F.max("key.doc_id").alias("last_id")
    )
    exact_duplicates = (
        unresolved.join(
            materialize_with_stats(
                first_occurrences.filter("source_id < last_id")
            ).rows,
            ["high", "low"],
        )
        .filter("source_id < key.doc_id")
        .select(
            "key", "start", col("start") + settings.min_words, "source_id", lit(1.0)
        )
    )
    passages = materialize_with_stats(
        _merge_passages(
            verified.select("key", inline("passages")).union(exact_duplicates)
        )
    ).rows

    targets = _with_cuts(verified.select("key", inline("targets")), passages)
    sources = verified.select("key.doc_id", explode("sources").alias("words"))
    return _merge_passages(
        passages.unionByName(find_additional_passages(targets, sources, settings))
    )


def dedup_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``removed_words`` and ``passages`` for every row.

    Each word is removed with its trailing whitespace. Texts with no repeated passage, including
    null, empty and short ones, are unchanged. Long texts are never truncated, duplicate rows get
    identical cuts, other columns are ignored, and empty input produces no rows.
    """
    removed_words = aggregate(
        "passages", lit(0), lambda acc, cut: acc + cut["end"] - cut["start"]
    )
    return _apply_cuts(docs, settings).select(
        "row.doc_id",
        "text",
        removed_words.cast("bigint").alias("removed_words"),
        "passages",
    )


def remove_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Deduplicate texts as in ``dedup_passages`` and drop rows that had every word removed.

    All columns are preserved. If present, ``n_chars`` is recomputed for modified texts.
    """
    is_unchanged = size("passages") == 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_unchanged, col("row.n_chars")).otherwise(length)
        )
    remaining = _apply_cuts(docs, settings).filter(
        is_unchanged | col("text").rlike(r"\S")
    )
    return remaining.select(row.alias("row")).select("row.*")


def _find_shared_windows(texts: DataFrame, settings: PassageSettings) -> DataFrame:
    """For each ``doc_id``, find the ``windows`` whose min-hash also occurs in another document.

    Windows are listed in text order, each with its earliest occurrence. Documents with too few to
    repeat a passage are dropped. The earliest occurrence is only the first source to try: any
    window flagged ``in_later`` can be a source.
    """
    width = settings.min_words - settings.shingle_words + 1

    def extract_windows(batch: pa.RecordBatch) -> Columns:
        words = SegmentBatch.of(batch["text"])
        shingles = SpanHashes(words.words).sliding(settings.shingle_words)
        ranges = words.offsets[:-1], words.offsets[1:] - settings.shingle_words + 1
        windows = []
        for seed in range(settings.hashes):
            hashes = mix_hashes(shingles, seed)
            min_position, start, end = compact_windows(hashes, *ranges, width)
            row = words.number_at(min_position)
            spans = (start - words.offsets[row]) << 32 | (end - start)
            windows.append(
                (
                    hashes[min_position].view(np.int64),
                    batch["doc_id"].to_numpy()[row],
                    spans,
                )
            )
        occurrences = dict(
            zip(("hash", "doc_id", "place"), map(np.concatenate, zip(*windows)))
        )
        return occurrences | dict.fromkeys(
            ("offers", "wants"), np.ones(len(occurrences["hash"]), bool)
        )

    def group_by_document(occurrences: Columns) -> pa.Table:
        def unpack_spans(spans: np.ndarray, prefix: str) -> Columns:
            start = (spans >> 32).astype(np.int32)
            return {
                f"{prefix}start": start,
                f"{prefix}end": start + spans.astype(np.int32),
            }

        keys = [occurrences[name] for name in ("hash", "place", "doc_id")]
        order = np.lexsort(keys)
        occurrences = take_rows(
            occurrences, order[run_offsets(*(key[order] for key in keys))[:-1]]
        )
        windows = to_struct_array(
            **unpack_spans(occurrences["place"], ""),
            signature=occurrences["hash"],
            source_id=occurrences["first_id"],
            **unpack_spans(occurrences["first_place"], "source_"),
            in_later=occurrences["doc_id"] < occurrences["last_id"],
        )
        offsets = run_offsets(occurrences["doc_id"])
        doc_ids = occurrences["doc_id"][offsets[:-1]]
        return pa.table({"doc_id": doc_ids, "windows": to_list_array(windows, offsets)})

    def deduplicate_sorted(windows: Column) -> Column:
        return F.filter(
            windows, lambda window, i: ~window.eqNullSafe(get(windows, i - 1))
        )

    estimated_words = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // _WORD_BYTES
    estimated_windows = 2 * settings.hashes * estimated_words // (width + 1)
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    doc_windows = find_shared_occurrences(
        sorted_texts,
        extract_windows,
        group_by_document,
        _SHARED_WINDOWS_SCHEMA,
        estimated_windows,
    )
    # Rows with the same id may have produced separate window lists.
    doc_windows = doc_windows.groupBy("doc_id").agg(
        collect_list("windows").alias("lists")
    )
    merged = bind(sort_array(flatten("lists")), deduplicate_sorted)
    windows = when(size("lists") == 1, col("lists")[0]).otherwise(merged)
    doc_windows = doc_windows.select("doc_id", windows.alias("windows"))
    return doc_windows.filter(size("windows") >= settings.enough_hashes)


def _build_links(shared_windows: DataFrame) -> DataFrame:
    """Add the ``overlaps`` between a document's ``windows`` that occur in an earlier document.

    An overlap is skipped if the earliest occurrences of its two windows also overlap, since they
    already identify its earliest occurrence.
    """

    def find_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, windows = flatten_struct_lists(batch["windows"])
            columns = windows.drop_columns("in_later").columns
            start, end, signature, source, source_start, source_end = map(
                np.array, columns
            )
            a, b = overlapping_pairs(rows << 32 | start, rows << 32 | end)
            sources_overlap = (source_start[a] < source_end[b]) & (
                source_start[b] < source_end[a]
            )
            needs_link = (source[a] != source[b]) | ~sources_overlap
            a, b = a[needs_link], b[needs_link]
            pair_signatures = signature[a] + signature[b]
            doc_ids = batch["doc_id"].take(rows[a])
            yield _window_batch(
                pair_signatures, doc_ids, start[b], np.minimum(end[a], end[b])
            )

    overlaps = _with_earliest_occurrence(
        shared_windows.mapInArrow(find_overlaps, _WINDOWS_SCHEMA)
    ).filter("source_id < doc_id")
    doc_overlaps = overlaps.groupBy("doc_id").agg(
        collect_list(struct(*_LINK_COLUMNS)).alias("overlaps")
    )
    return shared_windows.join(doc_overlaps, "doc_id", "left")


def _window_batch(
    signatures: np.ndarray, doc_ids: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    spans = starts.astype(np.int64) << 32 | (ends - starts)
    columns = {"signature": signatures.view(np.int64), "doc_id": doc_ids, "span": spans}
    return pa.record_batch(columns)


def _with_earliest_occurrence(windows: DataFrame) -> DataFrame:
    """Join each window whose signature is in multiple documents to its earliest occurrence.

    ``windows`` is computed twice, which is cheaper than materializing it.
    """

    def unpack_span(span_col: str, prefix: str) -> list[Column]:
        start = shiftright(span_col, 32).cast("int")
        length = (col(span_col) % 2**32).cast("int")
        return [start.alias(f"{prefix}start"), (start + length).alias(f"{prefix}end")]

    first_occurrences = windows.groupBy("signature").agg(
        F.min("doc_id").alias("source_id"),
        F.max("doc_id").alias("last_id"),
        min_by("span", "doc_id").alias("source_span"),
    )
    shared_signatures = materialize_with_stats(
        first_occurrences.filter("source_id < last_id")
    ).lookup
    ranges = [*unpack_span("span", ""), *unpack_span("source_span", "source_")]
    return windows.join(shared_signatures, "signature").select(
        "doc_id", "source_id", *ranges
    )


def _find_candidates(links: DataFrame, settings: PassageSettings) -> DataFrame:
    """Find word ranges in a document and its source where enough min-hashes may match.

    Links are grouped into connected intervals, first in the source and then in the document. The
    sweep-line depth counts every matching hash function, and again for each linked overlap.
    """

    def sweep_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, link_batches = zip(
                flatten_struct_lists(batch["windows"]),
                flatten_struct_lists(batch["overlaps"]),
            )
            links = {
                name: np.concatenate([link_batch[name] for link_batch in link_batches])
                for name in _LINK_COLUMNS
            }
            links |= {
                "row": np.concatenate(rows),
                "hashes": np.repeat([1, 2], [*map(len, rows)]),
            }
            earlier_idx = np.flatnonzero(
                links["source_id"] < batch["doc_id"].to_numpy()[links["row"]]
            )
            pair_order = np.lexsort(
                (links["source_id"][earlier_idx], links["row"][earlier_idx])
            )
            links = take_rows(links, earlier_idx[pair_order])
            links_per_pair = np.diff(run_offsets(links["row"], links["source_id"]))
            group_ids = np.repeat(np.arange(len(links_per_pair)), links_per_pair)
            group_ids = label_connected_ranges(
                group_ids, links["source_start"], links["source_end"]
            )
            group_ids = label_connected_ranges(group_ids, links["start"], links["end"])

            endpoints = np.append(
                group_ids << 32 | links["end"], group_ids << 32 | links["start"]
            )
            deltas = np.append(-links["hashes"], links["hashes"])[
                np.argsort(endpoints, kind="stable")
            ]
            links = take_rows(links, np.argsort(group_ids))
            group_starts = lengths_to_offsets(np.bincount(group_ids))[:-1]
            meets_threshold = (
                np.maximum.reduceat(deltas.cumsum(), 2 * group_starts)
                >= settings.enough_hashes
            )
            doc_ids = batch["doc_id"].take(links["row"][group_starts])
            ranges = {"doc_id": doc_ids, "source_id": links["source_id"][group_starts]}
            for name in ("start", "source_start"):
                ranges[name] = np.minimum.reduceat(links[name], group_starts)
            for name in ("end", "source_end"):
                ranges[name] = (
                    np.maximum.reduceat(links[name], group_starts)
                    + settings.min_words
                    - 1
                )
            yield pa.record_batch(ranges).filter(meets_threshold)

    return links.mapInArrow(sweep_links, _CANDIDATES_SCHEMA)


def _with_source_excerpts(candidates: MaterializedFrame, texts: DataFrame) -> DataFrame:
    """Add the source's word hashes to each candidate, extracting each distinct range only once."""

    def extract_excerpts(source_texts: pa.Array, ranges: pa.Array) -> pa.Array:
        rows, flat_ranges = flatten_struct_lists(ranges)
        starts = flat_ranges["source_start"].to_numpy()
        ends = flat_ranges["source_end"].to_numpy()
        segments = SegmentBatch.of(source_texts).cut(rows, starts, ends)
        return to_list_array(segments.to_lists(), list_offsets(ranges))

    source_ranges = candidates.lookup.groupBy(col("source_id").alias("doc_id")).agg(
        collect_set(struct("source_start", "source_end")).alias("range")
    )
    excerpts = (
        texts.join(source_ranges, "doc_id")
        .withColumn(
            "excerpt", batch_udf(extract_excerpts, "array<array<int>>")("text", "range")
        )
        .select(
            col("doc_id").alias("source_id"), inline(arrays_zip("range", "excerpt"))
        )
        .select("source_id", "range.*", "excerpt")
    )
    return candidates.rows.join(excerpts, ["source_id", "source_start", "source_end"])


def _verify_candidates(
    texts: DataFrame,
    shared_windows: DataFrame,
    candidates: DataFrame,
    settings: PassageSettings,
) -> DataFrame:
    """Return verified ``passages`` and unresolved subsequences (``unsettled``) per ``key``.

    Each document also lists ``targets``, the segments that may contain further duplicates, and
    ``sources``, the segments that a later document may duplicate.
    """

    def verify_batch(
        texts: pa.Array, windows: pa.Array, candidates: pa.Array
    ) -> pa.Array:
        words = SegmentBatch.of(texts)
        passages, exact_starts = _compare(words, candidates, settings)
        unresolved = _find_unresolved_subsequences(
            words, windows, exact_starts, settings
        )
        targets = _find_target_segments(words, windows, passages, settings)
        sources = _find_source_segments(words, windows, settings)
        return to_struct_array(
            passages=passages, unsettled=unresolved, targets=targets, sources=sources
        )

    def flag_window(window: Column) -> Column:
        in_earlier = window.source_id < col("doc_id")
        is_repeat = in_earlier | (window.source_start != window.start)
        fields = (window[name].alias(name) for name in ("start", "end", "in_later"))
        return struct(
            *fields, in_earlier.alias("in_earlier"), is_repeat.alias("follows")
        )

    doc_candidates = candidates.groupBy("doc_id").agg(
        collect_list(struct("start", "end", "source_id", "excerpt")).alias("candidates")
    )
    flagged_windows = shared_windows.withColumn(
        "windows", transform("windows", flag_window)
    )
    joined = texts.join(flagged_windows, "doc_id").join(
        doc_candidates, "doc_id", "left"
    )
    result = batch_udf(verify_batch, _VERIFIED_SCHEMA)("text", "windows", "candidates")
    verified = joined.select(document_key().alias("key"), result.alias("found"))
    return verified.select("key", "found.*").filter(
        "size(passages) + size(unsettled) + size(targets) + size(sources) > 0"
    )


def _compare(
    words: SegmentBatch, candidates: pa.Array, settings: PassageSettings
) -> tuple[pa.Array, np.ndarray]:
    """Return each text's matching passages and the batch positions where exact matches start."""
    rows, flat_candidates = flatten_struct_lists(candidates)
    starts = flat_candidates["start"].to_numpy()
    excerpts = flat_candidates["excerpt"]
    targets = words.cut(rows, starts, flat_candidates["end"].to_numpy())
    sources = SegmentBatch.from_lists(excerpts)
    text_offsets = starts - targets.offsets[:-1]

    exact_starts = find_exact_match_starts(targets, sources, settings.min_words)
    exact_segment_ids = targets.number_at(exact_starts)
    exact_matches = merge_runs(exact_starts, settings.min_words, exact_segment_ids)
    near_matches = find_similar_passages(
        targets,
        sources,
        settings.min_words,
        settings.shingle_words,
        settings.similarity,
    )
    start, end, similarity = map(
        np.concatenate,
        zip((*exact_matches, np.ones(len(exact_matches[0]))), near_matches),
    )
    segment_ids = targets.number_at(start)
    passages = to_struct_array(
        start=(start + text_offsets[segment_ids]).astype(np.int32),
        end=(end + text_offsets[segment_ids]).astype(np.int32),
        source_id=flat_candidates["source_id"].take(segment_ids),
        similarity=similarity,
    )
    batch_offsets = text_offsets + words.offsets[rows]
    return (
        group_by_row(passages, rows[segment_ids], len(candidates)),
        exact_starts + batch_offsets[exact_segment_ids],
    )


def _find_unresolved_subsequences(
    words: SegmentBatch,
    windows: pa.Array,
    exact_starts: np.ndarray,
    settings: PassageSettings,
) -> pa.Array:
    """Return the start and 128-bit digest of subsequences whose duplicates may have been missed.

    All windows of a subsequence that occurs twice are shared. If the windows of its first
    occurrence are each the earliest with their min-hash, every later occurrence has already been
    matched exactly. Otherwise the first occurrence is returned, along with each unmatched one.
    """
    is_unresolved = _window_coverage(words, windows, settings) >= settings.hashes
    is_unresolved &= _window_coverage(words, windows, settings, "follows") > 0
    is_unresolved[exact_starts] = False
    positions = np.flatnonzero(is_unresolved)
    high, low = (
        SpanHashes(words.words, multiplier)
        .between(positions, positions + settings.min_words)
        .view(np.int64)
        for multiplier in HASH_MULTIPLIERS[:2]
    )
    row = words.number_at(positions)
    digests = to_struct_array(
        start=(positions - words.offsets[row]).astype(np.int32), high=high, low=low
    )
    return group_by_row(digests, row, len(windows))


def _find_target_segments(
    words: SegmentBatch,
    windows: pa.Array,
    passages: pa.Array,
    settings: PassageSettings,
) -> pa.Array:
    """Find each text's segments that have uncut words and enough windows in earlier texts."""
    cut_rows, cuts = flatten_struct_lists(passages)
    bounds = (
        words.offsets[cut_rows] + cuts[field].to_numpy() for field in ("start", "end")
    )
    uncut_counts = lengths_to_offsets(coverage(*bounds, len(words.words)) == 0)
    rows, starts, ends = _shared_ranges(words, windows, settings, "in_earlier")
    has_uncut = (
        uncut_counts[words.offsets[rows] + ends]
        > uncut_counts[words.offsets[rows] + starts]
    )
    rows = rows[has_uncut]
    starts = starts[has_uncut]
    ends = ends[has_uncut]
    word_lists = words.cut(rows, starts, ends).to_lists()
    return group_by_row(
        to_struct_array(start=starts.astype(np.int32), words=word_lists),
        rows,
        len(windows),
    )


def _find_source_segments(
    words: SegmentBatch, windows: pa.Array, settings: PassageSettings
) -> pa.Array:
    """Find each text's segments that share enough windows with later texts."""
    rows, starts, ends = _shared_ranges(words, windows, settings, "in_later")
    return group_by_row(words.cut(rows, starts, ends).to_lists(), rows, len(windows))


def _shared_ranges(
    words: SegmentBatch, windows: pa.Array, settings: PassageSettings, flag: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row, start and end of each word range covered by flagged windows, if enough overlap."""
    depth = _window_coverage(words, windows, settings, flag)
    shared_positions = np.flatnonzero(depth)
    threshold_counts = lengths_to_offsets(depth >= settings.enough_hashes)
    starts, ends = merge_runs(
        shared_positions, settings.min_words, words.number_at(shared_positions)
    )
    meets_threshold = threshold_counts[ends] > threshold_counts[starts]
    rows = words.number_at(starts[meets_threshold])
    return (
        rows,
        starts[meets_threshold] - words.offsets[rows],
        ends[meets_threshold] - words.offsets[rows],
    )


def _window_coverage(
    words: SegmentBatch,
    windows: pa.Array,
    settings: PassageSettings,
    flag: str | None = None,
) -> np.ndarray:
    """Count the windows containing each position's subsequence, optionally filtered by ``flag``."""
    rows, flat_windows = flatten_struct_lists(windows)
    text_start = words.offsets[rows]
    limit = words.offsets[rows + 1] - settings.min_words + 1
    starts, ends = (
        np.maximum(
            np.minimum(text_start + flat_windows[field].to_numpy(), limit), text_start
        )
        for field in ("start", "end")
    )
    flagged = flat_windows[flag].to_numpy(zero_copy_only=False) if flag else slice(None)
    return coverage(starts[flagged], ends[flagged], len(words.words))


def _merge_passages(passages: DataFrame) -> DataFrame:
    grouped = with_interval_group(passages, "chain", ["key"], "start", "end").groupBy(
        "key", "chain"
    )
    return grouped.agg(
        F.max("end").alias("end"),
        F.min("source_id").alias("source_id"),
        F.min("similarity").alias("similarity"),
    ).withColumnRenamed("chain", "start")


def _with_cuts(targets: DataFrame, passages: DataFrame) -> DataFrame:
    """Add each target's overlapping ``cuts`` and drop targets fully covered by a single passage."""
    doc_cuts = passages.groupBy("key").agg(
        collect_list(struct("start", "end")).alias("cuts")
    )
    start = col("start")
    end = col("start") + size("words")
    cuts = F.filter(
        coalesce("cuts", array()), lambda cut: (cut.start < end) & (start < cut.end)
    )
    is_covered = exists("cuts", lambda cut: (cut.start <= start) & (end <= cut.end))
    return (
        targets.join(doc_cuts, "key", "left")
        .withColumn("cuts", cuts)
        .filter(~is_covered)
    )


def _apply_cuts(docs: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return each original ``row``, its sorted ``passages`` and its ``text`` with them removed."""
    passage = struct("start", "end", "source_id", "similarity")
    grouped = find_repeated_passages(docs, settings).groupBy("key")
    doc_passages = materialize_with_stats(
        grouped.agg(sort_array(collect_list(passage)).alias("passages"))
    ).rows

    def join_remaining_words(words: Column) -> Column:
        starts = concat(array(lit(0)), "passages.end")
        ends = concat("passages.start", array(size(words)))
        parts = zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return array_join(flatten(parts), "")

    words = regexp_extract_all("row.text", lit(r"\S+\s*"), 0)
    remaining_text = concat(
        regexp_extract("row.text", r"^\s*", 0), bind(words, join_remaining_words)
    )
    return (
        to_keyed_rows(docs)
        .join(doc_passages, "key", "left")
        .select(
            "row",
            when(col("passages").isNull(), col("row.text"))
            .otherwise(remaining_text)
            .alias("text"),
            coalesce("passages", array()).alias("passages"),
        )
    )
