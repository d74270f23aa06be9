"""Compare words that are still uncut against every earlier text they could have been copied from.

A target is a document segment with uncut words. A source is a segment whose min-hashes recur in
later documents. The two are joined on shingles. Four optimizations limit the number of candidate
pairs without missing any cut:

- Prefix filtering: a passage is found through the rarest shingles it shares with its source. A
  shingle is therefore probed only where it and more frequent shingles would be enough to form a
  passage that contains an uncut word.
- Source deduplication: for a given probe, sources that differ only in rarer shingles (such as
  filled-in forms) are equivalent, so only the earliest is kept.
- Earliest source first: each shingle's earliest source is compared first, and the other sources
  are searched only for the words that remain uncut.
- Cluster pruning: versions of one text lack different shingles but have the rest at the same
  relative offsets, so they share a layout and form a cluster. The layout gives an upper bound on
  what any member can cut. A cluster is searched in rounds of increasing size, exhaustively if
  necessary, but only while that bound includes an uncut word.

A shingle's ``level`` is floor(log2) of its occurrence count in the sources. Its ``home`` packs an
identifier of the earliest source containing it with its position there. The ``crowd`` and ``turn``
columns hold the cluster id and search round. ``target`` is a unique id used as a cheap join key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    dense_rank,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from procure_spark.llm.arrays import (
    SpanHashes,
    to_list_array,
    to_struct_array,
    group_by_row,
    coverage,
    flatten_struct_lists,
    list_offsets,
    lengths_to_offsets,
    mix_hashes,
    expand_ranges,
)
from procure_spark.llm.compact_windows import (
    SegmentBatch,
    find_candidate_ranges,
    first_occurrence_indices,
    candidate_end_mask,
    find_similar_passages,
)
from procure_spark.llm.occurrences import (
    Columns,
    take_rows,
    run_offsets,
    find_shared_occurrences,
)
from procure_spark.llm.stored import MaterializedFrame, materialize_with_stats
from procure_spark.llm.workers import batch_udf
from procure_spark.session import shuffle_partitions

if TYPE_CHECKING:
    from procure_spark.llm.passages import PassageSettings

_SEGMENT_KEY = ["doc_id", "part"]
# A more compact segment key, since it is stored with every shingle of the segment.
_SEGMENT_NUMBER_KEY = ["doc_id", "number"]
_LEVELS_SCHEMA = (
    "doc_id bigint, number bigint, offers boolean,"
    " levels struct<at: array<int>, level: array<tinyint>, home: array<bigint>>"
)
_PASSAGES_SCHEMA = "array<struct<start: int, end: int, similarity: double>>"
# Identifies a posting block: the sources of one shingle that are searched together.
_POSTING_BLOCK_KEY = ["shingle", "crowd", "turn"]
# Posting blocks are split into tiles of about this size so they can be spread across tasks.
_SOURCES_PER_TILE = 256
# Approximate size of a cluster's first round. Each round multiplies the members searched by this.
_ROUND_GROWTH_FACTOR = 8
# Marks sources whose layout is too rare for pruning to pay off. All are searched in round 0.
_NO_CLUSTER = 0


def find_additional_passages(
    targets: DataFrame, sources: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Find repeated passages that contain uncut words.

    ``targets`` has the document ``key``, the segment's ``start``, its hashed ``words`` and the
    ``cuts`` made so far. ``sources`` has ``doc_id`` and ``words``. The result has ``key``,
    ``start``, ``end``, ``source_id`` and ``similarity``. Passages may overlap.
    """
    key_columns = {"doc_id": col("key.doc_id"), "part": xxhash64("key", "start")}
    segment_number = (
        dense_rank().over(Window.partitionBy("doc_id").orderBy("part")).cast("bigint")
    )
    targets = targets.withColumns(key_columns).withColumn("number", segment_number)
    numbered_targets = materialize_with_stats(
        targets.withColumn("target", monotonically_increasing_id())
    ).rows
    unique_sources = sources.groupBy("words").agg(F.min("doc_id").alias("doc_id"))
    unique_sources = unique_sources.withColumn("part", xxhash64("words"))
    sources = materialize_with_stats(
        unique_sources.withColumn("number", segment_number)
    )

    levels = materialize_with_stats(
        _compute_shingle_levels(numbered_targets, sources.rows, settings)
    ).rows
    targets_with_levels = numbered_targets.join(
        levels.filter("NOT offers").drop("offers"), _SEGMENT_NUMBER_KEY
    )
    targets = materialize_with_stats(_with_probes(targets_with_levels, settings))
    deduped_sources = _deduplicate_sources_by_level(
        sources.rows.join(levels.filter("offers"), _SEGMENT_NUMBER_KEY), settings
    )
    postings, clusters = _build_inverted_index(
        materialize_with_stats(deduped_sources).rows, _explode_probes(targets.rows)
    )

    earliest_sources = postings.groupBy("shingle").agg(F.min("source").alias("source"))
    pairs = (
        _explode_probes(targets.rows)
        .join(earliest_sources, "shingle")
        .filter("source.doc_id < doc_id")
    )
    pairs = _deduplicate_pairs(
        pairs.select("target", col("source.part").alias("source"))
    )
    results = [materialize_with_stats(_compare(pairs, targets, sources, settings))]

    tile_count = ceil(count("*") / _SOURCES_PER_TILE).alias("tiles")
    blocks = materialize_with_stats(
        postings.groupBy(*_POSTING_BLOCK_KEY).agg(tile_count)
    )
    remaining_targets = targets.rows
    for round_num in range((blocks.rows.agg(F.max("turn")).first()[0] or 0) + 1):
        targets = materialize_with_stats(
            _with_probes(_append_cuts(remaining_targets, results[-1].lookup), settings)
        )
        lookups = materialize_with_stats(
            _build_lookups(
                targets,
                blocks.lookup.filter(f"turn >= {round_num}"),
                clusters,
                settings,
            )
        )
        if not lookups.size:
            break
        current_round = f"turn = {round_num}"
        later_rounds = f"turn > {round_num}"
        pairs = _build_candidate_pairs(
            lookups.rows.filter(current_round), postings.filter(current_round)
        )
        results.append(
            materialize_with_stats(_compare(pairs, targets, sources, settings))
        )
        if lookups.rows.filter(later_rounds).isEmpty():
            break
        remaining_targets = targets.rows.join(
            lookups.lookup.filter(later_rounds).select("target"), "target", "semi"
        )
    return reduce(DataFrame.union, (result.rows for result in results)).drop("target")


def _compute_shingle_levels(
    targets: DataFrame, sources: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Compute per-segment ``levels`` for the shingles shared by a source and a later target.

    ``levels`` lists each shingle's word offset (``at``), ``level`` and ``home``. Both sides are
    returned; ``offers`` is true for sources and false for targets.
    """
    key_columns = *_SEGMENT_NUMBER_KEY, "offers"

    def extract_shingles(batch: pa.RecordBatch) -> Columns:
        words = SegmentBatch.from_lists(batch["words"])
        rows, positions = words.grams(settings.shingle_words)
        doc_ids, segment_numbers, is_source = (
            np.array(batch[name])[rows] for name in key_columns
        )
        return {
            "hash": SpanHashes(words.words)
            .sliding(settings.shingle_words)[positions]
            .view(np.int64),
            "doc_id": doc_ids,
            "place": segment_numbers << 32 | (positions - words.offsets[rows]),
            "offers": is_source,
            "wants": ~is_source,
        }

    def group_by_segment(occurrences: Columns) -> pa.Table:
        occurrences["number"] = occurrences["place"] >> 32
        occurrences = take_rows(
            occurrences, np.lexsort([occurrences[name] for name in key_columns])
        )
        offsets = run_offsets(*(occurrences[name] for name in key_columns))
        first_id_hashes = mix_hashes(occurrences["first_id"].view(np.uint64), 0).view(
            np.int64
        )
        levels = to_struct_array(
            at=to_list_array(occurrences["place"].astype(np.int32), offsets),
            level=to_list_array(
                np.log2(occurrences["copies"]).astype(np.int8), offsets
            ),
            home=to_list_array(
                first_id_hashes << 32 ^ occurrences["first_place"], offsets
            ),
        )
        return pa.table(
            {name: occurrences[name][offsets[:-1]] for name in key_columns}
            | {"levels": levels}
        )

    target_segments, source_segments = (
        df.select(*_SEGMENT_NUMBER_KEY, "words", lit(is_source).alias("offers"))
        for df, is_source in ((targets, False), (sources, True))
    )
    segments = target_segments.union(source_segments)
    estimated_shingles = segments.agg(F.sum(size("words"))).first()[0] or 0
    return find_shared_occurrences(
        segments.sortWithinPartitions(*key_columns),
        extract_shingles,
        group_by_segment,
        _LEVELS_SCHEMA,
        estimated_shingles,
    )


def _append_cuts(targets: DataFrame, passages: DataFrame) -> DataFrame:
    new_cuts = passages.groupBy("target").agg(
        collect_list(struct("start", "end")).alias("added")
    )
    cuts = concat("cuts", coalesce("added", array()))
    return (
        targets.join(new_cuts, "target", "left").withColumn("cuts", cuts).drop("added")
    )


def _with_probes(targets: DataFrame, settings: PassageSettings) -> DataFrame:
    """Add the shingles to look up as ``probes``, dropping targets that cannot be cut further.

    Any source that could cut more words from a target contains at least one of its probes.
    """
    min_words = settings.min_words
    shingle_words = settings.shingle_words
    similarity = settings.similarity
    width = min_words - shingle_words + 1
    # Sampled at this stride, a subsequence still has more shingles than its source can be missing.
    stride = width // (width - math.ceil(similarity * width) + 1)

    def select_probes(
        word_lists: pa.Array, starts: pa.Array, cuts: pa.Array, levels: pa.Array
    ) -> pa.Array:
        words = SegmentBatch.from_lists(word_lists)
        uncut_counts = _uncut_prefix_counts(words, starts, cuts)
        level = _field_by_position(words, levels, "level")
        rows, positions = words.grams(1)
        ranks = 2 * level + ((positions - words.offsets[rows]) % stride > 0)
        is_candidate = level >= 0
        is_selected = np.zeros(len(level), bool)
        while is_candidate.any():
            start, end = find_candidate_ranges(
                words, is_candidate, min_words, shingle_words, similarity, uncut_counts
            )
            is_candidate &= coverage(start, end, len(level)) > 0
            is_rarest = is_candidate & (
                ranks == ranks[is_candidate].min(initial=ranks.max())
            )
            is_selected |= is_rarest
            is_candidate &= ~is_rarest
        shingles = SpanHashes(words.words).sliding(shingle_words)
        positions = positions[is_selected]
        positions = positions[
            np.unique(first_occurrence_indices(shingles[positions], rows[positions]))
        ]
        return group_by_row(
            pa.array(shingles[positions].view(np.int64)),
            rows[positions],
            len(word_lists),
        )

    probes = batch_udf(select_probes, "array<bigint>")(
        "words", "start", "cuts", "levels"
    )
    return targets.withColumn("probes", probes).filter("size(probes) > 0")


def _explode_probes(targets: DataFrame) -> DataFrame:
    return targets.select("target", "doc_id", explode("probes").alias("shingle"))


def _deduplicate_sources_by_level(
    sources: DataFrame, settings: PassageSettings
) -> DataFrame:
    """For each ``level``, keep the earliest of the sources that differ only in rarer shingles.

    The deduplication key, ``outline``, masks the rarer shingles but preserves their positions and
    which of them are equal, since both affect similarity. Each row has the source's ``shingles``
    at that level, plus the count (``kept``) and ``layout`` of its unmasked shingles.
    """

    def fingerprint_sources(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = SegmentBatch.from_lists(batch["words"])
            levels, origins = (
                _field_by_position(words, batch["levels"], field)
                for field in ("level", "home")
            )
            segment_ids, positions = words.grams(1)
            shingles = SpanHashes(words.words).sliding(settings.shingle_words)
            repeat_distances = (
                positions - first_occurrence_indices(shingles, segment_ids)
            ).astype(np.uint64)
            distinct_counts = lengths_to_offsets(repeat_distances == 0)
            for level in np.unique(levels[levels >= 0]):
                level_positions = np.flatnonzero(
                    (levels == level) & (repeat_distances == 0)
                )
                rows, output_rows = np.unique(
                    segment_ids[level_positions], return_inverse=True
                )
                range_ids, word_positions = expand_ranges(
                    words.offsets[rows], words.offsets[rows + 1]
                )
                is_frequent = levels[word_positions] >= level
                unmasked = np.flatnonzero(is_frequent)
                sizes = np.bincount(range_ids[is_frequent])
                first = unmasked[lengths_to_offsets(sizes)[:-1]]
                last = unmasked[sizes.cumsum() - 1]
                masked_hashes = SpanHashes(
                    mix_hashes(
                        np.where(
                            is_frequent,
                            shingles[word_positions],
                            repeat_distances[word_positions],
                        ),
                        0,
                    )
                )
                columns = {
                    "level": np.full(len(rows), level, np.int32),
                    "outline": masked_hashes.between(first, last + 1).view(np.int64),
                    "kept": sizes,
                    "layout": _compute_layouts(
                        range_ids[unmasked],
                        word_positions[unmasked],
                        origins,
                        distinct_counts,
                    ),
                    "shingles": group_by_row(
                        pa.array(shingles[level_positions].view(np.int64)),
                        output_rows,
                        len(rows),
                    ),
                }
                yield pa.record_batch(
                    {name: batch[name].take(rows) for name in _SEGMENT_KEY} | columns
                )

    schema = (
        "doc_id bigint, part bigint, level int, outline bigint, kept bigint,"
        " layout array<struct<home: bigint, before: bigint, after: bigint>>, shingles array<bigint>"
    )
    earliest = F.min(struct(*_SEGMENT_KEY, "kept", "layout", "shingles")).alias(
        "earliest"
    )
    duplicate_groups = sources.mapInArrow(fingerprint_sources, schema).groupBy(
        "level", "outline"
    )
    return duplicate_groups.agg(earliest).select("level", "earliest.*")


def _compute_layouts(
    rows: np.ndarray, at: np.ndarray, origins: np.ndarray, distinct_counts: np.ndarray
) -> pa.Array:
    """For each row, compute how far the shingles at positions ``at`` shifted from each ``home``.

    ``distinct_counts`` is the number of first occurrences before each position. Up to a per-row
    constant, the count at the start of a shingle is at most its original position plus ``before``,
    and the count including the shingle is at least that position plus ``after``.
    """
    order = np.lexsort((origins[at], rows))
    rows, at = rows[order], at[order]
    origin_ids, origin_positions = np.divmod(origins[at], 1 << 32)
    group_starts = np.flatnonzero(
        np.append(True, (np.diff(rows) != 0) | (np.diff(origin_ids) != 0))
    )
    before = np.maximum.reduceat(distinct_counts[at] - origin_positions, group_starts)
    after = np.minimum.reduceat(
        distinct_counts[at + 1] - origin_positions, group_starts
    )
    rows = rows[group_starts]
    baseline = before[rows.searchsorted(rows)]
    shifts = to_struct_array(
        home=origin_ids[group_starts], before=before - baseline, after=after - baseline
    )
    return group_by_row(shifts, rows, rows[-1] + 1)


def _build_inverted_index(
    deduped_sources: DataFrame, probes: DataFrame
) -> tuple[DataFrame, MaterializedFrame]:
    """Return the postings for the probed shingles, and the source clusters.

    A posting maps a shingle to a ``source`` with its cluster (``crowd``) and round (``turn``). The
    member with the most unmasked shingles is in round 0, as it is most likely to reach the bound.
    """
    members = deduped_sources.withColumn(
        "crowd", xxhash64("level", "layout").bitwiseOR(1)
    )
    clusters = members.groupBy("crowd", "level", "layout").agg(
        count("*").alias("size"),
        F.min(struct(-col("kept"), *_SEGMENT_KEY))["part"].alias("fullest"),
    )
    clusters = materialize_with_stats(clusters.filter("size > 1"))

    rank = pmod("part", lit(2**31)) / 2**31 * col("size")
    round_num = log(float(_ROUND_GROWTH_FACTOR), greatest(rank, lit(1.0))).cast("int")
    cluster_stats = clusters.lookup.select("crowd", "size", "fullest")
    postings = members.join(cluster_stats, "crowd", "left").select(
        explode("shingles").alias("shingle"),
        when(col("size").isNull(), _NO_CLUSTER).otherwise(col("crowd")).alias("crowd"),
        when(col("part") != col("fullest"), round_num).otherwise(0).alias("turn"),
        struct(*_SEGMENT_KEY).alias("source"),
    )
    probed_shingles = materialize_with_stats(probes.select("shingle").distinct())
    return (
        materialize_with_stats(postings.join(probed_shingles.lookup, "shingle")).rows,
        clusters,
    )


def _build_lookups(
    targets: MaterializedFrame,
    blocks: DataFrame,
    clusters: MaterializedFrame,
    settings: PassageSettings,
) -> DataFrame:
    """Join each target to its probes' posting blocks, pruning clusters that cannot cut more."""
    matches = _explode_probes(targets.rows).join(blocks, "shingle")
    is_unclustered = col("crowd") == _NO_CLUSTER
    block_list = collect_list(struct(*_POSTING_BLOCK_KEY, "tiles")).alias("lots")
    clustered = (
        _repartition_pairs(matches.filter(~is_unclustered), "crowd")
        .groupBy("target", "crowd")
        .agg(block_list)
    )
    clustered = (
        materialize_with_stats(clustered)
        .rows.join(clusters.lookup, "crowd")
        .join(targets.lookup, "target")
    )
    clustered = clustered.withColumn("hopeful", _within_bound(settings))
    cluster_lookups = clustered.filter("hopeful").select(
        "target", "doc_id", inline("lots")
    )
    return matches.filter(is_unclustered).unionByName(cluster_lookups)


def _within_bound(settings: PassageSettings) -> Column:
    """Check if a source with this ``layout`` could cut more using shingles at ``level`` or above.

    In the best case the source contains every such shingle from its origins (``home``). It still
    lacks the passage's other shingles, and its layout gives a lower bound on how many shingles it
    has between the passage's first and last.
    """
    min_words = settings.min_words
    shingle_words = settings.shingle_words
    similarity = settings.similarity

    def check_bound(
        word_lists: pa.Array,
        starts: pa.Array,
        cuts: pa.Array,
        levels: pa.Array,
        min_levels: pa.Array,
        layouts: pa.Array,
    ) -> pa.Array:
        words = SegmentBatch.from_lists(word_lists)
        uncut_counts, (segment_ids, positions) = _uncut_prefix_counts(
            words, starts, cuts
        ), words.grams(1)
        origin_ids, origin_positions = np.divmod(
            _field_by_position(words, levels, "home"), 1 << 32
        )
        rows, shifts = flatten_struct_lists(layouts)
        layout_origin_ids, before, after = map(np.array, shifts.columns)
        shift_idx = pc.index_in(
            origin_ids << 32 | segment_ids, pa.array(layout_origin_ids << 32 | rows)
        )
        shift_idx = shift_idx.fill_null(-1).to_numpy()
        is_frequent = (
            _field_by_position(words, levels, "level")
            >= min_levels.to_numpy()[segment_ids]
        )
        is_shared = is_frequent & (shift_idx >= 0)
        is_first = (
            first_occurrence_indices(
                SpanHashes(words.words).sliding(shingle_words), segment_ids
            )
            == positions
        )
        prefix_scores = lengths_to_offsets(is_shared) - similarity * lengths_to_offsets(
            is_first & ~is_shared
        )

        range_ids, idx = expand_ranges(
            *find_candidate_ranges(
                words, is_shared, min_words, shingle_words, similarity, uncut_counts
            )
        )
        range_ids = range_ids[is_shared[idx]]
        idx = idx[is_shared[idx]]
        start_scores = prefix_scores[idx] - similarity * (
            origin_positions[idx] + before[shift_idx[idx]]
        )
        end_scores = prefix_scores[idx + 1] - similarity * (
            origin_positions[idx] + after[shift_idx[idx]]
        )
        ends = idx[
            candidate_end_mask(
                range_ids,
                idx,
                start_scores,
                end_scores,
                uncut_counts,
                min_words,
                shingle_words,
            )
        ]
        return pa.array(np.bincount(segment_ids[ends], minlength=len(word_lists)) > 0)

    return batch_udf(check_bound, "boolean")(
        "words", "start", "cuts", "levels", "level", "layout"
    )


def _build_candidate_pairs(lookups: DataFrame, postings: DataFrame) -> DataFrame:
    """Pair each target with every earlier ``source`` in the posting blocks it looks up."""
    postings = postings.join(
        lookups.select(*_POSTING_BLOCK_KEY, "tiles").distinct(), _POSTING_BLOCK_KEY
    )
    tile = pmod(F.hash("source"), "tiles").alias("tile")
    sources_by_tile = postings.groupBy(*_POSTING_BLOCK_KEY, tile).agg(
        collect_list("source").alias("sources")
    )
    lookups = lookups.withColumn("tile", explode(sequence(lit(0), col("tiles") - 1)))
    earlier_sources = F.filter("sources", lambda source: source.doc_id < col("doc_id"))[
        "part"
    ]
    matches = lookups.join(sources_by_tile, [*_POSTING_BLOCK_KEY, "tile"]).groupBy(
        "target", "tile"
    )
    matches = matches.agg(
        array_distinct(flatten(collect_list(earlier_sources))).alias("sources")
    )
    return _deduplicate_pairs(
        matches.select("target", explode("sources").alias("source"))
    )


def _repartition_pairs(pairs: DataFrame, other_key: str) -> DataFrame:
    """Repartition by ``target`` and ``other_key`` to avoid skew from keys with many targets.

    Pairs are small but expensive to process, so partitions must not be coalesced by size alone.
    """
    return pairs.repartition(
        shuffle_partitions(pairs.sparkSession), "target", other_key
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    return materialize_with_stats(_repartition_pairs(pairs, "source").distinct()).rows


def _compare(
    pairs: DataFrame,
    targets: MaterializedFrame,
    sources: MaterializedFrame,
    settings: PassageSettings,
) -> DataFrame:
    """Return the matching passages that contain an uncut word, each with its earliest source."""

    def compare_batch(
        word_lists: pa.Array, starts: pa.Array, cuts: pa.Array, excerpts: pa.Array
    ) -> pa.Array:
        target_words = SegmentBatch.from_lists(word_lists)
        source_words = SegmentBatch.from_lists(excerpts)
        uncut_counts = _uncut_prefix_counts(target_words, starts, cuts)
        start, end, similarity = find_similar_passages(
            target_words,
            source_words,
            settings.min_words,
            settings.shingle_words,
            settings.similarity,
            uncut_counts,
        )
        rows = target_words.number_at(start)
        text_offsets = (starts.to_numpy() - target_words.offsets[:-1])[rows]
        passages = to_struct_array(
            start=(start + text_offsets).astype(np.int32),
            end=(end + text_offsets).astype(np.int32),
            similarity=similarity,
        )
        has_uncut = uncut_counts[end] > uncut_counts[start]
        return group_by_row(
            passages.filter(has_uncut), rows[has_uncut], len(word_lists)
        )

    source_columns = "part AS source", "doc_id AS source_id", "words AS excerpt"
    joined = pairs.join(targets.lookup, "target").join(
        sources.lookup.selectExpr(*source_columns), "source"
    )
    passages = batch_udf(compare_batch, _PASSAGES_SCHEMA)(
        "words", "start", "cuts", "excerpt"
    ).alias("passages")
    matches = joined.filter("source_id < doc_id").select(
        "target", "key", "source_id", passages
    )
    matches = matches.select("target", "key", "source_id", inline("passages"))
    return matches.groupBy("target", "key", "start", "end").agg(
        F.min("source_id").alias("source_id"), F.min("similarity").alias("similarity")
    )


def _field_by_position(words: SegmentBatch, levels: pa.Array, field: str) -> np.ndarray:
    """Return each position's shingle ``level`` or ``home``, or -1 if the shingle is not shared."""
    level_fields = pa.RecordBatch.from_struct_array(levels)
    segment_starts = np.repeat(
        words.offsets[:-1], np.diff(list_offsets(level_fields["at"]))
    )
    values = np.full(len(words.words), -1)
    values[segment_starts + level_fields["at"].flatten().to_numpy()] = (
        level_fields[field].flatten().to_numpy()
    )
    return values


def _uncut_prefix_counts(
    words: SegmentBatch, starts: pa.Array, cuts: pa.Array
) -> np.ndarray:
    """Count the uncut words before each position. Cut offsets are relative to the document."""
    rows, flat_cuts = flatten_struct_lists(cuts)
    segment_start = words.offsets[rows]
    segment_end = words.offsets[rows + 1]
    doc_offset = starts.to_numpy()[rows]
    bounds = (
        np.clip(
            flat_cuts[field].to_numpy() - doc_offset + segment_start,
            segment_start,
            segment_end,
        )
        for field in ("start", "end")
    )
    return lengths_to_offsets(coverage(*bounds, len(words.words)) == 0)
