"""Trigram similarity self-join on names, without an all-pairs comparison.

MinHash LSH buckets together names that match in a band. Two lossless steps prune the candidates:

- Prefix filtering splits hot buckets, such as names built from one template, on shared rare
  trigrams. Names that meet the threshold ``t`` share ``k`` of their ``n - ceil(t * n) + k``
  rarest trigrams, so splitting repeats as long as it halves a bucket's pair count. Buckets that
  remain large hold near-duplicates, whose pairs belong in the result.
- Before a pair is shuffled, a bitmap filter bounds the number of trigrams its names differ in.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_intersect,
    ceil,
    col,
    concat,
    conv,
    count,
    element_at,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    md5,
    posexplode,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)

from procure_spark.functions.money import decimal_literal
from procure_spark.functions.rows import pushdown_barrier
from procure_spark.functions.text import trigrams
from procure_spark.operators.conform import union_all
from procure_spark.operators.skew import HotKeys, lookup, join_many_to_many
from procure_spark.session import materialize

# Trigrams are encoded as integers by parsing their digits and lowercase letters as base 36.
ALPHABET_SIZE = 36
TRIGRAM_COUNT = ALPHABET_SIZE**3

# False negative rate for a pair exactly at the threshold; it is lower for more similar pairs.
MISS_RATE = 0.001
BAND_MATCH_RATE = 0.3
MAX_HASHES_PER_BAND = 8
SEED = 11

HOT_BUCKET_THRESHOLD = 512
BITMAP_WORDS = 4


def find_similar_pairs(
    members: DataFrame, threshold: float, crowded_bucket: int = HOT_BUCKET_THRESHOLD
) -> DataFrame:
    """Return pairs ``(a, b, similarity)`` of ``(member, name)`` rows that meet ``threshold``.

    Names must contain only ASCII digits and lowercase letters. ``a`` sorts before ``b``, and the
    similarity is the exact Jaccard index of their trigram sets. Identical sets are deduplicated
    before the search, and their members are always paired.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    token_ids = transform(
        trigrams("name"), lambda t: conv(t, ALPHABET_SIZE, 10).cast("int")
    )
    members = materialize(
        members.filter(length("name") >= 3)
        .select("member", sort_array(array_distinct(token_ids)).alias("tokens"))
        .withColumn("set_id", unhex(md5(col("tokens").cast("string"))))
    )
    sets = materialize(_build_sketches(members, threshold))

    fuzzy = _verify_candidates(
        _find_candidate_pairs(sets, threshold, crowded_bucket), sets, threshold
    )
    exact = sets.select(
        "set_id", col("set_id").alias("other_id"), lit(1.0).alias("similarity")
    )
    return _expand_to_member_pairs(
        fuzzy.unionByName(exact), members.select("set_id", "member")
    )


def _choose_band_params(threshold: float) -> tuple[int, int]:
    """Return the number of bands needed to meet ``MISS_RATE`` and the hashes per band."""
    widths = range(1, MAX_HASHES_PER_BAND + 1)
    width = max((w for w in widths if threshold**w >= BAND_MATCH_RATE), default=1)
    band_miss_rate = max(1 - threshold**width, MISS_RATE)
    return math.ceil(math.log(MISS_RATE) / math.log(band_miss_rate)), width


def _build_sketches(members: DataFrame, threshold: float) -> DataFrame:
    """Compute each distinct set's ``bands``, ``bitmap`` and ``tokens`` (renumbered rarest first).

    At most ``TRIGRAM_COUNT`` frequencies are collected to the driver, regardless of input size.
    """
    counts = (
        members.select(explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .toArrow()
    )
    frequency = np.zeros(TRIGRAM_COUNT, dtype=np.int64)
    frequency[counts["token"].to_numpy()] = counts["count"].to_numpy()
    ranks = np.argsort(np.argsort(frequency, kind="stable")).astype(np.int32)
    shape = (*_choose_band_params(threshold), TRIGRAM_COUNT)

    def to_lists(columns: list[np.ndarray]) -> pa.Array:
        values = np.stack(columns, axis=1).ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, len(values) + 1, len(columns)), values
        )

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = np.random.RandomState(SEED).randint(2**59, size=shape, dtype=np.int64)
        bits = np.zeros((BITMAP_WORDS, TRIGRAM_COUNT), dtype=np.int64)
        bits[ranks // 64 % BITMAP_WORDS, np.arange(TRIGRAM_COUNT)] = (
            np.int64(1) << ranks % 64
        )
        for batch in batches:
            tokens, offsets = (
                batch["tokens"].values.to_numpy(),
                batch["tokens"].offsets.to_numpy(),
            )
            starts = offsets[:-1]
            minhashes = (
                np.minimum.reduceat(band[:, tokens], starts, axis=1) for band in hashes
            )
            yield pa.record_batch(
                {
                    "set_id": batch["set_id"],
                    "tokens": pa.ListArray.from_arrays(offsets, ranks[tokens]),
                    "bands": to_lists([band.sum(axis=0) for band in minhashes]),
                    "bitmap": to_lists(
                        [np.bitwise_xor.reduceat(b[tokens], starts) for b in bits]
                    ),
                }
            )

    schema = (
        "set_id binary, tokens array<int>, bands array<bigint>, bitmap array<bigint>"
    )
    sketches = (
        members.select("set_id", "tokens").distinct().mapInArrow(sketch_batches, schema)
    )
    return sketches.withColumn("tokens", sort_array("tokens"))


def _find_candidate_pairs(
    sets: DataFrame, threshold: float, crowded_bucket: int
) -> DataFrame:
    """Return distinct ``(set_id, other_id)`` pairs that share a bucket and may be similar."""
    join_keys = ["bucket"]
    entries = _band_entries(sets, threshold)
    finalized = []
    while True:
        oversized = materialize(
            entries.groupBy(*join_keys).count().filter(col("count") > crowded_bucket)
        )
        if oversized.isEmpty():
            break
        hot = HotKeys.find(entries, join_keys)
        to_split = materialize(
            _select_buckets_to_split(
                lookup(entries, oversized, join_keys, "inner", hot)
            )
        )
        if to_split.isEmpty():
            break
        unsplit = lookup(
            entries.select(*join_keys, "own"), to_split, join_keys, "anti", hot
        )
        finalized.append(materialize(unsplit))
        entries = materialize(
            _split_buckets(lookup(entries, to_split, join_keys, "semi", hot))
        )

    left = union_all([*finalized, entries.select(*join_keys, "own")])
    right = left.toDF(*join_keys, "other")
    pairs = (
        lookup(left, right, join_keys, "inner")
        if finalized
        else left.join(right, join_keys)
    )
    candidates = pairs.filter(_passes_bitmap_filter(threshold)).filter(
        "own.set_id < other.set_id"
    )
    return candidates.selectExpr("own.set_id", "other.set_id AS other_id").distinct()


def _passes_bitmap_filter(threshold: float) -> Column:
    """Check whether the Hamming distance of a pair's bitmaps allows it to meet ``threshold``.

    Each token flips one bit, so two sets differ in at least as many tokens as bits.
    """
    diffs = (
        expr(f"bit_count(own.bitmap[{n}] ^ other.bitmap[{n}])")
        for n in range(BITMAP_WORDS)
    )
    return sum(diffs) <= ceil(
        expr("own.size + other.size") * (1 - threshold) / (1 + threshold)
    )


def _band_entries(sets: DataFrame, threshold: float) -> DataFrame:
    """Return one row per set and band. Similar sets must share a token in their ``next`` prefix.

    Each split moves one token from ``reserve`` to ``next``. The reserve is never exhausted,
    because every set is padded with sentinel tokens from ``TRIGRAM_COUNT`` upwards.
    """
    size = F.size("tokens")
    max_unmatched = (size - ceil(size * decimal_literal(threshold))).cast("int")
    return sets.select(
        struct("set_id", size.alias("size"), "bitmap").alias("own"),
        explode("bands").alias("bucket"),
        F.slice("tokens", 1, max_unmatched + 1).alias("next"),
        F.slice(array_append("tokens", TRIGRAM_COUNT), max_unmatched + 2, size).alias(
            "reserve"
        ),
    )


def _select_buckets_to_split(entries: DataFrame) -> DataFrame:
    """Return the buckets where splitting would reduce the pair count by more than half."""
    sub_buckets = entries.withColumn("token", explode("next")).groupBy(
        "bucket", "count", "token"
    )
    sizes = sub_buckets.agg(count("*").alias("size"))
    pair_ratios = sizes.groupBy("bucket").agg(
        expr("sum(pow(size / count, 2))").alias("share")
    )
    return pair_ratios.filter("share < 0.5").select("bucket")


def _split_buckets(entries: DataFrame) -> DataFrame:
    """Explode each entry into one sub-bucket per token in its ``next`` prefix."""
    remaining_prefix = F.slice("next", col("place") + 2, F.size("next"))
    padded_reserve = array_append("reserve", element_at("reserve", -1) + 1)
    return entries.select("*", posexplode("next").alias("place", "token")).select(
        "own",
        xxhash64("bucket", "token").alias("bucket"),
        concat(remaining_prefix, F.slice("reserve", 1, 1)).alias("next"),
        F.slice(padded_reserve, 2, F.size("reserve")).alias("reserve"),
    )


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the candidate pairs whose exact Jaccard similarity meets ``threshold``.

    A set in many hot buckets has many candidates, so it may be a hot key in these joins.
    """
    pairs = candidates = materialize(candidates)
    for id_col, tokens_col in (("set_id", "tokens"), ("other_id", "other_tokens")):
        tokens_df = sets.select("set_id", "tokens").toDF(id_col, tokens_col)
        pairs = lookup(
            pairs, tokens_df, [id_col], "inner", HotKeys.find(candidates, [id_col])
        )
    sizes = pairs.select(
        "set_id",
        "other_id",
        (F.size("tokens") + F.size("other_tokens")).alias("total"),
        pushdown_barrier(F.size(array_intersect("tokens", "other_tokens"))).alias(
            "shared"
        ),
    )
    scored = sizes.selectExpr(
        "set_id", "other_id", "shared / (total - shared) AS similarity"
    )
    return scored.filter(col("similarity") >= threshold)


def _expand_to_member_pairs(set_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand pairs of sets into the final pairs of their members."""
    join_keys = ["set_id"]
    no_hot_keys = HotKeys.none(join_keys)
    member_hot_keys = HotKeys.find(members, join_keys)
    left_df = join_many_to_many(
        set_pairs, members, join_keys, no_hot_keys, member_hot_keys
    ).select(
        col("other_id").alias("set_id"),
        col("member").alias("partner"),
        (col("set_id") == col("other_id")).alias("same_set"),
        "similarity",
    )
    pairs = join_many_to_many(left_df, members, join_keys, no_hot_keys, member_hot_keys)
    return pairs.filter("NOT same_set OR partner < member").select(
        least("partner", "member").alias("a"),
        greatest("partner", "member").alias("b"),
        "similarity",
    )
