"""Detect license notices anywhere in a document, using only built-in Spark functions.

Each text is split into small overlapping windows of word shingles, and each template into segments
short enough to fit in one window at any alignment. A window that shares a MinHash LSH band with a
segment is a candidate match, which is verified by computing the template's exact containment in
the surrounding text. Templates are broadcast, in size-limited batches if there are many, so
matching runs map-side and only verified matches are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    explode,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from procure_spark.llm.frames import bind, document_key, with_interval_group
from procure_spark.llm.license_texts import (
    CATEGORIES_BY_STRICTNESS,
    TEMPLATES,
    LicenseTemplate,
)
from procure_spark.session import materialize, create_local_dataframe

_WORD_PATTERN = r"[\p{L}\p{N}]+"


@dataclass(frozen=True)
class ScanSettings:
    """License scan settings. ``window`` and ``stride`` are in shingles; ``bands`` is derived."""

    shingle_words: int = 3
    window: int = 6
    stride: int = 4
    rows_per_band: int = 1
    min_containment: float = 0.8
    miss_probability: float = 1e-4
    broadcast_characters: int = 250_000
    """Maximum template characters broadcast per scan, unless a single template is longer."""

    def __post_init__(self):
        if not (0 < self.stride <= self.window and 0 < self.min_containment <= 1):
            raise ValueError(
                "windows must cover the text, and a containment lies in (0, 1]"
            )

    @property
    def piece(self) -> int:
        """Template segment length: the longest run of shingles that always fits in one window."""
        return self.window - self.stride + 1

    @property
    def bands(self) -> int:
        """Number of bands that caps a window's false negative rate at ``miss_probability``.

        The worst case is a single-shingle template, or a segment that only just meets
        ``min_containment``.
        """
        min_overlap = math.ceil(self.min_containment * self.piece)
        jaccard = min(
            1 / self.window, min_overlap / (self.window + self.piece - min_overlap)
        )
        if jaccard == 1:
            return 1
        return math.ceil(
            math.log(self.miss_probability, 1 - jaccard**self.rows_per_band)
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``licenses``, the strictest ``category`` and ``notices`` for each row.

    ``notices`` holds the results of ``find_license_notices`` in text order. A text with no
    notices, including a null or empty one, gets empty arrays and a null category. Null ids and
    duplicate rows are preserved. Texts are never truncated, other columns are ignored, and empty
    input returns no rows.
    """
    strictness = array_position(lit(list(CATEGORIES_BY_STRICTNESS)), col("category"))
    notice = struct("first_word", "end_word", "license", "containment")
    licenses_df = (
        find_license_notices(docs, templates, settings)
        .groupBy("key")
        .agg(
            sort_array(collect_set("license")).alias("licenses"),
            F.max(struct(strictness, "category"))["category"].alias("category"),
            sort_array(collect_list(notice)).alias("notices"),
        )
    )
    joined_df = docs.select(document_key().alias("key")).join(
        licenses_df, "key", "left"
    )
    array_cols = {name: coalesce(name, array()) for name in ("licenses", "notices")}
    return joined_df.withColumns(array_cols).select(
        "key.doc_id", "licenses", "category", "notices"
    )


def find_license_notices(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Return one row per license notice found in ``docs``.

    The columns are ``key``, ``license``, ``category``, ``containment``, ``first_word`` and
    ``end_word``. Words are case-insensitive runs of letters and digits, indexed from 0.
    Overlapping matches are resolved by most matched shingles, then highest containment, then the
    license that sorts last. A template shorter than one shingle never matches.
    """
    batches = _parts(templates, settings.broadcast_characters)
    scans = (_find_matches(docs, batch, settings) for batch in batches)
    # Materialize multiple scans sequentially so that no single job needs all their broadcasts.
    matches_df = reduce(
        DataFrame.union, map(materialize, scans) if len(batches) > 1 else scans
    )

    ranking = struct(
        "found", "containment", "license", "category", "first_word", "last_shingle"
    )
    overlaps_df = with_interval_group(
        matches_df, "place", ["key"], "first_word", "last_shingle"
    )
    best_matches_df = overlaps_df.groupBy("key", "place").agg(
        F.max(ranking).alias("best")
    )
    end_word = col("last_shingle") + settings.shingle_words
    return best_matches_df.select("key", "best.*").select(
        "key",
        "license",
        "category",
        "containment",
        "first_word",
        end_word.alias("end_word"),
    )


def _parts(
    templates: Sequence[LicenseTemplate], max_chars: int
) -> list[list[LicenseTemplate]]:
    batches, remaining_chars = [[]], max_chars
    for template in templates:
        if len(template.text) > remaining_chars and batches[-1]:
            batches.append([])
            remaining_chars = max_chars
        batches[-1].append(template)
        remaining_chars -= len(template.text)
    return batches


def _find_matches(
    docs: DataFrame, templates: Sequence[LicenseTemplate], settings: ScanSettings
) -> DataFrame:
    """Return the verified matches for one batch of templates, including overlapping matches."""
    templates_df = create_local_dataframe(
        docs.sparkSession,
        [(template_id, *template) for template_id, template in enumerate(templates)],
        "template bigint, license string, category string, text string",
    )
    template_shingles_df = materialize(
        templates_df.withColumn("wanted", _shingle_hashes(settings)).drop("text")
    )
    index_input_df = template_shingles_df.select(
        "template", col("wanted").alias("shingles")
    )
    index_df = (
        _explode_lsh_bands(index_input_df, settings.piece, 1, settings)
        .select("band", "template")
        .distinct()
    )

    doc_shingles_df = docs.select(
        document_key().alias("key"), _shingle_hashes(settings).alias("shingles")
    )
    candidates_df = (
        _explode_lsh_bands(doc_shingles_df, settings.window, settings.stride, settings)
        .join(broadcast(index_df), "band")
        .join(broadcast(template_shingles_df), "template")
    )
    return _verify_candidates(candidates_df, settings).distinct()


def _shingle_hashes(settings: ScanSettings) -> Column:
    """Hash each shingle of ``shingle_words`` consecutive words in ``text``, in order."""
    length = settings.shingle_words

    def hash_shingles(words: Column) -> Column:
        start_words = F.slice(words, 1, greatest(size(words) - length + 1, lit(0)))
        return transform(
            start_words,
            lambda word, i: xxhash64(word, *(words[i + n] for n in range(1, length))),
        )

    text = replace(lower(coalesce("text", lit(""))), lit("licence"), lit("license"))
    return bind(regexp_extract_all(text, lit(_WORD_PATTERN), 0), hash_shingles)


def _explode_lsh_bands(
    df: DataFrame, width: int, stride: int, settings: ScanSettings
) -> DataFrame:
    """Explode ``shingles`` into one row per sliding window ``start`` and LSH ``band``."""
    last_start = greatest(size("shingles") - width + stride - 1, lit(0))
    starts = when(size("shingles") > 0, sequence(lit(0), last_start, lit(stride)))
    shingles = [
        get("shingles", least(col("start") + n, size("shingles") - 1))
        for n in range(width)
    ]

    def min_hash(row: int) -> Column:
        hashes = [
            xxhash64(shingle.bitwiseXOR(col("seed") + row)) for shingle in shingles
        ]
        return least(*hashes) if width > 1 else hashes[0]

    seeds = array(*(xxhash64(lit(band)) for band in range(settings.bands)))
    exploded_df = df.withColumn("start", explode(starts)).withColumn(
        "seed", explode(seeds)
    )
    return exploded_df.withColumn(
        "band", xxhash64(*map(min_hash, range(settings.rows_per_band)))
    )


def _verify_candidates(candidates_df: DataFrame, settings: ScanSettings) -> DataFrame:
    """Filter candidates by exact containment, padding each window to cover an edited notice."""
    padding = ceil(size("wanted") / settings.min_containment).cast("int")
    offset = greatest(col("start") - padding, lit(0))
    context = F.slice(
        "shingles", offset + 1, col("start") - offset + settings.window + padding
    )
    intersected_df = candidates_df.withColumns(
        {"origin": offset, "around": context}
    ).withColumn("present", array_intersect("around", "wanted"))

    def shingle_position(match_index: int) -> Column:
        position = array_position("around", element_at("present", match_index))
        return (col("origin") + position - 1).cast("int")

    containment = size("present") / size(array_distinct("wanted"))
    return intersected_df.filter(containment >= settings.min_containment).select(
        "key",
        "license",
        "category",
        size("present").alias("found"),
        containment.alias("containment"),
        shingle_position(1).alias("first_word"),
        shingle_position(-1).alias("last_shingle"),
    )
