"""SimHash near-duplicate detection, using a grid of segment popcounts as the join key.

Each fingerprint is split into segments whose popcounts form the coordinates of a grid point.
Flipping a bit moves the point by one step, so the Manhattan distance between two points is a
lower bound on the Hamming distance between their fingerprints. Each fingerprint is replicated to
the cells within half the maximum distance of its point. Joining on the cell yields exactly the
pairs within that Manhattan distance, and these candidates are verified by Hamming distance.

Exact duplicates share a fingerprint and enter the join once. To avoid skew, cells around a dense
point are excluded from the join, and their fingerprints are retried on a grid with twice as many
segments. On the finest grid each point is a single fingerprint, so the size of a joined cell is
bounded regardless of corpus size, and no matching pair is missed.
"""

from __future__ import annotations

from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from procure_spark.llm.frames import document_key, to_keyed_rows
from procure_spark.llm.workers import batch_udf, prepare_workers
from procure_spark.operators.components import connected_components
from procure_spark.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
SEGMENT_BITS = (4, 2, 1)
DENSE_CELL_THRESHOLD = 32
SHINGLES_PER_CHUNK = 1 << 16


def assign_simhash_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (bigint) and ``component_id`` for each row of ``docs``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. Null or blank texts have
    fingerprint 0 and are matched as usual. Duplicate rows are preserved. Rows with null ids are
    also matched but never supply the ``component_id``, which is null if all of a component's ids
    are null. Texts are never truncated, other columns are ignored, and empty input gives no rows.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words).select(
        "key.doc_id", "fingerprint"
    )
    representatives = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id")
    )
    clustered = materialize(_with_component(representatives, max_distance))
    components = clustered.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    # Spark splits a skewed join only if neither side comes straight from an aggregate.
    component_ids = clustered.drop("doc_id").join(materialize(components), "component")
    return fingerprints.join(component_ids, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_simhash_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all columns, per ``assign_simhash_components`` component.

    The row with the smallest id is kept (nulls last). Identical rows are deduplicated too.
    """
    sort_key = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    fingerprints = _compute_fingerprints(docs, shingle_words)
    representatives = fingerprints.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first")
    )
    clustered = _with_component(representatives, max_distance)
    retained_keys = clustered.groupBy("component").agg(
        F.min("first")["key"].alias("key")
    )

    other_columns = to_json(col("row").dropFields("text"))
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(xxhash64(other_columns))
    )
    deduplicated = to_keyed_rows(docs).withColumn("copy", row_number).filter("copy = 1")
    return deduplicated.join(retained_keys, "key", "semi").select("row.*")


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the text's word shingles as a signed integer.

    Only A-Z are lowercased, and words are split on ASCII whitespace. A text shorter than a shingle
    counts as one shingle. A bit is set if it is set in over half of the shingles' XXH64 hashes.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        return pa.array([_simhash(text, shingle_words) for text in encoded], pa.int64())

    return batch_udf(hash_batch, "bigint")(text)


def find_similar_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    dense_threshold: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Return pairs ``a < b`` of the distinct ``fingerprint`` values within ``max_distance`` bits.

    A grid point is dense if more than ``dense_threshold`` fingerprints map to it.
    """
    if max_distance < 0 or dense_threshold < 1:
        raise ValueError(
            "the distance must not be negative, and a point holds one fingerprint"
        )
    left_radius = (max_distance + 1) // 2
    right_radius = max_distance // 2
    is_match = expr(f"a != b AND bit_count(a ^ b) <= {max_distance:d}")
    matches = []
    for bits in SEGMENT_BITS:
        points = fingerprints.select("fingerprint", _grid_cell(bits).alias("cell"))
        left = _explode_neighbour_cells(points, bits, left_radius).toDF("a", "cell")
        right = _explode_neighbour_cells(points, bits, right_radius).toDF("b", "cell")
        cell_counts = points.groupBy("cell").count()
        dense_cells = materialize(
            cell_counts.filter(col("count") > dense_threshold).select("cell")
        )
        if not dense_cells.count():
            matches.append(left.join(right, "cell").filter(is_match))
            break
        skewed_cells = materialize(
            _explode_neighbour_cells(dense_cells, bits, left_radius).distinct()
        )
        sparse_sides = [
            side.join(skewed_cells, "cell", "anti") for side in (left, right)
        ]
        matches.append(sparse_sides[0].join(sparse_sides[1], "cell").filter(is_match))
        deferred = left.join(skewed_cells, "cell", "semi").select(
            col("a").alias("fingerprint")
        )
        fingerprints = materialize(deferred.distinct())
    pairs = reduce(DataFrame.unionByName, matches)
    return pairs.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, SHINGLES_PER_CHUNK), "<u8")):
        bits = np.unpackbits(chunk.view(np.uint8), bitorder="little")
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
        num_shingles += len(chunk)
    return int(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little").view("<i8")[0]
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    prepare_workers(docs.sparkSession)
    simhash = fingerprint("text", shingle_words)
    return materialize(
        docs.select(document_key().alias("key"), simhash.alias("fingerprint"))
    )


def _with_component(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Label each distinct ``fingerprint`` with the smallest one in its connected ``component``."""
    fingerprints = materialize(fingerprints)
    edges = find_similar_fingerprints(fingerprints.select("fingerprint"), max_distance)
    components = connected_components(edges).select(
        col("node").alias("fingerprint"), "component"
    )
    joined = fingerprints.join(components, "fingerprint", "left")
    return joined.withColumn("component", coalesce("component", "fingerprint"))


def _segment(column: str, shift: int | str, bits: int) -> str:
    return f"(shiftrightunsigned({column}, {shift}) & {2**bits - 1})"


def _grid_cell(bits: int) -> Column:
    """Pack the grid coordinates into one integer by replacing each segment with its popcount."""
    popcounts = (
        f"shiftleft(bigint(bit_count({_segment('fingerprint', shift, bits)})), {shift})"
        for shift in range(0, 64, bits)
    )
    return expr(" | ".join(popcounts))


def _explode_neighbour_cells(points: DataFrame, bits: int, radius: int) -> DataFrame:
    """Replicate each row to every ``cell`` within Manhattan distance ``radius`` of its own.

    Move ``+i`` or ``-i`` changes the i-th coordinate by one; move 0 leaves the cell unchanged.
    """
    moves = explode(lit(list(range(-64 // bits, 64 // bits + 1))))
    shift = f"greatest(abs(move) - 1, 0) * {bits}"
    old_coord = _segment("cell", shift, bits)
    new_coord = f"({old_coord} + int(sign(move)))"
    for _ in range(radius):
        points = (
            points.withColumn("move", moves)
            .filter(f"{new_coord} BETWEEN 0 AND {bits}")
            .withColumn(
                "cell", expr(f"cell ^ shiftleft({old_coord} ^ {new_coord}, {shift})")
            )
            .drop("move")
        )
    return points.distinct() if radius > 1 else points
