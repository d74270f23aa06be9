"""Find near-duplicate embeddings using product quantisation and an exact cosine check.

Exact duplicates are merged first. Each distinct vector is then a member of one inverted list and a
query against nearby lists (see ``quantizer``). The members and queries of each label and list are
compared in tiles of bounded size, so a skewed list is spread across many tasks. Each tile returns
link counts and a spanning forest rather than all matching pairs.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    explode,
    expr,
    forall,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    when,
    xxhash64,
)

from procure_spark.llm.arrays import to_list_array, to_struct_array, list_offsets
from procure_spark.llm.frames import lookup_side
from procure_spark.llm.quantizer import SUBSPACES, Quantizer, resize, normalize_rows
from procure_spark.llm.workers import batch_udf, prepare_workers
from procure_spark.operators.components import connected_components
from procure_spark.session import materialize, shuffle_partitions

_CELL_KEY = ["label", "dimensions", "list"]
_ENCODED_SCHEMA = "home bigint, codes binary, error float, probes array<bigint>"
_SAMPLING_BUCKETS = 1 << 40
_ROUNDING_TOLERANCE = 2e-3
_COMPARISON_BATCH_SIZE = 1_024
_MIN_BLOCK_ROWS = 128


@dataclass(frozen=True)
class SearchSettings:
    min_cosine: float = 0.98
    recall: float = 0.995
    """Target recall for pairs exactly at ``min_cosine``, used to choose the probes."""
    sample_rows: int = 16_384
    """Maximum number of vectors used to fit the index; the default supports a million lists."""
    lists: int | None = None
    """Number of inverted lists. Defaults to sqrt(distinct vectors in the largest label)."""
    tile_rows: int = 8_192
    """Approximate maximum number of members, and of queries, that a task holds at a time."""

    @property
    def radius(self) -> float:
        """Euclidean distance between two unit vectors with cosine similarity ``min_cosine``."""
        return math.sqrt(2 - 2 * self.min_cosine)


def find_embedding_duplicates(
    vectors: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Two rows are linked if they share a ``label`` and the cosine similarity of their ``embedding``,
    in double precision, is at least ``min_cosine``. ``component_id`` is the smallest id in the
    connected component, and ``kept`` is true if that is the row's own id. A row has no links if its
    label is null or its vector is null, empty, zero or has a null or non-finite element. Vectors of
    different lengths are never linked. Duplicate rows count as separate vectors. A row with a null
    id is linked like any other but is never kept. Other columns are ignored, and empty input
    returns no rows.
    """
    prepare_workers(vectors.sparkSession)
    hashed = vectors.select(
        "vec_id", "label", "embedding", _content_digest().alias("content")
    )
    deduplicated = (
        hashed.filter(col("content").isNotNull())
        .groupBy("content", "label", "embedding")
        .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    )
    distinct_vectors = materialize(
        deduplicated.withColumn("node", monotonically_increasing_id())
    )
    tile_links = materialize(
        _search_neighbors(
            distinct_vectors, _fit_quantizer(distinct_vectors, settings), settings
        )
    )

    forest = tile_links.select(col("node").alias("a"), col("root").alias("b"))
    clustered = materialize(
        distinct_vectors.drop("label", "embedding")
        .join(
            tile_links.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .join(connected_components(forest), "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    component_ids = materialize(
        clustered.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    results = clustered.join(component_ids, "component").select(
        "content",
        "component_id",
        expr("copies - 1 + coalesce(links, 0)").alias("n_links"),
    )
    component_id = coalesce("component_id", "vec_id")
    return hashed.join(results, "content", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(component_id == col("vec_id"), lit(False)).alias("kept"),
    )


def _content_digest() -> Column:
    """Return a 128-bit digest of the label and vector, or null if either is invalid."""
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = (
        col("label").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    hashes = [xxhash64(lit(seed), "label", "embedding") for seed in range(2)]
    return when(is_valid, array(*hashes))


def _fit_quantizer(distinct_vectors: DataFrame, settings: SearchSettings) -> Quantizer:
    label_counts = distinct_vectors.groupBy("label").count()
    total, max_label_count = label_counts.agg(F.sum("count"), F.max("count")).first()
    if not total:
        return Quantizer.fit(np.ones((1, 1)), 1, settings.radius, settings.recall)
    bucket = pmod(col("content")[0], lit(_SAMPLING_BUCKETS))
    candidates = distinct_vectors.filter(
        bucket < _SAMPLING_BUCKETS * min(1.2 * settings.sample_rows / total, 1)
    )
    sample = (
        candidates.orderBy(bucket)
        .limit(settings.sample_rows)
        .select("embedding")
        .toArrow()
    )
    embeddings = sample["embedding"].combine_chunks()
    [(dimensions, _)] = Counter(embeddings.value_lengths().to_pylist()).most_common(1)
    unit_vectors = _drop_near_duplicates(
        _resized_unit_vectors(embeddings, dimensions), settings.min_cosine
    )
    n_lists = settings.lists or math.isqrt(max_label_count)
    return Quantizer.fit(unit_vectors, n_lists, settings.radius, settings.recall)


def _drop_near_duplicates(
    sample: np.ndarray, min_cosine: float, batch_size: int = 512
) -> np.ndarray:
    """Drop near-duplicates, which would attract many centroids and each probe all those lists."""
    keep_mask = np.ones(len(sample), bool)
    for start in range(0, len(sample), batch_size):
        is_similar = (
            sample[start : start + batch_size] @ sample[: start + batch_size].T
            >= min_cosine
        )
        keep_mask[start : start + batch_size] = ~np.tril(is_similar, start - 1).any(
            axis=1
        )
    return sample[keep_mask]


def _resized_unit_vectors(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    """L2-normalise embeddings of any length and resize them to the index's dimensions."""
    lengths = np.diff(list_offsets(embeddings))
    unit_vectors = np.zeros((len(embeddings), dimensions), np.float32)
    for length in np.unique(lengths):
        mask = lengths == length
        unit_vectors[mask] = resize(
            _full_unit_vectors(embeddings.filter(mask)), dimensions
        )
    return unit_vectors


def _full_unit_vectors(embeddings: pa.Array) -> np.ndarray:
    values = embeddings.flatten().to_numpy().astype(np.float64)
    return normalize_rows(values.reshape(len(embeddings), -1))


def _search_neighbors(
    distinct_vectors: DataFrame, quantizer: Quantizer, settings: SearchSettings
) -> DataFrame:
    """Return each linked ``node`` per tile, with its ``links`` count and a reachable ``root``."""

    def encode_batch(embeddings: pa.Array) -> pa.Array:
        unit_vectors = _resized_unit_vectors(embeddings, quantizer.lists.dimensions)
        list_ids, codes, error = quantizer.encode(unit_vectors)
        return to_struct_array(
            home=list_ids,
            codes=pa.array([row.tobytes() for row in codes], pa.binary()),
            error=error,
            probes=to_list_array(*quantizer.lists.probes(unit_vectors)),
        )

    def compare_tile(tile: pa.Table) -> pa.Table:
        is_member = tile["member"].to_numpy()
        member_batches, query_batches = (
            _split_batches(tile.filter(mask)) for mask in (is_member, ~is_member)
        )
        results = [
            _compare(*pair, quantizer, settings)
            for pair in product(member_batches, query_batches)
        ]
        return pa.concat_tables(results)

    encoded = distinct_vectors.withColumn(
        "encoded", batch_udf(encode_batch, _ENCODED_SCHEMA)("embedding")
    )
    indexed = materialize(
        encoded.select("node", "copies", "label", "embedding", "encoded.*")
    )
    exploded_lists = posexplode(concat(array("home"), "probes")).alias("visit", "list")
    entries = (
        indexed.select("*", size("embedding").alias("dimensions"), exploded_lists)
        .withColumn("member", col("visit") == 0)
        .drop("home", "probes", "visit")
    )
    tiles = _assign_tiles(entries, settings.tile_rows).groupBy(
        *_CELL_KEY, "member_block", "query_block"
    )
    return tiles.applyInArrow(compare_tile, "node bigint, links bigint, root bigint")


def _assign_tiles(entries: DataFrame, tile_rows: int) -> DataFrame:
    """Hash-partition each skewed cell's members and queries into blocks, one tile per block pair.

    Smaller blocks increase parallelism but replicate each row more often. Tiles are therefore sized
    to about one task's share of all comparisons, capped by ``tile_rows``.
    """
    roles = {"member": col("member"), "query": ~col("member")}
    counts = [
        count_if(has_role).cast("double").alias(role)
        for role, has_role in roles.items()
    ]
    cell_sizes = materialize(entries.groupBy(*_CELL_KEY).agg(*counts))
    n_comparisons = cell_sizes.agg(F.sum(col("member") * col("query"))).first()[0] or 0
    target_block_rows = math.sqrt(
        n_comparisons / shuffle_partitions(entries.sparkSession)
    )
    block_rows = min(max(target_block_rows, _MIN_BLOCK_ROWS), tile_rows)
    block_counts = [
        ceil(col(role) / block_rows).alias(f"{role}_blocks") for role in roles
    ]
    skewed_cells = cell_sizes.select(*_CELL_KEY, *block_counts).filter(
        "member_blocks > 1 OR query_blocks > 1"
    )
    tiled = entries.join(lookup_side(skewed_cells), _CELL_KEY, "left")
    for role, has_role in roles.items():
        n_blocks = greatest(f"{role}_blocks", lit(1))
        hashed_block = when(has_role, array(pmod(xxhash64("node"), n_blocks)))
        block_ids = hashed_block.otherwise(sequence(lit(0), n_blocks - 1))
        tiled = tiled.withColumn(f"{role}_block", explode(block_ids)).drop(
            f"{role}_blocks"
        )
    return tiled


def _split_batches(table: pa.Table) -> list[pa.Table]:
    return [
        table.slice(offset, _COMPARISON_BATCH_SIZE)
        for offset in range(0, len(table) + 1, _COMPARISON_BATCH_SIZE)
    ]


def _compare(
    members: pa.Table, queries: pa.Table, quantizer: Quantizer, settings: SearchSettings
) -> pa.Table:
    """Compare members with queries and return each linked node's link count and component root.

    Each pair is compared once, with the lower node id as the query against the other node's list.
    A member's quantised vector is ``error`` away from its true one, so the lookup-table prefilter
    never drops a pair that is within the radius.
    """
    pair_mask = members["node"].to_numpy()[:, None] > queries["node"].to_numpy()
    if pair_mask.any():
        member_vectors, query_vectors = (
            _full_unit_vectors(t["embedding"].combine_chunks())
            for t in (members, queries)
        )
        codes = np.frombuffer(
            b"".join(members["codes"].to_pylist()), (np.uint8, SUBSPACES)
        )
        resized = resize(query_vectors, quantizer.lists.dimensions)
        distances = quantizer.distances(resized, members["list"][0].as_py(), codes)
        max_distances = (
            members["error"].to_numpy() + settings.radius + _ROUNDING_TOLERANCE
        )
        pair_mask &= distances <= max_distances[:, None]
        rows = pair_mask.any(axis=1)
        columns = pair_mask.any(axis=0)
        pair_mask[np.ix_(rows, columns)] &= (
            member_vectors[rows] @ query_vectors[columns].T >= settings.min_cosine
        )

    combined = pa.concat_tables([members, queries])
    nodes = combined["node"].to_numpy()
    copies = combined["copies"].to_numpy()
    member_idx, query_idx = pair_mask.nonzero()
    src = np.concatenate([member_idx, query_idx + len(members)])
    dst = np.roll(src, len(member_idx))
    link_counts = np.bincount(src, copies[dst], len(nodes)).astype(np.int64)
    roots = np.arange(len(nodes))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return pa.table({"node": nodes, "links": link_counts, "root": nodes[roots]}).filter(
        link_counts > 0
    )
