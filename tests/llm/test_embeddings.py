import math
from itertools import repeat

import numpy as np
import pytest

from procure_spark.llm import jobs
from procure_spark.llm.embeddings import SearchSettings, find_embedding_duplicates
from tests.llm.samples import run_on_sample, sample_rows, table
from tests.support import assert_same_rows, reference_connected_components

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def deduplicate_brute_force(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    degrees = dict(zip(ids.tolist(), (adjacency.sum(axis=1) - 1).tolist()))
    components = reference_connected_components(ids[np.argwhere(adjacency)].tolist())
    return [
        (node, degrees[node], component_id, node == component_id)
        for node, component_id, _ in components
    ]


def rotate_vectors(vectors, cosine, directions):
    """Return unit vectors whose cosine similarity to ``vectors`` is exactly ``cosine``."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = directions - unit_vectors * (directions * unit_vectors).sum(
        axis=1, keepdims=True
    )
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize(
    "spectrum", [np.ones(64), 0.8 ** np.arange(50)], ids=["even", "narrow"]
)
@pytest.mark.parametrize("lists", [None, 200], ids=["one part", "two parts"])
def test_high_recall_at_threshold_without_false_positives(spark, spectrum, lists):
    base, above_directions, below_directions = (
        np.random.default_rng(0).normal(size=(3, 1_000, len(spectrum))) * spectrum
    )
    vectors = np.concatenate(
        [
            base,
            rotate_vectors(base, 0.98001, above_directions),
            rotate_vectors(base, 0.97999, below_directions),
        ]
    )
    rows = [(n, vector, n % 2) for n, vector in enumerate(vectors.tolist())]
    expected = {node: degree for node, degree, _, _ in deduplicate_brute_force(rows)}
    result = find_embedding_duplicates(
        table(spark, rows, SCHEMA), SearchSettings(lists=lists)
    ).collect()
    assert all(row.n_links <= expected[row.vec_id] for row in result)
    assert sum(row.n_links for row in result) >= 0.97 * sum(expected.values())


def test_dense_cluster_and_chain_match_brute_force_across_tiles(spark):
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=16) + 0.08 * rng.normal(size=(150, 16))
    angles = rng.permutation(40)[:, None] * 0.12
    chain = np.pad(np.hstack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 14)))
    vectors = np.concatenate([cluster, cluster[:30], chain, rng.normal(size=(200, 16))])
    rows = [
        (n * 7 % 421, vector, int(n % 50 == 3))
        for n, vector in enumerate(vectors.tolist())
    ]
    result = find_embedding_duplicates(
        table(spark, rows, SCHEMA), SearchSettings(recall=1, tile_rows=32)
    )
    assert_same_rows(result.collect(), deduplicate_brute_force(rows))


def test_counts_all_pairs_when_tile_exceeds_comparison_block(spark):
    cluster = 1 + 0.001 * np.random.default_rng(2).normal(size=(4_200, 8))
    result = find_embedding_duplicates(
        table(spark, zip(range(4_200), cluster.tolist(), repeat(1)), SCHEMA)
    )
    assert result.select("n_links", "component_id").distinct().collect() == [(4_199, 0)]


def test_sample_matches_brute_force(spark):
    rows = [tuple(row.values()) for row in sample_rows("embeddings")]
    assert_same_rows(
        run_on_sample(spark, jobs.embedding_near_duplicates),
        deduplicate_brute_force(rows),
    )


def test_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    singletons = [(vector, 1) for vector in invalid_vectors] + [([1.0, 1.0], None)] * 2
    singletons += [([1.0, 1.0], 2), ([1.0, 1.0, 0.0], 1), ([-1.0, -1.0], 1)]
    duplicates = [
        (50, [1.0, 1.0]),
        (51, [1e300, 1e300]),
        (51, [1e300, 1e300]),
        (None, [1e-320] * 2),
    ]
    rows = [(n, *row) for n, row in enumerate(singletons)] + [
        (*row, 1) for row in duplicates
    ]
    rows += [(60, [1.0] * 40, 1), (61, [2.0] * 40, 1)]
    expected = [(n, 0, n, True) for n in range(len(singletons))]
    expected += [(60, 1, 60, True), (61, 1, 60, False)]
    expected += [(vec_id, 3, 50, vec_id == 50) for vec_id, _ in duplicates]
    assert_same_rows(
        find_embedding_duplicates(table(spark, rows, SCHEMA)).collect(), expected
    )


def test_handles_empty_input(spark):
    assert find_embedding_duplicates(table(spark, [], SCHEMA)).collect() == []
