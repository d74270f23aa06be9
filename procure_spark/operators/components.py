"""Connected components by iterative graph contraction.

In each iteration, every task finds the local components of its own edges. A node assigned
different roots by two tasks yields an edge in the next, smaller graph. Because edges are
repartitioned by node and roots are re-randomised each time, the graph shrinks by a constant
factor per iteration, regardless of its diameter, until the remaining edges fit in one chunk.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, xxhash64

from procure_spark.operators.skew import lookup, lookup_stored
from procure_spark.session import materialize

EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Find the connected components of an undirected graph with non-null endpoints ``(a, b)``.

    Returns ``node``, ``component`` (its smallest node) and ``component_size``. Represent an
    isolated node as a self-loop.
    """
    root_mappings = []
    while True:
        edges = materialize(edges)
        num_chunks = max(math.ceil(edges.count() / edges_per_chunk), 1)
        local_roots = materialize(
            _find_local_components(
                edges.coalesce(num_chunks), len(root_mappings), edges_per_chunk
            )
        )
        if num_chunks == 1:
            break
        # A node has one row per chunk it appears in, so even high-degree nodes cause no skew here.
        root_mappings.append(
            local_roots.groupBy("node").agg(F.min("root").alias("root"))
        )
        min_root = F.min("root").over(Window.partitionBy("node"))
        root_conflicts = local_roots.select(
            col("root").alias("a"), min_root.alias("b")
        ).filter("a != b")
        contracted_edges = root_conflicts.distinct()
        edges = contracted_edges.union(contracted_edges.select("b", "a")).hint(
            "rebalance", "a"
        )

    roots = local_roots
    for mapping in reversed(root_mappings):
        final_roots = roots.toDF("root", "final_root")
        resolved = lookup(mapping, final_roots, ["root"])
        roots = materialize(
            resolved.select("node", coalesce("final_root", "root").alias("root"))
        )

    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return lookup_stored(roots, materialize(components), ["root"], "inner").drop("root")


def _find_local_components(
    edges: DataFrame, seed: int, edges_per_chunk: int
) -> DataFrame:
    """Return ``(node, root)`` for each bounded chunk of edges; roots have the lowest seeded hash.

    The helpers are nested so that they are serialised with the task and executors need only numpy.
    """

    def union_find(chunk: pa.Table) -> list[pa.RecordBatch]:
        endpoints = pa.concat_arrays(
            chunk["a"].chunks + chunk["b"].chunks
        ).dictionary_encode()
        nodes = endpoints.dictionary
        node_indices = endpoints.indices.to_numpy()
        hashes = np.empty(len(nodes), dtype=np.int64)
        hashes[node_indices] = np.concatenate(
            [chunk["a_draw"].to_numpy(), chunk["b_draw"].to_numpy()]
        )
        hash_order = np.argsort(hashes)
        a, b = np.split(np.argsort(hash_order)[node_indices], 2)

        parent = np.arange(len(nodes))
        while (a != b).any():
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            a, b = parent[a], parent[b]
        node_roots = {
            "node": nodes.take(hash_order),
            "root": nodes.take(hash_order[parent]),
        }
        return pa.table(node_roots).to_batches()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_buffered = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, edges_per_chunk):
                buffer.append(batch.slice(start, edges_per_chunk))
                num_buffered += buffer[-1].num_rows
                if num_buffered >= edges_per_chunk:
                    yield from union_find(pa.Table.from_batches(buffer))
                    buffer, num_buffered = [], 0
        if buffer:
            yield from union_find(pa.Table.from_batches(buffer))

    node_type = edges.schema["a"].dataType.simpleString()
    hash_cols = [
        xxhash64(lit(seed), endpoint).alias(f"{endpoint}_draw")
        for endpoint in ("a", "b")
    ]
    hashed_edges = edges.select("a", "b", *hash_cols)
    return hashed_edges.mapInArrow(
        process_partition, f"node {node_type}, root {node_type}"
    )
