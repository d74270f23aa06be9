"""Find hashes shared across documents when there are too many occurrences for one row each.

Occurrences are shuffled as packed arrays: first to a bucket by hash, then back to their source
chunk of documents. Only the first and last occurrence of a hash in each chunk are hash-partitioned.
The rest are distributed round-robin and get their result from those two after the second shuffle,
which avoids skew when a hash appears in every document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from procure_spark.llm.arrays import mix_hashes

# Approximate number of occurrences per chunk or bucket. A task holds one such group at a time.
GROUP_SIZE = 1 << 17

_BOUND_COLUMNS = ["first_id", "first_place", "last_id"]
_REQUEST_DTYPES = {
    **dict.fromkeys(["hash", "doc_id", "place", "chunk", "copies"], np.dtype("<i8")),
    **dict.fromkeys(["offers", "wants"], np.dtype(bool)),
}
_RESPONSE_DTYPES = _REQUEST_DTYPES | dict.fromkeys(_BOUND_COLUMNS, np.dtype("<i8"))
_INT64_LIMITS = np.iinfo(np.int64)

Columns = dict[str, np.ndarray]


def find_shared_occurrences(
    df: DataFrame,
    extract_fn: Callable[[pa.RecordBatch], Columns],
    aggregate_fn: Callable[[Columns], pa.Table],
    schema: str,
    estimated_count: int,
) -> DataFrame:
    """Apply ``aggregate_fn`` to the hash occurrences that have a match in another document.

    ``extract_fn`` returns a batch's occurrences: ``hash``, ``doc_id``, ``place``, and the flags
    ``offers`` (a match source) and ``wants`` (a lookup). A source matches lookups of the same hash
    in later documents.

    ``aggregate_fn`` receives all matched occurrences of an input row together. For each hash it
    also gets ``first_id`` (the lowest source document id), ``first_place`` (the highest source
    position in that document), ``last_id`` (the highest lookup document id) and ``copies`` (the
    number of source occurrences).

    ``estimated_count`` is the approximate number of occurrences and only sets the bucket count.
    ``df`` must be sorted within partitions so that a retried task produces the same chunks.
    """
    num_buckets = estimated_count // GROUP_SIZE + 1

    def hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
        return (mix_hashes(hashes.view(np.uint64), 0) >> np.uint64(32)).view(
            np.int64
        ) % num_buckets

    def partition_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for occurrences in _coalesce_batches(map(extract_fn, batches)):
            codes = _dictionary_encode(occurrences["hash"])
            doc_ids = occurrences["doc_id"]
            bounds = _aggregate_bounds(codes, *_initial_bounds(occurrences))
            is_first = (doc_ids == bounds["first_id"]) & (
                occurrences["place"] == bounds["first_place"]
            )
            first_mask = _representative_mask(codes, occurrences["offers"] & is_first)
            last_mask = _representative_mask(
                codes, occurrences["wants"] & (doc_ids == bounds["last_id"])
            )
            occurrences["chunk"] = np.full(len(codes), doc_ids.min())
            occurrences["copies"] = (
                _each(np.add, codes, occurrences["offers"].astype(np.int64), 0)
                * first_mask
            )
            round_robin_buckets = (
                occurrences["hash"][0] % num_buckets + np.arange(len(codes))
            ) % num_buckets
            yield _pack_groups(
                occurrences,
                np.where(
                    first_mask | last_mask,
                    hash_to_bucket(occurrences["hash"]),
                    round_robin_buckets,
                ),
                _REQUEST_DTYPES,
            )

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        occurrences = _unpack_groups(bucket, _REQUEST_DTYPES)
        codes = _dictionary_encode(occurrences["hash"])
        occurrences |= _aggregate_bounds(codes, *_initial_bounds(occurrences))
        occurrences["copies"] = _each(np.add, codes, occurrences["copies"], 0)
        is_passthrough = (
            hash_to_bucket(occurrences["hash"]) != bucket["group"][0].as_py()
        )
        occurrences = take_rows(
            occurrences, np.flatnonzero(is_passthrough | _is_shared(occurrences))
        )
        return pa.table(
            _pack_groups(occurrences, occurrences["chunk"], _RESPONSE_DTYPES)
        )

    def finalize_chunk(chunk: pa.Table) -> pa.Table:
        occurrences = _unpack_groups(chunk, _RESPONSE_DTYPES)
        codes = _dictionary_encode(occurrences["hash"])
        occurrences |= _aggregate_bounds(
            codes, *(occurrences[name] for name in _BOUND_COLUMNS)
        )
        occurrences["copies"] = _each(np.maximum, codes, occurrences["copies"], 0)
        return aggregate_fn(
            take_rows(occurrences, np.flatnonzero(_is_shared(occurrences)))
        )

    by_hash = df.mapInArrow(
        partition_occurrences, _packed_schema(_REQUEST_DTYPES)
    ).groupBy("group")
    by_chunk = by_hash.applyInArrow(
        aggregate_bucket, _packed_schema(_RESPONSE_DTYPES)
    ).groupBy("group")
    return by_chunk.applyInArrow(finalize_chunk, schema)


def take_rows(columns: Columns, indices: np.ndarray) -> Columns:
    return {name: values[indices] for name, values in columns.items()}


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, plus the end offset of the last run."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def _coalesce_batches(batches: Iterator[Columns]) -> Iterator[Columns]:
    for first_batch in batches:
        buffer, size = [first_batch], len(first_batch["hash"])
        while size < GROUP_SIZE and (next_batch := next(batches, None)):
            buffer.append(next_batch)
            size += len(next_batch["hash"])
        if size:
            yield {
                name: np.concatenate([batch[name] for batch in buffer])
                for name in first_batch
            }


def _dictionary_encode(hashes: np.ndarray) -> np.ndarray:
    return pa.array(hashes).dictionary_encode().indices.to_numpy().astype(np.intp)


def _each(
    reducer: np.ufunc, codes: np.ndarray, values: np.ndarray, identity: int
) -> np.ndarray:
    """Reduce ``values`` grouped by code and return the group's aggregate for each occurrence."""
    aggregates = np.full(len(codes), identity)
    reducer.at(aggregates, codes, values)
    return aggregates[codes]


def _representative_mask(codes: np.ndarray, eligible: np.ndarray) -> np.ndarray:
    indices = np.arange(len(codes))
    return _each(np.maximum, codes, np.where(eligible, indices, -1), -1) == indices


def _initial_bounds(occurrences: Columns) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    first_ids = np.where(
        occurrences["offers"], occurrences["doc_id"], _INT64_LIMITS.max
    )
    return (
        first_ids,
        occurrences["place"],
        np.where(occurrences["wants"], occurrences["doc_id"], _INT64_LIMITS.min),
    )


def _aggregate_bounds(
    codes: np.ndarray,
    first_ids: np.ndarray,
    positions: np.ndarray,
    last_ids: np.ndarray,
) -> Columns:
    first_id = _each(np.minimum, codes, first_ids, _INT64_LIMITS.max)
    positions = np.where(first_ids == first_id, positions, _INT64_LIMITS.min)
    return {
        "first_id": first_id,
        "first_place": _each(np.maximum, codes, positions, _INT64_LIMITS.min),
        "last_id": _each(np.maximum, codes, last_ids, _INT64_LIMITS.min),
    }


def _is_shared(occurrences: Columns) -> np.ndarray:
    has_later_match = occurrences["offers"] & (
        occurrences["doc_id"] < occurrences["last_id"]
    )
    return has_later_match | occurrences["wants"] & (
        occurrences["first_id"] < occurrences["doc_id"]
    )


def _packed_schema(dtypes: dict[str, np.dtype]) -> str:
    return ", ".join(["group bigint", *(f"{name} binary" for name in dtypes)])


def _pack_groups(
    occurrences: Columns, group_ids: np.ndarray, dtypes: dict[str, np.dtype]
) -> pa.RecordBatch:
    """Pack each group into one row of binary columns, which Spark copies without deserializing."""
    order = pc.sort_indices(group_ids).to_numpy().view(np.int64)
    offsets = run_offsets(group_ids[order])
    columns = {"group": group_ids[order[offsets[:-1]]]}
    for name, dtype in dtypes.items():
        byte_offsets = pa.array(offsets * dtype.itemsize, pa.int32()).buffers()[1]
        values = pa.py_buffer(occurrences[name][order].astype(dtype, copy=False))
        columns[name] = pa.Array.from_buffers(
            pa.binary(), len(offsets) - 1, [None, byte_offsets, values]
        )
    return pa.record_batch(columns)


def _unpack_groups(table: pa.Table, dtypes: dict[str, np.dtype]) -> Columns:
    return {
        name: np.frombuffer(b"".join(table[name].to_numpy()), dtypes[name])
        for name in dtypes
    }
