"""Store a corpus in compressed binary files as one stream of token ids in ``doc_id`` order.

Documents never span files. File layout (little-endian)::

    blocks          patched frame-of-reference blocks of 128 token ids (see ``pfor``)
    block starts    int64 byte offset of each block, followed by the end offset of the last
    text starts     int64 token offset of each document, followed by the total token count
    doc ids         int64 per document
    has id          one byte per document: 0 if its id is null
    footer          int64 number of blocks, int64 number of documents, ``PFORTOK1``

Executors write files under names unique to each task attempt. The Parquet table ``manifest``
lists the files from successful attempts in order, with each file's offset in the stream. It is
written last and readers only open the files it lists, so executor loss cannot corrupt the output.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, coalesce, col, lit, xxhash64

from procure_spark.llm import pfor
from procure_spark.llm.arrays import (
    to_list_array,
    list_offsets,
    little_endian,
    lengths_to_offsets,
)
from procure_spark.llm.workers import (
    create_file,
    folder_uri,
    open_file,
    prepare_workers,
)
from procure_spark.operators.ordered import running_sum, scan_large_groups
from procure_spark.session import materialize
from procure_spark.sources.files import FileStore

TOKENS_PER_FILE = 1 << 27
DOCUMENTS_PER_FILE = 1 << 21
TOKENS_PER_READ = 1 << 19

_MAGIC = b"PFORTOK1"
_FOOTER = struct.Struct("<qq8s")
_MANIFEST_SCHEMA = "part int, number int, file string, documents bigint, tokens bigint"


def write_token_files(
    docs: DataFrame,
    folder: str,
    encode: Callable[[pa.Array], pa.Array],
    eos_id: int,
    percentile: float = pfor.PERCENTILE,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize every ``text``, append ``eos_id`` and write the token ids to a new ``folder``.

    ``encode`` maps a batch of texts to lists of token ids. It runs after the only shuffle, since
    text is smaller than its token ids. A null or empty text produces just ``eos_id``. Null doc ids
    sort last, ties on ``doc_id`` are broken by a hash of the text, and duplicate rows are
    preserved. Other columns are ignored. Empty input gives an empty manifest.
    """
    spark = docs.sparkSession
    if FileStore(spark, folder).exists(f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    prepare_workers(spark)
    uri = folder_uri(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        encoded = ((batch["doc_id"], encode(batch["text"])) for batch in batches)
        for file_idx, first_batch in enumerate(encoded):
            name = f"tokens-{partition_id:06d}-{file_idx:04d}-{uuid.uuid4().hex}.pfor"
            with create_file(f"{uri}/{name}") as stream:
                counts = _write_documents(
                    stream,
                    chain([first_batch], encoded),
                    eos_id,
                    percentile,
                    tokens_per_file,
                )
            entry = [
                np.int32([partition_id]),
                np.int32([file_idx]),
                [name],
                *np.int64(counts)[:, None],
            ]
            yield pa.record_batch(
                entry, ["part", "number", "file", "documents", "tokens"]
            )

    sort_keys = [asc_nulls_last("doc_id"), "digest"]
    rows = docs.select(
        col("doc_id").cast("bigint"),
        coalesce("text", lit("")).alias("text"),
        xxhash64("text").alias("digest"),
    )
    sorted_rows = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    written_files = materialize(
        sorted_rows.mapInArrow(write_partition, _MANIFEST_SCHEMA)
    )
    file_offsets = scan_large_groups(
        written_files, [], ["part", "number"], {"end": running_sum("tokens")}
    )
    manifest = file_offsets.selectExpr(
        "file", "end - tokens AS start", "tokens", "documents"
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read ``doc_id``, ``start`` (global token offset) and ``ids`` for every document.

    ``ids`` is an array, or packed little-endian uint32 values if ``as_bytes`` is set.
    """
    prepare_workers(spark)
    uri = folder_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{uri}/{entry['file']}") as stream:
                yield from TokenFile(stream).documents(entry["start"], as_bytes)

    manifest = spark.read.schema("file string, start bigint").parquet(
        f"{folder}/manifest"
    )
    partitioned_manifest = manifest.repartitionByRange(
        max(manifest.count(), 1), "start"
    )
    ids_type = "binary" if as_bytes else "array<int>"
    return partitioned_manifest.mapInArrow(
        read_partition, f"doc_id bigint, start bigint, ids {ids_type}"
    )


class TokenFile:
    """Random-access reader for one token file, backed by its block offset index."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        footer_offset = stream.size() - _FOOTER.size
        footer = (
            stream.read_at(_FOOTER.size, footer_offset) if footer_offset >= 0 else b""
        )
        if not footer.endswith(_MAGIC):
            raise ValueError("not a complete token file")
        num_blocks, num_docs, _ = _FOOTER.unpack(footer)
        lengths = [num_blocks + 1, num_docs + 1, num_docs]
        index_bytes = 8 * sum(lengths) + num_docs
        index = stream.read_at(index_bytes, footer_offset - index_bytes)
        index_values = np.frombuffer(index, "<i8", sum(lengths))
        self._block_starts, self.text_starts, doc_ids = np.split(
            index_values, np.cumsum(lengths[:2])
        )
        self.doc_ids = pa.array(
            doc_ids, mask=~np.frombuffer(index, bool, offset=index_values.nbytes)
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the file's token ids in ``[start, end)``, reading only the blocks needed."""
        first_block, offset = divmod(start, pfor.BLOCK_SIZE)
        starts = self._block_starts[first_block : -(-end // pfor.BLOCK_SIZE) + 1]
        data = self._stream.read_at(starts[-1] - starts[0], starts[0])
        values = pfor.unpack(np.frombuffer(data, np.uint8), starts[:-1] - starts[0])
        return values[offset : offset + end - start].astype(np.int32)

    def documents(self, token_offset: int, as_bytes: bool) -> Iterator[pa.RecordBatch]:
        """Yield all documents in order, in batches of about ``TOKENS_PER_READ`` tokens."""
        _, batch_starts = np.unique(
            self.text_starts[:-1] // TOKENS_PER_READ, return_index=True
        )
        for first, end in zip(batch_starts, [*batch_starts[1:], len(self.doc_ids)]):
            starts = self.text_starts[first : end + 1]
            token_lists = to_list_array(
                self.ids(starts[0], starts[-1]), starts - starts[0]
            )
            yield pa.record_batch(
                {
                    "doc_id": self.doc_ids[first:end],
                    "start": token_offset + starts[:-1],
                    "ids": little_endian(token_lists) if as_bytes else token_lists,
                }
            )


def _write_documents(
    stream: pa.NativeFile,
    encoded: Iterable[tuple[pa.Array, pa.Array]],
    eos_id: int,
    percentile: float,
    tokens_per_file: int,
) -> tuple[int, int]:
    """Write document batches until the file is full; return the document and token counts."""
    block_sizes, text_sizes, doc_ids = [], [], []

    def write_blocks(values: np.ndarray) -> None:
        data, offsets = pfor.pack(values, percentile)
        stream.write(data)
        block_sizes.append(np.diff(offsets))

    buffer = np.empty(0, np.int32)
    num_docs = 0
    num_tokens = 0
    for batch_doc_ids, token_lists in encoded:
        offsets = list_offsets(token_lists)
        tokens_with_eos = np.insert(
            token_lists.flatten().to_numpy(), offsets[1:], eos_id
        )
        buffer = np.concatenate([buffer, tokens_with_eos])
        full_blocks, buffer = np.split(
            buffer, [len(buffer) - len(buffer) % pfor.BLOCK_SIZE]
        )
        write_blocks(full_blocks)
        text_sizes.append(np.diff(offsets) + 1)
        doc_ids += batch_doc_ids.to_pylist()
        num_docs = num_docs + len(batch_doc_ids)
        num_tokens = num_tokens + len(tokens_with_eos)
        if num_tokens >= tokens_per_file or num_docs >= DOCUMENTS_PER_FILE:
            break
    write_blocks(buffer)

    block_starts = lengths_to_offsets(np.concatenate(block_sizes))
    text_starts = lengths_to_offsets(np.concatenate(text_sizes))
    for index_values in (
        block_starts,
        text_starts,
        [doc_id or 0 for doc_id in doc_ids],
    ):
        stream.write(np.asarray(index_values, "<i8").tobytes())
    stream.write(bytes(doc_id is not None for doc_id in doc_ids))
    stream.write(_FOOTER.pack(len(block_starts) - 1, num_docs, _MAGIC))
    return num_docs, num_tokens
