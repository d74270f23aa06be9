"""Byte-level BPE without replaying the merges of a whole text.

A token sequence is the BPE encoding of its bytes if and only if each adjacent pair, encoded on
its own, yields the same pair. So the encoder greedily takes the longest token compatible with the
previous one, and backtracks if there is none. Every match is tried at most once, so encoding takes
linear time regardless of word length. Bytes are handled as Latin-1 text, one character each,
because the Aho-Corasick automaton that finds the matches works on strings.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from pathlib import Path

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import size

from procure_spark.llm.arrays import WordBatch, to_list_array, list_offsets
from procure_spark.llm.word_memo import WordCache, to_arrow_id_lists
from procure_spark.llm.workers import batch_udf, prepare_workers

# Pre-tokenization pattern: splits a text into pieces that are encoded independently.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

MAX_RANK_FILE_BYTES = 64 << 20
PAIR_CACHE_SIZE = 1 << 18


class ByteBpe:
    """Column functions for the vocabulary in a rank file of ``base64(token) rank`` lines."""

    def __init__(
        self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN
    ):
        if Path(ranks_path).stat().st_size > MAX_RANK_FILE_BYTES:
            raise ValueError(f"{ranks_path} is too large to send to every executor")
        prepare_workers(spark)
        self._rank_file = spark.sparkContext.broadcast(Path(ranks_path).read_bytes())
        self._pattern = pattern

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids, without special tokens. Null is treated as empty."""
        rank_file = self._rank_file
        pattern = self._pattern

        def encode_batch(texts: pa.Array) -> pa.Array:
            return _load_vocabulary(rank_file.value, pattern).encode(texts)

        return batch_udf(encode_batch, "array<int>")(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes, or to null if any id is null or out of vocabulary.

        A null list is treated as empty.
        """
        rank_file = self._rank_file
        pattern = self._pattern

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return _load_vocabulary(rank_file.value, pattern).decode(id_lists)

        return batch_udf(decode_batch, "binary")(ids)


def encode_documents(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Return ``doc_id``, ``ids`` and ``n_tokens`` per row, keeping duplicate and null doc ids.

    A null or empty text has no tokens. Other columns are ignored, and no shuffle is needed.
    """
    encoded_df = docs.select("doc_id", tokenizer.encode("text").alias("ids"))
    return encoded_df.withColumn("n_tokens", size("ids").cast("bigint"))


class Vocabulary:
    """Per-worker automaton with caches of token pairs and pieces. Every byte must be a token."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        fields = rank_file.split()
        token_by_rank = dict(
            zip(map(int, fields[1::2]), map(base64.b64decode, fields[::2]))
        )
        self._bytes = pa.array(
            [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)],
            pa.binary(),
        )
        self._ranks = {
            token.decode("latin-1"): rank for rank, token in token_by_rank.items()
        }
        if any(chr(byte) not in self._ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

        self._matcher = ahocorasick.Automaton()
        self._next_shorter = {}
        for token in self._ranks:
            self._matcher.add_word(token, token)
            prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
            self._next_shorter[token] = next(
                filter(self._ranks.__contains__, prefixes), None
            )
        self._matcher.make_automaton()
        self._pieces = regex.compile(pattern).findall
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)
        self._memo = WordCache(len(self._bytes))

    def encode(self, texts: pa.Array) -> pa.Array:
        pieces = [
            self._pieces(text or "", concurrent=False) for text in texts.to_pylist()
        ]
        pieces = pa.array(pieces, pa.list_(pa.string()))
        encoded = pieces.flatten().dictionary_encode()
        words = WordBatch(
            encoded.dictionary, encoded.indices.to_numpy(), list_offsets(pieces)
        )
        return self._memo.text_ids(
            words,
            lambda uncached: to_arrow_id_lists(list(map(self._encode_piece, uncached))),
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._bytes.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._bytes)))
        )
        return pc.binary_join(to_list_array(tokens, list_offsets(id_lists)), b"")

    def _encode_piece(self, piece: str) -> list[int]:
        piece = piece.encode().decode("latin-1")
        tokens = [piece] if piece in self._ranks else self._backtrack(piece)
        return [self._ranks[token] for token in tokens]

    def _backtrack(self, piece: str) -> list[str]:
        """Tokenize a piece by longest match with backtracking.

        Only one valid sequence ends at each position, so failed candidates are never retried.
        """
        candidates = [None] * len(piece)
        for last, token in self._matcher.iter(piece):
            candidates[last + 1 - len(token)] = token
        tokens, position = [""], 0
        while position < len(piece):
            token = candidates[position]
            if token is None:
                position -= len(tokens.pop())
                continue
            candidates[position] = self._next_shorter[token]
            if self._compatible(tokens[-1], token):
                tokens.append(token)
                position += len(token)
        return tokens[1:]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE-encoding the two tokens' bytes yields the same tokens."""
        parts = list(left + right)
        no_merge_rank = len(self._bytes)
        while len(parts) > 1:
            ranks = [
                self._ranks.get(a + b, no_merge_rank) for a, b in zip(parts, parts[1:])
            ]
            if (min_rank := min(ranks)) == no_merge_rank:
                break
            i = ranks.index(min_rank)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == ([left, right] if left else [right])


@lru_cache(maxsize=2)
def _load_vocabulary(rank_file: bytes, pattern: str) -> Vocabulary:
    return Vocabulary(rank_file, pattern)
