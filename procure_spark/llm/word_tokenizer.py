"""Batch encoding with a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from procure_spark.llm.arrays import WordBatch, to_list_array
from procure_spark.llm.word_memo import WordCache, to_arrow_id_lists

MAX_DEFINITION_BYTES = 64 << 20

_WORDS_PER_CALL = 256
_SEPARATOR = "\x07"
_SPACING_PROBE = " It's 42\tcafés,\r\n\x0b\x0cnot  4 2 !\n"


def make_batch_encoder(
    spark: SparkSession, tokenizer_path: str, by_word: bool = False
) -> Callable[[pa.Array], pa.Array]:
    """Return an executor-side function that encodes texts as token ids, without special tokens.

    ``by_word`` encodes each word separately, so workers can cache the ids of recent words. This
    is only valid for tokenizers that drop whitespace and never merge tokens across it. A
    ``ValueError`` is raised if word-level and whole-text encoding differ on a probe string.
    """
    if Path(tokenizer_path).stat().st_size > MAX_DEFINITION_BYTES:
        raise ValueError(f"{tokenizer_path} is too large to send to every executor")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    probe = pa.array([_SPACING_PROBE])
    if by_word and _get_encoder(tokenizer_json).by_word(probe) != _get_encoder(
        tokenizer_json
    ).whole(probe):
        raise ValueError(f"{tokenizer_path} does not encode a text word by word")
    broadcast_json = spark.sparkContext.broadcast(tokenizer_json)

    def encode(texts: pa.Array) -> pa.Array:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = _get_encoder(broadcast_json.value)
        return encoder.by_word(texts) if by_word else encoder.whole(texts)

    return encode


class _Encoder:
    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = WordCache(self._tokenizer.get_vocab_size())

    def whole(self, texts: pa.Array) -> pa.Array:
        return self._each(texts.fill_null("").to_pylist())

    def by_word(self, texts: pa.Array) -> pa.Array:
        return self._memo.text_ids(WordBatch.split(texts), self._together)

    def _each(self, texts: list[str]) -> pa.Array:
        encode = self._tokenizer.encode_batch_fast
        return to_arrow_id_lists(
            [encode([text], add_special_tokens=False)[0].ids for text in texts]
        )

    def _together(self, words: list[str]) -> pa.Array:
        """Encode words in separator-joined batches, halving the cost, and split the ids per word.

        Falls back to one call per word if the separator's id also occurs within a batch's words.
        """
        separator_ids = self._each([_SEPARATOR]).flatten().to_numpy()
        encoded = [self._each([])]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            ids = (
                self._each([f" {_SEPARATOR} ".join(["", *batch, ""])])
                .flatten()
                .to_numpy()
            )
            boundaries = (
                np.flatnonzero(ids == separator_ids) if len(separator_ids) == 1 else ()
            )
            if len(boundaries) == len(batch) + 1:
                encoded.append(
                    to_list_array(
                        np.delete(ids, boundaries),
                        boundaries - np.arange(len(boundaries)),
                    )
                )
            else:
                encoded.append(self._each(batch))
        return pa.concat_arrays(encoded)


@lru_cache(maxsize=2)
def _get_encoder(tokenizer_json: str) -> _Encoder:
    return _Encoder(tokenizer_json)
