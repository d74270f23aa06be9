"""Language identification for whole documents and for spans within code-switched documents.

Spark draws a bounded, stratified sample of labelled documents, and a conditional random field
(see ``crf``) is fitted to it. Every word is then labelled map-side, with no shuffle, and each
document is assigned the language with the highest expected word count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    map_from_arrays,
    pmod,
    struct,
    substring,
    xxhash64,
)

from procure_spark.llm.arrays import to_list_array, to_struct_array, lengths_to_offsets
from procure_spark.llm.crf import WordSequences, Crf
from procure_spark.llm.workers import batch_udf, prepare_workers

UNDETERMINED = "und"
SAMPLE_ROWS = 2_400
EXCERPT_CHARACTERS = 400
MAX_LANGUAGES = 256
MIN_SCORE = 0.5

_SAMPLING_BUCKETS = 1 << 40
_OVERSAMPLING = 3
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, spans array<struct<lang: string, first_word: int>>"
)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    crf: Crf

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        sample_rows: int = SAMPLE_ROWS,
        excerpt_characters: int = EXCERPT_CHARACTERS,
    ) -> LanguageModel:
        """Fit a model on at most ``sample_rows`` rows, using only ``text`` and ``lang``.

        Each language gets an equal quota of rows, and each row contributes one excerpt from a
        random offset in its text. Rows with no label or no letters are skipped, and duplicates
        count once. If no rows remain, the model's only language is ``und``.
        """
        sample = sorted(
            _sample_training_rows(
                labelled_docs, sample_rows, excerpt_characters
            ).collect()
        )
        languages = tuple(sorted({row.lang for row in sample})) or (UNDETERMINED,)
        labels = np.array([languages.index(row.lang) for row in sample], np.int64)
        excerpts = pa.array([row.excerpt for row in sample], pa.string())
        return cls(languages, Crf.fit(excerpts, labels, len(languages)))

    def predict(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred``, ``score`` and ``spans``; see ``identify_languages``."""

        def predict_batch(texts: pa.Array) -> pa.Array:
            return self._predict(texts)

        return batch_udf(predict_batch, _PREDICTION_SCHEMA)(text)

    def _predict(self, texts: pa.Array) -> pa.Array:
        sequences = WordSequences.of(texts)
        marginals = self.crf.marginals(sequences)
        lengths = np.diff(sequences.offsets)
        text_indices = np.repeat(np.arange(len(texts)), lengths)
        expected_counts = np.stack(
            [np.bincount(text_indices, row, len(texts)) for row in marginals]
        )
        lang_codes = pa.array([*self.languages, UNDETERMINED])

        labels = marginals.argmax(axis=0)
        is_span_start = sequences.opens_text() | (labels != np.roll(labels, 1))
        spans = to_struct_array(
            lang=lang_codes.take(labels[is_span_start]),
            first_word=sequences.places[is_span_start].astype(np.int32),
        )
        return to_struct_array(
            lang_pred=lang_codes.take(
                np.where(
                    lengths > 0, expected_counts.argmax(axis=0), len(lang_codes) - 1
                )
            ),
            score=np.clip(
                expected_counts.max(axis=0) / np.maximum(lengths, 1), 0, 1
            ).round(4),
            spans=to_list_array(
                spans, lengths_to_offsets(is_span_start)[sequences.offsets]
            ),
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``spans`` per row, based only on ``text``.

    ``score`` is the expected fraction of words in ``lang_pred``; ties go to the language that sorts
    first. ``spans`` gives the ``lang`` and zero-based ``first_word`` of each single-language span.
    Text that is null or has no letters is ``und``, with score 0 and no spans. Text is never
    truncated, null ids and duplicate rows pass through, other columns are ignored, and empty input
    returns no rows.
    """
    prepare_workers(docs.sparkSession)
    return docs.select("doc_id", model.predict("text").alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose predicted language scores at least ``min_score``, preserving all columns.

    Text that is null or has no letters is always dropped. A model fitted on no data keeps all
    other rows.
    """
    prepare_workers(docs.sparkSession)
    scored = docs.select(
        struct("*").alias("row"), model.predict("text")["score"].alias("score")
    )
    return scored.filter((col("score") > 0) & (col("score") >= min_score)).select(
        "row.*"
    )


def _sample_training_rows(
    labelled_docs: DataFrame, sample_rows: int, excerpt_characters: int
) -> DataFrame:
    """Sample each language by text hash, so only roughly the requested row count is shuffled."""
    docs = labelled_docs.select("lang", "text").filter(col("lang").isNotNull())
    counts = dict(docs.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(counts) > min(MAX_LANGUAGES, sample_rows):
        raise ValueError(
            f"cannot learn more than {min(MAX_LANGUAGES, sample_rows)} languages"
        )
    quota = sample_rows // max(len(counts), 1)
    threshold = lit(0)
    if counts:
        thresholds = [
            _SAMPLING_BUCKETS * _OVERSAMPLING * quota // count
            for count in counts.values()
        ]
        threshold = map_from_arrays(lit(list(counts)), lit(thresholds))[col("lang")]

    max_offset = greatest(length("text") - excerpt_characters, lit(0))
    excerpt = substring(
        "text", (col("draw") % (max_offset + 1) + 1).cast("int"), excerpt_characters
    )
    candidates = (
        docs.withColumn("draw", pmod(xxhash64("text"), lit(_SAMPLING_BUCKETS)))
        .filter((col("draw") < threshold) & col("text").rlike(r"\p{L}"))
        .select("lang", "draw", excerpt.alias("excerpt"))
        .distinct()
    )
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy("draw", "excerpt")
    )
    return (
        candidates.withColumn("place", row_number)
        .filter(col("place") <= quota)
        .select("lang", "excerpt")
    )
