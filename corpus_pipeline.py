"""Corpus preprocessing pipeline: filter by language, deduplicate, decontaminate and tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of Parquet tables.
All but the last preserve the columns of ``docs``, including any extra ones. Every stage processes
texts of any length without truncation and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procure_spark.llm.bpe import ByteBpe, encode_documents
from procure_spark.llm.corpus import BYTE_RANKS_FILE, read_table, tokenizer_file
from procure_spark.llm.decontamination import drop_contaminated
from procure_spark.llm.language import LanguageModel, filter_by_language_score
from procure_spark.llm.passages import remove_repeated_passages
from procure_spark.llm.simhash import drop_simhash_duplicates
from procure_spark.llm.workers import new_shared_folder


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no corpus language accounts for at least half of the words.

    Texts that are null or contain no letters are also dropped. Rows without a ``lang`` are scored
    but excluded from training. Null ids and duplicate rows do not affect the scores.
    """
    return filter_by_language_score(docs, LanguageModel.fit(docs))


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates.

    The document with the smallest id is kept, with null ids sorted last. Identical rows count as
    duplicates, and all null or blank texts form one cluster.
    """
    return drop_simhash_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each duplicate passage from all documents except the first.

    Documents left with no words are dropped. Null or empty texts and rows with a null id are
    unchanged, and rows that share an id are not deduplicated against each other.
    """
    return remove_repeated_passages(docs)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Each row is checked independently, regardless of its id. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def byte_bpe(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row with byte-level BPE, returning ``doc_id``, ``ids`` and ``n_tokens``.

    Null and empty texts produce no token ids.
    """
    return encode_documents(docs, ByteBpe(spark, tokenizer_file(BYTE_RANKS_FILE)))


STAGES = [
    ("language_id", language_id),
    ("simhash_near_dedup", simhash_near_dedup),
    ("substring_dedup", substring_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("byte_bpe", byte_bpe),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared folder."""
    output_dir = new_shared_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}.parquet")
        docs = read_table(spark, output_dir, name)
    return docs
