"""Jobs that run each corpus operator with default settings on a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, lower, lpad, sha2

from procure_spark.llm.arrays import little_endian
from procure_spark.llm.bpe import ByteBpe, encode_documents
from procure_spark.llm.corpus import (
    BYTE_RANKS_FILE,
    WORD_TOKENIZER_FILE,
    read_table,
    tokenizer_file,
)
from procure_spark.llm.decontamination import find_contamination
from procure_spark.llm.embeddings import find_embedding_duplicates
from procure_spark.llm.language import LanguageModel, identify_languages
from procure_spark.llm.licenses import scan_licenses
from procure_spark.llm.main_text import extract_main_text
from procure_spark.llm.passages import dedup_passages
from procure_spark.llm.simhash import assign_simhash_components
from procure_spark.llm.token_files import read_token_files, write_token_files
from procure_spark.llm.url_filter import ALLOW, BLOCK, RuleIndex, classify_urls
from procure_spark.llm.word_tokenizer import make_batch_encoder
from procure_spark.llm.workers import batch_udf, new_shared_folder
from procure_spark.session import create_local_dataframe

EOS_TOKEN_ID = 2

# URL filter rules as (host, path, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages that already appear in earlier documents."""
    return dedup_passages(read_table(spark, folder, "documents"))


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    return extract_main_text(read_table(spark, folder, "pages"))


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of all documents, holding out a third of them from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(docs, LanguageModel.fit(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's link count and near-duplicate component within its label."""
    return find_embedding_duplicates(read_table(spark, folder, "embeddings"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    tokenizer = ByteBpe(spark, tokenizer_file(BYTE_RANKS_FILE))
    return encode_documents(read_table(spark, folder, "documents"), tokenizer).select(
        "doc_id",
        "n_tokens",
        sha2(batch_udf(little_endian, "binary")("ids"), 256).alias("ids_sha256"),
        sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark items in each document, either verbatim or with substituted values."""
    benchmark = read_table(spark, folder, "benchmark")
    return find_contamination(read_table(spark, folder, "documents"), benchmark)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rule matching each page's URL. URLs that match no rule are allowed."""
    rules = create_local_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return classify_urls(read_table(spark, folder, "pages"), RuleIndex.build(rules))


def token_files_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to binary token files, then read them back and summarise each one."""
    output_dir = new_shared_folder(spark, "token_files")
    encode = make_batch_encoder(
        spark, tokenizer_file(WORD_TOKENIZER_FILE), by_word=True
    )
    write_token_files(
        read_table(spark, folder, "documents"), output_dir, encode, EOS_TOKEN_ID
    )
    return read_token_files(spark, output_dir, as_bytes=True).select(
        "doc_id",
        "start",
        expr("length(ids) DIV 4").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Scan each document for licence notices."""
    return scan_licenses(read_table(spark, folder, "documents"))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate component."""
    components = assign_simhash_components(read_table(spark, folder, "documents"))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )
