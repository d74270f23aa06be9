"""Helpers for building small test corpora. All generated text is synthetic."""

from __future__ import annotations

import base64
import random
from collections.abc import Callable, Iterable
from pathlib import Path

import pyarrow.parquet as pq
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from procure_spark.llm.bpe import SPLIT_PATTERN
from procure_spark.llm.corpus import BYTE_RANKS_FILE, tokenizer_file
from procure_spark.session import create_local_dataframe
from tests.support import get_dataset_path

SAMPLE_DATASET = "sf0.01"
HELPER_NAMES = """
    key row start end words tokens shingles fingerprint component component_id score found ids
    passages matches window host path rule verdict content node digest copy lang_pred licenses
""".split()


def generate_words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices("bcdfghjklpqvwxz", k=6)) for _ in range(count)]


def generate_text(word_count: int, seed: object) -> str:
    return " ".join(generate_words(word_count, seed))


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with extra columns that collide with the operators' internal names."""
    colliding_columns = {name: lit(f"own {name}") for name in HELPER_NAMES}
    return create_local_dataframe(spark, list(rows), schema).withColumns(
        colliding_columns
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def sample_rows(table_name: str) -> list[dict]:
    return pq.read_table(
        f"{get_dataset_path(SAMPLE_DATASET)}/{table_name}.parquet"
    ).to_pylist()


def load_sample_texts() -> dict[int, str]:
    return {row["doc_id"]: row["text"] or "" for row in sample_rows("documents")}


def run_on_sample(spark: SparkSession, job) -> list:
    return job(spark, get_dataset_path(SAMPLE_DATASET)).collect()


def build_tiktoken_encoder(
    ranks_file: str = BYTE_RANKS_FILE,
) -> Callable[[str], list[int]]:
    lines = map(bytes.split, Path(tokenizer_file(ranks_file)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        ranks_file, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
