"""Read a corpus's Parquet tables and locate tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from procure_spark.sources.files import FileStore

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"

ROW_GROUP_BYTES = 128 << 20
MIN_TASK_BYTES = 1 << 20


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet``.

    A single file no larger than a row group would use only one core, so it is repartitioned.
    """
    path = f"{folder}/{table}.parquet"
    df = spark.read.parquet(path)
    if len(df.inputFiles()) != 1:
        return df
    _, size_bytes = FileStore(spark, path).usage(path)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // MIN_TASK_BYTES
    )
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes <= ROW_GROUP_BYTES
        else df
    )


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)
