"""Worker failure test. Runs in a separate process because it needs a session with task retries."""

import os
from concurrent.futures import ProcessPoolExecutor
from itertools import accumulate
from multiprocessing import get_context

import pyarrow as pa
from pyspark import TaskContext

from procure_spark import build_session
from procure_spark.llm.token_files import read_token_files, write_token_files
from tests.llm.samples import documents, generate_text


def round_trip_with_dying_workers(texts, folder):
    """Write token files, crashing each task's first attempt mid-file.

    Return the documents read back and the number of files in the manifest.
    """
    spark_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxBytesPerBatch": "500",
    }
    spark = build_session("local[2,2]", spark_conf)
    spark.sparkContext.setLogLevel("OFF")
    encoded_batches = []

    def encode(batch):
        if len(encoded_batches) == 2 and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        encoded_batches.append(batch)
        return pa.array(
            [list(text.encode()) for text in batch.to_pylist()], pa.list_(pa.int32())
        )

    with spark:
        write_token_files(documents(spark, enumerate(texts)), folder, encode, 0)
        manifest_count = spark.read.parquet(f"{folder}/manifest").count()
        return (
            sorted(map(tuple, read_token_files(spark, folder).collect())),
            manifest_count,
        )


def test_token_files_are_complete_after_worker_failures(tmp_path):
    texts = [generate_text(20, seed) for seed in range(100)]
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        actual, manifest_count = pool.submit(
            round_trip_with_dying_workers, texts, str(tmp_path)
        ).result()
    ids = [[*text.encode(), 0] for text in texts]
    assert actual == list(zip(range(100), accumulate(map(len, ids), initial=0), ids))
    assert (manifest_count, len(list(tmp_path.glob("*.pfor")))) == (2, 4)
