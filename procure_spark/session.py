"""Session setup, shared scratch storage and ``SparkSession`` utilities."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
FILE_CACHE_SETTING = "spark.sql.hive.filesourcePartitionFileCacheSize"
MAX_CONCURRENT_JOBS = 3

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Cached partition file listings would hide files appended by other sessions.
    FILE_CACHE_SETTING: "0",
    # Capturing the Python call site of every column costs more than query planning for a daily page.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SETTINGS_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with this library's defaults. Any other session also works."""
    builder = SparkSession.builder.appName("procure_spark")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="procure-spark-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def unique_name(prefix: str) -> str:
    """Generate a name that is unique across runs and valid for directories and catalog objects."""
    return f"{prefix}_{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so they survive executor loss.

    The upstream shuffle files are no longer needed, so Spark is configured to delete them
    immediately instead of waiting for the next garbage collection.
    """
    spark = rows.sparkSession
    shared_folder(spark)
    with _SETTINGS_LOCK:
        previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING, "false")
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        try:
            # Spark reads this setting when a DataFrame is created.
            df_with_cleanup = rows.select("*")
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
    return df_with_cleanup.checkpoint()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame, e.g. a run report, as a local relation to avoid Python workers."""
    if not rows:
        return spark.createDataFrame([], schema).limit(0)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = [pa.array(values) for values in zip(*rows)]
    return spark.createDataFrame(pa.table(columns, names=schema.names), schema)


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs for each item concurrently and return results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
