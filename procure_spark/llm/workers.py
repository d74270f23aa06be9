"""Python worker setup: library distribution, Arrow batch size limits and shared storage."""

from __future__ import annotations

import posixpath
import zipfile
from collections.abc import Callable
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from procure_spark.session import shared_folder, unique_name
from procure_spark.sources.files import FileStore

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the session's Python workers and limit their Arrow batch size.

    Each worker then holds about ``BATCH_BYTES`` of input, or one row if that is larger. A batch
    size already configured on the session is not overridden.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    _ship_library(spark.sparkContext, folder_uri(spark, shared_folder(spark)))


def batch_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that is evaluated once, however often its result is referenced.

    The UDF is marked nondeterministic because Spark would otherwise inline it into every filter
    and expression that reads its result.
    """
    return arrow_udf(func, return_type).asNondeterministic()


@cache
def _ship_library(sc: SparkContext, folder: str) -> None:
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return  # Already running from an archive that was submitted with the application.
    uri = f"{folder}/{unique_name('library')}.zip"
    with create_file(uri) as stream, zipfile.ZipFile(stream, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    sc.addPyFile(uri)


def folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI, which resolves identically on every node."""
    store = FileStore(spark, folder)
    return store.uri(store.root)


def new_shared_folder(spark: SparkSession, purpose: str) -> str:
    """Return a folder path that is unique to this run and accessible to all executors."""
    return f"{shared_folder(spark)}/{unique_name(purpose)}"


def create_file(uri: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(uri)
    fs.create_dir(posixpath.dirname(path))
    return fs.open_output_stream(path, compression=None)


def open_file(uri: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
