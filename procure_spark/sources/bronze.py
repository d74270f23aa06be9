"""Bronze layer: CSV files with headers, in the dialect described in ``functions.csv_text``."""

from __future__ import annotations

import csv
import io
import posixpath
import re
import string
import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    regexp_replace,
    replace,
    sort_array,
    unix_micros,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from procure_spark.domains import Domain
from procure_spark.sources.files import NO_SUCCESS_MARKER
from procure_spark.sources.lake import Lake

Header = tuple[str, ...]

# Multiline CSV files are not splittable, so cap each file at a size one task can process.
MAX_RECORDS_PER_FILE = 100_000

_CSV_DIALECT = {"header": True, "escape": '"', "lineSep": "\n"}
_WRITE_OPTIONS = {
    **_CSV_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "maxRecordsPerFile": MAX_RECORDS_PER_FILE,
}
_READ_OPTIONS = {
    **_CSV_DIALECT,
    "multiLine": True,
    "recursiveFileLookup": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    # Use a null sentinel that cannot occur in database text; otherwise Spark reads "" as null too.
    "nullValue": "\0null\0",
}
_PERMISSIVE_READ_OPTIONS = {
    **_READ_OPTIONS,
    "enforceSchema": True,
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "ragged",
    # With column pruning, the parser cannot detect records with the wrong number of fields.
    "columnPruning": False,
}
_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Spark ignores files whose names start with "_" or "." or end in "._COPYING_". Archived files are
# restored with that character percent-encoded, along with any "%" that looks like such an escape.
_ESCAPE_PATTERN = r"(?<![^/])[_.]|\.(?=_COPYING_(?:/|\Z))|%(?=5F|2E|25)"
_ESCAPES = {"%5F": "_", "%2E": ".", "%25": "%"}
_MARKER_FILE_SUFFIXES = ("/_SUCCESS", ".crc")


def write_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` to a new folder as CSV with headers, so that every value round-trips."""
    df.write.options(**_WRITE_OPTIONS, **NO_SUCCESS_MARKER).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType | None) -> DataFrame:
    """Read well-formed CSV files that share a header. Without a schema, all columns are strings.

    The read fails on a malformed record or a header that does not match the schema. For
    externally written folders, use ``group_files_by_header`` and ``read_records``.
    """
    return spark.read.options(**_READ_OPTIONS).csv(folder, schema)


def list_landed_files(
    lake: Lake, domain: Domain, reader: DataFrameReader | DataStreamReader
) -> DataFrame:
    """Recursively list the ``path`` and ``uri`` of the domain's files without opening them.

    Raises if the folder contains hidden files or folders that Spark would silently skip.
    """
    folder = lake.path("bronze", domain.name)
    hidden = [
        p
        for p in lake.files.find(folder, "[_.]*")
        if not p.endswith(_MARKER_FILE_SUFFIXES)
    ]
    if hidden:
        raise ValueError(
            f"cannot load {len(hidden)} hidden names such as {hidden[0]}; rename them"
        )
    listing_reader = reader.format("binaryFile").schema(_LISTING_SCHEMA)
    files_df = listing_reader.load(folder, recursiveFileLookup=True)
    return files_df.select("path", col("_metadata.file_path").alias("uri"))


def group_files_by_header(files_df: DataFrame) -> dict[Header, list[str]]:
    """Group the paths from ``list_landed_files`` by header, skipping files with no records.

    Spark maps columns by position across all files in a CSV scan, so each distinct header needs
    a separate scan. The executors read only the start of each file.
    """

    def read_header(uri: str) -> list[str] | None:
        ascii_uri = quote(uri.replace("s3a://", "s3://", 1), safe=string.punctuation)
        fs, path = FileSystem.from_uri(ascii_uri)
        with io.TextIOWrapper(
            fs.open_input_stream(path), "utf-8-sig", "replace", ""
        ) as stream:
            header = next(filter(None, csv.reader(stream)), None)
            return header if stream.read(1) else None

    def read_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            headers = pa.array(
                map(read_header, batch["uri"].to_pylist()), pa.list_(pa.string())
            )
            yield pa.record_batch({"header": headers, "path": batch["path"]})

    headers_df = files_df.mapInArrow(
        read_headers, "header array<string>, path string"
    ).dropna()
    grouped_df = headers_df.groupBy("header").agg(sort_array(collect_list("path")))
    return {tuple(header): paths for header, paths in sorted(grouped_df.collect())}


def read_records(lake: Lake, header: Header, paths: Sequence[str]) -> DataFrame:
    """Read raw records from files that share a header, using Spark's CSV reader.

    ``field_0``, ``field_1``, ... are strings. ``ragged`` holds the raw record if its field count
    is wrong. ``uri`` is the source file, and ``landed_at`` is its modification time in UTC.
    """
    fields = [f"field_{index}" for index in range(len(header))]
    schema = ", ".join(f"{name} string" for name in [*fields, "ragged"])
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    records_df = lake.spark.read.options(**_PERMISSIVE_READ_OPTIONS).csv(
        escaped_paths, schema
    )
    landed_at = _to_utc(col("_metadata.file_modification_time")).alias("landed_at")
    return records_df.select("*", col("_metadata.file_path").alias("uri"), landed_at)


def bronze_path(lake: Lake, uri: Column | str) -> Column:
    """Return a landed file's unescaped path, relative to the bronze folder."""
    depth = urlsplit(lake.files.uri(lake.path("bronze"))).path.count("/")
    encoded = regexp_replace(uri, f"^[^/]*+(//[^/]*+)?(/[^/]++){{{depth}}}/", "")
    path = url_decode(replace(encoded, lit("+"), lit("%2B")))
    for code, character in _ESCAPES.items():
        path = replace(path, lit(code), lit(character))
    return path


def _to_utc(timestamp: Column) -> Column:
    since_epoch = unix_micros(timestamp) * expr("INTERVAL '0.000001' SECOND")
    return lit("1970-01-01").cast("timestamp_ntz") + since_epoch


def restore_files(lake: Lake, archive_df: DataFrame) -> int:
    """Restore a ``(file_path, csv_text)`` archive to bronze; return the number of files written.

    Files are written on the executors. Each is staged and renamed once complete, and existing
    files are skipped, so tasks are safe to retry.
    """
    lake_uri = lake.files.uri(lake.path()).replace("s3a://", "s3://", 1)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(lake_uri)
        file_count = 0
        for batch in batches:
            for file_path, text in zip(
                batch["file_path"].to_pylist(), batch["csv_text"]
            ):
                if ".." in file_path.split("/"):
                    raise ValueError(f"{file_path!r} may lie outside the bronze folder")
                escaped = re.sub(
                    _ESCAPE_PATTERN, lambda match: f"%{ord(match[0]):02X}", file_path
                )
                staged = f"{root}/_staging/{uuid.uuid4().hex}"
                target = f"{root}/bronze/{escaped}"
                if fs.get_file_info(target).is_file:
                    continue
                for path in (staged, target):
                    fs.create_dir(posixpath.dirname(path))
                with fs.open_output_stream(staged, compression=None) as stream:
                    stream.write(text.as_buffer())
                fs.move(staged, target)
                file_count += 1
        yield pa.record_batch({"files": [file_count]})

    counts_df = archive_df.select("file_path", "csv_text").mapInArrow(
        write_files, "files bigint"
    )
    return counts_df.agg(F.sum("files")).first()[0] or 0
