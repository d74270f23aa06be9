"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from procure_spark.domains import Domain
from procure_spark.session import create_local_dataframe
from procure_spark.sources.lake import Lake
from procure_spark.sources.silver import history_schema


def get_dataset_path(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def records(folder: str, table: str) -> list[dict]:
    """Read a Parquet table as dicts, for pure-Python reference implementations of jobs."""
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def number(text: str | None) -> Decimal | None:
    is_valid = text is not None and re.fullmatch(
        r" *-?[0-9]{1,12}(\.[0-9]{1,4})? *", text
    )
    return Decimal(text) if is_valid else None


def trim_spaces(text: str | None) -> str:
    return (text or "").strip(" ")


def list_data_files(lake: Lake, *parts: str) -> set[Path]:
    """Recursively list the data files under a directory of a local lake."""
    folder = Path(lake.path(*parts).removeprefix("file:"))
    return {
        path
        for path in folder.rglob("*")
        if path.is_file() and path.name[0] not in "._"
    }


def reset_progress(lake: Lake) -> None:
    """Archive all bookmarks and streaming checkpoints, as an operator might to reprocess files."""
    lake.files.move(lake.path("checkpoints"), lake.path("earlier_checkpoints"))


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_dataframe(
    spark: SparkSession, schema: StructType, columns: str, rows: Iterable[tuple]
) -> DataFrame:
    """Build a DataFrame from values for the space-separated ``columns``, leaving the rest null."""
    row_dicts = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    return create_local_dataframe(
        spark, [[row.get(name) for name in schema.names] for row in row_dicts], schema
    )


def lines(spark: SparkSession, domain: Domain, columns: str, *rows: tuple) -> DataFrame:
    return make_dataframe(spark, domain.schema, columns, rows)


def exports(
    spark: SparkSession, domain: Domain, columns: str, *rows: tuple
) -> DataFrame:
    return make_dataframe(spark, history_schema(domain), columns, rows)


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by their non-float values, nulls first."""

    def sort_key(row: Sequence) -> list:
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]

    return sorted((tuple(row) for row in rows), key=sort_key)


def collect_sorted_rows(df: DataFrame, columns: str = "*") -> list[tuple]:
    return sort_rows(df.select(*columns.split()).collect())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _values_match(actual: object, wanted: object) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-11)
    return actual == wanted


def reference_connected_components(edges: Iterable[tuple]) -> list[tuple]:
    """Return ``(node, smallest node in component, component size)`` for each node, using BFS."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    labels = {}
    for start in sorted(neighbours):
        if start in labels:
            continue
        members, frontier = set(), {start}
        while frontier:
            members |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - members
        labels.update(dict.fromkeys(members, (start, len(members))))
    return [(node, *label) for node, label in labels.items()]


def create_duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view over each Parquet table in the folder."""
    connection = duckdb.connect()
    for table in Path(folder).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.read_parquet(str(files)).create_view(table.stem)
    return connection


_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that column names, types and rows match the result of running ``sql`` in DuckDB."""
    expected = create_duckdb_connection(folder).sql(sql)
    types = [
        _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, types))
    assert_same_rows(df.collect(), expected.fetchall())
