"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    struct,
    transform,
    when,
    xxhash64,
)

from procure_spark.session import materialize

MAX_BROADCAST_ROWS = 1_000_000


def document_key() -> Column:
    """Build a join key from the id and text hash, so null and duplicate ids join correctly."""
    return struct("doc_id", xxhash64("text").alias("digest"))


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``key`` and the full ``row`` as a struct, avoiding collisions with helper columns."""
    return docs.select(document_key().alias("key"), struct("*").alias("row"))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if a lambda references it."""
    return transform(array(value), func)[0]


def lookup_side(rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialise a narrow DataFrame for a join; broadcast it if it has at most ``max_rows`` rows."""
    materialized = materialize(rows)
    return broadcast(materialized) if materialized.count() <= max_rows else materialized


def with_interval_group(
    rows: DataFrame, output_col: str, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Add a group id shared by half-open intervals that overlap or touch, even transitively."""
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_start = when(
        prev_max_end.isNull() | (col(start_col) > prev_max_end), col(start_col)
    )
    return rows.withColumn(output_col, group_start).withColumn(
        output_col, F.max(output_col).over(window)
    )
