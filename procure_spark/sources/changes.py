"""Sources for incremental extraction: the database, a Parquet dataset or other Spark tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from procure_spark.domains import Domain
from procure_spark.operators.ordered import number_rows
from procure_spark.session import shuffle_partitions
from procure_spark.sources.ledger import CURSOR_ORDER, Cursor, row_cursor

# Maximum number of cursor keys that a single task merges to find a page's upper bound.
MAX_MERGED_KEYS = 5_000_000


class ChangeSource(Protocol):
    """A source that supports cursor-based incremental extraction."""

    def rows_after(
        self, domain: Domain, cursor: Cursor, row_limit: int | None = None
    ) -> DataFrame:
        """Return the first ``row_limit`` full rows after ``cursor`` (all if None), in any order."""


@dataclass(frozen=True)
class SparkTables:
    """A change source backed by DataFrames, such as replica tables in the catalog."""

    tables: Mapping[Domain, DataFrame]

    def rows_after(
        self, domain: Domain, cursor: Cursor, row_limit: int | None = None
    ) -> DataFrame:
        return page_after(self.tables[domain], cursor, row_limit, domain.cursor_order)


def page_after(
    df: DataFrame,
    cursor: Cursor,
    row_limit: int | None = None,
    order: Sequence[str] = CURSOR_ORDER,
) -> DataFrame:
    """Implement ``ChangeSource.rows_after`` for a DataFrame using keyset pagination.

    The page's upper bound is computed from the two cursor columns alone, using a top-N merge for
    small pages and a distributed sort otherwise. Both bounds are then pushed down to the scan,
    so a large backlog is neither read in full nor collected.
    """
    pending_df = df.filter(cursor.pending(order))
    if row_limit is None:
        return pending_df
    keys_df = pending_df.select(*order)
    num_partitions = shuffle_partitions(df.sparkSession)
    if num_partitions * row_limit <= MAX_MERGED_KEYS:
        page_keys_df = keys_df.coalesce(num_partitions).orderBy(*order).limit(row_limit)
    else:
        page_keys_df = number_rows(keys_df, order, "_place").filter(
            col("_place") <= row_limit
        )
    [(upper_bound,)] = page_keys_df.agg(F.max(row_cursor(order))).collect()
    return pending_df.filter(~Cursor(*(upper_bound or cursor)).pending(order))
