"""Cursors, and the ledger that tracks each feed's extraction progress.

A cursor is the ``(last_updated, id)`` of the last extracted row. It captures inserts and updates.
It misses deletes, rows with a null or pre-1970 timestamp, and rows that commit late with a
timestamp behind the cursor; ``audits.lake.source_lake_diff`` detects those.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from procure_spark.domains import Domain
from procure_spark.functions.times import EPOCH, timestamp_literal
from procure_spark.sources.lake import Lake
from procure_spark.sources.tables import Journal

CURSOR_ORDER = ("last_updated", "id")
LEDGER_SCHEMA = "domain string, last_ts timestamp_ntz, last_id bigint, batch_path string, record_count bigint"


class Cursor(NamedTuple):
    last_ts: datetime
    last_id: int

    def pending(self, order: Sequence[str] = CURSOR_ORDER) -> Column:
        """Return a predicate for rows strictly after the cursor; null if the timestamp is null.

        ``order`` names the timestamp and id columns. They are compared individually because
        Spark does not push struct comparisons down to the scan.
        """
        (row_ts, row_id), last_ts = map(col, order), timestamp_literal(self.last_ts)
        return (row_ts >= last_ts) & ((row_ts > last_ts) | (row_id > self.last_id))

    def literal(self) -> Column:
        last_id = lit(self.last_id).cast("bigint")
        return struct(
            timestamp_literal(self.last_ts).alias("last_ts"), last_id.alias("last_id")
        )


INITIAL_CURSOR = Cursor(EPOCH, 0)


def row_cursor(order: Sequence[str] = CURSOR_ORDER) -> Column:
    """Return each row's cursor as a struct. Its maximum is the high-water mark of a batch."""
    row_ts, row_id = map(col, order)
    return struct(row_ts.alias("last_ts"), row_id.alias("last_id"))


def cursor_ledger(lake: Lake) -> Journal:
    """Return the ledger, which keeps one record per landed batch even when timestamps tie."""
    return lake.journal("cursor_ledger", LEDGER_SCHEMA)


def get_latest_cursors(
    ledger_df: DataFrame, domains: Iterable[Domain]
) -> dict[Domain, Cursor]:
    """Return each domain's highest recorded cursor, or ``INITIAL_CURSOR`` if it has none."""
    by_name = {domain.name: domain for domain in domains}
    latest = dict(
        ledger_df.filter(col("domain").isin(*by_name))
        .groupBy("domain")
        .agg(F.max(struct("last_ts", "last_id")))
        .collect()
    )
    return {
        domain: Cursor(*latest.get(name, INITIAL_CURSOR))
        for name, domain in by_name.items()
    }
