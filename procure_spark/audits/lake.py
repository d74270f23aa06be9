"""Reconcile the lake against the source tables and the cursor ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, struct, when

from procure_spark.domains import Domain
from procure_spark.functions.rows import fingerprint
from procure_spark.functions.times import EPOCH, timestamp_literal
from procure_spark.operators.conform import Feeds, union_feeds
from procure_spark.operators.survivors import RECENCY_ORDER, get_latest_records
from procure_spark.session import create_local_dataframe
from procure_spark.sources.ledger import INITIAL_CURSOR, get_latest_cursors, row_cursor


def backlog_status(source_feeds: Feeds, ledger: DataFrame, row_limit: int) -> DataFrame:
    """Report each feed's cursor, its pending backlog and the number of rows no cursor can reach."""
    cursors = get_latest_cursors(ledger, source_feeds)
    cursors_df = create_local_dataframe(
        ledger.sparkSession,
        [(domain.name, *cursor) for domain, cursor in cursors.items()],
        "domain string, last_ts timestamp_ntz, last_id bigint",
    )
    ledger_counts = ledger.groupBy("domain").agg(count("*").alias("ledger_records"))

    def select_status_columns(domain: Domain) -> list[Column]:
        pending_cursor = when(cursors[domain].pending(), row_cursor())
        return [
            pending_cursor.alias("pending"),
            INITIAL_CURSOR.pending().alias("reachable"),
        ]

    backlog = (
        union_feeds(source_feeds, select_status_columns)
        .groupBy("domain")
        .agg(
            count("pending").alias("pending_rows"),
            F.max("pending")["last_ts"].alias("high_ts"),
            F.max("pending")["last_id"].alias("high_id"),
            ceil(count("pending") / row_limit).alias("runs_needed"),
            (count("*") - count_if("reachable")).alias("unreachable_rows"),
        )
    )
    count_columns = [
        "ledger_records",
        "pending_rows",
        "runs_needed",
        "unreachable_rows",
    ]
    return (
        cursors_df.join(ledger_counts, "domain", "left")
        .join(backlog, "domain", "left")
        .fillna(0, count_columns)
    )


def source_lake_diff(
    source_feeds: Feeds, histories: Feeds, ledger: DataFrame
) -> DataFrame:
    """Find ids whose source row differs from the latest lake record, and classify each difference.

    A row is ``'deleted'`` at the source; ``'unreachable'`` by any cursor; ``'pending'`` for a later
    extract; ``'missed'`` although the cursor has passed it; or ``'edited'`` without a timestamp
    change. Only ids, timestamps and row hashes are shuffled.
    """
    cursors = get_latest_cursors(ledger, source_feeds)

    def select_source_columns(domain: Domain) -> list[Column | str]:
        return [
            "id",
            col("last_updated").alias("source_updated"),
            fingerprint(domain.columns).alias("source_values"),
            cursors[domain].pending().alias("pending"),
        ]

    def select_lake_columns(domain: Domain) -> list[Column | str]:
        return ["id", *RECENCY_ORDER, fingerprint(domain.columns).alias("lake_values")]

    join_keys = ["domain", "id"]
    lake_df = get_latest_records(union_feeds(histories, select_lake_columns), join_keys)
    source_ts = col("source_updated")
    lake_ts = col("last_updated")
    finding = (
        when(col("source_values").isNull(), "deleted")
        .when(
            source_ts.isNull() | (source_ts < timestamp_literal(EPOCH)), "unreachable"
        )
        .when(col("pending"), "pending")
        .when(~source_ts.eqNullSafe(lake_ts), "missed")
        .otherwise("edited")
    )
    return (
        union_feeds(source_feeds, select_source_columns)
        .join(lake_df, join_keys, "full")
        .filter("source_values IS DISTINCT FROM lake_values")
        .select(
            *join_keys,
            finding.alias("finding"),
            source_ts,
            lake_ts.alias("lake_updated"),
        )
    )


def find_ledger_discrepancies(histories: Feeds, ledger: DataFrame) -> DataFrame:
    """Flag batches as ``'unrecorded'``, ``'lost'`` or a ``'mismatch'`` with their ledger entry."""
    batch_keys = ["domain", "batch_path"]
    history_df = union_feeds(
        histories, lambda _: ["batch_path", "id", "last_updated"]
    ).distinct()
    landed_batches = history_df.groupBy(*batch_keys).agg(
        count("*").alias("landed_count"),
        F.max(row_cursor())["last_ts"].alias("landed_ts"),
        F.max(row_cursor())["last_id"].alias("landed_id"),
    )
    ledger_batches = (
        ledger.filter(col("domain").isin([domain.name for domain in histories]))
        .groupBy(*batch_keys)
        .agg(F.max(struct("last_ts", "last_id", "record_count")).alias("record"))
    )
    finding = (
        when(col("record").isNull(), "unrecorded")
        .when(col("landed_count").isNull(), "lost")
        .when(
            col("record") != struct("landed_ts", "landed_id", "landed_count"),
            "mismatch",
        )
    )
    batches = ledger_batches.join(landed_batches, batch_keys, "full").select(
        *batch_keys,
        finding.alias("finding"),
        "record.record_count",
        "record.last_ts",
        "record.last_id",
        "landed_count",
        "landed_ts",
        "landed_id",
    )
    return batches.filter("finding IS NOT NULL").fillna({"landed_count": 0})
