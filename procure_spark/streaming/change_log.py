"""Deduplicate an at-least-once feed into a change log with exactly one row per version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from procure_spark.domains import Domain
from procure_spark.operators.survivors import deduplicate_versions
from procure_spark.sources.lake import Lake
from procure_spark.sources.silver import (
    PARTITION_COLUMNS,
    in_partitions,
    collect_partitions,
    silver_schema,
    with_partitions,
)
from procure_spark.sources.tables import LakeTable
from procure_spark.streaming.batches import start_batch_query


def start_change_log(
    lake: Lake, domain: Domain, exports: DataFrame, available_now: bool = True
) -> StreamingQuery:
    """Start a query that appends each unseen ``(id, last_updated)`` to the domain's change log.

    Deduplication uses an anti join against the log itself, avoiding an unbounded state store.
    A version's timestamp determines its partition, so each micro-batch only reads keys from the
    partitions it affects.
    """
    log_table = _change_log_table(lake, domain)

    def append_new_versions(batch_df: DataFrame, batch_key: str) -> None:
        versions = with_partitions(deduplicate_versions(batch_df))
        if log_table.generation() is not None:
            partition_filter = in_partitions(
                collect_partitions(with_partitions(batch_df))
            )
            existing_versions = read_change_log(lake, domain).filter(partition_filter)
            versions = versions.join(existing_versions, ["id", "last_updated"], "anti")
        log_table.append(versions, load_id=batch_key)

    return start_batch_query(
        exports, lake, log_table.name, append_new_versions, available_now
    )


def read_change_log(lake: Lake, domain: Domain) -> DataFrame:
    return _change_log_table(lake, domain).read(if_absent=silver_schema(domain))


def _change_log_table(lake: Lake, domain: Domain) -> LakeTable:
    return lake.table(f"{domain.silver_table}_versions", PARTITION_COLUMNS)
