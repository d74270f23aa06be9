"""Incremental refresh of the materialized reconciliation of latest versions.

A companion table holds the latest version of each id, projected to the required columns.
Both tables are partitioned by ``order_bucket``. A refresh recomputes only the old and new join
keys of upserted lines, and overwrites only the partitions containing those keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
)

from procure_spark.domains import GRN, PUR, Domain
from procure_spark.gold.reconciliation import attribute_once
from procure_spark.operators.conform import (
    ORDER_KEY,
    conformed_columns,
    order_bucket,
    union_feeds,
    with_order_key,
)
from procure_spark.operators.skew import lookup_stored
from procure_spark.operators.survivors import RECENCY_ORDER, get_latest_records
from procure_spark.session import materialize, create_local_dataframe
from procure_spark.sources.lake import Lake
from procure_spark.sources.tables import Journal, LakeTable

RECONCILIATION_TABLE = "reconciliation_current"

_LINE_KEY = ["domain", "id"]
_VALUE_COLUMNS = ["pur_order_value", "grn_date", "grn_net_amount"]
_CHANGES_SCHEMA = (
    "pur_id bigint, grn_id bigint, change string, pur_order_value string, "
    "grn_date timestamp_ntz, grn_net_amount string"
)


def get_reconciliation_table(lake: Lake) -> LakeTable:
    return lake.table(RECONCILIATION_TABLE, ["bucket"])


def get_change_feed(lake: Lake) -> Journal:
    """Return the change feed, tagged by ``refresh_no``. Retries may append duplicates."""
    return lake.journal(
        f"{RECONCILIATION_TABLE}_changes", f"{_CHANGES_SCHEMA}, refresh_no int"
    )


def store_reconciliation(
    lake: Lake, orders: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Rebuild both tables from export histories; return the stored reconciliation."""
    lines = _get_lines_table(lake).replace(_get_latest_lines(orders, receipts))
    return get_reconciliation_table(lake).replace(_reconcile_lines(lines))


def refresh_reconciliation(
    lake: Lake, orders: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Upsert newly landed lines; return the ``'added'``, ``'removed'`` and ``'changed'`` rows.

    Change records carry the new values, or the old values for removed rows. Duplicates and stale
    versions are ignored. The lines table is written last, so a retry after a failure detects the
    same upserts and completes the refresh.
    """
    lines_table = _get_lines_table(lake)
    reconciliation_table = get_reconciliation_table(lake)
    upserts = materialize(
        _find_upserts(_get_latest_lines(orders, receipts), lines_table.read())
    )
    key_buckets = upserts.select(inline(array_compact(array(_place(), "left_place"))))
    affected_keys = materialize(key_buckets.distinct())
    buckets = [
        bucket for (bucket,) in affected_keys.select("bucket").distinct().collect()
    ]
    if not buckets:
        return create_local_dataframe(lake.spark, [], _CHANGES_SCHEMA)

    def read_affected_buckets(table: LakeTable) -> DataFrame:
        return table.read().filter(col("bucket").isin(buckets))

    def join_affected_keys(df: DataFrame, how: str) -> DataFrame:
        return lookup_stored(df, affected_keys.select("key"), ["key"], how)

    lines = (
        read_affected_buckets(lines_table)
        .join(upserts, _LINE_KEY, "anti")
        .unionByName(upserts.drop("left_place"))
    )
    reconciled = materialize(
        _reconcile_lines(materialize(join_affected_keys(lines, "semi")))
    )
    changes = materialize(
        _diff_reconciliations(
            join_affected_keys(read_affected_buckets(reconciliation_table), "semi"),
            reconciled,
        )
    )

    get_change_feed(lake).append(
        changes.withColumn("refresh_no", lit(reconciliation_table.generation() + 1))
    )
    partitions = {(bucket,) for bucket in buckets}
    unaffected = join_affected_keys(read_affected_buckets(reconciliation_table), "anti")
    reconciliation_table.replace(unaffected.unionByName(reconciled), only=partitions)
    lines_table.replace(lines, only=partitions)
    return changes


def _get_lines_table(lake: Lake) -> LakeTable:
    return lake.table(f"{RECONCILIATION_TABLE}_lines", ["bucket"])


def _with_key_and_bucket(df: DataFrame) -> DataFrame:
    """Pack the order key into a struct for null-safe joins and add its partition bucket."""
    bucketed = df.withColumns({"key": struct(*ORDER_KEY), "bucket": order_bucket()})
    return bucketed.drop(*ORDER_KEY)


def _place() -> Column:
    return struct("key", "bucket")


def _get_latest_lines(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    def get_columns(domain: Domain) -> list[Column | str]:
        conformed_names = ["order_number", "item_code", "business_date", "amount"]
        return ["id", *RECENCY_ORDER, *conformed_columns(domain, conformed_names)]

    lines = get_latest_records(
        union_feeds({PUR: orders, GRN: receipts}, get_columns), _LINE_KEY
    )
    return _with_key_and_bucket(with_order_key(lines, PUR))


def _find_upserts(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return new or updated lines, with the superseded key and bucket in ``left_place``."""
    existing_versions = existing.select(
        *_LINE_KEY, struct(*RECENCY_ORDER).alias("known"), _place().alias("left_place")
    )
    is_newer = col("known").isNull() | (struct(*RECENCY_ORDER) > col("known"))
    return (
        incoming.join(existing_versions, _LINE_KEY, "left")
        .filter(is_newer)
        .drop("known")
    )


def _reconcile_lines(lines: DataFrame) -> DataFrame:
    def select_domain(domain: Domain) -> DataFrame:
        conformed_names = ["id", "order_number", "item_code", "business_date", "amount"]
        domain_lines = lines.filter(col("domain") == domain.name).select(
            *conformed_names
        )
        return domain_lines.toDF(*map(domain.name_of, conformed_names))

    reconciled = attribute_once(select_domain(PUR), select_domain(GRN), "order_item")
    renamed = reconciled.withColumnsRenamed(
        {"id": "pur_id", "net_amount": "grn_net_amount"}
    )
    return _with_key_and_bucket(
        renamed.select("pur_id", "grn_id", *_VALUE_COLUMNS, *ORDER_KEY)
    )


def _diff_reconciliations(before: DataFrame, after: DataFrame) -> DataFrame:
    def to_key_value(df: DataFrame, value_alias: str) -> DataFrame:
        return df.select(struct("pur_id", "grn_id"), struct(*_VALUE_COLUMNS)).toDF(
            "pair", value_alias
        )

    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    joined = to_key_value(before, "old").join(
        to_key_value(after, "new"), "pair", "full"
    )
    return (
        joined.filter(~old.eqNullSafe(new))
        .withColumn("shown", coalesce(new, old))
        .select("pair.*", change_type.alias("change"), "shown.*")
    )
