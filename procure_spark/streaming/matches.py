"""Incrementally join the receipt and order streams, regardless of which side lands first.

Spark's state store identifies lines that are new for their join key. These are matched against
the other side's buffered lines with a salted join; a stream-stream join would put all receipts of
a blanket order in one partition. The buffer (the waiting lines table) is partitioned by side and
``order_bucket``, so a micro-batch reads only the buckets for its own keys, and a new receipt never
triggers a scan of earlier receipts for the same order. Each pair is written once.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    current_timestamp,
    greatest,
    least,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from procure_spark.domains import GRN, PUR, Domain
from procure_spark.operators.conform import (
    ORDER_KEY,
    order_bucket,
    union_feeds,
    with_filled_order_key,
)
from procure_spark.operators.skew import HotKeys, lookup, join_many_to_many
from procure_spark.sources.catalog import Partition
from procure_spark.sources.lake import Lake
from procure_spark.sources.tables import LakeTable
from procure_spark.streaming.batches import start_update_query, is_first_batch

MATCHES_TABLE = "order_receipt_matches"

_PARTITION_COLUMNS = ("side", "bucket")
# The ``side`` value for the rare rows that correct an existing line to an earlier landing time.
_REVISED = "revised"
_SEEN_LINES_SCHEMA = (
    "domain string, id bigint, order_key string, item_key string, landed_at timestamp_ntz, "
    "batch_key string, side string, bucket string"
)
_MATCHES_SCHEMA = (
    "order_key string, item_key string, pur_id bigint, pur_landed_at timestamp_ntz, "
    "grn_id bigint, grn_landed_at timestamp_ntz"
)


def start_matching(
    lake: Lake, orders: DataFrame, receipts: DataFrame, available_now: bool = True
) -> StreamingQuery:
    """Start a query that appends new matches to a table; read them with ``read_matches``."""
    matches_table = lake.table(MATCHES_TABLE)
    buffer_table = get_waiting_lines_table(lake)

    def match_batch(batch_df: DataFrame, batch_key: str) -> None:
        batch_df = batch_df.withColumn("batch_key", lit(batch_key))
        if is_first_batch(batch_key):
            matches_table.replace(_find_new_matches(batch_df, batch_df.limit(0)))
            buffer_table.replace(batch_df)
            return
        batch_partitions = {
            tuple(row)
            for row in batch_df.select(*_PARTITION_COLUMNS).distinct().collect()
        }
        opposite_side = {PUR.name: GRN.name, GRN.name: PUR.name}
        opposite_partitions = {
            (opposite_side[side], bucket)
            for side, bucket in batch_partitions
            if side in opposite_side
        }
        buffered_lines = _read(buffer_table, opposite_partitions).filter(
            col("batch_key") != batch_key
        )
        matches_table.append(
            _find_new_matches(batch_df, buffered_lines), load_id=batch_key
        )
        buffer_table.append(batch_df, load_id=batch_key)
        if fragmented_partitions := buffer_table.fragmented(batch_partitions):
            buffer_table.replace(
                _read(buffer_table, fragmented_partitions), only=fragmented_partitions
            )

    keyed_feeds = {
        PUR: with_filled_order_key(orders, PUR),
        GRN: with_filled_order_key(receipts, GRN),
    }
    lines = union_feeds(keyed_feeds, lambda _: ["id", *ORDER_KEY, "landed_at"])
    return start_update_query(
        _find_new_lines(lines), lake, matches_table.name, match_batch, available_now
    )


def read_matches(lake: Lake) -> DataFrame:
    """Return one row per pair, with the time both sides had landed and which landed first."""
    pairs = lake.table(MATCHES_TABLE).read(if_absent=_MATCHES_SCHEMA)
    buffer_table = get_waiting_lines_table(lake)
    if revision_partitions := [
        partition for partition in buffer_table.partitions() if partition[0] == _REVISED
    ]:
        for domain in (PUR, GRN):
            revisions = _select_domain_lines(
                _read(buffer_table, revision_partitions), domain
            )
            *join_keys, landed_at_col = revisions.columns
            earliest_landings = revisions.groupBy(*join_keys).agg(
                F.min(landed_at_col).alias("earliest")
            )
            pairs = lookup(pairs, earliest_landings, join_keys)
            pairs = pairs.withColumn(
                landed_at_col, least(landed_at_col, "earliest")
            ).drop("earliest")
    return pairs.select(
        "pur_id",
        "grn_id",
        col("order_key").alias("order_number"),
        col("item_key").alias("item_code"),
        greatest("pur_landed_at", "grn_landed_at").alias("matched_at"),
        (col("grn_landed_at") < col("pur_landed_at")).alias("receipt_first"),
    )


def get_waiting_lines_table(lake: Lake) -> LakeTable:
    return lake.table(f"{MATCHES_TABLE}_waiting", _PARTITION_COLUMNS)


def _find_new_lines(lines: DataFrame) -> DataFrame:
    """Return a micro-batch's lines that are new for their join key or have an earlier landing time.

    In a stream, ``current_timestamp`` identifies the micro-batch and is stable across retries.
    """
    grouped_lines = lines.withColumn("batch", current_timestamp()).groupBy(
        "domain", "id", *ORDER_KEY
    )
    earliest_landings = grouped_lines.agg(
        F.min(struct("landed_at", "batch")).alias("first"),
        (F.min("batch") == F.max("batch")).alias("is_new"),
    )
    return earliest_landings.filter(col("first.batch") == current_timestamp()).select(
        "domain",
        "id",
        *ORDER_KEY,
        "first.landed_at",
        when(col("is_new"), col("domain")).otherwise(_REVISED).alias("side"),
        order_bucket().alias("bucket"),
    )


def _find_new_matches(batch_df: DataFrame, buffered_lines: DataFrame) -> DataFrame:
    """Return the order-receipt pairs in which at least one line is new."""
    new_lines = batch_df.filter(col("side") != _REVISED)
    all_lines = new_lines.unionByName(buffered_lines)
    hot_keys = HotKeys.find_in_both(
        _select_domain_lines(all_lines, PUR),
        _select_domain_lines(all_lines, GRN),
        ORDER_KEY,
    )
    new_order_matches = join_many_to_many(
        _select_domain_lines(new_lines, PUR),
        _select_domain_lines(all_lines, GRN),
        ORDER_KEY,
        *hot_keys,
    )
    new_receipt_matches = join_many_to_many(
        _select_domain_lines(buffered_lines, PUR),
        _select_domain_lines(new_lines, GRN),
        ORDER_KEY,
        *hot_keys,
    )
    return new_order_matches.unionByName(new_receipt_matches).hint("rebalance")


def _read(buffer_table: LakeTable, partitions: Collection[Partition]) -> DataFrame:
    partition_filter = concat_ws("/", *_PARTITION_COLUMNS).isin(
        ["/".join(values) for values in partitions]
    )
    return buffer_table.read(if_absent=_SEEN_LINES_SCHEMA).filter(partition_filter)


def _select_domain_lines(lines: DataFrame, domain: Domain) -> DataFrame:
    return lines.filter(col("domain") == domain.name).select(
        *ORDER_KEY,
        col("id").alias(f"{domain.silver_table}_id"),
        col("landed_at").alias(f"{domain.silver_table}_landed_at"),
    )
