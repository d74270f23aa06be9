"""Audit the reconciliation view for join fan-out and orphan receipts without running its join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    when,
)

from procure_spark.domains import GRN, PUR
from procure_spark.functions.money import AMOUNT_TYPE
from procure_spark.functions.parsing import to_number
from procure_spark.operators.conform import ORDER_KEY, with_order_key
from procure_spark.operators.skew import HotKeys, lookup


def key_fanout(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Report joined rows, dropped values and double-counted amounts per duplicate order key."""
    duplicate_keys = (
        with_order_key(orders, PUR)
        .dropna(subset=ORDER_KEY)
        .groupBy(*ORDER_KEY)
        .agg(
            count("*").alias("order_lines"),
            count_distinct("order_number", "item_code").alias("spellings"),
        )
        .filter("order_lines > 1")
    )
    receipt_totals = (
        with_order_key(receipts, GRN)
        .groupBy(*ORDER_KEY)
        .agg(
            count("*").alias("receipt_lines"),
            F.sum(to_number("net_amount")).alias("amount"),
        )
    )
    order_lines = col("order_lines")
    receipt_lines = coalesce("receipt_lines", lit(0))
    repeated_amount = (order_lines - 1) * coalesce("amount", lit(0))
    return duplicate_keys.join(receipt_totals, list(ORDER_KEY), "left").select(
        col("order_key").alias("order_number"),
        col("item_key").alias("item_code"),
        order_lines,
        receipt_lines.alias("receipt_lines"),
        (order_lines * greatest(receipt_lines, lit(1))).alias("joined_rows"),
        (order_lines - col("spellings")).alias("lines_losing_value"),
        repeated_amount.cast(AMOUNT_TYPE).alias("repeated_amount"),
    )


def find_orphan_receipts(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return receipts with no matching order line, with the order key columns added."""
    order_keys = with_order_key(orders, PUR).select(*ORDER_KEY).distinct()
    return lookup(with_order_key(receipts, GRN), order_keys, ORDER_KEY, "anti")


def explain_orphans(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Classify each orphan receipt as ``no_key``, ``unknown_order`` or ``item_not_on_order``."""
    known_orders = (
        with_order_key(orders, PUR)
        .select("order_key", lit(True).alias("known"))
        .distinct()
    )
    hot_keys = HotKeys.find(with_order_key(receipts, GRN), ["order_key"])
    reason = (
        when(col("order_key").isNull() | col("item_key").isNull(), "no_key")
        .when(col("known"), "item_not_on_order")
        .otherwise("unknown_order")
    )
    orphans = lookup(
        find_orphan_receipts(orders, receipts),
        known_orders,
        ["order_key"],
        hot=hot_keys,
    )
    return orphans.select(*receipts.columns, reason.alias("reason"))
