"""Order fulfilment reports: quantities, lead times and open orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from procure_spark.domains import GRN, PUR
from procure_spark.functions.money import AMOUNT_TYPE, PRODUCT_TYPE, line_value, total
from procure_spark.functions.parsing import to_number
from procure_spark.functions.times import age_bucket, days_between
from procure_spark.operators.conform import (
    ORDER_KEY,
    with_filled_order_key,
    with_order_key,
)
from procure_spark.operators.quantiles import cumulative_histogram, percentile
from procure_spark.operators.skew import HotKeys, lookup


def compute_fulfilment_status(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Compare ordered and received quantities per order and item, aggregating before the join."""
    order_totals = (
        with_filled_order_key(orders, PUR)
        .groupBy(*ORDER_KEY)
        .agg(
            count("*").alias("order_lines"),
            total(to_number("order_quantity")).alias("ordered_qty"),
        )
    )
    receipt_totals = (
        with_filled_order_key(receipts, GRN)
        .groupBy(*ORDER_KEY)
        .agg(
            count("*").alias("receipt_lines"),
            total(to_number("challan_qty")).alias("received_qty"),
            F.min("grn_date").alias("first_receipt"),
            F.max("grn_date").alias("last_receipt"),
        )
    )
    status = (
        when(col("receipt_lines").isNull(), "unreceived")
        .when(col("received_qty") < col("ordered_qty"), "short")
        .when(col("received_qty") > col("ordered_qty"), "over")
        .otherwise("complete")
    )
    return order_totals.join(receipt_totals, list(ORDER_KEY), "left").select(
        col("order_key").alias("order_number"),
        col("item_key").alias("item_code"),
        "order_lines",
        "ordered_qty",
        coalesce("receipt_lines", lit(0)).alias("receipt_lines"),
        coalesce("received_qty", lit(0).cast(AMOUNT_TYPE)).alias("received_qty"),
        "first_receipt",
        "last_receipt",
        status.alias("status"),
    )


def find_balance_mismatches(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Find order items whose stated balance differs from the quantity due after receipts.

    The open order book relies on ``bal_qty``, but nothing keeps it consistent with the receipts.
    Keys with a null or unparseable quantity on either side cannot be validated and are excluded.
    """

    def strict_sum(col_name: str) -> Column:
        return when(
            count(to_number(col_name)) == count("*"), F.sum(to_number(col_name))
        )

    ordered = (
        with_filled_order_key(orders, PUR)
        .groupBy(*ORDER_KEY)
        .agg(
            strict_sum("order_quantity").alias("ordered"),
            strict_sum("bal_qty").alias("stated"),
        )
    )
    received = (
        with_filled_order_key(receipts, GRN)
        .groupBy(*ORDER_KEY)
        .agg(
            count("*").alias("receipt_lines"),
            strict_sum("challan_qty").alias("received"),
        )
    )
    received_qty = when(col("receipt_lines").isNull(), 0).otherwise(col("received"))
    shortfall = col("ordered") - received_qty
    due_qty = when(shortfall < 0, 0).otherwise(shortfall)
    return (
        ordered.join(received, list(ORDER_KEY), "left")
        .filter(due_qty != col("stated"))
        .select(
            col("order_key").alias("order_number"),
            col("item_key").alias("item_code"),
            col("ordered").cast(AMOUNT_TYPE).alias("ordered_qty"),
            received_qty.cast(AMOUNT_TYPE).alias("received_qty"),
            col("stated").cast(AMOUNT_TYPE).alias("stated_balance"),
            due_qty.cast(AMOUNT_TYPE).alias("due_qty"),
        )
    )


def with_lead_times(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Add ``first_receipt`` and ``lead_days`` to each order line; both are null if unreceived."""
    first_receipts = (
        with_filled_order_key(receipts, GRN)
        .groupBy(*ORDER_KEY)
        .agg(F.min("grn_date").alias("first_receipt"))
    )
    lines = lookup(with_order_key(orders, PUR), first_receipts, ORDER_KEY).drop(
        *ORDER_KEY
    )
    return lines.withColumn(
        "lead_days", days_between(col("order_date"), col("first_receipt"))
    )


def supplier_lead_times(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Compute each supplier's mean, median and p90 days from order to first receipt."""
    group_key = ("supplier_code",)
    valid_orders = with_filled_order_key(orders, PUR).dropna(
        subset=[*group_key, "order_date"]
    )
    lead_times = with_lead_times(
        valid_orders.select(
            "id", *group_key, "order_date", "order_number", "item_code"
        ),
        receipts,
    )
    # Each supplier's histogram has at most one row per day of lead time, so there are no hot keys.
    histogram = cumulative_histogram(
        lead_times,
        group_key,
        "lead_days",
        [count("*").alias("lines")],
        HotKeys.none(group_key),
    )
    received_lines = F.sum("frequency")
    total_days = F.sum(col("frequency") * col("lead_days"))
    return histogram.groupBy(*group_key).agg(
        F.sum("lines").alias("order_lines"),
        received_lines.alias("received_lines"),
        try_divide(total_days, received_lines).alias("mean_days"),
        percentile("lead_days", 50).alias("median_days"),
        percentile("lead_days", 90).alias("p90_days"),
    )


def open_order_ageing(orders: DataFrame, receipts: DataFrame, as_of: date) -> DataFrame:
    """Aggregate order lines with no receipt in the reconciliation by department and age bucket."""
    lines = with_order_key(orders, PUR).select(
        "id", *ORDER_KEY, "department", "order_date", "order_value", "exchange_rate"
    )
    receipt_keys = with_order_key(receipts, GRN).select(*ORDER_KEY).distinct()
    return (
        lookup(lines, receipt_keys, ORDER_KEY, "anti")
        .groupBy("department", age_bucket(col("order_date"), as_of).alias("bucket"))
        .agg(
            count("*").alias("line_count"),
            total(line_value(PUR), PRODUCT_TYPE).alias("open_value"),
            F.min("order_date").alias("oldest_order"),
        )
    )
