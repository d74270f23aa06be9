"""Stock level and valuation reports. Items are keyed by trimmed item code."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    greatest,
    lag,
    least,
    lit,
    struct,
    trim,
    when,
)

from procure_spark.domains import GRN, ISSUE, Domain
from procure_spark.functions.money import (
    AMOUNT_TYPE,
    PRODUCT_TYPE,
    to_home_currency,
    total,
)
from procure_spark.functions.parsing import to_number
from procure_spark.functions.text import trim_to_null
from procure_spark.functions.times import age_bucket
from procure_spark.operators.asof import join_as_of
from procure_spark.operators.ordered import (
    group_sum,
    next_row,
    position,
    running_min,
    running_sum,
    scan_groups,
    scan_large_groups,
)
from procure_spark.operators.recurrence import with_recurrence
from procure_spark.operators.skew import HotKeys


def _stock_movements(receipts: DataFrame, issues: DataFrame) -> DataFrame:
    """Union receipts and issues with an item code and date. Only receipts have a ``home_rate``."""

    def get_columns(domain: Domain) -> list[Column | str]:
        return [
            trim("item_code").alias("item_code"),
            lit(domain is GRN).alias("is_receipt"),
            domain.column("business_date").alias("moved_at"),
            "id",
            to_number(domain.column("quantity")).alias("quantity"),
        ]

    inbound = receipts.select(*get_columns(GRN), _purchase_rate().alias("home_rate"))
    movements = inbound.unionByName(
        issues.select(*get_columns(ISSUE)), allowMissingColumns=True
    )
    return movements.filter("item_code != '' AND moved_at IS NOT NULL")


def _purchase_rate() -> Column:
    """Return the receipt rate in home currency; null unless rate and exchange rate are positive."""
    is_valid = (to_number("rate") > 0) & (to_number("exchange_rate") > 0)
    return when(is_valid, to_home_currency("rate"))


def _aggregate_by_item_day(movements: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per item and day, which bounds the row count of high-volume items."""
    is_receipt = col("is_receipt")
    quantity = col("quantity")
    return movements.groupBy(
        "item_code", col("moved_at").cast("date").alias("day")
    ).agg(
        total(when(is_receipt, quantity)).alias("received_qty"),
        total(when(~is_receipt, quantity)).alias("issued_qty"),
        *aggregates,
    )


def compute_daily_balances(receipts: DataFrame, issues: DataFrame) -> DataFrame:
    """Compute each item's daily movements and running balance, which can be negative."""
    daily = _aggregate_by_item_day(
        _stock_movements(receipts, issues).filter("quantity IS NOT NULL")
    )
    window = Window.partitionBy("item_code").orderBy("day")
    return daily.withColumns(
        {
            "balance": F.sum(col("received_qty") - col("issued_qty")).over(window),
            "idle_days": datediff("day", lag("day").over(window)),
        }
    )


def compute_stock_ageing(
    receipts: DataFrame, issues: DataFrame, as_of: date
) -> DataFrame:
    """Bucket each item's closing stock on ``as_of`` by receipt age.

    An item's buckets sum to its balance in ``compute_daily_balances``; items without a positive
    balance are omitted. Issues and supplier returns consume the oldest stock first. Issued goods
    that are returned to stock count as received on the return date.
    """
    daily = _aggregate_by_item_day(_stock_movements(receipts, issues)).filter(
        col("day") <= as_of
    )
    received = col("received_qty")
    issued = col("issued_qty")
    inflow = greatest(received, lit(0)) - least(issued, lit(0))
    window = Window.partitionBy("item_code").orderBy("day")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    surplus = F.sum(inflow).over(window) - F.sum(inflow - received + issued).over(
        full_window
    )
    return (
        daily.withColumn("left_over", least(inflow, surplus))
        .filter("left_over > 0")
        .groupBy("item_code", age_bucket(col("day"), as_of).alias("bucket"))
        .agg(
            total("left_over").alias("stock_qty"), F.min("day").alias("oldest_receipt")
        )
    )


def compute_moving_average_costs(receipts: DataFrame, issues: DataFrame) -> DataFrame:
    """Compute each item's daily closing stock and moving average cost.

    Each day's receipts update the average before its issues are deducted. Stock is floored at 0.
    """
    movements = _stock_movements(receipts, issues)
    movements = movements.filter(
        "quantity > 0 AND (NOT is_receipt OR home_rate IS NOT NULL)"
    )
    value = col("quantity").cast("double") * col("home_rate").cast("double")
    daily = _aggregate_by_item_day(movements, F.sum(value).alias("received_value"))

    # Floor the stock at 0 by adding the largest shortfall to date back to the running balance.
    window = Window.partitionBy("item_code").orderBy("day")
    balance = F.sum(col("received_qty") - col("issued_qty")).over(window)
    shortfall = least(F.min("balance").over(window), lit(0))
    daily = (
        daily.withColumn("balance", balance)
        .withColumn("stock_qty", col("balance") - shortfall)
        .withColumn("opening", lag("stock_qty", default=0).over(window).cast("double"))
    )

    # Each day's cost is the weighted average of opening stock at the previous cost and receipts.
    has_receipts = col("received_qty") > 0
    on_hand = col("opening") + col("received_qty")
    daily = daily.select(
        "item_code",
        "day",
        "stock_qty",
        F.max(has_receipts).over(window).alias("has_cost"),
        when(has_receipts, col("opening") / on_hand)
        .otherwise(1.0)
        .alias("carried_share"),
        when(has_receipts, col("received_value") / on_hand)
        .otherwise(0.0)
        .alias("added_cost"),
    )
    daily_costs = with_recurrence(
        daily,
        ["item_code"],
        ["day"],
        "average",
        col("carried_share"),
        col("added_cost"),
    )
    average_cost = when(col("has_cost"), col("average")).alias("average_cost")
    return daily_costs.select("item_code", "day", "stock_qty", average_cost)


def get_last_receipt_rates(receipts: DataFrame, issues: DataFrame) -> DataFrame:
    """As-of join each issue to the item's latest purchase rate, with no lookback limit."""
    item_code = trim_to_null("item_code").alias("item_code")
    receipt_rates = receipts.select(
        item_code,
        col("grn_date").alias("moved_at"),
        "id",
        _purchase_rate().alias("home_rate"),
    ).filter("home_rate IS NOT NULL")
    issue_lines = issues.select(item_code, col("issue_date").alias("moved_at"), "id")
    return join_as_of(
        issue_lines, receipt_rates, ["item_code"], "moved_at", "receipt"
    ).select(
        col("id").alias("issue_id"),
        col("receipt.id").alias("grn_id"),
        col("receipt.moved_at").alias("grn_date"),
        col("receipt.home_rate").cast(PRODUCT_TYPE).alias("home_rate"),
    )


def allocate_fifo(receipts: DataFrame, issues: DataFrame) -> DataFrame:
    """Allocate issues to receipts in FIFO order. A null ``grn_id`` marks a shortfall.

    An item's receipts and issues each form consecutive intervals of cumulative quantity. These
    are split at every endpoint, and each segment is assigned to the receipt and the issue that
    cover it. This takes two ordered scans and avoids a join.
    """
    item_key = ["item_code"]
    movements = _stock_movements(receipts, issues).drop("home_rate")
    hot_keys = HotKeys.find(movements, item_key)
    intervals = scan_groups(
        movements.filter("quantity > 0"),
        [*item_key, "is_receipt"],
        ["moved_at", "id"],
        {"end": running_sum("quantity")},
        hot_keys,
    )

    is_receipt = col("is_receipt")
    end = col("end")
    line = struct("end", "id")
    endpoints = intervals.select(
        *item_key, (-end).alias("backwards"), is_receipt, end, "id"
    )
    scans = {
        "receipt": running_min(when(is_receipt, line)),
        "issue": running_min(when(~is_receipt, line)),
        "below": next_row("end"),
    }
    segments = scan_groups(
        endpoints, item_key, ["backwards", "is_receipt"], scans, hot_keys
    ).select(
        col("issue.id").alias("issue_id"),
        col("receipt.id").alias("grn_id"),
        *item_key,
        (end - coalesce("below.end", lit(0))).cast(AMOUNT_TYPE).alias("allocated_qty"),
    )
    return segments.filter("issue_id IS NOT NULL AND allocated_qty > 0")


def classify_abc(issues: DataFrame, a_share: float, b_share: float) -> DataFrame:
    """Rank items by issued value and classify by the cumulative share of higher-ranked items."""
    items = (
        issues.select(
            trim("item_code").alias("item_code"), to_number("value").alias("value")
        )
        .filter("item_code != ''")
        .groupBy("item_code")
        .agg(F.sum("value").alias("issued_value"))
        .filter("issued_value > 0")
    )
    value = col("issued_value")
    scans = {
        "position": position(),
        "through": running_sum(value),
        "whole": group_sum(value),
    }
    ranked = scan_large_groups(
        items.withColumn("rank", -value), (), ["rank", "item_code"], scans
    )

    running_total = col("through")
    grand_total = col("whole")

    def is_prior_share_below(share: float) -> Column:
        # Cross-multiply by integers because Spark rounds wide decimal products to six places.
        threshold = Fraction(str(share))
        return (
            running_total - value
        ) * threshold.denominator < grand_total * threshold.numerator

    abc_class = (
        when(is_prior_share_below(a_share), "A")
        .when(is_prior_share_below(b_share), "B")
        .otherwise("C")
    )
    return ranked.select(
        "item_code",
        value.cast(AMOUNT_TYPE),
        "position",
        (running_total.cast("double") / grand_total.cast("double")).alias(
            "cumulative_share"
        ),
        abc_class.alias("abc_class"),
    )
