"""Exception reports: price variances, rate outliers and duplicate receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    struct,
    trim,
    unix_date,
    when,
)

from procure_spark.domains import GRN, PUR
from procure_spark.functions.money import (
    AMOUNT_TYPE,
    PRODUCT_TYPE,
    decimal_literal,
    to_home_currency,
)
from procure_spark.functions.parsing import to_number
from procure_spark.functions.rows import pushdown_barrier
from procure_spark.functions.text import trim_to_null
from procure_spark.operators.conform import ORDER_KEY, with_filled_order_key
from procure_spark.operators.ordered import position, running_min, scan_groups
from procure_spark.operators.quantiles import cumulative_histogram, percentile
from procure_spark.operators.skew import HotKeys, lookup
from procure_spark.session import materialize


def get_agreed_prices(orders: DataFrame) -> DataFrame:
    """Return the id, currency and rate of each order key's first line as an ``agreed`` struct."""
    line = struct("id", "currency_code", to_number("rate").alias("rate"))
    return (
        with_filled_order_key(orders, PUR)
        .groupBy(*ORDER_KEY)
        .agg(F.min(line).alias("agreed"))
    )


def find_price_variances(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return receipts priced differently from their order in the same currency, with the variance."""
    receipt_prices = with_filled_order_key(receipts, GRN).select(
        *ORDER_KEY,
        "id",
        "currency_code",
        to_number("rate").alias("rate"),
        "challan_qty",
    )
    rate = col("rate")
    agreed_rate = col("agreed.rate")
    return (
        lookup(receipt_prices, get_agreed_prices(orders), ORDER_KEY, "inner")
        .filter(
            (col("currency_code") == col("agreed.currency_code"))
            & (rate != agreed_rate)
        )
        .select(
            col("id").alias("grn_id"),
            col("agreed.id").alias("pur_id"),
            "currency_code",
            agreed_rate.cast(AMOUNT_TYPE).alias("order_rate"),
            rate.cast(AMOUNT_TYPE).alias("receipt_rate"),
            ((rate - agreed_rate) * to_number("challan_qty"))
            .cast(PRODUCT_TYPE)
            .alias("variance"),
        )
    )


def find_rate_outliers(orders: DataFrame, factor: float, min_lines: int) -> DataFrame:
    """Return order lines priced more than ``factor`` times above or below their item's median."""
    item_key = ["item_code"]
    lines = orders.select(
        "id",
        trim("item_code").alias("item_code"),
        to_home_currency("rate").alias("home_rate"),
    ).filter("item_code != ''")
    hot_keys = HotKeys.find(lines, item_key)
    lines = lines.filter("home_rate > 0")
    item_stats = (
        cumulative_histogram(lines, item_key, "home_rate", hot=hot_keys)
        .groupBy(*item_key)
        .agg(
            percentile("home_rate", 50).alias("median_rate"),
            F.sum("frequency").alias("item_lines"),
        )
    )

    rate = col("home_rate")
    median = col("median_rate")
    return (
        lookup(
            lines,
            item_stats.filter(col("item_lines") >= min_lines),
            item_key,
            "inner",
            hot_keys,
        )
        .filter(
            (rate > median * decimal_literal(factor))
            | (rate * decimal_literal(factor) < median)
        )
        .select(
            "id",
            *item_key,
            rate.cast(PRODUCT_TYPE),
            median.cast(PRODUCT_TYPE),
            "item_lines",
        )
    )


def find_duplicate_receipts(receipts: DataFrame, within_days: int) -> DataFrame:
    """Find receipts that repeat an earlier delivery within ``within_days`` under another number.

    A delivery is identified by order, item, quantity and amount. Duplicates are counted without a
    pairwise self-join: each receipt is exploded to every nearby day, and running counts in id order
    give each day's earlier receipts, minus those with the same receipt number.
    """
    measures = [
        to_number("challan_qty").alias("quantity"),
        to_number("net_amount").alias("amount"),
    ]
    valid_receipts = (
        with_filled_order_key(receipts, GRN)
        .select(
            pushdown_barrier(struct(*ORDER_KEY, *measures)).alias("delivery"),
            unix_date(col("grn_date").cast("date")).alias("booked_on"),
            trim_to_null("grn_number").alias("number"),
            "id",
        )
        .filter("delivery.quantity > 0 AND delivery.amount > 0")
        .dropna(subset=["booked_on", "number"])
    )
    exploded = materialize(_explode_nearby_days(valid_receipts, within_days))

    day_key = ["delivery", "day"]
    hot_keys = HotKeys.find(exploded, day_key)
    scans = {"so_far": position(), "first": running_min(struct("id", "number"))}
    exploded = scan_groups(exploded, day_key, ["id"], scans, hot_keys)
    number_differs = col("number") != col("first.number")
    scans = {"first_other": running_min(when(number_differs, col("id")))}
    exploded = scan_groups(exploded, day_key, ["id"], scans, hot_keys)
    exploded = scan_groups(
        exploded, [*day_key, "number"], ["id"], {"same_so_far": position()}, hot_keys
    )

    first_match_id = when(number_differs, col("first.id")).otherwise(col("first_other"))
    return exploded.filter("day = booked_on AND so_far > same_so_far").select(
        "id",
        first_match_id.alias("first_twin_id"),
        (col("so_far") - col("same_so_far")).alias("twins"),
        col("delivery.amount").cast(AMOUNT_TYPE).alias("net_amount"),
    )


def _explode_nearby_days(receipts: DataFrame, within_days: int) -> DataFrame:
    """Explode each receipt to one row per nearby day on which the same delivery was booked.

    Receipts with no other receipt number in their window are dropped. The window runs over one row
    per delivery and day, so its size is bounded by the number of days.
    """
    day_key = ["delivery", "booked_on"]
    daily_bounds = receipts.groupBy(*day_key).agg(
        F.min("number").alias("low"), F.max("number").alias("high")
    )
    delivery_window = Window.partitionBy("delivery").orderBy("booked_on")
    range_window = delivery_window.rangeBetween(-within_days, within_days)
    candidate_days = daily_bounds.select(
        *day_key,
        collect_list("booked_on").over(range_window).alias("days"),
        (F.min("low").over(range_window) < F.max("high").over(range_window)).alias(
            "several_numbers"
        ),
    ).filter("several_numbers")
    candidates = lookup(receipts, candidate_days, day_key, "inner")
    return candidates.select(*receipts.columns, explode("days").alias("day"))
