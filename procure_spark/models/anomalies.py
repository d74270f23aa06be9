"""Rank receipts for audit by anomaly score."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    expm1,
    floor,
    greatest,
    least,
    lit,
    ln,
    log1p,
    sqrt,
    struct,
    try_divide,
    when,
)

from procure_spark.domains import GRN, PUR
from procure_spark.functions.money import to_home_currency
from procure_spark.functions.parsing import to_number
from procure_spark.functions.times import days_between
from procure_spark.operators.conform import (
    ORDER_KEY,
    with_filled_order_key,
    with_order_key,
)
from procure_spark.operators.ordered import number_rows
from procure_spark.operators.skew import HotKeys, lookup
from procure_spark.session import materialize

# A factor's score is the maximum surprisal of its signals.
FACTORS = {
    "price": ("off_order_rate", "off_item_rate", "off_extension"),
    "quantity": ("off_item_quantity", "over_delivery", "is_return"),
    "timing": ("days_before_order", "days_after_order", "days_to_entry"),
    "corrections": ("revisions", "amount_swing"),
}
# Signals are binned on a log scale, in steps of about 25%.
LEVELS_PER_LOG_UNIT = 4


def score_receipts(
    orders: DataFrame, receipts: DataFrame, history: DataFrame
) -> DataFrame:
    """Return every receipt with its ``anomaly_score``, ``audit_rank`` and per-factor scores.

    A signal's score is its surprisal: ``-ln`` of the fraction of receipts with a value at least
    as large. This puts days, percentages and counts on one scale with no weights to tune (4.6 is
    the top 1%). Missing signals score 0. Factors are combined with the L2 norm, so that one
    extreme factor outranks several moderate ones.
    """
    signals = _anomaly_signals()
    binned = materialize(
        _with_context(orders, receipts, history).select(
            "id",
            "grn_number",
            *[_log_level_bin(signal).alias(name) for name, signal in signals.items()],
        )
    )
    surprisals = _surprisal_scores(binned, list(signals))
    factor_scores = {
        f"{factor}_score": greatest(*[surprisals[name] for name in signal_names])
        for factor, signal_names in FACTORS.items()
    }
    scored = binned.withColumns(factor_scores).select(
        col("id").alias("grn_id"), "grn_number", *factor_scores
    )

    score = sqrt(sum(col(name) * col(name) for name in factor_scores))
    top_factor = greatest(
        *[
            struct(col(f"{f}_score").alias("score"), lit(f).alias("factor"))
            for f in FACTORS
        ]
    )
    ranked = number_rows(
        scored.withColumn("lowest", -score), ["lowest", "grn_id"], "audit_rank"
    )
    return ranked.select(
        "grn_id",
        "grn_number",
        "audit_rank",
        score.alias("anomaly_score"),
        when(score > 0, top_factor["factor"]).alias("main_factor"),
        *factor_scores,
    )


def _number(col_name: str) -> Column:
    return to_number(col_name).cast("double")


def _with_context(
    orders: DataFrame, receipts: DataFrame, history: DataFrame
) -> DataFrame:
    """Enrich each receipt with aggregates of its order, its item and its export history."""
    lines = with_order_key(receipts, GRN).select(
        "id",
        "grn_number",
        "grn_date",
        "currency_code",
        *ORDER_KEY,
        *[_number(name).alias(name) for name in ("challan_qty", "rate", "net_amount")],
        ln(to_home_currency("rate")).alias("log_rate"),
    )
    lines = lines.withColumn("log_quantity", ln(F.abs("challan_qty")))
    order_stats = (
        with_filled_order_key(orders, PUR)
        .groupBy(*ORDER_KEY)
        .agg(
            F.min(struct("id", "currency_code", _number("rate").alias("rate"))).alias(
                "agreed"
            ),
            F.sum(to_number("order_quantity")).cast("double").alias("ordered_qty"),
            F.min("order_date").alias("order_date"),
        )
    )
    item_stats = (
        lines.filter("item_key != ''")
        .groupBy("item_key")
        .agg(
            avg("log_rate").alias("item_log_rate"),
            avg("log_quantity").alias("item_log_quantity"),
        )
    )
    history_stats = history.groupBy("id").agg(
        count_distinct("last_updated").alias("versions"),
        F.min("last_updated").alias("entered_at"),
        F.min(_number("net_amount")).alias("lowest_amount"),
        F.max(_number("net_amount")).alias("highest_amount"),
    )
    hot_items = HotKeys.find(lines, ["item_key"])
    lines = lookup(
        lookup(lines, order_stats, ORDER_KEY), item_stats, ["item_key"], hot=hot_items
    )
    return lines.join(history_stats, "id", "left")


def _anomaly_signals() -> dict[str, Column]:
    """Return a receipt's deviations from expected values, in percent, days or counts."""
    quantity = col("challan_qty")
    rate = col("rate")
    same_currency = col("currency_code") == col("agreed.currency_code")
    lead_days = days_between(col("order_date"), col("grn_date"))
    return {
        "off_order_rate": when(
            same_currency, _percent_difference(rate, col("agreed.rate"))
        ),
        "off_item_rate": 100 * expm1(F.abs(col("log_rate") - col("item_log_rate"))),
        "off_extension": _percent_difference(col("net_amount"), quantity * rate),
        "off_item_quantity": 100
        * F.abs(col("log_quantity") - col("item_log_quantity")),
        "over_delivery": 100 * (try_divide(quantity, col("ordered_qty")) - 1),
        "is_return": (quantity < 0).cast("int"),
        "days_before_order": -lead_days,
        "days_after_order": lead_days,
        "days_to_entry": F.abs(days_between(col("grn_date"), col("entered_at"))),
        "revisions": col("versions") - 1,
        "amount_swing": _percent_difference(
            col("highest_amount"), col("lowest_amount")
        ),
    }


def _percent_difference(a: Column, b: Column) -> Column:
    """Return ``|a - b|`` as a percentage of the smaller magnitude, which is floored at 0.01."""
    return 100 * F.abs(a - b) / greatest(least(F.abs(a), F.abs(b)), lit(0.01))


def _log_level_bin(signal: Column) -> Column:
    return floor(log1p(greatest(signal, lit(0))) * LEVELS_PER_LOG_UNIT).cast("int")


def _surprisal_scores(binned: DataFrame, signal_names: list[str]) -> dict[str, Column]:
    """Return, for each signal, ``-ln`` of the fraction of rows in the row's bin or a higher one.

    Bins are logarithmic, so each collected histogram has at most a few hundred rows.
    """
    histograms = defaultdict(Counter)
    unpivoted = binned.unpivot([], signal_names, "signal", "level")
    for name, level, count in unpivoted.groupBy("signal", "level").count().collect():
        histograms[name][level] = count

    def compute_surprisal(name: str) -> Column:
        counts = [
            histograms[name][level]
            for level in range(max(histograms[name], default=0) + 1)
        ]
        tail_counts = [max(sum(counts[level:]), 1) for level in range(len(counts))]
        return lit(
            [math.log(tail_counts[0] / tail_count) for tail_count in tail_counts]
        )[col(name)]

    return {name: compute_surprisal(name) for name in signal_names}
