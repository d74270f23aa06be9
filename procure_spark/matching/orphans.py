"""Suggest an order line for each unmatched receipt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    min_by,
    posexplode,
    regexp_replace,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from procure_spark.audits.reconciliation import find_orphan_receipts
from procure_spark.domains import GRN, PUR
from procure_spark.functions.money import AMOUNT_TYPE
from procure_spark.functions.parsing import to_number
from procure_spark.functions.text import plain_name
from procure_spark.functions.times import EPOCH, days_between, timestamp_literal
from procure_spark.operators.asof import join_as_of
from procure_spark.operators.conform import Feeds, conformed_columns, union_feeds
from procure_spark.operators.skew import lookup, lookup_stored
from procure_spark.session import materialize

# (confidence, fields) rules for matching a receipt to an order line, highest priority first.
# The account is the department and cost code that a line is booked to.
MATCH_RULES = (
    ("high", ("order", "item")),
    ("high", ("indent", "item")),
    ("high", ("order_digits", "item")),
    ("high", ("order", "item_name")),
    ("medium", ("order", "rate")),
    ("medium", ("order_digits_in_any_order", "supplier", "item")),
    ("medium", ("supplier", "item", "account", "rate")),
    ("medium", ("supplier", "item", "rate")),
    ("medium", ("supplier", "item", "account")),
    ("low", ("supplier", "item", "quantity")),
    ("low", ("order", "supplier")),
    ("low", ("supplier", "item")),
    ("low", ("item",)),
)

_CONCEPTS = (
    "id",
    "business_date",
    "last_updated",
    "order_number",
    "indent_number",
    "item_code",
    "item_name",
    "supplier_code",
    "department_code",
    "cost_code",
    "rate",
    "quantity",
)


def suggest_orders(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return one row per orphan receipt with its best order line, or nulls if no rule matches.

    Uses the highest-priority rule in ``MATCH_RULES`` that any order line satisfies. Among those
    lines it picks the last one ordered before the receipt, or else the first one after. An as-of
    join on each match key avoids comparing receipts and orders pairwise. Order-side keys are
    semi-joined to the orphans' keys first, so only those that can match are sorted.
    """
    orphans = materialize(
        find_orphan_receipts(orders, receipts.select(*map(GRN.column, _CONCEPTS)))
    )
    match_keys = _build_match_keys({GRN: orphans, PUR: orders})
    receipt_keys, order_keys = (
        match_keys.filter(col("domain") == d.name).drop("domain") for d in (GRN, PUR)
    )
    join_cols = ["rule", "clue"]
    order_keys = lookup_stored(
        order_keys,
        materialize(receipt_keys.select(*join_cols).distinct()),
        join_cols,
        "semi",
    )
    candidates = join_as_of(
        receipt_keys, order_keys, join_cols, "at", "line", else_next=True
    )
    best_matches = materialize(
        candidates.filter("line IS NOT NULL")
        .groupBy("id")
        .agg(F.min("rule").alias("rule"), min_by("line.id", "rule").alias("pur_id"))
    )
    order_lines = orders.select(
        col("id").alias("pur_id"),
        struct("order_number", "item_code", "order_date", "order_quantity").alias(
            "line"
        ),
    )
    suggestions = lookup(best_matches, order_lines, ["pur_id"], "inner")

    rule_labels = lit([" + ".join(fields) for _, fields in MATCH_RULES])
    confidences = lit([confidence for confidence, _ in MATCH_RULES])
    return orphans.join(suggestions, "id", "left").select(
        col("id").alias("grn_id"),
        "purchase_order_number",
        "item_code",
        "pur_id",
        col("line.order_number").alias("suggested_order_number"),
        col("line.item_code").alias("suggested_item_code"),
        get(rule_labels, "rule").alias("agrees_on"),
        get(confidences, "rule").alias("confidence"),
        days_between(col("line.order_date"), col("grn_date")).alias("days_after_order"),
        to_number("challan_qty").cast(AMOUNT_TYPE).alias("received_qty"),
        to_number("line.order_quantity").cast(AMOUNT_TYPE).alias("ordered_qty"),
    )


def _build_match_keys(feeds: Feeds) -> DataFrame:
    """Return one hashed match key per line and rule, skipping rules with a null or empty field."""
    digits = regexp_replace("order_number", "[^0-9]+", "")
    field_exprs = {
        "order": plain_name("order_number"),
        "order_digits": digits,
        "order_digits_in_any_order": array_join(sort_array(split(digits, "")), ""),
        "indent": plain_name("indent_number"),
        "item": plain_name("item_code"),
        "item_name": plain_name("item_name"),
        "supplier": plain_name("supplier_code"),
        "account": plain_name(concat("department_code", "cost_code")),
        "rate": to_number("rate").cast("string"),
        "quantity": to_number("quantity").cast("string"),
        "at": coalesce("business_date", "last_updated", timestamp_literal(EPOCH)),
    }
    normalized = union_feeds(
        feeds, lambda domain: conformed_columns(domain, _CONCEPTS)
    ).withColumns(field_exprs)
    line_cols = ["domain", "id", "at"]
    match_keys = array(*[_match_key(fields) for _, fields in MATCH_RULES])
    hashed = materialize(normalized.select(*line_cols, match_keys.alias("clues")))
    return hashed.select(*line_cols, posexplode("clues").alias("rule", "clue")).dropna()


def _match_key(fields: tuple[str, ...]) -> Column:
    has_all_fields = expr(" AND ".join(f"`{field}` != ''" for field in fields))
    return when(has_all_fields, xxhash64(*fields))
