"""Reconcile order lines with receipts without double-counting the order value.

The join key is the trimmed order number and item code. Nulls never match, but empty strings do.
Order lines without receipts are kept, receipts without an order are dropped, and a receipt is
repeated for every order line it matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    col,
    desc,
    explode,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from procure_spark.domains import GRN, PUR
from procure_spark.functions.times import descending_time_key
from procure_spark.operators.conform import ORDER_KEY, with_order_key
from procure_spark.operators.skew import HotKeys, lookup, join_many_to_many
from procure_spark.operators.survivors import RECENCY_ORDER, get_latest_records

# Grouping columns per attribution mode; the value is attributed once per group. These columns are
# not trimmed, so 'P4' and 'P4 ' match the same receipts but each keeps its own value.
VALUE_GROUPS = {"order_item": ("order_number", "item_code"), "line": ("id",)}

ORDER_DETAILS = (
    "supplier_code",
    "supplier_name",
    "department",
    "department_name",
    "cost_project",
    "cost_project_name",
    "rate",
)

_COPIES_PER_ARRAY = 1 << 16


def reconcile(
    orders: DataFrame,
    receipts: DataFrame,
    attribute_by: str = "order_item",
    hot: tuple[HotKeys, HotKeys] | None = None,
) -> DataFrame:
    """Return the reconciliation as a lazy DataFrame that re-reads its inputs on every action.

    ``pur_order_value`` holds the order value on the earliest receipt's row and the string ``'0'``
    on all others. By default the value is attributed once per order and item, so additional lines
    for the same order and item lose their value; with ``attribute_by="line"`` every line keeps it.
    The inputs may contain multiple versions of an id if they include ``batch_path``. Pass ``hot``
    from ``find_hot_keys`` to detect skew on DataFrames that are cheaper to compute than the inputs.
    """
    orders = orders.select(
        "id",
        "order_date",
        "item_category_code",
        "item_code",
        "order_number",
        *ORDER_DETAILS,
        "order_value",
        *_recency_columns(orders),
    )
    receipts = receipts.select(
        "id",
        "purchase_order_number",
        "item_code",
        "grn_date",
        "grn_number",
        "net_amount",
        *_recency_columns(receipts),
    )
    return attribute_once(orders, receipts, attribute_by, hot).select(
        col("order_date").alias("pur_order_date"),
        "item_category_code",
        col("item_code").alias("pur_item_code"),
        col("order_number").alias("pur_order_number"),
        *ORDER_DETAILS,
        "pur_order_value",
        "grn_date",
        "grn_number",
        col("net_amount").alias("grn_net_amount"),
    )


def reconcile_current_lines(
    order_history: DataFrame, receipt_history: DataFrame
) -> DataFrame:
    """Reconcile the latest versions with one value per order line, for financial reporting."""
    orders = order_history.select(
        "id", "order_number", "item_code", "order_value", *RECENCY_ORDER
    )
    receipts = receipt_history.select(
        "id",
        "purchase_order_number",
        "item_code",
        "grn_date",
        "net_amount",
        *RECENCY_ORDER,
    )
    hot_keys = find_hot_keys(orders, receipts)
    latest = [
        get_latest_records(history).drop(*RECENCY_ORDER)
        for history in (orders, receipts)
    ]
    return attribute_once(*latest, attribute_by="line", hot=hot_keys).select(
        col("id").alias("pur_id"),
        "grn_id",
        col("order_number").alias("pur_order_number"),
        col("item_code").alias("pur_item_code"),
        "pur_order_value",
        "grn_date",
        col("net_amount").alias("grn_net_amount"),
    )


def find_hot_keys(orders: DataFrame, receipts: DataFrame) -> tuple[HotKeys, HotKeys]:
    """Return the hot join keys in the orders and in the receipts, respectively."""
    keyed_inputs = [with_order_key(orders, PUR), with_order_key(receipts, GRN)]
    return HotKeys.find_in_both(*keyed_inputs, ORDER_KEY)


def attribute_once(
    orders: DataFrame,
    receipts: DataFrame,
    attribute_by: str,
    hot: tuple[HotKeys, HotKeys] | None = None,
) -> DataFrame:
    """Left-join order lines to receipts and add ``pur_order_value``.

    The value is attributed to the first row of each group, ordered by receipt date (nulls last),
    receipt id and order id. Versions of the same id are ordered latest first.
    """
    group_columns = [*ORDER_KEY, *value_group(attribute_by)]
    hot_order_keys, hot_receipt_keys = hot or find_hot_keys(orders, receipts)

    # Both ranks sort in descending order.
    inverted_id = bitwise_not("id")
    order_rank = struct(inverted_id, *_recency_columns(orders))
    receipt_rank = struct(
        descending_time_key(col("grn_date")), inverted_id, *_recency_columns(receipts)
    )
    orders = (
        with_order_key(orders, PUR)
        .withColumn("order_rank", order_rank)
        .drop(*RECENCY_ORDER)
    )
    receipts = (
        with_order_key(receipts, GRN)
        .withColumns({"grn_id": col("id"), "receipt_rank": receipt_rank})
        .drop("id", "purchase_order_number", "item_code", *RECENCY_ORDER)
    )

    hot_keys = hot_order_keys | hot_receipt_keys
    is_hot = hot_keys.match()
    joined = _join_regular_keys(
        orders.filter(~is_hot), receipts.filter(~is_hot), group_columns
    )
    if hot_keys:
        hot_inputs = orders.filter(is_hot), receipts.filter(is_hot)
        hot_joined = _join_hot_keys(
            *hot_inputs, group_columns, hot_order_keys, hot_receipt_keys
        )
        joined = joined.unionByName(hot_joined.select(*joined.columns))
    attributed_value = when(col("is_first"), col("order_value")).otherwise("0")
    return joined.withColumn("pur_order_value", attributed_value).drop("is_first")


def value_group(attribute_by: str) -> tuple[str, ...]:
    if attribute_by not in VALUE_GROUPS:
        raise ValueError(
            f"attribute_by must be one of {list(VALUE_GROUPS)}, not {attribute_by!r}"
        )
    return VALUE_GROUPS[attribute_by]


def _recency_columns(df: DataFrame) -> tuple[str, ...]:
    return RECENCY_ORDER if "batch_path" in df.columns else ()


def _join_regular_keys(
    orders: DataFrame, receipts: DataFrame, group_columns: list[str]
) -> DataFrame:
    """Join non-skewed keys. Groups include the join key, so the window reuses the join shuffle."""
    window = Window.partitionBy(*group_columns).orderBy(
        desc("receipt_rank"), desc("order_rank")
    )
    joined = orders.join(receipts, list(ORDER_KEY), "left")
    is_first = row_number().over(window) == 1
    return joined.withColumn("is_first", is_first).drop("order_rank", "receipt_rank")


def _join_hot_keys(
    orders: DataFrame,
    receipts: DataFrame,
    group_columns: list[str],
    hot_order_keys: HotKeys,
    hot_receipt_keys: HotKeys,
) -> DataFrame:
    """Join hot keys and flag the first row of each group.

    That row pairs the top-ranked order with the top-ranked receipt, so no sort is needed.
    The broadcast has one row per hot key.
    """
    orders = _with_unique_rank(orders, "order_rank")
    receipts = _with_unique_rank(receipts, "receipt_rank")
    first_receipts = receipts.groupBy(*ORDER_KEY).agg(
        F.max("receipt_rank").alias("first_receipt")
    )
    orders = orders.withColumn("group", struct(*group_columns))
    first_orders = orders.groupBy("group").agg(F.max("order_rank").alias("first_order"))
    hot_groups = None if hot_order_keys else HotKeys.none(["group"])
    orders = lookup(orders, first_orders, ["group"], "inner", hot_groups).join(
        broadcast(first_receipts), list(ORDER_KEY), "left"
    )

    has_receipt = col("first_receipt").isNotNull()
    matched = join_many_to_many(
        orders.filter(has_receipt),
        receipts,
        ORDER_KEY,
        hot_order_keys,
        hot_receipt_keys,
    )
    joined = matched.unionByName(orders.filter(~has_receipt), allowMissingColumns=True)
    return joined.withColumn(
        "is_first", _is_first_ranked("order") & _is_first_ranked("receipt")
    )


def _with_unique_rank(df: DataFrame, rank_column: str) -> DataFrame:
    """Add a row hash and copy index as tiebreakers, so even exact duplicates rank uniquely."""
    last_index = col("count") - 1
    chunk_start = col("first_copy")
    copy_indices = sequence(
        chunk_start, least(chunk_start + _COPIES_PER_ARRAY - 1, last_index)
    )
    return (
        df.groupBy(*df.columns)
        .count()
        .withColumn(
            "first_copy", explode(sequence(lit(0), last_index, lit(_COPIES_PER_ARRAY)))
        )
        .withColumn("copy", explode(copy_indices))
        .withColumn(rank_column, struct(rank_column, xxhash64(*df.columns), "copy"))
        .select(*df.columns)
    )


def _is_first_ranked(side: str) -> Column:
    return col(f"{side}_rank").eqNullSafe(col(f"first_{side}"))
