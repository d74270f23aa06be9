"""Spend analysis reports, in home currency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    grouping,
    lit,
    row_number,
    substring,
    when,
)

from procure_spark.domains import GRN, ISSUE, PUR, Domain
from procure_spark.functions.money import PRODUCT_TYPE, line_value, total
from procure_spark.functions.times import format_year_month
from procure_spark.gold.masters import SUPPLIERS, master_entries
from procure_spark.operators.conform import Feeds, conformed_columns, union_feeds

_VALUE_COLUMN_BY_DOMAIN = {
    PUR: "ordered_value",
    GRN: "received_value",
    ISSUE: "issued_value",
}


def supplier_monthly_spend(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Compute monthly and year-to-date received value per supplier, with master data names."""
    receipt_values = receipts.dropna(subset=["supplier_code", "grn_date"]).select(
        "supplier_code",
        format_year_month("grn_date").alias("month"),
        line_value(GRN).alias("value"),
    )
    monthly_spend = receipt_values.groupBy("supplier_code", "month").agg(
        count("*").alias("receipt_lines"),
        count_if(col("value").isNull()).alias("unvalued_lines"),
        total("value", PRODUCT_TYPE).alias("spend"),
    )
    supplier_names = master_entries(SUPPLIERS, {PUR: orders, GRN: receipts})
    ytd_window = Window.partitionBy("supplier_code", substring("month", 1, 4)).orderBy(
        "month"
    )
    return monthly_spend.join(supplier_names, "supplier_code").select(
        "supplier_code",
        "month",
        "supplier_name",
        "receipt_lines",
        "unvalued_lines",
        "spend",
        F.sum("spend").over(ytd_window).alias("year_to_date"),
    )


def summarize_cost_flows(feeds: Feeds) -> DataFrame:
    """Roll up ordered, received and issued value to cost code, department and grand total."""
    keys = ["department_code", "cost_code"]

    def get_columns(domain: Domain) -> list[Column]:
        return [*conformed_columns(domain, keys), line_value(domain).alias("value")]

    aggs = [
        F.sum(when(col("domain") == domain.name, col("value"))).alias(name)
        for domain, name in _VALUE_COLUMN_BY_DOMAIN.items()
    ]
    grouped = (
        union_feeds(feeds, get_columns)
        .groupBy(*keys)
        .agg(count("*").alias("line_count"), *aggs)
    )

    sums = [total("line_count", "bigint").alias("line_count")]
    sums += [
        total(name, PRODUCT_TYPE).alias(name)
        for name in _VALUE_COLUMN_BY_DOMAIN.values()
    ]
    level = (
        when(grouping("cost_code") == 0, "cost").otherwise("department").alias("level")
    )
    subtotals = grouped.groupingSets([keys, keys[:1]], *keys).agg(level, *sums)
    # Unlike a rollup, a global aggregate returns a total row even for empty input.
    grand_total = grouped.agg(lit("total").alias("level"), *sums)
    all_levels = subtotals.unionByName(grand_total, allowMissingColumns=True)
    return all_levels.select(
        "level", *keys, "line_count", *_VALUE_COLUMN_BY_DOMAIN.values()
    )


def rank_top_suppliers(orders: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` suppliers per category by ordered value, with their category share."""
    category_col = "item_category_code"
    order_values = orders.select(
        category_col, "supplier_code", line_value(PUR).alias("value")
    )
    supplier_totals = (
        order_values.dropna(subset=[category_col, "supplier_code"])
        .filter("value > 0")
        .groupBy(category_col, "supplier_code")
        .agg(F.sum("value").alias("ordered_value"), count("*").alias("order_lines"))
    )
    category_totals = supplier_totals.groupBy(category_col).agg(
        F.sum("ordered_value").alias("category_value")
    )

    # Spark applies the rank limit in each task before the shuffle, which avoids category skew.
    window = Window.partitionBy(category_col).orderBy(
        desc("ordered_value"), "supplier_code"
    )
    ranked = supplier_totals.withColumn("position", row_number().over(window))
    share = col("ordered_value").cast("double") / col("category_value").cast("double")
    return (
        ranked.filter(col("position") <= top_n)
        .join(category_totals, category_col)
        .select(
            category_col,
            "position",
            "supplier_code",
            "ordered_value",
            "order_lines",
            share.alias("share"),
        )
    )
