"""History jobs on the exports in ``data_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from procure_spark.domains import GRN, PUR
from procure_spark.history.order_book import open_orders_by_month
from procure_spark.history.versions import (
    column_changes,
    current_state,
    validity_periods,
)
from procure_spark.operators.survivors import RECENCY_ORDER
from procure_spark.sources.dataset import Dataset
from procure_spark.sources.lake import Lake

FIRST_MONTH = date(2024, 1, 1)
LAST_MONTH = date(2025, 12, 1)


def silver_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each receipt line, so that none is double-counted."""
    return current_state(Dataset(spark, data_dir).exports(GRN)).select(
        *GRN.columns, "versions"
    )


def row_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of order lines, for as-of reporting."""
    tracked_columns = [
        "order_number",
        "order_quantity",
        "bal_qty",
        "rate",
        "order_value",
    ]
    history = (
        Dataset(spark, data_dir)
        .exports(PUR)
        .select("id", *RECENCY_ORDER, *tracked_columns)
    )
    return Lake.scratch(spark).table("pur_history").replace(validity_periods(history))


def column_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a column-level audit log of receipt changes, with timestamps and old/new values."""
    return column_changes(Dataset(spark, data_dir).exports(GRN), GRN)


def open_orders_at_month_ends(
    spark: SparkSession,
    data_dir: str,
    start_month: date = FIRST_MONTH,
    end_month: date = LAST_MONTH,
) -> DataFrame:
    """Return month-end open order totals from ``start_month`` to ``end_month``, inclusive."""
    return open_orders_by_month(
        Dataset(spark, data_dir).exports(PUR), start_month, end_month
    )
