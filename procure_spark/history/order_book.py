"""Point-in-time snapshots of the open order book."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    when,
)

from procure_spark.functions.money import PRODUCT_TYPE, total
from procure_spark.functions.parsing import to_number
from procure_spark.functions.times import month_after, months_since
from procure_spark.operators.survivors import RECENCY_ORDER, get_latest_records


def open_orders_by_month(
    order_history: DataFrame, start_month: date, end_month: date
) -> DataFrame:
    """Return known and open line counts and open value per currency at each month end.

    A line is open while ``bal_qty`` is positive. Lines are pre-aggregated by validity interval
    before the intervals are exploded into months, which avoids one row per line per month.
    """
    end_offset = (
        (end_month.year - start_month.year) * 12 + end_month.month - start_month.month
    )
    balance = to_number("bal_qty")
    changes = order_history.select(
        "id",
        *RECENCY_ORDER,
        greatest(months_since(start_month, "last_updated"), lit(0)).alias("since"),
        "currency_code",
        (balance > 0).alias("is_open"),
        (balance * to_number("rate")).alias("value"),
    ).filter(col("last_updated").isNotNull() & (col("since") <= end_offset))

    # Deduplicate by id and month to bound each window partition by the number of months.
    monthly_states = get_latest_records(changes, ["id", "since"])
    next_change = lead("since", default=end_offset + 1).over(
        Window.partitionBy("id").orderBy("since")
    )
    intervals = (
        monthly_states.withColumn("through", next_change - 1)
        .groupBy("currency_code", "since", "through")
        .agg(
            count("*").alias("known_lines"),
            count_if("is_open").alias("open_lines"),
            F.sum(when(col("is_open"), col("value"))).alias("open_value"),
        )
    )
    return (
        intervals.withColumn("month", explode(sequence("since", "through")))
        .groupBy(month_after(start_month, col("month")).alias("month"), "currency_code")
        .agg(
            F.sum("known_lines").alias("known_lines"),
            F.sum("open_lines").alias("open_lines"),
            total("open_value", PRODUCT_TYPE).alias("open_value"),
        )
    )
