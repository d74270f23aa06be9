"""Predict the lead time from a new order line to its first receipt."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, median

from procure_spark.functions.text import plain_code
from procure_spark.functions.times import timestamp_literal
from procure_spark.operators.skew import HotKeys, lookup
from procure_spark.reports.orders import with_lead_times
from procure_spark.session import materialize

# Grouping columns, from the coarsest to the most predictive.
LEVELS = ("item_category_code", "supplier_code")
# Weight of the previous level's estimate, as a pseudo-count of training lines.
PRIOR_LINES = 0.5


def predict_lead_times(
    orders: DataFrame, receipts: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return ``predicted_days`` for lines ordered on or after ``cutoff``, trained on earlier data.

    The prediction starts at the global median and is blended with the category median and then
    the supplier median, each weighted by its sample size. Medians minimise absolute error and
    are robust to misdated receipts. They are computed exactly, with an aggregation state of one
    counter per distinct lead time.
    """
    is_before_cutoff = col("order_date") < timestamp_literal(cutoff)
    lines = orders.select(
        "id",
        "order_date",
        "order_number",
        "item_code",
        *[plain_code(c).alias(c) for c in LEVELS],
    )
    training_lines = with_lead_times(lines.filter(is_before_cutoff), receipts)
    training_lines = training_lines.filter(
        col("first_receipt") < timestamp_literal(cutoff)
    )
    training_lines = materialize(training_lines.select(*LEVELS, "lead_days"))

    scoring_lines = lines.filter(~is_before_cutoff).select("id", *LEVELS)
    global_median = training_lines.agg(median("lead_days")).first()[0] or 0.0
    predictions = scoring_lines.withColumn("predicted_days", lit(global_median))
    smoothed_days = (
        col("median") * col("lines") + col("predicted_days") * PRIOR_LINES
    ) / (col("lines") + PRIOR_LINES)
    for level in LEVELS:
        level_stats = training_lines.groupBy(level).agg(
            median("lead_days").alias("median"), count("*").alias("lines")
        )
        joined = lookup(
            predictions, level_stats, [level], hot=HotKeys.find(scoring_lines, [level])
        )
        predictions = joined.select(
            "id",
            *LEVELS,
            coalesce(smoothed_days, "predicted_days").alias("predicted_days"),
        )
    return predictions.select("id", "predicted_days")
