"""Forecast monthly demand per item."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expm1, log1p, posexplode, trim, when

from procure_spark.functions.money import total
from procure_spark.functions.parsing import to_number
from procure_spark.functions.times import month_after, months_since

# Weight of each month relative to the next. Inventory demand is noisy, so weights decay slowly.
DECAY = 0.95


def forecast_demand(
    issues: DataFrame, first_month: date, months: int, decay: float = DECAY
) -> DataFrame:
    """Return forecast and actual quantities for ``months`` months starting at ``first_month``.

    Covers items issued before ``first_month``. The forecast is an exponentially weighted mean of
    ``ln(1 + demand)`` over all earlier months on record, including those with zero demand. The
    log scale limits the effect of outliers such as bulk issues and misplaced decimal points, so
    the forecast represents a typical month rather than the arithmetic mean.
    """
    if not 0 < decay < 1:
        raise ValueError(f"decay must lie between 0 and 1, not {decay}")
    valid_issues = issues.select(
        trim("item_code").alias("item_code"),
        months_since(first_month, "issue_date").alias("offset"),
        to_number("quantity").alias("quantity"),
    ).filter("item_code != '' AND quantity > 0")
    offset, demand = col("offset"), col("demand")
    history_months = valid_issues.filter(offset < 0).agg(F.max(-offset)).first()[0] or 1
    weight = F.pow(decay, -offset - 1) * (1 - decay) / (1 - decay**history_months)

    level = F.sum(when(offset < 0, weight * log1p(demand)))
    actuals = array(*[total(when(offset == step, demand)) for step in range(months)])
    item_stats = (
        valid_issues.groupBy("item_code", offset)
        .agg(F.sum("quantity").alias("demand"))
        .groupBy("item_code")
        .agg(level.alias("level"), actuals.alias("actuals"))
        .filter("level IS NOT NULL")
    )
    return item_stats.select(
        "*", posexplode("actuals").alias("offset", "actual_qty")
    ).select(
        "item_code",
        month_after(first_month, offset).alias("month"),
        "actual_qty",
        expm1("level").alias("forecast_qty"),
    )
