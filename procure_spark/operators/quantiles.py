"""Exact quantiles per group, without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from procure_spark.operators.ordered import group_sum, running_sum, scan_groups
from procure_spark.operators.skew import HotKeys
from procure_spark.session import materialize


def cumulative_histogram(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    aggregates: Sequence[Column] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return one row per group and distinct value, for aggregation with ``percentile``.

    ``frequency`` is the value's row count; it is 0 for null, so nulls do not affect ranks. Any
    additional ``aggregates`` are computed per distinct value.
    """
    hot = HotKeys.find(df, keys) if hot is None else hot
    histogram = df.groupBy(*keys, value_col).agg(
        count(value_col).alias("frequency"), *aggregates
    )
    if hot:
        # Hot and non-hot groups are read separately, and the histogram is the smaller input.
        histogram = materialize(histogram)
    scans = {
        "_through": running_sum("frequency"),
        "_group_size": group_sum("frequency"),
    }
    return scan_groups(histogram, keys, [value_col], scans, hot)


def percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate for the nearest-rank percentile, at rank ``ceil(n * percent / 100)``."""
    reaches_rank = col("_through") * 100 >= col("_group_size") * percent
    return F.min(when(reaches_rank, col(value_col)))
