"""Approximate aggregates from fixed-size sketches. Each scans once and shuffles only sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    trim,
)

from procure_spark.domains import Domain
from procure_spark.functions.money import line_value
from procure_spark.functions.times import format_year_month
from procure_spark.operators.conform import Feeds, union_feeds
from procure_spark.session import materialize, shuffle_partitions

# 2**14 registers give a standard error of about 0.8%.
HLL_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# For the top k of a frequent-items sketch with k slots, any count error or omitted count is under
# 4.5 / k of its rows: 3.5 / k from the sketch itself, plus 1 / k from truncating to the top k.
SKETCH_ERROR_FACTOR = 4.5

_DISTINCT_COUNT_COLUMNS = {
    "distinct_items": "item_code",
    "distinct_cost_codes": "cost_code",
    "distinct_documents": "document_number",
}
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_monthly_distincts(feeds: Feeds) -> DataFrame:
    """Estimate distinct items, cost codes and documents per feed, by month and for ``'all'``."""

    def build_columns(domain: Domain) -> list[Column]:
        period = coalesce(
            format_year_month(domain.column("business_date")), lit("undated")
        )
        # Prefix every value because the sketch ignores empty strings, which must be counted here.
        values = [
            concat(lit("="), domain.column(c)).alias(n)
            for n, c in _DISTINCT_COUNT_COLUMNS.items()
        ]
        return [period.alias("period"), *values]

    monthly_sketches = (
        union_feeds(feeds, build_columns)
        .groupBy("domain", "period")
        .agg(
            count("*").alias("line_count"),
            *[
                hll_sketch_agg(name, HLL_REGISTER_BITS).alias(name)
                for name in _DISTINCT_COUNT_COLUMNS
            ],
        )
    )
    period_sketches = monthly_sketches.withColumn(
        "period", explode(array("period", lit("all")))
    )
    return period_sketches.groupBy("domain", "period").agg(
        F.sum("line_count").alias("line_count"),
        *[
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in _DISTINCT_COUNT_COLUMNS
        ],
    )


def estimate_value_quantiles(feeds: Feeds) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of line values per feed and item category."""

    def build_columns(domain: Domain) -> list[Column]:
        category = domain.column("item_category_code").alias("category_code")
        return [category, line_value(domain).cast("double").alias("value")]

    quantiles = percentile_approx("value", list(_QUANTILES.values()), QUANTILE_ACCURACY)
    category_stats = (
        union_feeds(feeds, build_columns)
        .groupBy("domain", "category_code")
        .agg(
            count("value").alias("line_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )
    return category_stats.filter("line_count > 0")


def find_frequent_values(
    rows: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Return trimmed values with relative frequency >= ``min_support``, with estimated counts.

    There are no false negatives, and no value below half of ``min_support`` is returned: the error
    is under a quarter of it, and the cutoff is at three quarters. Each task sketches its own rows
    and the estimates are summed by value, so no single task has to merge all sketches.
    """
    sketch_size = lit(math.ceil(SKETCH_ERROR_FACTOR / (min_support / 4)))
    sketches = [
        call_function("approx_top_k", trim(name), sketch_size, sketch_size)
        for name in columns
    ]
    # Coalesce to reduce the number of partial estimates to sum.
    coalesced = rows.select(*columns).coalesce(shuffle_partitions(rows.sparkSession))
    summaries = materialize(
        coalesced.withColumn("_task", spark_partition_id())
        .groupBy("_task")
        .agg(
            count("*").alias("rows"),
            map_from_arrays(lit(list(columns)), array(*sketches)).alias("sketches"),
        )
    )
    total_rows = summaries.agg(F.sum("rows")).first()[0] or 0
    value_counts = (
        summaries.select(explode("sketches").alias("column_name", "values"))
        .select("column_name", inline("values"))
        .groupBy("column_name", col("item").alias("key_value"))
        .agg(F.sum("count").alias("estimated_rows"))
        .withColumn("total_rows", lit(total_rows).cast("bigint"))
    )
    is_frequent = col("estimated_rows") >= total_rows * 0.75 * min_support
    return value_counts.filter(col("key_value").isNotNull() & is_frequent)
